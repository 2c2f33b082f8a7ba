"""CSV export, per-project folders and ingest round trips."""

from __future__ import annotations

import csv
import glob
import os

from pyspark.sql import functions as F

from newsfunnel import jobs, schemas
from newsfunnel.sources import sinks
from tests import fixtures as fx
from tests.compare import assert_same, duck


def read_csv_files(folder: str) -> list[list[str]]:
    rows = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*.csv"))):
        with open(path, newline="", encoding="utf-8") as f:
            data = f.read()
        assert "\r\n" in data
        rows.extend(list(csv.reader(data.splitlines(keepends=True)))[0:])
    return rows


def test_export_quotes_and_line_ends(spark, scratch):
    # Made-up values with a comma, a quote, a line break, spaces and NULL.
    tricky = [
        (1, 5, "a,b", 'say "hi"', 0.5, True, None, None, None),
        (2, 5, "line\nbreak", "  spaced  ", None, None, None, None, None),
        (3, 5, None, "", 0.25, False, None, None, None),
    ]
    df = spark.createDataFrame(tricky, schemas.STORIES)
    target = os.path.join(scratch, "export")
    assert sinks.export_project_csv(df, 5, target) is not None
    files = glob.glob(os.path.join(target, "part-*"))
    text = "".join(open(p, newline="", encoding="utf-8").read() for p in files)
    assert '"a,b"' in text and '"say ""hi"""' in text and '"line\nbreak"' in text and ",  spaced  ," in text
    assert text.count("\r\n") == 3 + len([f for f in files if os.path.getsize(f)])
    parsed = []
    for p in files:
        with open(p, newline="", encoding="utf-8") as f:
            parsed.extend(csv.reader(f))
    header = [r for r in parsed if r and r[0] == "stories_id"]
    assert header and header[0] == list(schemas.STORY_COLUMNS)
    body = {r[0]: r for r in parsed if r and r[0] != "stories_id"}
    assert body["1"][2:4] == ["a,b", 'say "hi"']
    assert body["2"][2:4] == ["line\nbreak", "  spaced  "]
    assert body["3"][2:4] == ["", ""]


def test_export_of_project_without_stories_writes_nothing(spark, scratch):
    target = os.path.join(scratch, "none")
    assert sinks.export_project_csv(fx.stories(spark), 99, target) is None
    assert not os.path.exists(target)


def test_export_all_projects_one_folder_each(spark, scratch, sf0001):
    target = os.path.join(scratch, "all")
    stories = jobs._stories(spark, sf0001)
    sinks.export_all_projects_csv(stories, target, rows_per_bucket=50)
    folders = sorted(f for f in os.listdir(target) if f.startswith("project="))
    projects = sorted(r.project_id for r in stories.select("project_id").distinct().collect())
    assert folders == sorted(f"project={p}" for p in projects)
    # Every part file starts with the header, and holds it once.
    header = ",".join(schemas.STORY_COLUMNS)
    for part in glob.glob(os.path.join(target, "project=*", "bucket=*", "part-*")):
        with open(part, newline="", encoding="utf-8") as f:
            text = f.read()
        assert text.startswith(header + "\r\n") and text.count(header) == 1
    back = spark.read.option("header", True).option("multiLine", True).schema(
        ",".join(f"{c} string" for c in schemas.STORY_COLUMNS)).csv(target)
    assert back.count() == stories.select("stories_id").distinct().count()
    assert back.select("stories_id").distinct().count() == back.count()
    # Every folder holds only its own project's rows.
    assert back.where(F.col("project_id").cast("long") != F.col("project")).count() == 0
    assert back.select("bucket").distinct().count() > 1


def test_ingest_stories_drops_copies_and_keeps_values(spark, scratch, sf0001):
    target = os.path.join(scratch, "stories")
    got = jobs.ingest_stories(spark, sf0001, target=target)
    assert got.dtypes == [(f.name, f.dataType.simpleString()) for f in schemas.STORIES.fields]
    sql = "SELECT DISTINCT * FROM stories"
    assert_same(got.collect(), duck(sf0001).execute(sql).fetchall(), "ingest_stories")
    assert any(name.startswith("project_id=") for name in os.listdir(target))


def test_spread_by_project_drops_copies_before_the_layout_shuffle(spark, sf0001):
    stories = jobs._stories(spark, sf0001)
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        sinks.spread_by_project(stories, "stories_id", rows_per_bucket=100).explain()
    plan = out.getvalue()
    exchanges = [part.split(")")[0] for part in plan.split("Exchange hashpartitioning(")[1:]]
    # Layout shuffle on (project_id, bucket) above the dedupe shuffle on (project_id, stories_id),
    # and the dedupe has a partial aggregate below its exchange, without a sort.
    assert len(exchanges) == 2
    assert "_bucket" in exchanges[0] and "stories_id" in exchanges[1]
    assert "HashAggregate(" in plan.split("Exchange hashpartitioning(")[2] and "Sort" not in plan


def test_writer_survives_a_hot_group_of_copies(spark, scratch):
    from newsfunnel import schemas
    # Made-up rows: one story repeated many times next to a few others.
    hot = [(1, 7, "media-cloud", "u", 0.5, True, None, None, None)] * 3000
    rest = [(i, 7 + i % 2, "newscatcher", "v", 0.1, False, None, None, None) for i in range(2, 50)]
    df = spark.createDataFrame(hot + rest, schemas.STORIES).repartition(8)
    target = os.path.join(scratch, "layout")
    sinks.write_by_project(df, target, key="stories_id", rows_per_bucket=10)
    back = spark.read.parquet(target)
    assert back.count() == 49 and back.select("stories_id").distinct().count() == 49


def test_command_line_runs_a_job(spark, sf0001, scratch):
    from newsfunnel.__main__ import available_jobs, main

    assert "overview_report" in available_jobs() and "busiest_project" not in available_jobs()
    target = os.path.join(scratch, "cli")
    main(["daily_by_threshold", sf0001, target, "--as-of", "2024-01-31"])
    written = spark.read.parquet(target)
    assert written.columns == ["day", "threshold", "stories"] and written.count() > 0


def test_jobs_prune_partitions_of_an_ingested_table(spark, sf0001, scratch):
    import contextlib
    import io

    tables = os.path.join(scratch, "tables")
    jobs.ingest_stories(spark, sf0001, target=os.path.join(tables, "stories.parquet"))
    got = jobs.project_stories(spark, tables, project_id=35)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        got.explain()
    assert "PartitionFilters: [isnotnull(project_id" in out.getvalue() and "= 35" in out.getvalue()
    expected = duck(sf0001).execute(
        "SELECT DISTINCT * FROM stories WHERE project_id = 35").fetchall()
    assert got.columns == list(schemas.STORY_COLUMNS)
    assert_same(got.collect(), expected, "project_stories over the ingested table")


def test_command_line_csv_with_arrays(spark, sf0001, scratch):
    from newsfunnel.__main__ import main

    target = os.path.join(scratch, "scorecard")
    main(["project_scorecard", sf0001, target, "--format", "csv"])
    back = spark.read.option("header", True).csv(target)
    assert "media_collections" in back.columns and back.count() > 0
    assert back.first().media_collections.startswith("[")
