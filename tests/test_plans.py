"""Physical plans: filters reach the scan, stacked series scan once, no Python in the jobs."""

from __future__ import annotations

import contextlib
import io

import pytest

from newsfunnel import jobs
from newsfunnel.plans.panels import overview_panels


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def scans(text: str, table: str) -> int:
    return sum(1 for line in text.splitlines() if line.startswith("Location:") and f"/{table}.parquet" in line)


@pytest.mark.parametrize("name,column", [
    ("daily_by_platform", "posted_date"),
    ("daily_by_threshold", "processed_date"),
    ("stories_by_published_day", "published_date"),
    ("events_by_creation_day", "created_at"),
    ("relevance_counts", "updated_at"),
])
def test_window_filter_is_pushed_into_the_scan(spark, sf0001, name, column):
    text = plan(getattr(jobs, name)(spark, sf0001))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any(f"GreaterThanOrEqual({column}" in line for line in pushed)


def test_daily_by_platform_reads_only_needed_columns(spark, sf0001):
    text = plan(jobs.daily_by_platform(spark, sf0001))
    schema = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schema and all("url" not in line and "model_score" not in line for line in schema)


@pytest.mark.parametrize("name", ["daily_by_platform", "daily_by_threshold", "above_threshold_pct",
                                  "platform_threshold_daily", "backlog_by_project"])
def test_stacked_series_scan_stories_once(spark, sf0001, name):
    assert scans(plan(getattr(jobs, name)(spark, sf0001)), "stories") == 1


def test_overview_scans_each_table_once(spark, sf0001):
    text = plan(overview_panels(jobs._stories(spark, sf0001), jobs._articles(spark, sf0001), jobs.DEFAULT_AS_OF))
    assert scans(text, "stories") == 1 and scans(text, "articles") == 1


@pytest.mark.parametrize("name", ["project_daily_panels", "event_digest", "delivery_funnel_by_project", "feed_health", "story_listing", "normalize_titles",
                                  "url_headlines", "relevance_title_model", "top_media_sources_by_project",
                                  "recent_articles_by_project", "sample_recent_stories_by_project"])
def test_no_python_udf(spark, sf0001, name):
    text = plan(getattr(jobs, name)(spark, sf0001))
    assert "Python" not in text and "ArrowEval" not in text


def test_per_project_top_k_limits_before_the_shuffle(spark, sf0001):
    from pyspark.sql import functions as F

    from newsfunnel.operators.common import top_keys

    articles = jobs._articles(spark, sf0001)
    keys = top_keys(articles, 100, [F.desc("publish_date")], "id", ["project_id"], ["publish_date"])
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        keys.explain()
    lines = out.getvalue().splitlines()
    window_exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(project_id" in line
                           and "id#" not in line.split("hashpartitioning(")[1].split(",")[1])
    # The partial group limit sits right below the window's exchange ...
    assert "WindowGroupLimit" in lines[window_exchange + 1] and "Partial" in lines[window_exchange + 1]
    # ... and copies are collapsed by a partial aggregate below the dedupe exchange.
    assert any("partial_first" in line for line in lines[window_exchange:])


@pytest.mark.parametrize("by_project", [False, True])
def test_large_top_k_limits_before_rows_meet(spark, sf0001, by_project):
    from pyspark.sql import functions as F

    from newsfunnel.operators.common import top_keys

    articles = jobs._articles(spark, sf0001)
    keys = top_keys(articles, 5000, [F.desc("publish_date")], "id", ["project_id"] if by_project else [], ["publish_date"])
    text = plan(keys)
    assert "SinglePartition" not in text
    if by_project:  # ranked in slices of a project, then over the project
        assert sum("_slice" in line and line.startswith("Arguments: hashpartitioning") for line in text.splitlines()) == 1
    else:
        assert "TakeOrderedAndProject" in text


def rows_scanned(spark, df) -> int:
    """Run `df` and add up the rows that its file scans gave."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        ran = df.select("*")
        ran.collect()
        leaves = ran._jdf.queryExecution().executedPlan().collectLeaves()
        return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_time_windows_skip_row_groups_of_ingested_tables(spark, scratch):
    import os

    from pyspark.sql import functions as F

    from newsfunnel import schemas

    # Made-up stories over 1,000 days, written in many small row groups.
    day = F.expr("timestamp_ntz'2021-05-07 00:00:00' + make_interval(0, 0, 0, cast(id % 1000 as int))")
    rows = spark.range(200_000).select(
        F.col("id").alias("stories_id"), F.lit(1).cast("long").alias("project_id"), F.lit("media-cloud").alias("source"),
        F.lit("u").alias("url"), F.lit(0.5).alias("model_score"), F.lit(True).alias("above_threshold"),
        *[day.alias(c) for c in ("published_date", "processed_date", "posted_date")])
    rows.write.parquet(os.path.join(scratch, "raw", "stories.parquet"))
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop.set("parquet.block.size", "65536")
    hadoop.set("parquet.page.size", "8192")
    try:
        jobs.ingest_stories(spark, os.path.join(scratch, "raw"), target=os.path.join(scratch, "stories.parquet"))
    finally:
        hadoop.unset("parquet.block.size")
        hadoop.unset("parquet.page.size")
    for name in ("stories_by_processed_day", "story_scope", "daily_by_platform", "project_stories"):
        got = getattr(jobs, name)(spark, scratch)
        assert not [c for c in got.columns if c.startswith("_")], name
        whole = name == "project_stories"
        assert (rows_scanned(spark, got) < 60_000) != whole, name
    assert jobs.story_scope(spark, scratch).columns == list(schemas.STORY_COLUMNS)
    assert jobs.story_scope(spark, scratch).count() == jobs.story_scope(spark, os.path.join(scratch, "raw")).count() > 0
