"""Streams: the final counts equal the batch counts, also across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow.parquet as pq
import pytest

from newsfunnel import jobs
from newsfunnel.reference_sql import reference_sql
from newsfunnel.streaming import alerts
from newsfunnel.streaming import jobs as streams
from tests.compare import assert_same, duck


def split_table(src: str, folder: str, parts: int, first: int) -> list:
    """Write the first `first` of `parts` row slices of a table as files in `folder`; return the rest."""
    table = pq.read_table(src)
    size = -(-table.num_rows // parts)
    slices = [table.slice(i * size, size) for i in range(parts)]
    os.makedirs(folder, exist_ok=True)
    for i, piece in enumerate(slices[:first]):
        pq.write_table(piece, os.path.join(folder, f"part-{i:05d}.parquet"))
        time.sleep(0.01)
    return list(enumerate(slices))[first:]


def write_rest(folder: str, rest) -> None:
    for i, piece in rest:
        pq.write_table(piece, os.path.join(folder, f"part-{i:05d}.parquet"))
        time.sleep(0.01)


STREAMS = {
    "stream_daily_by_platform": ("stories", streams.daily_by_platform_stream),
    "stream_daily_by_threshold": ("stories", streams.daily_by_threshold_stream),
    "stream_backlog_counts": ("stories", streams.backlog_counts_stream),
    "stream_events_by_creation_day": ("articles", streams.events_by_creation_day_stream),
    "stream_articles_by_creation_day": ("articles", streams.articles_by_creation_day_stream),
    "stream_relevance_counts": ("article_events", streams.relevance_counts_stream),
    "stream_story_dedupe": ("stories", streams.story_dedupe_stream),
}


def test_overview_stream_survives_restart(spark, sf0001, scratch):
    tables = os.path.join(scratch, "tables")
    rest_s = split_table(os.path.join(sf0001, "stories.parquet"), os.path.join(tables, "stories.parquet"), 3, 1)
    rest_a = split_table(os.path.join(sf0001, "articles.parquet"), os.path.join(tables, "articles.parquet"), 3, 1)
    out = os.path.join(scratch, "out")
    streams.overview_stream(spark, tables, out, max_files_per_trigger=1)
    write_rest(os.path.join(tables, "stories.parquet"), rest_s)
    write_rest(os.path.join(tables, "articles.parquet"), rest_a)
    result = streams.overview_stream(spark, tables, out, max_files_per_trigger=1)
    sql = reference_sql()["stream_overview_report"]
    assert_same(result.collect(), duck(sf0001).execute(sql).fetchall(), "stream_overview_report")


def test_failed_micro_batch_is_redone_exactly(spark, sf0001, scratch):
    tables = os.path.join(scratch, "tables")
    folder = os.path.join(tables, "stories.parquet")
    rest = split_table(os.path.join(sf0001, "stories.parquet"), folder, parts=4, first=4)
    assert rest == []
    out = os.path.join(scratch, "out")
    calls = {"n": 0}

    def fail_on_second_batch(df):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("simulated failure while writing a micro-batch")
        return df

    stream = streams.table_stream(spark, tables, "stories", streams.schemas.STORIES, max_files_per_trigger=1)
    query = streams.run_complete(streams.daily_by_platform_counts(stream), out, finish=fail_on_second_batch)
    with pytest.raises(Exception):
        query.awaitTermination()
    # Restart on the same checkpoint: the failed batch is planned again and the
    # result table ends equal to the batch count.
    stream = streams.table_stream(spark, tables, "stories", streams.schemas.STORIES, max_files_per_trigger=1)
    streams.run_complete(streams.daily_by_platform_counts(stream), out).awaitTermination()
    result = streams.read_result(spark, out)
    sql = reference_sql()["stream_daily_by_platform"]
    assert_same(result.collect(), duck(sf0001).execute(sql).fetchall(), "restart after failure")


def test_continuous_counter_picks_up_new_files(spark, sf0001, scratch):
    tables = os.path.join(scratch, "tables")
    folder = os.path.join(tables, "article_events.parquet")
    rest = split_table(os.path.join(sf0001, "article_events.parquet"), folder, parts=2, first=1)
    out = os.path.join(scratch, "out")
    query = streams.start_stream(spark, "relevance_counts", tables, out, processing_time="1 second")
    try:
        query.processAllAvailable()
        write_rest(folder, rest)
        query.processAllAvailable()
    finally:
        query.stop()
    result = streams.read_result(spark, out)
    sql = reference_sql()["stream_relevance_counts"]
    assert_same(result.collect(), duck(sf0001).execute(sql).fetchall(), "continuous relevance counts")


def test_bounded_state_counter_is_exact_within_its_lateness(spark, sf0001, scratch):
    tables = os.path.join(scratch, "tables")
    folder = os.path.join(tables, "stories.parquet")
    rest = split_table(os.path.join(sf0001, "stories.parquet"), folder, parts=3, first=1)
    out = os.path.join(scratch, "out")
    stream = streams.table_stream(spark, tables, "stories", streams.schemas.STORIES, max_files_per_trigger=1)
    # Generous bound: longer than the data's whole time span, so nothing is dropped.
    counts = streams.daily_by_platform_counts(stream, max_lateness="3650 days")
    streams.run_complete(counts, out).awaitTermination()
    write_rest(folder, rest)
    stream = streams.table_stream(spark, tables, "stories", streams.schemas.STORIES, max_files_per_trigger=1)
    streams.run_complete(streams.daily_by_platform_counts(stream, max_lateness="3650 days"), out).awaitTermination()
    result = streams.read_result(spark, out)
    sql = reference_sql()["stream_daily_by_platform"]
    assert_same(result.collect(), duck(sf0001).execute(sql).fetchall(), "bounded-state counter")


def test_failed_write_leaves_the_old_result(spark, sf0001, scratch):
    from pyspark.sql import functions as F

    tables = os.path.join(scratch, "tables")
    split_table(os.path.join(sf0001, "stories.parquet"), os.path.join(tables, "stories.parquet"), parts=2, first=2)
    out = os.path.join(scratch, "out")
    seen = []

    def break_second_write(df):
        seen.append(df.count())
        if len(seen) == 1:
            return df
        # Made up: a row whose value cannot be computed, so that the write itself fails.
        return df.withColumn("stories", F.when(F.col("platform") == "newscatcher", F.raise_error("broken").cast("long"))
                             .otherwise(F.col("stories")))

    stream = streams.table_stream(spark, tables, "stories", streams.schemas.STORIES, max_files_per_trigger=1)
    query = streams.run_complete(streams.daily_by_platform_counts(stream), out, finish=break_second_write)
    with pytest.raises(Exception):
        query.awaitTermination()
    assert len(seen) == 2 and streams.read_result(spark, out).count() == seen[0] > 0


def test_backlog_is_read_in_steps_with_state_on_disk(spark, sf0001, scratch):
    tables = os.path.join(scratch, "tables")
    events = spark.read.parquet(os.path.join(sf0001, "article_events.parquet"))
    files = streams.FILES_PER_BATCH + 1
    events.repartitionByRange(files, "id").write.parquet(os.path.join(tables, "article_events.parquet"))
    written = len([f for f in os.listdir(os.path.join(tables, "article_events.parquet")) if f.endswith(".parquet")])
    query = streams.start_stream(spark, "relevance_counts", tables, os.path.join(scratch, "out"), processing_time="1 second")
    try:
        query.processAllAvailable()
        progress = [p for p in query.recentProgress if p.numInputRows]
    finally:
        query.stop()
    assert len(progress) == -(-written // streams.FILES_PER_BATCH)
    assert any("rocksdb" in name.lower() for name in progress[-1].stateOperators[0].customMetrics)


@pytest.mark.parametrize("name,tables", [("stream_delivery_reconciliation", ["stories", "article_stories", "articles"]),
                                         ("stream_feed_alerts", ["stories"])])
def test_alerts_are_raised_early_and_corrected_by_late_rows(spark, sf0001, scratch, name, tables):
    where, out, rest = os.path.join(scratch, "tables"), os.path.join(scratch, "out"), {}
    for table in tables:
        folder = os.path.join(where, f"{table}.parquet")
        left = split_table(os.path.join(sf0001, f"{table}.parquet"), folder, parts=4, first=4)
        # The third part arrives last, so that its rows are late.
        os.rename(os.path.join(folder, "part-00002.parquet"), os.path.join(scratch, f"{table}-late"))
        rest[folder] = os.path.join(scratch, f"{table}-late")
        assert not left
    job = getattr(jobs, name)
    early = {tuple(r) for r in job(spark, where, out).collect()}
    for folder, late in rest.items():
        os.rename(late, os.path.join(folder, "part-00009.parquet"))
        os.utime(os.path.join(folder, "part-00009.parquet"))
    found = job(spark, where, out).collect()
    assert_same(found, duck(sf0001).execute(reference_sql()[name]).fetchall(), name)
    assert early and early - {tuple(r) for r in found}, "late rows must take back some alerts"


def test_silences_of_a_feed(spark):
    at = lambda day, hour=0: dt.datetime(2024, 1, day, hour)
    stories = spark.createDataFrame(
        [(i, 1, "media-cloud", t) for i, t in enumerate([at(9, 1), at(2), at(5), at(5), at(1, 23), at(20), at(9), None])]
        + [(50, 1, "other", at(7)), (51, 2, "newscatcher", at(19, 13))], "stories_id long, project_id long, source string, processed_date timestamp_ntz")
    now = at(22, 12)
    found = alerts.silences(alerts.feed_days(stories, now), 3, now).orderBy("silent_since").collect()
    assert [tuple(r) for r in found] == [(1, "media-cloud", at(5), at(8), at(9)), (1, "media-cloud", at(9, 1), at(12, 1), at(20))]
    later = alerts.silences(alerts.feed_days(stories, at(23, 1)), 3, at(23, 1)).where("resumed_at is null").orderBy("project_id").collect()
    assert [tuple(r) for r in later] == [(1, "media-cloud", at(20), at(23), None), (2, "newscatcher", at(19, 13), at(22, 13), None)]
