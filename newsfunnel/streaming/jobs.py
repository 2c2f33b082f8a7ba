"""Running counters over the story, article and article-event streams.

Each job reads its table folder as a file stream (oldest files first), drops
repeated row keys with streaming deduplication state (a repeat is ignored
however late it arrives), and maintains a grouped count in complete mode.
Every micro-batch replaces the result table with the full current counts; the
old result stays readable until the new one is complete (`read_result`).
Progress and state live in the checkpoint folder, so a stopped or failed job
resumes where it left off without losing or double counting rows; a re-run
micro-batch gives the same result.

By default there is no watermark: rows that arrive days late still count in
their own day, which a watermark would drop, and the state keeps every key
seen; RocksDB holds it on local disk of the executors with incremental
checkpoints.  Counters keyed on a time column
accept `max_lateness` (for example "30 days") to bound that state instead:
repeats are then dropped only within the watermark, and rows whose time is
older than the watermark when they arrive are no longer counted.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from newsfunnel import schemas
from newsfunnel.operators.daily import known_platform, threshold_label
from newsfunnel.operators.delivery import delivery_category
from newsfunnel.session import STATE_CONF
from newsfunnel.sources.tables import conform
from newsfunnel.sources.versions import VersionedTable, locate

#: Input files that one micro-batch takes, so that a large backlog is read in steps.
FILES_PER_BATCH = 200


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, whatever the session's own setting is."""
    before = {key: spark.conf.get(key, None) for key in STATE_CONF}
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def read_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest complete result of the counter that writes to `out_dir`."""
    return VersionedTable(spark, os.path.join(out_dir, "result")).read()


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the Parquet files of `folder` (optionally only names matching `file_glob`)."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger or FILES_PER_BATCH)))
    return conform(reader.parquet(folder), schema, keep_extra=False)


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of table `name` stored as `<tables_dir>/<name>.parquet` (a file or a folder of files)."""
    file_name = f"{name}.parquet"
    path = os.path.join(tables_dir, file_name)
    # A file stream needs a folder: a table stored as one file is streamed from
    # its parent folder with a file-name filter.
    files, found = locate(spark, path)
    if files.getFileStatus(found).isFile():
        return read_stream(spark, tables_dir, schema, file_name, max_files_per_trigger)
    return read_stream(spark, path, schema, None, max_files_per_trigger)


def run_complete(counts: DataFrame, out_dir: str, finish: Callable[[DataFrame], DataFrame] | None = None,
                 available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Maintain `out_dir/result` as the full current aggregate (complete mode).

    `finish` post-processes each complete result before it is written (for
    example a per-group top-k, which a streaming aggregate cannot express).
    """
    result = VersionedTable(counts.sparkSession, os.path.join(out_dir, "result"))

    def write(batch: DataFrame, batch_id: int) -> None:
        result.replace(finish(batch) if finish else batch)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write).option(
        "checkpointLocation", os.path.join(out_dir, "checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    with state_on_disk(counts.sparkSession):
        return writer.start()


def _finish(spark: SparkSession, query: StreamingQuery, out_dir: str) -> DataFrame:
    query.awaitTermination()
    return read_result(spark, out_dir)


# ---------------------------------------------------------------- stream definitions

def unique_keys(df: DataFrame, keys: list[str], time_col: str, max_lateness: str | None = None) -> DataFrame:
    """Drop repeated keys: for ever (exact), or within a watermark of `max_lateness` on `time_col`.

    Watermarks need a zoned timestamp, so the wall-clock time is cast for the
    watermark only; the counted day still comes from the original column.
    """
    if max_lateness is None:
        return df.dropDuplicates(keys)
    timed = df.withColumn("_event_time", F.col(time_col).cast("timestamp")).withWatermark("_event_time", max_lateness)
    return timed.dropDuplicatesWithinWatermark(keys).drop("_event_time")


def daily_by_platform_counts(stories: DataFrame, max_lateness: str | None = None) -> DataFrame:
    """(day, platform, stories) by processing day for the known platforms, each story once."""
    kept = stories.where(F.col("processed_date").isNotNull() & known_platform())
    unique = unique_keys(kept.select("stories_id", "processed_date", "source"), ["stories_id"], "processed_date",
                         max_lateness)
    return unique.groupBy(F.to_date("processed_date").alias("day"), F.col("source").alias("platform")).agg(
        F.count(F.lit(1)).alias("stories"))


def daily_by_threshold_counts(stories: DataFrame, max_lateness: str | None = None) -> DataFrame:
    """(day, threshold, stories) by processing day; NULL verdicts are dropped."""
    kept = stories.where(F.col("processed_date").isNotNull() & F.col("above_threshold").isNotNull())
    unique = unique_keys(kept.select("stories_id", "processed_date", "above_threshold"), ["stories_id"],
                         "processed_date", max_lateness)
    return unique.groupBy(F.to_date("processed_date").alias("day"), threshold_label().alias("threshold")).agg(
        F.count(F.lit(1)).alias("stories"))


def backlog_counts(stories: DataFrame) -> DataFrame:
    """(project_id, unposted_above, posted_above, below), each story once."""
    unique = stories.select("stories_id", "project_id", "above_threshold", "posted_date").dropDuplicates(
        ["stories_id"])
    category = delivery_category()
    return unique.groupBy("project_id").agg(
        *[F.count_if(category == F.lit(c)).cast("long").alias(c) for c in ("unposted_above", "posted_above", "below")]
    )


def events_by_creation_day_counts(articles: DataFrame, max_lateness: str | None = None) -> DataFrame:
    """(day, unique_event_count): distinct non-NULL events among each day's articles.

    Deduplicating (day, event) keeps one (day, NULL) pair for days with
    event-less articles, so such a day still appears with a count of 0.
    """
    kept = articles.where(F.col("created_at").isNotNull()).select(
        F.to_date("created_at").alias("day"), "article_event_id", "created_at")
    unique = unique_keys(kept, ["day", "article_event_id"], "created_at", max_lateness).drop("created_at")
    return unique.groupBy("day").agg(F.count("article_event_id").alias("unique_event_count"))


def articles_by_creation_day_counts(articles: DataFrame, max_lateness: str | None = None) -> DataFrame:
    """(project_id, day, stories): distinct articles per project and creation day."""
    kept = articles.where(F.col("created_at").isNotNull()).select("id", "project_id", "created_at")
    unique = unique_keys(kept, ["id"], "created_at", max_lateness)
    return unique.groupBy("project_id", F.to_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("stories"))


def outlet_counts(articles: DataFrame) -> DataFrame:
    """(project_id, media_name, story_count): distinct articles per outlet."""
    unique = articles.select("id", "project_id", "media_name").dropDuplicates(["id"])
    return unique.groupBy("project_id", "media_name").agg(F.count(F.lit(1)).alias("story_count"))


def top_outlets(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k largest outlets per project of a complete outlet count."""
    window = Window.partitionBy("project_id").orderBy(F.desc("story_count"), F.asc_nulls_last("media_name"))
    return counts.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") <= k).drop("_rank")


def story_panel_counts(stories: DataFrame) -> DataFrame:
    """(panel, day, series, value) of the overview's story panels, all days, each story once."""
    from newsfunnel.plans.panels import STORY_PANEL_COLUMNS, story_panel_entries

    unique = stories.select(*STORY_PANEL_COLUMNS).dropDuplicates(["stories_id"])
    entries = story_panel_entries(days=None, posted_above_only=True)
    exploded = unique.select(F.explode(F.array(*entries)).alias("e")).where(F.col("e").isNotNull())
    return exploded.groupBy(F.col("e.panel").alias("panel"), F.col("e.day").alias("day"),
                            F.col("e.series").alias("series")).agg(F.count(F.lit(1)).alias("value"))


def relevance_counts(events: DataFrame) -> DataFrame:
    """(project_id, yes_count, no_count, null_count), each event once."""
    unique = events.select("id", "project_id", "is_relevant").dropDuplicates(["id"])
    v = F.col("is_relevant")
    return unique.groupBy("project_id").agg(
        F.count_if(v.eqNullSafe(True)).cast("long").alias("yes_count"),
        F.count_if(v.eqNullSafe(False)).cast("long").alias("no_count"),
        F.count_if(v.isNull()).cast("long").alias("null_count"),
    )


# ---------------------------------------------------------------- runnable jobs

def daily_by_platform_stream(spark, tables_dir, out_dir, max_files_per_trigger=None):
    stream = table_stream(spark, tables_dir, "stories", schemas.STORIES, max_files_per_trigger)
    return _finish(spark, run_complete(daily_by_platform_counts(stream), out_dir), out_dir)


def daily_by_threshold_stream(spark, tables_dir, out_dir, max_files_per_trigger=None):
    stream = table_stream(spark, tables_dir, "stories", schemas.STORIES, max_files_per_trigger)
    return _finish(spark, run_complete(daily_by_threshold_counts(stream), out_dir), out_dir)


def backlog_counts_stream(spark, tables_dir, out_dir, max_files_per_trigger=None):
    stream = table_stream(spark, tables_dir, "stories", schemas.STORIES, max_files_per_trigger)
    return _finish(spark, run_complete(backlog_counts(stream), out_dir), out_dir)


def events_by_creation_day_stream(spark, tables_dir, out_dir, max_files_per_trigger=None):
    stream = table_stream(spark, tables_dir, "articles", schemas.ARTICLES, max_files_per_trigger)
    return _finish(spark, run_complete(events_by_creation_day_counts(stream), out_dir), out_dir)


def articles_by_creation_day_stream(spark, tables_dir, out_dir, max_files_per_trigger=None):
    stream = table_stream(spark, tables_dir, "articles", schemas.ARTICLES, max_files_per_trigger)
    return _finish(spark, run_complete(articles_by_creation_day_counts(stream), out_dir), out_dir)


def top_media_sources_stream(spark, tables_dir, out_dir, k=10, max_files_per_trigger=None):
    stream = table_stream(spark, tables_dir, "articles", schemas.ARTICLES, max_files_per_trigger)
    query = run_complete(outlet_counts(stream), out_dir, finish=lambda df: top_outlets(df, k))
    return _finish(spark, query, out_dir)


def relevance_counts_stream(spark, tables_dir, out_dir, max_files_per_trigger=None):
    stream = table_stream(spark, tables_dir, "article_events", schemas.ARTICLE_EVENTS, max_files_per_trigger)
    return _finish(spark, run_complete(relevance_counts(stream), out_dir), out_dir)


def overview_stream(spark, tables_dir, out_dir, max_files_per_trigger=None):
    """The overview panels kept current: one stream over stories, one over articles.

    Each maintains its own result table (`stories/result`, `events/result`);
    the returned DataFrame reads both.  Days are not windowed: a reader
    filters the days it shows.
    """
    stories = table_stream(spark, tables_dir, "stories", schemas.STORIES, max_files_per_trigger)
    articles = table_stream(spark, tables_dir, "articles", schemas.ARTICLES, max_files_per_trigger)
    story_out, event_out = os.path.join(out_dir, "stories"), os.path.join(out_dir, "events")
    events = events_by_creation_day_counts(articles).select(
        F.lit("events").alias("panel"), "day", F.lit("events").alias("series"),
        F.col("unique_event_count").alias("value"))
    queries = [run_complete(story_panel_counts(stories), story_out), run_complete(events, event_out)]
    for query in queries:
        query.awaitTermination()
    return read_result(spark, story_out).unionByName(read_result(spark, event_out))


def start_story_dedupe(spark, tables_dir, out_dir, max_files_per_trigger=None, available_now=True,
                       processing_time: str = "1 minute") -> StreamingQuery:
    """Start appending each story once to `out_dir/stories` (exactly once through the file sink's log).

    With available_now the query stops when the files present are done;
    otherwise it keeps checking for new files every `processing_time`.
    """
    stream = table_stream(spark, tables_dir, "stories", schemas.STORIES, max_files_per_trigger)
    writer = stream.dropDuplicates(["stories_id"]).writeStream.outputMode("append").format("parquet").option(
        "path", os.path.join(out_dir, "stories")).option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    with state_on_disk(spark):
        return writer.start()


def story_dedupe_stream(spark, tables_dir, out_dir, max_files_per_trigger=None):
    """Append the stories present now to the clean table and return the table."""
    start_story_dedupe(spark, tables_dir, out_dir, max_files_per_trigger).awaitTermination()
    return spark.read.parquet(os.path.join(out_dir, "stories")).select(*schemas.STORIES.fieldNames())


# Counters that can run continuously: name -> (table, schema, counts builder, finish step).
COUNTERS = {
    "daily_by_platform": ("stories", schemas.STORIES, daily_by_platform_counts, None),
    "daily_by_threshold": ("stories", schemas.STORIES, daily_by_threshold_counts, None),
    "backlog_counts": ("stories", schemas.STORIES, backlog_counts, None),
    "story_panels": ("stories", schemas.STORIES, story_panel_counts, None),
    "events_by_creation_day": ("articles", schemas.ARTICLES, events_by_creation_day_counts, None),
    "articles_by_creation_day": ("articles", schemas.ARTICLES, articles_by_creation_day_counts, None),
    "top_media_sources": ("articles", schemas.ARTICLES, outlet_counts, top_outlets),
    "relevance_counts": ("article_events", schemas.ARTICLE_EVENTS, relevance_counts, None),
}


def start_stream(spark: SparkSession, counter: str, tables_dir: str, out_dir: str,
                 processing_time: str = "1 minute", max_files_per_trigger: int | None = None,
                 max_lateness: str | None = None) -> StreamingQuery:
    """Start one counter as a long-running query that checks for new files every `processing_time`.

    The result table `out_dir/result` is replaced after every micro-batch;
    stop the returned query to end it, and start it again with the same
    `out_dir` to resume where it stopped.  `max_lateness` bounds the
    deduplication state of the counters keyed on a time column.
    """
    import inspect

    table, schema, build, finish = COUNTERS[counter]
    if max_lateness is not None and "max_lateness" not in inspect.signature(build).parameters:
        raise ValueError(f"{counter} has no time key to bound its state; run it without max_lateness")
    stream = table_stream(spark, tables_dir, table, schema, max_files_per_trigger)
    counts = build(stream, max_lateness) if max_lateness is not None else build(stream)
    return run_complete(counts, out_dir, finish=finish, available_now=False, processing_time=processing_time)
