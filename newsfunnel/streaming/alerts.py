"""Alerts kept current while tables stream in: stories never delivered and feeds that fell silent.

Both jobs keep small aggregates that don't depend on the order of rows: minima,
maxima and flags.  A row that is read late corrects what was reported before,
and repeated rows change nothing, so no keys have to be remembered to find
repeats.  Every micro-batch derives the alerts anew from the aggregates and
replaces the result table; a stopped job resumes from its checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsfunnel import schemas
from newsfunnel.functions.time import as_datetime, ntz_literal
from newsfunnel.operators.daily import known_platform
from newsfunnel.streaming.jobs import read_result, run_complete, table_stream


def delivery_facts(stories: DataFrame, links: DataFrame, articles: DataFrame) -> DataFrame:
    """What is known so far about each posted story, and about each article with its link.

    Stream-stream joins only report unmatched rows behind a watermark, after
    which late rows are lost.  Here an article and its link meet in one group
    instead, whichever comes first.
    """
    no_time, no_id = F.lit(None).cast("timestamp_ntz"), F.lit(None).cast("long")
    posted = stories.where("posted_date is not null").select(
        F.lit("story").alias("kind"), F.col("stories_id").alias("id"), "stories_id", "project_id", "posted_date",
        no_time.alias("created_at"), F.lit(False).alias("stored"), F.lit(False).alias("undated"))
    linked = links.where("stories_id is not null").select(
        F.lit("article").alias("kind"), F.col("article_id").alias("id"), "stories_id", no_id.alias("project_id"), no_time.alias("posted_date"),
        no_time.alias("created_at"), F.lit(False).alias("stored"), F.lit(False).alias("undated"))
    stored = articles.select(
        F.lit("article").alias("kind"), "id", no_id.alias("stories_id"), no_id.alias("project_id"), no_time.alias("posted_date"),
        "created_at", F.lit(True).alias("stored"), F.col("created_at").isNull().alias("undated"))
    return posted.unionByName(linked).unionByName(stored).groupBy("kind", "id").agg(
        F.max("stories_id").alias("stories_id"), F.max("project_id").alias("project_id"), F.max("posted_date").alias("posted_date"),
        F.min("created_at").alias("created_at"), F.max("stored").alias("stored"), F.max("undated").alias("undated"))


def late_deliveries(facts: DataFrame, wait_hours: float = 24, now=None) -> DataFrame:
    """(stories_id, project_id, posted_date, first_stored): posted stories without an article in time, of `delivery_facts`.

    A story is reported once `wait_hours` have passed since it was posted.  An
    article without a creation time counts as stored in time.  `now` defaults
    to the present.
    """
    arrived = facts.where((F.col("kind") == "story") | (F.col("stored") & F.col("stories_id").isNotNull()))
    found = arrived.groupBy("stories_id").agg(
        F.max("project_id").alias("project_id"), F.max("posted_date").alias("posted_date"),
        F.min("created_at").alias("first_stored"), F.max("undated").alias("undated"))
    deadline = F.col("posted_date") + F.expr(f"interval '{float(wait_hours) * 3600:.6f}' second")
    in_time = F.col("undated") | F.coalesce(F.col("first_stored") <= deadline, F.lit(False))
    return found.where((deadline <= ntz_literal(as_datetime(now))) & ~in_time).select("stories_id", "project_id", "posted_date", "first_stored")


def delivery_reconciliation_stream(spark: SparkSession, tables_dir: str, out_dir: str, wait_hours: float = 24, now=None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Read stories, links and articles as streams and keep the late deliveries current in `out_dir`."""
    tables = {"stories": schemas.STORIES, "article_stories": schemas.ARTICLE_STORIES, "articles": schemas.ARTICLES}
    facts = delivery_facts(*(table_stream(spark, tables_dir, name, schema, max_files_per_trigger) for name, schema in tables.items()))
    run_complete(facts, out_dir, finish=lambda df: late_deliveries(df, wait_hours, now)).awaitTermination()
    return read_result(spark, out_dir)


def feed_days(stories: DataFrame, now=None) -> DataFrame:
    """(project_id, platform, day, first, last): the first and last story that each feed processed on a day, up to `now`.

    A silence lasts longer than a day, so it always lies between the last story
    of one day and the first of a later one: other stories need no place in the state.
    """
    at = F.col("processed_date")
    kept = stories.where(at.isNotNull() & F.col("project_id").isNotNull() & known_platform())
    if now is not None:
        kept = kept.where(at <= ntz_literal(as_datetime(now)))
    return kept.groupBy("project_id", F.col("source").alias("platform"), F.to_date(at).alias("day")).agg(F.min(at).alias("first"), F.max(at).alias("last"))


def silences(days: DataFrame, silent_days: float = 3, now=None) -> DataFrame:
    """(project_id, platform, silent_since, alert_at, resumed_at): times over `silent_days` without a story, of `feed_days`.

    resumed_at is NULL while a feed is silent.  `now` defaults to the present;
    the time before a feed's first story is no silence.
    """
    if silent_days < 1:
        raise ValueError("silent_days must be at least 1")
    now = ntz_literal(as_datetime(now))
    following = F.lead("first").over(Window.partitionBy("project_id", "platform").orderBy("day"))
    alert = F.col("last") + F.expr(f"interval '{float(silent_days) * 86400:.6f}' second")
    return (days.where(F.col("first") <= now).withColumn("resumed_at", following).withColumn("alert_at", alert)
            .where(F.coalesce("resumed_at", now) > F.col("alert_at"))
            .select("project_id", "platform", F.col("last").alias("silent_since"), "alert_at", "resumed_at"))


def feed_alerts_stream(spark: SparkSession, tables_dir: str, out_dir: str, silent_days: float = 3, now: dt.datetime | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Read stories as a stream and keep the silences of all feeds current in `out_dir`."""
    days = feed_days(table_stream(spark, tables_dir, "stories", schemas.STORIES, max_files_per_trigger), now)
    run_complete(days, out_dir, finish=lambda df: silences(df, silent_days, now)).awaitTermination()
    return read_result(spark, out_dir)
