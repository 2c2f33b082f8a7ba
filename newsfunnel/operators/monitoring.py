"""Digests for reviewers and operators: events, feeds and the effect of changed project settings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsfunnel.functions.time import as_datetime, ntz_literal
from newsfunnel.operators.common import bounded_broadcast
from newsfunnel.schemas import PLATFORMS
from newsfunnel.session import stored


def event_digest(events: DataFrame, articles: DataFrame) -> DataFrame:
    """(id, project_id, is_relevant, articles, outlets, first_published, last_published, headline) per event.

    The headline is the title of the earliest published article that has one
    (undated ones last, ties to the smaller id).  Events without articles have
    zeros and NULLs.
    """
    named = articles.where(F.col("article_event_id").isNotNull()).select(
        "article_event_id", "id", "media_name", "publish_date", "title").distinct()
    lead = F.when(F.col("title").isNotNull(),
                  F.struct(F.col("publish_date").isNull().alias("undated"), "publish_date", "id", "title"))
    digest = named.groupBy(F.col("article_event_id").alias("id")).agg(
        F.count("*").alias("articles"), F.count_distinct("media_name").alias("outlets"),
        F.min("publish_date").alias("first_published"), F.max("publish_date").alias("last_published"),
        F.min(lead)["title"].alias("headline"))
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return events.select("id", "project_id", "is_relevant").join(digest, "id", "left").select(
        "id", "project_id", "is_relevant", count("articles"), count("outlets"),
        "first_published", "last_published", "headline")


def coverage_bursts(events: DataFrame, articles: DataFrame, quiet_days: int = 7) -> DataFrame:
    """(event_id, project_id, burst, started, ended, articles, outlets): each event's bursts of coverage, in order of time.

    A burst ends when more than `quiet_days` pass without an article.  Such a
    pause always lies between two days, so bursts are found over one row a day:
    an event with very many articles never meets in one task.  Undated articles
    are left out.
    """
    if quiet_days < 1:
        raise ValueError("quiet_days must be at least 1")
    day = F.to_date("publish_date").alias("day")
    # One row an article; read twice below.
    each = stored(articles.where("article_event_id is not null and publish_date is not null")
                  .groupBy(F.col("article_event_id").alias("event_id"), day, "media_name", "id")
                  .agg(F.min("publish_date").alias("first"), F.max("publish_date").alias("last")), "dated_articles")
    in_order = Window.partitionBy("event_id").orderBy("day")
    pause = F.col("first") > F.lag("last").over(in_order) + F.expr(f"interval {int(quiet_days)} days")
    days = (each.groupBy("event_id", "day").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .withColumn("starts", F.coalesce(pause, F.lit(True)).cast("long"))
            .select("event_id", "day", "first", "last", F.sum("starts").over(in_order).alias("burst")))
    named = each.select("event_id", "day", "media_name", F.col("id").isNotNull().cast("long").alias("articles"))
    bursts = named.join(days, ["event_id", "day"]).groupBy("event_id", "burst").agg(
        F.min("first").alias("started"), F.max("last").alias("ended"), F.sum("articles").alias("articles"),
        F.count_distinct("media_name").alias("outlets"))
    return bursts.join(events.select(F.col("id").alias("event_id"), "project_id"), "event_id").select(
        "event_id", "project_id", "burst", "started", "ended", "articles", "outlets")


def outlets_covering_together(articles: DataFrame, min_events: int = 3) -> DataFrame:
    """(outlet_a, outlet_b, events_a, events_b, events_together, lift) of outlets that share events more often than chance.

    Outlets with fewer than `min_events` events cannot share as many, so they
    are dropped before events are joined into pairs.  `lift` is the number of
    shared events over the one to expect if outlets chose events independently.
    """
    covered = articles.where("media_name is not null and article_event_id is not null").select(
        F.col("media_name").alias("outlet"), F.col("article_event_id").alias("event")).distinct().checkpoint()
    total = covered.agg(F.count_distinct("event")).first()[0]
    sizes = covered.groupBy("outlet").agg(F.count("*").alias("events")).where(F.col("events") >= min_events)
    frequent = covered.join(sizes, "outlet").checkpoint()
    left, right = (frequent.select("event", F.col("outlet").alias(f"outlet_{k}"), F.col("events").alias(f"events_{k}")) for k in "ab")
    pairs = left.join(right, "event").where("outlet_a < outlet_b").groupBy("outlet_a", "outlet_b", "events_a", "events_b").agg(
        F.count("*").alias("events_together"))
    lift = F.col("events_together") * F.lit(float(total)) / (F.col("events_a") * F.col("events_b"))
    return pairs.where(F.col("events_together") >= min_events).withColumn("lift", lift).where("lift > 1")


def feed_health(stories: DataFrame, catalog: DataFrame, now=None) -> DataFrame:
    """(project_id, platform, last_processed, recent, usual, change) for every catalog project and known platform.

    `recent` counts the stories of the last 7 days, `usual` is the weekly mean
    of the four weeks before, and `change` their ratio.  Stories processed
    after `now` are ignored.
    """
    now = as_datetime(now)
    at = F.col("processed_date")
    week, month = (ntz_literal(now - dt.timedelta(days=d)) for d in (7, 35))
    # Older stories only matter for the latest time: they share one key, and collapse before the shuffle.
    unique = (stories.where((at <= ntz_literal(now)) & F.col("source").isin(*PLATFORMS))
              .groupBy("project_id", F.col("source").alias("platform"), F.when(at > month, F.col("stories_id")).alias("story"))
              .agg(F.max(at).alias("last")))
    counts = unique.groupBy("project_id", "platform").agg(
        F.max("last").alias("last_processed"),
        F.count_if(F.col("story").isNotNull() & (F.col("last") > week)).alias("recent"),
        (F.count_if(F.col("story").isNotNull() & (F.col("last") <= week)) / 4).alias("usual"))
    feeds = catalog.select(F.col("id").alias("project_id")).distinct().withColumn(
        "platform", F.explode(F.array(*map(F.lit, PLATFORMS))))
    return feeds.join(counts, ["project_id", "platform"], "left").select(
        "project_id", "platform", "last_processed", F.coalesce("recent", F.lit(0)).alias("recent"),
        F.coalesce("usual", F.lit(0.0)).alias("usual"), F.try_divide("recent", "usual").alias("change"))


def catalog_change_impact(stories: DataFrame, history: DataFrame) -> DataFrame:
    """What the stories processed under each version of a project's settings yielded.

    (project_id, valid_from, valid_to, language_model_id, min_confidence,
    stories, above, below, posted, mean_score), from the versioned project
    table.  `posted` counts above-threshold stories only.
    """
    versions = history.select(F.col("id").alias("project_id"), "valid_from", "valid_to", "language_model_id", "min_confidence")
    unique = stories.where(F.col("processed_date").isNotNull()).select(
        "stories_id", "project_id", "processed_date", "above_threshold", "model_score",
        F.col("posted_date").isNotNull().alias("posted")).distinct()
    at, above = F.col("processed_date"), F.col("above_threshold")
    in_force = (at >= F.col("valid_from")) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    yielded = (unique.join(bounded_broadcast(versions.select("project_id", "valid_from", "valid_to")), "project_id").where(in_force)
               .groupBy("project_id", "valid_from").agg(
                   F.count("*").alias("stories"), F.count_if(above).alias("above"), F.count_if(~above).alias("below"),
                   F.count_if(above & F.col("posted")).alias("posted"), F.avg("model_score").alias("mean_score")))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("stories", "above", "below", "posted")]
    return versions.join(yielded, ["project_id", "valid_from"], "left").select(*versions.columns, *counts, "mean_score")
