"""Article events that report the same news, though reviewers or projects hold them as several."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsfunnel.functions.text import clean_title
from newsfunnel.operators.common import bounded_broadcast
from newsfunnel.operators.components import components
from newsfunnel.session import stored


def same_news(events: DataFrame, articles: DataFrame, within: str, hours: int = 24) -> DataFrame:
    """(id, root) for the events that share news with others; root is the smallest event id of the group.

    Two events with the same value of the column `within` (NULL is a value
    too) share news if each has an article with the same clean title,
    published at most `hours` apart, or if other events connect them so.

    Articles of one title are never paired up.  Those that follow each other
    without a longer pause belong together, so each event only needs a link to
    the smallest event of that run.  Runs are found over one row a day, as all
    articles of a day are close enough: `hours` must be at least 24.
    """
    if hours < 24:
        raise ValueError("hours must be at least 24")
    titled = articles.where("article_event_id is not null and publish_date is not null").select(
        F.col("article_event_id").alias("id"), clean_title("title").alias("title"), "publish_date").where("title <> ''")
    seen = stored(titled.join(events.select("id", F.col(within).alias("area")), "id")
                  .groupBy("area", "title", F.to_date("publish_date").alias("day"), "id")
                  .agg(F.min("publish_date").alias("first"), F.max("publish_date").alias("last")), "titles_of_events")

    in_order = Window.partitionBy("area", "title").orderBy("day")
    pause = F.col("first") > F.lag("last").over(in_order) + F.expr(f"interval {int(hours)} hours")
    days = (seen.groupBy("area", "title", "day").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.min("id").alias("least"))
            .withColumn("starts", F.coalesce(pause, F.lit(True)).cast("long")).withColumn("run", F.sum("starts").over(in_order))
            .select(F.col("area").alias("day_area"), F.col("title").alias("day_title"), F.col("day").alias("run_day"),
                    F.min("least").over(Window.partitionBy("area", "title", "run")).alias("root")))
    days = stored(days, "runs_of_titles")
    same_day = (seen["title"] == days["day_title"]) & (seen["day"] == days["run_day"]) & seen["area"].eqNullSafe(days["day_area"])
    links = seen.join(days, same_day).where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b"))
    return components(links).withColumnRenamed("node", "id")


def duplicate_events(events: DataFrame, articles: DataFrame) -> DataFrame:
    """(id, project_id, is_relevant, group_id, group_events, group_verdict, disputed) per event.

    A group holds the events of one project that report the same news.
    `group_verdict` is the verdict that its judged events share, and `disputed`
    says that they differ.  An event that shares no news is its own group.
    """
    events = events.select("id", "project_id", "is_relevant")
    grouped = stored(events.join(same_news(events, articles, "project_id"), "id", "left")
                     .select(*events.columns, F.coalesce("root", "id").alias("group_id")), "grouped_events")
    some, every = F.bool_or("is_relevant"), F.bool_and("is_relevant")
    verdicts = stored(grouped.groupBy("group_id").agg(
        F.count("*").alias("group_events"), F.when(some == every, some).alias("group_verdict"),
        F.coalesce(some != every, F.lit(False)).alias("disputed")), "group_verdicts")
    return grouped.join(verdicts, "group_id").select(*events.columns, "group_id", "group_events", "group_verdict", "disputed")


def monthly_incidents_by_country(events: DataFrame, articles: DataFrame, catalog: DataFrame) -> DataFrame:
    """(country, month, incidents, events, articles, outlets): relevant incidents of each country and month.

    An incident is all relevant events of a country, from any catalog project,
    that report the same news.  It counts in the month in which its first
    article was stored; without any such time it is left out.
    """
    countries = bounded_broadcast(catalog.select(F.col("id").alias("project_id"), "country").distinct())
    relevant = stored(events.where("is_relevant").join(countries, "project_id").select("id", "country"), "relevant_events")
    incidents = relevant.join(same_news(relevant, articles, "country"), "id", "left").select(
        F.col("id").alias("article_event_id"), "country", F.coalesce("root", "id").alias("incident"))
    held = stored(articles.select("id", "article_event_id", "media_name", "created_at").distinct()
                  .join(stored(incidents, "incidents"), "article_event_id"), "incident_articles")
    months = stored(held.groupBy("incident").agg(F.trunc(F.to_date(F.min("created_at")), "month").alias("month"))
                    .where("month is not null"), "incident_months")
    return held.join(months, "incident").groupBy("country", "month").agg(
        F.count_distinct("incident").alias("incidents"), F.count_distinct("article_event_id").alias("events"),
        F.count_distinct("id").alias("articles"), F.count_distinct("media_name").alias("outlets"))
