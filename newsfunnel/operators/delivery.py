"""Delivery counts: how many above-threshold stories were posted, how many wait.

unposted_above: above_threshold true and never posted; posted_above: true and
posted; below: above_threshold false.  Stories with a NULL verdict count
nowhere.  All time, each stories_id once.  The three counts come from one
grouped scan with the category as a grouping key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsfunnel.functions.ratio import half_even_percent
from newsfunnel.functions.time import in_window
from newsfunnel.operators.common import distinct_count, project_filter

CATEGORIES = ("unposted_above", "posted_above", "below")


def delivery_category() -> Column:
    above = F.col("above_threshold")
    posted = F.col("posted_date").isNotNull()
    return (
        F.when(above & ~posted, F.lit("unposted_above"))
        .when(above & posted, F.lit("posted_above"))
        .when(~above, F.lit("below"))
    )


def _category_counts(stories: DataFrame, keys: list[str]) -> DataFrame:
    # The NULL category is kept as a group so that a project whose stories all
    # lack a verdict still gets a row (of zeros) without a join.
    categorised = stories.select(*keys, "stories_id", delivery_category().alias("category"))
    return distinct_count(categorised, [*keys, "category"], "stories_id", "n")


def _pivot(counts: DataFrame, keys: list[str]) -> DataFrame:
    sums = [
        F.coalesce(F.sum(F.when(F.col("category") == c, F.col("n"))), F.lit(0)).cast("long").alias(c)
        for c in CATEGORIES
    ]
    grouped = counts.groupBy(*keys).agg(*sums) if keys else counts.agg(*sums)
    return grouped


def with_above_threshold_pct(counts: DataFrame) -> DataFrame:
    """Add 100 * (unposted_above + posted_above) / below, two decimals, ties to even; 100 when below is 0.

    The ratio divides by the below-threshold count, not by the total, so it
    can exceed 100.
    """
    return counts.withColumn(
        "above_threshold_pct",
        half_even_percent(F.col("unposted_above") + F.col("posted_above"), F.col("below")),
    )


def delivery_counts(stories: DataFrame, project_id: int | None = None, days: int | None = None,
                    as_of=None, window_col: str = "processed_date") -> DataFrame:
    """One row (unposted_above, posted_above, below), 0s on empty input.

    All time by default; with `days`, only stories whose `window_col` is in
    the look-back window.  Windowing on posted_date leaves no unposted story,
    so that backlog is always 0; processed_date is the useful column.
    """
    scoped = project_filter(stories, project_id)
    if days is not None:
        scoped = scoped.where(in_window(scoped, window_col, as_of, days))
    return _pivot(_category_counts(scoped, []), [])


def unposted_above_count(stories: DataFrame, project_id: int | None = None, days: int | None = None,
                         as_of=None, window_col: str = "processed_date") -> DataFrame:
    """Delivery backlog: above-threshold stories never posted (optionally within a look-back window)."""
    waiting = stories.where(F.col("above_threshold") & F.col("posted_date").isNull())
    return delivery_counts(waiting, project_id, days, as_of, window_col).select("unposted_above")


def posted_above_count(stories: DataFrame, project_id: int | None = None) -> DataFrame:
    """Above-threshold stories that were posted."""
    posted = stories.where(F.col("above_threshold") & F.col("posted_date").isNotNull())
    return delivery_counts(posted, project_id).select("posted_above")


def below_count(stories: DataFrame, project_id: int | None = None) -> DataFrame:
    """Below-threshold stories, posted or not."""
    return delivery_counts(stories.where(~F.col("above_threshold")), project_id).select("below")


def above_threshold_pct(stories: DataFrame, project_id: int | None = None) -> DataFrame:
    """One row with the above-to-below ratio as a percentage."""
    judged = stories.where(F.col("above_threshold").isNotNull())
    return with_above_threshold_pct(delivery_counts(judged, project_id)).select("above_threshold_pct")


def backlog_by_project(stories: DataFrame) -> DataFrame:
    """Delivery counts and ratio for every project that has stories."""
    return with_above_threshold_pct(_pivot(_category_counts(stories, ["project_id"]), ["project_id"]))


def delivery_lag_by_project(stories: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """How long posted stories waited between classification and posting, per project.

    (project_id, posted, lag_p50_hours, lag_p90_hours, lag_max_hours, late_share):
    over distinct posted stories with a processing time, the approximate
    median and 90th percentile of the lag in hours, the largest lag, and the
    share of stories that waited more than a day.  Repeated copies are
    dropped with a narrow (project_id, stories_id) aggregate first.
    """
    posted = stories.where(F.col("posted_date").isNotNull() & F.col("processed_date").isNotNull())
    # Wall-clock difference of two zone-free timestamps, in microseconds.
    lag_micros = F.timestamp_diff("MICROSECOND", F.col("processed_date"), F.col("posted_date"))
    unique = posted.groupBy("project_id", "stories_id").agg(
        F.any_value(lag_micros / F.lit(3_600_000_000.0)).alias("lag_hours"))
    q = F.percentile_approx("lag_hours", [0.5, 0.9], accuracy)
    return unique.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("posted"),
        q.alias("_q"),
        F.max("lag_hours").alias("lag_max_hours"),
        (F.count_if(F.col("lag_hours") > 24) / F.count(F.lit(1))).alias("late_share"),
    ).select("project_id", "posted", F.col("_q")[0].alias("lag_p50_hours"), F.col("_q")[1].alias("lag_p90_hours"),
             "lag_max_hours", "late_share")
