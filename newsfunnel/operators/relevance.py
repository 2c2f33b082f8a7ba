"""Reviewer verdicts on article events: relevant, not relevant, not yet judged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsfunnel.functions.ratio import share_percent
from newsfunnel.functions.time import in_window
from newsfunnel.operators.common import equals_if_given

_COUNTS = ("yes_count", "no_count", "null_count")


def _verdict_counts():
    v = F.col("is_relevant")
    return [
        F.count_if(v.eqNullSafe(True)).alias("yes_count"),
        F.count_if(v.eqNullSafe(False)).alias("no_count"),
        F.count_if(v.isNull()).alias("null_count"),
    ]


def _recent(events: DataFrame, as_of, days: int, project_id: int | None) -> DataFrame:
    return events.where(in_window(events, "updated_at", as_of, days) & equals_if_given("project_id", project_id))


def relevance_counts(events: DataFrame, as_of=None, days: int = 45, project_id: int | None = None,
                     by_project: bool = False) -> DataFrame:
    """One row (yes_count, no_count, null_count) over events updated in the window; zeros when none.

    With by_project, one row per project that has kept events (see
    relevance_by_project for every catalog project, zeros included).
    """
    recent = _recent(events, as_of, days, project_id)
    if by_project:
        counts = recent.groupBy("project_id").agg(*_verdict_counts())
        return counts.select("project_id", *[F.col(c).cast("long").alias(c) for c in _COUNTS])
    counts = recent.agg(*_verdict_counts())
    return counts.select(*[F.col(c).cast("long").alias(c) for c in _COUNTS])


def relevance_share(events: DataFrame, as_of=None, days: int = 45, project_id: int | None = None) -> DataFrame:
    """Three rows (category, count, percentage) labelled 'TRUE', 'FALSE', 'NULL'.

    Percentages are unrounded shares of the three counts' total, NULL when
    the total is 0.
    """
    counts = relevance_counts(events, as_of, days, project_id)
    total = F.col("yes_count") + F.col("no_count") + F.col("null_count")
    long_form = counts.select(
        total.alias("_total"),
        F.inline(
            F.array(
                F.struct(F.lit("TRUE").alias("category"), F.col("yes_count").alias("count")),
                F.struct(F.lit("FALSE").alias("category"), F.col("no_count").alias("count")),
                F.struct(F.lit("NULL").alias("category"), F.col("null_count").alias("count")),
            )
        ),
    )
    return long_form.select("category", "count", share_percent("count", "_total").alias("percentage"))


def relevance_by_project(events: DataFrame, catalog: DataFrame, as_of=None, days: int = 45) -> DataFrame:
    """Counts and shares per project, for every catalog project and every project with kept events."""
    counts = _recent(events, as_of, days, None).groupBy("project_id").agg(*_verdict_counts())
    ids = catalog.select(F.col("id").alias("project_id")).where(F.col("project_id").isNotNull()).distinct()
    full = ids.join(counts, "project_id", "full").select(
        "project_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in _COUNTS]
    )
    total = F.col("yes_count") + F.col("no_count") + F.col("null_count")
    return full.select(
        "*",
        share_percent("yes_count", total).alias("yes_pct"),
        share_percent("no_count", total).alias("no_pct"),
        share_percent("null_count", total).alias("null_pct"),
    )
