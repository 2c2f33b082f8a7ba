"""Classifier score distributions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsfunnel.operators.common import distinct_count, project_filter


def score_bin(col: str = "model_score") -> Column:
    """Score rounded to one decimal, halves away from zero, after writing it with 15 significant digits.

    The double is taken through its shortest decimal text (exact for the
    0.05 grid, so 0.35 is 0.35 and not 0.34999...), cut to 15 significant
    digits, then rounded HALF_UP to one decimal: bins 0.0 .. 1.0, whose end
    bins are half as wide.
    """
    s = F.col(col)
    d = s.try_cast("decimal(38,18)")
    a = F.abs(s)
    sig15 = (
        F.when(a >= 100, F.round(d, 12))
        .when(a >= 10, F.round(d, 13))
        .when(a >= 1, F.round(d, 14))
        .when(a >= 0.1, F.round(d, 15))
        .when(a >= 0.01, F.round(d, 16))
        .otherwise(F.round(d, 17))
    )
    return F.round(sig15, 1).cast("decimal(38,1)")


def _binned(stories: DataFrame, project_id: int | None, by_project: bool) -> DataFrame:
    scored = project_filter(stories, project_id).where(F.col("model_score").isNotNull())
    keys = (["project_id"] if by_project else []) + [score_bin().alias("bin")]
    return distinct_count(scored, keys, "stories_id", "frequency")


def score_histogram(stories: DataFrame, project_id: int | None = None, by_project: bool = False) -> DataFrame:
    """(value, frequency): stories per one-decimal score bin, ascending; empty bins absent.

    With by_project, (project_id, value, frequency) for every project.
    """
    if by_project:
        return score_histogram_by_project(project_filter(stories, project_id))
    binned = _binned(stories, project_id, False)
    return binned.select(F.col("bin").cast("double").alias("value"), "frequency").orderBy("value")


def score_histogram_by_project(stories: DataFrame) -> DataFrame:
    """(project_id, value, frequency) for every project in one aggregate."""
    binned = _binned(stories, None, True)
    return binned.select("project_id", F.col("bin").cast("double").alias("value"), "frequency")


def score_histogram_labeled(stories: DataFrame, project_id: int | None = None) -> DataFrame:
    """(score_label, frequency) with labels '0.0' .. '1.0', sorted descending as text."""
    binned = _binned(stories, project_id, False)
    return binned.select(F.col("bin").cast("string").alias("score_label"), "frequency").orderBy(
        F.desc("score_label")
    )


def approx_score_quantiles(stories: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """(project_id, n, p50, p90, p99) of distinct stories' scores, per project.

    Quantiles come from Spark's mergeable quantile sketch (rank error at most
    n / accuracy) and are values that occur in the data.  Repeated copies are
    dropped first with a narrow (project_id, stories_id) aggregate.
    """
    scored = stories.where(F.col("model_score").isNotNull())
    unique = scored.groupBy("project_id", "stories_id").agg(F.any_value("model_score").alias("model_score"))
    q = F.percentile_approx("model_score", [0.5, 0.9, 0.99], accuracy)
    agg = unique.groupBy("project_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("project_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def threshold_disagreement_by_project(stories: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog project: stories whose stored verdict disagrees with the current threshold.

    (project_id, min_confidence, judged, disagreeing, disagreeing_share):
    over distinct stories with a score and a stored verdict, `disagreeing`
    counts those where above_threshold differs from model_score >=
    min_confidence.  The stored verdict is never changed; this only reports
    how far it has drifted, for example after a threshold was edited.
    Projects without a threshold in the catalog are left out.  The catalog
    (one row per project) is broadcast after its row count is checked.
    """
    from newsfunnel.operators.common import bounded_broadcast

    thresholds = catalog.where(F.col("id").isNotNull() & F.col("min_confidence").isNotNull()).select(
        F.col("id").alias("project_id"), "min_confidence").dropDuplicates(["project_id"])
    judged = stories.where(F.col("model_score").isNotNull() & F.col("above_threshold").isNotNull())
    flagged = judged.join(bounded_broadcast(thresholds), "project_id").select(
        "project_id", "min_confidence", "stories_id",
        (F.col("above_threshold") != (F.col("model_score") >= F.col("min_confidence"))).alias("_disagrees"))
    counts = distinct_count(flagged, ["project_id", "min_confidence", "_disagrees"], "stories_id", "n")
    per_project = counts.groupBy("project_id", "min_confidence").agg(
        F.sum("n").cast("long").alias("judged"),
        F.coalesce(F.sum(F.when(F.col("_disagrees"), F.col("n"))), F.lit(0)).cast("long").alias("disagreeing"))
    return per_project.select("*", (F.col("disagreeing") / F.col("judged")).alias("disagreeing_share"))
