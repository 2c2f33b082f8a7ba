"""Classifier scores turned into the chance that reviewers find a story relevant."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsfunnel.operators.common import bounded_broadcast
from newsfunnel.operators.matching import reviewed_stories
from newsfunnel.session import stored

_STEPS = "language_model_id long, model_score double, stories long, relevant long"
_COLUMNS = [c.split()[0] for c in _STEPS.split(", ")]

# Scores between 0 and 1 are looked up in this many slices.
_SLICES = 1000


def pool(points: Iterable[tuple[float, int, int]]) -> list[list]:
    """Steps [lowest score, stories, relevant] whose relevant share rises, from points in order of their score.

    A point whose share isn't above that of the step before joins it, which
    may in turn join the one before.  The shares of the steps are the rising
    function with the least squared error.  Steps may be pooled again as
    points: pooling parts of the scores first changes nothing.
    """
    steps: list[list] = []
    for score, stories, relevant in points:
        while steps and steps[-1][2] * stories >= relevant * steps[-1][1]:
            score, more, good = steps.pop()
            stories, relevant = stories + more, relevant + good
        steps.append([score, stories, relevant])
    return steps


def _pool_table(table: pa.Table) -> pa.Table:
    """The steps of each model in a table sorted by model and score."""
    columns: list[list] = [[], [], [], []]
    points: dict[int, list] = {}
    for model, *point in zip(*(table[c].to_pylist() for c in _COLUMNS), strict=True):
        points.setdefault(model, []).append(point)
    for model, own in points.items():
        for step in pool(own):
            for column, value in zip(columns, [model, *step], strict=True):
                column.append(value)
    types = [pa.int64(), pa.float64(), pa.int64(), pa.int64()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=_COLUMNS)


def _pool_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _pool_table(pa.Table.from_batches([batch])).to_batches()


def relevance_steps(judged: DataFrame) -> DataFrame:
    """(language_model_id, model_score, stories, relevant): per model, the steps of its rising relevant share.

    `judged` has language_model_id, model_score and relevant.  Slices of the
    score are pooled side by side, and only their steps meet in one task for
    each model.  Steps have different shares, and only few different shares
    fit into a slice: at most about the 2/3 power of its stories.
    """
    points = judged.where("language_model_id is not null").groupBy("language_model_id", "model_score").agg(
        F.count("*").alias("stories"), F.count_if("relevant").alias("relevant"))
    keys = ["language_model_id", "model_score"]
    steps = points.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(_pool_batches, _STEPS)
    return steps.groupBy("language_model_id").applyInArrow(lambda t: _pool_table(t.sort_by("model_score")), _STEPS)


def calibrate_scores(stories: DataFrame, links: DataFrame, articles: DataFrame, events: DataFrame, catalog: DataFrame) -> DataFrame:
    """(stories_id, project_id, language_model_id, model_score, p_relevant) for the scored stories of catalog projects.

    `p_relevant` never falls as a model's score rises, and fits the reviewers'
    verdicts on the model's stories with the least squared error.  Scores
    between judged ones take the value of the next lower one, scores below
    them all the lowest value.  It is NULL for models without judged stories.
    """
    models = bounded_broadcast(catalog.select(F.col("id").alias("project_id"), "language_model_id").distinct())
    scored = (stories.where("model_score is not null and not isnan(model_score)")
              .select("stories_id", "project_id", "model_score").distinct().join(models, "project_id"))
    judged = scored.join(reviewed_stories(links, articles, events).where("judged"), "stories_id")

    # The lookup joins equal slices of the score, so that it needs no broadcast however many steps there are.
    piece = lambda score: F.floor(F.greatest(F.lit(0.0), F.least(F.lit(1.0), score)) * _SLICES)
    in_order = Window.partitionBy("language_model_id").orderBy("model_score")
    low, high = F.lag("model_score").over(in_order).isNotNull(), F.lead("model_score").over(in_order)
    steps = relevance_steps(judged).select(
        F.col("language_model_id").alias("model"), F.when(low, F.col("model_score")).alias("low"), high.alias("high"),
        (F.col("relevant") / F.col("stories")).alias("p_relevant"))
    steps = stored(steps.withColumn("slice", F.explode(F.sequence(
        piece(F.coalesce("low", F.lit(0.0))), piece(F.coalesce("high", F.lit(1.0)))))), "relevance_steps")
    score = F.col("model_score")
    fits = ((F.col("language_model_id") == F.col("model")) & (piece(score) == F.col("slice"))
            & (F.col("low").isNull() | (score >= F.col("low"))) & (F.col("high").isNull() | (score < F.col("high"))))
    return scored.join(steps, fits, "left").select("stories_id", "project_id", "language_model_id", "model_score", "p_relevant")
