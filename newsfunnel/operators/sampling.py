"""Random samples of recently published stories, per project and threshold side."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsfunnel.functions.time import in_window
from newsfunnel.operators.common import top_distinct


def _eligible(stories: DataFrame, as_of, days: int) -> DataFrame:
    return stories.where(in_window(stories, "published_date", as_of, days) & F.col("above_threshold").isNotNull())


def _draw_key(seed: int | None):
    """A pseudo-random order of stories ids: a hash of (seed, stories_id).

    Every copy of a story gets the same key, so copies collapse into one
    draw, and a fixed seed makes the sample repeatable.
    """
    if seed is None:
        seed = random.SystemRandom().randrange(1 << 62)
    return F.xxhash64(F.lit(int(seed)), F.col("stories_id"))


def sample_recent_stories(stories: DataFrame, project_id: int, above_threshold: bool, k: int = 5,
                          as_of=None, days: int = 80, seed: int | None = None) -> DataFrame:
    """A uniform sample without replacement of min(k, eligible) stories of one project and side.

    Eligible: above_threshold equal to the side (NULL never) and published
    within `days` of as_of (future dates included).
    """
    eligible = _eligible(stories, as_of, days).where(
        (F.col("project_id") == F.lit(int(project_id))) & (F.col("above_threshold") == F.lit(bool(above_threshold)))
    )
    drawn = top_distinct(eligible.withColumn("_draw", _draw_key(seed)), k, [F.col("_draw")], "stories_id",
                         order_columns=["_draw"])
    return drawn.drop("_draw")


def sample_recent_stories_by_project(stories: DataFrame, k: int = 5, as_of=None, days: int = 80,
                                     seed: int | None = None) -> DataFrame:
    """Independent samples for every project and both sides of the threshold."""
    eligible = _eligible(stories, as_of, days).withColumn("_draw", _draw_key(seed))
    drawn = top_distinct(eligible, k, [F.col("_draw")], "stories_id",
                         partition_by=["project_id", "above_threshold"], order_columns=["_draw"])
    return drawn.drop("_draw")
