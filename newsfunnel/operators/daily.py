"""Daily counts: stories and articles per day, by platform and threshold side.

All of them are one grouped scan: filter (pushed into the Parquet scan),
derive the day and series label, and count distinct row keys per group.
Stacked series (per platform, per threshold side) are a single aggregate
with the label as a grouping key, never a union of per-label scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsfunnel.functions.time import as_date, day_of
from newsfunnel.operators.common import distinct_count
from newsfunnel.operators.scope import article_predicate, story_predicate
from newsfunnel.schemas import PLATFORMS

ABOVE, BELOW = "Above", "Below"


def threshold_label(col: str = "above_threshold") -> Column:
    """'Above' for true, 'Below' for false, NULL for NULL (neither side)."""
    c = F.col(col)
    return F.when(c, F.lit(ABOVE)).when(~c, F.lit(BELOW))


def known_platform(col: str = "source") -> Column:
    """Sources that are one of the known platforms, exactly as written."""
    return F.col(col).isin(*PLATFORMS)


def stories_by_day(stories: DataFrame, date_col: str, as_of=None, days: int = 85,
                   project_id: int | None = None, platform: str | None = None,
                   above_threshold: bool | None = None, is_posted: bool | None = None,
                   by_project: bool = False) -> DataFrame:
    """(day, stories): distinct stories per day of `date_col`, newest day first.

    With by_project, (project_id, day, stories) for every project in one job.
    """
    pred = story_predicate(stories, date_col, as_of, days, project_id, platform, above_threshold, is_posted)
    keys = (["project_id"] if by_project else []) + [day_of(date_col).alias("day")]
    counts = distinct_count(stories.where(pred), keys, "stories_id", "stories")
    return counts if by_project else counts.orderBy(F.desc("day"))


def stories_by_posted_day(stories: DataFrame, as_of=None, days: int = 85, **filters) -> DataFrame:
    """Daily distinct stories by posting day."""
    return stories_by_day(stories, "posted_date", as_of, days, **filters)


def stories_by_processed_day(stories: DataFrame, as_of=None, days: int = 85, **filters) -> DataFrame:
    """Daily distinct stories by the day the classifier ran."""
    return stories_by_day(stories, "processed_date", as_of, days, **filters)


def stories_by_published_day(stories: DataFrame, as_of=None, days: int = 85, **filters) -> DataFrame:
    """Daily distinct stories by guessed publication day."""
    return stories_by_day(stories, "published_date", as_of, days, **filters)


def daily_by_platform(stories: DataFrame, date_col: str = "posted_date", as_of=None, days: int = 85,
                      project_id: int | None = None, above_threshold: bool | None = None,
                      by_project: bool = False) -> DataFrame:
    """(day, platform, stories) for the four known platforms; other sources are dropped."""
    pred = story_predicate(stories, date_col, as_of, days, project_id, None, above_threshold) & known_platform()
    keys = (["project_id"] if by_project else []) + [day_of(date_col).alias("day"), F.col("source").alias("platform")]
    return distinct_count(stories.where(pred), keys, "stories_id", "stories")


def daily_by_threshold(stories: DataFrame, as_of=None, days: int = 85, project_id: int | None = None,
                       by_project: bool = False) -> DataFrame:
    """(day, threshold, stories) by processing day; rows with NULL above_threshold count on neither side."""
    pred = story_predicate(stories, "processed_date", as_of, days, project_id) & F.col("above_threshold").isNotNull()
    keys = (["project_id"] if by_project else []) + [
        day_of("processed_date").alias("day"), threshold_label().alias("threshold")
    ]
    return distinct_count(stories.where(pred), keys, "stories_id", "stories")


def platform_threshold_daily(stories: DataFrame, as_of=None, days: int = 85,
                             project_id: int | None = None) -> DataFrame:
    """(day, platform, threshold, stories) by processing day, both splits in one pass."""
    pred = (story_predicate(stories, "processed_date", as_of, days, project_id) & known_platform()
            & F.col("above_threshold").isNotNull())
    keys = [day_of("processed_date").alias("day"), F.col("source").alias("platform"),
            threshold_label().alias("threshold")]
    return distinct_count(stories.where(pred), keys, "stories_id", "stories")


def articles_by_day(articles: DataFrame, date_col: str, as_of=None, days: int = 45,
                    project_id: int | None = None, by_project: bool = False) -> DataFrame:
    """(day, stories): distinct articles per day of `date_col`, newest day first.

    With by_project, (project_id, day, stories) for every project in one job.
    """
    scoped = articles.where(article_predicate(articles, date_col, as_of, days, project_id))
    keys = (["project_id"] if by_project else []) + [day_of(date_col).alias("day")]
    counts = distinct_count(scoped, keys, "id", "stories")
    return counts if by_project else counts.orderBy(F.desc("day"))


def articles_by_publish_day(articles: DataFrame, as_of=None, days: int = 45,
                            project_id: int | None = None) -> DataFrame:
    """Daily distinct articles by publish_date."""
    return articles_by_day(articles, "publish_date", as_of, days, project_id)


def articles_by_creation_day(articles: DataFrame, as_of=None, days: int = 45,
                             project_id: int | None = None) -> DataFrame:
    """Daily distinct articles by created_at."""
    return articles_by_day(articles, "created_at", as_of, days, project_id)


def articles_by_project_day(articles: DataFrame, date_col: str = "publish_date", as_of=None,
                            days: int = 45) -> DataFrame:
    """(project_id, day, stories): per-project daily article series."""
    return articles_by_day(articles, date_col, as_of, days, by_project=True)


def daily_rollup(series: DataFrame) -> DataFrame:
    """Sum per-series daily counts into one total per day, oldest day first.

    Only additive series may be rolled up: per-project article counts are
    (an article belongs to one project); daily distinct-event counts are not.
    """
    return series.groupBy("day").agg(F.sum("stories").cast("long").alias("stories")).orderBy("day")


def events_by_creation_day(articles: DataFrame, as_of=None, days: int = 45, project_id: int | None = None,
                           by_project: bool = False) -> DataFrame:
    """(day, unique_event_count): distinct non-NULL article events among each day's new articles.

    A day whose articles all lack an event shows 0.  An event whose articles
    span several days counts on each, so the values do not add up across days.
    """
    scoped = articles.where(article_predicate(articles, "created_at", as_of, days, project_id))
    keys = (["project_id"] if by_project else []) + [day_of("created_at").alias("day")]
    counts = distinct_count(scoped, keys, "article_event_id", "unique_event_count")
    return counts if by_project else counts.orderBy(F.desc("day"))


def approx_events_by_creation_day(articles: DataFrame, as_of=None, days: int = 45,
                                  project_id: int | None = None, rsd: float = 0.01,
                                  by_project: bool = False) -> DataFrame:
    """events_by_creation_day with a HyperLogLog++ estimate per day.

    Each group keeps a fixed-size sketch instead of shuffling every
    (day, event) pair; `rsd` is the relative standard deviation.  Small counts
    are estimated by linear counting and are close to exact, and a day whose
    articles all lack an event is exactly 0.
    """
    scoped = articles.where(article_predicate(articles, "created_at", as_of, days, project_id))
    keys = (["project_id"] if by_project else []) + [day_of("created_at").alias("day")]
    counts = scoped.groupBy(*keys).agg(F.approx_count_distinct("article_event_id", rsd).alias("unique_event_count"))
    return counts if by_project else counts.orderBy(F.desc("day"))


def fill_calendar(sparse: DataFrame, as_of=None, series_col: str | None = None,
                  series_values: tuple[str, ...] = (), value_col: str = "stories") -> DataFrame:
    """Zero-fill a sparse daily series from its first day to the later of its last day and as_of.

    With `series_col`, every day gets a row for each of `series_values`.  The
    calendar is generated from the series' own bounds (one aggregate row), so
    an empty input gives an empty output.  The join sides are both the size of
    the calendar, not of the scanned data.  The sparse series feeds both the
    bounds and the join, so it is materialised once in the shared checkpoint
    folder instead of scanning and aggregating the source twice.
    """
    from newsfunnel.session import shared_dir

    shared_dir(sparse.sparkSession)
    sparse = sparse.checkpoint(eager=True)
    today = F.lit(as_date(as_of).isoformat()).cast("date")
    bounds = sparse.agg(F.min("day").alias("first"), F.max("day").alias("last")).where(F.col("first").isNotNull())
    calendar = bounds.select(F.explode(F.sequence("first", F.greatest("last", today))).alias("day"))
    keys = ["day"]
    if series_col is not None:
        labels = F.array(*[F.lit(v) for v in series_values])
        calendar = calendar.select("day", F.explode(labels).alias(series_col))
        keys.append(series_col)
    dense = calendar.join(sparse.select(*keys, value_col), keys, "left")
    return dense.select(*keys, F.coalesce(F.col(value_col), F.lit(0)).cast("long").alias(value_col))


def extend_to_today(stories: DataFrame, as_of=None, days: int = 85, project_id: int | None = None) -> DataFrame:
    """Daily processed-story counts on a gap-free calendar up to as_of (0 for empty days)."""
    sparse = stories_by_day(stories, "processed_date", as_of, days, project_id=project_id)
    return fill_calendar(sparse, as_of).orderBy("day")


def daily_by_platform_dense(stories: DataFrame, date_col: str = "posted_date", as_of=None, days: int = 85,
                            project_id: int | None = None, above_threshold: bool | None = None) -> DataFrame:
    """daily_by_platform on a gap-free calendar, every platform every day, zero-filled."""
    sparse = daily_by_platform(stories, date_col, as_of, days, project_id, above_threshold)
    return fill_calendar(sparse, as_of, "platform", PLATFORMS).orderBy("day", "platform")


def daily_by_threshold_dense(stories: DataFrame, as_of=None, days: int = 85,
                             project_id: int | None = None) -> DataFrame:
    """daily_by_threshold on a gap-free calendar, both sides every day, zero-filled."""
    sparse = daily_by_threshold(stories, as_of, days, project_id)
    return fill_calendar(sparse, as_of, "threshold", (ABOVE, BELOW)).orderBy("day", "threshold")

