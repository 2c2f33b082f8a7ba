"""Daily panels in one long table (panel, day, series, value).

Stories are first reduced to one narrow row each (repeated copies dropped),
then every story is turned into the panel keys it contributes to (at most
four) and one aggregate counts them, so the story table is scanned once for
all story panels.  Articles feed their volume panels (distinct articles) and
the event panel (distinct events) from one scan and one distinct aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsfunnel.functions.time import day_of, ntz_literal, since, window_start
from newsfunnel.operators.common import project_filter
from newsfunnel.operators.daily import known_platform, threshold_label

STORY_DAYS = 85
ARTICLE_DAYS = 45


def _entry(cond: Column, panel: str, time_col: str, series: Column, counted: str) -> Column:
    return F.when(
        cond,
        F.struct(
            F.lit(panel).alias("panel"),
            day_of(time_col).alias("day"),
            series.alias("series"),
            F.col(counted).alias("counted"),
        ),
    )


def _explode(df: DataFrame, entries: list[Column], by_project: bool) -> tuple[DataFrame, list[Column]]:
    keep = ["project_id"] if by_project else []
    # Explode then drop the NULL entries: a plain explode and filter stay in
    # whole-stage code generation, where a lambda over the array would not.
    exploded = df.select(*keep, F.explode(F.array(*entries)).alias("e")).where(F.col("e").isNotNull())
    keys = keep + [F.col("e.panel").alias("panel"), F.col("e.day").alias("day"), F.col("e.series").alias("series")]
    return exploded, keys


def _count_entries(df: DataFrame, entries: list[Column], by_project: bool) -> DataFrame:
    """Distinct `counted` values per panel key."""
    exploded, keys = _explode(df, entries, by_project)
    return exploded.groupBy(*keys).agg(F.count_distinct("e.counted").alias("value"))


def _count_unique_rows(df: DataFrame, entries: list[Column], by_project: bool) -> DataFrame:
    """Rows per panel key, for input that holds each counted key once."""
    exploded, keys = _explode(df, entries, by_project)
    return exploded.groupBy(*keys).agg(F.count(F.lit(1)).alias("value"))


def story_panel_entries(as_of=None, days: int | None = STORY_DAYS, posted_above_only: bool = False) -> list[Column]:
    """The panel keys a story row contributes to (NULL where it does not).

    'posted', 'published', 'processed' per platform and 'threshold' per side.
    With `days=None` there is no window: any non-NULL time counts.
    """
    def recent(col: str) -> Column:
        c = F.col(col)
        return c.isNotNull() if days is None else c >= ntz_literal(window_start(as_of, days))

    platform = known_platform()
    posted = recent("posted_date")
    if posted_above_only:
        posted = posted & F.col("above_threshold")
    processed = recent("processed_date")
    return [
        _entry(posted & platform, "posted", "posted_date", F.col("source"), "stories_id"),
        _entry(recent("published_date") & platform, "published", "published_date", F.col("source"), "stories_id"),
        _entry(processed & platform, "processed", "processed_date", F.col("source"), "stories_id"),
        _entry(processed & F.col("above_threshold").isNotNull(), "threshold", "processed_date",
               threshold_label(), "stories_id"),
    ]


STORY_PANEL_COLUMNS = ("stories_id", "source", "above_threshold", "posted_date", "published_date", "processed_date")


def story_panels(stories: DataFrame, as_of=None, days: int = STORY_DAYS, posted_above_only: bool = False,
                 by_project: bool = False) -> DataFrame:
    """'posted', 'published', 'processed' per platform and 'threshold' per side.

    With posted_above_only the posted panel keeps above-threshold stories
    only (the overview's delivery chart); a project page shows all of them.
    """
    entries = story_panel_entries(as_of, days, posted_above_only)
    any_recent = since(stories, window_start(as_of, days), "posted_date", "published_date", "processed_date")
    # Repeated rows are exact copies: dropping them on the narrow projection
    # shuffles one row per story, instead of one row per story and panel key
    # that a distinct count after the explode would shuffle.
    narrow = stories.where(any_recent).select(
        *(["project_id"] if by_project else []), *STORY_PANEL_COLUMNS).distinct()
    return _count_unique_rows(narrow, entries, by_project)


def article_panels(articles: DataFrame, as_of=None, days: int = ARTICLE_DAYS, volumes: bool = True,
                   by_project: bool = False) -> DataFrame:
    """'events' (distinct non-NULL events by creation day, may be 0) and, with volumes,
    'articles_published' and 'articles_created' (distinct articles)."""
    start = window_start(as_of, days)
    created = F.col("created_at") >= ntz_literal(start)
    published = F.col("publish_date") >= ntz_literal(start)
    entries = [_entry(created, "events", "created_at", F.lit("events"), "article_event_id")]
    times = ["created_at"]
    if volumes:
        entries += [
            _entry(published, "articles_published", "publish_date", F.lit("articles"), "id"),
            _entry(created, "articles_created", "created_at", F.lit("articles"), "id"),
        ]
        times.append("publish_date")
    return _count_entries(articles.where(since(articles, start, *times)), entries, by_project)


def overview_panels(stories: DataFrame, articles: DataFrame, as_of=None) -> DataFrame:
    """All projects together: the four story panels and daily distinct events."""
    story = story_panels(stories, as_of, STORY_DAYS, posted_above_only=True)
    events = article_panels(articles, as_of, ARTICLE_DAYS, volumes=False)
    return story.unionByName(events)


def project_panels(stories: DataFrame, articles: DataFrame, as_of=None, project_id: int | None = None,
                   by_project: bool = False) -> DataFrame:
    """The seven daily panels of a project page, for one project or (by_project) all of them."""
    story = story_panels(project_filter(stories, project_id), as_of, STORY_DAYS, by_project=by_project)
    article = article_panels(project_filter(articles, project_id), as_of, ARTICLE_DAYS, by_project=by_project)
    return story.unionByName(article)
