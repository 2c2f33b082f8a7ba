"""Row-level scopes: look-back windows and filters over stories and articles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsfunnel.functions.time import in_window
from newsfunnel.operators.common import equals_if_given, project_filter, unique_rows

STORY_DATE_COLUMNS = ("posted_date", "processed_date", "published_date")
ARTICLE_DATE_COLUMNS = ("publish_date", "created_at")


def _check(value: str, allowed: tuple[str, ...], what: str) -> str:
    if value not in allowed:
        raise ValueError(f"{what} must be one of {allowed}, got {value!r}")
    return value


def story_predicate(
    stories: DataFrame,
    date_col: str = "processed_date",
    as_of: dt.date | str | None = None,
    days: int | None = 85,
    project_id: int | None = None,
    platform: str | None = None,
    above_threshold: bool | None = None,
    is_posted: bool | None = None,
) -> Column:
    """Look-back window on `date_col` plus the optional filters; None means no filter.

    A given above_threshold never matches rows where it is NULL.  is_posted
    tests posted_date for NULL.  `days=None` drops the window.
    """
    _check(date_col, STORY_DATE_COLUMNS, "date_col")
    cond = in_window(stories, date_col, as_of, days) if days is not None else F.lit(True)
    cond = cond & equals_if_given("project_id", project_id) & equals_if_given("source", platform)
    cond = cond & equals_if_given("above_threshold", above_threshold)
    if is_posted is not None:
        cond = cond & (F.col("posted_date").isNotNull() if is_posted else F.col("posted_date").isNull())
    return cond


def story_scope(stories: DataFrame, date_col: str = "processed_date", as_of=None, days: int = 85,
                project_id: int | None = None, platform: str | None = None,
                above_threshold: bool | None = None, is_posted: bool | None = None) -> DataFrame:
    """Stories in the window with the requested filters, each stories_id once."""
    pred = story_predicate(stories, date_col, as_of, days, project_id, platform, above_threshold, is_posted)
    return unique_rows(stories.where(pred), "stories_id")


def project_stories(stories: DataFrame, project_id: int) -> DataFrame:
    """Every story of one project, all columns, no date limit, each stories_id once."""
    return unique_rows(project_filter(stories, project_id), "stories_id")


def project_articles(articles: DataFrame, project_id: int) -> DataFrame:
    """Every article of one project, all columns, no date limit, each id once."""
    return unique_rows(project_filter(articles, project_id), "id")


def unposted_stories(stories: DataFrame, project_id: int | None = None, as_of=None, days: int = 85,
                     window_col: str = "processed_date") -> DataFrame:
    """Above-threshold stories never posted, with `window_col` in the look-back window.

    project_id None covers every project.  Windowing on posted_date can never
    match (a story in that window was posted), which is why processed_date is
    the default.
    """
    pred = story_predicate(stories, window_col, as_of, days, project_id, None, True, False)
    return unique_rows(stories.where(pred), "stories_id")


def article_predicate(articles: DataFrame, date_col: str = "created_at", as_of=None, days: int = 45,
                      project_id: int | None = None) -> Column:
    """Look-back window on an article date column, optionally for one project."""
    _check(date_col, ARTICLE_DATE_COLUMNS, "date_col")
    return in_window(articles, date_col, as_of, days) & equals_if_given("project_id", project_id)


def article_scope(articles: DataFrame, date_col: str = "created_at", as_of=None, days: int = 45,
                  project_id: int | None = None) -> DataFrame:
    """Articles in the window, optionally of one project, each id once."""
    return unique_rows(articles.where(article_predicate(articles, date_col, as_of, days, project_id)), "id")
