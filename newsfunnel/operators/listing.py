"""Display listings: stories with a headline, articles, cleaned titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsfunnel.functions.text import clean_title, url_headline
from newsfunnel.functions.time import timestamp_text
from newsfunnel.operators.common import unique_rows


def story_listing(stories: DataFrame) -> DataFrame:
    """(id, headline, model_score, url, source, published_date as text), each story once.

    Only the needed columns are carried through the dedupe shuffle; the
    headline is derived after it, once per story.
    """
    narrow = unique_rows(stories.select("stories_id", "model_score", "url", "source", "published_date"),
                         "stories_id")
    return narrow.select(
        F.col("stories_id").alias("id"),
        url_headline("url").alias("headline"),
        "model_score",
        "url",
        "source",
        timestamp_text("published_date").alias("published_date"),
    )


def article_listing(articles: DataFrame) -> DataFrame:
    """(id, title, source, url, publish_date as text), each article once."""
    narrow = unique_rows(articles.select("id", "title", "source", "url", "publish_date"), "id")
    return narrow.select("id", "title", "source", "url", timestamp_text("publish_date").alias("publish_date"))


def normalize_titles(articles: DataFrame) -> DataFrame:
    """(id, title, clean_title) for every article once."""
    narrow = unique_rows(articles.select("id", "title"), "id")
    return narrow.select("id", "title", clean_title("title").alias("clean_title"))


def url_headlines(stories: DataFrame) -> DataFrame:
    """(stories_id, url, headline) for every story once."""
    narrow = unique_rows(stories.select("stories_id", "url"), "stories_id")
    return narrow.select("stories_id", "url", url_headline("url").alias("headline"))
