"""Table schemas of the news-monitoring data model.

Every field is nullable: the upstream systems that fill these tables do not
guarantee any column, so operators treat NULL explicitly.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Platforms a story can be discovered on, exactly as stored in `source`.
PLATFORMS = ("media-cloud", "newscatcher", "wayback-machine", "newsdata.io")

STORIES = T.StructType(
    [
        T.StructField("stories_id", T.LongType()),
        T.StructField("project_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("model_score", T.DoubleType()),
        T.StructField("above_threshold", T.BooleanType()),
        T.StructField("published_date", T.TimestampNTZType()),
        T.StructField("processed_date", T.TimestampNTZType()),
        T.StructField("posted_date", T.TimestampNTZType()),
    ]
)

ARTICLES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("project_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("media_name", T.StringType()),
        T.StructField("article_event_id", T.LongType()),
        T.StructField("publish_date", T.TimestampNTZType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

ARTICLE_EVENTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("project_id", T.LongType()),
        T.StructField("is_relevant", T.BooleanType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

ARTICLE_STORIES = T.StructType(
    [
        T.StructField("article_id", T.LongType()),
        T.StructField("stories_id", T.LongType()),
    ]
)

CATALOG_FETCHES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# One object of a projects.json document.
PROJECT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("language_model_id", T.LongType()),
        T.StructField("language_model", T.StringType()),
        T.StructField("min_confidence", T.DoubleType()),
        T.StructField("language", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("newscatcher_country", T.StringType()),
        T.StructField("media_collections", T.ArrayType(T.LongType())),
        T.StructField("search_terms", T.StringType()),
        T.StructField("rss_url", T.StringType()),
    ]
)

# One object of a language_models.json document.
LANGUAGE_MODEL = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("created", T.StringType()),
    ]
)

# Keys every project object must carry (a JSON null value is accepted).
REQUIRED_PROJECT_KEYS = ("id", "language_model_id", "rss_url")

PROJECTS_ENDPOINT = "projects.json"
LANGUAGE_MODELS_ENDPOINT = "language_models.json"

STORY_COLUMNS = tuple(f.name for f in STORIES.fields)
ARTICLE_COLUMNS = tuple(f.name for f in ARTICLES.fields)
PROJECT_COLUMNS = tuple(f.name for f in PROJECT.fields)
