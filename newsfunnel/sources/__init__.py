"""Readers and writers: Parquet/JDBC tables, the JSON catalog and CSV exports."""

from newsfunnel.sources.tables import (
    conform,
    read_article_events,
    read_articles,
    read_catalog_fetches,
    read_stories,
    table_path,
)

__all__ = [
    "conform",
    "read_article_events",
    "read_articles",
    "read_catalog_fetches",
    "read_stories",
    "table_path",
]
