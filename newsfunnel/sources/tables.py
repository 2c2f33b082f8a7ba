"""Batch readers for the tables, with their schemas enforced.

Columns are bound by name.  Known columns are cast to the declared type (a
missing one becomes a typed NULL column); columns the schema does not know
pass through unchanged after the declared ones.  Nothing is read eagerly:
Catalyst prunes unused columns and pushes filters into the scan.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsfunnel import schemas
from newsfunnel.functions.time import day_columns


def table_path(tables_dir: str, name: str) -> str:
    """Location of table `name` under a folder that holds one `<name>.parquet` per table."""
    return os.path.join(tables_dir, f"{name}.parquet")


def conform(df: DataFrame, schema: T.StructType, keep_extra: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Select the schema's columns by name with the declared types, then those in `keep` or all others."""
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif present[field.name] != field.dataType:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(field.name))
    known = set(schema.fieldNames())
    cols.extend(F.col(c) for c in df.columns if c not in known and (keep_extra or c in keep))
    return df.select(*cols)


def _read(spark: SparkSession, path: str, schema: T.StructType, keep_extra: bool) -> DataFrame:
    table = spark.read.parquet(path)
    return conform(table, schema, keep_extra=keep_extra, keep=day_columns(table))


def read_stories(spark: SparkSession, path: str, keep_extra: bool = False) -> DataFrame:
    """Scored story exports.  May hold repeated copies of a row (same stories_id)."""
    return _read(spark, path, schemas.STORIES, keep_extra)


def read_articles(spark: SparkSession, path: str, keep_extra: bool = False) -> DataFrame:
    """Alert-service articles.  May hold repeated copies of a row (same id)."""
    return _read(spark, path, schemas.ARTICLES, keep_extra)


def read_article_events(spark: SparkSession, path: str) -> DataFrame:
    """Article events; `id` is unique."""
    return _read(spark, path, schemas.ARTICLE_EVENTS, False)


def read_article_stories(spark: SparkSession, path: str) -> DataFrame:
    """Which story each article was stored from.  May hold repeated rows."""
    return _read(spark, path, schemas.ARTICLE_STORIES, False)


def read_catalog_fetches(spark: SparkSession, path: str) -> DataFrame:
    """Raw downloads of the project and language-model catalogs."""
    return _read(spark, path, schemas.CATALOG_FETCHES, False)
