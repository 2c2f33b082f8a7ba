"""JDBC readers for the processor and alerts databases.

The reference deployment keeps stories in one PostgreSQL database and
articles and article events in another.  These readers pull a table in
parallel slices of a numeric column, with only filters and columns pushed
into the database, and then conform it to the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsfunnel import schemas
from newsfunnel.sources.tables import conform


def jdbc_options(url: str, table: str, *, partition_column: str, lower_bound: int, upper_bound: int,
                 num_partitions: int, properties: dict[str, str] | None = None) -> dict[str, str]:
    """Reader options for a table read in `num_partitions` range slices of `partition_column`.

    Timestamps are read as `timestamp_ntz` so that wall-clock values do not
    shift with the session time zone.  `num_partitions` also caps the number
    of concurrent database connections.  `properties` (user, password,
    driver, ...) are added as they are and may override the defaults.
    """
    if num_partitions < 1 or upper_bound < lower_bound:
        raise ValueError("need num_partitions >= 1 and lower_bound <= upper_bound")
    options = {
        "url": url,
        "dbtable": table,
        "partitionColumn": partition_column,
        "lowerBound": str(lower_bound),
        "upperBound": str(upper_bound),
        "numPartitions": str(num_partitions),
        "preferTimestampNTZ": "true",
        "fetchsize": "10000",
    }
    options.update(properties or {})
    return options


def read_jdbc_table(spark: SparkSession, url: str, table: str, **kwargs) -> DataFrame:
    """Read `table` over JDBC in parallel range slices (see jdbc_options for the arguments)."""
    return spark.read.format("jdbc").options(**jdbc_options(url, table, **kwargs)).load()


def read_stories_jdbc(spark: SparkSession, url: str, **kwargs) -> DataFrame:
    """The `stories` table of the processor database, sliced on stories_id."""
    kwargs.setdefault("partition_column", "stories_id")
    return conform(read_jdbc_table(spark, url, "stories", **kwargs), schemas.STORIES, keep_extra=True)


def read_articles_jdbc(spark: SparkSession, url: str, **kwargs) -> DataFrame:
    """The `articles` table of the alerts database, sliced on id."""
    kwargs.setdefault("partition_column", "id")
    return conform(read_jdbc_table(spark, url, "articles", **kwargs), schemas.ARTICLES, keep_extra=True)


def read_article_events_jdbc(spark: SparkSession, url: str, **kwargs) -> DataFrame:
    """The `article_events` table of the alerts database, sliced on id."""
    kwargs.setdefault("partition_column", "id")
    return conform(read_jdbc_table(spark, url, "article_events", **kwargs), schemas.ARTICLE_EVENTS, keep_extra=False)
