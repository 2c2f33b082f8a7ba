"""Writers: per-project table layouts and the CSV story export.

Writing one folder per project must not funnel a project into one task: a
single project can hold a large share of all rows.  `write_by_project` first
counts rows per project (a narrow scan of one column) and gives each project
a number of write buckets proportional to its size.  Repeated copies of a row
are dropped by an aggregate that collapses them map-side, and the unique rows
are then shuffled on (project_id, bucket), the bucket being a hash of the row
key, so a large project is written by many tasks and a small one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsfunnel.functions.time import timestamp_text, with_day_columns, without_day_columns
from newsfunnel.session import shared_dir

# Rows per output file that a write bucket aims at.
ROWS_PER_BUCKET = 2_000_000

# CSV dialect of the exports: a header naming the columns in table order;
# fields holding a comma, a double quote or a line break are enclosed in double
# quotes with inner quotes doubled; every other field, spaces included, is
# written as it is; NULL and the empty string are both an empty field; lines
# end with CR LF.  Lines are built with Spark string expressions and written
# by the text writer: the CSV writer would rewrite a line feed inside a quoted
# field as CR LF, changing the value.
CSV_LINE_END = "\r\n"
_NEEDS_QUOTES = '[",\r\n]'


def csv_field(col: str) -> Column:
    """One CSV field: NULL as '', quoted with doubled quotes when it holds a comma, quote or line break."""
    text = F.coalesce(F.col(col).cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(_NEEDS_QUOTES), quoted).otherwise(text)


def csv_line(columns: list[str]) -> Column:
    """The CSV line of a row (without its line end)."""
    return F.concat_ws(",", *[csv_field(c) for c in columns])


def csv_header(columns: list[str]) -> str:
    return ",".join(columns)


def project_buckets(df: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET,
                    partitions: int | None = None) -> DataFrame:
    """(project_id, _buckets): write buckets per project, from a count of its rows.

    A project gets one bucket per `rows_per_bucket` rows, and at least its
    share of `partitions` (the shuffle partitions): a project holding a third
    of all rows is spread over a third of the tasks, however large the table.
    The total comes from a window over the per-project counts, one row each.
    """
    from pyspark.sql import Window

    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = df.groupBy("project_id").agg(F.count(F.lit(1)).alias("_rows"))
    share = F.ceil(F.col("_rows") * F.lit(int(partitions)) / F.sum("_rows").over(Window.partitionBy()))
    by_size = F.ceil(F.col("_rows") / F.lit(rows_per_bucket))
    return sizes.select("project_id", F.greatest(F.lit(1), by_size, share).cast("long").alias("_buckets"))


def _bucket_table(df: DataFrame, rows_per_bucket: int) -> DataFrame:
    """The per-project bucket table, stored in the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return project_buckets(df.select("project_id"), rows_per_bucket).checkpoint()


def _with_bucket(unique: DataFrame, key: str, buckets: DataFrame) -> DataFrame:
    """Add `_bucket`, a hash of `key` over the buckets of the row's project.

    Only projects with several buckets are joined.  Each of them holds more
    than a shuffle partition's share or `rows_per_bucket` of the rows, so there
    are few at any table size and they can be broadcast.
    """
    large = F.broadcast(buckets.where(F.col("_buckets") > 1))
    count = F.coalesce("_buckets", F.lit(1))
    return unique.join(large, "project_id", "left").withColumn(
        "_bucket", F.pmod(F.xxhash64(key), count)).drop("_buckets")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new Parquet table and return the written rows."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread_by_project(df: DataFrame, key: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Drop repeated rows, then lay them out by (project_id, hash bucket of `key`).

    Repeated copies are dropped first by an aggregate whose map-side partial
    step collapses them before any shuffle, so even a key with a huge number
    of copies costs one row per task.  The second shuffle spreads large
    projects over many tasks and keeps small ones in one.
    """
    salted = _with_bucket(without_day_columns(df).distinct(), key, _bucket_table(df, rows_per_bucket))
    return salted.repartition("project_id", "_bucket").drop("_bucket")


def write_by_project(
    df: DataFrame,
    path: str,
    key: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    sort_by: str | None = None,
) -> None:
    """Write one sub-folder `project_id=<id>` per project, each row key once.

    The files omit project_id, which readers recover from the folder names.
    The date of each time is stored too.  With `sort_by`, rows are sorted by
    that column inside each file, so that time-window filters skip most of a
    file by its row-group statistics.  `path` must not exist yet.
    """
    spread = with_day_columns(spread_by_project(df, key, rows_per_bucket))
    if sort_by is not None:
        spread = spread.sortWithinPartitions("project_id", sort_by)
    writer = spread.write.partitionBy("project_id").option("maxRecordsPerFile", rows_per_bucket)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.format(fmt).save(path)


def _csv_ready(df: DataFrame) -> DataFrame:
    """Timestamps as text (`yyyy-MM-dd HH:mm:ss[.ffffff]`); other columns as stored."""
    cols = []
    for field in df.schema.fields:
        if field.dataType.typeName() in ("timestamp_ntz", "timestamp"):
            cols.append(timestamp_text(field.name).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def export_project_csv(stories: DataFrame, project_id: int, path: str) -> DataFrame | None:
    """Write every story of one project, all columns, as CSV part files under `path`.

    Repeated rows are written once.  Each part file starts with the header:
    the first row a task writes carries it (the row number within a task is
    the low 33 bits of monotonically_increasing_id).  A project without
    stories writes nothing and returns None; otherwise the exported rows are
    returned.
    """
    rows = stories.where(F.col("project_id") == F.lit(project_id))
    if rows.select("project_id").isEmpty():
        return None
    unique = without_day_columns(rows).distinct()
    columns = unique.columns
    line = csv_line(columns)
    first_in_task = (F.monotonically_increasing_id() % F.lit(1 << 33)) == 0
    text = F.when(first_in_task, F.concat(F.lit(csv_header(columns) + CSV_LINE_END), line)).otherwise(line)
    _csv_ready(unique).select(text.alias("value")).write.option("lineSep", CSV_LINE_END).text(path)
    return unique


def export_all_projects_csv(stories: DataFrame, path: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> None:
    """Write every project's stories as CSV under `path/project=<id>/bucket=<n>/`.

    Each project folder holds exactly its rows, once each; a large project is
    split into several bucket folders written in parallel.  Every part file
    starts with the header: one header row per (project, bucket) travels with
    the bucket's rows and sorts first in its task, and a task writes one file
    per bucket folder.  Projects without stories get no folder.
    """
    stories = without_day_columns(stories)
    columns = stories.columns
    buckets = _bucket_table(stories, rows_per_bucket)
    # Copies collapse map-side in the distinct before any shuffle.
    rows = _with_bucket(stories.distinct(), "stories_id", buckets).select(*columns, "_bucket", F.lit(1).alias("_order"))
    headers = buckets.select("project_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_buckets") - 1))
                             .alias("_bucket"), F.lit(0).alias("_order"))
    # Header rows join the rows before the layout shuffle, so each bucket's
    # header lands in the task that writes the bucket's rows.
    both = rows.unionByName(headers, allowMissingColumns=True).repartition("project_id", "_bucket")
    header = F.lit(csv_header(columns))
    lines = _csv_ready(both).select(
        F.col("project_id").alias("project"), F.col("_bucket").alias("bucket"), "_order",
        F.when(F.col("_order") == 0, header).otherwise(csv_line(columns)).alias("value"))
    ordered = lines.sortWithinPartitions("project", "bucket", "_order").drop("_order")
    ordered.write.partitionBy("project", "bucket").option("lineSep", CSV_LINE_END).text(path)
