"""Shared building blocks of the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsfunnel.functions.time import without_day_columns

# Hash slices of a group that are ranked on their own first.
SLICES = 64


def keys_of(keys: Sequence[str | Column]) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def distinct_count(df: DataFrame, keys: Sequence[str | Column], id_col: str, alias: str) -> DataFrame:
    """Exact number of distinct `id_col` per group (NULL ids are not counted)."""
    return df.groupBy(*keys_of(keys)).agg(F.count_distinct(F.col(id_col)).alias(alias))


def equals_if_given(col: str, value) -> Column:
    """`col = value`, or TRUE when value is None (no filter)."""
    if value is None:
        return F.lit(True)
    return F.col(col) == F.lit(value)


def project_filter(df: DataFrame, project_id: int | None) -> DataFrame:
    """Rows of one project, or all rows when project_id is None."""
    if project_id is None:
        return df
    return df.where(F.col("project_id") == F.lit(int(project_id)))


def unique_rows(df: DataFrame, key: str) -> DataFrame:
    """One row per key.

    Rows that share a key are exact copies of each other, so a distinct over
    the (schema-conformed) columns keeps one row per key.  It runs as a hash
    aggregate on the columns, which also collapses copies map-side, where a
    keyed dedupe would sort to keep the first of each string column.
    """
    return without_day_columns(df).distinct()


def top_keys(
    df: DataFrame,
    k: int,
    order: Sequence[Column],
    key: str,
    partition_by: Sequence[str] = (),
    order_columns: Sequence[str] = (),
) -> DataFrame:
    """(partition_by..., key) of the first k distinct keys by `order` per group.

    The ranking runs on the narrow (group, key, `order_columns`) rows after
    repeated copies are dropped by an aggregate, whose map-side partial step
    collapses copies before they are shuffled, however many there are.
    Without groups this is an ordered limit, which every partition applies
    first.  With groups, hash slices of each group are ranked first and only
    their first k keys meet in one task, however large the group is.
    """
    from pyspark.sql import Window

    groups = list(partition_by)
    narrow = df.select(*groups, key, *order_columns).dropDuplicates([*groups, key])
    if not groups:
        return narrow.orderBy(*order, F.col(key)).limit(int(k)).select(key)
    ranked = narrow.withColumn("_slice", F.pmod(F.xxhash64(key), F.lit(SLICES)))
    for parts in ([*groups, "_slice"], groups):
        window = Window.partitionBy(*parts).orderBy(*order, F.col(key))
        ranked = ranked.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") <= F.lit(int(k)))
    return ranked.select(*groups, key)


def top_distinct(
    df: DataFrame,
    k: int,
    order: Sequence[Column],
    key: str,
    partition_by: Sequence[str] = (),
    order_columns: Sequence[str] = (),
) -> DataFrame:
    """All columns of the first k distinct keys by `order`, per group of `partition_by`.

    The keys come from top_keys; they pick their full rows with a semi-join
    against a size-checked broadcast, and the surviving copies collapse
    map-side again.
    """
    groups = list(partition_by)
    chosen = top_keys(df, k, order, key, groups, order_columns)
    picked = df.join(bounded_broadcast(chosen), [*groups, key], "left_semi").dropDuplicates([*groups, key])
    return without_day_columns(picked.select(*df.columns))


# Largest small table (in rows) that operators broadcast after measuring it.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialise `small` in the shared checkpoint folder and broadcast it if it is small enough.

    The checkpoint cuts the lineage, so measuring the row count does not
    recompute the table when it is joined.  Above `max_rows` the table is
    joined normally and adaptive execution chooses the join.
    """
    from newsfunnel.session import shared_dir

    shared_dir(small.sparkSession)
    stored = small.checkpoint(eager=True)
    return F.broadcast(stored) if stored.count() <= max_rows else stored
