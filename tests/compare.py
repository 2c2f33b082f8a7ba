"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("stories", "articles", "article_events", "article_stories", "catalog_fetches")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else round(f, 9)
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def rows(seq) -> list[tuple]:
    out = [tuple(norm(x) for x in r) for r in seq]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def assert_same(spark_rows, duck_rows, context: str = "") -> None:
    a, b = rows(spark_rows), rows(duck_rows)
    if a != b:
        sa, sb = set(a), set(b)
        only_spark = sorted(sa - sb, key=repr)[:5]
        only_duck = sorted(sb - sa, key=repr)[:5]
        raise AssertionError(
            f"{context}: {len(a)} Spark rows vs {len(b)} DuckDB rows; "
            f"only in Spark {only_spark}; only in DuckDB {only_duck}"
        )
