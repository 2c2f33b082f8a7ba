"""Helpers shared by the text operators: batch sizes, row folds, per-worker objects."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# White space as Python's `\s` and Unicode see it differs in U+001C..U+001F;
# word operators use the ASCII separators only: blank, tab, LF, VT, FF, CR.
WORD = r"[^ \t\n\x0b\x0c\r]+"

_WORKER_OBJECTS: dict[Any, Any] = {}


def read_texts_in_small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let Spark hand Python workers at most `rows` texts at once, unless the session has a limit of its own.

    Spark's default of 10,000 rows suits numbers.  As many long texts fill
    memory several times over, in the executor and in each of its workers.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(setting) == "10000":
        spark.conf.set(setting, str(rows))


def text_or_empty(text: str | Column = "text") -> Column:
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column, F.lit(""))


def fold(doc_id: str | Column, folds: int) -> Column:
    """crc32 of the id as text, modulo `folds`: a stable split into folds (NULL ids: fold 0)."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.pmod(F.crc32(column.cast("string")), F.lit(folds)), F.lit(0)).cast("int")


def worker_object(key: Any, make: Callable[[], Any]) -> Any:
    """The object of `key`, kept between the tasks that a Python worker runs until it starts on something else."""
    release_others(key)
    if key not in _WORKER_OBJECTS:
        _WORKER_OBJECTS[key] = make()
    return _WORKER_OBJECTS[key]


def release_others(key: Any = None) -> None:
    """Free what the worker keeps for operators other than `key`: workers outlive jobs, and many may wait side by side."""
    for other in [k for k in _WORKER_OBJECTS if k != key]:
        del _WORKER_OBJECTS[other]


def scale(df: DataFrame, rows_per_part: int, rows: int | None = None) -> int:
    """How many parts of about `rows_per_part` rows hold `df`; at least one."""
    count = df.count() if rows is None else rows
    return max(1, -(-count // rows_per_part))
