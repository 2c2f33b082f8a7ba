"""Whiten vectors: turn them so that their components have variance 1 and no correlation.

Each partition sums up its vectors as a count, a mean and a scatter matrix about
that mean; these merge without loss, one row of the matrix per task.  The
driver only gets the merged matrix, whose size is the number of dimensions
squared.  A pivoted Cholesky factorisation writes it as L times its transpose.
One-sided Jacobi rotations then make the columns of L orthogonal: their squared
norms are the eigenvalues, and the columns over their norms the components.
Working on L instead of the matrix keeps small eigenvalues accurate.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_VECTORS_AT_ONCE = 4096
_RESULT = "id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
_MOMENTS = "dimension int, n long, total decimal(38,0), mean array<double>, scatter array<double>"


class Moments(NamedTuple):
    """Count, exact sums (of whole-number vectors; else zeros), mean and covariance of a table of vectors."""

    n: int
    totals: list[int]
    mean: np.ndarray
    covariance: np.ndarray


def matrix_of(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix, of the numbers' own type."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def moments(vectors: DataFrame) -> Moments | None:
    """Moments of column `vector`, an array of numbers without NULLs and of one length; None without rows.

    Sums of whole numbers are exact (as long as a batch of them fits 64 bits).
    Values are centred before they are multiplied, so large offsets cost no accuracy.
    """

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, totals, mean, scatter = 0, None, 0.0, 0.0
        for values in (matrix_of(b.column(0).slice(i, _VECTORS_AT_ONCE)) for b in batches for i in range(0, b.num_rows, _VECTORS_AT_ONCE)):
            whole = values.sum(axis=0) if values.dtype.kind == "i" else np.zeros(values.shape[1], np.int64)
            own_mean = values.mean(axis=0, dtype=np.float64)
            centred = values - own_mean
            n, mean, scatter = _merged(n, mean, scatter, len(values), own_mean, centred.T @ centred)
            totals = [a + b for a, b in zip(totals or [0] * len(whole), whole.tolist(), strict=True)]
        if n:
            size = len(mean)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(size), pa.int32()), pa.array([n] * size, pa.int64()), _decimals(totals),
                 pa.array([mean] * size, pa.list_(pa.float64())), pa.array(list(scatter), pa.list_(pa.float64()))],
                names=["dimension", "n", "total", "mean", "scatter"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total, mean, row = 0, 0, 0.0, 0.0
        for batch in batches:
            for i, count, own_total, own_mean, own_row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                total += int(own_total)
                n, mean, row = _merged(n, mean, row, count, np.array(own_mean), np.array(own_row), i)
        yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([n], pa.int64()), _decimals([total]),
                                          pa.array([mean], pa.list_(pa.float64())), pa.array([row], pa.list_(pa.float64()))], names=batch.schema.names)

    rows = vectors.select("vector").mapInArrow(part, _MOMENTS).groupBy("dimension").applyInArrow(merge, _MOMENTS).orderBy("dimension").collect()
    if not rows:
        return None
    covariance = np.array([r["scatter"] for r in rows]) / rows[0]["n"]
    return Moments(rows[0]["n"], [int(r["total"]) for r in rows], np.array(rows[0]["mean"]), (covariance + covariance.T) / 2)


def _decimals(values: list[int] | np.ndarray) -> pa.Array:
    """Whole numbers of any size as decimals."""
    fits = isinstance(values, np.ndarray) and values.dtype == np.int64
    return (pa.array(values) if fits else pa.array([str(v) for v in values], pa.string())).cast(pa.decimal128(38, 0))


def _merged(n, mean, scatter, more, other_mean, other_scatter, row: int | None = None):
    """Count, mean and scatter (or one row of it) of two disjoint sets."""
    both, apart = n + more, other_mean - mean
    spread = np.outer(apart, apart) if row is None else apart[row] * apart
    return both, mean + apart * (more / both), scatter + other_scatter + spread * (n * more / both)


def pivoted_cholesky(matrix: np.ndarray, tolerance: float = 1e-13) -> np.ndarray:
    """L with L @ L.T == matrix, one column per pivot, the largest remaining diagonal entry first.

    Stops where what remains is below `tolerance` of the largest entry: L has
    as many columns as the matrix has independent directions.
    """
    left, size = np.diag(matrix).astype(float), len(matrix)
    least = tolerance * left.max(initial=0.0)
    factor, open_ = np.zeros((size, size)), np.ones(size, bool)
    for k in range(size):
        pivot = int(np.argmax(left))
        if left[pivot] <= least:
            return factor[:, :k]
        column = matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]
        factor[open_, k] = column[open_] / np.sqrt(left[pivot])
        open_[pivot] = False
        left = np.where(open_, left - factor[:, k] ** 2, 0.0)
    return factor


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """`factor` times a rotation that makes its columns orthogonal: one-sided Jacobi.

    Each step turns pairs of columns that have no column in common; a sweep
    meets every pair once.
    """
    columns = factor.T.copy()
    count = len(columns) + len(columns) % 2
    columns = np.vstack([columns, np.zeros((count - len(columns), factor.shape[0]))])
    seats = np.arange(count)
    for _ in range(sweeps):
        largest = 0.0
        for _ in range(max(0, count - 1)):
            a, b = seats[:count // 2], seats[count // 2:][::-1]
            x, y = columns[a], columns[b]
            xx, yy, xy = (x * x).sum(axis=1), (y * y).sum(axis=1), (x * y).sum(axis=1)
            skew = np.abs(xy) / np.maximum(np.sqrt(xx * yy), np.finfo(float).tiny)
            largest = max(largest, skew.max())
            turn = skew > 1e-16
            ratio = np.where(turn, (yy - xx) / np.where(turn, 2 * xy, 1), 1)
            tangent = np.where(turn, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
            cosine = 1 / np.hypot(1, tangent)
            columns[a] = cosine[:, None] * (x - tangent[:, None] * y)
            columns[b] = cosine[:, None] * (tangent[:, None] * x + y)
            seats = np.concatenate([seats[:1], np.roll(seats[1:], 1)])
        if largest < 1e-15:
            break
    return columns[:factor.shape[1]].T


def principal_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, components as columns), at most `most`, largest first; directions without variance are left out."""
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    values = (columns ** 2).sum(axis=0)
    order = [i for i in np.argsort(-values, kind="stable")[:most] if values[i] > 0]
    return values[order], columns[:, order] / np.sqrt(values[order])


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the rows whose vector has finite numbers only, and the length that most of these have."""
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where((F.size("vector") > 0) & ~bad)
    usual = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("vector") == (usual["length"] if usual else 0))


def whiten(vectors: DataFrame, components: int = 32, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error) for each row and component.

    Components are numbered from 1, the one with the largest variance first;
    directions without variance have none, so equal vectors give no rows.
    `explained` is a component's share of all variance.  `identity_error` is the
    largest entry by which the covariance of the whitened vectors, measured on
    all of them, differs from the identity.  `deviation` is the exact squared
    distance of a whole-number vector from the mean, times n squared; for
    fractions it is NULL.

    Rows whose vector is NULL or empty, has NULL or non-finite numbers, or
    another length than most take no part; repeated rows count each time.
    """
    rows = usable(vectors, id_col, vector_col)
    found = moments(rows)
    if found is None:
        return vectors.sparkSession.createDataFrame([], _RESULT)
    values, axes = principal_components(found.covariance, components)
    scaled, totals = axes / np.sqrt(values), np.array(found.totals, object)
    whole = rows.schema["vector"].dataType.elementType.typeName() in ("byte", "short", "integer", "long")

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, _VECTORS_AT_ONCE) for b in batches for i in range(0, b.num_rows, _VECTORS_AT_ONCE)):
            own = matrix_of(batch.column(1))
            if whole:
                # Python's numbers where the squares would not fit 64 bits.
                number = object if _large(own, found) else np.int64
                exact = found.n * own.astype(number) - totals.astype(number)
                centred, deviation = exact.astype(float) / found.n, _decimals((exact * exact).sum(axis=1))
            else:
                centred, deviation = own - found.mean, pa.nulls(len(own), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([batch.column(0), deviation, pa.array(list(centred @ scaled), pa.list_(pa.float64()))],
                                             names=["id", "deviation", "whitened"])

    white = rows.mapInArrow(project, "id long, deviation decimal(38,0), whitened array<double>")
    # Turning the vectors again costs less than keeping the whitened ones as files.
    measured = moments(white.select(F.col("whitened").alias("vector")).where(F.size("whitened") > 0))
    error = float(np.abs(measured.covariance - np.eye(len(values))).max()) if measured else 0.0
    explained = F.lit((values / np.trace(found.covariance)).tolist()) if len(values) else F.array().cast("array<double>")
    return white.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "id", (F.col("at") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def _large(values: np.ndarray, found: Moments) -> bool:
    """Whether squared deviations might not fit 64-bit numbers."""
    reach = max(abs(found.n * int(v) - t) for extreme in (values.min(axis=0), values.max(axis=0)) for v, t in zip(extreme, found.totals, strict=True))
    return reach * reach * values.shape[1] >= 1 << 62 or found.n * int(np.abs(values).max()) >= 1 << 62
