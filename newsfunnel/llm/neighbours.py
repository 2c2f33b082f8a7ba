"""Approximate nearest neighbours with a hash-prefix forest.

Vectors are divided into blocks.  Over each block every tree of the forest
hashes the vectors to strings of bits (the sides of random hyperplanes) and
keeps them as a sorted array, so that the vectors sharing a prefix with a query
are one run of it.  A query descends each tree to its longest match and then
ascends all trees together, one bit at a time, until their runs hold the wanted
share of the block.  The vectors found are ranked by their exact distance, and
the best of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsfunnel.llm.common import scale
from newsfunnel.session import stored

BITS = 32


class PrefixForest:
    """Sorted arrays of bit strings over one block of vectors."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 17):
        self.vectors, self.centre = vectors, vectors.mean(axis=0)
        planes = np.random.default_rng(seed).standard_normal((trees, vectors.shape[1], BITS))
        self.planes = planes
        codes = self.codes(vectors)
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(codes, self.order, axis=1)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """One row per tree: the bit string of every vector, first bit highest."""
        powers = 1 << np.arange(BITS - 1, -1, -1, dtype=np.int64)
        return np.stack([((vectors - self.centre) @ plane > 0) @ powers for plane in self.planes])

    def candidates(self, queries: np.ndarray, wanted: int) -> list[np.ndarray]:
        """Rows found for each query: the trees' runs at the longest common prefix length that holds `wanted` rows."""
        codes = self.codes(queries)
        trees, count = codes.shape
        low, high = np.zeros((trees, count), np.int64), np.zeros((trees, count), np.int64)
        open_ = np.ones(count, bool)
        for length in range(BITS, -1, -1):
            at = np.flatnonzero(open_)
            if not len(at):
                break
            span = 1 << (BITS - length)
            for tree in range(trees):
                first = codes[tree, at] // span * span
                low[tree, at] = np.searchsorted(self.sorted[tree], first)
                high[tree, at] = np.searchsorted(self.sorted[tree], first + span)
            open_[at] = (high[:, at] - low[:, at]).sum(axis=0) < wanted
        found = []
        for query in range(count):
            held = np.zeros(len(self.vectors), bool)
            for tree in range(trees):
                held[self.order[tree, low[tree, query]:high[tree, query]]] = True
            found.append(np.flatnonzero(held))
        return found


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the rows that can take part: an id, and a finite vector other than zero."""
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
            .where(F.col("id").isNotNull() & F.col("vector").isNotNull())
            .where(~bad & F.exists("vector", lambda x: x != 0)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding",
            trees: int = 48, share: float = 0.75, block_rows: int = 32768) -> DataFrame:
    """(query_id, rank, id, score): the k nearest rows of `vectors` found for each row of `queries`.

    Score is the Euclidean distance, computed in double precision; ties go to
    the smaller id.  A row is never its own neighbour, rows repeated under one
    id count once, and only vectors of equal length are compared.  NULL, zero
    and non-finite vectors take no part.

    `share` is the number of rows that a query collects over all trees, counted
    with repeats, as a share of the block; it sets the recall at every size.
    Equal vectors are searched once: each distinct vector carries its k + 1
    smallest ids, as no others can be among the k nearest.

    Each vector is shuffled once, to its block of about `block_rows`.  The
    queries, far fewer, go to every block and stream past it: a task holds one
    block, however many queries there are.  Smaller tables have smaller blocks,
    so that every core gets one.
    """
    first = Window.partitionBy("vector").orderBy("id")
    distinct = stored(usable(vectors, id_col, vector_col).distinct()
                      .withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
                      .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "distinct_vectors")
    asked = stored(usable(queries, id_col, vector_col).distinct(), "query_vectors")
    rows, cores = distinct.count(), vectors.sparkSession.sparkContext.defaultParallelism
    blocks = max(scale(distinct, block_rows, rows), min(scale(distinct, 4096, rows), cores))
    held = distinct.select(F.pmod(F.xxhash64(F.col("ids")[0], F.lit(1)), F.lit(blocks)).cast("int").alias("block"),
                           F.lit(None).cast("long").alias("query_id"), "ids", "vector")
    sent = asked.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                        F.col("id").alias("query_id"), F.lit(None).cast("array<long>").alias("ids"), "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, waiting, forests = None, [], {}
        for part in _runs(batches):
            if part["query_id"][0].as_py() is None:
                if part["block"][0].as_py() != block:
                    block, waiting, forests = part["block"][0].as_py(), [], {}
                waiting.append(part)
            elif part["block"][0].as_py() == block:
                if waiting:
                    forests = {length: (PrefixForest(own, trees), ids) for length, (own, ids) in _by_length(pa.concat_tables(waiting), "ids").items()}
                    waiting = []
                yield from _answers(forests, part, k, share).to_batches()

    best = Window.partitionBy("query_id").orderBy("score", "id")
    return (held.unionByName(sent).repartition("block").sortWithinPartitions("block", F.asc_nulls_first("query_id"))
            .mapInArrow(search, "query_id long, id long, score double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches cut where the block changes, or where its queries begin."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        blocks, asked = table["block"].to_numpy(), table["query_id"].is_valid().to_numpy()
        cuts = np.flatnonzero((np.diff(blocks) != 0) | (asked[1:] != asked[:-1])) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(table)], strict=True):
            if end > start:
                yield table.slice(start, end - start)


def _answers(forests: dict[int, tuple[PrefixForest, list]], queries: pa.Table, k: int, share: float) -> pa.Table:
    """(query_id, id, score): the k nearest rows of one block for each query."""
    found: list[tuple[int, int, float]] = []
    for length, (asked, query_ids) in _by_length(queries, "query_id").items():
        if length not in forests:
            continue
        forest, ids = forests[length]
        wanted = max(int(share * len(forest.vectors)), 2 * (k + 1) * len(forest.planes))
        for start in range(0, len(asked), 1024):
            own = asked[start:start + 1024]
            for query_id, query, near in zip(query_ids[start:start + 1024], own, forest.candidates(own, wanted), strict=True):
                distances = np.sqrt(((forest.vectors[near] - query) ** 2).sum(axis=1))
                if len(near) > k + 1:
                    cut = np.partition(distances, k)[k]
                    near, distances = near[distances <= cut], distances[distances <= cut]
                pairs = sorted((d, i) for d, row in zip(distances.tolist(), near, strict=True) for i in ids[row] if i != query_id)
                found += [(query_id, i, d) for d, i in pairs[:k]]
    columns = list(zip(*found, strict=True)) if found else [[]] * 3
    types = [pa.int64(), pa.int64(), pa.float64()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["query_id", "id", "score"])


def _by_length(table: pa.Table, id_col: str) -> dict[int, tuple[np.ndarray, list]]:
    """{vector length: (matrix in double precision, ids of its rows)}."""
    lists, ids = table["vector"].combine_chunks(), table[id_col].to_pylist()
    if isinstance(lists, pa.ChunkedArray):
        lists = pa.concat_arrays(lists.chunks) if lists.num_chunks else pa.array([], lists.type)
    lengths = np.asarray(lists.value_lengths())
    found = {}
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        values = lists.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False)
        found[length] = (values.astype(np.float64).reshape(len(at), length), [ids[i] for i in at])
    return found
