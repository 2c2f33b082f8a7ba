"""A count-min sketch of 64-bit hashes, counted by partition and merged by slice."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsfunnel.llm.common import release_others
from newsfunnel.llm.words import mixed

SLICE_CELLS = 1 << 22
TEXTS_AT_ONCE = 1000
_HITS_HELD = 1_000_000


class Levels:
    """For every cell, how many of some thresholds its count reaches, as one bitmap per threshold."""

    def __init__(self, planes: np.ndarray, cells: int, rows: int):
        self.planes, self.cells, self.rows = planes, cells, rows

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Level of each hash: never below that of its true count."""
        found = np.full(len(hashes), len(self.planes), np.uint8)
        for cell in cells_of(hashes, self.cells, self.rows):
            byte, bit = cell >> np.uint64(3), (cell & np.uint64(7)).astype(np.uint8)
            level = np.zeros(len(hashes), np.uint8)
            for plane in self.planes:
                level += (plane[byte] >> bit) & 1
            found = np.minimum(found, level)
        return found


def cells_of(hashes: np.ndarray, cells: int, rows: int) -> list[np.ndarray]:
    """The cells, one per row of the sketch, that count each hash."""
    found = []
    for _ in range(rows):
        hashes = mixed(hashes)
        found.append(hashes % np.uint64(cells))
    return found


def cells_for(texts: DataFrame, bytes_per_cell: float, memory_bytes: int, thresholds: int = 1) -> int:
    """Cells in proportion to the UTF-8 bytes of column `text`, at most as many as `memory_bytes` hold in each worker."""
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    return int(max(8, min(8 * memory_bytes // thresholds, max(SLICE_CELLS, size // bytes_per_cell))))


def count_hashes(texts: DataFrame, hashes: Callable[[list[str | None]], np.ndarray], cells: int,
                 thresholds: tuple[int, ...] = (2,), rows: int = 2) -> Levels:
    """Count what `hashes` makes of column `text` of every row.

    Partitions send the cells they hit with their counts; one task per slice of
    the sketch adds them up.  The driver gets len(thresholds) * cells / 8 bytes.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_others()
        held, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                new = cells_of(hashes(batch.column(0).slice(start, TEXTS_AT_ONCE).to_pylist()), cells, rows)
                held += new
                size += sum(map(len, new))
                if size >= _HITS_HELD:
                    yield _slices(held)
                    held, size = [], 0
        if size:
            yield _slices(held)

    def merge(table: pa.Table) -> pa.Table:
        counts = np.zeros(SLICE_CELLS, np.int64)
        for steps, times in zip(table["steps"], table["times"], strict=True):
            planes = np.frombuffer(zstandard.decompress(steps.as_py()), np.uint8).reshape(4, -1)
            cell = np.cumsum(np.ascontiguousarray(planes.T).view(np.uint32).ravel(), dtype=np.uint32)
            counts[cell] += np.frombuffer(zstandard.decompress(times.as_py()), np.uint8)
        bits = b"".join(np.packbits(counts >= t, bitorder="little").tobytes() for t in thresholds)
        return pa.table({"slice": table["slice"].slice(0, 1), "bits": pa.array([bits])})

    merged = (texts.select("text").mapInArrow(count, "slice int, steps binary, times binary")
              .groupBy("slice").applyInArrow(merge, "slice int, bits binary").toLocalIterator())
    planes = np.zeros((len(thresholds), -(-cells // SLICE_CELLS), SLICE_CELLS // 8), np.uint8)
    for row in merged:
        planes[:, row["slice"]] = np.frombuffer(row["bits"], np.uint8).reshape(len(thresholds), -1)
    return Levels(planes.reshape(len(thresholds), -1), cells, rows)


def _slices(held: list[np.ndarray]) -> pa.RecordBatch:
    """Per slice: the differences between the sorted cells, and how often each was hit (255 at most)."""
    cell, times = np.unique(np.concatenate(held), return_counts=True)
    slices, first = np.unique(cell // np.uint64(SLICE_CELLS), return_index=True)
    within, times = (cell % np.uint64(SLICE_CELLS)).astype(np.uint32), np.minimum(times, 255).astype(np.uint8)
    tool = zstandard.ZstdCompressor(level=1)
    # Steps are small: with all first bytes together, then all second ones, the zeros take no room.
    steps = [tool.compress(np.diff(own, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()) for own in np.split(within, first[1:])]
    return pa.RecordBatch.from_arrays(
        [pa.array(slices.astype(np.int32)), pa.array(steps, pa.binary()),
         pa.array([tool.compress(own.tobytes()) for own in np.split(times, first[1:])], pa.binary())],
        names=["slice", "steps", "times"])
