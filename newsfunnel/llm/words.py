"""Hashed words and word runs of many texts at once, as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType

_STEP = 0x9E3779B97F4A7C15


class HashedWords:
    """The words of several texts as one array of 64-bit hashes.

    Words are separated by the ASCII blanks (space and U+0009 to U+000D).  With
    `fold_case` the letters A to Z count as a to z.
    """

    def __init__(self, texts: list[str | None], fold_case: bool = False):
        data = [(t or "").encode("utf-8") for t in texts]
        words = [(d.lower() if fold_case else d).split() for d in data]
        self.counts = np.array([len(w) for w in words], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.counts)[:-1]]).astype(np.int64) if len(words) else self.counts
        self.hashes = np.fromiter((h for own in words for h in map(xxhash.xxh3_64_intdigest, own)),
                                  np.uint64, int(self.counts.sum()))

    def runs(self, length: int) -> np.ndarray:
        """Hash of the `length` words from each word on; runs that leave their text or the array are meaningless."""
        found = np.zeros(len(self.hashes), np.uint64)
        for step in range(min(length, len(found))):
            found[:len(found) - step] += self.hashes[step:] * np.uint64(pow(_STEP, step + 1, 1 << 64))
        return mixed(found)

    def places(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """(text, position in it) of every run of `length` words that lies within one text."""
        runs = np.maximum(self.counts - length + 1, 0)
        text = np.repeat(np.arange(len(runs)), runs)
        return text, np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def packed(texts: list[str | None]) -> pa.Array:
    """Texts compressed one by one; NULL stays NULL."""
    tool = zstandard.ZstdCompressor(level=3)
    return pa.array([None if t is None else tool.compress(t.encode("utf-8")) for t in texts], pa.binary())


@arrow_udf(BinaryType())
def packed_text(texts: pa.Array) -> pa.Array:
    """Texts compressed for a shuffle; NULL stays NULL."""
    return packed(texts.to_pylist())


def unpacked(texts: pa.Array) -> Iterator[str | None]:
    """The texts that were packed, one at a time."""
    tool = zstandard.ZstdDecompressor()
    return (t.as_py() if not t.is_valid else tool.decompress(t.as_py()).decode("utf-8") for t in texts)
