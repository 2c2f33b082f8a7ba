"""Find stretches in which a text repeats itself with a fixed period, and collapse them.

A run is a maximal stretch of words in which every word equals the one `period`
words before it, with at least two periods.  For each period p a grid of words
p apart is enough to meet every such run (the steps of all grids form a harmonic
series), and the run around a grid word follows from how far the text and the
same text shifted by p agree, forwards and backwards.

How far two places agree is their longest common extension.  Only the suffixes
at the places of a difference cover are sorted: from any two places, at most a
few words later, both are sampled.  Those words are compared one by one; from
there the least common prefix between the two in sorted order has the answer,
which a sparse table holds for every range.  Many texts are searched at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsfunnel.llm.common import text_or_empty

#: The differences of these places, modulo STEP, are all numbers below STEP.
COVER, STEP = (0, 1, 3, 9), 13
LEAST_WORDS = 12
_WORDS_AT_ONCE = 300_000
_PLACES_AT_ONCE = 1_000_000


class Extensions:
    """Longest common extensions within one array of whole numbers, by a difference cover."""

    def __init__(self, values: np.ndarray):
        self.count = len(values)
        # Endings that differ from everything, so that nothing agrees beyond the array.
        self.values = np.append(values, np.arange(3 * STEP) + (values.max(initial=0) + 1))
        places = np.arange(self.count + STEP)
        sampled = np.isin(places % STEP, COVER)
        # The samples of one class follow each other: what comes STEP words later is the next entry.
        classes = [places[sampled & (places % STEP == c)] for c in COVER]
        self.samples = np.concatenate(classes)
        self.stops = np.repeat(np.cumsum([len(c) for c in classes]), [len(c) for c in classes])
        self.slot = np.full(len(places), -1)
        self.slot[self.samples] = np.arange(len(self.samples))
        blocks = self.values[self.samples[:, None] + np.arange(STEP)]
        _, names = np.unique(np.ascontiguousarray(blocks).view(np.dtype((np.void, blocks.itemsize * STEP))).ravel(), return_inverse=True)
        levels = self._sort(names.ravel())
        order = np.argsort(levels[-1], kind="stable")
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self.table = self._least(self._common(levels, order[:-1], order[1:]))
        # Words from two places, modulo STEP, to the first later ones that are both sampled.
        self.to_sample = np.array([[next(d for d in range(STEP) if (i + d) % STEP in COVER and (j + d) % STEP in COVER)
                                    for j in range(STEP)] for i in range(STEP)])

    def _sort(self, names: np.ndarray) -> list[np.ndarray]:
        """Ranks of the samples by their first 1, 2, 4, ... blocks, until all differ."""
        levels, reach = [names], 1
        while levels[-1].max() + 1 < len(names):
            now = levels[-1]
            behind = np.arange(len(now)) + reach
            # A suffix that reaches the end of its class is unique by its ending.
            after = np.where(behind < self.stops, now[np.minimum(behind, len(now) - 1)] + 1, 0)
            levels.append(np.unique(now * (len(now) + 2) + after, return_inverse=True)[1].ravel())
            reach *= 2
        return levels

    def _common(self, levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words that the suffixes of samples a and b have in common."""
        a, b, blocks = a.copy(), b.copy(), np.zeros(len(a), np.int64)
        for power in range(len(levels) - 2, -1, -1):
            same = levels[power][a] == levels[power][b]
            step = np.where(same, 1 << power, 0)
            blocks, a, b = blocks + step, a + step, b + step
        x, y = self.samples[a], self.samples[b]
        return blocks * STEP + self._agree(x, y, np.full(len(x), STEP))

    def _agree(self, x: np.ndarray, y: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Words in common from places x and y on, counted up to `most` (at most STEP)."""
        found, open_ = np.zeros(len(x), np.int64), np.flatnonzero(most > 0)
        for step in range(STEP):
            if not len(open_):
                break
            open_ = open_[self.values[x[open_] + step] == self.values[y[open_] + step]]
            found[open_] = step + 1
            open_ = open_[most[open_] > step + 1]
        return found

    @staticmethod
    def _least(common: np.ndarray) -> list[np.ndarray]:
        """Sparse table: entry i of level k is the least of the 2**k values from i on."""
        table = [common]
        while 2 << (len(table) - 1) <= len(common):
            half = 1 << (len(table) - 1)
            table.append(np.minimum(table[-1][:-half], table[-1][half:]))
        return table

    def common(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many words agree from each place of x and the other one of y on."""
        ahead = self.to_sample[x % STEP, y % STEP]
        found = self._agree(x, y, ahead)
        on = np.flatnonzero(found == ahead)
        a, b = self.rank[self.slot[x[on] + ahead[on]]], self.rank[self.slot[y[on] + ahead[on]]]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level).tolist():
            at = level == k
            found[on[at]] += np.minimum(self.table[k][low[at]], self.table[k][high[at] - (1 << k)])
        return found


def grid_places(starts: np.ndarray, counts: np.ndarray, words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) of the grid words that may lie in a run of at least `least` words.

    A run's words agree with those one period later over at least
    max(period, least - period) words, which is the step of the grid.  One side
    of the grid word must then hold about half of them; a few are compared here.
    """
    text = np.repeat(np.arange(len(counts)), counts // 2)
    period = np.arange(len(text)) - np.repeat(np.cumsum(counts // 2) - counts // 2, counts // 2) + 1
    step = np.maximum(period, least - period)
    fit = counts[text] >= period + step
    text, period, step = text[fit], period[fit], step[fit]
    places = (counts[text] - period - 1) // step + 1
    before = np.cumsum(places) - places
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    cuts = np.searchsorted(before, np.arange(0, int(places.sum()) + 1, _PLACES_AT_ONCE))
    for low, high in zip(cuts, np.append(cuts[1:], len(text)), strict=True):
        if low == high:
            continue
        own = places[low:high]
        each = np.repeat(np.arange(low, high), own)
        at = starts[text[each]] + (np.arange(len(each)) - (before[each] - before[low])) * step[each]
        same = words[at] == words[at + period[each]]
        at, each = at[same], each[same]
        # Texts are parted by values of their own, so leaving one ends the agreement.
        ahead = back = np.ones(len(at), bool)
        for k in (1, 2, 3):
            short = (step[each] - 1) // 2 < k
            ahead = ahead & (short | (words[at + k] == words[at + period[each] + k]))
            back = back & (short | (words[at - k] == words[at + period[each] - k]))
        found.append((at[ahead | back], period[each[ahead | back]]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def runs_of(texts: list[np.ndarray], least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, length, period) of every run in some texts, given as arrays of word numbers below 2**62.

    Sorted by text, start and period.  The period is the smallest one of the
    run; a run has at least `least` words and two periods.
    """
    counts = np.array([len(t) for t in texts], np.int64)
    parted, starts, place = [np.arange(8) - 8], np.zeros(len(texts), np.int64), 8
    for i, own in enumerate(texts):
        parted += [own, np.array([-9 - i])]
        starts[i], place = place, place + len(own) + 1
    words = np.concatenate([*parted, -9 - len(texts) - np.arange(8)])
    at, period = grid_places(starts, counts, words, least)
    if not len(at):
        return (np.empty(0, np.int64),) * 4

    # Only the texts that such places lie in need the search structures.
    text = np.searchsorted(starts, at, side="right") - 1
    held = np.unique(text)
    if len(held) < len(texts):
        fewer, start, length, period = runs_of([texts[i] for i in held.tolist()], least)
        return held[fewer] if len(fewer) else fewer, start, length, period
    _, dense = np.unique(words, return_inverse=True)
    dense = dense.ravel()
    ahead = Extensions(dense).common(at, at + period)
    end = len(dense) - 1
    back = Extensions(dense[::-1]).common(end - at + 1, end - at - period + 1)
    start, length = at - back, ahead + back + period
    full = (length >= least) & (length >= 2 * period)
    rows = np.unique(np.stack([text, start - starts[text], length, period])[:, full], axis=1)
    # The same stretch is also found with multiples of its period; the smallest comes first.
    first = np.append(True, (rows[:3, 1:] != rows[:3, :-1]).any(axis=0))[:rows.shape[1]]
    text, start, length, period = rows[:, first]
    order = np.lexsort((period, start, text))
    return text[order], start[order], length[order], period[order]


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for every row of `docs`.

    `runs` lists the start (a word number from 0), length and period of every
    run of at least `least` words, by start and period.  `collapsed` is the
    text without the words that any run repeats: those behind its first period.
    The other words are joined by one space.  Words are separated by ASCII
    blanks; NULL and blank texts have no runs and collapse to the empty text.
    """

    def search(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, str]]:
        split = [t.split() for t in texts]
        hashed = [np.fromiter(map(xxhash.xxh3_64_intdigest, own), np.uint64, len(own)).view(np.int64) >> 2 & (1 << 61) - 1 for own in split]
        text, *rest = runs_of(hashed, least)
        found = np.stack(rest, axis=1)
        bounds = np.searchsorted(text, np.arange(len(texts) + 1))
        for own, low, high in zip(split, bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if low == high:
                yield len(own), found[:0], b" ".join(own).decode()
                continue
            start, length, period = found[low:high].T
            change = np.zeros(len(own) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            gone = np.cumsum(change[:-1]) > 0
            yield len(own), found[low:high], b" ".join(w for w, g in zip(own, gone.tolist(), strict=True) if not g).decode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [t.encode() for t in batch.column(1).to_pylist()]
            first, size = 0, 0
            for i, text in enumerate(data, 1):
                size += len(text) // 6
                if size >= _WORDS_AT_ONCE or i == len(data):
                    yield _rows(batch.column(0).slice(first, i - first), list(search(data[first:i])))
                    first, size = i, 0

    return (docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
            .mapInArrow(run, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"))


def _rows(ids: pa.Array, found: list[tuple[int, np.ndarray, str]]) -> pa.RecordBatch:
    all_runs = np.concatenate([r for _, r, _ in found])
    offsets = np.append(0, np.cumsum([len(r) for _, r, _ in found])).astype(np.int32)
    fields = [pa.array(all_runs[:, i], pa.int64()) for i in range(3)]
    runs = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, names=["start", "length", "period"]))
    return pa.RecordBatch.from_arrays([ids, pa.array([n for n, _, _ in found], pa.int64()), runs, pa.array([t for _, _, t in found], pa.string())],
                                      names=["doc_id", "n_words", "runs", "collapsed"])


def digested(found: DataFrame) -> DataFrame:
    """One row per row of collapse_runs: its longest run and digests of all runs and of the collapsed text.

    The longest run is the one with the smallest start, then period, where
    several are as long; without runs its columns are NULL.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[k].cast("string") for k in ("start", "length", "period"))), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"), F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
