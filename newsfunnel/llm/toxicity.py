"""Toxicity scores by the nearest labelled examples.

The labelled documents are kept as TF-IDF vectors over the terms that tell
toxic from other documents, in an inverted index whose postings are cut into
blocks of examples.  The largest weight of each term in each block bounds the
cosine of every example in it, so a search reads blocks by falling bound and
stops when no unread block can still reach the k nearest: the result is exact.
The neighbours vote, weighted by similarity, and a monotone curve fitted on the
examples themselves turns the vote into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from newsfunnel.llm.common import release_others
from newsfunnel.session import stored

_LETTERS = re.compile(r"[^\W\d_]+")
STEMS = (5, 7)
BLOCK = 64
_MEMO_ENTRIES = 50_000


def words_of(text: str | None) -> list[str]:
    return _LETTERS.findall((text or "").lower())


def terms_of(word: str) -> list[str]:
    """The terms that a word stands for: itself, and its starts, which outlast its endings."""
    return [word, *(word[:n] + "-" for n in STEMS if len(word) > n)]


def _counted(words: list[str]) -> Counter[str]:
    counts: Counter[str] = Counter()
    for word, times in Counter(words).items():
        for term in terms_of(word):
            counts[term] += times
    return counts


def labelled_sample(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """(doc_id, text, toxic) of at most `max_examples` labelled documents, the same ones on every run.

    Labels other than 0 and 1 are ignored; of a repeated id the largest label counts.
    """
    chosen = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def term_counts(sample: DataFrame) -> DataFrame:
    """(doc_id, toxic, terms): the term frequencies of each example, counted on the executors."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_others()
        for batch in batches:
            counts = [list(_counted(words_of(t.as_py())).items()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(counts, pa.map_(pa.string(), pa.int32()))],
                names=["doc_id", "toxic", "terms"])

    return (sample.select(F.col("doc_id").cast("long"), "text", F.col("toxic").cast("int"))
            .mapInArrow(count, "doc_id long, toxic int, terms map<string,int>"))


def telling_terms(counts: DataFrame, max_terms: int, min_z: float, min_lift: float) -> dict[str, int]:
    """{term: examples holding it} for the terms whose share among toxic examples is far above the rest.

    `min_z` is the least two-proportion z value and `min_lift` the least ratio
    of the two shares; at most `max_terms` stay.
    """
    totals = counts.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("t")).first()
    n, toxic = totals["n"], totals["t"]
    if not toxic or toxic == n:
        return {}
    held = F.col("held") / n
    z = (F.col("t") / toxic - (F.col("held") - F.col("t")) / (n - toxic)) / F.sqrt(
        held * (1 - held) * (1 / toxic + 1 / (n - toxic)) + 1e-12)
    rows = (counts.select("toxic", F.explode(F.map_keys("terms")).alias("term"))
            .groupBy("term").agg(F.count("*").alias("held"), F.sum("toxic").alias("t"))
            .where("t >= 3").withColumn("z", z).where(F.col("z") >= min_z)
            .where(F.col("t") / toxic >= min_lift * (F.col("held") - F.col("t")) / (n - toxic))
            .orderBy(F.desc("z"), "term").limit(max_terms).collect())
    return {r["term"]: r["held"] for r in rows}


class TellingTerms(dict):
    """word -> those of its terms that are in the index."""

    def __init__(self, idf: dict[str, float]):
        super().__init__()
        self.idf = idf

    def __missing__(self, word: str) -> tuple[str, ...]:
        if len(self) >= 5 * _MEMO_ENTRIES:
            self.clear()
        found = self[word] = tuple(t for t in terms_of(word) if t in self.idf)
        return found

    def __reduce__(self):
        return TellingTerms, (self.idf,)


@dataclass
class ToxicityIndex:
    """Labelled examples in a block-max inverted index, with the fitted score curve."""

    idf: dict[str, float]
    ids: np.ndarray
    toxic: np.ndarray
    vectors: list[dict[str, float]]
    k: int
    empty_score: float
    curve: tuple[np.ndarray, np.ndarray] = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    _memo: dict = field(default_factory=dict, repr=False)

    def __post_init__(self):
        self.terms = {t: i for i, t in enumerate(self.idf)}
        blocks = -(-len(self.ids) // BLOCK)
        self.block_max = np.zeros((len(self.terms), blocks))
        held: dict[tuple[int, int], tuple[list[int], list[float]]] = {}
        for row, vector in enumerate(self.vectors):
            for term, weight in vector.items():
                t, b = self.terms[term], row // BLOCK
                slots, weights = held.setdefault((t, b), ([], []))
                slots.append(row % BLOCK)
                weights.append(weight)
                self.block_max[t, b] = max(self.block_max[t, b], weight)
        self._telling = TellingTerms(self.idf)
        self.postings = {key: (np.array(s), np.array(w)) for key, (s, w) in held.items()}

    def vector(self, counts: dict[str, int]) -> dict[str, float]:
        """Unit-length TF-IDF weights of the telling terms."""
        raw = {t: (1 + np.log(n)) * self.idf[t] for t, n in counts.items() if t in self.idf}
        length = np.sqrt(sum(w * w for w in raw.values()))
        return {t: float(w / length) for t, w in sorted(raw.items())} if length else {}

    def nearest(self, vector: dict[str, float], without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """(rows, cosines) of the k most similar examples with cosine above 0, ties to the earlier row."""
        terms = [(self.terms[t], w) for t, w in vector.items()]
        bounds = sum(w * self.block_max[t] for t, w in terms)
        rows, cosines = np.empty(0, np.int64), np.empty(0)
        for block in np.argsort(-bounds, kind="stable"):
            floor = cosines[-1] if len(cosines) == self.k else 0.0
            if bounds[block] <= 0 or bounds[block] < floor - 1e-12:
                break
            dots = np.zeros(BLOCK)
            for t, w in terms:
                if (t, block) in self.postings:
                    slots, weights = self.postings[t, block]
                    dots[slots] += w * weights
            hit = np.flatnonzero(dots > 0)
            hit = hit[hit + block * BLOCK != without]
            rows, cosines = np.append(rows, hit + block * BLOCK), np.append(cosines, dots[hit].round(12))
            order = np.lexsort((rows, -cosines))[: self.k]
            rows, cosines = rows[order], cosines[order]
        return rows, cosines

    def vote(self, vector: dict[str, float], without: int = -1) -> tuple[float, list[int]]:
        """(share of toxic votes, ids of the neighbours); a vote weighs 1 / (distance + 0.1)."""
        rows, cosines = self.nearest(vector, without)
        if not len(rows):
            return self.empty_score, []
        weights = 1 / (np.sqrt(np.maximum(0, 2 - 2 * cosines)) + 0.1)
        return float(weights @ self.toxic[rows] / weights.sum()), self.ids[rows].tolist()

    def calibrate(self) -> None:
        """Fit the score curve: each example's vote without itself against its label, made monotone."""
        votes = np.array([self.vote(v, without=i)[0] for i, v in enumerate(self.vectors)])
        order = np.argsort(votes, kind="stable")
        pools: list[list[float]] = []
        for vote, label in zip(votes[order], self.toxic[order], strict=True):
            pools.append([float(vote), float(label), 1.0])
            while len(pools) > 1 and (pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]
                                      or pools[-2][0] == pools[-1][0]):
                vote_, label_, n_ = pools.pop()
                pools[-1] = [vote_, pools[-1][1] + label_, pools[-1][2] + n_]
        if pools:
            self.curve = (np.array([p[0] for p in pools]), np.array([(p[1] + 0.05) / (p[2] + 0.1) for p in pools]))

    def score(self, text: str | None) -> tuple[float, list[int]]:
        """(probability of being toxic, ids of the examples that voted) for a whole text."""
        counts = Counter(t for found in filter(None, map(self._telling.__getitem__, words_of(text))) for t in found)
        if not counts:
            return self.empty_score, []
        key = tuple(sorted(counts.items()))
        if key not in self._memo:
            if len(self._memo) >= _MEMO_ENTRIES:
                self._memo.clear()
            vote, ids = self.vote(self.vector(counts))
            self._memo[key] = (float(np.clip(np.interp(vote, *self.curve), 0, 1)), ids)
        return self._memo[key]

    def __getstate__(self):
        return {**self.__dict__, "_memo": {}, "_telling": TellingTerms(self.idf)}


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, max_terms: int = 2_000,
        min_z: float = 6.0, min_lift: float = 8.0, k: int = 15) -> ToxicityIndex:
    """Learn from at most `max_examples` labelled rows of `docs`.

    Examples without any telling term share one score: their toxic share.
    Without toxic (or without other) examples every text scores the plain share.
    """
    counts = stored(term_counts(labelled_sample(docs, labels, max_examples)), "toxicity_examples")
    held = telling_terms(counts, max_terms, min_z, min_lift)
    totals = counts.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("t")).first()
    spark = docs.sparkSession
    telling = spark.createDataFrame([(t,) for t in sorted(held)], "term string")
    rows = (counts.withColumn("example", F.monotonically_increasing_id())
            .select("example", "doc_id", "toxic", F.explode("terms").alias("term", "times"))
            .join(F.broadcast(telling), "term")
            .groupBy("example", "doc_id", "toxic")
            .agg(F.map_from_entries(F.collect_list(F.struct("term", "times"))).alias("terms")).collect())
    idf = {t: float(np.log(1 + totals["n"] / n)) for t, n in held.items()}
    toxic_outside = totals["t"] - sum(r["toxic"] for r in rows)
    empty = (toxic_outside + 0.05) / (totals["n"] - len(rows) + 0.1) if totals["n"] else 0.0
    maker = ToxicityIndex(idf, np.empty(0, np.int64), np.empty(0), [], k, empty)
    examples = [(maker.vector(r["terms"]), r["doc_id"], r["toxic"]) for r in rows]
    # Similar examples lie side by side, so that few blocks can hold the nearest ones.
    examples.sort(key=lambda e: (sorted(e[0], key=e[0].get, reverse=True), e[1]))
    index = ToxicityIndex(idf, np.array([e[1] for e in examples], np.int64),
                          np.array([e[2] for e in examples], float), [e[0] for e in examples], k, empty)
    index.calibrate()
    return index


def scores(spark: SparkSession, index: ToxicityIndex, text: str | Column = "text") -> Column:
    """A struct column for each text: score, the chance that it is toxic, and evidence.

    `evidence` holds the ids of the labelled examples that voted, nearest
    first.  NULL and empty texts score like texts without telling terms.
    """
    shared = spark.sparkContext.broadcast(index)

    @arrow_udf("struct<score:double,evidence:array<long>>")
    def score(texts: pa.Array) -> pa.Array:
        release_others("toxicity")
        found = [shared.value.score(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.float64()),
                                           pa.array([f[1] for f in found], pa.list_(pa.int64()))], names=["score", "evidence"])

    return score(text)
