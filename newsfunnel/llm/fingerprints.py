"""Document fingerprints from spot signatures.

Common words (articles, prepositions, auxiliaries) are anchors.  Each anchor
and the chain of content words behind it form one signature; the set of all
signatures is the document's fingerprint.  Boilerplate has few common words, so
running text dominates.  Fingerprints are compared by the Jaccard likeness of
their sets, which sorted sets allow to stop early: sets whose lengths differ too
much cannot be alike, so `near_duplicates` only seeks them between neighbouring
length classes.
"""

from __future__ import annotations

import base64
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from newsfunnel.llm.common import scale, text_or_empty, worker_object
from newsfunnel.llm.sharding import position
from newsfunnel.session import stored

#: Common words of English, French, German and Spanish.
ANCHORS = (
    "a an and are as at be by for from has in is it of on or that the this to was were will with "
    "au aux dans de des du elle en est et il la le les ne par pas pour que qui sur un une "
    "auf das dem den der des die ein eine für im ist mit nicht sich sie und von zu "
    "al con del el es las lo los no por se su una y"
).split()
CHAIN = 3
_LETTERS = re.compile(r"[^\W\d_]+")
_WORDS_KEPT = 1_000_000
#: ASCII characters that are no letters, each with a blank in its place.
_BLANKS = {code: " " for code in range(128) if not _LETTERS.match(chr(code))}
_MARKS = 100


class WordHashes(dict):
    """32-bit word hashes; the lowest bit tells whether a word is an anchor."""

    def __init__(self, anchors: list[str]):
        super().__init__()
        self.anchors = frozenset(anchors)

    def __missing__(self, word: str) -> int:
        if len(self) >= _WORDS_KEPT:
            self.clear()
        found = self[word] = xxhash.xxh32_intdigest(word) & ~1 | (word in self.anchors)
        return found


def only_words(text: str) -> str:
    """The text in small letters, with blanks in place of all characters that are no letters."""
    text = text.lower()
    if text.isascii():
        return text.translate(_BLANKS).strip()
    marks = [c for c in set(text) if not _LETTERS.match(c)]
    if len(marks) > _MARKS:  # replacing them one by one would take too long
        return " ".join(_LETTERS.findall(text))
    for mark in marks:
        text = text.replace(mark, " ")
    return text.strip()


def word_hashes(texts: list[str], hashes: WordHashes) -> list[np.ndarray]:
    """The hashes of each text's words, in their order; each word of the texts is looked up once."""
    plain = [only_words(t) for t in texts]
    words = pc.ascii_split_whitespace(pa.array(plain, pa.large_string()))
    coded = words.values.dictionary_encode()
    known = np.fromiter(map(hashes.__getitem__, coded.dictionary.to_numpy(zero_copy_only=False)), np.uint64, len(coded.dictionary))
    found = np.split(known[coded.indices.to_numpy()], words.offsets.to_numpy()[1:-1])
    return [own if text else own[:0] for text, own in zip(plain, found, strict=True)]


def signatures(text: str, hashes: WordHashes, chain: int = CHAIN, words: np.ndarray | None = None) -> np.ndarray:
    """The sorted set of a text's spot signatures, as 32-bit hashes.  `words`: its word hashes, if they are known.

    The start of a text counts as an anchor, and a chain is cut short at the
    end.  A text in which fewer than one word in fifty is an anchor (a list, or
    another language) gets a signature at every word.  Texts without letters
    have one signature: the hash of the text.
    """
    if words is None:
        words = word_hashes([text], hashes)[0]
    if not len(words):
        return np.array([xxhash.xxh32_intdigest(text)], np.uint32) if text else np.empty(0, np.uint32)
    anchor = (words & np.uint64(1)).astype(bool)
    if 50 * anchor.sum() < len(words):
        anchor[:] = False
        spots, names = np.arange(len(words)), np.zeros(len(words), np.uint64)
    else:
        behind = np.cumsum(~anchor)
        spots = np.append(0, behind[anchor])
        names = np.append(np.uint64(0), words[anchor])
    content = np.append(words[~anchor], np.zeros(chain, np.uint64))
    mixed = names
    for step in range(chain):
        mixed = (mixed ^ content[spots + step]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique((mixed >> np.uint64(16)).astype(np.uint32))


def signature_sets(texts: list[str], hashes: WordHashes) -> list[np.ndarray]:
    """The signatures of each of several texts."""
    return [signatures(t, hashes, words=w) for t, w in zip(texts, word_hashes(texts, hashes), strict=True)] if texts else []


def as_text(found: np.ndarray) -> str:
    """A fingerprint as text: base64 of its sorted 32-bit hashes."""
    return base64.b64encode(found.astype("<u4").tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard likeness of two signature sets; 0 as soon as it cannot reach `least`.  Two empty sets are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if min(len(a), len(b)) / max(len(a), len(b)) < least:
        return 0.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    found = both / (len(a) + len(b) - both)
    return found if found >= least else 0.0


def near_duplicates(fingerprints: DataFrame, least: float = 0.5) -> DataFrame:
    """(doc_id, other_id, likeness) of the documents whose fingerprints are alike by at least `least`, in (0, 1].

    `fingerprints` has doc_id and fingerprint, as `as_text` writes it.  The
    smallest doc_id of each distinct fingerprint stands for it in all pairs;
    the others that share the fingerprint are paired with that one only.

    Fingerprints are dealt into length classes, so wide that only the same and
    the next class can be alike enough.  Two of them are compared if the rarest
    signatures of both meet: as many as must hold a common one.
    """
    if not 0 < least <= 1:
        raise ValueError("least must lie in (0, 1]")
    width = math.log(1 / least) + 1e-6  # a little wider, so that rounding never parts two neighbours

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [from_text(f.as_py()).astype(np.int64) for f in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(len, found), pa.int64()), pa.array(found, pa.list_(pa.int64()))],
                                             names=["node", "n", "signatures"])

    @arrow_udf("double")
    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([likeness(from_text(a.as_py()), from_text(b.as_py()), least) for a, b in zip(left, right, strict=True)], pa.float64())

    rows = fingerprints.select("doc_id", "fingerprint").where("fingerprint is not null")
    nodes = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("docs"))
                   .withColumn("node", F.monotonically_increasing_id()), "fingerprints")
    each = stored(nodes.select("node", "fingerprint").mapInArrow(run, "node long, n long, signatures array<long>")
                  .select("node", "n", F.explode("signatures").alias("signature")), "signatures")
    # Spark only divides a hot signature in the join if both sides come straight from files or shuffles.
    held = stored(each.groupBy("signature").agg(F.count("*").alias("held")), "signature_counts")
    needed = F.greatest(F.lit(1), F.ceil(F.col("n") * least - 1e-9))
    rarest = F.slice(F.sort_array(F.collect_list(F.struct("held", "signature"))), F.lit(1), (F.col("n") - needed + 1).cast("int"))
    entries = stored(each.join(held, "signature").groupBy("node", "n").agg(rarest.alias("rarest"))
                     .select("node", "n", F.floor(F.log("n") / width).alias("class"), F.explode("rarest").alias("entry"))
                     .where("entry.held > 1").select("node", "n", "class", "entry.signature"), "rare_signatures")
    shorter = entries.select("signature", F.col("node").alias("a"), F.col("n").alias("n_a"),
                             F.explode(F.array("class", F.col("class") + 1)).alias("class"))
    longer = entries.select("signature", "class", F.col("node").alias("b"), F.col("n").alias("n_b"))
    pairs = (shorter.join(longer, ["signature", "class"])
             .where((F.struct("n_a", "a") < F.struct("n_b", "b")) & (F.col("n_a") / F.col("n_b") >= least)).select("a", "b").distinct())
    left, right = (nodes.select(F.col("node").alias(k), F.col("first").alias(f"id_{k}"), F.col("fingerprint").alias(f"_{k}")) for k in "ab")
    found = pairs.join(left, "a").join(right, "b").withColumn("likeness", alike("_a", "_b")).where("likeness > 0")
    equal = (rows.join(nodes.where("docs > 1").select("fingerprint", "first"), "fingerprint")
             .where(~F.col("doc_id").eqNullSafe(F.col("first"))).select(F.col("first").alias("doc_id"), F.col("doc_id").alias("other_id"), F.lit(1.0).alias("likeness")))
    return found.select(F.least("id_a", "id_b").alias("doc_id"), F.when(F.col("id_a").isNotNull() & F.col("id_b").isNotNull(), F.greatest("id_a", "id_b")).alias("other_id"),
                        "likeness").unionByName(equal)


def with_next(docs: DataFrame, block_rows: int = 4000, most_blocks: int = 10_000) -> DataFrame:
    """(block, halo, doc_id, text), partitioned and sorted so that each document is followed by the next one.

    The order is by falling doc_id; NULL ids come last, and rows that share an
    id follow each other by their text.  It is cut into blocks at ids of the
    table.  The first document of a block is also sent, as `halo`, to the end
    of the block before it, and the very first one to the end of the last
    block.  So every document finds its successor in its own block, with one
    shuffle of the texts.  There are at most `most_blocks` blocks: as rows are
    read in order, large ones need no more memory.
    """
    rows = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(1 - (1 << 63))).alias("place"))
    blocks = min(most_blocks, scale(rows, block_rows))
    found = rows.agg(F.percentile_approx("place", [i / blocks for i in range(1, blocks + 1)], 20 * blocks).alias("cuts"),
                     F.max("place").alias("top")).first()
    tops = sorted({*(found["cuts"] or []), found["top"]} - {None})
    if not tops:
        return rows.select(F.lit(0).alias("block"), F.lit(False).alias("halo"), "doc_id", "text")
    bounds = F.lit(tops)
    placed = rows.withColumn("own", position(F.col("place") - 1, bounds, len(tops)))
    leads = F.element_at(bounds, F.col("own") + 1) == F.col("place")
    targets = F.when(leads, F.array(F.struct(F.col("own"), F.lit(False).alias("halo")), F.struct(((F.col("own") + 1) % len(tops)).alias("own"), F.lit(True).alias("halo"))))
    return (placed.select("doc_id", "text", "place", F.explode(F.coalesce(targets, F.array(F.struct(F.col("own"), F.lit(False).alias("halo"))))).alias("to"))
            .select(F.col("to.own").alias("block"), F.col("to.halo").alias("halo"), "doc_id", "text", "place")
            .repartition("block").sortWithinPartitions("block", "halo", F.desc("place"), "text").drop("place"))


def small_parts(batch: pa.RecordBatch, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts of about `size` bytes, so that work on whole parts needs little memory."""
    rows = max(1, batch.num_rows * size // max(1, batch.nbytes))
    return (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))


def compare_with_edits(docs: DataFrame, anchors: list[str] | None = None) -> DataFrame:
    """Fingerprint every document, and a copy of it whose second half is text of the next document.

    Returns (doc_id, n_chars, edited_text, fingerprint, edited_fingerprint,
    near_edited, near_next), the last two being the likeness of the document's
    fingerprint to its edited copy's and to the next document's.  NULL counts
    as the empty text.
    """
    words = anchors or ANCHORS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = worker_object(("spots", tuple(words)), lambda: WordHashes(words))
        waiting = None
        for batch in (part for whole in batches for part in small_parts(whole)):
            pairs = []
            columns = [c.to_pylist() for c in batch.columns]
            for block, halo, doc_id, text, own in zip(*columns, signature_sets(columns[3], hashes), strict=True):
                if waiting and waiting[0] == block:
                    _, before_id, before, before_own = waiting
                    half = len(before) // 2
                    edited = before[:len(before) - half] + text[:half]
                    pairs.append((before_id, len(before), edited, before_own, own))
                waiting = None if halo else (block, doc_id, text, own)
            changed = signature_sets([p[2] for p in pairs], hashes)
            out = [(doc_id, n_chars, edited, as_text(own), as_text(new), likeness(own, new), likeness(own, after))
                   for (doc_id, n_chars, edited, own, after), new in zip(pairs, changed, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out, strict=True) if out else [[]] * 7, _TYPES, strict=True)],
                names=["doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return with_next(docs).mapInArrow(run, "doc_id long, n_chars long, edited_text string, fingerprint string, "
                                           "edited_fingerprint string, near_edited double, near_next double")


_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
