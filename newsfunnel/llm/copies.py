"""Link near copies: documents whose sets of word runs (shingles) overlap strongly.

Two sets can only be alike enough if their rarest shingles meet, so only a short
prefix of each set, in one order from rare to frequent, is joined.  Rarity comes
from a count-min sketch over all documents.  Shingles that occur once cannot
match at all: they fill the prefixes of most documents, which then join nothing.

Pairs pass a length filter, a positional filter (what is left behind a common
shingle must suffice) and a rarity filter (shingles that occur once add nothing
to an overlap) before their whole sets are compared, once per pair.

Documents with equal sets are one node.  In a large group of near copies most
link to its most typical member, so that one is tried first.  Afterwards only
links between different components are left to find.  Sets that miss the typical
one can only be alike if they differ from it in the same way: what they hold
beyond it is joined, not the text that the whole group shares.

A set takes about three times the room of its compressed text.  Only texts are
stored and shuffled, therefore, and sets are made again where they are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from newsfunnel.operators.components import components
from newsfunnel.llm.sketch import TEXTS_AT_ONCE, Levels, cells_for, count_hashes
from newsfunnel.llm.words import HashedWords, packed, unpacked
from newsfunnel.session import stored

#: Counts at which a shingle moves to the next rarity class.
RARITY = (2, 64)


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text with fewer than `size` words is one shingle, without words none."""
    words = HashedWords(texts, fold_case=True)
    full = words.runs(size)
    short = {n: words.runs(n) for n in range(1, size)}
    sets = []
    for start, count in zip(words.starts.tolist(), words.counts.tolist(), strict=True):
        runs = full[start:start + count - size + 1] if count >= size else short[count][start:start + 1] if count else full[:0]
        sets.append(np.unique(runs))
    return sets


def set_pairs(left: pa.Array, right: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The shingle sets of two columns of packed texts, row by row; a text in several rows is taken apart once."""
    for start in range(0, len(left), TEXTS_AT_ONCE // 2):
        ends = [side.slice(start, TEXTS_AT_ONCE // 2) for side in (left, right)]
        texts = pa.concat_arrays(ends).dictionary_encode()
        sets = shingle_sets(list(unpacked(texts.dictionary)), size)
        own = [sets[i] for i in texts.indices.to_pylist()]
        yield from zip(own[:len(ends[0])], own[len(ends[0]):], strict=True)


def rarest_first(own: np.ndarray, length: int, rarity: Levels) -> tuple[int, np.ndarray]:
    """The first `length` shingles in the order from rare to frequent: how many of them occur once, and the others."""
    level = rarity.of(own)
    order = np.lexsort((own, level))[:max(0, length)]
    shared = order[level[order] > 0]
    return len(order) - len(shared), own[shared].view(np.int64)


def prefixes(docs: DataFrame, size: int, percent: int, counts: Levels) -> DataFrame:
    """(doc_id, version, node, n, matchable, rare, place, prefix, packed) per document.

    `node` identifies the set, `n` is its size, `matchable` how many of its
    shingles may occur elsewhere, `rare` how rare they are on average (0: all
    are frequent).  `prefix` holds those of them that lie in the
    prefix, the first at position `place`.  `packed` is the compressed text; where
    the prefix is empty it is NULL, as the set will not be compared.
    """
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                texts, rows = part.column(2).to_pylist(), []
                for own in shingle_sets(texts, size):
                    level = rarity.of(own)
                    length = len(own) - -(-percent * len(own) // 100) + 1 if len(own) else 0
                    place, prefix = rarest_first(own, length, rarity)
                    rows.append((xxhash.xxh3_64_intdigest(own.tobytes()) - (1 << 63) if len(own) else None, len(own), int((level > 0).sum()),
                                 1000 * int((len(RARITY) - level.astype(int)).sum()) // max(1, len(own)),
                                 place, prefix))
                columns = list(zip(*rows, strict=True)) if rows else [[]] * 6
                types = [*[pa.int64()] * 5, pa.list_(pa.int64())]
                compared = packed([text if len(prefix) else None for text, prefix in zip(texts, columns[-1], strict=True)])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), *(pa.array(c, t) for c, t in zip(columns, types, strict=True)), compared],
                    names=["doc_id", "version", "node", "n", "matchable", "rare", "place", "prefix", "packed"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("version"), "text")
            .mapInArrow(run, "doc_id long, version int, node long, n long, matchable long, rare long, place long, prefix array<long>, packed binary"))


def verified(pairs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the distinct `pairs` (a, b) whose whole sets overlap enough."""

    @arrow_udf("boolean")
    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in set_pairs(left, right, size):
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())

    # Each end finds its text on its own: where there are few pairs, they go to the texts, and no other text travels.
    left, right = (pairs.join(sets.select(F.col("node").alias(k), F.col("packed").alias(f"_{k}")), k) for k in "ab")
    return left.join(right, ["a", "b"]).where(alike("_a", "_b")).select("a", "b")


def link_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80, bytes_per_cell: float = 4,
                     sketch_bytes: int = 128 << 20) -> DataFrame:
    """(doc_id, n_shingles, component_id, version, component) for every row of `docs`.

    Documents link when `percent` of the union of their shingle sets is common
    to both; component_id is the smallest doc_id reachable by links, the
    document's own included.  NULL and blank texts link with nothing.  Rows
    that share a doc_id are separate documents; a NULL doc_id links others but
    is never a component_id, unless there is no other: then that is NULL.
    `sketch_bytes` bounds the sketch of rare shingles in each worker; a smaller
    one sends more shingles to the exact steps and changes no result.
    `version` is a hash of the text, which tells rows with one doc_id apart, and
    `component` names the group, also where doc_ids repeat (NULL: no words).
    """
    texts = docs.select("doc_id", "text")

    def hashes(own: list[str | None]) -> np.ndarray:
        return np.concatenate(shingle_sets(own, shingle_words))

    counts = count_hashes(texts, hashes, cells_for(texts, bytes_per_cell, sketch_bytes, len(RARITY)), RARITY, rows=1)
    found = stored(prefixes(texts, shingle_words, percent, counts), "shingles")
    compared = found.where("packed is not null").groupBy("node")
    entries = _met(stored(compared.agg(*(F.first(c).alias(c) for c in ("n", "matchable", "rare", "place", "prefix"))), "prefixes"), percent)

    # Whole texts are large: only those whose sets meet others are kept, and each travels once to each of its typical sets.
    tried = stored(entries.where("node <> typical").groupBy("node", "n", "typical", "typical_n").agg(F.min("least_n").alias("least_n")),
                   "first_pairs")
    met = tried.select("node", F.struct("n", "typical", "typical_n", "least_n").alias("met"), F.lit(False).alias("is_typical"))
    needed = (met.unionByName(tried.select(F.col("typical").alias("node"), F.lit(True).alias("is_typical")), allowMissingColumns=True)
              .groupBy("node").agg(F.collect_list("met").alias("met"), F.max("is_typical").alias("is_typical")))
    sets = stored(compared.agg(F.first("packed").alias("packed")).join(needed, "node"), "shingle_sets")
    apart = stored(_beyond_typical(sets, shingle_words, percent, counts), "differences")

    ends = F.least("node", "typical").alias("a"), F.greatest("node", "typical").alias("b")
    links = stored(apart.where((100 + percent) * F.col("common") >= percent * (F.col("n") + F.col("typical_n"))).select(*ends).distinct(), "links")
    open_sets = _across(entries, components(links)).join(apart.drop("n", "typical_n"), ["node", "typical"], "left")
    rest = stored(_pairs_apart(stored(open_sets, "open_differences"), percent).join(tried.select(*ends), ["a", "b"], "left_anti"), "pairs")
    links = stored(links.unionByName(verified(rest, sets, shingle_words, percent)), "links")

    # Only nodes that hold several documents or have links need a look-up.
    held = found.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first"), F.count("*").alias("docs"))
    grouped = (held.join(components(links), "node", "left").where("docs > 1 or root is not null")
               .select("node", "first", F.coalesce("root", "node").alias("root")))
    names = grouped.groupBy("root").agg(F.min("first").alias("least"))
    return (found.select("doc_id", "version", "node", "n").join(grouped.join(names, "root"), "node", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"),
                    "version", F.coalesce("root", "node").alias("component")))


def _met(sets: DataFrame, percent: int) -> DataFrame:
    """(shingle, node, n, typical, typical_n, least_n) for the prefix shingles that several sets share.

    `typical` is the most typical set with that shingle and `least_n` the size
    of the smallest.  Entries that cannot link even to that one are left out.
    """
    entries = sets.select("node", "n", "matchable", "rare", "place", F.posexplode("prefix").alias("index", "shingle"))
    typical = F.min(F.struct("rare", (-F.col("n")).alias("shortness"), "node"))
    # Spark only divides a hot shingle in a join if both sides come straight from files or shuffles.
    met = stored(entries.groupBy("shingle").agg(F.count("*").alias("nodes"), F.min("n").alias("least_n"), typical.alias("typical"))
                 .where("nodes > 1").select("shingle", "least_n", F.col("typical.node").alias("typical"), (-F.col("typical.shortness")).alias("typical_n")),
                 "shared_shingles")
    # An overlap of o in sets of n and m suffices when 100 o >= percent (n + m - o).
    reach = F.least("matchable", F.col("n") - F.col("place") - F.col("index"))
    return stored(entries.select("shingle", "node", "n", reach.alias("reach")).join(met, "shingle")
                  .where((100 + percent) * F.col("reach") >= _least_overlap(percent)).drop("reach"), "prefix_entries")


def _least_overlap(percent: int) -> Column:
    """100 + percent times the overlap that a set needs to link to the smallest set it may link to."""
    return percent * (F.col("n") + F.greatest(F.col("least_n"), F.col("n") * percent / 100))


def _across(entries: DataFrame, roots: DataFrame) -> DataFrame:
    """(node, n, root, typical, typical_n, least_n) for the sets that may link to another component.

    A set stands once with each typical set of its shingles; `least_n` is the
    size of the smallest set that it meets there.
    """
    labelled = entries.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    return stored(_mixed(labelled, "shingle").groupBy("node", "n", "root", "typical", "typical_n").agg(F.min("least_n").alias("least_n")),
                  "open_sets")


def _mixed(labelled: DataFrame, *keys: str) -> DataFrame:
    """The rows whose keys occur in more than one component."""
    mixed = stored(labelled.groupBy(*keys).agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
                   .select(*keys), "mixed_keys")
    return labelled.join(mixed, list(keys))


def _beyond_typical(sets: DataFrame, size: int, percent: int, counts: Levels) -> DataFrame:
    """Each set with each typical set in its `met`: `common`, their overlap, and what lies beyond the typical one.

    Two sets overlap within the typical one by the smaller `common` at most.
    Where that is too little they share a shingle beyond it, and the rarest of
    these is in the `prefix` of both.  `beyond` counts all shingles there, and
    the prefix starts at position `place` of them.
    """
    shared = sets.sparkSession.sparkContext.broadcast(counts)
    types = {"common": pa.int64(), "beyond": pa.int64(), "place": pa.int64(), "prefix": pa.list_(pa.int64())}

    @arrow_udf("struct<common:long,beyond:long,place:long,prefix:array<long>>")
    def compare(own: pa.Array, typical: pa.Array, least_n: pa.Array) -> pa.Array:
        rows = []
        for (x, y), least in zip(set_pairs(own, typical, size), least_n.to_pylist(), strict=True):
            beyond = np.setdiff1d(x, y, assume_unique=True)
            common = len(x) - len(beyond)
            smallest = max(least, -(-percent * len(x) // 100))
            needed = max(1, -(-percent * (len(x) + smallest) // (100 + percent)) - common)
            rows.append((common, len(beyond), *rarest_first(beyond, len(beyond) - needed + 1, shared.value)))
        columns = zip(*rows, strict=True) if rows else [[]] * len(types)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], names=list(types))

    own = sets.select("node", F.col("packed").alias("_node"), F.inline("met"))
    typical = sets.where("is_typical").select(F.col("node").alias("typical"), F.col("packed").alias("_typical"))
    return (own.join(typical, "typical").select("node", "n", "typical", "typical_n", compare("_node", "_typical", "least_n").alias("found"))
            .select("node", "n", "typical", "typical_n", "found.*"))


def _pairs_apart(apart: DataFrame, percent: int) -> DataFrame:
    """Distinct (a, b) of sets in different components that may link, from their differences to a typical set.

    A typical set has no difference to itself: there `common` is NULL.
    """
    apart = apart.withColumns({"common": F.coalesce("common", "n"), "beyond": F.coalesce("beyond", F.lit(0))})
    c = lambda side, name: F.col(f"{side}.{name}")
    needed = percent * (c("x", "n") + c("y", "n"))
    within = F.least("x.common", "y.common")

    differing = _mixed(apart.where(F.size("prefix") > 0), "typical")
    entries = differing.select("typical", "node", "n", "least_n", "root", "common", "beyond", "place", F.posexplode("prefix").alias("index", "shingle"))
    left = F.col("beyond") - F.col("place") - F.col("index")
    entries = entries.where((100 + percent) * (F.col("common") + left) >= _least_overlap(percent))
    entries = stored(_mixed(entries.select("typical", "shingle", "node", "n", "root", "common", left.alias("left")), "typical", "shingle"), "open_entries")
    alike = entries.alias("x").join(entries.alias("y"), (c("x", "typical") == c("y", "typical")) & (c("x", "shingle") == c("y", "shingle"))
                                    & (c("x", "root") < c("y", "root")) & ((100 + percent) * (within + F.least("x.left", "y.left")) >= needed))

    # Sets may also link within the typical one: then one of them misses it, and the other is smaller than it.
    inner = apart.where((100 + percent) * F.col("common") >= _least_overlap(percent))
    missed = inner.where((100 + percent) * F.col("common") < percent * (F.col("n") + F.col("typical_n")))
    inside = missed.alias("x").join(inner.where("n < typical_n").alias("y"), (c("x", "typical") == c("y", "typical"))
                                    & (c("x", "root") != c("y", "root")) & ((100 + percent) * within >= needed))
    ends = F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")
    return alike.select(*ends).unionByName(inside.select(*ends)).distinct()
