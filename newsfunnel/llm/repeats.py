"""Remove word passages that an earlier document already holds.

A passage counts as repeated when a window of consecutive words also starts in
a document with a smaller id.  Grouping every window of the corpus would be
costly, so a count-min sketch comes first: each partition counts its windows in
a few cells, the sketches are merged, and a window whose smallest cell stayed
below two occurs once.  Cells are shared, so counts are only ever too high: no
repeated window is lost.  The windows left are grouped exactly.

A window is counted by its leader, the shorter run inside it with the smallest
hash.  Equal windows have equal leaders and neighbouring windows mostly share
theirs, so the sketch holds about a quarter as many entries as windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from newsfunnel.llm.sketch import TEXTS_AT_ONCE, Levels, cells_for, count_hashes
from newsfunnel.llm.words import HashedWords, packed_text, unpacked
from newsfunnel.session import stored


def leaders(words: HashedWords, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, position, leader) of every window: its run of half the length with the smallest hash."""
    text, place = words.places(window)
    at = words.starts[text] + place
    part = words.runs(window // 2 + 1)
    least = part[at]
    for step in range(1, window - window // 2):
        least = np.minimum(least, part[at + step])
    return text, place, least


def leader_hashes(texts: list[str | None], window: int) -> np.ndarray:
    """The leaders in some texts; windows in a row that share theirs count it once."""
    _, place, leader = leaders(HashedWords(texts), window)
    return leader[(np.append(True, leader[1:] != leader[:-1]) | (place == 0))[:len(leader)]]


def likely_repeated(docs: DataFrame, window: int, counts: Levels) -> DataFrame:
    """(window, doc_id, version, place) of every window that the sketch counts twice or more."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                words = HashedWords(part.column(2).to_pylist())
                text, place, leader = leaders(words, window)
                kept = np.flatnonzero(shared.value.of(leader))
                text, place = text[kept], place[kept]
                rows = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.runs(window)[words.starts[text] + place].view(np.int64)),
                     part.column(0).take(rows), part.column(1).take(rows), pa.array(place.astype(np.int32))],
                    names=["window", "doc_id", "version", "place"])

    return (docs.where("doc_id is not null").select("doc_id", "version", "text")
            .mapInArrow(run, "window long, doc_id long, version int, place int"))


def cut_passages(docs: DataFrame, window: int = 13, bytes_per_cell: int = 2, sketch_bytes: int = 128 << 20, keep_layout: bool = False) -> DataFrame:
    """(row, kept_text, n_words, n_removed) for every row of `docs`, whose columns except `text` are the fields of `row`.

    A word goes when a window over it also starts in a document with a smaller
    doc_id; windows are judged on the input.  kept_text joins the other words
    by one space.  NULL texts have no words; a row without a doc_id keeps all
    its words and takes none from others; rows that share a doc_id do not
    affect each other.  With `keep_layout` a text that loses nothing stays as it
    is, line breaks included (NULL stays NULL).

    The sketch has one cell per `bytes_per_cell` bytes of text and takes at
    most `sketch_bytes` in each worker.  Beyond that its counts get looser,
    which sends more windows to the exact grouping and changes no result.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("version"), "text")
    counts = count_hashes(rows, lambda texts: leader_hashes(texts, window), cells_for(rows, bytes_per_cell, sketch_bytes))
    # Read twice below: finding these rows again is cheaper than the disk to store them.
    windows = likely_repeated(rows, window, counts)
    # Spark only divides a hot window in the join if both sides come straight from files or shuffles.
    first = stored(windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                   .where("last > first").select("window", "first"), "repeated_windows")
    places = (windows.join(first, "window").where("doc_id > first")
              .groupBy("doc_id", "version").agg(F.collect_list("place").alias("places")))

    @arrow_udf("struct<kept_text:string,n_words:long,n_removed:long>")
    def trim(packed: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(unpacked(packed), places, strict=True):
            words = (text or "").encode().split()
            covered = np.zeros(len(words) + 1, np.int64)
            if own.is_valid:
                at = own.values.to_numpy(zero_copy_only=False)
                covered[at] += 1
                covered[at + window] -= 1
            gone = np.cumsum(covered)[:-1] > 0
            left = [w for w, g in zip(words, gone.tolist(), strict=True) if not g] if own.is_valid else words
            whole = keep_layout and len(left) == len(words)
            out.append({"kept_text": text if whole else b" ".join(left).decode(), "n_words": len(words), "n_removed": len(words) - len(left)})
        return pa.array(out, pa.struct([("kept_text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))

    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row"), F.col("doc_id").cast("long").alias("id"),
                        F.hash("text").alias("version"), packed_text("text").alias("packed"))
    return (whole.join(places.withColumnRenamed("doc_id", "id"), ["id", "version"], "left").withColumn("found", trim("packed", "places"))
            .select("row", "found.*"))


def remove_repeats(docs: DataFrame, window: int = 13, bytes_per_cell: int = 2, sketch_bytes: int = 128 << 20, keep_layout: bool = False) -> DataFrame:
    """cut_passages with the columns of `docs` instead of `row`; its results replace columns of their names."""
    found = cut_passages(docs, window, bytes_per_cell, sketch_bytes, keep_layout)
    results = found.columns[1:]
    return found.select(*(F.col("row")[c].alias(c) for c in docs.columns if c != "text" and c not in results), *results)
