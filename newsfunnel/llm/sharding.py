"""Spread records over shards of nearly equal bytes, keeping equal texts together.

Records are ordered by a hash of their text.  A sample of the hashes, drawn
with a chance that grows with the record's size, gives the quantiles that cut
the order into ranges of similar size.  A text whose copies would overfill a
range is first divided into pieces by document.  The exact bytes of each range
then place every record in a shard, and its rank in the order gives its slot.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsfunnel.llm.common import text_or_empty
from newsfunnel.session import stored

#: Sampled hashes per range, and the bits of the hash that number a text's pieces.
SAMPLES_PER_RANGE = 64
PIECE_BITS = 16


def record_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, size, text_crc32, order): UTF-8 bytes plus one, checksum and order key; NULL texts count as empty."""
    text = text_or_empty()
    return docs.select(F.col("doc_id").cast("long"), (F.octet_length(text).cast("long") + 1).alias("size"),
                       F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("order"))


def position(value: Column, bounds: Column, count: int) -> Column:
    """How many of the `count` sorted `bounds` are at or below `value`, by binary search."""
    steps = F.sequence(F.lit(1), F.lit(max(1, count.bit_length())))
    start = F.struct(F.lit(0).alias("low"), F.lit(count).alias("high"))

    def halve(span: Column, _: Column) -> Column:
        middle = F.floor((span["low"] + span["high"]) / 2).cast("int")
        # element_at counts from 1; beyond the span nothing changes any more.
        below = F.try_element_at(bounds, middle + 1) <= value
        done = span["low"] >= span["high"]
        return F.struct(F.when(~done & below, middle + 1).otherwise(span["low"]).alias("low"),
                        F.when(~done & ~below, middle).otherwise(span["high"]).alias("high"))

    return F.aggregate(steps, start, halve, lambda span: span["low"])


def shard(docs: DataFrame, shards: int, pieces_per_shard: int = 64, rows_per_range: int = 200_000) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of `docs`.

    Shards differ by at most about two pieces, that is 2 / `pieces_per_shard`
    of a shard, plus the largest record.  Equal texts share a shard unless
    their copies fill more than one piece.  Slots count from 0 in each shard.
    """
    records = stored(record_sizes(docs), "sharding_records")
    whole = records.agg(F.count("*").alias("rows"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes")).first()
    total, piece_bytes = max(1, whole["bytes"]), max(1, whole["bytes"] // (shards * pieces_per_shard))

    # At most shards * pieces_per_shard texts can be this large together.
    large = (records.groupBy("order").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > piece_bytes)
             .select("order", F.least(F.ceil(F.col("bytes") / piece_bytes), F.lit((1 << PIECE_BITS) - 1)).alias("pieces")))
    piece = F.when(F.col("pieces").isNotNull(), F.pmod(F.xxhash64("doc_id"), F.col("pieces"))).otherwise(0)
    units = records.join(F.broadcast(large), "order", "left").select(
        "doc_id", "size", "text_crc32",
        F.shiftleft(F.shiftright("order", PIECE_BITS), PIECE_BITS).bitwiseOR(piece).alias("unit"))

    ranges = max(shards, -(-whole["rows"] // rows_per_range), docs.sparkSession.sparkContext.defaultParallelism)
    chance = F.col("size") * (ranges * SAMPLES_PER_RANGE / total)
    sampled = units.where(F.pmod(F.xxhash64("doc_id", "unit"), F.lit(1 << 30)) / (1 << 30) < chance)
    cuts = [i / ranges for i in range(1, ranges)]
    bounds = (sampled.agg(F.percentile_approx("unit", cuts, 100_000)).first()[0] or []) if cuts else []
    bounds = sorted(set(bounds))
    ranged = units.withColumn("range", position(F.col("unit"), F.lit(bounds) if bounds else F.array().cast("array<long>"), len(bounds)))

    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy("range").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
              .select("range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
                      F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before")))
    in_range = Window.partitionBy("range").orderBy("unit")
    end = F.col("bytes_before") + F.sum("size").over(in_range.rangeBetween(Window.unboundedPreceding, 0))
    placed = stored(ranged.join(F.broadcast(starts), "range").select(
        "doc_id", "size", "text_crc32", F.floor((end - 1) * shards / total).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(Window.partitionBy("range").orderBy("unit", "doc_id", "size"))).alias("rank")),
        "sharding_placed")
    first = placed.groupBy("shard").agg(F.min("rank").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rank") - F.col("first")).alias("slot"))
