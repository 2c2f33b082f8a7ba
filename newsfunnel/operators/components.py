"""Connected components of a table of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsfunnel.session import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in `links` (columns a and b, longs); root is the smallest node of its component.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then does the same with its smaller
    neighbours.  Each turn the components become flatter, so a few turns do
    for long chains too.
    """
    links = stored(_pointed(links), "links")
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Spark only divides a hot node in a join if both sides come straight from files or shuffles.
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least_neighbours")
        wide = stored(_pointed(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))), "wide_links")
        least = stored(wide.groupBy("a").agg(F.min("b").alias("least")), "least_neighbours")
        narrow = wide.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(_pointed(narrow.unionByName(least.select("a", F.col("least").alias("b")))), "links")
        now = _state(links)
        if now == state:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
        state = now


def _pointed(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node (a) to the smaller (b)."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
