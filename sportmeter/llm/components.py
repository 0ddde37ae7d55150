"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sportmeter.llm.store import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has a link.

    `links` has columns `a` and `b` of one type; direction, repeats and loops do not matter. Returns
    (node, component). Alternates the two star operations: each node hands its larger neighbours,
    then its smaller ones, to the smallest node it knows. The number of passes grows with the
    logarithm of the longest chain; each pass is stored, so none is repeated if an executor is lost.
    No neighbour list is ever gathered: the smallest neighbour is a partial aggregate.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, F.col("a") == F.col("k")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(lowest.withColumnRenamed("a", "k"), F.col("a") == F.col("k")).where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(moved.union(lowest.select("a", F.col("m").alias("b"))).distinct(), "links")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state
