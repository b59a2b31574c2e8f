"""Connected components of a graph held in Spark tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.llm.common import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Give each node of ``edges`` (``a``, ``b``, both long) the smallest node reachable from it.

    Returns ``node`` and ``component``. Stars are contracted in turns: every node links its larger
    neighbours to its smallest one, then its smaller ones, until each component is a star
    around its smallest node. The number of rounds grows with the logarithm of the longest
    path. Rows are summed up by node before they are shuffled, and a node with very many
    neighbours is joined to its minimum, never gathered.
    """
    links = materialise(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        # larger neighbours move to the smallest node around
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        wide = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # smaller neighbours move to the smallest of them
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        near = wide.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        new = materialise(near.select("e.a", "e.b").where("a <> b").distinct())
        # done when every node hangs on just one, and that one on none
        tops = new.select(F.col("b").alias("a")).distinct()
        if new.join(tops, "a", "left_semi").isEmpty() and new.groupBy("a").count().where("count > 1").isEmpty():
            break
        links = new
    return new.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        tops.select("a", F.col("a").alias("component")))
