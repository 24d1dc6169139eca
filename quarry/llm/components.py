"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links (a, b)``; a component is named by its smallest node.

    Every round hangs each node's larger neighbours, then its smaller ones,
    on the smallest node it knows (alternating large-star and small-star),
    which roughly halves the remaining depth.  A node with very many links
    is an ordinary set of rows: its smallest neighbour is found by a
    map-side-combined minimum, never by gathering its neighbours.  The links
    of every round are stored, so a lost executor costs one round at most.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct())
    while True:
        # Large star: all larger neighbours of a node move to the smallest node it knows.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        starred = (both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        # Small star: a node and its smaller neighbours move to the smallest of them.
        lowest = starred.groupBy("a").agg(F.min("b").alias("m"))
        joined = starred.join(lowest, "a")
        after = materialize(joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .unionByName(lowest.select("a", F.col("m").alias("b"))).distinct())
        # Done when every node hangs on one other node only, and none of those hangs on another.
        roots = after.select(F.col("b").alias("a")).distinct()
        if after.join(roots, "a", "left_semi").isEmpty() and after.groupBy("a").count().where("count > 1").isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                after.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        links = after
