"""Connected components of a graph held as a table of edges.

Alternates the two star operations of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014).  Every step is a grouped minimum and a join.  Minima are written to shared storage
before they are joined, so that Spark may split the edges of a node with very many neighbours, and
so are the edges after each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comorbid.llm.common import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    least = stored(least, "components")
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; edges have a > b."""
    least = stored(edges.groupBy("a").agg(F.min("b").alias("m")), "components")
    moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that is not the smallest of its component.

    ``edges`` has two columns of node ids in any direction; loops, repeated edges and nulls
    are allowed and change nothing.  ``root`` is the component's smallest node.
    """
    a, b = edges.columns
    edges = (edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull()).where("a > b").distinct())
    edges, before = stored(edges, "components"), None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        edges, before = stored(_small_star(_large_star(edges)), "components"), now
