"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; the root is the component's smallest node.

    Alternates two rewrites until nothing changes: every node's larger
    neighbours are linked to its smallest neighbour, then its smaller ones are.
    Each pass is a grouped minimum and a join, so a node with very many
    neighbours is combined map-side and split by skew-join handling.  Links
    with a null end and links of a node to itself are ignored.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct().checkpoint())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))"), F.expr("bit_xor(xxhash64(v, u, 1))")).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct())
        before = state
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m"))
        larger = (both.join(smallest, "u").where("v > u")
                  .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        edges = (larger.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(smallest).distinct().checkpoint())
