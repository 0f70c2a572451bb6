"""Connected components of a graph given as edges.

Alternates two steps that link every node to a smaller one it can see: first its
larger neighbours to its smallest neighbour, then its smaller neighbours.  Paths
shorten to stars in a number of rounds that grows with the logarithm of the
longest one, not with its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for every node in ``edges`` (a, b), root being the smallest node it is linked to.

    Both columns need one ordered type.  NULL ends and loops are ignored as
    links; a node that only has loops is its own root.
    """
    nodes = edges.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("root"))
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, seen = stored(links.distinct(), "links"), None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
        links = stored(small.select(F.col("e.a").alias("a"), F.col("e.m").alias("b")).where("a <> b").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            found = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return found.union(links.select("b", "b")).union(nodes).groupBy("node").agg(F.min("root").alias("root"))
        seen = state
