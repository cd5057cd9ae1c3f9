"""Connected components of a graph whose nodes are strings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilegrade.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): the smallest node that links reach, in byte order.

    Alternates two steps until nothing changes: every node passes its smallest neighbour on to its
    larger ones, then to its smaller ones. Long chains shorten by half at least, so few rounds are
    needed. Each round is a checkpoint of at most as many links as nodes or edges; a node with very
    many links is reduced to its minimum by partial aggregation. Null ends and loops are left out.
    """

    def smallest(pairs: DataFrame) -> DataFrame:
        """Each link of ``pairs`` (u, v) with the smallest of u and all its neighbours."""
        least = pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
        return pairs.join(least, "u")

    def directed(links: DataFrame) -> DataFrame:
        return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()

    links, before = materialize(directed(edges)), None
    while (state := tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())) != before:
        before = state
        both = links.selectExpr("a u", "b v").union(links.selectExpr("b u", "a v"))
        links = directed(smallest(both).where("v > u").selectExpr("v a", "least b"))
        down = smallest(links.selectExpr("a u", "b v"))
        links = materialize(directed(down.selectExpr("v a", "least b").union(down.selectExpr("u a", "least b"))))
    roots = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
    return roots.union(roots.select("root", "root").distinct())
