"""Connected components of a graph by alternating large-star and small-star steps.

Both steps link nodes to the smallest neighbour they know. Repeated, they turn every component into
a star around its smallest node. Edges stay distributed; a node with very many neighbours is only
aggregated and joined, never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import settle


def _to_least(edges: DataFrame) -> DataFrame:
    """Edges (a, b) with the smallest b of each a beside them."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("least")), "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected edges (a, b) that is not its component's smallest.

    Loops and repeated edges are allowed, edges with a null end are ignored. Without edges the
    result is empty.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    edges = edges.where("a <> b").select(high.alias("a"), low.alias("b")).distinct()
    edges, before = settle(edges), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        small = _to_least(large)
        ends = F.array(F.col("a"), F.col("b"))
        stars = small.select(F.explode(ends).alias("a"), F.col("least").alias("b")).where("a <> b")
        edges = settle(stars.distinct())
        state = edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
