"""Connected components of an edge table, without gathering it anywhere."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropscope.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """node, root for every node of edges (a, b); root is the least node of its component.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to the least one, then itself and its smaller ones. Both are
    grouped minima and joins, so a node with very many edges is no bottleneck,
    and long chains take a number of rounds that grows with their logarithm.
    """
    def least(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("m"))

    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, seen = stored(edges, "components"), None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.where("b > a").join(least(both).withColumn("m", F.least("a", "m")), "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        lowest = least(large)
        small = (large.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
                 .unionAll(lowest.select("a", F.col("m").alias("b"))).distinct())
        edges = stored(small, "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionAll(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))


def local_roots(nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least node of each node's component, for edges (a, b) within one task."""
    root = np.arange(nodes)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b, root[a], root[b]):
            np.minimum.at(new, side, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new
