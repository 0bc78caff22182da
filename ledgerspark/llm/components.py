"""Connected components of a link table, and a small forest for links found inside one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.planning import materialize


class Forest:
    """Union-find over positions 0..n-1, on arrays; each root is the smallest position of its tree."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def roots(self, at: np.ndarray) -> np.ndarray:
        root = self.parent[at]
        while len(root) and not np.array_equal(above := self.parent[root], root):
            root = above
        self.parent[at] = root
        return root

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            ra, rb = self.roots(a), self.roots(b)
            apart = ra != rb
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            self.parent[np.maximum(ra, rb)] = np.minimum(ra, rb)

    def branches(self) -> tuple[np.ndarray, np.ndarray]:
        """(position, root) of every position that isn't a root: enough links to connect each tree."""
        below = np.flatnonzero(self.parent != np.arange(len(self.parent)))
        return below, self.roots(below)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Alternating star contraction: each round links the larger neighbours of a
    node to its smallest one, then the smaller ones.  The number of rounds
    grows with the logarithm of a component's size.  Each node's smallest
    neighbour comes from an aggregation and is joined back, so that adaptive
    execution can split the links of a node that has very many.  Nothing is
    collected but the count and a checksum of the links.
    """
    def smallest_neighbour(pairs: DataFrame) -> DataFrame:
        return pairs.join(pairs.groupBy("a").agg(F.min("b").alias("low")), "a")

    def state(pairs: DataFrame):
        row = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return tuple(row)

    down = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .where("a > b").distinct())
    before = state(down)
    while before[0]:
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (smallest_neighbour(both).where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        small = smallest_neighbour(large)
        down = materialize(small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                           .unionByName(small.select("a", F.col("low").alias("b"))).where("a > b").distinct())
        after = state(down)
        if after == before:
            break
        before = after
    return down.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        down.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
