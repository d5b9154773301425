"""Connected components of a graph that is too large for one machine, by alternating star contractions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insightkit.llm.shared import stored


#: Edges that a task contracts at a time, which bounds its memory.
CHUNK = 200_000


class DisjointSets:
    """Sets of numbers that grow by joining; each is known by its smallest member."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def top(self, value: int) -> int:
        parent = self.parent.setdefault(value, value)
        while parent != self.parent[parent]:
            self.parent[value] = self.parent[parent]
            value, parent = parent, self.parent[parent]
        return parent

    def join(self, a: int, b: int) -> bool:
        """Joins the sets of two numbers; False if they were one already."""
        a, b = self.top(a), self.top(b)
        self.parent[max(a, b)] = min(a, b)
        return a != b


def _contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Ties each node to the smallest one that a chunk of edges leads to, which saves most passes over all edges."""
    sets, held = DisjointSets(), 0

    def stars() -> pd.DataFrame:
        pairs = [(node, top) for node in sets.parent if (top := sets.top(node)) != node]
        return pd.DataFrame(np.array(pairs, np.int64).reshape(-1, 2), columns=["u", "v"])

    for batch in batches:
        for u, v in zip(batch["u"].tolist(), batch["v"].tolist()):
            sets.join(u, v)
        held += len(batch)
        if held > CHUNK:
            yield stars()
            sets, held = DisjointSets(), 0
    yield stars()


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours move to its smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours move to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of the links (a, b): ``root`` is the smallest node that links lead to.

    Every pass stores its edges, so a lost executor costs one pass. Only aggregates gather a node's edges, so a node
    with very many links needs no memory of its own. Passes end when the edges stay as they were.
    """
    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
                   "links")
    digest = lambda df: df.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
    before = digest(edges)
    while before[0]:
        edges = stored(_small_star(_large_star(edges.mapInPandas(_contract, "u long, v long"))), "links")
        after = digest(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
