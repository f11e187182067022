"""Connected components of links between rows.

Links are reduced to a spanning forest inside each task first, so a dense
group of copies leaves a task as one link per member. Spark then joins the
pieces by alternating star steps (Kiveris et al., "Connected components in
MapReduce and beyond", 2014): every step points nodes at the smallest
neighbour they know. Each step is written to the shared folder.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import discard, step


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(node, smallest node of its group) for the groups that the links a-b form.

    The smallest node of a group itself has no row.
    """
    if not len(a):
        return a, b
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while True:
        x, y = root[left], root[right]
        apart = x != y
        if not apart.any():
            break
        left, right, x, y = left[apart], right[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b) but the roots.

    A root is the smallest node of its component. Links of a node to itself
    and links with a null end are ignored.
    """
    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now = step(edges.distinct(), "links")
    before = state(now.rows)
    while before[0]:
        edges = now.rows
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # The smallest neighbours are written before the join, which Spark can then split at the node of a large group.
        least = step(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "least-neighbours")
        large = both.join(least.rows, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = step(large, "large-star")
        discard(now, least)
        least = step(large.rows.groupBy("a").agg(F.min("b").alias("m")), "least-neighbours")
        small = large.rows.join(least.rows, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = step(small.union(least.rows.select("a", F.col("m").alias("b"))).distinct(), "small-star")
        discard(large, least)
        after = state(now.rows)
        if after == before:
            break
        before = after
    return now.rows.select(F.col("a").alias("node"), F.col("b").alias("root"))
