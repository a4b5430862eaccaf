"""Connected components of a link table, without bringing links to one place."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sediment.sinks.tables import materialise


def _star(links: DataFrame) -> DataFrame:
    """Point each vertex's larger neighbours, then each vertex, at the smallest one around."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy(F.col("a").alias("v")).agg(F.min("b").alias("m")).select(
        "v", F.least("v", "m").alias("m"))
    large = both.where("b > a").join(least, F.col("a") == F.col("v")).select(
        F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = large.groupBy(F.col("a").alias("v")).agg(F.min("b").alias("m"))
    small = large.join(least, F.col("a") == F.col("v")).where("b <> m").select(
        F.col("b").alias("a"), F.col("m").alias("b"))
    return small.union(least.select("v", "m")).distinct()


def connected(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(id, root) for every vertex of ``links`` (a, b), root being its component's smallest vertex.

    Each round halves distances at least; its result is written to shared storage. Links from a
    vertex to itself and repeated links change nothing; a vertex without other links is absent.
    """
    links = materialise(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = links.select(mark).first()[0]
    for _ in range(max_rounds):
        links = materialise(_star(links))
        after = links.select(mark).first()[0]
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("root")).union(roots)


def local_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest vertex of each vertex's component among ``n``, from pairs of linked vertices."""
    root = np.arange(n)
    while True:
        before = root.copy()
        least = np.minimum(root[left], root[right])
        np.minimum.at(root, left, least)
        np.minimum.at(root, right, least)
        root = root[root]
        if np.array_equal(root, before):
            return root
