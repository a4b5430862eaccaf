"""Exact best matches by inner product, with vector-approximation files.

Vectors are dealt into blocks. A block keeps a coarse cell per component next to the exact
vectors. Scanning the cells bounds every score from both sides; exact vectors are then read in
the order of their upper bounds until no bound left can reach the k-th best score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a block, queries compared with a block at a time, and cells per component.
BLOCK, QUERIES, CELLS = 8192, 2048, 64
#: Exact vectors read at a time.
READ = 32


def usable(vector: Column) -> Column:
    """True for a vector that is there and holds only finite numbers."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, bad)


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray,
                  ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query_id, vec_id, score) of each query's ``k`` best vectors; ties go to smaller ids."""
    low = vectors.min(axis=0)
    width = np.maximum((vectors.max(axis=0) - low) / CELLS, 1e-300)
    cells = np.minimum((vectors - low) // width, CELLS - 1).astype(np.uint8)
    # The score at a cell's lower corner, and how far the rest of the cell can move it.
    corner = (queries * width) @ cells.T.astype(float) + (queries @ low)[:, None]
    slack = 1e-9 * (np.abs(queries) @ np.abs(vectors).max(axis=0)) + 1e-6
    upper = corner + (np.maximum(queries * width, 0).sum(axis=1) + slack)[:, None]
    lower = corner + (np.minimum(queries * width, 0).sum(axis=1) - slack)[:, None]
    exact, whole = vectors.astype(np.int64), queries.astype(np.int64)
    out = []
    for q, query_id in enumerate(query_ids):
        others = ids != query_id
        n = min(k, int(others.sum()))
        if not n:
            continue
        sure = np.partition(np.where(others, lower[q], -np.inf), -n)[-n]
        rows = np.flatnonzero(others & (upper[q] >= sure))
        rows = rows[np.argsort(-upper[q, rows], kind="stable")]
        best: list[tuple[int, int]] = []
        for at in range(0, len(rows), READ):
            if len(best) == n and upper[q, rows[at]] < -best[-1][0]:
                break
            some = rows[at:at + READ]
            scores = exact[some] @ whole[q]
            best = sorted(best + list(zip((-scores).tolist(), ids[some].tolist(), strict=True)))[:n]
        out += [(int(query_id), i, -s) for s, i in best]
    return out


def top_matches(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors of largest inner product per query.

    Both tables have (vec_id, vector) with whole numbers as doubles, below 2**26 in size. A query
    is not compared with rows of its own ``vec_id``; ties go to the smaller one. Vectors that are
    null or hold null or non-finite components, and rows with a null id, take no part; nor do
    pairs of vectors of unequal length. With fewer than ``k`` rows all are returned.
    """
    rows = vectors.where(usable(F.col("vector")) & F.col("vec_id").isNotNull()).select(
        "vec_id", "vector", F.size("vector").alias("dim"))
    asked = queries.where(usable(F.col("vector")) & F.col("vec_id").isNotNull()).select(
        "vec_id", "vector", F.size("vector").alias("dim")).dropDuplicates(["vec_id"])
    blocks = rows.count() // BLOCK + 1
    groups = asked.count() // QUERIES + 1
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.withColumn("block", deal(blocks)).withColumn("part", every(groups))
    asked = asked.withColumn("part", deal(groups)).withColumn("block", every(blocks))

    def search(some: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(some) and len(block) and some["dim"].iloc[0]:
            found = best_in_block(np.stack(some["vector"]), some["vec_id"].to_numpy(),
                                  np.stack(block["vector"]), block["vec_id"].to_numpy(), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    keys = ["part", "block", "dim"]
    found = asked.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
