"""Joins against dimension tables with a checked broadcast.

A dimension side is broadcast only after counting that it holds at most ``max_rows`` rows (the
count stops at ``max_rows + 1``). Beyond that the join is a shuffle join; adaptive execution
then splits skewed partitions (``spark.sql.adaptive.skewJoin.enabled``), so a hot key on the
fact side does not land in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest dimension, in rows, that is broadcast to every executor.
BROADCAST_MAX_ROWS = 1_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows; reads no more than ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its size is checked to be at most ``max_rows`` rows."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def semi_join_small(df: DataFrame, keys: DataFrame, on: Sequence[str],
                    max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Rows of ``df`` whose key appears in ``keys`` (exact, null never matches)."""
    return df.join(broadcast_if_small(keys.select(*on).distinct(), max_rows), list(on), "left_semi")


def null_safe_join(fact: DataFrame, dim: DataFrame, keys: Sequence[str], how: str = "left",
                   max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join on ``keys`` where a null key matches a null key.

    Output: the fact columns, then the dimension columns other than the keys; keys appear once
    and keep the fact side's values and types. A dimension key that repeats multiplies rows.
    """
    renamed = {k: f"__dim_{k}" for k in keys}
    right = dim.withColumnsRenamed(renamed)
    right = broadcast_if_small(right, max_rows)
    cond = [fact[k].eqNullSafe(right[renamed[k]]) for k in keys]
    joined = fact.join(right, cond, how)
    dim_cols = [c for c in dim.columns if c not in keys]
    return joined.select(*[fact[c] for c in fact.columns], *[right[c] for c in dim_cols])
