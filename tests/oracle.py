"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections.abc import Sequence

import duckdb

TABLES = ("signup_rows", "point_catalog", "point_forecasts", "forecast_parameters",
          "order_payloads", "dag_runs")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _canon(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex().upper()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.4f}"))
        else:
            out.append((1, str(v)))
    return out


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows: Sequence, duck_rows: Sequence, columns: Sequence[str],
                     ordered: bool = False) -> None:
    left = [tuple(_canon(v) for v in r) for r in spark_rows]
    right = [tuple(_canon(v) for v in r) for r in duck_rows]
    assert len(left) == len(right), f"row counts differ: spark {len(left)} duckdb {len(right)}"
    if not ordered:
        left.sort(key=_sort_key)
        right.sort(key=_sort_key)
    for i, (a, b) in enumerate(zip(left, right)):
        bad = [c for c, x, y in zip(columns, a, b) if not _same(x, y)]
        assert not bad, f"row {i} differs in {bad}:\n spark  {a}\n duckdb {b}"


def compare(df, sql: str, data_dir: str, ordered: bool = False, drop: Sequence[str] = ()) -> int:
    """Assert that ``df`` and ``sql`` return the same rows (columns in ``drop`` ignored)."""
    keep = [c for c in df.columns if c not in drop]
    spark_rows = [tuple(r) for r in df.select(*keep).collect()]
    con = duck(data_dir)
    rel = con.sql(sql)
    cols = [c for c in rel.columns if c not in drop]
    assert cols == keep, f"columns differ: spark {keep} duckdb {cols}"
    duck_rows = rel.select(*[f'"{c}"' for c in cols]).fetchall()
    assert_same_rows(spark_rows, duck_rows, keep, ordered)
    return len(spark_rows)
