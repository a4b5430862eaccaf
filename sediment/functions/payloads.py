"""JSON order payloads, formatted totals and completion-event messages, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sediment.functions.temporal import iso_utc_text

ORDER_MAP_TYPE = "map<string,double>"
# Only JSON proper: no single quotes, NaN or Infinity.
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def order_entries(payload: Column | str) -> Column:
    """Order id -> value entries of a JSON object of numbers, as ``array<struct<key, value>>``.

    White space and line breaks inside the object don't matter. When an order id repeats, only
    its last value is kept. Null for a null payload or text that is not a JSON object whose values
    are all numbers (truncated, an array, a string or null value, a nested object).
    """
    # Text after the object, or a second object, shows as an error or a second array element.
    parsed = F.from_json(F.concat(F.lit("["), _col(payload), F.lit("]")),
                         f"array<{ORDER_MAP_TYPE}>", _STRICT_JSON)
    parsed = F.when(F.size(parsed) == 1, F.get(parsed, F.lit(0)))
    # Number the entries, sort by key and then by position from the last, and keep the first
    # entry of each key: its last value. Sorting keeps this O(n log n) for long objects.
    numbered = F.transform(F.map_entries(parsed), lambda e, i: F.struct(
        e["key"].alias("key"), e["value"].alias("value"), i.alias("pos")))
    ordered = F.array_sort(numbered, lambda a, b: F.when(a["key"] < b["key"], -1)
                           .when(a["key"] > b["key"], 1)
                           .otherwise(b["pos"] - a["pos"]))
    # Pair each entry with its predecessor (the first with itself); array arguments are
    # evaluated once per row, never inside the per-element lambdas.
    previous = F.slice(F.concat(F.array(F.try_element_at(ordered, F.lit(1))), ordered),
                       1, F.size(ordered))
    pairs = F.zip_with(ordered, previous, lambda cur, prev: F.struct(
        cur.alias("cur"), prev["key"].alias("prev_key")))
    last_only = F.transform(
        F.filter(pairs, lambda p, i: (i == 0) | (p["prev_key"] != p["cur"]["key"])),
        lambda p: p["cur"])
    has_null = F.exists(F.map_values(parsed), lambda v: v.isNull())
    entries = F.transform(last_only, lambda e: F.struct(e["key"].alias("key"),
                                                          e["value"].alias("value")))
    return F.when(parsed.isNotNull() & ~has_null, entries)


def entries_total(entries: Column) -> Column:
    """Sum of the entry values; 0.0 for no entries, null for null entries."""
    return F.aggregate(entries, F.lit(0.0), lambda acc, e: acc + e["value"])


def two_decimals(c: Column | str) -> Column:
    """A number rounded to two decimals with a point, no grouping and a leading minus if
    negative (``1236.70``). Rounds like Python's ``'%.2f'`` on the exact binary value."""
    v = _col(c)
    return F.when(v.isNotNull(), F.regexp_replace(F.format_number(v, 2), ",", ""))


def completion_event_value(dag_id: Column, run_id: Column, logical_date: Column,
                           interval_start: Column, bronze: str, silver: str, gold: str,
                           status: str = "success") -> Column:
    """UTF-8 JSON body of a pipeline completion event, fields in a fixed order.

    ``logical_date`` falls back to the interval start and is written as ISO-8601 UTC, or as an
    explicit JSON ``null`` when both are missing.
    """
    event = F.struct(
        F.lit("PIPELINE_COMPLETE").alias("event"),
        dag_id.alias("dag_id"),
        run_id.alias("run_id"),
        iso_utc_text(F.coalesce(logical_date, interval_start)).alias("logical_date"),
        F.struct(
            F.lit(bronze).alias("bronze"), F.lit(silver).alias("silver"), F.lit(gold).alias("gold")
        ).alias("tables"),
        F.lit(status).alias("status"),
    )
    return F.to_json(event, {"ignoreNullFields": "false"})
