"""Order payloads: JSON objects of order id -> value, totalled, flattened and summarised.

Parsing and totalling are per-row JVM expressions (``from_json`` plus array functions), so a
payload's orders never leave its row; only the per-customer summaries shuffle, after a map-side
partial aggregate (a few customers send many payloads).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sediment.functions.payloads import entries_total, order_entries, two_decimals


def order_totals(payloads: DataFrame) -> DataFrame:
    """Per payload: distinct order count, total value and the total with two decimals.

    Null or malformed payloads get null count, total and text; ``{}`` gives 0 and 0.0.
    Input columns are kept.
    """
    entries = order_entries("payload")
    with_entries = payloads.withColumn("_entries", entries)
    total = entries_total(F.col("_entries"))
    return with_entries.select(
        *payloads.columns,
        F.when(F.col("_entries").isNotNull(), F.size("_entries")).cast("int").alias("order_count"),
        total.alias("total_order_value"),
        two_decimals(total).alias("total_text"),
    )


def order_values(payloads: DataFrame) -> DataFrame:
    """One row per (payload, order id) of a valid payload, with the order's value."""
    return payloads.select(
        "payload_id", "customer_id", "received_at",
        F.inline(order_entries("payload")),
    ).select("payload_id", F.col("key").alias("order_id"), "value", "customer_id", "received_at")


def invalid_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads that are null or not a JSON object of numbers, with reason ``null`` or
    ``malformed``; input columns unchanged."""
    return payloads.where(order_entries("payload").isNull()).withColumn(
        "reason", F.when(F.col("payload").isNull(), "null").otherwise("malformed"))


def totals_by_customer(totals: DataFrame) -> DataFrame:
    """Payload counts, orders, value and first/last arrival per customer (null is a group)."""
    valid = F.col("total_order_value").isNotNull()
    return totals.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.count_if(valid).alias("valid_payloads"),
        F.coalesce(F.sum(F.when(valid, F.col("order_count"))), F.lit(0)).cast("long")
        .alias("orders"),
        F.coalesce(F.sum("total_order_value"), F.lit(0.0)).alias("total_value"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def value_histogram(values: DataFrame) -> DataFrame:
    """Orders and value sum per power-of-ten bucket; zero and negative values share a null
    bucket."""
    v = F.col("value")
    power = F.pow(F.lit(10.0), F.floor(F.log10(v)))
    # The logarithm of a value just under a power of ten rounds up to it.
    bucket = F.when(v > 0, F.when(power > v, F.pow(F.lit(10.0), F.floor(F.log10(v)) - 1))
                    .otherwise(power))
    return values.groupBy(bucket.alias("bucket_low")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("value").alias("value_sum"))
