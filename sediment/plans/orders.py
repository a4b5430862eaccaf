"""Order-payload jobs: per-payload totals, flattened orders, quarantine and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sediment.operators import orders as O
from sediment.operators.profiling import preview
from sediment.sinks.tables import read_table, replace_table
from sediment.sources.inputs import read_input
from sediment.workspace import Workspace


def payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order payloads, as they arrived."""
    return read_input(spark, data_dir, "order_payloads")


def order_total_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payload: distinct orders, total value and the total with two decimals (null when not a
    JSON object of numbers)."""
    return O.order_totals(payloads(spark, data_dir)).select(
        "payload_id", "customer_id", "order_count", "total_order_value", "total_text")


def order_values_exploded(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order of each valid payload, with its value."""
    return O.order_values(payloads(spark, data_dir))


def order_payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads that are missing or not a JSON object of numbers, with the reason, written to their
    own table."""
    ws = Workspace.create(spark, "orders")
    replace_table(O.invalid_payloads(payloads(spark, data_dir)), ws.table("order_quarantine"))
    return read_table(spark, ws.table("order_quarantine"))


def order_totals_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload counts, orders, order value and first/last arrival per customer."""
    return O.totals_by_customer(O.order_totals(payloads(spark, data_dir)))


def order_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order counts and value sums per power-of-ten value bucket."""
    return O.value_histogram(O.order_values(payloads(spark, data_dir)))


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 order payloads by id, all columns, text not truncated."""
    return preview(payloads(spark, data_dir), "payload_id", 20)
