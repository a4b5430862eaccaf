"""Input tables stored as Parquet files in one folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Raw tables of the lakehouse, as they arrived.
INPUT_TABLES = (
    "signup_rows", "point_catalog", "point_forecasts", "forecast_parameters",
    "order_payloads", "dag_runs",
)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one input table; filters and column selections are pushed into the Parquet scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
