"""Streaming versions of the incremental jobs.

Each ``start_*`` function takes a streaming DataFrame of landed rows and a
:class:`~sediment.workspace.Workspace`, and starts a query whose checkpoint lives in the
workspace's state folder, so a restarted query resumes exactly where the last one committed.

* :func:`start_forecast_ingest` -- silver forecasts appended through the file sink.
* :func:`start_forecast_current` -- current forecast upserted per micro-batch (latest-run rule).
* :func:`start_landing_windows` -- hourly landing counts in tumbling event-time windows.
* :func:`start_signup_country_totals` -- running sign-up totals per country.
* :func:`start_order_totals` -- running order totals per customer.
* :func:`start_run_events` -- one completion event per successful customer run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sediment.operators import forecasts as FC
from sediment.operators.customers import clean_customers
from sediment.operators.orders import order_totals, totals_by_customer
from sediment.operators.runs import completion_events
from sediment.plans.forecasts import merge_current
from sediment.sinks.tables import staged
from sediment.sources.forecast_files import parameter_code_of
from sediment.streaming.common import upsert_by_key
from sediment.workspace import Workspace


def _checkpoint(ws: Workspace, name: str) -> str:
    return ws.state(f"checkpoints/{name}")


def silver_stream(rows: DataFrame, parameters: DataFrame) -> DataFrame:
    """Tag, filter to listed parameters and parse a stream of landed forecast rows."""
    return FC.silver_forecasts(FC.bronze_forecasts(rows, parameters)).select(*FC.SILVER_COLUMNS)


def start_forecast_ingest(ws: Workspace, rows: DataFrame, parameters: DataFrame,
                          table: str = "silver_forecast_stream") -> StreamingQuery:
    """Append parsed forecasts to ``table`` through the file sink (exactly once)."""
    return (silver_stream(rows, parameters).writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", _checkpoint(ws, table))
            .toTable(ws.table(table)))


def start_forecast_current(ws: Workspace, rows: DataFrame, parameters: DataFrame,
                           table: str = "forecast_current") -> StreamingQuery:
    """Upsert each micro-batch into the current-forecast table by the latest-run rule.

    The merge keeps the maximum per key, so a replayed micro-batch changes nothing and a late
    file of an older run never replaces a newer run.
    """
    def merge(batch: DataFrame, _batch_id: int) -> None:
        # Parsed once, though the merge reads it twice.
        with staged(batch) as rows:
            merge_current(ws, rows, table)

    return (silver_stream(rows, parameters).writeStream
            .option("checkpointLocation", _checkpoint(ws, table))
            .foreachBatch(merge).start())


def landing_windows(rows: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Rows and files landing per hour and parameter code, in tumbling event-time windows.

    A row with a null ``file_name`` is punctuation: it only moves event time forward (closing
    the last windows of a finished stream). It is counted by no group: rows are counted by
    ``file_name`` and groups without any are dropped after the aggregation (a filter before it
    would be pushed below the watermark and hide the punctuation from it).
    """
    timed = rows.withWatermark("landed_at", lateness)
    counts = (timed.groupBy(F.window("landed_at", "1 hour"),
                            parameter_code_of("file_name").alias("parameter_code"))
              .agg(F.count("file_name").alias("rows"),
                   F.size(F.collect_set("file_name")).cast("long").alias("files")))
    return counts.where(F.col("rows") > 0).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "parameter_code", "rows", "files")


def start_landing_windows(ws: Workspace, rows: DataFrame, lateness: str = "10 minutes",
                          table: str = "forecast_landing_windows") -> StreamingQuery:
    """Emit each hourly window once the watermark has passed it (append mode, file sink)."""
    return (landing_windows(rows, lateness).writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", _checkpoint(ws, table))
            .toTable(ws.table(table)))


def _start_totals(ws: Workspace, totals: DataFrame, keys: Sequence[str], table: str
                  ) -> StreamingQuery:
    name = ws.table(table)

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        upsert_by_key(batch, name, keys)

    return (totals.writeStream.outputMode("update")
            .option("checkpointLocation", _checkpoint(ws, table))
            .foreachBatch(upsert).start())


def signup_country_totals(rows: DataFrame) -> DataFrame:
    """Running kept rows, revenue and latest landing per country (exact text, null a group)."""
    silver = clean_customers(rows)
    return silver.groupBy("country").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("revenue").alias("total_revenue"),
        F.max("landed_at").alias("last_landed_at"))


def start_signup_country_totals(ws: Workspace, rows: DataFrame,
                                table: str = "signup_country_totals") -> StreamingQuery:
    """Keep running sign-up totals per country in ``table`` (upserted per micro-batch)."""
    return _start_totals(ws, signup_country_totals(rows), ["country"], table)


def customer_order_totals(payloads: DataFrame) -> DataFrame:
    """Running payload counts, orders, value and arrival range per customer."""
    return totals_by_customer(order_totals(payloads))


def start_order_totals(ws: Workspace, payloads: DataFrame, table: str = "order_stream_totals"
                       ) -> StreamingQuery:
    """Keep running order totals per customer in ``table`` (upserted per micro-batch)."""
    return _start_totals(ws, customer_order_totals(payloads), ["customer_id"], table)


def start_run_events(ws: Workspace, runs: DataFrame, tables: Sequence[str],
                     table: str = "event_outbox_stream") -> StreamingQuery:
    """Append one completion message per successful customer run (file sink: exactly once)."""
    return (completion_events(runs, tables).writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", _checkpoint(ws, table))
            .toTable(ws.table(table)))
