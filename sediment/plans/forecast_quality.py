"""Watching forecast deliveries for drift, day by day, without rereading older rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.functions.temporal import utc_date
from sediment.operators import forecasts as FC
from sediment.operators.quality import day_summaries, quality_trend
from sediment.plans.forecasts import forecast_rows, parameters
from sediment.sinks.tables import overwrite_partitions, read_table
from sediment.workspace import Workspace

SUMMARIES = "forecast_day_summaries"


def load_days(ws: Workspace, rows: DataFrame, params: DataFrame) -> int:
    """Store the summaries of the landing days in ``rows``, which holds those days whole.

    A day that is loaded again replaces its summaries. Returns the number of summaries written.
    """
    silver = FC.silver_forecasts(FC.bronze_forecasts(rows, params))
    return overwrite_partitions(day_summaries(silver), ws.table(SUMMARIES), ["day"])


def forecast_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, gaps, points and value quantiles per parameter over the last 30 days.

    All days but the newest are loaded at once, and then the newest alone, as a daily run does.
    """
    ws = Workspace.create(spark, "forecast")
    rows, params = forecast_rows(spark, data_dir), parameters(spark, data_dir)
    newest = rows.agg(F.max(utc_date("landed_at"))).first()[0]
    if newest is None:
        load_days(ws, rows, params)
    else:
        last = dt.datetime.combine(newest, dt.time(), dt.timezone.utc)
        load_days(ws, rows.where(F.col("landed_at") < F.lit(last)), params)
        load_days(ws, rows.where(F.col("landed_at") >= F.lit(last)), params)
    return quality_trend(read_table(spark, ws.table(SUMMARIES)))
