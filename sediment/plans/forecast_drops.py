"""The daily forecast job: load files as they land, and keep silver and gold up to date.

A file may be delivered again. Its last delivery counts as a whole: it replaces all rows of the
earlier ones, and a late, older delivery replaces nothing. Both tables are partitioned by run day,
and a load rewrites only the days whose files changed.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.operators import forecasts as FC
from sediment.operators.joins import semi_join_small
from sediment.operators.points import silver_points
from sediment.plans.forecasts import GOLD_COLUMNS, catalogue, forecast_rows, parameters
from sediment.sinks.tables import (
    overwrite_partitions,
    overwrite_table,
    read_table,
    replace_table,
    staged,
    table_exists,
)
from sediment.workspace import Workspace

log = logging.getLogger("sediment.forecasts")

SILVER, GOLD, POINTS = "silver_forecast_files", "gold_forecast_files", "silver_points"


def file_rows(rows: DataFrame, params: DataFrame) -> DataFrame:
    """Silver forecasts of landed ``rows`` with their ``file_name`` and ``run_day``."""
    bronze = FC.bronze_forecasts(rows, params).withColumn("file_name", F.col("_source_file"))
    day = F.coalesce(F.to_date("run_time").cast("string"), F.lit("unknown"))
    return FC.silver_forecasts(bronze).withColumn("run_day", day)


def last_landings(silver: DataFrame) -> DataFrame:
    """(file_name, run_day, last): when each file of ``silver`` landed last."""
    return silver.groupBy("file_name", "run_day").agg(F.max("landed_at").alias("last"))


def load_drop(ws: Workspace, rows: DataFrame, params: DataFrame) -> dict[str, int]:
    """Load landed forecast ``rows`` into silver and gold; returns the rows written to each.

    ``rows`` holds whole landings, in any order and of any age. Loading one again writes the same
    rows again, so a load that stopped halfway is simply repeated. Gold is joined to the table of
    silver points, which has to exist.
    """
    spark = ws.spark
    silver, gold = ws.table(SILVER), ws.table(GOLD)
    with staged(file_rows(rows, params)) as landed:
        files = last_landings(landed)
        old = None
        if table_exists(spark, silver):
            days = files.select("run_day").distinct()
            old = semi_join_small(read_table(spark, silver), days, ["run_day"])
            known = last_landings(old).select("file_name", F.col("last").alias("known"))
            files = files.join(known, "file_name", "left").where(
                F.col("known").isNull() | (F.col("last") >= F.col("known"))).drop("known")
        with staged(files) as files:
            newest = landed.join(files.select("file_name", F.col("last").alias("landed_at")),
                                 ["file_name", "landed_at"], "left_semi")
            if old is not None:
                changed = semi_join_small(old, files, ["run_day"])
                newest = newest.unionByName(changed.join(files, "file_name", "left_anti"))
            # Gathered by run day once, before the join makes the rows wide.
            with staged(newest.hint("rebalance", "run_day")) as changed:
                points = read_table(spark, ws.table(POINTS))
                counts = {SILVER: overwrite_partitions(changed, silver, ["run_day"], gathered=True),
                          GOLD: overwrite_partitions(FC.gold_denormalised(changed, points), gold,
                                                     ["run_day"], gathered=True)}
    log.info("forecast drop row counts: %s", counts)
    return counts


def rebuild_gold(ws: Workspace, points: DataFrame) -> int:
    """Store a changed point list and join all of silver to it; returns the rows of gold."""
    overwrite_table(silver_points(points), ws.table(POINTS))
    gold = FC.gold_denormalised(read_table(ws.spark, ws.table(SILVER)),
                                read_table(ws.spark, ws.table(POINTS)))
    return replace_table(gold, ws.table(GOLD), ["run_day"])


def forecast_daily_run(spark: SparkSession, data_dir: str, drops: int = 3) -> DataFrame:
    """The gold forecasts after all files were loaded in ``drops`` runs, in the order they landed."""
    ws = Workspace.create(spark, "forecast")
    rows, params = forecast_rows(spark, data_dir), parameters(spark, data_dir)
    overwrite_table(silver_points(catalogue(spark, data_dir)), ws.table(POINTS))
    first, last = rows.agg(F.min("landed_at"), F.max("landed_at")).first()
    if first is None:
        load_drop(ws, rows, params)
    else:
        edges = [first + (last - first) * i / drops for i in range(drops)]
        for start, end in zip(edges, [*edges[1:], None]):
            drop = rows.where(F.col("landed_at") >= F.lit(start))
            load_drop(ws, drop if end is None else drop.where(F.col("landed_at") < F.lit(end)), params)
    return read_table(spark, ws.table(GOLD)).select(*GOLD_COLUMNS)
