"""Point-forecast jobs: bronze/silver/gold layers, current-forecast merge, incremental loads and
forecast analytics.

Analytics build silver as a lazy plan over the landed rows: tagging, the parameter filter and
the date parse are projections and a broadcast semi-join, so Catalyst prunes the scan to the
columns each job needs.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.functions.temporal import utc_date
from sediment.operators import forecasts as FC
from sediment.operators.points import silver_points
from sediment.operators.cleaning import with_lineage
from sediment.sinks.tables import (
    overwrite_partitions,
    overwrite_table,
    read_table,
    recreate_table,
    replace_table,
    materialise,
    staged,
)
from sediment.sources.csv import land_csv, land_csv_files, read_csv
from sediment.sources.forecast_files import keep_listed, read_forecast_drop
from sediment.sources.inputs import read_input
from sediment.workspace import Workspace

log = logging.getLogger("sediment.forecasts")

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

GOLD_COLUMNS = ("point_id", "point_type_id", "value", "landed_at", "parameter_code", "run_time",
                "date", "station_abbr", "postal_code", "point_name", "point_height_masl",
                "point_coordinates_lv95_east", "point_coordinates_lv95_north", "geometry")


def forecast_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed forecast rows, as they arrived."""
    return read_input(spark, data_dir, "point_forecasts")


def parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast parameter list."""
    return read_input(spark, data_dir, "forecast_parameters")


def catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast point catalogue."""
    return read_input(spark, data_dir, "point_catalog")


def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver forecasts as a lazy plan over the landed rows."""
    return FC.silver_forecasts(FC.bronze_forecasts(forecast_rows(spark, data_dir),
                                                   parameters(spark, data_dir)))


def current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current forecast (latest run per key) as a lazy plan."""
    return FC.latest_per_key(silver_rows(spark, data_dir))


# ---------------------------------------------------------------- layers (write tables)

def load_bronze(ws: Workspace, rows: DataFrame, params: DataFrame) -> int:
    """Drop and recreate ``bronze_forecast`` so a changed file schema is accepted."""
    return recreate_table(FC.bronze_forecasts(rows, params), ws.table("bronze_forecast"))


def parse_to_silver(ws: Workspace) -> int:
    """``bronze_forecast`` -> ``silver_forecast`` (kept schema, or created)."""
    bronze = read_table(ws.spark, ws.table("bronze_forecast"))
    return overwrite_table(FC.silver_forecasts(bronze), ws.table("silver_forecast"))


def denormalise_to_gold(ws: Workspace) -> int:
    """``silver_forecast`` x ``silver_points`` -> ``gold_forecast_points``."""
    spark = ws.spark
    gold = FC.gold_denormalised(read_table(spark, ws.table("silver_forecast")),
                                read_table(spark, ws.table("silver_points")))
    return overwrite_table(gold, ws.table("gold_forecast_points"))


def load_point_layers(ws: Workspace, points: DataFrame) -> dict:
    """Land the point list as ``;``-separated Latin-1 CSV, load bronze and silver points."""
    landed = ws.raw("points")
    land_csv(points, landed, sep=";", encoding="ISO-8859-1")
    raw = read_csv(ws.spark, landed, sep=";", encoding="ISO-8859-1", schema=points.schema)
    counts = {"bronze_points": overwrite_table(with_lineage(raw), ws.table("bronze_points"))}
    bronze = read_table(ws.spark, ws.table("bronze_points"))
    counts["silver_points"] = overwrite_table(silver_points(bronze), ws.table("silver_points"))
    return counts


def run_point_forecast_job(ws: Workspace, rows: DataFrame, params: DataFrame,
                           points: DataFrame) -> DataFrame:
    """Points to geometry, forecasts to timestamped rows, then both joined into gold.

    Each step reads the table the previous one wrote; re-running rebuilds the same tables.
    """
    counts = load_point_layers(ws, points)
    counts["bronze_forecast"] = load_bronze(ws, rows, params)
    counts["silver_forecast"] = parse_to_silver(ws)
    counts["gold_forecast_points"] = denormalise_to_gold(ws)
    log.info("point forecast job row counts: %s", counts)
    return read_table(ws.spark, ws.table("gold_forecast_points")).select(*GOLD_COLUMNS)


# ---------------------------------------------------------------- registered layer jobs

def point_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the point forecast job end to end (points to geometry, forecasts to timestamps, both
    joined into gold); returns the gold table."""
    ws = Workspace.create(spark, "forecast")
    return run_point_forecast_job(ws, forecast_rows(spark, data_dir),
                                  parameters(spark, data_dir), catalogue(spark, data_dir))


def forecast_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed forecast rows of listed parameters into a recreated bronze table, tagged with
    parameter, run time and lineage."""
    ws = Workspace.create(spark, "forecast")
    load_bronze(ws, forecast_rows(spark, data_dir), parameters(spark, data_dir))
    return read_table(spark, ws.table("bronze_forecast"))


def forecast_silver_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the compact valid-time text of bronze forecasts into the silver table (kept schema, or
    created)."""
    ws = Workspace.create(spark, "forecast")
    overwrite_table(silver_rows(spark, data_dir), ws.table("silver_forecast"))
    return read_table(spark, ws.table("silver_forecast")).select(*FC.SILVER_COLUMNS)


def forecast_gold_denormalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join silver forecasts to silver points (nulls matching, unmatched forecasts kept) into the
    gold table."""
    ws = Workspace.create(spark, "forecast")
    gold = FC.gold_denormalised(silver_rows(spark, data_dir),
                                silver_points(catalogue(spark, data_dir)))
    overwrite_table(gold, ws.table("gold_forecast_points"))
    return read_table(spark, ws.table("gold_forecast_points")).select(*GOLD_COLUMNS)


def forecast_bad_date_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast rows whose valid-time text does not parse, with the reason, written to their own
    table."""
    ws = Workspace.create(spark, "forecast")
    replace_table(FC.bad_dates(forecast_rows(spark, data_dir)), ws.table("forecast_bad_dates"))
    return read_table(spark, ws.table("forecast_bad_dates"))


# ---------------------------------------------------------------- current forecast merge

def merge_current(ws: Workspace, batch_silver: DataFrame, table: str = "forecast_current"
                  ) -> int:
    """Merge a batch of silver forecasts, which is read twice, into the current-forecast table.

    The table is partitioned by valid day. Only the days the batch touches are read back
    (a semi-join, so dynamic partition pruning skips the rest), put together with the batch,
    reduced by the latest-run rule and rewritten; other days stay as they are. Re-applying a batch
    changes nothing.
    """
    spark = ws.spark
    name = ws.table(table)
    valid_day = F.to_date("date")
    batch = batch_silver.select(*FC.CURRENT_COLUMNS)

    def latest(rows: DataFrame) -> DataFrame:
        # Dealt by key first, rows are sorted once for the pick and not on both sides of a shuffle.
        picked = FC.latest_per_key(FC.clustered(rows, *FC.FORECAST_KEY))
        return picked.withColumn("valid_day", valid_day)

    if not spark.catalog.tableExists(name):
        return replace_table(latest(batch), name, ["valid_day"])
    days = batch.select(valid_day.alias("valid_day")).distinct()
    touched = read_table(spark, name).join(days, "valid_day", "left_semi")
    # The merged days are staged first: a table cannot be overwritten from a plan reading it.
    with staged(latest(touched.select(*FC.CURRENT_COLUMNS).unionByName(batch))) as rows:
        return overwrite_partitions(rows, name, ["valid_day"])


def run_time_ranges(silver: DataFrame, batches: int) -> list[tuple]:
    """Consecutive ``[lo, hi]`` run-time ranges that split the runs into ``batches`` batches
    (only the smallest and largest run time reach the driver)."""
    lo, hi = silver.agg(F.min("run_time"), F.max("run_time")).first()
    if lo is None:
        return []
    width = (hi - lo) / batches
    edges = [lo + width * i for i in range(batches)] + [hi]
    return [(edges[i], edges[i + 1], i == batches - 1) for i in range(batches)]


def forecast_latest_run_merge(spark: SparkSession, data_dir: str, batches: int = 3
                              ) -> DataFrame:
    """Merge the landed silver forecasts into ``forecast_current``, in ``batches`` consecutive
    run-time batches (the result does not depend on the split)."""
    ws = Workspace.create(spark, "forecast")
    silver = silver_rows(spark, data_dir)
    if batches > 1:
        silver = materialise(silver)
    ranges = run_time_ranges(silver, batches) if batches > 1 else []
    if not ranges:
        merge_current(ws, silver)
    for lo, hi, last in ranges:
        upper = F.col("run_time") <= F.lit(hi) if last else F.col("run_time") < F.lit(hi)
        merge_current(ws, silver.where((F.col("run_time") >= F.lit(lo)) & upper))
    return read_table(spark, ws.table("forecast_current")).select(*FC.CURRENT_COLUMNS)


def forecast_point_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current forecast as one nested document per point, in a table of its own."""
    ws = Workspace.create(spark, "forecast")
    documents = FC.point_documents(current_rows(spark, data_dir), parameters(spark, data_dir))
    replace_table(documents, ws.table("forecast_documents"))
    return read_table(spark, ws.table("forecast_documents"))


# ---------------------------------------------------------------- incremental load with resume

def landing_batch(batch_days: int) -> F.Column:
    """Batch number of a landing: its UTC landing day divided into ``batch_days``-day blocks."""
    return F.floor(F.unix_date(utc_date("landed_at")) / F.lit(batch_days)).cast("long")


def load_incremental(ws: Workspace, rows: DataFrame, params: DataFrame, batch_days: int = 31,
                     max_batches: int | None = None) -> int:
    """Load landed forecasts into ``silver_forecast_incremental`` in landing order.

    Landings are grouped into batches of ``batch_days`` landing days. Each batch is written as
    its own partition of the silver table, replaced as a whole when the write commits. Then its
    landings (file, time and rows) are recorded in the ledger ``forecast_loaded_landings``.
    A batch is loaded when it holds a landing that the ledger lacks or knows with fewer rows, so
    landings may appear in any order, and a batch written but not recorded is written again: no
    row is lost or doubled. Returns the number of batches loaded in this call.
    """
    spark = ws.spark
    table, ledger = ws.table("silver_forecast_incremental"), ws.table("forecast_loaded_landings")
    landings = materialise(rows.groupBy("file_name", "landed_at").agg(
        F.count(F.lit(1)).alias("row_count")).withColumn("batch", landing_batch(batch_days)))
    todo = (landings.subtract(read_table(spark, ledger).select(*landings.columns))
            if spark.catalog.tableExists(ledger) else landings)
    # One number per period of landing days reaches the driver.
    batches = [r[0] for r in todo.select("batch").distinct().orderBy("batch").collect()]
    if not batches and not spark.catalog.tableExists(table):
        # Without landings the table is made all the same.
        silver = FC.silver_forecasts(FC.bronze_forecasts(rows, params))
        replace_table(silver.withColumn("_batch", F.lit(None).cast("long")), table, ["_batch"])
    for batch in batches[:max_batches]:
        if batch is None:
            part = rows.where(F.col("landed_at").isNull())
        else:
            # The whole batch as a landed_at range, so the scan skips row groups outside it.
            lo = EPOCH + dt.timedelta(days=batch * batch_days)
            hi = lo + dt.timedelta(days=batch_days)
            part = rows.where((F.col("landed_at") >= F.lit(lo)) & (F.col("landed_at") < F.lit(hi)))
        silver = FC.silver_forecasts(FC.bronze_forecasts(part, params))
        overwrite_partitions(silver.withColumn("_batch", F.lit(batch).cast("long")), table,
                             ["_batch"])
        overwrite_partitions(landings.where(F.col("batch").eqNullSafe(F.lit(batch).cast("long"))),
                             ledger, ["batch"])
    return len(batches[:max_batches])


def forecast_incremental_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental, restartable load of all landed forecasts into silver."""
    ws = Workspace.create(spark, "forecast")
    load_incremental(ws, forecast_rows(spark, data_dir), parameters(spark, data_dir))
    return read_table(spark, ws.table("silver_forecast_incremental")).select(*FC.SILVER_COLUMNS)


# ---------------------------------------------------------------- snapshots

#: The instant of the registered snapshot.
SNAPSHOT_AT = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def forecast_current_by_point_snapshot(spark: SparkSession, data_dir: str,
                                       as_of: dt.datetime = SNAPSHOT_AT) -> DataFrame:
    """The current forecast as it stood at ``as_of``: from what had landed before, so a report can
    be repeated later."""
    landed = forecast_rows(spark, data_dir).where(F.col("landed_at") < F.lit(as_of))
    silver = FC.silver_forecasts(FC.bronze_forecasts(landed, parameters(spark, data_dir)))
    return FC.latest_per_key(silver).select(*FC.CURRENT_COLUMNS)


# ---------------------------------------------------------------- analytics

def forecast_frost_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken hours below zero in each point's current air temperature, for frost warnings."""
    return FC.frost_periods(current_rows(spark, data_dir))


def forecast_delivery_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per forecast run: announced files that landed, those still missing, and files that nobody
    announced."""
    return FC.delivery_completeness(read_input(spark, data_dir, "forecast_manifests"),
                                    forecast_rows(spark, data_dir))


def forecast_run_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each run changed a point's forecast for a parameter and valid time against the previous
    run."""
    return FC.run_revisions(silver_rows(spark, data_dir))


def forecast_daily_point_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count, minimum, maximum and mean of the current forecast per point and parameter."""
    return FC.daily_point_stats(current_rows(spark, data_dir))


def listed_codes(spark: SparkSession, data_dir: str) -> list[str]:
    """Parameter codes in list order: the order they were added (``listed_since``), then code.

    The parameter list is a small table of fixed size, so its codes may travel to the driver to
    name the pivot columns; physical row order is never relied on.
    """
    ordered = parameters(spark, data_dir).orderBy("listed_since", "parameter_code")
    return [r[0] for r in ordered.select("parameter_code").collect()]


def forecast_parameter_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current forecast pivoted to one row per point and valid time, one column per listed
    parameter."""
    silver = FC.clustered(silver_rows(spark, data_dir), "point_id", "point_type_id", "date")
    return FC.parameter_wide(FC.latest_per_key(silver), listed_codes(spark, data_dir))


def forecast_lead_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, missing values and mean value per parameter and whole hour after the run."""
    return FC.lead_time_profile(silver_rows(spark, data_dir))


def forecast_run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and parameter: catalogue points with a usable value, foreign point keys and
    coverage."""
    return FC.run_completeness(silver_rows(spark, data_dir), catalogue(spark, data_dir))


def forecast_grid_cell_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean current forecast per parameter, valid time and 10 km LV95 grid cell, for map layers."""
    return FC.grid_cell_means(current_rows(spark, data_dir), catalogue(spark, data_dir))


def forecast_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver forecasts that are NaN or outside their parameter's plausible range."""
    return FC.outlier_flags(silver_rows(spark, data_dir), parameters(spark, data_dir))


def forecast_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each run of an hourly parameter, how many lead hours 0..240 got no row, and the first
    one."""
    return FC.missing_hours(silver_rows(spark, data_dir))


def forecast_distinct_points_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct points per run and parameter, for dashboards."""
    return FC.distinct_points_approx(silver_rows(spark, data_dir))


def forecast_value_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of valid current values per parameter."""
    return FC.value_percentiles(current_rows(spark, data_dir))


def forecast_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast rows landed more than once as exact copies, with their copy counts."""
    return FC.duplicate_rows(forecast_rows(spark, data_dir))


def forecast_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed forecast file: parameter, run time, rows, landings, landing and valid-time
    ranges, points."""
    return FC.file_manifest(forecast_rows(spark, data_dir))


def forecast_unlisted_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameter codes delivered but not listed, and listed codes that never arrived."""
    return FC.unlisted_parameters(forecast_rows(spark, data_dir), parameters(spark, data_dir))


def forecast_unmatched_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast point keys missing from the catalogue, with row and file counts."""
    return FC.unmatched_points(forecast_rows(spark, data_dir), catalogue(spark, data_dir))


def forecast_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """File landings more than a day after their run time, numbered per file."""
    return FC.late_files(forecast_rows(spark, data_dir))


def forecast_layer_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parameter code: landed, bronze, unparsable-date, gold and unmatched rows, to reconcile
    the layers."""
    return FC.layer_reconcile(forecast_rows(spark, data_dir), parameters(spark, data_dir),
                              catalogue(spark, data_dir))


# ---------------------------------------------------------------- parameter list

def load_parameter_list(ws: Workspace, landed: str) -> int:
    """Read the landed ``;``-separated Latin-1 parameter list, inferring column types from the
    text, into ``bronze_parameters`` with lineage (kept schema, or created)."""
    raw = read_csv(ws.spark, landed, sep=";", encoding="ISO-8859-1")
    return overwrite_table(with_lineage(raw), ws.table("bronze_parameters"))


def parameter_list_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the parameter list as CSV and load it into ``bronze_parameters``."""
    ws = Workspace.create(spark, "forecast")
    landed = ws.raw("parameters")
    land_csv(parameters(spark, data_dir), landed, sep=";", encoding="ISO-8859-1")
    load_parameter_list(ws, landed)
    return read_table(spark, ws.table("bronze_parameters"))


# ---------------------------------------------------------------- file drops

DROP_COLUMNS = ("point_id", "point_type_id", "Date", "value", "landed_at")


def forecast_drop_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the forecast rows as the ``;``-separated Latin-1 files they arrived in
    (``<yyyyMMdd>/<prefix>.<stamp>.<code>.csv``), then read the whole drop in one scan.

    Rows are tagged from their file's path with ``file_name``, ``parameter_code`` and
    ``run_time``, and only listed parameters are kept.
    """
    ws = Workspace.create(spark, "forecast")
    rows = forecast_rows(spark, data_dir)
    land_csv_files(rows.select("file_name", *DROP_COLUMNS), ws.raw("forecasts"), "file_name",
                   sep=";", encoding="ISO-8859-1", keep_file_column=False)
    schema = rows.select(*DROP_COLUMNS).schema
    drop = read_forecast_drop(spark, ws.raw("forecasts/*"), schema)
    listed = keep_listed(drop, parameters(spark, data_dir))
    return listed.select("file_name", *DROP_COLUMNS, "parameter_code", "run_time")
