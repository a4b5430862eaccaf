"""Point forecasts: bronze tagging, silver parsing, current-forecast merge and analytics.

Sizes and skew: forecasts are the largest table and one station carries about a tenth of its
rows. Every aggregate here is keyed by (point, parameter, valid time), by file or by run, so the
hot station's rows spread over many keys, and every ``groupBy`` is partially aggregated before
the shuffle. Dimension tables (point catalogue, parameter list) are joined with a checked
broadcast (:mod:`sediment.operators.joins`), so the forecast side is never shuffled for them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sediment.functions.temporal import (
    compact_minute_failure,
    ntz_epoch_micros,
    parse_compact_minute,
    utc_wall_clock,
)
from sediment.operators.cleaning import LINEAGE_COLUMNS, with_lineage
from sediment.operators.joins import broadcast_if_small, null_safe_join
from sediment.sources.forecast_files import keep_listed, tag_forecast_rows

POINT_KEYS = ("point_id", "point_type_id")
FORECAST_KEY = ("point_id", "point_type_id", "parameter_code", "date")
SILVER_COLUMNS = ("point_id", "point_type_id", "value", "landed_at", "parameter_code",
                  "run_time", "date")
CURRENT_COLUMNS = ("point_id", "point_type_id", "parameter_code", "date", "value", "run_time",
                   "landed_at")

#: Rows per task when exact copies are counted, and tasks at most: rows dealt to more than 200 are
#: sorted in memory before they are written.
DEALT_ROWS, DEALT_PARTS = 500_000, 200


def valid_value(c: Column | str = "value") -> Column:
    """True when a value is neither null nor NaN."""
    v = F.col(c) if isinstance(c, str) else c
    return v.isNotNull() & ~F.isnan(v)


# ---------------------------------------------------------------- layers

def bronze_forecasts(rows: DataFrame, parameters: DataFrame,
                     ingested_at: dt.datetime | None = None) -> DataFrame:
    """Landed forecast rows of listed parameters, tagged with parameter, run time and lineage.

    ``Date`` stays text; repeated rows and re-landed files are kept.
    """
    tagged = keep_listed(tag_forecast_rows(rows), parameters)
    lineage = with_lineage(tagged, source_file=F.col("file_name"), ingested_at=ingested_at)
    return lineage.select("point_id", "point_type_id", "Date", "value", "landed_at",
                          "parameter_code", "run_time", *LINEAGE_COLUMNS)


def silver_forecasts(bronze: DataFrame) -> DataFrame:
    """Parse ``Date`` into a zone-less ``date`` (null when not a real ``yyyyMMddHHmm`` minute),
    drop the raw text and lineage; any other column passes through and ``date`` comes last."""
    keep = [F.col(f"`{c}`") for c in bronze.columns
            if c not in ("Date", *LINEAGE_COLUMNS)]
    return bronze.select(*keep, parse_compact_minute(F.col("Date")).alias("date"))


def latest_per_key(silver: DataFrame) -> DataFrame:
    """One row per (point, type, parameter, valid time): the latest run, then latest landing,
    then the greatest value (null lowest, NaN highest). Rows without a date are left out."""
    # Struct order is the tie rule: nulls sort lowest and NaN above every number.
    order = F.struct("run_time", "landed_at", "value")
    pick = F.max_by(F.struct("value", "run_time", "landed_at"), order).alias("_p")
    return (silver.where(F.col("date").isNotNull())
            .groupBy(*FORECAST_KEY).agg(pick)
            .select(*FORECAST_KEY, "_p.value", "_p.run_time", "_p.landed_at"))


def gold_denormalised(silver: DataFrame, points: DataFrame) -> DataFrame:
    """Forecasts left-joined to point metadata on (point_id, point_type_id), nulls matching.

    Unmatched forecasts stay once with null point columns; a repeated metadata key repeats its
    forecasts. The point catalogue is broadcast after a size check.
    """
    return null_safe_join(silver, points, POINT_KEYS, "left")


def published_value(value: Column, decimals: Column) -> Column:
    """``value`` rounded to ``decimals``, halves away from zero, as its shortest text reads.

    So 2.5 gives 3.0 and -0.25 with one decimal -0.3, and zero has no sign. NaN becomes null,
    infinity stays. Numbers from 1e15 on and more than nine decimals are left as they are.
    """
    # Rounding wants a constant number of decimals; 22 digits hold those of any double in reach.
    exact = value.cast("string").cast("decimal(38,22)")
    rounded = F.coalesce(*[F.when(decimals == d, F.round(exact, d).cast("double"))
                           for d in range(10)], value)
    return F.when(F.abs(value) < 1e15, rounded).when(~F.isnan(value), value)


def point_documents(current: DataFrame, parameters: DataFrame) -> DataFrame:
    """One document per point: a series for each parameter, with its unit and dated values.

    Series are ordered by parameter code and values by date. Values are collected per point and
    parameter first, so the rows of a busy point are gathered by many tasks.
    """
    units = parameters.select("parameter_code", F.col("parameter_unit").alias("unit"), "decimals")
    values = current.join(broadcast_if_small(units), "parameter_code").select(
        *POINT_KEYS, "parameter_code", "unit",
        F.struct("date", published_value(F.col("value"), F.col("decimals")).alias("value"))
        .alias("entry"))
    series = values.groupBy(*POINT_KEYS, "parameter_code", "unit").agg(
        F.array_sort(F.collect_list("entry")).alias("points"))
    return series.groupBy(*POINT_KEYS).agg(
        F.array_sort(F.collect_list(F.struct("parameter_code", "unit", "points"))).alias("series"),
        F.sum(F.size("points")).cast("long").alias("entries"))


# ---------------------------------------------------------------- quality checks on landed rows

def bad_dates(rows: DataFrame) -> DataFrame:
    """Landed rows whose ``Date`` does not parse, with reason null/empty/pattern/calendar."""
    reason = compact_minute_failure("Date")
    return rows.withColumn("reason", reason).where(F.col("reason").isNotNull())


def duplicate_rows(rows: DataFrame) -> DataFrame:
    """Distinct rows landed two or more times as exact copies (null = null, NaN = NaN)."""
    cols = ["file_name", "point_id", "point_type_id", "Date", "value", "landed_at"]
    # Nearly all rows differ, so counting before they are dealt out would hold a whole input split
    # in memory. The value is no part of the dealing, as equal numbers may differ in their bits.
    parts = min(rows.count() // DEALT_ROWS + 1, DEALT_PARTS)
    dealt = rows.repartition(parts, *[c for c in cols if c != "value"])
    return (dealt.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def file_manifest(rows: DataFrame) -> DataFrame:
    """Per landed file: parameter, run time, rows, landings, landing and valid-time range and
    distinct points."""
    valid_time = parse_compact_minute(F.col("Date"))
    agg = rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("landed_at").alias("landings"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.min(valid_time).alias("min_valid"),
        F.max(valid_time).alias("max_valid"),
        F.countDistinct("point_id", "point_type_id").alias("distinct_points"),
    )
    return tag_forecast_rows(agg).select(
        "file_name", "parameter_code", "run_time", "row_count", "landings", "first_landed_at",
        "last_landed_at", "min_valid", "max_valid", "distinct_points")


def unlisted_parameters(rows: DataFrame, parameters: DataFrame) -> DataFrame:
    """Codes delivered in files but not listed (``unlisted``) and listed codes with no file
    (``no_files``)."""
    delivered = (tag_forecast_rows(rows).groupBy("parameter_code")
                 .agg(F.countDistinct("file_name").alias("files"),
                      F.count(F.lit(1)).alias("row_count"))
                 .where(F.col("parameter_code").isNotNull()))
    listed = parameters.select("parameter_code").distinct().withColumn("_listed", F.lit(True))
    both = delivered.join(broadcast_if_small(listed), "parameter_code", "full_outer")
    return both.where(F.col("files").isNull() | F.col("_listed").isNull()).select(
        "parameter_code",
        F.when(F.col("_listed").isNull(), "unlisted").otherwise("no_files").alias("status"),
        F.coalesce("files", F.lit(0)).cast("long").alias("files"),
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
    )


def unmatched_points(rows: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Forecast point keys with no catalogue row (nulls matching), with row and file counts."""
    per_key = rows.groupBy(*POINT_KEYS).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("file_name").alias("files"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    keys = broadcast_if_small(catalogue.select(*POINT_KEYS).distinct()
                              .withColumnsRenamed({k: f"_c_{k}" for k in POINT_KEYS}))
    cond = [per_key[k].eqNullSafe(keys[f"_c_{k}"]) for k in POINT_KEYS]
    return per_key.join(keys, cond, "left_anti")


def late_files(rows: DataFrame, late_after_minutes: int = 1440) -> DataFrame:
    """File landings that arrived more than a day after their run time (read as UTC), with
    the landing's number among the file's landings."""
    landings = rows.groupBy("file_name", "landed_at").agg(F.count(F.lit(1)).alias("row_count"))
    tagged = tag_forecast_rows(landings)
    delay = F.floor((F.unix_micros("landed_at") - ntz_epoch_micros("run_time"))
                    / F.lit(60_000_000)).cast("long")
    numbered = tagged.withColumns({
        "delay_minutes": delay,
        "landing_no": F.row_number().over(
            Window.partitionBy("file_name").orderBy("landed_at")).cast("int"),
    })
    return numbered.where(F.col("delay_minutes") > late_after_minutes).select(
        "file_name", "landed_at", "run_time", "delay_minutes", "row_count", "landing_no")


# ---------------------------------------------------------------- analytics on silver / current

def run_revisions(silver: DataFrame) -> DataFrame:
    """How each run changed the value of a (point, parameter, valid time) against the previous
    run. A run's value is its latest landing's (ties: greatest value, NaN highest)."""
    # One shuffle on the forecast key serves both the per-run pick and the window over runs.
    per_run = (silver.where(F.col("date").isNotNull()).repartition(*FORECAST_KEY)
               .groupBy(*FORECAST_KEY, "run_time")
               .agg(F.max_by("value", F.struct("landed_at", "value")).alias("value")))
    w = Window.partitionBy(*FORECAST_KEY).orderBy("run_time")
    prev = per_run.withColumns({
        "prev_run_time": F.lag("run_time").over(w),
        "prev_value": F.lag("value").over(w),
    })
    return prev.where(F.col("prev_run_time").isNotNull()).select(
        *FORECAST_KEY, "run_time", "value", "prev_run_time", "prev_value",
        (F.col("value") - F.col("prev_value")).alias("revision"))


def daily_point_stats(current: DataFrame) -> DataFrame:
    """Per point, parameter and valid day: rows, valid values and their min, max and mean."""
    v = F.when(valid_value(), F.col("value"))
    return current.groupBy(*POINT_KEYS, "parameter_code", F.to_date("date").alias("valid_day")
                           ).agg(
        F.count(F.lit(1)).alias("hours"),
        F.count(v).alias("value_count"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.avg(v).alias("mean_value"),
    )


def parameter_wide(current: DataFrame, codes: list[str]) -> DataFrame:
    """One row per (point, type, valid time), one value column per listed code in list order."""
    return (current.groupBy(*POINT_KEYS, "date").pivot("parameter_code", codes)
            .agg(F.max("value")))


def clustered(silver: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition silver rows by ``keys`` once, so the latest-run pick and a following
    aggregate or window on a superset of ``keys`` need no second shuffle. ``keys`` must spread
    the hot station (include the parameter or the valid time)."""
    return silver.repartition(*keys)


def lead_hours() -> Column:
    """Whole hours from run time to valid time, rounded down."""
    return F.floor((ntz_epoch_micros("date") - ntz_epoch_micros("run_time"))
                   / F.lit(3_600_000_000)).cast("int")


def lead_time_profile(silver: DataFrame) -> DataFrame:
    """Rows, missing values and mean value per parameter and lead hour."""
    v = F.when(valid_value(), F.col("value"))
    return (silver.where(F.col("date").isNotNull())
            .groupBy("parameter_code", lead_hours().alias("lead_hours"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_if(~valid_value()).alias("missing_values"),
                 F.avg(v).alias("mean_value")))


def run_completeness(silver: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per run and parameter: catalogue points with a usable value, foreign keys, coverage."""
    keys = catalogue.select(*POINT_KEYS).distinct()
    expected = keys.count()
    usable = F.col("date").isNotNull() & valid_value()
    per_point = (silver.groupBy("run_time", "parameter_code", *POINT_KEYS)
                 .agg(F.max(usable).alias("_usable")))
    flagged = per_point.join(
        broadcast_if_small(keys.withColumn("_known", F.lit(True))
                           .withColumnsRenamed({k: f"_c_{k}" for k in POINT_KEYS})),
        [per_point[k].eqNullSafe(F.col(f"_c_{k}")) for k in POINT_KEYS], "left")
    known = F.col("_known").isNotNull()
    return flagged.groupBy("run_time", "parameter_code").agg(
        F.lit(expected).cast("long").alias("points_expected"),
        F.count_if(F.col("_usable") & known).alias("points_present"),
        F.count_if(F.col("_usable") & ~known).alias("foreign_keys"),
    ).withColumn("coverage", F.try_divide("points_present", "points_expected"))


def grid_cell_means(current: DataFrame, points: DataFrame, cell_m: float = 10_000.0
                    ) -> DataFrame:
    """Mean current value per parameter, valid time and LV95 grid cell, for map layers."""
    joined = gold_denormalised(current, points.select(
        *POINT_KEYS, "point_coordinates_lv95_east", "point_coordinates_lv95_north"))
    east, north = F.col("point_coordinates_lv95_east"), F.col("point_coordinates_lv95_north")
    v = F.when(valid_value(), F.col("value"))
    return (joined.where(east.isNotNull() & north.isNotNull())
            .groupBy("parameter_code", "date",
                     F.floor(east / cell_m).cast("long").alias("cell_east"),
                     F.floor(north / cell_m).cast("long").alias("cell_north"))
            .agg(F.countDistinct(*POINT_KEYS).alias("points"), F.avg(v).alias("mean_value")))


def outlier_flags(silver: DataFrame, parameters: DataFrame) -> DataFrame:
    """Silver rows whose value is NaN or outside the parameter's plausible range."""
    bounds = broadcast_if_small(parameters.select("parameter_code", "value_min", "value_max"))
    v = F.col("value")
    reason = (F.when(F.isnan(v), "nan")
              .when((v < F.col("value_min")) | (v > F.col("value_max")), "out_of_range"))
    return (silver.join(bounds, "parameter_code", "inner")
            .withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(*SILVER_COLUMNS, "value_min", "value_max", "reason"))


def missing_hours(silver: DataFrame, max_lead: int = 240, suffix: str = "_h1") -> DataFrame:
    """For hourly parameters: per run, lead hours 0..max_lead with no row, and the first one.

    Each run collects at most ``max_lead + 1`` distinct leads, so the group state is bounded.
    """
    on_hour = (F.minute("date") == 0) & (F.second("date") == 0)
    hourly = silver.where(F.col("parameter_code").endswith(suffix) & F.col("date").isNotNull())
    lead = F.when(on_hour, lead_hours())
    in_range = F.when(lead.between(0, max_lead), lead)
    per_run = hourly.groupBy("run_time", "parameter_code").agg(
        F.collect_set(in_range).alias("_leads"))
    gaps = F.array_except(F.sequence(F.lit(0), F.lit(max_lead)), F.col("_leads"))
    present = F.size("_leads")
    return per_run.select(
        "run_time", "parameter_code",
        present.cast("int").alias("present_hours"),
        (F.lit(max_lead + 1) - present).cast("int").alias("missing_hours"),
        # A complete run has no gap, and so no first one.
        F.get(gaps, F.lit(0)).cast("int").alias("first_missing_lead"),
    )


def distinct_points_approx(silver: DataFrame) -> DataFrame:
    """Rows and distinct points (a null type counting as a value) per run and parameter.

    Counted exactly in two aggregation steps: rows are first reduced to one per (run,
    parameter, point) on the map side, then counted. The number of points per run is bounded by
    the point catalogue, so the reduced data is small. A HyperLogLog sketch would not stay
    within one of the exact count on runs with only a few dozen points (register collisions),
    which a dashboard of small runs needs.
    """
    per_point = silver.groupBy("run_time", "parameter_code", *POINT_KEYS).agg(
        F.count(F.lit(1)).alias("_n"))
    return per_point.groupBy("run_time", "parameter_code").agg(
        F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("approx_points"))


def value_percentiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of valid current values per parameter."""
    q = F.percentile_approx("value", [0.05, 0.5, 0.95], accuracy)
    return (current.where(valid_value()).groupBy("parameter_code")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("parameter_code", "n", F.col("_q")[0].alias("p05"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95")))


def layer_reconcile(rows: DataFrame, parameters: DataFrame, points: DataFrame) -> DataFrame:
    """Per code in file names: listed or not, landed, bronze, unparsable-date, gold and
    unmatched rows.

    Point keys are reduced to their metadata row counts and broadcast, so each forecast row
    learns how many gold rows it yields without materialising the join.
    """
    tagged = tag_forecast_rows(rows)
    codes = broadcast_if_small(parameters.select("parameter_code").distinct()
                               .withColumn("_listed", F.lit(True)))
    key_rows = broadcast_if_small(points.groupBy(*POINT_KEYS).agg(F.count(F.lit(1)).alias("_n"))
                                  .withColumnsRenamed({k: f"_c_{k}" for k in POINT_KEYS}))
    with_listed = tagged.join(codes, "parameter_code", "left")
    matched = with_listed.join(
        key_rows, [with_listed[k].eqNullSafe(F.col(f"_c_{k}")) for k in POINT_KEYS], "left")
    listed = F.col("_listed").isNotNull()
    null_date = parse_compact_minute(F.col("Date")).isNull()
    return matched.groupBy("parameter_code").agg(
        F.max(listed).alias("listed"),
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_if(listed).alias("bronze_rows"),
        F.count_if(listed & null_date).alias("null_date_rows"),
        F.coalesce(F.sum(F.when(listed, F.coalesce(F.col("_n"), F.lit(1)))), F.lit(0))
        .cast("long").alias("gold_rows"),
        F.count_if(listed & F.col("_n").isNull()).alias("unmatched_rows"),
    )


def frost_periods(current: DataFrame, parameter: str = "tair2m_h1") -> DataFrame:
    """Longest unbroken series of hours below zero per point, from the current forecast.

    Only whole hours count. A missing hour, a null or a NaN ends a period.
    """
    hour = ntz_epoch_micros("date") / F.lit(3_600_000_000)
    frost = (current.where((F.col("parameter_code") == parameter) & valid_value()
                           & (F.col("value") < 0))
             .withColumn("_hour", hour).where(F.col("_hour") == F.floor("_hour")))
    # Hours that follow each other keep the same distance from their row number.
    number = F.row_number().over(Window.partitionBy(*POINT_KEYS).orderBy("_hour"))
    return (frost.withColumn("_period", F.col("_hour") - number)
            .groupBy(*POINT_KEYS, "_period")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                 F.count(F.lit(1)).alias("hours"), F.min("value").alias("min_value"))
            .drop("_period"))


def delivery_completeness(manifests: DataFrame, rows: DataFrame) -> DataFrame:
    """Per run: which files of its latest manifest have landed, which are missing, and how many
    landed unannounced."""
    manifests = (manifests.groupBy(utc_wall_clock("run_at").alias("run_time"))
                 .agg(F.max(F.struct("issued_at", "manifest_id", "files")).alias("m"))
                 .select("run_time", "m.manifest_id", "m.files"))
    expected = manifests.select("run_time", F.explode("files").alias("file_name")).where(
        F.col("file_name").isNotNull()).distinct()
    landed = tag_forecast_rows(rows.select("file_name").distinct()).select("file_name", "run_time")
    delivered = expected.join(landed.select("file_name", F.lit(True).alias("landed")), "file_name",
                              "left")
    unexpected = landed.where(F.col("run_time").isNotNull()).join(
        expected, ["run_time", "file_name"], "left_anti")
    files = delivered.select(
        "run_time", "file_name", F.when(F.col("landed"), "delivered").otherwise("missing")
        .alias("state")).unionByName(unexpected.withColumn("state", F.lit("unexpected")))
    both = manifests.select("run_time", "manifest_id").unionByName(files, allowMissingColumns=True)
    counted = both.groupBy("run_time").agg(
        F.max("manifest_id").alias("manifest_id"),
        F.count_if(F.col("state").isin("delivered", "missing")).alias("expected_files"),
        F.count_if(F.col("state") == "delivered").alias("delivered_files"),
        F.count_if(F.col("state") == "missing").alias("missing_files"),
        F.sort_array(F.collect_list(F.when(F.col("state") == "missing", F.col("file_name"))))
        .alias("missing_list"),
        F.count_if(F.col("state") == "unexpected").alias("unexpected_files"))
    return counted.withColumn("completeness", F.try_divide("delivered_files", "expected_files"))
