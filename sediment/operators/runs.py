"""Pipeline run records: completion events, outcome counts, durations and latest status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sediment.functions.payloads import completion_event_value
from sediment.operators.joins import broadcast_if_small
from sediment.sinks.outbox import EVENT_TOPIC


def completion_events(runs: DataFrame, tables: Sequence[str],
                      dag_id: str = "customers_medallion") -> DataFrame:
    """One ``(run_id, topic, key, value)`` message per successful run of ``dag_id``.

    The value is the JSON completion event; the key is the pipeline id.
    """
    bronze, silver, gold = tables
    done = runs.where((F.col("dag_id") == dag_id) & (F.col("state") == "success"))
    return done.select(
        "run_id",
        F.lit(EVENT_TOPIC).alias("topic"),
        F.col("dag_id").alias("key"),
        completion_event_value(F.col("dag_id"), F.col("run_id"), F.col("logical_date"),
                               F.col("data_interval_start"), bronze, silver, gold).alias("value"),
    )


def duration_seconds(start: str = "start_date", end: str = "end_date") -> F.Column:
    """Run duration in seconds, microseconds included."""
    return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / F.lit(1_000_000.0)


def exact_lower_median(df: DataFrame, key: str, value: str, accuracy: int = 10_000
                       ) -> DataFrame:
    """Exact lower median (the value at position ceil(n/2) in ascending order) of ``value`` per
    ``key``, ignoring nulls, without sorting a whole group in one task.

    Two approximate percentiles bracket the target rank (each is within ``n / accuracy``
    positions of its target); the values below the bracket are only counted, and the distinct
    values inside it -- a small share of the group, ties collapsed -- are ranked to find the
    exact value.
    """
    vals = df.where(F.col(value).isNotNull()).select(key, value)
    width = 2.0 / accuracy
    bounds = vals.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value, [max(0.0, 0.5 - width), min(1.0, 0.5 + width)], accuracy)
        .alias("_b"))
    bounds = bounds.select(key, "_n", F.ceil(F.col("_n") / 2).alias("_k"),
                           F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
    tagged = vals.join(broadcast_if_small(bounds), key)
    v = F.col(value)
    below = tagged.groupBy(key).agg(F.count_if(v < F.col("_lo")).alias("_below"))
    band = (tagged.where((v >= F.col("_lo")) & (v <= F.col("_hi")))
            .groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"), F.first("_k").alias("_k")))
    running = band.join(below, key).withColumn("_upto", F.col("_below") + F.sum("_c").over(
        Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)))
    return (running.where(F.col("_upto") >= F.col("_k"))
            .groupBy(key).agg(F.min(value).alias(value)))


def duration_stats(runs: DataFrame) -> DataFrame:
    """Per pipeline: runs, successes, failures, success rate, lower median and longest duration.

    The lower median is exact (:func:`exact_lower_median`) over the finished runs.
    """
    state = F.col("state")
    finished = (state.isin("success", "failed") & F.col("start_date").isNotNull()
                & F.col("end_date").isNotNull())
    timed = runs.withColumn("_dur", F.when(finished, duration_seconds()))
    ok = F.count_if(state == "success")
    bad = F.count_if(state == "failed")
    stats = timed.groupBy("dag_id").agg(
        F.count(F.lit(1)).alias("runs"),
        ok.alias("success_runs"),
        bad.alias("failed_runs"),
        F.max("_dur").alias("max_duration_s"),
    )
    median = exact_lower_median(timed, "dag_id", "_dur").withColumnRenamed(
        "_dur", "median_duration_s")
    total = F.col("success_runs") + F.col("failed_runs")
    return stats.join(median, "dag_id", "left").select(
        "dag_id", "runs", "success_runs", "failed_runs",
        F.when(total > 0, F.col("success_runs") / total).alias("success_rate"),
        "median_duration_s", "max_duration_s",
    )


def latest_status(runs: DataFrame) -> DataFrame:
    """Each pipeline's latest run (greatest start, then run id) and last success (greatest end,
    then run id)."""
    latest = F.max(F.struct("start_date", "run_id", "state"))
    success = F.max(F.when(F.col("state") == "success", F.struct("end_date", "run_id")))
    agg = runs.groupBy("dag_id").agg(latest.alias("_l"), success.alias("_s"))
    return agg.select(
        "dag_id",
        F.col("_l.run_id").alias("latest_run_id"),
        F.col("_l.state").alias("latest_state"),
        F.col("_l.start_date").alias("latest_start"),
        F.col("_s.run_id").alias("last_success_run_id"),
        F.col("_s.end_date").alias("last_success_end"),
    )
