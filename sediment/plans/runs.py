"""Pipeline-run jobs (completion events, run statistics) and stage reports over input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sediment.operators import runs as R
from sediment.operators.profiling import namespace_audit as audit_namespace
from sediment.operators.profiling import profile_tables
from sediment.plans.customers import EVENT_TABLES
from sediment.sinks.outbox import append_events
from sediment.sinks.tables import read_table, replace_table
from sediment.sources.inputs import INPUT_TABLES, read_input
from sediment.workspace import Workspace


def dag_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pipeline run records."""
    return read_input(spark, data_dir, "dag_runs")


def run_event_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion events of successful customer runs, appended to the event outbox."""
    ws = Workspace.create(spark, "medallion")
    append_events(R.completion_events(dag_runs(spark, data_dir), EVENT_TABLES),
                  ws.table("event_outbox"))
    return read_table(spark, ws.table("event_outbox"))


def run_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pipeline: runs by outcome, success rate, lower median and longest run duration."""
    return R.duration_stats(dag_runs(spark, data_dir))


def run_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pipeline: the latest run and the last successful run."""
    return R.latest_status(dag_runs(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column types, null presence and row counts of the six input tables."""
    return profile_tables({t: read_input(spark, data_dir, t) for t in INPUT_TABLES})


def namespace_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the input tables in a fresh namespace, then list its tables with their sizes."""
    ws = Workspace.create(spark, "audit")
    for t in INPUT_TABLES:
        replace_table(read_input(spark, data_dir, t), ws.table(t))
    return audit_namespace(spark, ws.namespace)
