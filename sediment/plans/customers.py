"""Customer jobs: land -> bronze -> silver -> gold -> completion event, and silver analytics.

Layer jobs write catalog tables in a :class:`~sediment.workspace.Workspace` and return what they
wrote. Analytics jobs build silver as a lazy plan over the landed rows (the CSV round trip keeps
every value, so the rows are the same) and let Catalyst push filters and column pruning into the
Parquet scan.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.functions.temporal import utc_date
from sediment.operators import customers as C
from sediment.operators.cleaning import with_lineage
from sediment.operators.joins import semi_join_small
from sediment.operators.orders import order_totals
from sediment.operators.runs import completion_events
from sediment.sinks.outbox import append_events
from sediment.sinks.tables import (
    overwrite_partitions,
    read_table,
    replace_table,
)
from sediment.sources.csv import land_csv, land_csv_files, read_csv
from sediment.sources.inputs import read_input
from sediment.streaming.common import upsert_by_key
from sediment.workspace import Workspace

log = logging.getLogger("sediment.customers")

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

BRONZE_COLUMNS = ("id", "name", "email", "age", "country", "revenue", "signup_date",
                  "landed_file", "landed_at", "_ingested_at", "_source_file")
SILVER_COLUMNS = ("id", "name", "email", "age", "country", "revenue", "signup_date",
                  "landed_file", "landed_at", "signup_year", "signup_month", "_cleaned_at")
GOLD_COLUMNS = ("country", "signup_year", "customer_count", "total_revenue", "avg_revenue",
                "avg_age", "max_revenue", "min_revenue", "_aggregated_at")
#: Table names written into completion events, as the deployed catalog names them.
EVENT_TABLES = ("local.medallion.bronze_customers", "local.medallion.silver_customers",
                "local.medallion.gold_customer_summary")
CUSTOMER_DAG_ID = "customers_medallion"


def signup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed customer rows, as they arrived."""
    return read_input(spark, data_dir, "signup_rows")


def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver customers as a lazy plan over the landed rows (no table writes)."""
    return C.clean_customers(signup_rows(spark, data_dir))


# ---------------------------------------------------------------- layer steps (write tables)

def ingest_bronze(ws: Workspace, landed: str, schema, recursive: bool = True) -> int:
    """Read landed customer CSV under ``landed`` into ``bronze_customers`` with lineage."""
    raw = read_csv(ws.spark, landed, schema=schema, recursiveFileLookup=str(recursive).lower())
    return replace_table(with_lineage(raw), ws.table("bronze_customers"))


def clean_to_silver(ws: Workspace) -> int:
    """``bronze_customers`` -> ``silver_customers``, partitioned by signup year and month."""
    silver = C.clean_customers(read_table(ws.spark, ws.table("bronze_customers")))
    return replace_table(silver, ws.table("silver_customers"), ["signup_year", "signup_month"])


def summarise_to_gold(ws: Workspace) -> int:
    """``silver_customers`` -> ``gold_customer_summary``, partitioned by country."""
    return write_gold(ws, C.customer_summary(read_table(ws.spark, ws.table("silver_customers"))))


def write_gold(ws: Workspace, gold: DataFrame) -> int:
    """Write ``gold_customer_summary``, with one partition per country.

    An empty partition value reads back as null, so ``country`` stays in the data and the
    partition column holds it behind a prefix.
    """
    return replace_table(gold.withColumn("country_key", F.concat(F.lit("_"), "country")),
                         ws.table("gold_customer_summary"), ["country_key"])


def gold_table(ws: Workspace) -> DataFrame:
    """The written gold summary, columns in order, sorted by country then year (nulls first)."""
    return (read_table(ws.spark, ws.table("gold_customer_summary")).select(*GOLD_COLUMNS)
            .orderBy(F.col("country").asc_nulls_first(), F.col("signup_year").asc_nulls_first()))


def run_customer_job(ws: Workspace, rows: DataFrame, run_id: str | None = None) -> DataFrame:
    """The whole customer job over ``rows``: land CSV, bronze, silver, gold, completion event.

    Each layer reads the table the previous one wrote. Re-running (also after a stop at any
    layer) rebuilds the same tables, and appends an event unless ``run_id`` has one. Returns the
    gold table.
    """
    spark = ws.spark
    landed = ws.raw("customers")
    land_csv(rows, landed)
    counts = {
        "bronze": ingest_bronze(ws, landed, rows.schema),
        "silver": clean_to_silver(ws),
        "gold": summarise_to_gold(ws),
    }
    log.info("customer job row counts: %s", counts)
    now = dt.datetime.now(dt.timezone.utc)
    run = spark.createDataFrame(
        [(run_id or f"manual__{now.isoformat()}", CUSTOMER_DAG_ID, now, now, "success")],
        "run_id string, dag_id string, logical_date timestamp, data_interval_start timestamp, "
        "state string",
    )
    append_events(completion_events(run, EVENT_TABLES), ws.table("event_outbox"))
    return gold_table(ws)


# ---------------------------------------------------------------- registered jobs

def customer_medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the customer job end to end over all landed signup rows; returns the gold table."""
    ws = Workspace.create(spark, "medallion")
    return run_customer_job(ws, signup_rows(spark, data_dir))


def customer_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land signup rows as the CSV files they arrived in, then load them into bronze.

    ``_source_file`` is each row's real file, which ends in its ``landed_file``.
    """
    ws = Workspace.create(spark, "medallion")
    rows = signup_rows(spark, data_dir)
    land_csv_files(rows, ws.raw(""), "landed_file")
    ingest_bronze(ws, ws.raw("customers"), rows.schema)
    return read_table(spark, ws.table("bronze_customers")).select(*BRONZE_COLUMNS)


def customer_silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze -> silver through catalog tables; returns the silver table."""
    ws = Workspace.create(spark, "medallion")
    replace_table(with_lineage(signup_rows(spark, data_dir), source_file=F.col("landed_file")),
                  ws.table("bronze_customers"))
    clean_to_silver(ws)
    return read_table(spark, ws.table("silver_customers")).select(*SILVER_COLUMNS)


def customer_gold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver -> gold summary per country and signup year, written partitioned by country."""
    ws = Workspace.create(spark, "medallion")
    write_gold(ws, C.customer_summary(silver_rows(spark, data_dir)))
    return gold_table(ws)


def customer_silver_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partitions of the written silver table with their row and distinct id counts."""
    ws = Workspace.create(spark, "medallion")
    replace_table(silver_rows(spark, data_dir), ws.table("silver_customers"),
                  ["signup_year", "signup_month"])
    return C.silver_partitions(read_table(spark, ws.table("silver_customers")))


def customer_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows silver drops or can only partly type, written to their own table."""
    ws = Workspace.create(spark, "medallion")
    replace_table(C.quarantine_reasons(signup_rows(spark, data_dir)),
                  ws.table("customer_quarantine"))
    return read_table(spark, ws.table("customer_quarantine"))


def customer_layer_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row reconciling bronze rows, rows dropped by each required-field rule, silver rows and
    the gold total."""
    bronze = signup_rows(spark, data_dir)
    return C.layer_reconcile(bronze, C.customer_summary(C.clean_customers(bronze)))


def customer_signups_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ups, distinct ids and revenue per country, signup year and month, for trend reports."""
    return C.signups_monthly(silver_rows(spark, data_dir))


def customer_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer summary with country subtotals and a grand total, each row labelled with its
    level."""
    return C.summary_rollup(silver_rows(spark, data_dir))


def customer_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver customers and mean revenue per country and ten-year age band."""
    return C.age_bands(silver_rows(spark, data_dir))


def customer_email_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised emails used by two or more customer ids, with the ids, to find merged or shared
    accounts."""
    return C.email_conflicts(silver_rows(spark, data_dir))


def customer_top_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-revenue customers of each country."""
    return C.top_revenue(silver_rows(spark, data_dir))


def customer_revenue_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate revenue quartiles per country, for dashboards."""
    return C.revenue_quartiles(silver_rows(spark, data_dir))


def customer_distinct_emails_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct normalised emails per country, for dashboards."""
    return C.distinct_emails_approx(silver_rows(spark, data_dir))


def signup_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows landing more than 30 days after signup, per UTC landing month, to watch delivery
    delays."""
    return C.late_rows(signup_rows(spark, data_dir))


# ---------------------------------------------------------------- customer dimension

#: Days of landings that make up one batch. Periods are counted from 1970, so a row's batch never
#: depends on which other rows there are.
PERIOD_DAYS = 730


def landing_batches(silver: DataFrame, period_days: int = PERIOD_DAYS
                    ) -> list[tuple[str, DataFrame]]:
    """The rows of each landing period in order, with the period's name; without rows, one empty
    batch. One number per period reaches the driver."""
    period = F.floor(F.unix_date(utc_date("landed_at")) / F.lit(period_days))
    found = silver.select(period.alias("period")).distinct().orderBy("period").collect()
    landed, batches = F.col("landed_at"), []
    for number, in found:
        if number is None:
            batches.append(("unknown", silver.where(landed.isNull())))
            continue
        first, after = (EPOCH + dt.timedelta(days=n * period_days) for n in (number, number + 1))
        batches.append((first.date().isoformat(),
                        silver.where((landed >= F.lit(first)) & (landed < F.lit(after)))))
    return batches or [("none", silver)]


def _load_batch(ws: Workspace, said: DataFrame, batch: str, store: str, table: str,
                build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Put what a batch says about its ids into ``store``, and build their rows in ``table`` anew.

    ``store`` has one partition per batch, so loading a batch again replaces what it said before;
    a load that stopped between the two tables is repeated as well.
    """
    store, table = ws.table(store), ws.table(table)
    overwrite_partitions(said.withColumn("_batch", F.lit(batch)), store, ["_batch"])
    known = read_table(ws.spark, store)
    ids = known.where(F.col("_batch") == batch)
    upsert_by_key(build(semi_join_small(known, ids, ["id"])), table, ["id"])
    return read_table(ws.spark, table).drop("_bucket")


def upsert_dimension(ws: Workspace, batch_silver: DataFrame, batch: str) -> DataFrame:
    """Merge a batch of silver customers into ``customer_dim`` and return the table: one current
    row per id.

    Batches may come late or again. A repeated one holds all rows it had before, and perhaps more.
    """
    return _load_batch(ws, C.dimension_changes(batch_silver), batch, "customer_changes",
                       "customer_dim", C.customer_dimension)


def customer_dimension_upsert(spark: SparkSession, data_dir: str,
                              period_days: int = PERIOD_DAYS) -> DataFrame:
    """Build the customer dimension by upserting silver rows, one landing period at a time."""
    ws = Workspace.create(spark, "medallion")
    for name, part in landing_batches(silver_rows(spark, data_dir), period_days):
        upsert_dimension(ws, part, name)
    return read_table(spark, ws.table("customer_dim")).select(*C.DIMENSION_COLUMNS)


def load_history(ws: Workspace, batch_silver: DataFrame, batch: str) -> DataFrame:
    """Add a batch of silver customers to ``customer_history`` and return the table: every version
    of each id.

    A late batch finds its place in time, and a repeated one changes nothing. Only the versions of
    the batch's ids are written anew.
    """
    return _load_batch(ws, C.customer_states(batch_silver), batch, "customer_states",
                       "customer_history", C.customer_history)


def customer_dimension_history(spark: SparkSession, data_dir: str,
                               period_days: int = PERIOD_DAYS) -> DataFrame:
    """Every version of each customer with the time it was valid, kept up one landing period at a
    time."""
    ws = Workspace.create(spark, "medallion")
    for name, part in landing_batches(silver_rows(spark, data_dir), period_days):
        load_history(ws, part, name)
    return read_table(spark, ws.table("customer_history")).select(*C.HISTORY_COLUMNS)


def order_customer_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order payload with the customer version that was valid when it arrived, so order value
    can be reported under the country of that time."""
    history = C.customer_history(C.customer_states(silver_rows(spark, data_dir)))
    totals = order_totals(read_input(spark, data_dir, "order_payloads"))
    return C.orders_as_of(totals, history)


def customer_order_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order payload totals per signup cohort of the customer dimension."""
    dimension = C.customer_dimension(C.dimension_changes(silver_rows(spark, data_dir)))
    totals = order_totals(read_input(spark, data_dir, "order_payloads"))
    return C.order_cohorts(dimension, totals)
