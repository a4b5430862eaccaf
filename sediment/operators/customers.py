"""Customer layers: silver cleaning, gold summary and analytics over silver customers.

Country is skewed (one country holds about a third of the rows). Every per-country result is a
``groupBy`` aggregate, which Spark computes partially on the map side before shuffling, so the
hot country costs one small partial row per task. Ranking inside a country keeps the best few
rows of each task before they are shuffled (see :func:`top_revenue`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sediment.functions.temporal import parse_iso_date, utc_date, utc_month_start
from sediment.functions.text import (
    is_int32,
    normalise_email,
    parse_int32,
    parse_plain_decimal,
    revenue_or_zero,
)
from sediment.operators.cleaning import LINEAGE_COLUMNS, require_not_null, stamp

REQUIRED = ("id", "name", "email")
SUMMARY_KEYS = ("country", "signup_year")


def clean_customers(bronze: DataFrame, cleaned_at: dt.datetime | None = None,
                    strict: bool = False) -> DataFrame:
    """Bronze customers -> silver customers.

    Keeps rows with non-null id, name and email (a space-only email survives and becomes empty);
    duplicates are kept. Email is trimmed of spaces and lower-cased; age becomes a 32-bit
    integer or null; revenue a double, 0.0 when missing, NaN or not a plain number;
    ``signup_year`` and ``signup_month`` come from a valid ``yyyy-MM-dd`` signup date. Lineage
    columns are dropped, any other column passes through, and ``_cleaned_at`` is appended.
    With ``strict``, an age or revenue text that does not parse fails the job instead.
    """
    kept = require_not_null(bronze, REQUIRED)
    signup = parse_iso_date("signup_date")
    replaced = {
        "email": normalise_email("email"),
        "age": parse_int32("age", strict),
        "revenue": revenue_or_zero("revenue", strict),
    }
    cols = [replaced[c].alias(c) if c in replaced else F.col(f"`{c}`")
            for c in kept.columns if c not in LINEAGE_COLUMNS]
    silver = kept.select(
        *cols,
        F.year(signup).alias("signup_year"),
        F.month(signup).alias("signup_month"),
    )
    return stamp(silver, "_cleaned_at", cleaned_at)


def customer_summary(silver: DataFrame, aggregated_at: dt.datetime | None = None) -> DataFrame:
    """Gold summary per ``(country, signup_year)``, nulls forming their own groups, sorted by
    country then year with nulls first."""
    gold = silver.groupBy(*SUMMARY_KEYS).agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("revenue").alias("total_revenue"),
        F.avg("revenue").alias("avg_revenue"),
        F.avg("age").alias("avg_age"),
        F.max("revenue").alias("max_revenue"),
        F.min("revenue").alias("min_revenue"),
    )
    gold = stamp(gold, "_aggregated_at", aggregated_at)
    return gold.orderBy(F.col("country").asc_nulls_first(), F.col("signup_year").asc_nulls_first())


def summary_rollup(silver: DataFrame) -> DataFrame:
    """Summary at three levels: per (country, year), per country, and overall.

    ``level`` tells a rolled-up null from a null in the data.
    """
    g = F.grouping_id("country", "signup_year")
    return (
        silver.rollup(*SUMMARY_KEYS)
        .agg(
            g.alias("_gid"),
            F.count(F.lit(1)).alias("customer_count"),
            F.sum("revenue").alias("total_revenue"),
            F.avg("revenue").alias("avg_revenue"),
        )
        .select(
            F.when(F.col("_gid") == 0, "country_year").when(F.col("_gid") == 1, "country")
            .otherwise("all").alias("level"),
            "country", "signup_year", "customer_count", "total_revenue", "avg_revenue",
        )
    )


def age_band(age) -> F.Column:
    """``unknown``, ``<18``, ``18-29``, ``30-39`` ... ``80-89``, ``90+``."""
    a = F.col(age) if isinstance(age, str) else age
    decade = (F.floor(a / 10) * 10).cast("int")
    return (
        F.when(a.isNull(), "unknown")
        .when(a < 18, "<18")
        .when(a < 30, "18-29")
        .when(a >= 90, "90+")
        .otherwise(F.format_string("%d-%d", decade, decade + 9))
    )


def age_bands(silver: DataFrame) -> DataFrame:
    """Silver rows and mean revenue per country and ten-year age band."""
    return silver.groupBy("country", age_band("age").alias("age_band")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("revenue").alias("avg_revenue"))


def signups_monthly(silver: DataFrame) -> DataFrame:
    """Rows, distinct ids and revenue per country, signup year and month."""
    return silver.groupBy("country", "signup_year", "signup_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("id").alias("distinct_ids"),
        F.sum("revenue").alias("total_revenue"),
    )


def silver_partitions(silver: DataFrame) -> DataFrame:
    """Rows and distinct non-null ids per (signup_year, signup_month) partition."""
    return silver.groupBy("signup_year", "signup_month").agg(
        F.count(F.lit(1)).alias("row_count"), F.countDistinct("id").alias("distinct_ids"))


def email_conflicts(silver: DataFrame) -> DataFrame:
    """Non-empty normalised emails held by two or more distinct ids, with the ids ascending.

    Rows are first reduced to one per (email, id), so the final group per email holds each id
    once.
    """
    pairs = (silver.where(F.col("email") != "")
             .groupBy("email", "id").agg(F.count(F.lit(1)).alias("n")))
    return (
        pairs.groupBy("email")
        .agg(
            F.count("id").alias("ids"),
            F.sort_array(F.collect_list("id")).alias("id_list"),
            F.sum("n").alias("rows"),
        )
        .where(F.col("ids") >= 2)
    )


def top_revenue(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` ids with the highest revenue per country (ties to the smaller id).

    A customer's revenue in a country is its largest revenue there. The limit on the rank lets
    Spark keep ``k`` rows per country in each task before the ranking, so no task ranks all of a
    large country's customers.
    """
    per_id = silver.groupBy("country", "id").agg(F.max("revenue").alias("revenue"))
    order = Window.partitionBy("country").orderBy(F.col("revenue").desc(), F.col("id").asc())
    return per_id.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "country", F.col("rank").cast("int").alias("rank"), "id", "revenue")


def revenue_quartiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Row count and approximate revenue quartiles per country (rank error at most
    ``1 / accuracy`` of the group)."""
    q = F.percentile_approx("revenue", [0.25, 0.5, 0.75], accuracy)
    return silver.groupBy("country").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "country", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"))


def distinct_emails_approx(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows with a non-empty email and a HyperLogLog++ estimate of distinct emails, per country."""
    return (silver.where(F.col("email") != "").groupBy("country").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("email", rsd).alias("approx_emails")))


def quarantine_reasons(rows: DataFrame) -> DataFrame:
    """Landed customer rows that silver drops or can only partly type, with the reasons.

    Reasons, in order: ``null_id``, ``null_name``, ``null_email`` (dropped by silver),
    ``bad_age``, ``bad_revenue``, ``bad_date``. ``dropped`` is true for the first three.
    All input columns are kept; repeated rows give repeated output rows.
    """
    rev = parse_plain_decimal("revenue")
    checks = [
        ("null_id", F.col("id").isNull()),
        ("null_name", F.col("name").isNull()),
        ("null_email", F.col("email").isNull()),
        ("bad_age", F.col("age").isNotNull() & ~is_int32("age")),
        ("bad_revenue", F.col("revenue").isNotNull() & (rev.isNull() | F.isnan(rev))),
        ("bad_date", parse_iso_date("signup_date").isNull()),
    ]
    reasons = F.concat_ws(",", *[F.when(cond, F.lit(name)) for name, cond in checks])
    dropped = checks[0][1] | checks[1][1] | checks[2][1]
    return (rows.withColumns({"reasons": reasons, "dropped": dropped})
            .where(F.col("reasons") != ""))


def layer_reconcile(bronze: DataFrame, gold: DataFrame) -> DataFrame:
    """One row reconciling bronze, the silver filter and gold.

    Both sides are reduced to one row each and combined with a union and a final one-row
    aggregate, so no join is needed.
    """
    null_any = F.col("id").isNull() | F.col("name").isNull() | F.col("email").isNull()
    b = bronze.agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(F.col("id").isNull()).alias("null_id"),
        F.count_if(F.col("name").isNull()).alias("null_name"),
        F.count_if(F.col("email").isNull()).alias("null_email"),
        F.count_if(null_any).alias("dropped_rows"),
        F.lit(None).cast("long").alias("gold_groups"),
        F.lit(None).cast("long").alias("gold_customer_total"),
    )
    g = gold.agg(
        *[F.lit(None).cast("long").alias(c) for c in
          ("bronze_rows", "null_id", "null_name", "null_email", "dropped_rows")],
        F.count(F.lit(1)).alias("gold_groups"),
        F.coalesce(F.sum("customer_count"), F.lit(0)).cast("long").alias("gold_customer_total"),
    )
    both = b.unionByName(g).agg(*[F.max(c).alias(c) for c in b.columns])
    return both.select(
        "bronze_rows", "null_id", "null_name", "null_email", "dropped_rows",
        (F.col("bronze_rows") - F.col("dropped_rows")).alias("silver_rows"),
        "gold_groups", "gold_customer_total",
    )


DIMENSION_COLUMNS = ("id", "name", "email", "age", "country", "revenue", "signup_date",
                     "signup_year", "signup_month", "landed_at", "first_landed_at", "versions")


def dimension_changes(silver: DataFrame) -> DataFrame:
    """What a batch of silver customers says about each id: its latest row, its first landing and
    how many rows it has."""
    # The struct order is the tie rule: latest landed_at, then greatest email, revenue, name
    # (nulls lowest), then the rest.
    pick = F.struct("landed_at", "email", "revenue", "name", "age", "country", "signup_date",
                    "signup_year", "signup_month")
    return silver.groupBy("id").agg(
        F.max(pick).alias("latest"),
        F.min("landed_at").alias("first_landed_at"),
        F.count(F.lit(1)).alias("versions"),
    )


def customer_dimension(changes: DataFrame) -> DataFrame:
    """One current row per id from the :func:`dimension_changes` of any number of batches.

    A maximum, a minimum and a sum give the row, so neither the order of the batches nor the way
    rows are split into them matters.
    """
    merged = changes.groupBy("id").agg(
        F.max("latest").alias("latest"), F.min("first_landed_at").alias("first_landed_at"),
        F.sum("versions").alias("versions"))
    return merged.select(
        "id", "latest.name", "latest.email", "latest.age", "latest.country", "latest.revenue",
        "latest.signup_date", "latest.signup_year", "latest.signup_month", "latest.landed_at",
        "first_landed_at", "versions")


#: Columns whose change opens a new version of a customer; the order breaks ties between rows.
TRACKED = ("email", "revenue", "name", "age", "country", "signup_date")
HISTORY_COLUMNS = ("id", "version", "name", "email", "age", "country", "revenue", "signup_date",
                   "valid_from", "valid_to")


def customer_states(silver: DataFrame) -> DataFrame:
    """Each id's state at each landing: of several rows the greatest in :data:`TRACKED`."""
    return silver.groupBy("id", "landed_at").agg(F.max(F.struct(*TRACKED)).alias("state"))


def customer_history(states: DataFrame) -> DataFrame:
    """Versions of each customer with the time they were valid, from the :func:`customer_states`
    of any number of batches.

    A state that differs from the one before opens a version and closes the last one, also when
    old values return.
    """
    states = states.groupBy("id", "landed_at").agg(F.max("state").alias("state"))
    in_time = Window.partitionBy("id").orderBy("landed_at")
    opens = F.lag("state").over(in_time).isNull() | ~F.lag("state").over(in_time).eqNullSafe(
        F.col("state"))
    versions = states.withColumn("opens", opens).where("opens").select(
        "id", F.row_number().over(in_time).cast("int").alias("version"), "state.*",
        F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(in_time).alias("valid_to"))
    return versions.select(*HISTORY_COLUMNS)


def late_rows(rows: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per UTC landing month: rows, rows with a valid signup date, rows landing more than
    ``late_after_days`` days after signup, and the largest delay in days."""
    signup = parse_iso_date("signup_date")
    delay = F.datediff(utc_date("landed_at"), signup)
    return (
        rows.select(utc_month_start("landed_at").alias("landing_month"),
                    signup.alias("_signup"), delay.alias("_delay"))
        .groupBy("landing_month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("_signup").alias("dated_rows"),
            F.count_if(F.col("_delay") > late_after_days).alias("late_rows"),
            F.max("_delay").cast("int").alias("max_delay_days"),
        )
    )


def order_cohorts(dimension: DataFrame, order_totals: DataFrame) -> DataFrame:
    """Customers, buying customers, payloads and order value per signup cohort.

    Payloads are first summed per customer (a partial aggregate, so a customer who sends many
    payloads adds one row per task), then joined to the dimension on id.
    """
    per_customer = (
        order_totals.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("payloads"),
            F.count("total_order_value").alias("valid"),
            F.sum("total_order_value").alias("value"),
        )
    )
    joined = dimension.select("id", "signup_year", "signup_month").join(
        per_customer, F.col("id") == F.col("customer_id"), "left")
    return joined.groupBy("signup_year", "signup_month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("valid") > 0).alias("buying_customers"),
        F.coalesce(F.sum("payloads"), F.lit(0)).cast("long").alias("payloads"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("order_value"),
    )


def orders_as_of(order_totals: DataFrame, history: DataFrame) -> DataFrame:
    """One row per order payload with the version of its customer valid at ``received_at``; the
    version columns are null for unknown customers and before their first version."""
    versions = history.select("id", "version", "valid_from", "valid_to", "country")
    valid = ((F.col("customer_id") == F.col("id")) & (F.col("received_at") >= F.col("valid_from"))
             & (F.col("valid_to").isNull() | (F.col("received_at") < F.col("valid_to"))))
    return order_totals.join(versions, valid, "left").select(
        "payload_id", "customer_id", "received_at", "total_order_value", "version", "valid_from",
        "country")
