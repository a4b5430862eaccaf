"""Laws the jobs promise: split-independence, idempotence, resume, bounds and plan shapes."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from oracle import duck
from sediment.operators import customers as C
from sediment.operators import forecasts as FC
from sediment.operators import points as P
from sediment.plans import customers, forecasts, points, runs
from sediment.plans.forecasts import load_incremental, merge_current
from sediment.sinks.tables import materialise, overwrite_table, read_table
from sediment.sources.csv import land_csv, read_csv
from sediment.sources.inputs import read_input
from sediment.streaming.common import upsert_by_key
from sediment.workspace import Workspace


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _same(a, b):
    assert a.schema.simpleString() == b.schema.simpleString()
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("batches", [2, 5])
def test_current_forecast_is_independent_of_batches(spark, odd, batches):
    one = forecasts.forecast_latest_run_merge(spark, odd, batches=1)
    many = forecasts.forecast_latest_run_merge(spark, odd, batches=batches)
    _same(one, many)


def test_reapplying_a_batch_changes_nothing(spark, odd):
    ws = Workspace.create(spark, "laws")
    silver = forecasts.silver_rows(spark, odd)
    merge_current(ws, silver)
    before = materialise(read_table(spark, ws.table("forecast_current")))
    merge_current(ws, silver.where(F.col("parameter_code") == "tair2m_h1"))
    _same(before, read_table(spark, ws.table("forecast_current")))


def test_customer_dimension_is_independent_of_batches(spark, odd):
    for job in (customers.customer_dimension_upsert, customers.customer_dimension_history):
        _same(job(spark, odd, period_days=100_000), job(spark, odd, period_days=365))


def test_overlapping_loads_keep_one_row_per_customer(spark, odd):
    silver = customers.silver_rows(spark, odd)
    early = silver.where(F.col("landed_at") < "2023-06-01")
    ws = Workspace.create(spark, "laws")
    assert 0 < early.count() < silver.count()
    for rows in (early, silver, silver):
        for name, part in customers.landing_batches(rows):
            customers.upsert_dimension(ws, part, name)
    stored = read_table(spark, ws.table("customer_dim"))
    assert stored.agg(F.sum("versions")).first()[0] == silver.count()
    assert stored.count() == silver.select("id").distinct().count()


def test_keyed_tables_get_more_buckets_as_they_grow(spark):
    name = Workspace.create(spark, "laws").table("t")
    for first in (0, 50, 90):
        rows = spark.range(first, first + 60).withColumn("n", F.lit(first))
        upsert_by_key(rows, name, ["id"], buckets=1, bucket_rows=20)
    stored = read_table(spark, name)
    assert {r.id: r.n for r in stored.collect()} == {
        i: 0 if i < 50 else 50 if i < 90 else 90 for i in range(150)}
    assert stored.count() == 150
    assert {r[0].split("-")[0] for r in stored.select("_bucket").collect()} == {"16"}


@pytest.mark.parametrize("job, table", [
    (forecasts.forecast_latest_run_merge, "point_forecasts"),
    (forecasts.forecast_incremental_resume, "point_forecasts"),
    (customers.customer_dimension_upsert, "signup_rows"),
    (customers.customer_dimension_history, "signup_rows")])
def test_incremental_jobs_accept_an_empty_table(spark, odd, tmp_path, job, table):
    for name in ("point_forecasts", "forecast_parameters", "signup_rows"):
        rows = read_input(spark, odd, name)
        (rows.limit(0) if name == table else rows).write.parquet(f"{tmp_path}/{name}.parquet")
    found = job(spark, str(tmp_path))
    assert found.columns and found.count() == 0


def test_customer_dimension_rerun_of_a_batch_is_a_no_op(spark, odd):
    ws = Workspace.create(spark, "laws")
    silver = customers.silver_rows(spark, odd)
    first = _rows(customers.upsert_dimension(ws, silver, "a"))
    again = _rows(customers.upsert_dimension(ws, silver, "a"))
    assert sorted(first, key=str) == sorted(again, key=str)


def test_customer_batches_may_share_an_instant_and_come_late(spark, odd):
    silver = customers.silver_rows(spark, odd)
    part = F.pmod(F.xxhash64("id", "revenue", "landed_at"), F.lit(3))
    for load in (customers.upsert_dimension, customers.load_history):
        ws = Workspace.create(spark, "laws")
        for i in (2, 0, 1, 0):
            found = load(ws, silver.where(part == i), str(i))
        _same(found, load(Workspace.create(spark, "laws"), silver, "all"))


def test_customer_history_opens_a_version_for_each_change(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    # Made-up landings of one customer: the same again, a move, and back.
    rows = [(1, "A", "a@x", 30, c, 1.0, None, day(n)) for n, c in
            ((1, "CH"), (2, "CH"), (3, None), (5, "CH"))]
    silver = spark.createDataFrame(rows, "id long, name string, email string, age int, "
                                         "country string, revenue double, signup_date string, "
                                         "landed_at timestamp")
    found = C.customer_history(C.customer_states(silver)).orderBy("version").collect()
    assert [(r.version, r.country, r.valid_from, r.valid_to) for r in found] == [
        (1, "CH", day(1), day(3)), (2, None, day(3), day(5)), (3, "CH", day(5), None)]
    orders = spark.createDataFrame(
        [(1, 1, day(n), 2.0) for n in (1, 4, 9)] + [(1, 7, day(9), 2.0), (1, None, day(9), 2.0)],
        "payload_id long, customer_id long, received_at timestamp, total_order_value double")
    early = orders.limit(1).withColumn("received_at", F.lit(dt.datetime(2023, 1, 1)))
    versions = C.orders_as_of(orders.union(early), C.customer_history(C.customer_states(silver)))
    assert sorted(r.version or 0 for r in versions.collect()) == [0, 0, 0, 1, 2, 3]


def test_incremental_load_resumes_after_a_stop(spark, odd):
    ws = Workspace.create(spark, "laws")
    rows = read_input(spark, odd, "point_forecasts")
    params = read_input(spark, odd, "forecast_parameters")
    assert load_incremental(ws, rows, params, batch_days=14, max_batches=2) == 2
    # A stop after writing a batch but before recording it: the batch is written again.
    table = ws.table("silver_forecast_incremental")
    ledger = ws.table("forecast_loaded_landings")
    done = read_table(spark, ledger).agg(F.max("batch")).first()[0]
    kept = materialise(read_table(spark, ledger).where(F.col("batch") < done))
    overwrite_table(kept, ledger)
    load_incremental(ws, rows, params, batch_days=14)
    assert load_incremental(ws, rows, params, batch_days=14) == 0
    got = read_table(spark, table).select(*FC.SILVER_COLUMNS)
    _same(got, forecasts.silver_rows(spark, odd).select(*FC.SILVER_COLUMNS))


def test_incremental_load_picks_up_late_landings_in_a_loaded_batch(spark, odd):
    ws = Workspace.create(spark, "laws")
    rows = read_input(spark, odd, "point_forecasts")
    params = read_input(spark, odd, "forecast_parameters")
    cut = rows.agg(F.percentile_approx("landed_at", 0.5)).first()[0]
    # First load sees only what had landed by the cut, in the middle of an open batch.
    load_incremental(ws, rows.where(F.col("landed_at") <= F.lit(cut)), params, batch_days=60)
    load_incremental(ws, rows, params, batch_days=60)
    got = read_table(spark, ws.table("silver_forecast_incremental")).select(*FC.SILVER_COLUMNS)
    _same(got, forecasts.silver_rows(spark, odd).select(*FC.SILVER_COLUMNS))


def test_incremental_load_picks_up_landings_that_appear_out_of_order(spark, odd):
    ws = Workspace.create(spark, "laws")
    rows = read_input(spark, odd, "point_forecasts")
    params = read_input(spark, odd, "forecast_parameters")
    some = F.pmod(F.xxhash64("file_name", "point_id"), F.lit(2)) == 0
    load_incremental(ws, rows.where(some), params, batch_days=60)
    load_incremental(ws, rows, params, batch_days=60)
    got = read_table(spark, ws.table("silver_forecast_incremental")).select(*FC.SILVER_COLUMNS)
    _same(got, forecasts.silver_rows(spark, odd).select(*FC.SILVER_COLUMNS))


def test_snapshot_after_the_last_landing_is_the_current_forecast(spark, odd):
    last = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    _same(forecasts.forecast_current_by_point_snapshot(spark, odd, last),
          forecasts.current_rows(spark, odd).select(*FC.CURRENT_COLUMNS))


def test_frost_periods_end_at_gaps_and_missing_values(spark):
    hour = lambda h, m=0: dt.datetime(2026, 1, 1) + dt.timedelta(hours=h, minutes=m)
    # Made-up temperatures of one point.
    values = {hour(22): -1.0, hour(23): -3.0, hour(24): -2.0, hour(25): float("nan"),
              hour(26): -1.0, hour(27): 0.0, hour(29): -1.0, hour(30, 30): -9.0, hour(31): None}
    rows = [(1, None, "tair2m_h1", d, v) for d, v in values.items()]
    current = spark.createDataFrame(rows, "point_id long, point_type_id long, "
                                          "parameter_code string, date timestamp_ntz, value double")
    found = FC.frost_periods(current).orderBy("start_date").collect()
    assert [(r.start_date, r.end_date, r.hours, r.min_value) for r in found] == [
        (hour(22), hour(24), 3, -3.0), (hour(26), hour(26), 1, -1.0), (hour(29), hour(29), 1, -1.0)]


def test_delivery_is_measured_against_the_latest_manifest(spark):
    at = dt.datetime(2026, 1, 1, 10, tzinfo=dt.timezone.utc)
    name = lambda code, day=1: f"2026010{day}/x.y.2026010{day}1000.{code}.csv"
    # Made-up announcements: the second one corrects the first.
    manifests = spark.createDataFrame(
        [(9, at, at, [name("a"), name("d")]),
         (3, at, at + dt.timedelta(hours=1), [name("c"), name("b"), name("a"), name("a"), None])],
        "manifest_id long, run_at timestamp, issued_at timestamp, files array<string>")
    rows = spark.createDataFrame([(name("a"),), (name("a"),), (name("d"),), (name("a", 2),)],
                                 "file_name string")
    found = {r.run_time.day: tuple(r)[1:] for r in
             FC.delivery_completeness(manifests, rows).collect()}
    assert found == {1: (3, 3, 1, 2, [name("b"), name("c")], 1, 1 / 3),
                     2: (None, 0, 0, 0, [], 1, None)}


def test_overwrite_rejects_new_columns_and_keeps_rows(spark, odd):
    ws = Workspace.create(spark, "laws")
    cat = read_input(spark, odd, "point_catalog")
    name = ws.table("guarded")
    overwrite_table(cat, name)
    with pytest.raises(ValueError, match="extra_flag"):
        overwrite_table(cat.withColumn("extra_flag", F.lit(1)), name)
    assert read_table(spark, name).count() == cat.count()
    with pytest.raises(ValueError, match="without loss"):
        overwrite_table(cat.withColumn("point_id", F.col("point_id").cast("string")), name)
    overwrite_table(cat.withColumn("extra_flag", F.lit(1)), name, recreate=True)
    assert "extra_flag" in read_table(spark, name).columns


def test_schema_guard_sequence(spark, sf01):
    got = points.table_overwrite_schema_guard(spark, sf01)
    cat = read_input(spark, sf01, "point_catalog")
    assert got.columns == cat.columns
    assert got.where(F.col("station_abbr").isNotNull()).isEmpty()
    assert got.count() == cat.where("point_type_id = 1").count()


def test_csv_round_trip_keeps_every_value(spark, odd):
    ws = Workspace.create(spark, "laws")
    rows = read_input(spark, odd, "signup_rows")
    land_csv(rows, ws.raw("signups"))
    back = read_csv(spark, ws.raw("signups"), schema=rows.schema)
    _same(back, rows)
    cat = read_input(spark, odd, "point_catalog")
    land_csv(cat, ws.raw("points"), sep=";", encoding="latin-1")
    _same(read_csv(spark, ws.raw("points"), sep=";", encoding="latin-1", schema=cat.schema), cat)


def test_bronze_source_file_ends_in_landed_file(spark, odd):
    bronze = customers.customer_bronze_ingest(spark, odd)
    assert bronze.count() == read_input(spark, odd, "signup_rows").count()
    assert bronze.where(~F.col("_source_file").endswith(F.col("landed_file"))).isEmpty()
    assert bronze.select("_ingested_at").distinct().count() == 1


def test_quarantine_law(spark, odd):
    rows = read_input(spark, odd, "signup_rows")
    q = customers.customer_quarantine(spark, odd)
    silver = customers.silver_rows(spark, odd)
    assert rows.count() - q.where("dropped").count() == silver.count()


def test_gold_counts_add_up_to_silver(spark, sf01):
    gold = customers.customer_medallion_run(spark, sf01)
    assert gold.agg(F.sum("customer_count")).first()[0] == customers.silver_rows(spark, sf01).count()
    ordered = [(r.country, r.signup_year) for r in gold.collect()]
    key = [((c is not None, c), (y is not None, y)) for c, y in ordered]
    assert key == sorted(key)


def test_kmeans_result_is_a_fixed_point(spark, sf01):
    got = points.point_kmeans_regions(spark, sf01).collect()
    clusters = {}
    for r in got:
        clusters.setdefault(r.cluster, []).append(r)
    assert sorted(clusters) == list(range(12))
    centres = {}
    for k, members in clusters.items():
        me = sum(m.east for m in members) / len(members)
        mn = sum(m.north for m in members) / len(members)
        assert math.isclose(members[0].centroid_east, me, rel_tol=1e-9)
        assert math.isclose(members[0].centroid_north, mn, rel_tol=1e-9)
        centres[k] = (members[0].centroid_east, members[0].centroid_north)
    for r in got:
        own = (r.east - centres[r.cluster][0]) ** 2 + (r.north - centres[r.cluster][1]) ** 2
        best = min((r.east - cx) ** 2 + (r.north - cy) ** 2 for cx, cy in centres.values())
        assert own <= best * (1 + 1e-9) + 1e-6


def _union_find_components(pts, link):
    parent = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    keys = [(p[0], p[1]) for p in pts]
    for k in keys:
        find(k)
    for i, a in enumerate(pts):
        for b in pts[i + 1:]:
            if (a[2] - b[2]) ** 2 + (a[3] - b[3]) ** 2 <= link * link:
                ra, rb = find((a[0], a[1])), find((b[0], b[1]))
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for k in set(keys):
        members.setdefault(find(k), set()).add(k)
    return {k: (min(m), len(m)) for m in members.values() for k in m}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_components_match_brute_force(spark, request, which):
    data = request.getfixturevalue(which)
    got = points.point_proximity_components(spark, data).collect()
    pts = [(r.point_id, r.point_type_id, r.east, r.north) for r in got]
    expect = _union_find_components(pts, 2000.0)
    for r in got:
        assert ((r.comp_point_id, r.comp_point_type_id), r.comp_size) == \
            expect[(r.point_id, r.point_type_id)]


def test_approximate_distinct_counts_are_within_bounds(spark, sf01):
    approx = {r.country: (r.rows, r.approx_emails)
              for r in customers.customer_distinct_emails_approx(spark, sf01).collect()}
    silver = customers.silver_rows(spark, sf01).where(F.col("email") != "")
    exact = {r.country: r.n for r in silver.groupBy("country").agg(
        F.countDistinct("email").alias("n")).collect()}
    assert set(approx) == set(exact)
    for c, n in exact.items():
        est = approx[c][1]
        assert abs(est - n) <= 1 if n < 20 else abs(est - n) <= 0.05 * n


def _rank_ok(values, q, got):
    n = len(values)
    below = sum(1 for v in values if v < got)
    at_most = sum(1 for v in values if v <= got)
    return got in values and below <= (q + 0.01) * n and at_most >= (q - 0.01) * n


def test_revenue_quartiles_have_close_ranks(spark, sf01):
    silver = customers.silver_rows(spark, sf01).select("country", "revenue").collect()
    by_country = {}
    for r in silver:
        by_country.setdefault(r.country, []).append(r.revenue)
    for r in customers.customer_revenue_quantiles_approx(spark, sf01).collect():
        vals = by_country[r.country]
        assert r.n == len(vals)
        for q, got in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(vals, q, got)


def test_forecast_percentiles_and_distinct_points(spark, sf01):
    cur = forecasts.current_rows(spark, sf01).where(FC.valid_value()).select(
        "parameter_code", "value").collect()
    by_code = {}
    for r in cur:
        by_code.setdefault(r.parameter_code, []).append(r.value)
    for r in forecasts.forecast_value_percentiles_approx(spark, sf01).collect():
        for q, got in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert _rank_ok(by_code[r.parameter_code], q, got)
    silver = forecasts.silver_rows(spark, sf01)
    exact = silver.groupBy("run_time", "parameter_code").agg(
        F.count_distinct(F.struct("point_id", "point_type_id")).alias("n"))
    both = forecasts.forecast_distinct_points_approx(spark, sf01).join(
        exact, ["run_time", "parameter_code"])
    for r in both.collect():
        assert abs(r.approx_points - r.n) <= max(1, 0.05 * r.n)


def test_table_profile_matches_duckdb(spark, odd):
    got = {(r.table_name, r.column_name): r for r in runs.table_profile(spark, odd).collect()}
    con = duck(odd)
    for (table, column), r in got.items():
        n, nulls = con.execute(
            f'SELECT count(*), count(*) FILTER (WHERE "{column}" IS NULL) FROM {table}'
        ).fetchall()[0]
        assert r.row_count == n and r.nullable_in_data == (nulls > 0)
    assert got[("point_forecasts", "Date")].position == 4
    assert got[("forecast_parameters", "decimals")].data_type == "int"


def test_late_rows_ignore_the_session_time_zone(spark, sf01):
    utc = _rows(customers.signup_late_rows(spark, sf01))
    late = _rows(forecasts.forecast_late_files(spark, sf01))
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        assert sorted(_rows(customers.signup_late_rows(spark, sf01)), key=str) == \
            sorted(utc, key=str)
        assert sorted(_rows(forecasts.forecast_late_files(spark, sf01)), key=str) == \
            sorted(late, key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_plans_keep_python_out_of_the_hot_path(spark, sf01):
    for df in (forecasts.current_rows(spark, sf01), customers.silver_rows(spark, sf01),
               forecasts.forecast_run_revisions(spark, sf01)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dimension_joins_broadcast_and_scans_prune(spark, sf01):
    gold = FC.gold_denormalised(forecasts.silver_rows(spark, sf01),
                                P.silver_points(read_input(spark, sf01, "point_catalog")))
    plan = gold._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    stats = forecasts.forecast_lead_time_profile(spark, sf01)
    scan = stats._jdf.queryExecution().executedPlan().toString()
    assert "landed_at" not in scan.split("ReadSchema")[1].split("\n")[0]


def test_customer_job_rerun_after_a_stop_gives_the_same_tables(spark, odd):
    ws = Workspace.create(spark, "laws")
    rows = read_input(spark, odd, "signup_rows")
    first = materialise(customers.run_customer_job(ws, rows, run_id="run-1").drop("_aggregated_at"))
    # A stop after bronze: land and load bronze again, then the whole job once more.
    land_csv(rows, ws.raw("customers"))
    customers.ingest_bronze(ws, ws.raw("customers"), rows.schema)
    for run in ("run-2", "run-1"):
        again = customers.run_customer_job(ws, rows, run_id=run).drop("_aggregated_at")
        _same(first, again)
    events = read_table(spark, ws.table("event_outbox"))
    assert sorted(r.run_id for r in events.collect()) == ["run-1", "run-2"]


def test_point_forecast_job_rerun_gives_the_same_gold(spark, odd):
    ws = Workspace.create(spark, "laws")
    args = (read_input(spark, odd, "point_forecasts"), read_input(spark, odd, "forecast_parameters"),
            read_input(spark, odd, "point_catalog"))
    first = materialise(forecasts.run_point_forecast_job(ws, *args))
    _same(first, forecasts.run_point_forecast_job(ws, *args))
