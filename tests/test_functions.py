"""Column functions and single operators on small rows built here (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from sediment.functions.geometry import wkb_point, wkb_point_xy
from sediment.functions.payloads import completion_event_value
from sediment.functions.temporal import compact_minute_failure, parse_compact_minute
from sediment.functions.text import normalise_email, parse_int32, revenue_or_zero
from sediment.operators.customers import age_band, clean_customers, customer_summary
from sediment.operators.orders import (
    invalid_payloads,
    order_totals,
    order_values,
    value_histogram,
)
from sediment.sources.csv import land_csv, read_csv

SAMPLE_SCHEMA = ("id bigint, name string, email string, age string, country string, "
                 "revenue string, signup_date string, landed_file string, landed_at timestamp")


def test_summary_of_a_few_customers(spark):
    # Customers made up for this test.
    at = dt.datetime(2024, 1, 1)
    rows = [
        (11, "Ada", "ada@x.it", "29", "IT", "77.5", "2022-11-30"),
        (12, "Bo", None, "63", "IT", "12", "2022-12-01"),
        (13, "Cy", "cy@x.de", "51", "DE", "410.25", "2024-02-29"),
        (14, "Di", "di@x.de", "34", "DE", "1220.5", "2024-06-01"),
        (15, "Ed", "ed@x.us", "19", "US", "300", "2021-01-01"),
        (16, "Flo", "flo@x.us", None, "US", "n/a", "2021-05-17"),
        (17, "Gus", "gus@x.us", "47", "US", "64.5", "2021-08-09"),
    ]
    df = spark.createDataFrame([r + ("f.csv", at) for r in rows], SAMPLE_SCHEMA)
    gold = customer_summary(clean_customers(df)).drop("_aggregated_at").collect()
    got = {(r.country, r.signup_year): tuple(r)[2:] for r in gold}
    assert got == {
        ("DE", 2024): (2, 1630.75, 815.375, 42.5, 1220.5, 410.25),
        ("IT", 2022): (1, 77.5, 77.5, 29.0, 77.5, 77.5),
        ("US", 2021): (3, 364.5, 121.5, 33.0, 300.0, 0.0),
    }


def test_silver_edge_cases(spark):
    at = dt.datetime(2024, 1, 1)
    # Made-up dirty rows: padded/tabbed emails, odd ages, revenues and dates.
    rows = [
        (1, "A", "  Mixed@Case.COM ", " 41", " US", "1,234.56", "2023-02-31"),
        (2, "B", "\tTab@x.com", "41.5", None, "NaN", "31/01/2023"),
        (3, "C", "   ", "+7", "us", "-12.5", "2024-02-29"),
        (4, "D", "d@x", "2147483648", "US", "1e3", "2023-13-01"),
        (None, "E", "e@x", "1", "US", "1", "2023-01-01"),
        (6, None, "f@x", "1", "US", "1", "2023-01-01"),
        (7, "G", None, "1", "US", "1", "2023-01-01"),
    ]
    df = spark.createDataFrame([r + ("f.csv", at) for r in rows], SAMPLE_SCHEMA)
    out = {r.id: r for r in clean_customers(df).collect()}
    assert sorted(out) == [1, 2, 3, 4]
    assert out[1].email == "mixed@case.com" and out[1].age == 41 and out[1].revenue == 0.0
    assert out[1].signup_year is None and out[1].country == " US"
    assert out[2].email == "\ttab@x.com" and out[2].age is None and out[2].revenue == 0.0
    assert out[3].email == "" and out[3].age == 7 and out[3].revenue == -12.5
    assert (out[3].signup_year, out[3].signup_month) == (2024, 2)
    assert out[4].age is None and out[4].revenue == 1000.0 and out[4].signup_month is None


def test_scalar_parsers(spark):
    df = spark.createDataFrame(
        [(" 0042 ", "12.50"), ("-", "NaN"), ("n/a", "1,000.00"), (None, None), ("-3", ".5"),
         ("7", "12.5\n")],
        "a string, r string")
    got = df.select(parse_int32("a").alias("a"), revenue_or_zero("r").alias("r"),
                    normalise_email(F.lit("  X@Y ")).alias("e")).collect()
    assert [(g.a, g.r) for g in got] == [(42, 12.5), (None, 0.0), (None, 0.0), (None, 0.0),
                                         (-3, 0.5), (7, 0.0)]
    assert got[0].e == "x@y"


def test_strict_cleaning_fails_on_bad_text(spark):
    import pytest
    at = dt.datetime(2024, 1, 1)
    # Made-up row with an age that is not a whole number.
    bad = spark.createDataFrame([(1, "A", "a@x", "41.5", "US", "1", "2023-01-01", "f", at)],
                                SAMPLE_SCHEMA)
    assert clean_customers(bad).first().age is None
    with pytest.raises(Exception, match="not a 32-bit integer"):
        clean_customers(bad, strict=True).collect()
    good = bad.withColumn("age", F.lit(" 41"))
    assert clean_customers(good, strict=True).first().age == 41


def test_compact_minute_rules(spark):
    cases = [("202603290230", dt.datetime(2026, 3, 29, 2, 30), None),
             ("202601311200", dt.datetime(2026, 1, 31, 12, 0), None),
             (None, None, "null"), ("", None, "empty"), (" 202601011000", None, "pattern"),
             ("2026010110", None, "pattern"), ("2026-01-01 10:00", None, "pattern"),
             ("202613010000", None, "calendar"), ("202604310000", None, "calendar"),
             ("202601012400", None, "calendar"), ("202601011000\n", None, "pattern"), ("202601011060", None, "calendar")]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    got = df.select(parse_compact_minute("s").alias("t"),
                    compact_minute_failure("s").alias("why")).collect()
    assert [(g.t, g.why) for g in got] == [(c[1], c[2]) for c in cases]


def test_compact_minute_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Zurich")
    try:
        got = spark.createDataFrame([("202603290230",)], "s string").select(
            parse_compact_minute("s").alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.datetime(2026, 3, 29, 2, 30)


def test_age_bands(spark):
    ages = [None, 0, 17, 18, 29, 30, 39, 85, 89, 90, 120]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    got = [r[0] for r in df.select(age_band("age")).collect()]
    assert got == ["unknown", "<18", "<18", "18-29", "18-29", "30-39", "30-39", "80-89",
                   "80-89", "90+", "90+"]


def test_wkb_point_vector_and_round_trip(spark):
    df = spark.createDataFrame(
        [(1, 2600000.0, 1200000.0), (2, None, 1.0), (3, float("nan"), 1.0), (4, -0.5, 7.25)],
        "k int, x double, y double")
    enc = df.select("k", "x", "y", wkb_point("x", "y").alias("g"))
    rows = {r.k: r for r in enc.select("k", "x", "y", "g", wkb_point_xy("g").alias("p")).collect()}
    assert bytes(rows[1].g).hex().upper() == "01010000000000000020D6434100000000804F3241"
    assert rows[2].g is None and rows[3].g is None
    assert (rows[4].p.x, rows[4].p.y) == (-0.5, 7.25)
    assert rows[2].p.x is None


def test_wkb_decoder_accepts_big_endian_and_rejects_others(spark):
    big = bytes.fromhex("00" + "00000001" + "4143D6200000000041324F8000000000")
    truncated = bytes.fromhex("0101000000000000")
    line = bytes.fromhex("01" + "02000000" + "00" * 16)
    df = spark.createDataFrame([(big,), (truncated,), (line,), (None,)], "g binary")
    got = [(r.p.x, r.p.y) for r in df.select(wkb_point_xy("g").alias("p")).collect()]
    assert got == [(2600000.0, 1200000.0), (None, None), (None, None), (None, None)]


def test_order_payload_rules(spark):
    # Made-up order payloads covering the documented cases.
    payloads = [
        (1, '{"a7": 12.25, "b": 0.5, "c9": 100}'),
        (2, "{}"),
        (3, '{"1": 1.5, "2": 2, "1": 7}'),
        (4, '{"1": 2.5'),
        (5, None),
        (6, '{"1": "12.5"}'),
        (7, '{"1": null}'),
        (8, '{"1": 10,\n  "2": -3}'),
        (9, "[1, 2]"),
        (10, '{"a": 1} junk'),
        (11, '{"a": 1}{"b": 2}'),
        (12, "{'a': 1}"),
        (13, '{"a": NaN}'),
        (14, '{"a": "Infinity"}'),
        (15, '{"a": 1}, {"b": 2}'),
    ]
    df = spark.createDataFrame([(p, 100 + p, dt.datetime(2024, 1, 1), t) for p, t in payloads],
                               "payload_id bigint, customer_id bigint, received_at timestamp, "
                               "payload string")
    tot = {r.payload_id: (r.order_count, r.total_order_value, r.total_text)
           for r in order_totals(df).collect()}
    assert tot[1] == (3, 112.75, "112.75")
    assert tot[2] == (0, 0.0, "0.00")
    assert tot[3] == (2, 9.0, "9.00")
    assert tot[8] == (2, 7.0, "7.00")
    for bad in (4, 5, 6, 7, *range(9, 16)):
        assert tot[bad] == (None, None, None)
    reasons = {r.payload_id: r.reason for r in invalid_payloads(df).collect()}
    assert reasons == {5: "null"} | dict.fromkeys([4, 6, 7, *range(9, 16)], "malformed")
    flat = sorted((r.payload_id, r.order_id, r.value) for r in order_values(df).collect()
                  if r.payload_id == 3)
    assert flat == [(3, "1", 7.0), (3, "2", 2.0)]


def test_two_decimal_rounding_matches_python(spark):
    values = [0.125, 2.675, -3.005, 1e20, 1236.7, -0.004]
    df = spark.createDataFrame([(v, '{"a": %r}' % v) for v in values], "v double, payload string")
    df = df.withColumns({"payload_id": F.lit(1).cast("bigint"),
                         "customer_id": F.lit(1).cast("bigint")})
    got = [r.total_text for r in order_totals(df).collect()]
    assert got == ["%.2f" % v for v in values]


def test_completion_event_fields(spark):
    rows = [("r1", dt.datetime(2026, 1, 3, 20, 54, 31, 1), None),
            ("r2", None, dt.datetime(2026, 1, 4, 1, 2, 3)),
            ("r3", None, None)]
    df = spark.createDataFrame(rows, "run_id string, ld timestamp, ds timestamp")
    value = completion_event_value(F.lit("customers_medallion"), F.col("run_id"), F.col("ld"),
                                   F.col("ds"), "b", "s", "g")
    got = [json.loads(r[0]) for r in df.select(value).collect()]
    assert list(got[0]) == ["event", "dag_id", "run_id", "logical_date", "tables", "status"]
    assert got[0]["logical_date"] == "2026-01-03T20:54:31.000001+00:00"
    assert got[1]["logical_date"] == "2026-01-04T01:02:03+00:00"
    assert got[2]["logical_date"] is None
    assert got[0]["tables"] == {"bronze": "b", "silver": "s", "gold": "g"}


def test_exact_lower_median_with_ties_and_small_groups(spark):
    import random

    from sediment.operators.runs import exact_lower_median
    rng = random.Random(7)
    rows = [("a", float(rng.randint(0, 50))) for _ in range(5001)]       # heavy ties
    rows += [("b", rng.random()) for _ in range(4000)]                     # distinct values
    rows += [("c", 3.0), ("c", 1.0), ("d", 2.0), ("e", None)]              # tiny groups
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.v for r in exact_lower_median(df, "k", "v", accuracy=100).collect()}
    for key in ("a", "b", "c", "d"):
        vals = sorted(v for k, v in rows if k == key and v is not None)
        assert got[key] == vals[(len(vals) + 1) // 2 - 1]
    assert "e" not in got


def test_top_revenue_is_exact_when_one_country_holds_most_rows(spark):
    import random

    from sediment.operators.customers import top_revenue
    rng = random.Random(11)
    # Made-up silver rows: one country with most customers, revenue ties, repeated ids.
    rows = [("US", rng.randint(1, 4000), float(rng.randint(0, 300))) for _ in range(6000)]
    rows += [("CH", i, float(i % 3)) for i in range(1, 8)] + [(None, 5, 1.0), (None, 6, 2.0)]
    df = spark.createDataFrame(rows, "country string, id bigint, revenue double")
    got = sorted((r.country or "", r.rank, r.id, r.revenue)
                 for r in top_revenue(df, k=10).collect())
    best = {}
    for c, i, v in rows:
        best[(c, i)] = max(v, best.get((c, i), v))
    expect = []
    for country in {c for c, _ in best}:
        ranked = sorted(((-v, i) for (c, i), v in best.items() if c == country))[:10]
        expect += [(country or "", n + 1, i, -v) for n, (v, i) in enumerate(ranked)]
    assert got == sorted(expect)


def test_nearest_neighbour_ties_far_points_and_lonely_keys(spark):
    from sediment.operators.points import nearest_neighbour
    # Made-up points: three at the same distance from the first, one 80 km away, and a key
    # with two locations (never its own neighbour).
    rows = [(1, 1, 0.0, 0.0), (4, 1, 1000.0, 0.0), (3, 2, -1000.0, 0.0), (3, 1, 0.0, 1000.0),
            (9, 1, 80000.0, 0.0), (5, 1, 0.0, -5000.0), (5, 1, 0.0, -5100.0)]
    df = spark.createDataFrame(rows, "point_id bigint, point_type_id bigint, east double, "
                                     "north double")
    got = {(r.point_id, r.point_type_id, r.east, r.north): (r.nn_point_id, r.nn_point_type_id,
                                                          r.distance_m)
           for r in nearest_neighbour(df, cell_m=2000.0).collect()}
    assert got[(1, 1, 0.0, 0.0)] == (3, 1, 1000.0)
    assert got[(9, 1, 80000.0, 0.0)] == (4, 1, 79000.0)
    assert got[(5, 1, 0.0, -5000.0)] == (1, 1, 5000.0)
    assert len(got) == len(rows)
    alone = spark.createDataFrame([(1, 1, 0.0, 0.0), (1, 1, 5.0, 5.0)], df.schema)
    assert {r.nn_point_id for r in nearest_neighbour(alone).collect()} == {None}


def test_values_just_under_a_power_of_ten_stay_below_it(spark):
    values = spark.createDataFrame([(999.9999999999999,), (1000.0,), (0.1,)], "value double")
    got = {r.bucket_low: r.orders for r in value_histogram(values).collect()}
    assert {round(k, 6): n for k, n in got.items()} == {100.0: 1, 1000.0: 1, 0.1: 1}


def test_line_breaks_in_values_survive_landing(spark, tmp_path):
    rows = [("a\nb", 1), ("c\r\nd", 2), ("", 3), (None, 4)]
    df = spark.createDataFrame(rows, "s string, n int").coalesce(1)
    land_csv(df, str(tmp_path / "csv"))
    back = read_csv(spark, str(tmp_path / "csv"), schema="s string, n int")
    assert sorted(((r.s, r.n) for r in back.collect()), key=lambda r: r[1]) == rows


def test_landing_keeps_nul_and_rejects_text_beyond_the_charset(spark, tmp_path):
    rows = spark.createDataFrame([(1, "\u0000"), (2, ""), (3, None), (4, "Café")],
                                 "id int, name string")
    land_csv(rows, f"{tmp_path}/kept", encoding="latin-1")
    back = read_csv(spark, f"{tmp_path}/kept", encoding="latin-1", schema=rows.schema)
    assert {r.id: r.name for r in back.collect()} == {1: "\u0000", 2: "", 3: None, 4: "Café"}
    with pytest.raises(Exception, match="column 'name' holds text that latin-1 cannot write"):
        land_csv(spark.createDataFrame([("Œuvre",)], "name string"), f"{tmp_path}/bad",
                     encoding="latin-1")
