"""The daily forecast job: redelivered, late and repeated files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import compare
from sediment.operators.points import silver_points
from sediment.plans import forecast_drops as drops
from sediment.plans.forecasts import catalogue, forecast_rows, parameters
from sediment.plans.reference_sql import reference_sql
from sediment.sinks.tables import overwrite_table, read_table
from sediment.workspace import Workspace


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_daily_run_keeps_the_last_delivery_of_each_file(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    compare(drops.forecast_daily_run(spark, data_dir), reference_sql("forecast_daily_run"), data_dir)


def workspace(spark, data_dir):
    ws = Workspace.create(spark, "drops")
    overwrite_table(silver_points(catalogue(spark, data_dir)), ws.table(drops.POINTS))
    return ws


def test_order_split_and_repetition_of_landings_change_nothing(spark, odd):
    rows, params = forecast_rows(spark, odd), parameters(spark, odd)
    part = F.pmod(F.xxhash64("file_name", "landed_at"), F.lit(3))
    ws = workspace(spark, odd)
    for i in (2, 0, 1, 0):
        drops.load_drop(ws, rows.where(part == i), params)
    gold = read_table(spark, ws.table(drops.GOLD)).select(*drops.GOLD_COLUMNS)
    compare(gold, reference_sql("forecast_daily_run"), odd)
    before = gold.count()
    assert drops.rebuild_gold(ws, catalogue(spark, odd)) == before


def test_a_new_delivery_replaces_rows_and_leaves_other_files(spark, odd):
    # Made-up deliveries of two files of one day; the second one of the first file has fewer rows.
    params = parameters(spark, odd)
    code = params.first()["parameter_code"]
    file = lambda hour: f"20260105/fcpt01.lcsx.20260105{hour}00.{code}.csv"
    at = lambda day: dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc)
    schema = ("file_name string, point_id long, point_type_id long, Date string, value double, "
              "landed_at timestamp")
    ws = workspace(spark, odd)

    def load(*rows):
        drops.load_drop(ws, spark.createDataFrame(rows, schema), params)
        return sorted(r.value for r in read_table(spark, ws.table(drops.SILVER)).collect())

    row = lambda hour, value, day: (file(hour), -1, None, "202601051200", value, at(day))
    first = load(row("10", 1.0, 6), row("10", 1.0, 6), row("10", 2.0, 6), row("11", 9.0, 6))
    assert first == [1.0, 1.0, 2.0, 9.0]
    for again in (row("10", 3.0, 8), row("10", 1.0, 7), row("10", 3.0, 8)):
        assert load(again) == [3.0, 9.0]
    assert drops.load_drop(ws, spark.createDataFrame([], schema), params) == {
        drops.SILVER: 0, drops.GOLD: 0}
    assert read_table(spark, ws.table(drops.GOLD)).count() == 2
