"""Forecast checks on runs made up for the test."""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager

from sediment.operators import forecasts as FC
from sediment.plans import forecast_drops, forecasts
from sediment.sinks import tables
from sediment.sources.forecast_files import keep_listed, read_forecast_drop, tag_forecast_rows
from sediment.workspace import Workspace

RUN = dt.datetime(2026, 1, 1, 10)


def plan_of(df):
    """The physical plan before it runs."""
    return df.select("*")._jdf.queryExecution().executedPlan().toString()


def test_run_without_a_missing_hour_has_no_first_one(spark):
    rows = [(RUN + dt.timedelta(hours=h), code, RUN) for h in range(4)
            for code in ("full_h1", "gap_h1") if (h, code) != (2, "gap_h1")]
    silver = spark.createDataFrame(rows, "date timestamp_ntz, parameter_code string, "
                                         "run_time timestamp_ntz")
    found = {r.parameter_code: tuple(r)[2:] for r in FC.missing_hours(silver, 3).collect()}
    assert found == {"full_h1": (4, 0, None), "gap_h1": (3, 1, 2)}


def test_copies_are_counted_after_rows_are_dealt(spark):
    landed = dt.datetime(2026, 1, 1, 11)
    values = [0.0, -0.0, float("nan"), float("nan"), None, None, None, 1.5]
    rows = [("20260101/a.csv", 1, None, "202601011100", v, landed) for v in values]
    copies = FC.duplicate_rows(spark.createDataFrame(
        rows, "file_name string, point_id long, point_type_id long, Date string, value double, "
              "landed_at timestamp"))
    assert sorted((str(r.value).lstrip("-"), r.copies) for r in copies.collect()) == [
        ("0.0", 2), ("None", 3), ("nan", 2)]
    plan = plan_of(copies)
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan.split("Exchange")[1]


def test_merge_stores_rows_once_before_the_table(spark, monkeypatch):
    stored = []

    @contextmanager
    def watched(df):
        stored.append(df)
        with tables.staged(df) as rows:
            yield rows

    monkeypatch.setattr(forecasts, "staged", watched)
    ws = Workspace.create(spark, "merge")
    for run, value in ((RUN, 1.0), (RUN + dt.timedelta(hours=1), 2.0), (RUN, 3.0)):
        rows = [(1, None, value, run, "a_h1", run, RUN + dt.timedelta(hours=h)) for h in (5, 30)]
        forecasts.merge_current(ws, spark.createDataFrame(
            rows, "point_id long, point_type_id long, value double, landed_at timestamp, "
                  "parameter_code string, run_time timestamp_ntz, date timestamp_ntz"))
    current = tables.read_table(spark, ws.table("forecast_current"))
    assert [r.value for r in current.collect()] == [2.0, 2.0]
    assert len(stored) == 2


def test_file_names_are_taken_apart_once(spark):
    names = ["20260101/a.202601011000.x_h1.csv", "20260101/a.202601011000.y_h1.csv", "odd", None]
    rows = spark.createDataFrame([(n,) for n in names], "file_name string")
    listed = spark.createDataFrame([("x_h1",), ("x_h1",), (None,)], "parameter_code string")
    kept = keep_listed(tag_forecast_rows(rows), listed)
    assert [tuple(r) for r in kept.collect()] == [(names[0], "x_h1", RUN)]
    assert plan_of(kept).count("split(") == 1


def test_day_folders_are_read_whole_and_names_taken_apart_per_file(spark, tmp_path):
    for day, code in (("20260101", "rain"), ("20260101", "wind"), ("20260102", "rain")):
        folder = tmp_path / day
        folder.mkdir(exist_ok=True)
        (folder / f"a.b.{day}1000.{code}.csv").write_text(f"id;{code}\n1;2.5\n2;\n")
        (folder / "readme.txt").write_text("no forecast")
    drop = read_forecast_drop(spark, f"{tmp_path}/*", "id long, value double")
    run = {day: dt.datetime(2026, 1, day, 10) for day in (1, 2)}
    tagged = drop.select("file_name", "id", "parameter_code", "run_time")
    assert sorted(map(tuple, tagged.collect())) == [
        ("20260101/a.b.202601011000.rain.csv", 1, "rain", run[1]),
        ("20260101/a.b.202601011000.rain.csv", 2, "rain", run[1]),
        ("20260101/a.b.202601011000.wind.csv", 1, "wind", run[1]),
        ("20260101/a.b.202601011000.wind.csv", 2, "wind", run[1]),
        ("20260102/a.b.202601021000.rain.csv", 1, "rain", run[2]),
        ("20260102/a.b.202601021000.rain.csv", 2, "rain", run[2])]
    # The plan shows the rows' side of the join first, down to the scan of the CSV files.
    of_rows, of_files = drop._jdf.queryExecution().optimizedPlan().toString().split(" csv\n")
    assert "regexp_extract" not in of_rows and "regexp_extract" in of_files


def test_drop_is_gathered_by_day_before_the_points_are_joined(spark, monkeypatch, sf001):
    gathered = []

    def watched(df, name, partition_by, **options):
        gathered.append(options.get("gathered"))
        assert "REBALANCE" not in df._jdf.queryExecution().optimizedPlan().toString().upper()
        return tables.overwrite_partitions(df, name, partition_by, **options)

    monkeypatch.setattr(forecast_drops, "overwrite_partitions", watched)
    forecast_drops.forecast_daily_run(spark, sf001, drops=1)
    assert gathered == [True, True]
