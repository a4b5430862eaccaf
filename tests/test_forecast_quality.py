"""The quality trend against counts and ranks over all rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sediment.operators.quality import quality_trend
from sediment.plans import forecast_quality as quality
from sediment.plans.forecasts import forecast_rows, parameters, silver_rows
from sediment.sinks.tables import read_table
from sediment.workspace import Workspace


def check(trend, silver):
    """Compare a trend with the rows of every window."""
    days = defaultdict(list)
    for r in silver.select("parameter_code", "landed_at", "point_id", "point_type_id",
                           "value").collect():
        days[r.parameter_code, r.landed_at.date()].append(r)
    rows = trend.collect()
    assert sorted((r.parameter_code, r.day) for r in rows) == sorted(days)
    for r in rows:
        window = [x for i in range(30)
                  for x in days.get((r.parameter_code, r.day - dt.timedelta(days=i)), [])]
        values = [x.value for x in window if x.value is not None and not math.isnan(x.value)]
        points, n = len({(x.point_id, x.point_type_id) for x in window}), len(values)
        assert (r.row_count, r.missing_values) == (len(window), len(window) - n)
        assert abs(r.approx_points - points) <= max(3, 0.05 * points)
        for q, found in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            if not n:
                assert found is None
                continue
            assert found in values
            assert sum(v < found for v in values) <= (q + 0.01) * n
            assert sum(v <= found for v in values) >= (q - 0.01) * n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_windows_match_their_rows(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    check(quality.forecast_quality_trend(spark, data_dir), silver_rows(spark, data_dir))


def test_days_may_come_in_any_order_and_again(spark, odd):
    ws = Workspace.create(spark, "quality")
    rows, params = forecast_rows(spark, odd), parameters(spark, odd)
    part = F.pmod(F.unix_date(F.to_date("landed_at")), F.lit(3))
    for i in (2, 0, 1, 0):
        quality.load_days(ws, rows.where(part == i), params)
    stored = read_table(spark, ws.table(quality.SUMMARIES))
    check(quality_trend(stored), silver_rows(spark, odd))
    empty = Workspace.create(spark, "quality")
    assert quality.load_days(empty, rows.limit(0), params) == 0
    assert quality_trend(read_table(spark, empty.table(quality.SUMMARIES))).count() == 0
