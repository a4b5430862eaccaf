"""Forecast documents against a plain grouping, and the rounding of published values."""

from __future__ import annotations

import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from sediment.operators.forecasts import published_value
from sediment.plans import forecasts

NAN, INF = float("nan"), float("inf")


def plain_value(value, decimals):
    if value is None or math.isnan(value):
        return None
    if math.isinf(value) or abs(value) >= 1e15:
        return value
    return float(Decimal(repr(value)).quantize(Decimal(1).scaleb(-decimals), ROUND_HALF_UP)) + 0.0


def test_published_values(spark):
    rows = [(2.5, 0, 3.0), (-2.5, 0, -3.0), (-0.25, 1, -0.3), (1.005, 2, 1.01), (0.15, 1, 0.2),
            (-0.04, 1, 0.0), (-0.0, 0, 0.0), (0.49999999999999994, 0, 0.0), (1e-30, 2, 0.0),
            (1e300, 1, 1e300), (INF, 1, INF), (-INF, 0, -INF), (NAN, 1, None), (None, 1, None)]
    found = spark.createDataFrame(rows, "value double, decimals int, wanted double").select(
        published_value(F.col("value"), F.col("decimals")), "value", "decimals", "wanted").collect()
    for published, value, decimals, wanted in found:
        assert published == wanted == plain_value(value, decimals)
        assert published != 0 or math.copysign(1, published) == 1


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_documents_hold_the_current_forecast(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    params = {p.parameter_code: p for p in forecasts.parameters(spark, data_dir).collect()}
    expected = defaultdict(lambda: defaultdict(list))
    rows = forecasts.current_rows(spark, data_dir).collect()
    for r in rows:
        expected[r.point_id, r.point_type_id][r.parameter_code].append(
            (r.date, plain_value(r.value, params[r.parameter_code].decimals)))
    found = forecasts.forecast_point_documents(spark, data_dir).collect()
    assert len(found) == len(expected) and sum(r.entries for r in found) == len(rows)
    for r in found:
        assert [(s.parameter_code, s.unit, [tuple(p) for p in s.points]) for s in r.series] == [
            (code, params[code].parameter_unit, sorted(points, key=lambda p: p[0]))
            for code, points in sorted(expected[r.point_id, r.point_type_id].items())]
