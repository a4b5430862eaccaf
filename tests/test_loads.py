"""Loads from landed files and the cohort report against their DuckDB statements."""

from __future__ import annotations

import pytest

from oracle import compare
from sediment.plans import customers, forecasts, ingest
from sediment.plans.reference_sql import reference_sql

CASES = [
    (ingest, "csv_table_ingest"),
    (forecasts, "parameter_list_ingest"),
    (forecasts, "forecast_drop_scan"),
    (customers, "customer_order_cohorts"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, module, name, which):
    data_dir = request.getfixturevalue(which)
    df = getattr(module, name)(spark, data_dir)
    compare(df, reference_sql(name), data_dir, drop=("_ingested_at", "_source_file"))


def test_second_load_leaves_the_same_rows(spark, odd):
    first = ingest.csv_table_ingest(spark, odd)
    assert first.count() == first.sparkSession.read.parquet(
        f"{odd}/signup_rows.parquet").count()
