"""Table names, partition values and staged files."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sediment.operators.customers import customer_summary
from sediment.plans import customers
from sediment.sinks.tables import (
    in_catalog_plugin,
    overwrite_table,
    recreate_table,
    replace_table,
    staged,
)
from sediment.streaming.common import upsert_by_key
from sediment.workspace import Workspace, shared_root


def test_gold_tells_an_empty_country_from_a_missing_one(spark):
    ws = Workspace.create(spark)
    silver = spark.createDataFrame([("", 2024, 1.0, 30), (None, 2024, 2.0, 40)],
                                   "country string, signup_year int, revenue double, age int")
    customers.write_gold(ws, customer_summary(silver))
    assert [r.country for r in customers.gold_table(ws).collect()] == [None, ""]


def test_tables_of_a_catalog_plugin_have_three_part_names(spark):
    spark.conf.set("spark.sql.catalog.lake", "not.loaded.Here")
    try:
        name = Workspace(spark, "/unused", "medallion", "lake").table("customers")
        assert name == "lake.medallion.customers"
        assert in_catalog_plugin(spark, name)
        assert not in_catalog_plugin(spark, Workspace(spark, "/unused", "medallion").table("t"))
    finally:
        spark.conf.unset("spark.sql.catalog.lake")


def test_upserts_replace_rows_and_leave_no_staged_files(spark):
    ws = Workspace.create(spark)
    folder = Path(shared_root(spark).removeprefix("file:")) / "staged"
    before = set(folder.glob("*"))
    schema = "k string, n int"
    for rows in [("a", 1), (None, 1), ("b", 1)], [("a", 2), (None, 2), ("c", 2)]:
        upsert_by_key(spark.createDataFrame(rows, schema), ws.table("t"), ["k"])
    assert {(r.k, r.n) for r in spark.table(ws.table("t")).collect()} == {
        ("a", 2), (None, 2), ("b", 1), ("c", 2)}
    with staged(spark.range(3)) as rows:
        assert rows.count() == 3
        assert len(set(folder.glob("*")) - before) == 1
    assert set(folder.glob("*")) == before


def failing(df):
    """``df`` with an error that arises while its rows are written."""
    return df.withColumn("n", F.when(F.col("n") < 100, F.col("n")).otherwise(
        F.raise_error(F.lit("made to fail")).cast("int")))


@pytest.mark.parametrize("partitions", [[], ["k"]])
@pytest.mark.parametrize("catalog", ["", "spark_catalog."])
def test_failed_writes_leave_the_old_table(spark, partitions, catalog):
    ws = Workspace.create(spark)
    name = catalog + ws.table("t")
    rows = lambda: sorted((r.n, r.k) for r in spark.table(name).collect())
    old = spark.createDataFrame([(1, "a b"), (2, "C"), (3, "c")], "n int, k string")
    for _ in range(3):
        replace_table(old, name, partitions)
        assert rows() == [(1, "a b"), (2, "C"), (3, "c")]
    for write in (replace_table, overwrite_table, recreate_table):
        with pytest.raises(PySparkException):
            write(failing(spark.createDataFrame([(7, "a b"), (100, "x")], "n int, k string")), name)
        assert rows() == [(1, "a b"), (2, "C"), (3, "c")]
    assert [t.name for t in spark.catalog.listTables(ws.namespace)] == ["t"]
    overwrite_table(spark.createDataFrame([("z", 9)], "k string, n int"), name)
    assert rows() == [(9, "z")] and spark.table(name).where("k = 'z'").count() == 1
    assert [c.name for c in spark.catalog.listColumns(name) if c.isPartition] == partitions
    # A table may be replaced by rows read from it, and by other columns.
    replace_table(spark.table(name).select((F.col("n") + 1).alias("m")), name)
    assert [tuple(r) for r in spark.table(name).collect()] == [(10,)]
