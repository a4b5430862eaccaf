"""Stage reports: row counts and column types per table, namespace audits and previews.

A profile reads each table once: one aggregate computes the row count and, per column, whether
any null occurs; the per-column rows are then produced by unpivoting that single result row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: name, 1-based position, Spark SQL type, whether the data holds a
    null in it, and the table's row count."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.max(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}") for i, f in enumerate(fields)]
    one = df.agg(*aggs)
    per_column = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.coalesce(F.col(f"_n{i}"), F.lit(False)).alias("nullable_in_data"))
        for i, f in enumerate(fields)])
    return one.select(F.lit(table_name).alias("table_name"), F.inline(per_column), "_rows").select(
        "table_name", "column_name", F.col("position").cast("int").alias("position"),
        "data_type", "nullable_in_data", F.col("_rows").alias("row_count"))


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`table_profile` of several tables, unioned."""
    parts = [table_profile(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def namespace_audit(spark: SparkSession, namespace: str) -> DataFrame:
    """One row per table of ``namespace``: lower-case name, row count and column count."""
    names = [r.tableName for r in spark.sql(f"SHOW TABLES IN {namespace}").collect()
             if not r.isTemporary]
    parts = []
    for name in sorted(names):
        df = spark.table(f"{namespace}.{name}")
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name.lower()).alias("table_name"), "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count")))
    if not parts:
        return spark.createDataFrame([], "table_name string, row_count bigint, column_count int")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview(df: DataFrame, order_by: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows by ``order_by``: a repeatable preview (a top-n, not a full sort)."""
    return df.orderBy(F.col(order_by).asc_nulls_first()).limit(n)
