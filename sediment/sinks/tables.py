"""Catalog table writes: replace, schema-checked overwrite, recreate, and reads.

Tables are Parquet tables in a Spark catalog. A name in a configured catalog plugin
(``catalog.namespace.table``, e.g. Iceberg) is written with the atomic ``writeTo`` operations
(``createOrReplace``, ``overwrite``, ``overwritePartitions``, ``append``). The built-in session
catalog has no snapshots: there a new version is written as a table of its own and takes the old
one's name when it is complete. A write that fails leaves the old table; only between dropping the
old one and the rename does a reader find no table.

Every write counts its rows with an :class:`~pyspark.sql.Observation` attached to the written
plan, so logging a row count costs no second pass over the data.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sediment.workspace import ensure_checkpoint_dir

log = logging.getLogger("sediment.tables")

# Widenings that never lose a value: source type -> target types it may be written into.
_LOSSLESS = {
    T.ByteType: (T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType),
    T.ShortType: (T.IntegerType, T.LongType, T.FloatType, T.DoubleType),
    T.IntegerType: (T.LongType, T.DoubleType),
    T.FloatType: (T.DoubleType,),
    T.DateType: (T.TimestampType, T.TimestampNTZType),
}


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Current contents of a catalog table; fails if it does not exist."""
    return spark.table(name)


def table_exists(spark: SparkSession, name: str) -> bool:
    """True when the catalog has a table of that name."""
    return spark.catalog.tableExists(name)


def in_catalog_plugin(spark: SparkSession, name: str) -> bool:
    """True when ``name`` lives in a configured catalog plugin (``catalog.namespace.table``,
    for example an Iceberg catalog), whose tables support atomic ``writeTo`` operations."""
    parts = name.split(".")
    return (len(parts) == 3 and parts[0] != "spark_catalog"
            and spark.conf.get(f"spark.sql.catalog.{parts[0]}", None) is not None)


def _local_name(name: str) -> str:
    """``name`` without the session catalog in front, which some statements don't accept."""
    return name.removeprefix("spark_catalog.")


def _observed(df: DataFrame, label: str) -> tuple[DataFrame, Observation]:
    obs = Observation(label)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _log_write(name: str, df: DataFrame, obs: Observation) -> int:
    rows = int(obs.get["rows"])
    log.info("wrote %s: %d rows, schema %s", name, rows, df.schema.simpleString())
    return rows


def replace_table(df: DataFrame, name: str, partition_by: Sequence[str] = (),
                  gathered: bool = False) -> int:
    """Create a Parquet table or replace its data and schema; returns the row count written.

    With ``partition_by`` the table gets identity partitions, and partitions absent from the
    new data disappear. Rows are clustered by the partition columns before writing (a
    ``REBALANCE`` hint, so adaptive execution splits a partition value that holds a large share
    of the rows instead of sending it to one task), unless they are ``gathered`` that way already.
    """
    partition_by = list(partition_by)
    out = df.hint("rebalance", *partition_by) if partition_by and not gathered else df
    out, obs = _observed(out, f"replace:{name}")
    if in_catalog_plugin(df.sparkSession, name):
        v2 = out.writeTo(name).tableProperty("write.format.default", "parquet")
        if partition_by:
            v2 = v2.partitionedBy(*[F.col(c) for c in partition_by])
        v2.createOrReplace()
        return _log_write(name, df, obs)
    with _new_version(df.sparkSession, name) as version:
        # Without rows this only makes the table, with its partitioning.
        df.limit(0).write.format("parquet").partitionBy(*partition_by).saveAsTable(version)
        _fill(version, out, partition_by)
    return _log_write(name, df, obs)


@contextmanager
def _new_version(spark: SparkSession, name: str) -> Iterator[str]:
    """The name of a table to be made, which then takes the place of ``name``.

    If the block fails, the new table is dropped and the old one stays. Partitions are registered
    at the end, as catalogs differ in whether a rename moves them.
    """
    name = _local_name(name)
    new = f"{name}__new_{uuid.uuid4().hex[:12]}"
    try:
        yield new
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {new}")
        raise
    # The old table goes before the rename: its partitions may name folders that the new one gets.
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {new} RENAME TO {name}")
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        spark.catalog.refreshTable(name)


def _fill(table: str, rows: DataFrame, partition_by: Sequence[str]) -> None:
    """Write ``rows`` into the folder of an empty table, without registering partitions."""
    about = rows.sparkSession.sql(f"DESCRIBE TABLE EXTENDED {table}").where(
        "col_name = 'Location'").first()
    rows.write.mode("append").partitionBy(*partition_by).parquet(about["data_type"])


def _case_key(spark: SparkSession):
    sensitive = spark.conf.get("spark.sql.caseSensitive", "false").lower() == "true"
    return (lambda s: s) if sensitive else (lambda s: s.lower())


def align_to_schema(df: DataFrame, stored: T.StructType) -> DataFrame:
    """Reorder and cast ``df`` to a stored schema, matching columns by name.

    Raises ``ValueError`` when ``df`` has a column the stored schema lacks, lacks a column the
    stored schema requires (non-nullable), or has a type that cannot be widened without loss.
    Missing nullable columns are filled with nulls.
    """
    key = _case_key(df.sparkSession)
    incoming = {key(f.name): f for f in df.schema.fields}
    known = {key(f.name) for f in stored.fields}
    extra = [f.name for f in df.schema.fields if key(f.name) not in known]
    if extra:
        raise ValueError(f"columns not in the stored table: {extra}")
    cols = []
    for target in stored.fields:
        src = incoming.get(key(target.name))
        if src is None:
            if not target.nullable:
                raise ValueError(f"required column {target.name!r} is missing")
            cols.append(F.lit(None).cast(target.dataType).alias(target.name))
            continue
        if src.dataType != target.dataType:
            allowed = _LOSSLESS.get(type(src.dataType), ())
            if not isinstance(target.dataType, allowed):
                raise ValueError(
                    f"column {target.name!r}: {src.dataType.simpleString()} cannot be written "
                    f"into {target.dataType.simpleString()} without loss"
                )
        cols.append(F.col(f"`{src.name}`").cast(target.dataType).alias(target.name))
    return df.select(*cols)


def overwrite_table(df: DataFrame, name: str, partition_by: Sequence[str] = (),
                    recreate: bool = False) -> int:
    """Replace all rows of a table and keep its stored schema; create it if missing.

    An incompatible schema raises ``ValueError`` before any row changes. With ``recreate`` the
    table is replaced with its schema, so a changed one is accepted. Re-running is idempotent.
    Every partition is replaced whatever the session's partition overwrite mode.
    """
    spark = df.sparkSession
    if recreate or not table_exists(spark, name):
        return replace_table(df, name, partition_by)
    stored = spark.table(name)
    aligned = align_to_schema(df, stored.schema)
    aligned, obs = _observed(aligned, f"overwrite:{name}")
    if in_catalog_plugin(spark, name):
        aligned.writeTo(name).overwrite(F.lit(True))
        return _log_write(name, aligned, obs)
    partitions = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    with _new_version(spark, name) as version:
        spark.sql(f"CREATE TABLE {version} LIKE {_local_name(name)}")
        _fill(version, aligned, partitions)
    return _log_write(name, aligned, obs)


def recreate_table(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> int:
    """Load the table anew, accepting a new schema."""
    return overwrite_table(df, name, partition_by, recreate=True)


def append_table(df: DataFrame, name: str) -> int:
    """Append rows to a table, creating it on first use; stored columns are matched by name."""
    spark = df.sparkSession
    if not table_exists(spark, name):
        out, obs = _observed(df, f"append:{name}")
        out.write.format("parquet").mode("append").saveAsTable(name)
        return _log_write(name, df, obs)
    aligned = align_to_schema(df, spark.table(name).schema)
    aligned, obs = _observed(aligned, f"append:{name}")
    if in_catalog_plugin(spark, name):
        aligned.writeTo(name).append()
        return _log_write(name, aligned, obs)
    aligned.write.insertInto(name)
    return _log_write(name, aligned, obs)


def materialise(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` as a Parquet staging table in the session's shared folder
    (``spark.checkpoint.dir``) and reading it back.

    Used before writing a table from a plan that reads the same table (merges), and to bound
    the lineage of iterative jobs. A lost executor after this point recomputes nothing before
    it: the staged files are on shared storage.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/staged/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialise`, for use in a ``with`` block; the staged files are deleted after it.

    They stay if the block fails, as they may hold the only copy of rows that it was replacing.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/staged/{uuid.uuid4().hex}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    df.write.parquet(path)
    yield spark.read.schema(df.schema).parquet(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def overwrite_partitions(df: DataFrame, name: str, partition_by: Sequence[str],
                         gathered: bool = False) -> int:
    """Replace only the partitions present in ``df``; create the table if missing.

    Used by merges: a batch rewrites the partitions it touches and leaves the rest of the table
    as it was. Each partition is replaced when the write job commits. Rows that are ``gathered`` by
    partition already are not clustered again.
    """
    spark = df.sparkSession
    if not table_exists(spark, name):
        return replace_table(df, name, partition_by, gathered)
    aligned = align_to_schema(df, spark.table(name).schema)
    if not gathered:
        aligned = aligned.hint("rebalance", *partition_by)
    aligned, obs = _observed(aligned, f"merge:{name}")
    if in_catalog_plugin(spark, name):
        aligned.writeTo(name).overwritePartitions()
        return _log_write(name, aligned, obs)
    mode_key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(mode_key, "static")
    spark.conf.set(mode_key, "dynamic")
    try:
        aligned.write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(mode_key, previous)
    return _log_write(name, aligned, obs)
