"""Stream sources and idempotent stream sinks shared by the streaming jobs.

Sources are landing folders that receive Parquet files over time. Sinks are either Spark's file
sink (exactly once through its commit log and the query checkpoint) or ``foreachBatch`` upserts
that write absolute values, so replaying a micro-batch after a restart changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sediment.sinks.tables import overwrite_partitions, replace_table, staged, table_exists

#: Hash buckets of a new keyed table; an upsert rewrites only the buckets it touches.
UPSERT_BUCKETS = 16
#: Rows per bucket from which on a table gets four times as many buckets.
BUCKET_ROWS = 2_000_000


def landing_stream(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files landing under ``path``, oldest first."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def _bucketed(rows: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    """``rows`` with their hash bucket, whose name also tells how many there are (``16-3``)."""
    number = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("string")
    return rows.withColumn("_bucket", F.concat(F.lit(f"{buckets}-"), number))


def upsert_by_key(batch: DataFrame, name: str, keys: Sequence[str],
                  buckets: int = UPSERT_BUCKETS, bucket_rows: int = BUCKET_ROWS) -> None:
    """Replace the rows of ``name`` whose key occurs in ``batch`` and insert new keys.

    Keys compare null-safely, and a key may have many rows, which are replaced together. The table
    is partitioned by a hash bucket of the key, and only the buckets present in the batch are read
    and rewritten. ``buckets`` is their number at first; it grows with the table.
    """
    spark = batch.sparkSession
    if not table_exists(spark, name):
        replace_table(_bucketed(batch, keys, buckets), name, ["_bucket"])
    else:
        stored = spark.table(name).select("_bucket").first()
        buckets = int(stored[0].split("-")[0]) if stored else buckets
        # The batch is computed once, though the merge reads it three times.
        with staged(_bucketed(batch, keys, buckets)) as rows:
            kept = spark.table(name).join(rows.select("_bucket").distinct(), "_bucket", "left_semi")
            fresh = rows.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
            kept = kept.join(fresh, [kept[k].eqNullSafe(fresh[f"_new_{k}"]) for k in keys],
                             "left_anti")
            with staged(kept.unionByName(rows)) as merged:
                overwrite_partitions(merged, name, ["_bucket"])
    rows = spark.table(name).count()
    if rows > buckets * bucket_rows:
        while rows > buckets * bucket_rows:
            buckets *= 4
        replace_table(_bucketed(spark.table(name), keys, buckets), name, ["_bucket"])
