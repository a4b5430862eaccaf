"""Generic ingestion: any landed CSV into a bronze table with lineage columns."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sediment.operators.cleaning import with_lineage
from sediment.sinks.tables import overwrite_table, read_table
from sediment.sources.csv import LINE_COLUMNS, land_csv, read_csv, read_csv_lines
from sediment.sources.inputs import read_input
from sediment.workspace import Workspace

log = logging.getLogger("sediment.ingest")


def ingest_csv(ws: Workspace, path: str, table: str, sep: str = ",", encoding: str = "UTF-8",
               types: Mapping[str, T.DataType | str] | T.StructType | None = None,
               drop_if_exists: bool = False, **options: str) -> int:
    """Load a landed CSV into ``table`` with ``_ingested_at`` and ``_source_file``.

    ``types`` is either a full schema (no inference pass) or per-column overrides of the
    inferred types. The table is overwritten keeping its stored schema, or created; a file
    whose columns do not fit the stored schema is rejected before any row changes, unless
    ``drop_if_exists`` recreates the table. Returns the rows loaded.
    """
    if isinstance(types, T.StructType):
        raw = read_csv(ws.spark, path, sep=sep, encoding=encoding, schema=types, **options)
    else:
        raw = read_csv(ws.spark, path, sep=sep, encoding=encoding, overrides=types, **options)
    return overwrite_table(with_lineage(raw), ws.table(table), recreate=drop_if_exists)


def ingest_checked_csv(ws: Workspace, path: str, table: str, schema: T.StructType,
                       sep: str = ",", encoding: str = "UTF-8", fail: bool = False,
                       **options: str) -> dict[str, int]:
    """Load landed CSV of one record per line into ``table``, and malformed lines into
    ``<table>_quarantine`` with their text, file and reason.

    With ``fail`` a malformed line fails the load instead, and both tables stay as they were.
    Returns the rows written to each; together they are the lines of the files.
    """
    lines = read_csv_lines(ws.spark, path, schema, sep, encoding, **options)
    fine = F.col("reason").isNull()
    if fail:
        error = F.raise_error(F.concat_ws(" ", "reason", F.lit("in"), "_source_file"))
        good = lines.where(F.when(fine, F.lit(True)).otherwise(error.cast("boolean")))
    else:
        good = lines.where(fine)
    good = with_lineage(good.drop("bad_record", "reason"), source_file=F.col("_source_file"))
    bad = with_lineage(lines.where(~fine).select(*LINE_COLUMNS), source_file=F.col("_source_file"))
    counts = {table: overwrite_table(good, ws.table(table))}
    quarantine = f"{table}_quarantine"
    counts[quarantine] = overwrite_table(bad, ws.table(quarantine))
    log.info("checked CSV row counts: %s", counts)
    return counts


def csv_table_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the signup rows as a comma-separated UTF-8 CSV and ingest them with their own
    column types into ``bronze_signups``; a second load leaves the same rows."""
    ws = Workspace.create(spark, "ingest")
    rows = read_input(spark, data_dir, "signup_rows")
    landed = ws.raw("signups")
    land_csv(rows, landed)
    for _ in range(2):
        ingest_csv(ws, landed, "bronze_signups", types=rows.schema)
    return read_table(spark, ws.table("bronze_signups"))
