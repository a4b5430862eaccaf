"""Layer bookkeeping and generic cleaning steps: lineage, stage stamps, null filters."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINEAGE_COLUMNS = ("_ingested_at", "_source_file")


def _instant(at: dt.datetime | None) -> Column:
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")


def with_lineage(df: DataFrame, source_file: Column | str | None = None,
                 ingested_at: dt.datetime | None = None) -> DataFrame:
    """Append ``_ingested_at`` (one instant for the whole load) and ``_source_file``.

    ``source_file`` defaults to each row's real file path (file sources); pass a column or a
    literal path to override it.
    """
    if source_file is None:
        src = F.col("_metadata.file_path")
    elif isinstance(source_file, str):
        src = F.lit(source_file)
    else:
        src = source_file
    return df.withColumns({"_ingested_at": _instant(ingested_at), "_source_file": src})


def stamp(df: DataFrame, column: str, at: dt.datetime | None = None) -> DataFrame:
    """Append a stage instant such as ``_cleaned_at`` or ``_aggregated_at``."""
    return df.withColumn(column, _instant(at))


def require_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop a row when any of ``columns`` is null."""
    return df.dropna(how="any", subset=list(columns))
