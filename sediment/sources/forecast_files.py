"""Forecast file drops: ``<yyyyMMdd>/<prefix>.<yyyyMMddHHmm>.<parameter_code>.csv``.

Each file carries one parameter of one forecast run. The run time and parameter code are read
from the file name, so a whole day (or season) of files is loaded in one scan and tagged per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.functions.temporal import parse_compact_minute
from sediment.operators.joins import broadcast_if_small
from sediment.sources.csv import read_csv

_STAMP = r"^[0-9]{12}$"


def _base_name(file_name: Column) -> Column:
    # The name after the last '/', e.g. 'fcpt01.lcsx.202601011000.tair2m_h1.csv'.
    return F.substring_index(file_name, "/", -1)


def parameter_code_of(file_name: Column | str) -> Column:
    """The parameter code between the run stamp and ``.csv``; null when the name does not fit.

    Parsed with plain string splitting (no regular expression), once per row.
    """
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    base = _base_name(c)
    code = F.substring_index(F.substring_index(base, ".", -2), ".", 1)
    stamp = F.substring_index(F.substring_index(base, ".", -3), ".", 1)
    fits = base.endswith(".csv") & stamp.rlike(_STAMP) & (code != "") & ~code.contains("/")
    return F.when(fits, code)


def tag_forecast_rows(df: DataFrame, file_column: str = "file_name") -> DataFrame:
    """Add ``parameter_code`` and ``run_time`` derived from each row's file name.

    The base name is split on dots once per row, into a helper column that the two derived
    columns share (a non-trivial projection is not inlined twice by the optimizer).
    """
    base = _base_name(F.col(file_column))
    parts = df.withColumn("_name_parts", F.when(base.endswith(".csv"), F.split(base, r"\.")))
    code = F.try_element_at(F.col("_name_parts"), F.lit(-2))
    stamp = F.try_element_at(F.col("_name_parts"), F.lit(-3))
    fits = stamp.rlike(_STAMP) & (code != "")
    return parts.withColumns({
        "parameter_code": F.when(fits, code),
        "run_time": F.when(fits, parse_compact_minute(stamp)),
    }).drop("_name_parts")


def keep_listed(df: DataFrame, parameters: DataFrame) -> DataFrame:
    """Rows whose ``parameter_code`` equals a listed code exactly (case matters)."""
    codes = parameters.select(F.col("parameter_code").alias("_listed_code")).where(
        F.col("_listed_code").isNotNull()).distinct()
    # A plain equality would add a null check on the code, which takes each name apart twice.
    return df.join(broadcast_if_small(codes), F.col("parameter_code").eqNullSafe(
        F.col("_listed_code")), "left_semi")


def read_forecast_drop(spark: SparkSession, glob: str, schema, sep: str = ";",
                       encoding: str = "ISO-8859-1") -> DataFrame:
    """Read the CSV files of landed day folders in one scan, tagging rows with ``file_name``
    (relative to the day's parent folder), ``parameter_code`` and ``run_time``.

    ``glob`` matches the day folders, which are quicker to list than their files one by one. An
    explicit schema binds columns by position, so files whose value column is named after their
    parameter load into one ``value`` column.
    """
    path = F.col("_metadata.file_path")
    rows = read_csv(spark, glob, sep=sep, encoding=encoding, schema=schema,
                    pathGlobFilter="*.csv").withColumn("_path", path)
    # Names are taken apart once per file, not per row. This listing comes after that of the rows,
    # so it has all of their files, whatever lands meanwhile.
    listing = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(glob)
    day = F.regexp_extract(path, r"([^/]+)/[^/]+$", 1)
    files = tag_forecast_rows(listing.select(
        path.alias("_path"), F.concat_ws("/", day, F.col("_metadata.file_name")).alias("file_name")))
    return rows.join(broadcast_if_small(files), "_path").drop("_path")
