"""Landing rows as CSV in a raw zone, and reading landed CSV with a chosen dialect.

Values survive a land/read round trip exactly: leading and trailing spaces, tabs, quotes,
separators inside values and non-ASCII text are kept; only an empty field reads back as null.
Instants are written with their offset and microseconds so they read back unchanged.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"
# What the reader returns for a quoted empty field (""), told apart from an empty field (null).
_QUOTED_EMPTY = "\u0000quoted empty field\u0000"
# Characters that a charset cannot write; the writer would put ``?`` in their place.
_BEYOND = {"ISO-8859-1": r"[^\x{0}-\x{FF}]", "US-ASCII": r"[^\x{0}-\x{7F}]"}

# Encoding names people write, mapped to the names the JVM charset registry knows.
_ENCODING_ALIASES = {
    "latin-1": "ISO-8859-1", "latin1": "ISO-8859-1", "iso-8859-1": "ISO-8859-1",
    "iso8859-1": "ISO-8859-1", "utf-8": "UTF-8", "utf8": "UTF-8",
}


def jvm_encoding(name: str) -> str:
    """Charset name for Spark's CSV reader and writer (``latin-1`` -> ``ISO-8859-1``)."""
    return _ENCODING_ALIASES.get(name.lower(), name)


def _dialect(sep: str, encoding: str) -> dict:
    return {
        "header": "true",
        "sep": sep,
        "encoding": jvm_encoding(encoding),
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": TIMESTAMP_FORMAT,
        "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
        "dateFormat": DATE_FORMAT,
    }


def _writable(df: DataFrame, encoding: str) -> DataFrame:
    """``df``, whose write fails and names the column when ``encoding`` lacks a character."""
    beyond = _BEYOND.get(jvm_encoding(encoding).upper())
    if beyond is None:
        return df

    def checked(name: str) -> Column:
        text = F.col(f"`{name}`")
        error = F.raise_error(F.lit(f"column {name!r} holds text that {encoding} cannot write"))
        return F.when(text.rlike(beyond), error.cast("string")).otherwise(text).alias(name)

    return df.select(*[checked(f.name) if isinstance(f.dataType, T.StringType)
                       else F.col(f"`{f.name}`") for f in df.schema.fields])


#: Rows of a landed part file, at most.
MAX_FILE_ROWS = 1_000_000


def land_csv(df: DataFrame, path: str, sep: str = ",", encoding: str = "UTF-8") -> None:
    """Write rows as CSV with a header under ``path``, replacing what was there.

    Nulls are written as empty fields and empty strings as ``""`` so the two stay apart. Text
    that ``encoding`` cannot hold fails the write. Files
    are bounded, since a file whose values may hold line breaks is read by one task. A table of
    one column loses its null rows, as readers skip blank lines.
    """
    (_writable(df, encoding).write.mode("overwrite")
     .option("maxRecordsPerFile", MAX_FILE_ROWS).options(**_dialect(sep, encoding))
     .option("nullValue", "").option("emptyValue", '""').csv(path))


def land_csv_files(df: DataFrame, root: str, file_column: str, sep: str = ",",
                   encoding: str = "UTF-8", keep_file_column: bool = True) -> int:
    """Write one CSV file per value of ``file_column``, at ``root/<value>``.

    Used to reproduce a drop of named files (``customers/2024/20240105/customers_20240105.csv``).
    The rows of one file are written by one task, as a landed file is one object. The column
    itself is kept in the file unless ``keep_file_column`` is false. Returns the number of files
    landed.
    """
    staged = _writable(df, encoding).withColumn(_FILE_KEY, F.col(file_column))
    if not keep_file_column:
        staged = staged.drop(file_column)
    return _land_named(staged.repartition(_write_tasks(df), F.col(_FILE_KEY)), root,
                       lambda w, path: w.options(**_dialect(sep, encoding))
                       .option("nullValue", "").option("emptyValue", '""').csv(path))


def land_lines(lines: DataFrame, root: str, header: str) -> int:
    """Write one UTF-8 text file per ``file`` at ``root/<file>``: ``header``, then its lines.

    ``lines`` has the columns ``file``, ``line`` and, if their order matters, ``place``. Each line
    is written as it is and ends in one line feed. Returns the number of files landed.
    """
    place = F.col("place") if "place" in lines.columns else F.lit(0)
    body = lines.select(F.col("file").alias(_FILE_KEY), F.lit(1).alias("part"),
                        place.alias("place"), "line")
    heads = body.groupBy(_FILE_KEY).agg(F.lit(0).alias("part"), F.min("place").alias("place"),
                                        F.lit(header).alias("line"))
    rows = (heads.union(body).repartition(_write_tasks(lines), F.col(_FILE_KEY))
            .sortWithinPartitions(_FILE_KEY, "part", "place").select(_FILE_KEY, "line"))
    return _land_named(rows, root, lambda w, path: w.option("lineSep", "\n").text(path))


#: Partition column that holds a staged file's final name.
_FILE_KEY = "_landing_file"


def _write_tasks(df: DataFrame) -> int:
    """An explicit task count for named files: adaptive execution would otherwise merge a small
    shuffle into one task that writes every file in turn."""
    return max(df.sparkSession.sparkContext.defaultParallelism, 1) * 2


def _land_named(rows: DataFrame, root: str, write: Callable[[DataFrameWriter, str], None]) -> int:
    """Write ``rows`` into a staging folder, then rename each file to its place under ``root``."""
    spark = rows.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_path = jvm.org.apache.hadoop.fs.Path  # looked up once: each step asks the JVM
    target_root = root.rstrip("/")
    staging = f"{target_root}/_staging-{uuid.uuid4().hex[:12]}"
    write(rows.write.partitionBy(_FILE_KEY), staging)
    stage_path = hadoop_path(staging)
    fs = stage_path.getFileSystem(conf)
    folders = set()

    def move(status) -> int:
        # One landed file: the single part file of its staging folder, renamed into place.
        name = status.getPath().getName()
        if not status.isDirectory() or not name.startswith(f"{_FILE_KEY}="):
            return 0
        relative = unquote(name[len(_FILE_KEY) + 1:])
        if relative.startswith("/") or ".." in relative.split("/"):
            raise ValueError(f"refusing to land outside the raw zone: {relative!r}")
        parts = [s for s in fs.listStatus(status.getPath())
                 if s.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file for {relative!r}, found {len(parts)}")
        target = hadoop_path(f"{target_root}/{relative}")
        folder = relative.rpartition("/")[0]
        if folder not in folders:
            fs.mkdirs(target.getParent())
            folders.add(folder)
        if not fs.rename(parts[0].getPath(), target):
            raise FileExistsError(f"could not land {target}: it exists or cannot be written")
        return 1

    # Renames are metadata operations; a few driver threads overlap their round trips.
    with ThreadPoolExecutor(max_workers=16) as pool:
        landed = sum(pool.map(move, list(fs.listStatus(stage_path))))
    fs.delete(stage_path, True)
    return landed


def with_overrides(schema: T.StructType, overrides: Mapping[str, T.DataType | str] | None
                   ) -> T.StructType:
    """A copy of ``schema`` where the named columns take the given types."""
    if not overrides:
        return schema
    parsed = {k: (T._parse_datatype_string(v) if isinstance(v, str) else v)
              for k, v in overrides.items()}
    unknown = set(parsed) - {f.name for f in schema.fields}
    if unknown:
        raise ValueError(f"type overrides for columns not in the file: {sorted(unknown)}")
    return T.StructType([
        T.StructField(f.name, parsed.get(f.name, f.dataType), True) for f in schema.fields
    ])


def read_csv(spark: SparkSession, path: str | list[str], sep: str = ",", encoding: str = "UTF-8",
             schema: T.StructType | str | None = None,
             overrides: Mapping[str, T.DataType | str] | None = None,
             null_values: Iterable[str] = (), mode: str = "PERMISSIVE",
             multiline: bool = True, **options: str) -> DataFrame:
    """Read CSV with a header in a chosen dialect.

    Without ``schema`` the types are inferred (an extra pass over the files), then ``overrides``
    replace the inferred type of the named columns -- needed for text such as ``0042`` or a
    12-digit stamp that inference would turn into numbers. Only empty fields are null, unless
    ``null_values`` lists more tokens for text columns. ``mode`` is Spark's parse mode:
    ``PERMISSIVE`` (malformed rows become nulls), ``DROPMALFORMED`` or ``FAILFAST``.
    """
    reader = (spark.read.options(**_dialect(sep, encoding)).option("mode", mode)
              .option("multiLine", str(multiline).lower())
              .option("emptyValue", _QUOTED_EMPTY).options(**options))
    if schema is None:
        inferred = reader.option("inferSchema", "true").csv(path).schema
        schema = with_overrides(inferred, overrides)
    elif overrides:
        schema = with_overrides(
            T._parse_datatype_string(schema) if isinstance(schema, str) else schema, overrides)
    df = reader.schema(schema).csv(path)
    tokens = list(null_values)

    def text(c):
        # A quoted empty field is the empty string; listed tokens become null.
        v = F.when(c == _QUOTED_EMPTY, F.lit("")).otherwise(c)
        return F.when(v.isin(tokens), F.lit(None)).otherwise(v) if tokens else v

    return df.select(*[
        text(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType)
        else F.col(f"`{f.name}`") for f in df.schema.fields
    ])


#: Columns that :func:`read_csv_lines` adds.
LINE_COLUMNS = ("bad_record", "reason", "_source_file")


def read_csv_lines(spark: SparkSession, path: str | list[str], schema: T.StructType,
                   sep: str = ",", encoding: str = "UTF-8", **options: str) -> DataFrame:
    """Read CSV files of one record per line, keeping malformed lines instead of cutting them.

    Returns the columns of ``schema`` with ``bad_record``, ``reason`` and ``_source_file``, one row
    per line. A malformed line has null values, its exact text in ``bad_record``, and a reason:

    * ``open_quote``: a quote that the line doesn't close,
    * ``too_many_fields``: more fields than ``schema`` has columns,
    * ``bad_value``: a value that doesn't fit its column's type.

    Missing last fields are null, an empty field is null and ``""`` is the empty text. Empty lines
    and lines that hold the column names are left out. As a line break always ends a record, a
    malformed line changes no other, and large files are read by many tasks.
    """
    line = F.col("value")
    if jvm_encoding(encoding) != "UTF-8":
        line = F.decode(line.cast("binary"), jvm_encoding(encoding))
    lines = (spark.read.option("lineSep", "\n").options(**options).text(path)
             .select(F.regexp_replace(line, "\r$", "").alias("line"),
                     F.col("_metadata.file_path").alias("_source_file")))
    # A doubled quote inside a quoted value closes one quoted part and opens the next.
    plain = F.regexp_replace("line", '"[^"]*"', "")
    width = len(schema.fields)
    found = lines.where(
        (F.col("line") != "")
        & (F.translate(F.ltrim(F.col("line"), F.lit("\ufeff")), '"', "") != sep.join(schema.names))
    ).withColumns({
        "open": F.contains(plain, F.lit('"')),
        "fields": F.length(plain) - F.length(F.replace(plain, F.lit(sep), F.lit(""))) + 1,
    })
    known = F.when(F.col("open"), "open_quote").when(F.col("fields") > width, "too_many_fields")
    # Missing separators are added, so that the parser complains about nothing but values.
    whole = F.concat("line", F.repeat(F.lit(sep), F.greatest(width - F.col("fields"), F.lit(0))))
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parser = _dialect(sep, "UTF-8") | {"header": "false", "mode": "PERMISSIVE",
                                       "emptyValue": _QUOTED_EMPTY,
                                       "columnNameOfCorruptRecord": "_malformed"}
    parsed = found.withColumn("known", known).withColumn(
        "row", F.when(F.col("known").isNull(),
                      F.from_csv(whole, f"{types}, `_malformed` string", parser)))
    reason = F.coalesce("known", F.when(F.col("row._malformed").isNotNull(), "bad_value"))
    checked = parsed.withColumn("reason", reason)
    bad = F.col("reason").isNotNull()

    def value(field: T.StructField) -> Column:
        v = F.col(f"row.`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            v = F.when(v == _QUOTED_EMPTY, F.lit("")).otherwise(v)
        return F.when(~bad, v).alias(field.name)

    return checked.select(*[value(f) for f in schema.fields],
                          F.when(bad, F.col("line")).alias("bad_record"), "reason", "_source_file")
