"""Drop lines that many documents repeat.

Lines are compared by a key: the line without white space at both ends and with ``A-Z`` in lower
case. A key of at least ``min_chars`` code points that occurs in at least ``min_docs`` documents
loses all its lines except those in the largest ``doc_id`` that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
MIN_CHARS = 40
MIN_DOCS = 5


def line_key(line: str) -> bytes:
    """The normalised line as UTF-8; lower-casing bytes changes only ``A-Z``."""
    return line.strip(SPACE).encode().lower()


def _line_hashes(min_chars: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text_hash, text in batch.itertuples(index=False):
                at: dict[bytes, list[int]] = {}
                for i, line in enumerate(text.split("\n")):
                    if len(line) >= min_chars and len(line.strip(SPACE)) >= min_chars:
                        at.setdefault(xxhash.xxh3_128_digest(line_key(line)), []).append(i)
                rows += [(doc_id, text_hash, key, places) for key, places in at.items()]
            yield pd.DataFrame(rows, columns=["doc_id", "text_hash", "line", "places"])
    return run


def repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS
                   ) -> DataFrame:
    """Positions of the lines to drop: one row per text with (doc_id, text_hash, drop)."""
    texts = documents.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    lines = texts.mapInPandas(
        _line_hashes(min_chars),
        "doc_id long, text_hash long, line binary, places array<int>")
    common = (lines.groupBy("line", "doc_id").agg(F.lit(1).alias("one"))
              .groupBy("line").agg(F.count("one").alias("docs"), F.max("doc_id").alias("keeper"))
              .where(F.col("docs") >= min_docs).select("line", "keeper"))
    return (lines.join(common, "line").where("doc_id <> keeper")
            .groupBy("doc_id", "text_hash")
            .agg(F.flatten(F.collect_list("places")).alias("drop")))


def drop_repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS,
                        min_docs: int = MIN_DOCS) -> DataFrame:
    """``documents`` (doc_id, text, any other columns) with repeated lines removed from ``text``.

    Adds ``n_lines`` (before dropping) and ``n_dropped``, replacing columns of those names. The
    remaining lines keep their order. A null text stays null and counts as one empty line. Rows
    with a null ``doc_id`` are returned unchanged and count for no line; rows that repeat a
    ``doc_id`` count as one document.
    """
    drops = repeated_lines(documents, min_chars, min_docs).withColumnsRenamed(
        {"doc_id": "__doc_id", "text_hash": "__text_hash", "drop": "__drop"})
    joined = documents.withColumn("__hash", F.xxhash64("text")).join(
        drops, (F.col("doc_id") == F.col("__doc_id")) & (F.col("__hash") == F.col("__text_hash")),
        "left")
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)

    def without_dropped(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__drop"))
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    # As the argument of a function the lines are split once, not for every line that stays.
    text = F.when(F.col("__drop").isNull(), F.col("text")).otherwise(
        F.get(F.transform(F.array(lines), without_dropped), F.lit(0)))
    return joined.withColumns({
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.coalesce(F.size(F.array_distinct("__drop")), F.lit(0)).cast("long"),
        "text": text,
    }).drop("__hash", "__doc_id", "__text_hash", "__drop")
