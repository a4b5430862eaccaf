"""Prepare a text corpus for training: filter, deduplicate, mask and pack.

Each stage takes the session, the documents that the stage before kept, and the folder of the
input tables. ``run`` writes each stage's result as Parquet in the folder that
``spark.checkpoint.dir`` names and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.llm import line_dedup, ngram_join, queries, secrets, toxicity
from sediment.sinks.tables import materialise


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score under 0.5."""
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"))
    return toxicity.score(docs, model).where("score < 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the long lines that at least five of them share."""
    return line_dedup.drop_repeated_lines(docs).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, and all documents without any.

    The document with the smallest ``doc_id`` is kept. Ids may be missing or repeat, so rows are
    linked and kept by a number of their own, which is stored to stay the same.
    """
    rows = materialise(docs.withColumn("__row", F.monotonically_increasing_id()))
    linked = ngram_join.join_similar(rows.select(F.col("__row").alias("doc_id"), "text"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))["__row"]
    kept = (linked.select(F.col("doc_id").alias("__row"), "component_id")
            .join(rows.select("__row", "doc_id"), "__row")
            .groupBy("component_id").agg(first.alias("__row")))
    return rows.join(kept, "__row", "left_semi").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mask."""
    return secrets.mask_secrets(docs).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return queries.pack_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("ngram_join", drop_near_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed corpus made from ``documents.parquet`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
