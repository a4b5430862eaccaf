"""The corpus operators applied to a folder of Parquet tables.

Each function takes the session and the folder that holds ``documents.parquet``,
``embeddings.parquet``, ``pages.parquet`` and ``labels.parquet``, and runs one operator over the
whole table. Texts and token ids are returned as digests, so results stay small and comparable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.llm import (
    bpe,
    conversation_repair,
    language_model,
    line_dedup,
    ngram_join,
    packing,
    phrases,
    secrets,
    toxicity,
    url_rules,
    vector_dedup,
    vector_search,
)
from sediment.sinks.tables import materialise

#: Hosts with the start of a path, and what to do with their pages.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: The id that ends a document in packed sequences.
END_ID = 2


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by word 5-gram Jaccard similarity of 0.8 or more, with their groups."""
    return ngram_join.join_similar(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches by integer inner product for every fiftieth vector."""
    # Rounding down turns NaN and infinity into whole numbers, so they are looked for before it.
    usable = vector_search.usable(F.col("embedding"))
    vectors = _table(spark, data_dir, "embeddings").where(usable).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
        .alias("vector"))
    return vector_search.top_matches(vectors.where("vec_id % 50 = 0"), vectors, 5)


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path and verdict of every page's URL under :data:`URL_RULES`."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, url_rules.rule_list(spark, URL_RULES)).select(
        "page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from labels outside the held-out fifth."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(documents, _table(spark, data_dir, "labels"))
    return toxicity.score(documents, model).select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def line_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that many documents repeat, as a digest."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(documents).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, and their places."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"] < secrets.BASE)
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long")
              .alias(f"n_{secrets.KINDS[k]}") for k in range(secrets.BASE)]
    return found.select("doc_id", *counts,
                        F.sha2(secrets.span_list(base), 256).alias("base_sha256"),
                        secrets.span_list(F.col("secrets")).alias("spans"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    return pack_tokens(_table(spark, data_dir, "documents"))


def pack_tokens(documents: DataFrame) -> DataFrame:
    """The pieces of ``documents`` in sequences, without their ids."""
    pieces = materialise(packing.token_pieces(
        documents, tokenizer_file("word_bpe_49k.json"), END_ID, with_ids=False))
    return packing.pack(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                                       "sequence_id", "offset")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    return bpe.encode_documents(_table(spark, data_dir, "documents"),
                                tokenizer_file("byte_bpe_50k.json"), decode=True).select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors linked by cosine similarity of 0.9 or more, with their groups."""
    return vector_dedup.link_vectors(_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector")))


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words most belong together."""
    return phrases.collocations(_table(spark, data_dir, "documents"), 2000)


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from the six sevenths not held out."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = language_model.fit(documents.where(~held_out))
    return language_model.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: turns and targets, as digests."""
    from sediment.llm import chat

    read = chat.read_turns(windows)
    turns = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    parts = F.struct("window", F.size("turns").alias("n"), turns.alias("turns"),
                     F.array_join("targets", "").alias("targets"))
    joined = lambda name: F.array_join(F.transform("parts", lambda p: p[name]), "")
    return (read.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(parts)).alias("parts"),
        F.sum(F.length("formatted")).alias("formatted_chars"))
        .select("conv_id",
                F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["n"]).alias("n_turns"),
                F.sha2(joined("turns"), 256).alias("turns_sha256"),
                F.length(joined("targets")).cast("long").alias("loss_chars"),
                F.sha2(joined("targets"), 256).alias("loss_sha256"), "formatted_chars"))


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns of each of ``conversations``.

    ``turns`` has conv_id, turn, role and text; a conversation without any has no faults.
    """
    judged = materialise(conversation_repair.judge_turns(turns))
    audits = conversation_repair.audit_conversations(judged)
    repaired = conversation_repair.repair_turns(judged, audits)
    line = F.struct("at", F.concat("role", F.lit(":"), "text").alias("line"))
    texts = repaired.groupBy("conv_id").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(line)), lambda t: t["line"]), "\n").alias("text"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (conversations.select("conv_id").distinct().join(audits, "conv_id", "left")
            .join(texts, "conv_id", "left")
            .select("conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.sha2(F.coalesce("text", F.lit("")), 256).alias("repaired_sha256")))
