"""Score texts with a language model that is learned from the corpus.

Words are counted over all texts to learn from. The most frequent ones are words of a recurrent
network (:mod:`sediment.llm.recurrent`); all others are one event of the network, shared out by
their counts. Many tasks train a copy of the network side by side, each on the texts it reads;
their weights are averaged after every round, and each text is read in one of the rounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sediment.llm import recurrent
from sediment.sinks.tables import materialise

#: Words whose counts every task holds, at most; those of other words are joined.
COUNTED = 200_000
#: Rounds of learning, and copies of the network at most.
ROUNDS, COPIES = 5, 1024
#: Parts in which weights are averaged.
PARTS = 16
#: Texts whose words are looked up together.
TOGETHER = 2000


@dataclass(frozen=True)
class Model:
    """A trained network with the words it was made from.

    ``counts`` (word, c) is a stored table of all words; the empty word is the end of a text.
    ``words`` has that one and then the most frequent ones in order, ``often`` the counts of those.
    """

    counts: DataFrame
    tokens: int
    distinct: int
    ends: int
    words: Broadcast
    often: np.ndarray
    weights: recurrent.Weights

    @property
    def named(self) -> int:
        """How many words have an id of their own in the network."""
        return min(len(self.often), recurrent.CLASSES * recurrent.MEMBERS - 2)

    @property
    def rare(self) -> int:
        """Occurrences of all other words."""
        return self.tokens - self.ends - int(self.often[:self.named].sum())


def words_of(texts: pa.Array) -> pa.ListArray:
    """Words of each text between white space, ``A-Z`` in lower case; the empty one ends it."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(texts, "", " "))
    return pc.ascii_split_whitespace(texts).cast(pa.list_(pa.binary()))


def count_words(documents: DataFrame) -> DataFrame:
    """(word, c) for all words of ``documents`` (text), the empty one for the ends of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = words_of(batch["text"]).flatten().value_counts().flatten()
            yield pa.RecordBatch.from_arrays([words, counts], ["word", "c"])

    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(count, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))


def _looked_up(batch: pa.RecordBatch, words: pa.Array) -> Iterator[tuple[pa.ListArray, np.ndarray]]:
    """Words of some texts after others, with their places in ``words``, or -1."""
    for start in range(0, len(batch), TOGETHER):
        found = words_of(batch["text"].slice(start, TOGETHER))
        yield found, pc.fill_null(pc.index_in(found.flatten(), words), -1).to_numpy()


def _network_ids(places: np.ndarray, named: int) -> np.ndarray:
    """Ids in the network of words at ``places``, where the end of a text is first."""
    ids = places + (places > 0)
    ids[(places < 0) | (places > named)] = recurrent.RARE
    return ids


def frequent_words(counts: DataFrame, most: int) -> pd.DataFrame:
    """The rows of ``counts`` (word, c) above the lowest count that leaves at most ``most`` words.

    Counts are compared in steps of 4%, so only a few hundred sums and the words come here.
    """
    level = F.floor(F.log2("c") * 16)
    sizes = dict(counts.groupBy(level).count().collect())
    lowest, left = float("inf"), most
    for step in sorted(sizes, reverse=True):
        left -= sizes[step]
        if left < 0:
            break
        lowest = step
    return counts.where(level >= lowest).toPandas().sort_values(
        ["c", "word"], ascending=[False, True], ignore_index=True)


def fit(documents: DataFrame, rounds: int = ROUNDS) -> Model:
    """A model of all texts in ``documents`` (doc_id, text); a null text is empty."""
    counts = materialise(count_words(documents))
    number = lambda c: F.coalesce(F.sum(c), F.lit(0))
    is_end = F.octet_length("word") == 0
    tokens, distinct, ends = counts.agg(
        number("c"), F.count("*"), number(F.when(is_end, F.col("c")))).first()
    top = frequent_words(counts.where(~is_end), COUNTED)
    words = documents.sparkSession.sparkContext.broadcast(
        pa.array([b"", *map(bytes, top["word"])], pa.binary()))
    model = Model(counts, tokens, distinct, ends, words, top["c"].to_numpy("int64"), {})
    weights = recurrent.start_weights(
        np.concatenate([[ends, model.rare], model.often[:model.named]]))

    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"),
                             F.pmod(F.xxhash64("doc_id", "text"), F.lit(rounds)).alias("round"))
    for i in range(rounds):
        weights = _train(texts.where(F.col("round") == i), words, model.named, weights)
    return replace(model, weights=weights)


def _train(texts: DataFrame, words: Broadcast, named: int, weights: recurrent.Weights
           ) -> recurrent.Weights:
    """The average of the networks that tasks make from ``weights`` with the texts they read."""
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = words.value[:named + 1]
        own = {name: w.copy() for name, w in weights.items()}
        read = recurrent.learn(own, (_network_ids(places, named) for batch in batches
                                     for _, places in _looked_up(batch, known)))
        parts = np.array_split(recurrent.to_vector(own), PARTS)
        if read:
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(PARTS), pa.int32()), pa.array([float(read)] * PARTS),
                 pa.array([p.tobytes() for p in parts])], ["part", "read", "weights"])

    def average(rows: pd.DataFrame) -> pd.DataFrame:
        made = np.stack([np.frombuffer(w, "f4") for w in rows["weights"]])
        mean = np.average(made, axis=0, weights=rows["read"]).astype("f4")
        return pd.DataFrame({"part": rows["part"][:1], "weights": [mean.tobytes()]})

    parts = (texts.select("text").coalesce(COPIES)
             .mapInArrow(train, "part int, read double, weights binary")
             .groupBy("part").applyInPandas(average, "part int, weights binary"))
    found = {r["part"]: np.frombuffer(r["weights"], "f4") for r in parts.collect()}
    if not found:
        return weights
    return recurrent.from_vector(np.concatenate([found[i] for i in range(PARTS)]), weights)


def score(documents: DataFrame, model: Model) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of every row of ``documents``.

    Scores are log10 probabilities of the whole text and its end: ``base_score`` from the counts of
    words alone, ``score`` from the network. ``n_known`` tokens occur in the texts learned from. A
    null text is empty. Repeated rows and null ids are kept, other columns are not.
    """
    words, weights, named, often = model.words, model.weights, model.named, model.often
    # Every count is taken one higher, and one unknown word is allowed for.
    whole = np.log10(model.tokens + model.distinct + 1)
    others = np.log10(model.rare + max(model.distinct - 1 - named, 0) + 1)
    logs = np.log10(np.concatenate([[model.ends], often, [0]]) + 1)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, parts = [], []
            for found, places in _looked_up(batch, words.value):
                sizes = found.value_lengths().to_numpy()
                text = np.repeat(np.arange(len(sizes)), sizes)
                total = lambda values: np.bincount(text, values, len(sizes))
                ids = _network_ids(places, named).astype("u2")
                texts += np.split(ids, np.cumsum(sizes)[:-1])
                # The last one, for words that are not there, is 0.
                log, new, rare = logs[places], places < 0, ids == recurrent.RARE
                unknown = total(new).astype("i8")
                rest = pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *unknown]), pa.int32()), found.flatten().filter(pa.array(new)))
                parts.append(pa.RecordBatch.from_pydict({
                    "n_tokens": sizes.astype("i8"), "n_known": sizes - unknown,
                    "base_score": total(log) - sizes * whole,
                    "score": total(log * rare) - total(rare) * others, "rest": rest}))
            scores = recurrent.text_scores(weights, texts)
            for i, part in enumerate(parts):
                start = i * TOGETHER
                score = pc.add(part["score"], pa.array(scores[start:start + len(part)]))
                yield pa.RecordBatch.from_arrays(
                    [batch["row"].slice(start, len(part)), batch["doc_id"].slice(start, len(part)),
                     part["n_tokens"], part["n_known"], part["base_score"], score, part["rest"]],
                    ["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "rest"])

    rows = documents.select(F.monotonically_increasing_id().alias("row"),
                            F.col("doc_id").cast("long").alias("doc_id"),
                            F.coalesce("text", F.lit("")).alias("text"))
    # Stored, so that row numbers stay the same.
    rated = materialise(rows.mapInArrow(
        rate, "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, "
        "rest array<binary>"))
    seldom = model.counts.where(F.octet_length("word") > 0)
    more = (rated.select("row", F.explode("rest").alias("word")).join(seldom, "word")
            .groupBy("row").agg(F.count("*").alias("known"),
                                F.sum(F.log10(F.col("c") + 1)).alias("more")))
    known, log = (F.coalesce(c, F.lit(0)) for c in ("known", "more"))
    return rated.drop("rest").join(more, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + known).alias("n_known"),
        (F.col("base_score") + log).alias("base_score"), (F.col("score") + log).alias("score"))
