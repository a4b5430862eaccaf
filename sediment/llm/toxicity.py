"""Score texts for toxicity by weak supervision.

Words and word stems that labelled toxic texts use far more than others become voters. A
generative label model estimates how often each voter fires in toxic and in other texts, and how
voters depend on each other, so that ten spellings of one insult do not count ten times. Its
posterior labels train a linear classifier, which scores every text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sediment.operators.joins import broadcast_if_small

#: Labelled rows that the classifier is fitted on, at most: those with the smallest hashes.
SAMPLE = 12_000
#: Voters at most, and the labelled toxic texts that must use one.
VOTERS, SEEN = 400, 4
#: Letters of a stem; longer words also count as their stems.
STEMS = (4, 5, 6)
#: Correlation from which a voter repeats another within a class.
ALIKE = 0.3
#: Log odds that a given label is right; labels are one more voter.
TRUST = 4.0
ROUNDS, STEPS, PENALTY = 20, 12, 0.3


@dataclass(frozen=True)
class Model:
    """Weights of the voters; a voter that ends in ``*`` is a stem."""

    voters: tuple[str, ...]
    weights: tuple[float, ...]
    bias: float


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents whose labels are never learned from."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 0


def word_features(text: str) -> set[str]:
    """Distinct words of a text, and the stems of the longer ones."""
    words = {w.strip(".,;:!?\"'()#&%$*-") for w in set(text.lower().split())}
    return {w for w in words if w} | {w[:n] + "*" for w in words for n in STEMS if len(w) > n}


def _count_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            counts[int(toxic)].update(word_features(text))
        names = list(counts[0].keys() | counts[1].keys())
        yield pd.DataFrame({"feature": names, "clean": [counts[0][f] for f in names],
                            "toxic": [counts[1][f] for f in names]}).astype(
                                {"clean": "int64", "toxic": "int64"})


@lru_cache(maxsize=2)
def _finder(voters: tuple[str, ...]) -> ahocorasick.Automaton:
    finder = ahocorasick.Automaton()
    for i, voter in enumerate(voters):
        word = voter.rstrip("*")
        old = finder.get(word, (len(word), []))
        finder.add_word(word, (len(word), [*old[1], (i, voter.endswith("*"))]))
    finder.make_automaton()
    return finder


def votes(text: str, voters: tuple[str, ...]) -> set[int]:
    """Places of the voters that fire on a text: whole words, or starts of longer words."""
    if not voters:
        return set()
    text, fired = text.lower(), set()
    for end, (length, found) in _finder(voters).iter(text):
        start = end - length + 1
        if start and text[start - 1].isalnum():
            continue
        more = text[end + 1:end + 2].isalnum()
        fired.update(i for i, stem in found if stem == more)
    return fired


def label_model(fired: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Probability of toxicity of each row of the vote matrix ``fired``.

    Starts from the ``known`` labels, which stay a voter themselves, and alternates between the
    voters' rates in either class and the labels that these imply. A voter's say is divided by how much it repeats the others.
    """
    share = known.astype(float)
    start = share.mean()
    for _ in range(ROUNDS):
        rates = [(w @ fired + 0.01) / (w.sum() + 1) for w in (share, 1 - share)]
        residual = fired - np.outer(share, rates[0]) - np.outer(1 - share, rates[1])
        scale = np.sqrt((residual ** 2).sum(axis=0)) + 1e-9
        alike = (residual / scale).T @ (residual / scale)
        say = 1 / np.maximum(np.where(alike > ALIKE, alike, 0).sum(axis=1), 1)
        hit = say * np.log(rates[0] / rates[1])
        miss = say * np.log((1 - rates[0]) / (1 - rates[1]))
        odds = np.where(known, TRUST, -TRUST) + fired @ (hit - miss) + miss.sum() + np.log(
            start / (1 - start))
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - share).max() < 1e-4:
            break
        share = new
    return share


def linear_weights(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression on labels from 0 to 1, with a small penalty, by Newton's method."""
    weights = np.zeros(rows.shape[1])
    for _ in range(STEPS):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        curve = (rows.T * (p * (1 - p))) @ rows + PENALTY * np.eye(len(weights))
        weights += np.linalg.solve(curve, rows.T @ (labels - p) - PENALTY * weights)
    return weights


def fit(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """A model from ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Only rows outside the held-out fifth are read, ``sample`` of them at most. Null ids, texts or
    labels are left out. Without labels of both kinds every score is the same.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null")
              .where(~held_out(F.col("doc_id")))
              .select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("labelled"), "labelled").limit(sample))
    texts = documents.where("text is not null").select("doc_id", "text").join(
        broadcast_if_small(chosen), F.col("doc_id") == F.col("labelled")).select("text", "toxic")
    totals = {r[0]: r[1] for r in chosen.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return Model((), (), 5.0 if toxic else -5.0)
    lift = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("clean") + 0.5) / clean)
    voters = tuple(r[0] for r in texts.mapInPandas(
        _count_features, "feature string, clean long, toxic long")
        .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.col("toxic") >= SEEN).where(lift > 2)
        .orderBy(F.desc(lift * F.col("toxic")), "feature").limit(VOTERS).collect())

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"],
                                "fired": [sorted(votes(t, voters)) for t in batch["text"]]})

    rows = texts.mapInPandas(vote, "toxic int, fired array<int>").collect()
    fired = np.zeros((len(rows), len(voters)))
    for i, row in enumerate(rows):
        fired[i, row.fired] = 1
    posterior = label_model(fired, np.array([r.toxic for r in rows]))
    weights = linear_weights(np.column_stack([fired, np.ones(len(rows))]), posterior)
    return Model(voters, tuple(weights[:-1].tolist()), float(weights[-1]))


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with ``score``, the probability that ``text`` is toxic.

    Only the text counts. A null text is scored like an empty one. A column ``score`` is replaced;
    other columns and repeated rows are kept.
    """
    def rate(texts: pd.Series) -> pd.Series:
        odds = [model.bias + sum(model.weights[i] for i in votes(t or "", model.voters))
                for t in texts]
        return pd.Series(1 / (1 + np.exp(-np.clip(odds, -30, 30))), dtype="float64")

    return documents.withColumn("score", F.pandas_udf(rate, "double")("text"))
