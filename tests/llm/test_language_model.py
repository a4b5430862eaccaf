"""The language model: counts against a plain version, learning against differences."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sediment.llm import language_model, queries, recurrent


def test_scores_of_a_whole_table(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()
    texts = {i: [*(text or "").encode().lower().split(), b""] for i, text in rows}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = Counter(w for i, words in texts.items() if not held[i] for w in words)
    whole = sum(counts.values())
    found = {r.doc_id: r for r in queries.text_probabilities(spark, sf01).collect()}
    assert found.keys() == texts.keys()
    for i, words in texts.items():
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held[i], len(words), sum(w in counts for w in words), whole)
        base = sum(math.log10((counts[w] + 1) / (whole + len(counts) + 1)) for w in words)
        assert r.base_score == pytest.approx(base, rel=1e-9)
    new = [found[i] for i in texts if held[i]]
    tokens = sum(r.n_tokens for r in new)
    assert sum(r.score for r in new) / tokens > sum(r.base_score for r in new) / tokens + 0.05


def test_scores_of_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COUNTED", 2)
    rows = [(1, "a b A"), (1, "a b A"), (None, "b c"), (2, None), (3, " \t\n")]
    documents = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, score int")
    model = language_model.fit(documents)
    new = spark.createDataFrame([(7, "a c zz"), (7, "a c zz"), (8, None)], "doc_id long, text string")
    found = language_model.score(new, model).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_tokens, r.n_known) for r in found] == [(7, 4, 3), (7, 4, 3), (8, 1, 1)]
    assert found[0].base_score == pytest.approx(math.log10(5 * 2 * 1 * 6 / 18 ** 4))
    assert all(r.score < 0 for r in found)
    empty = language_model.fit(documents.limit(0))
    assert [r.n_known for r in language_model.score(new, empty).collect()] == [1, 1, 1]
    assert language_model.score(new.limit(0), model).collect() == []


def test_probabilities_add_up_and_need_no_neighbours():
    size = recurrent.CLASSES * recurrent.MEMBERS
    weights = recurrent.start_weights(np.arange(size)[::-1] + 1)
    state = np.full((1, recurrent.STATE), 0.3, "f4").repeat(size, axis=0)
    odds = recurrent._log_odds(weights, state, np.arange(size))
    assert np.exp(odds).sum() == pytest.approx(1, abs=1e-4)
    random = np.random.default_rng(1)
    texts = [np.append(random.integers(1, size, n), 0) for n in (0, 1, 15, 16, 17, 100, 3)]
    alone = [recurrent.text_scores(weights, [t])[0] for t in texts]
    assert recurrent.text_scores(weights, texts) == pytest.approx(alone, rel=1e-5)


def test_learning_follows_the_slope():
    """The first step of learning changes each weight against the slope of the loss."""
    weights = recurrent.start_weights(np.full(50, 10))
    ids = np.array([[5, 7, 0, 9], [3, 3, 8, 0]]).T
    before = np.array([[0, 5, 7, 0], [0, 3, 3, 8]]).T
    texts = [np.array([5, 7, 0]), np.array([9]), np.array([3, 3, 8, 0])]
    loss = lambda w: -recurrent.text_scores(w, texts).sum() * np.log(10)
    wide = {name: w.astype("f8") for name, w in weights.items()}
    past = {name: np.full(w.shape, 1e9) for name, w in wide.items()}
    moved = {name: w.copy() for name, w in wide.items()}
    recurrent._learn_window(moved, past, before, ids, np.zeros((2, recurrent.STATE)))
    for name, place in (("state", (2, 3)), ("state", (1, 20)), ("state", (4, 40)), ("input", (5, 3)),
                        ("input", (3, 20)), ("input", (7, 40)), ("class", (3, 0)), ("word", (0, 2, 8))):
        slopes = []
        for change in (1e-4, -1e-4):
            near = {n: w.copy() for n, w in wide.items()}
            near[name][place] += change
            slopes.append(loss(near))
        slope = (slopes[0] - slopes[1]) / 2e-4
        step = (wide[name][place] - moved[name][place]) * np.sqrt(1e9) / recurrent.RATE
        assert step * np.sqrt(ids.size) == pytest.approx(slope, rel=0.02, abs=1e-4)


def test_choices_of_a_long_text_are_scored_together(monkeypatch):
    sizes, plain = [], recurrent._log_odds
    monkeypatch.setattr(recurrent, "_log_odds", lambda weights, states, ids: (
        sizes.append(len(ids)) or plain(weights, states, ids)))
    weights = recurrent.start_weights(np.arange(500)[::-1] + 1)
    long = np.append(np.random.default_rng(2).integers(1, 500, 4000), recurrent.END)
    assert recurrent.text_scores(weights, [long, long[-3:]])[0] < 0
    assert sizes == [4004]


def test_exponentials_are_close():
    """Where scores of a trained network lie, and far outside for gates."""
    random = np.random.default_rng(3)
    states, weights = random.uniform(-1, 1, (500, recurrent.STATE)), random.normal(0, 0.4, (recurrent.STATE, 64))
    flat = np.column_stack([states, np.ones(500)])
    found = recurrent._raised(flat, recurrent._layers(weights)) / 1.5 ** 2 ** recurrent.SQUARED
    assert found == pytest.approx(np.exp(states @ weights), rel=2e-5)
    x = np.array([-50, -20, -3, 0, 0.5, 8, 50, 1000], "f4")
    assert recurrent._sigmoid(x) == pytest.approx(1 / (1 + np.exp(-x.astype("f8"))), abs=2e-6)


def test_words_end_with_an_empty_one():
    texts = ["  A b\tc\x0b d\n", "", " \n", "É x", "\x1c a B"]
    assert language_model.words_of(pa.array(texts)).to_pylist() == [
        [*text.encode().lower().split(), b""] for text in texts]
