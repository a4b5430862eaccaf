"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from sediment.llm import phrases


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_collocations(rows, top, least):
    """What :func:`phrases.collocations` returns, from dictionaries of all phrases."""
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i:i + size])] += 1
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        kept = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        around = Counter()
        for p, c in kept.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    around[p[i:i + size]] = max(around[p[i:i + size]], c)
        rows = []
        for p, a in kept.items():
            if 100 * around[p] >= 80 * a:
                continue
            score, _, left, right = min(
                (2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]])
                for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, n, -score)
                for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def check(spark, documents, rows, top, least):
    found = phrases.collocations(documents, top, least=least).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, top, least)
    return len(found)


@pytest.mark.parametrize("folder,least", [("sf001", 4), ("odd", 4)])
def test_phrases_of_whole_tables(spark, request, monkeypatch, folder, least):
    # Small tasks, so that many phrases reach across their edges.
    monkeypatch.setattr(phrases, "TASK_ROWS", 5_000)
    path = request.getfixturevalue(folder)
    documents = spark.read.parquet(f"{path}/documents.parquet")
    rows = [tuple(r) for r in documents.select("lang", "text").collect()]
    assert check(spark, documents, rows, 300, least) > 300


def test_phrases_of_odd_rows(spark):
    rows = [("en", "New York, new york NEW\tYORK"), ("en", None), ("en", ""), (None, "a a a a a a"),
            ("und", "a a"), ("x", " \t.,;"), ("en", "n\0w n\0w\vn\0w n\x01w"), ("é", "É É É É"),
            ("en", "a\x01 b a b a\x01 b a b a c")] * 2
    documents = spark.createDataFrame([(*r, 1, 2) for r in rows],
                                      "lang string, text string, n int, score int")
    assert check(spark, documents, rows, 5, 2) > 5
    assert phrases.collocations(documents.where("lang is null and lang = ''"), 5).collect() == []


def test_suffixes_reach_across_blocks(monkeypatch):
    texts = ["a b c d e. f g", "", "a b c d e"] * 3
    every = np.full(1 << phrases.SLOT_BITS - 3, 255, "u1")
    whole = sum(phrases.suffix_counts(texts, every), Counter())
    monkeypatch.setattr(phrases, "BLOCK", 3)
    assert sum(phrases.suffix_counts(texts, every), Counter()) == whole
    assert whole[b"b\0c\0d\0e"] == 6 and whole[b"f\0g"] == 3
    alone = sum(phrases.suffix_counts(texts, every * 0), Counter())
    assert alone == Counter({b"f": 3, b"g": 3} | dict.fromkeys([b"a", b"b", b"c", b"d", b"e"], 6))
