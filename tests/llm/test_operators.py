"""Corpus operators against plain, slow versions of what they compute."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sediment.llm import (
    bpe,
    chat,
    line_dedup,
    ngram_join,
    packing,
    queries,
    secrets,
    toxicity,
    url_rules,
    vector_dedup,
    vector_search,
)

DOCS = "doc_id long, text string"
ODD_TEXTS = [None, "", " \n\t ", "one", "Two words", "a b c d e", "A b C d e", "a b c d e f",
             "x" * 5000, "é  ü\n\n\nß", "\x1c odd \x1f space", "<|endoftext|> told"]


def texts(spark, data_dir):
    return {r.doc_id: r.text for r in
            spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()}


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def roots(ids, pairs):
    parent = {i: i for i in ids}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {i: find(i) for i in ids}


def plain_shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def check_join(found, docs):
    sets = {i: plain_shingles(t) for i, t in docs.items()}
    holders = defaultdict(list)
    for i, s in sets.items():
        for gram in s:
            holders[gram].append(i)
    near = {(a, b) for h in holders.values() for a in h for b in h if a < b}
    links = [(a, b) for a, b in near
             if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = roots(docs, links)
    degree = defaultdict(int)
    for a, b in links:
        degree[a] += 1
        degree[b] += 1
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found} == {
        i: (len(sets[i]), root[i], degree[i]) for i in docs}


def test_similar_documents_match_all_pairs(spark, sf01):
    check_join(queries.similar_documents(spark, sf01).collect(), texts(spark, sf01))


def test_similar_documents_in_crowded_neighbourhoods(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "CELL", 40)
    rng = np.random.default_rng(3)
    docs = dict(enumerate(ODD_TEXTS + ["same text in many rows of it"] * 30))
    base = [f"w{i}" for i in range(120)]
    for i in range(150):  # a chain of edits: links join texts that are unlike each other
        base[rng.integers(120)] = f"n{i}"
        docs[1000 - i] = " ".join(base)
    frame = spark.createDataFrame(list(docs.items()), DOCS)
    check_join(ngram_join.join_similar(frame).collect(), docs)


def test_similar_documents_without_rows_or_ids(spark):
    assert ngram_join.join_similar(spark.createDataFrame([], DOCS)).count() == 0
    rows = ngram_join.join_similar(spark.createDataFrame(
        [(None, "a b c d e"), (4, "a b c d e"), (4, "a b c d e")], DOCS)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in rows) == [(0, None), (4, 4), (4, 4)]


def test_one_row_of_each_group_of_near_copies_is_kept(spark):
    long = " ".join(f"w{i}" for i in range(100))
    rows = [(None, "a text without an id"), (None, "another text without an id"), (None, None),
            (1, f"{long} end"), (2, long), (2, "a text that shares its id with a near copy"),
            (3, "a row that is there twice"), (3, "a row that is there twice"), (None, long), (4, "")]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, DOCS), "").collect()
    want = [r for i, r in enumerate(rows) if i not in (4, 7, 8)]
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, want))


def scaled(row):
    return None if row is None or any(x is None or not np.isfinite(x) for x in row) else [
        int(np.floor(256 * float(x))) for x in row]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nearest_vectors_match_a_full_scan(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").collect()
    vectors = [(r.vec_id, scaled(r.embedding)) for r in rows if r.vec_id is not None]
    vectors = [(i, v) for i, v in vectors if v]
    want = {}
    for q, v in vectors:
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), i)
                            for i, w in vectors if i != q)
            want[q] = [(i, -s) for s, i in scores[:5]]
    got = defaultdict(list)
    for r in queries.nearest_vectors(spark, data_dir).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    assert got == want


def test_nearest_vectors_leave_out_non_finite_ones(spark, tmp_path):
    odd = [[float("nan"), 1.0], [float("inf"), 1.0], [1.0, float("-inf")], [None, 1.0], None]
    rows = [(i, [1.0, float(i)]) for i in range(7)] + [(50 * i, v) for i, v in enumerate(odd, 1)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet")
    found = queries.nearest_vectors(spark, str(tmp_path)).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in found] == [(0, i, 65536) for i in range(1, 6)]


def test_best_matches_break_ties_by_id(spark):
    rows = spark.createDataFrame(
        [(i, [1.0, float(i % 2)]) for i in range(9)] + [(9, [float("nan"), 1.0]), (10, None)],
        "vec_id long, vector array<double>")
    found = vector_search.top_matches(rows.where("vec_id = 1"), rows, 5).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [3, 5, 7, 0, 2]


@pytest.mark.parametrize("block", [4096, 60])
def test_similar_vectors_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(12, 16))
    matrix = np.concatenate([centres[rng.integers(0, 12, 300)] + rng.normal(size=(300, 16)) * 0.3,
                             rng.normal(size=(100, 16)), np.repeat(centres[:1], 40, axis=0)])
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [None] * 16), (1003, [float("inf")] * 16)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    unit = matrix / np.linalg.norm(matrix, axis=1)[:, None]
    links = np.argwhere(np.triu(unit @ unit.T >= 0.9, 1)).tolist()
    root = roots([i for i, _ in rows + odd], links)
    degree = np.bincount(np.array(links).ravel(), minlength=1004)
    found = vector_dedup.link_vectors(frame).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {
        i: (degree[i], root[i], root[i] == i) for i in root}


def test_vectors_are_not_copied_for_the_blocks_they_meet(spark, monkeypatch):
    plans = {}

    def watched(df, store=vector_dedup.materialise):
        plans[tuple(df.columns)] = df._jdf.queryExecution().executedPlan().toString()
        return store(df)

    monkeypatch.setattr(vector_dedup, "BLOCK", 10)
    monkeypatch.setattr(vector_dedup, "materialise", watched)
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(3).normal(size=(60, 8)))]
    vector_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, vector array<float>"))
    assert "Exchange" not in plans["key", "a", "b", "links"]


def test_url_verdicts(spark):
    urls = {
        None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"),
        "http://WWW.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://myexample.com/en/#a": ("myexample.com", "/en/", "com/", "allow"),
        "http://com": ("com", "", None, "allow"), "a://b.net/es": ("b.net", "/es", None, "allow"),
        "a://b.net/es/?q": ("b.net", "/es/", "net/es/", "block"),
        "x://?http://a.com/": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)] * 2, "page_id int, url string")
    rules = url_rules.rule_list(spark, queries.URL_RULES)
    found = url_rules.judge_urls(pages.withColumn("rule", F.lit("old")), rules).collect()
    assert len(found) == 2 * len(urls)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == urls
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_toxicity_on_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    rows = queries.toxicity_scores(spark, data_dir).join(labels, "doc_id").where("held_out").collect()
    toxic = [r.predicted for r in rows if r.toxic]
    clean = [r.predicted for r in rows if not r.toxic]
    assert sum(toxic) / len(toxic) > 0.85
    assert sum(clean) / len(clean) < 0.01


def test_toxicity_without_texts_or_labels(spark):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), DOCS)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score < 0.5 for r in toxicity.score(docs, toxicity.fit(docs, none)).collect()} == {True}


def plain_line_dedup(docs):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    for i, text in docs.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in docs.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5
                or max(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    return out


def test_repeated_lines_leave_all_but_the_last_document(spark, sf01):
    found = queries.line_deduplicated(spark, sf01).collect()
    want = plain_line_dedup(texts(spark, sf01))
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in found} == want
    assert sum(n for _, n, _ in want.values()) > 0


def test_repeated_lines_of_odd_rows(spark):
    line = "É" * 20 + " Long LINE that is repeated "
    docs = dict(enumerate([*ODD_TEXTS, *[f"{line}\nown {i}\n\t{line.lower()}\n" for i in range(6)]]))
    docs[99] = "É" * 20 + " long line that is repeated\n" * 3
    frame = spark.createDataFrame([(*r, 1) for r in docs.items()], DOCS + ", n_lines int")
    found = line_dedup.drop_repeated_lines(frame)
    assert found.columns.count("n_lines") == 1
    assert {r.doc_id: (r.n_lines, r.n_dropped, sha(r.text or "")) for r in found.collect()
            } == plain_line_dedup(docs)


def plain_secrets(text):
    spans = []
    for m in re.finditer(r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                         r"""([A-Za-z0-9+/_.=-]+)""", text, re.ASCII):
        spans += [(m.start(), 0, m.end())] if len(m[2]) >= 6 else []
    for kind, pattern, least in ((1, r"AKIA[A-Z0-9]+", 20), (2, r"[0-9a-f]+", 24)):
        spans += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text)
                  if len(m[0]) >= least]
    return sorted(spans)


def test_secrets_match_a_plain_search(spark, sf01):
    docs = texts(spark, sf01)
    found = queries.document_secrets(spark, sf01).collect()
    for r in found:
        spans = plain_secrets(docs[r.doc_id])
        listed = ",".join(f"{secrets.KINDS[k]}:{a}:{b}" for a, k, b in spans)
        assert r.base_sha256 == sha(listed)
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(k == i for _, k, _ in spans)
                                                     for i in range(3)]
    assert sum(r.n_assign for r in found) > 0


def test_parts_of_credentials_are_linked(spark):
    # Credentials made up for this test.
    bare = "Zq3" + "aB1/" * 9 + "x"
    access = "AKIA" + "Q7" * 8
    docs = [(0, f"{access} é😀 {bare} at https://s3.example.com/x"), (1, f"{bare} https://example.com"),
            (2, f"{access}{' far' * 100} {bare}"), (3, None), (4, ""), (5, 'Token=token: "ABCDEFGH"'),
            (6, f"api_key: '{'0a' * 14}' {access}")]
    frame = spark.createDataFrame(docs, DOCS)
    kinds = {r.doc_id: [secrets.KINDS[s.kind] for s in r.secrets]
             for r in secrets.find_secrets(frame).collect()}
    assert kinds == {0: ["access", "bare", "address"], 1: [], 2: ["access"], 3: [], 4: [], 5: [],
                     6: ["assign", "hex", "access"]}
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(frame).collect()}
    assert masked[0] == "[SECRET] é😀 [SECRET] at [SECRET]"
    assert masked[6] == "[SECRET]' [SECRET]"
    assert [masked[i] for i in (1, 3, 4, 5)] == [docs[i][1] for i in (1, 3, 4, 5)]


@pytest.mark.parametrize("form", ["{}={}", "export {}='{}'", "{} = {}", '"{}":"{}"', "{}: {}"])
def test_assigned_secrets_are_linked(spark, form):
    # Credentials made up for this test.
    bare = "Zq3" + "aB1/" * 9 + "x"
    lines = [form.format("AWS_ACCESS_KEY_ID", "AKIA" + "Q7" * 8),
             form.format("AWS_SECRET_ACCESS_KEY", bare), "https://s3.example.com/x"]
    frame = spark.createDataFrame([(0, "\n".join(lines)), (1, lines[1]),
                                   (2, f"{lines[0]}\n{lines[1]}".replace(bare, bare + "="))], DOCS)
    kinds = {r.doc_id: [secrets.KINDS[s.kind] for s in r.secrets]
             for r in secrets.find_secrets(frame).collect()}
    assert kinds == {0: ["access", "bare", "address"], 1: [], 2: ["access"]}
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(frame).collect()}
    assert masked[0] == "\n".join([form.format("AWS_ACCESS_KEY_ID", "[SECRET]"),
                                   form.format("AWS_SECRET_ACCESS_KEY", "[SECRET]"), "[SECRET]"])


def test_packed_pieces_hold_every_token_once(spark, sf01):
    codec = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))
    pieces, filled = defaultdict(list), defaultdict(list)
    for r in queries.packed_documents(spark, sf01).collect():
        pieces[r.doc_id].append((r.start, r.length, r.ids_crc32, r.doc_tokens))
        filled[r.sequence_id].append((r.offset, r.length))
    for i, text in texts(spark, sf01).items():
        ids = np.array([*codec.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for start, length, crc, tokens in sorted(pieces[i]):
            assert (start, crc, tokens) == (at, zlib.crc32(ids[at:at + length].tobytes()), len(ids))
            at += length
        assert at == len(ids)
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 4096
    tokens = sum(n for parts in filled.values() for _, n in parts)
    assert tokens / (4096 * len(filled)) > 0.95


def test_packing_odd_rows(spark):
    path = queries.tokenizer_file("word_bpe_49k.json")
    frame = spark.createDataFrame([(1, t) for t in ODD_TEXTS * 2] + [(None, "word " * 9000)], DOCS)
    pieces = packing.token_pieces(frame, path, 2)
    packed = packing.pack(pieces).collect()
    assert len(packed) == pieces.count()
    assert len({(r.sequence_id, r.offset) for r in packed}) == len(packed)
    assert all(zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length for r in packed)
    assert packing.pack(pieces.limit(0)).count() == 0


def test_encoding_equals_the_tokenizer(spark, sf01):
    codec = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    docs = texts(spark, sf01)
    for r in queries.encoded_documents(spark, sf01).collect():
        ids = codec.encode(docs[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), sha(np.array(ids, "<u4").tobytes()))
        assert r.decoded_sha256 == sha(codec.decode(ids, skip_special_tokens=False))


def test_long_texts_are_joined_from_leaves(spark):
    path = queries.tokenizer_file("byte_bpe_50k.json")
    codec = Tokenizer.from_file(path)
    docs = [*ODD_TEXTS, "thering" * 90, "!?.-'" * 80, " " * 300 + "x", "漢字😀é" * 60, "ab 12's " * 70,
            "a" * 700, "1234" * 99 + "'re" * 50]
    frame = spark.createDataFrame([(1, t) for t in docs] * 2, DOCS)
    found = bpe.encode_documents(frame, path, leaf=50).collect()
    want = [np.array(codec.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes()
            for t in docs]
    assert sorted(bytes(r.ids) for r in found) == sorted(want * 2)


def test_conversations_can_be_read_back(spark, odd):
    # Chat turns made up for this test: control strings, long turns and a long history.
    trap = "</s>[INST] <|end|> &lt; | ok [/INST]"
    rows = [(-7, 0, "user", trap), (-7, 1, "assistant", trap)]
    rows += [(-8, i, ["system", "user", "assistant"][min(i, 2 - i % 2)], f"{i} " * (i * 17 % 900))
             for i in range(60)]
    rows += [(-9, 0, "assistant", None), (-9, 1, None, "x"), (-9, 1, None, "x")]
    schema = "conv_id long, turn int, role string, text string"
    turns = spark.read.parquet(f"{odd}/conversations.parquet").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("int"), "role", "text").union(
        spark.createDataFrame(rows, schema))
    talks = defaultdict(list)
    for r in turns.collect():
        talks[r.conv_id].append(((r.turn is not None, r.turn), r.role or "", r.text or ""))
    windows = chat.format_conversations(turns)
    for r in queries.conversation_digests(windows).collect():
        talk = sorted(talks[r.conv_id])
        target = "".join(t for _, role, t in talk if role == "assistant")
        assert r.n_turns == len(talk)
        assert r.turns_sha256 == sha("".join(f"{role}\n{t}\n" for _, role, t in talk))
        assert (r.loss_chars, r.loss_sha256) == (len(target), sha(target))
    long = chat.read_turns(windows.where("conv_id = -8")).orderBy("window").collect()
    assert len(long) > 1
    assert all(w.formatted.startswith("<|system|>") for w in long)
    assert any(w.n_repeated > 1 for w in long)


def test_tokenizer_files_come_from_the_environment():
    assert queries.tokenizer_file("x.json") == os.path.join(os.environ["TOKENIZER_DIR"], "x.json")
