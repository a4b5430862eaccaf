"""Encode texts to byte-pair token ids and decode them again.

Short texts are encoded where they are. A long text is cut into leaves that many tasks encode at
once, and its leaves are joined as a tree. Cuts before white space or between the tokenizer's own
splits need no mending. Where a stretch has no split, it is cut in half wherever that falls; the
join then encodes a growing window around the cut anew until the window's first and last tokens
are those that both sides already had. From there on both sides' tokens stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sediment.llm.words import PIECE, UNSURE, PieceEncoder, encoder

#: Code points of a leaf, at most.
LEAF = 32_768
#: Tokens taken from either side of a cut at first.
WINDOW = 8


def halves(start: int, end: int, leaf: int) -> list[tuple[int, int]]:
    """``start`` to ``end`` cut in half until no part is longer than ``leaf``."""
    if end - start <= leaf:
        return [(start, end)]
    middle = (start + end) // 2
    return halves(start, middle, leaf) + halves(middle, end, leaf)


def leaves(text: str, codec: PieceEncoder, leaf: int = LEAF) -> list[tuple[str, bool]]:
    """Parts of ``text`` and whether each continues an unsplit stretch of the part before."""
    special = [t.content for t in codec.tokenizer.get_added_tokens_decoder().values()]
    if UNSURE.search(text):
        return [(text, False)]
    spans: list[tuple[int, int]] = []
    for piece in PIECE.finditer(text):
        start, end = piece.span()
        if end - start <= leaf or any(s in piece[0] for s in special):
            spans.append((start, end))
        else:
            splits = codec.tokenizer.pre_tokenizer.pre_tokenize_str(piece[0])
            spans += [(start + a, start + b) for _, (a, b) in splits]
    out: list[tuple[str, bool]] = []
    begin = at = 0
    for start, end in spans:
        if end - begin > leaf:
            if start > begin:
                out.append((text[begin:start], False))
            begin = start
            if end - start > leaf:
                out += [(text[a:b], a > start) for a, b in halves(start, end, leaf)]
                begin = end
        at = end
    if at > begin or not out:
        out.append((text[begin:at], False))
    return out


def join_ids(left: np.ndarray, right: np.ndarray, codec: PieceEncoder) -> np.ndarray:
    """Ids of an unsplit stretch from the ids of its two parts.

    A token sequence is the tokenizer's own when each pair of neighbours is. Pairs inside the
    window come from one encoding, and a window that begins and ends with tokens that were there
    before leaves the pairs at its edges as they were.
    """
    n = WINDOW
    while True:
        a, b = left[-n:], right[:n]
        text = codec.token_bytes(np.concatenate([a, b])).decode("utf-8", "surrogateescape")
        whole = n >= len(left) and n >= len(right)
        if not any("\udc80" <= c <= "\udcff" for c in (text[:1] + text[-1:])) or whole:
            new = np.frombuffer(codec.encode_whole([text])[0], "<u4")
            same_left = n >= len(left) or new[0] == a[0]
            same_right = n >= len(right) or new[-1] == b[-1]
            if whole or (same_left and same_right and len(new) > 1):
                return np.concatenate([left[:-n], new, right[n:]])
        n *= 2


def join_leaves(parts: list[tuple[np.ndarray, bool]], codec: PieceEncoder) -> np.ndarray:
    """Ids of a text from those of its leaves, joined in pairs until one is left."""
    while len(parts) > 1:
        joined = []
        for i in range(0, len(parts), 2):
            (ids, glued), *rest = parts[i:i + 2]
            if rest:
                more, cut = rest[0]
                ids = join_ids(ids, more, codec) if cut else np.concatenate([ids, more])
            joined.append((ids, glued))
        parts = joined
    return parts[0][0]


def texts_of(ids: list[bytes], codec: PieceEncoder) -> list[str]:
    """The text of each row of ids, special tokens included."""
    return [codec.token_bytes(np.frombuffer(i, "<u4")).decode("utf-8", "replace") for i in ids]


def encode_documents(documents: DataFrame, tokenizer: str, leaf: int = LEAF,
                     decode: bool = False) -> DataFrame:
    """(doc_id, ids) for every row of ``documents`` (doc_id, text; other columns are ignored).

    ``tokenizer`` is the path of a byte-level tokenizer file that every executor can read. ``ids``
    holds little-endian 32-bit integers, as the tokenizer gives for the whole text without
    added special tokens. A null or empty text has no ids. Repeated rows and null ids are kept.
    With ``decode`` a column ``text`` holds what :func:`decode_documents` makes of the ids, from
    the same Python process.
    """
    def result(frame: pd.DataFrame) -> pd.DataFrame:
        return frame.assign(text=texts_of(frame["ids"], encoder(tokenizer))) if decode else frame

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                             F.coalesce("text", F.lit("")).alias("text"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = encoder(tokenizer)
        for batch in batches:
            ids = codec.encode(batch.pop("text").tolist())
            yield result(pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "ids": ids}))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = encoder(tokenizer)
        for batch in batches:
            for doc_id, key, text in batch.itertuples(index=False):
                parts = leaves(text, codec, leaf)
                yield pd.DataFrame({
                    "doc_id": pd.array([doc_id] * len(parts), "Int64"), "key": key,
                    "place": range(len(parts)),
                    "part": [p for p, _ in parts], "glued": [g for _, g in parts]})

    def encode_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = encoder(tokenizer)
        for batch in batches:
            ids = codec.encode(batch.pop("part").tolist())
            yield batch.assign(ids=ids)

    def join(group: pd.DataFrame) -> pd.DataFrame:
        codec = encoder(tokenizer)
        copies = int((group["place"] == 0).sum())
        rows = group.drop_duplicates("place").sort_values("place")
        parts = [(np.frombuffer(i, "<u4"), bool(g))
                 for i, g in zip(rows["ids"], rows["glued"], strict=True)]
        return result(pd.DataFrame({
            "doc_id": pd.array([group["doc_id"].iloc[0]] * copies, "Int64"),
            "ids": [join_leaves(parts, codec).tobytes()] * copies}))

    schema = "doc_id long, ids binary" + ", text string" * decode
    short = texts.where(F.length("text") <= leaf).mapInPandas(encode, schema)
    parts = (texts.where(F.length("text") > leaf)
             .select("doc_id", F.sha2("text", 256).alias("key"), "text")
             .mapInPandas(cut, "doc_id long, key string, place int, part string, glued boolean")
             .repartition("key", "place")
             .mapInPandas(encode_parts,
                          "doc_id long, key string, place int, glued boolean, ids binary"))
    return short.unionByName(parts.groupBy("doc_id", "key").applyInPandas(join, schema))


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``text``, the text of the ids, special tokens included."""
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(doc_id=batch["doc_id"].astype("Int64"),
                               text=texts_of(batch["ids"], encoder(tokenizer)))

    return encoded.select("doc_id", "ids").mapInPandas(
        decode, "doc_id long, ids binary, text string")
