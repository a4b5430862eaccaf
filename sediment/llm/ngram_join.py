"""Link documents whose word 5-gram sets have a Jaccard similarity of 0.8 or more.

1. Equal sets become one class, so copies are never compared.
2. Each set keeps its smallest hashes as a sketch. Classes that share one of the rarer hashes of
   their sketches fall into one neighbourhood; linked sets do, up to a chance of about 1e-8.
3. Within a neighbourhood a token-group matrix decides what to compare: similar sets form groups,
   the matrix holds the union of each group's tokens, and a set's overlap with that union bounds
   its overlap with every member. Only groups that can hold a match are opened, and there the
   similarity is exact.
4. Neighbourhoods too large for one task are cut into bins, and pairs of bins are compared apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sediment.llm.components import connected, local_roots
from sediment.operators.joins import broadcast_if_small
from sediment.sinks.tables import materialise

WORDS = 5
#: Similarity from which sets are linked, in hundredths.
PERCENT = 80
#: Hashes of a sketch, and how many of them two linked sets share at least.
SKETCH, SHARED = 32, 10
#: Sets up to this size, and any set linked with them, are held whole in their sketches.
WHOLE = SKETCH * PERCENT // 100
#: Sets that one task compares at a time, and sets in a group of the matrix.
CELL, GROUP = 1000, 32
#: Entries of the token-group matrix that are looked up at once.
LOOKUPS = 1 << 24


def shingles(text: str) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word 5-grams of ``text``.

    Words are runs without ASCII white space, with ``A-Z`` in lower case. A text of fewer words
    has one hash for all of them, and one without words has none.
    """
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(WORDS, len(words))
    grams = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        grams ^= grams >> np.uint64(31)
        grams *= np.uint64(0x9E3779B97F4A7C15)
        grams += hashes[i:i + len(grams)]
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0xD6E8FEB86659FD93)
    grams ^= grams >> np.uint64(32)
    return np.unique(grams)


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingles(t) for t in batch["text"]]
        yield pd.DataFrame({
            "doc_id": batch["doc_id"].astype("Int64"), "n_shingles": [len(s) for s in sets],
            "key": [xxhash.xxh3_128_digest(s) for s in sets],
            "sketch": [s[:SKETCH].view(np.int64) for s in sets]})


def neighbourhoods(classes: DataFrame) -> DataFrame:
    """(id, root) of the classes (id, n_shingles, sketch) that may have links."""
    tokens = classes.select("id", "n_shingles", F.explode("sketch").alias("token"))
    shared = tokens.groupBy("token").agg(F.count("id").alias("sets"), F.min("id").alias("first")
                                         ).where("sets > 1")
    n, kept = F.col("n_shingles"), F.least("n_shingles", F.lit(SKETCH))
    # Two sets that share s hashes also share one of the rarest (size - s + 1) of each.
    rarest = F.when(n <= WHOLE, n - F.floor((n * PERCENT + 99) / 100) + 1).otherwise(kept - SHARED + 1)
    hits = F.sort_array(F.collect_list(F.struct("sets", "token", "first")))
    links = tokens.join(shared, "token").groupBy("id", "n_shingles").agg(hits.alias("hits"))
    open_ = (rarest - (kept - F.size("hits"))).cast("int")
    return connected(links.where(open_ > 0).select(
        F.col("id").alias("a"), F.explode(F.slice("hits", 1, open_)).alias("hit"))
        .select("a", F.col("hit.first").alias("b")))


def linked_pairs(tokens: np.ndarray, sizes: np.ndarray, side: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) of sets with a similarity of at least ``PERCENT``, each pair once.

    ``tokens`` holds the sets one after another, ``sizes`` their sizes. Where ``side`` has two
    values, only pairs across them are looked for.
    """
    m = len(sizes)
    owner = np.repeat(np.arange(m), sizes)
    _, token, often = np.unique(tokens, return_inverse=True, return_counts=True)
    keep = often[token] > 1
    _, token = np.unique(token[keep], return_inverse=True)
    owner = owner[keep]
    nothing = np.zeros(0, int), np.zeros(0, int)
    if not len(owner):
        return nothing
    counts = np.bincount(owner, minlength=m)
    starts = np.concatenate([[0], np.cumsum(counts)])
    # Sets with the same smallest tokens are likely alike and share a group.
    first = np.full(m, token.max() + 1)
    np.minimum.at(first, owner, token)
    group = np.empty(m, int)
    group[np.argsort(first, kind="stable")] = np.arange(m) // GROUP
    matrix = np.zeros((token.max() + 1, group.max() + 1), np.uint8)
    matrix[token, group[owner]] = 1

    def overlaps(rows: np.ndarray, table: np.ndarray) -> np.ndarray:
        """Tokens of each of ``rows`` that each column of ``table`` has."""
        out, step = [], max(1, int(LOOKUPS / table.shape[1] / max(1, counts[rows].mean())))
        for at in range(0, len(rows), step):
            some = rows[at:at + step]
            places = np.concatenate([np.arange(starts[r], starts[r + 1]) for r in some])
            edges = np.concatenate([[0], np.cumsum(counts[some])[:-1]])
            out.append(np.add.reduceat(table[token[places]], edges, axis=0, dtype=np.int32))
        return np.concatenate(out)

    rows = np.flatnonzero(counts)
    bound = overlaps(rows, matrix)
    found = []
    two = len(np.unique(side)) > 1
    for g in range(matrix.shape[1]):
        opened = rows[100 * bound[:, g] >= PERCENT * sizes[rows]]
        members = np.flatnonzero(group == g)
        if not len(opened):
            continue
        place = np.full(m, -1)
        place[members] = np.arange(len(members))
        inside = place[owner] >= 0
        table = np.zeros((matrix.shape[0], len(members)), np.uint8)
        table[token[inside], place[owner[inside]]] = 1
        both = overlaps(opened, table)
        total = sizes[opened][:, None] + sizes[members][None, :] - both
        alike = (100 * both >= PERCENT * total) & (opened[:, None] < members[None, :])
        if two:
            alike &= side[opened][:, None] != side[members][None, :]
        i, j = np.nonzero(alike)
        found.append((opened[i], members[j]))
    if not found:
        return nothing
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def _compare(cell: pd.DataFrame) -> pd.DataFrame:
    out = []
    for _, near in cell.groupby("root", sort=False):
        near = near.sort_values("id")
        sets = [np.frombuffer(s, np.uint64) for s in near["tokens"]]
        ids, copies = near["id"].to_numpy(), near["copies"].to_numpy()
        i, j = linked_pairs(np.concatenate(sets), np.array([len(s) for s in sets]),
                            near["bin"].to_numpy())
        links = (np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids)))
        out.append(pd.DataFrame({"a": ids, "b": ids[local_roots(len(ids), i, j)],
                                 "links": links.astype("int64")}))
    return pd.concat(out)


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        tokens = [shingles(t).tobytes() for t in batch.pop("text")]
        yield batch.assign(tokens=tokens)


def join_similar(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, n_links) for each row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest ``doc_id`` that links reach, ``n_links`` the number of other
    documents linked directly. Null or empty texts and texts of white space have no shingles and
    no links. Rows that repeat a ``doc_id`` share its component; rows with a null ``doc_id`` link
    with nothing and have a null component. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                             F.coalesce("text", F.lit("")).alias("text"))
    sketches = materialise(texts.mapInPandas(
        _sketches, "doc_id long, n_shingles long, key binary, sketch array<long>"))
    classes = materialise(sketches.where("n_shingles > 0 and doc_id is not null").groupBy("key").agg(
        F.min("doc_id").alias("id"), F.count("doc_id").alias("copies"),
        F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")))
    near = neighbourhoods(classes)
    sized = near.join(near.groupBy("root").agg(F.count("id").alias("size")), "root")
    near = materialise(sized.join(classes.select("id", "copies"), "id"))
    cells = max(1, near.count() // CELL)

    bins = F.ceil(F.col("size") / CELL).cast("int")
    own = F.pmod(F.xxhash64("id"), bins).cast("int")
    sets = (texts.join(broadcast_if_small(near), F.col("doc_id") == F.col("id"))
            .select("id", "root", "copies", bins.alias("bins"), own.alias("bin"), "text")
            .mapInPandas(_sets, "id long, root long, copies long, bins int, bin int, tokens binary"))
    other = F.explode(F.sequence(F.lit(0), F.col("bins") - 1))
    whole = F.col("bins") == 1
    dealt = sets.withColumn("other", other).select(
        "id", "root", "copies", "bin", "tokens",
        F.when(whole, F.pmod(F.xxhash64("root"), F.lit(cells))).otherwise(F.col("root")).alias("cell"),
        F.when(whole, -1).otherwise(F.least("bin", "other")).alias("low"),
        F.when(whole, -1).otherwise(F.greatest("bin", "other")).alias("high"))
    links = materialise(dealt.groupBy("cell", "low", "high").applyInPandas(
        _compare, "a long, b long, links long"))
    n_links = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    found = classes.select("key", "id", "copies").join(n_links, "id", "left").join(
        connected(links), "id", "left").select(
        F.col("key").alias("of"), F.coalesce("root", "id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return sketches.join(found, F.col("key") == F.col("of"), "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
        .alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
