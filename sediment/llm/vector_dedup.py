"""Link vectors by cosine similarity with an exact metric range join.

Pivots partition the unit vectors into cells by the nearest pivot. On the sphere angles obey the
triangle inequality: a vector within angle ``r`` of one in another cell is at most ``2 r`` further
from that cell's pivot than from its own. Only the vectors within that bound are compared, so cells
without any are never paired.

Cells are cut into blocks of bounded size, each stored once as one row. Tasks read the pairs of
blocks from there, so no vector is copied for the blocks it meets, and disk use grows as the input
does. The comparison of two blocks returns link counts and one link per vector towards its
component, never all pairs. Equal vectors form one class first, so the copies of one vector are
counted and not compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sediment.llm.components import connected, local_roots
from sediment.llm.vector_search import usable
from sediment.sinks.tables import materialise

COSINE = 0.9
#: Vectors of a block, and pivots at most.
BLOCK, PIVOTS = 4096, 256
#: Rows of a block compared at a time.
ROWS = 512


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """The rows of ``matrix`` in double precision, scaled to length one."""
    matrix = matrix.astype(float)
    return matrix / np.linalg.norm(matrix, axis=1)[:, None]


def link_blocks(left: np.ndarray, right: np.ndarray, same: bool, cosine: float,
                copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector and its local component, over the rows of ``left`` then ``right``.

    With ``same`` both are one block, and the answer covers its rows once. A vector counts as often
    as ``copies`` says, which covers the same rows.
    """
    n, shift = len(left), 0 if same else len(left)
    links = np.zeros(n + (0 if same else len(right)), np.int64)
    first, second = [np.zeros(0, int)], [np.zeros(0, int)]
    for at in range(0, n, ROWS):
        alike = left[at:at + ROWS] @ right.T >= cosine
        if same:
            alike[np.arange(len(alike)), at + np.arange(len(alike))] = False
        i, j = np.nonzero(alike)
        links[at:at + len(alike)] += np.bincount(i, copies[shift + j], len(alike)).astype(int)
        if not same:
            links[shift:] += np.bincount(j, copies[at + i], len(right)).astype(int)
        # One link per row and one per column keep together what these rows join, once the rows
        # that share a column are joined through its first row.
        roots = local_roots(len(alike) + len(right), i, j + len(alike))
        ends = np.concatenate([np.arange(at, at + len(alike)), np.arange(len(right)) + shift])
        moved = np.flatnonzero(roots != np.arange(len(roots)))
        first.append(ends[moved])
        second.append(ends[roots[moved]])
    return links, local_roots(len(links), np.concatenate(first), np.concatenate(second))


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, vector).

    Vectors with a cosine of at least ``cosine`` are linked; ``component_id`` is the smallest
    ``vec_id`` that links reach, and ``kept`` marks the row that has it. Vectors that are null,
    zero or hold null or non-finite components, and rows with a null id, link with nothing, nor
    do vectors of unequal length. Rows that repeat a ``vec_id`` are compared like others, each with
    its own vector.
    """
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    compared = usable(F.col("vector")) & F.col("vec_id").isNotNull() & (norm > 0)
    # Two 64-bit hashes name a vector, and so the class of its copies.
    name = F.concat_ws(" ", F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))
    named = vectors.select("vec_id", "vector", F.when(compared, name).alias("key"))
    classes = materialise(named.where("key is not null").groupBy("key", "vector").agg(
        F.min("vec_id").alias("id"), F.count("vec_id").alias("copies")))
    blocks = classes.count() // BLOCK + 1
    picked: dict[int, list[np.ndarray]] = {}
    for row in classes.orderBy(F.xxhash64("key")).limit(min(PIVOTS, blocks)).collect():
        unit = np.array(row.vector, float)
        picked.setdefault(len(unit), []).append(unit / np.linalg.norm(unit))
    pivots = {dim: np.stack(p) for dim, p in picked.items()}
    reach = 2 * np.arccos(cosine) + 1e-9
    single = vectors.schema["vector"].dataType.elementType == T.FloatType()
    stored = np.float32 if single else np.float64

    def angles(unit: np.ndarray) -> np.ndarray:
        # Vectors of a length that no pivot has share one cell.
        dim = unit.shape[1]
        return np.arccos(np.clip(unit @ pivots.get(dim, np.zeros((1, dim))).T, -1, 1))

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, some in batch.groupby(batch["vector"].map(len)):
                angle = angles(unit_rows(np.stack(some["vector"])))
                yield some[["key", "id", "copies"]].assign(
                    dim=dim, cell=angle.argmin(axis=1),
                    vector=[v.astype(stored).tobytes() for v in some["vector"]])

    dealt = classes.mapInPandas(
        cells, "key string, id long, copies long, dim int, cell int, vector binary")
    # At most one row per pivot: how many blocks each cell is cut into.
    sizes = materialise(dealt.groupBy("dim", "cell").agg(
        F.floor(F.count("id") / BLOCK).cast("int").alias("last")))
    own = dealt.join(F.broadcast(sizes), ["dim", "cell"]).withColumn(
        "block", F.pmod(F.xxhash64("key"), F.col("last") + 1).cast("int"))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        dim, cell = int(rows["dim"].iloc[0]), int(rows["cell"].iloc[0])
        vectors = b"".join(rows["vector"])
        angle = angles(unit_rows(np.frombuffer(vectors, stored).reshape(len(rows), dim)))
        near = (angle <= angle[:, [cell]] + reach).any(axis=0)
        return pd.DataFrame({
            "place": [{"dim": dim, "cell": cell, "block": int(rows["block"].iloc[0])}],
            "near": [[f"{dim} {i}" for i in np.flatnonzero(near)]], "keys": [rows["key"].tolist()],
            "ids": [rows["id"].tolist()], "copies": [rows["copies"].tolist()], "vectors": [vectors]})

    packed = materialise(own.groupBy("dim", "cell", "block").applyInPandas(
        pack, "place struct<dim: int, cell: int, block: int>, near array<string>, "
              "keys array<string>, ids array<long>, copies array<long>, vectors binary"))

    def name_of(side: str) -> Column:
        return F.concat_ws(" ", f"{side}.place.dim", f"{side}.place.cell")

    # Partitions of blocks are paired without a shuffle: each task reads its two from storage.
    pairs = packed.alias("a").join(
        packed.alias("b").hint("shuffle_replicate_nl"),
        (F.col("a.place") <= F.col("b.place")) & F.array_contains("a.near", name_of("b"))
        & F.array_contains("b.near", name_of("a"))).select(
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in "ab"
          for c in ("place", "keys", "ids", "copies", "vectors")])

    def block_of(row: dict, side: str, other: str) -> tuple[np.ndarray, ...]:
        # The vectors of one side that may be linked with the other side's cell.
        place, cell = row[f"{side}_place"], row[f"{other}_place"]["cell"]
        unit = unit_rows(np.frombuffer(row[f"{side}_vectors"], stored).reshape(-1, place["dim"]))
        angle = angles(unit)
        near = angle[:, cell] <= angle[:, place["cell"]] + reach
        return unit[near], *[np.asarray(row[f"{side}_{c}"])[near] for c in ("keys", "ids", "copies")]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                same = row["a_place"] == row["b_place"]
                left, *about = block_of(row, "a", "b")
                right = left
                if not same:
                    right, *others = block_of(row, "b", "a")
                    about = [np.concatenate(c) for c in zip(about, others)]
                keys, ids, copies = about
                links, root = link_blocks(left, right, same, cosine, copies)
                linked = links > 0
                yield pd.DataFrame({"key": keys[linked], "a": ids[linked], "b": ids[root[linked]],
                                    "links": links[linked]})

    links = materialise(pairs.mapInPandas(compare, "key string, a long, b long, links long"))
    n_links = links.groupBy("key").agg(F.sum("links").alias("links"))
    found = classes.select("key", "id", "copies").join(n_links, "key", "left").join(
        connected(links.select("a", "b")).withColumnRenamed("id", "a"), F.col("id") == F.col("a"),
        "left").select(
        F.col("key").alias("of"), F.coalesce("root", "id").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    component = F.coalesce("component", "vec_id")
    return named.join(found, F.col("key") == F.col("of"), "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
