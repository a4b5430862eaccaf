"""Pack documents into fixed-length token sequences by cutting-stock column generation.

A document longer than a sequence fills whole sequences with its first tokens. What is left of
all documents is a cutting-stock problem over the histogram of lengths: a pattern says how many
pieces of each length share a sequence. A linear program over the patterns found so far gives
each length a price, a knapsack over the prices finds a better pattern, and so on until none is
worth adding. The pattern counts are rounded down, the few pieces left over are packed largest
first, and the documents of each length, ranked, take the places that the patterns offer.

Only the histogram, at most one row per length, comes to the driver.
"""

from __future__ import annotations

import struct
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sediment.llm.words import encoder
from sediment.sinks.tables import materialise

#: Tokens of a sequence.
SEQUENCE = 4096
#: Lengths are rounded up to multiples of this in the linear program.
GRAIN = 32
#: Rounds of column generation, at most; each brings one pattern in.
ROUNDS = 2000
#: Parts in which the documents of one length are ranked side by side.
RANK_PARTS = 64


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, length: int = SEQUENCE,
                 with_ids: bool = True) -> DataFrame:
    """Pieces of at most ``length`` tokens of every row of ``documents`` (doc_id, text).

    A document's tokens are those of its whole text, then ``end_id``; a null text is empty.
    Returns doc_id, row (a hash of the text that tells rows with the same id apart), start,
    length, doc_tokens, ids_crc32 of the ids as little-endian 32-bit integers, and with
    ``with_ids`` those ``ids``. Other columns are ignored.
    """
    columns = ["doc_id", "row", "start", "length", "doc_tokens", "ids_crc32"]
    schema = ("doc_id long, row long, start long, length long, doc_tokens long, ids_crc32 long"
              + ", ids binary" * with_ids)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec, end = encoder(tokenizer), struct.pack("<I", end_id)
        for batch in batches:
            rows = []
            for doc_id, row, ids in zip(batch["doc_id"].astype("Int64"), batch["row"],
                                        codec.encode(batch["text"].tolist()), strict=True):
                ids += end
                for at in range(0, len(ids), 4 * length):
                    part = ids[at:at + 4 * length]
                    rows.append((doc_id, row, at // 4, len(part) // 4, len(ids) // 4,
                                 zlib.crc32(part), part)[:6 + with_ids])
            out = pd.DataFrame(rows, columns=columns + ["ids"] * with_ids)
            yield out.assign(doc_id=out["doc_id"].astype("Int64"))

    text = F.coalesce("text", F.lit(""))
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            F.xxhash64(text).alias("row"), text.alias("text")
                            ).mapInPandas(cut, schema)


def generate_patterns(demand: np.ndarray, sizes: np.ndarray, room: int
                      ) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows) that cover ``demand`` with the fewest sequences, and how often each is used.

    The simplex method keeps one pattern per size. Its dual prices say what a piece of each size
    is worth; a pattern worth more than the sequence it takes replaces one of the others.
    """
    n = len(sizes)
    patterns = np.diag(room // sizes).astype(float)
    costs, inverse = np.ones(n), np.diag(1 / np.diag(patterns))
    used = inverse @ demand
    for _ in range(ROUNDS):
        price = costs @ inverse
        k = int(np.argmin(price))
        if price[k] < -1e-9:  # too many pieces of this size are asked for: allow a surplus
            cost, pattern = 0.0, -np.eye(n)[k]
        else:
            worth, pattern = best_pattern(price, sizes, room)
            if worth <= 1 + 1e-4:
                break
            cost = 1.0
        step = inverse @ pattern
        ratio = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        out = int(np.argmin(ratio))
        used = np.maximum(used - ratio[out] * step, 0)
        used[out], patterns[out], costs[out] = ratio[out], pattern, cost
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
    real = costs > 0
    return patterns[real].astype(int), used[real]


def best_pattern(price: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The pattern of largest total price whose sizes fit in ``room`` (unbounded knapsack)."""
    worth, last = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(1, room + 1):
        fits = np.flatnonzero(sizes <= space)
        worth[space] = worth[space - 1]
        if len(fits):
            gain = worth[space - sizes[fits]] + price[fits]
            k = int(np.argmax(gain))
            if gain[k] > worth[space] + 1e-12:
                worth[space], last[space] = gain[k], fits[k]
    pattern, space = np.zeros(len(sizes), int), room
    while space > 0:
        if last[space] < 0:
            space -= 1
        else:
            pattern[last[space]] += 1
            space -= sizes[last[space]]
    return float(worth[room]), pattern


def plan_patterns(histogram: dict[int, int], length: int = SEQUENCE, grain: int = GRAIN
                  ) -> list[tuple[int, list[tuple[int, int]]]]:
    """(times, [(piece length, pieces)]) such that every piece of ``histogram`` has a place."""
    left = Counter({k: n for k, n in histogram.items() if n > 0})
    plan: list[tuple[int, list[tuple[int, int]]]] = []
    if not left:
        return plan
    grain = min(grain, length)
    by_size: dict[int, list[int]] = {}
    for k in sorted(left, reverse=True):
        by_size.setdefault(-(-k // grain), []).append(k)
    sizes = np.array(sorted(by_size))
    demand = np.array([sum(left[k] for k in by_size[s]) for s in sizes], float)
    room = length // grain

    def use_up(n: int, use: Counter[int]) -> None:
        plan.append((n, sorted(use.items(), reverse=True)))
        for k, c in use.items():
            left[k] -= n * c
            if not left[k]:
                del left[k]
                by_size[-(-k // grain)].remove(k)

    for pattern, share in zip(*generate_patterns(demand, sizes, room), strict=True):
        while share >= 1:
            # The longest pieces of each size that are still there, as often as all of them last.
            use: Counter[int] = Counter()
            for i in np.flatnonzero(pattern):
                n = int(pattern[i])
                for k in by_size[sizes[i]]:
                    if not n:
                        break
                    take = min(n, left[k])
                    use[k] += take
                    n -= take
            use = +use
            if sum(use.values()) < pattern.sum():
                break
            n = min(int(share), *(left[k] // c for k, c in use.items()))
            use_up(n, use)
            share -= n
    while left:
        # Largest first, each sequence filled with the largest pieces that still fit.
        free, use = length, Counter()
        for size in sorted(by_size, reverse=True):
            for k in by_size[size] if (size - 1) * grain < free else ():
                if k <= free:
                    use[k] = min(left[k], free // k)
                    free -= k * use[k]
        use_up(min(left[k] // c for k, c in use.items()), use)
    return plan


def places(plan: list[tuple[int, list[tuple[int, int]]]]) -> pd.DataFrame:
    """For each length, which ranks of its pieces go to which pattern, and where they lie."""
    rows, taken, sequence = [], Counter(), 0
    for times, use in plan:
        offset = 0
        for k, n in use:
            rows.append((k, taken[k], taken[k] + n * times, n, sequence, offset))
            taken[k] += n * times
            offset += n * k
        sequence += times
    return pd.DataFrame(rows, columns=["length", "from_rank", "to_rank", "each", "first", "base"],
                        dtype="int64")


def pack(pieces: DataFrame, length: int = SEQUENCE) -> DataFrame:
    """``pieces`` (doc_id, row, start, length, ...) with ``sequence_id`` and ``offset``.

    Each piece has a length from 1 to ``length``. Pieces of a sequence lie without gaps from
    offset 0. ``pieces`` is read twice and must be the same each time, so pass a stored table.
    """
    spark = pieces.sparkSession
    part = F.pmod(F.xxhash64("doc_id", "row", "start"), F.lit(RANK_PARTS)).cast("int")
    pieces = pieces.withColumn("part", part)
    counts = pieces.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    first = materialise(counts.withColumn("first_rank", F.coalesce(
        F.sum("count").over(before), F.lit(0))))
    histogram = {r[0]: r[1] for r in first.groupBy("length").agg(F.sum("count")).collect()}
    table = spark.createDataFrame(
        places(plan_patterns(histogram, length)),
        "length long, from_rank long, to_rank long, each long, first long, base long")
    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy(
        "doc_id", "row", "start")) - 1
    # Both tables hold at most one row per length and part, or per length and pattern.
    ranked = (pieces.withColumn("rank", rank)
              .join(F.broadcast(first.drop("count")), ["length", "part"])
              .withColumn("rank", F.col("rank") + F.col("first_rank")))
    use = F.col("rank") - F.col("from_rank")
    return (ranked.join(F.broadcast(table.withColumnRenamed("length", "of")),
                        (F.col("length") == F.col("of")) & (F.col("rank") >= F.col("from_rank"))
                        & (F.col("rank") < F.col("to_rank")))
            .withColumns({
                "sequence_id": F.col("first") + F.floor(use / F.col("each")).cast("long"),
                "offset": F.col("base") + F.pmod(use, F.col("each")) * F.col("length")})
            .drop("part", "rank", "first_rank", "of", "from_rank", "to_rank", "each", "first",
                  "base"))
