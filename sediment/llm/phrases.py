"""Find the phrases of each language whose words belong together.

A first pass over the texts marks the pairs of words that may be frequent in a bitmap of fixed
size, by upper bounds of their counts. Then every word starts a suffix of at most ``longest`` words
that ends with its piece of text, or before a pair that is surely rare. Equal suffixes are counted
where they are read, then dealt out in order of their words, so that phrases
with the same leading words meet in one task however common these are. There a multikey
three-way quicksort splits the suffixes by one word after the other: the size of a part that is
equal in its first words is the count of that phrase, and parts too small for any frequent phrase
are given up at once. Only phrases that reach across the edge of a task are added up afterwards.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sediment.sinks.tables import materialise

#: Words of a phrase at most, and occurrences that make one a candidate.
LONGEST, MIN_COUNT = 4, 30
#: A candidate goes when a longer one around it has at least this percentage of its occurrences.
COVERED = 80
#: A score is this many times the phrase's share in its two parts' occurrences.
SCALE = 2_000_000
#: Distinct suffixes of a task.
TASK_ROWS = 1_000_000
#: Words counted at a time where texts are read.
BLOCK = 400_000
#: Two to this power are the slots for pairs, in so many ranges; the bitmap has 32 MB.
SLOT_BITS, RANGES = 28, 256

# In a suffix, words end in NUL, so that suffixes sort like lists of words. A NUL inside a word
# changes places with the blank, which no word holds.
_ENDS = "".join(map(chr, range(0x0A, 0x0E))) + ".,;:!?"
_FROM = bytes(range(0x41, 0x5B)) + b"\t \0" + _ENDS.encode()
_TO = bytes(range(0x61, 0x7B)) + b"\0\0 " + b"\n" * len(_ENDS)
_TABLE = bytes.maketrans(_FROM, _TO)
_WORD = re.compile(rb"\n|[^\n\0]+")


def word_blocks(texts: Iterable[str], longest: int) -> Iterator[tuple[list[bytes], int]]:
    """The words of all texts in blocks, each with the ``longest`` words that follow.

    The number says how many words are the block's own. A line break ends each piece of text.
    """
    words: list[bytes] = []
    for text in texts:
        words += _WORD.findall(text.encode().translate(_TABLE))
        words.append(b"\n")
        while len(words) >= BLOCK + longest:
            yield words[:BLOCK + longest], BLOCK
            del words[:BLOCK]
    yield words + [b"\n"] * longest, len(words)


def pair_slots(words: list[bytes]) -> np.ndarray:
    """The place in the bitmap of each pair of neighbours; different pairs may share one."""
    hashes = np.fromiter(map(zlib.crc32, words), "u8", len(words))
    first, second = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], "u8")
    return (hashes[:-1] * first + hashes[1:] * second) >> np.uint64(64 - SLOT_BITS)


def frequent_pairs(texts: DataFrame, least: int) -> bytes:
    """A bitmap with a one for every pair that may occur ``least`` times in ``texts`` (text).

    Its slots are dealt out in ranges, each counted in one array, so memory and the bitmap keep
    their size whatever the input's.
    """
    width = (1 << SLOT_BITS) // RANGES

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for words, n in word_blocks(batch["text"], 1):
                slots = np.sort(pair_slots(words)[:n]).astype("<u4")
                cuts = np.searchsorted(slots, np.arange(1, RANGES) * width)
                parts = np.split(slots, cuts)
                yield pd.DataFrame({"range": range(RANGES), "slots": [p.tobytes() for p in parts]})

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, rows in batch.groupby("range"):
                slots = np.frombuffer(b"".join(rows["slots"]), "<u4") - np.uint32(part * width)
                seen = np.bincount(slots, minlength=width)
                counts[part] = np.minimum(counts.get(part, 0) + seen, least).astype("u2")
        yield pd.DataFrame({"range": [*counts],
                            "bits": [np.packbits(c >= least).tobytes() for c in counts.values()]})

    marked = (texts.select("text").mapInPandas(read, "range int, slots binary")
              .repartition("range").mapInPandas(mark, "range int, bits binary"))
    found = {r["range"]: bytes(r["bits"]) for r in marked.collect()}
    return b"".join(found.get(i, bytes(width // 8)) for i in range(RANGES))


def suffix_counts(texts: Iterable[str], frequent: np.ndarray, longest: int = LONGEST
                  ) -> Iterator[Counter[bytes]]:
    """Suffixes of at most ``longest`` words and how often each occurs, block by block.

    A suffix goes on only over pairs whose bit in ``frequent`` is set.
    """
    for words, n in word_blocks(texts, longest):
        slots = pair_slots(words)
        going = frequent[slots >> np.uint64(3)] >> (7 - (slots & np.uint64(7)).astype("u1")) & 1
        length, on = np.ones(n, int), np.ones(n, int)
        for i in range(longest - 1):
            on = on & going[i:n + i]
            length += on
        column = np.array(words, object)
        counts: Counter[bytes] = Counter()
        for size in range(1, longest + 1):
            at = np.flatnonzero(length == size)
            found = Counter(map(b"\0".join, zip(*[column[at + i] for i in range(size)])))
            for suffix, times in found.items():
                counts[suffix.partition(b"\n")[0].rstrip(b"\0")] += times
        del counts[b""]
        yield counts


def frequent_prefixes(words: np.ndarray, counts: np.ndarray, least: int, edges: list[int]
                      ) -> Iterator[tuple[int, int, int]]:
    """(row, length, count) of every leading phrase of ``words`` that occurs ``least`` times.

    ``words`` has a row of word numbers per suffix, -1 after its end. ``row`` holds the phrase in
    its first ``length`` places. Phrases that begin a row in ``edges`` are given whatever their
    count.
    """
    worth = counts.copy()
    worth[edges] += least
    stack = [(np.arange(len(words)), 0)]
    while stack:
        rows, depth = stack.pop()
        if worth[rows].sum() < least:
            continue
        column = words[rows, depth]
        pivot = column[len(column) // 2]
        equal = rows[column == pivot]
        stack += [(rows[column < pivot], depth), (rows[column > pivot], depth)]
        if pivot >= 0 and worth[equal].sum() >= least:
            yield int(equal[0]), depth + 1, int(counts[equal].sum())
            if depth + 1 < words.shape[1]:
                stack.append((equal, depth + 1))


def phrase_counts(suffixes: DataFrame, longest: int = LONGEST, least: int = MIN_COUNT
                  ) -> DataFrame:
    """(lang, phrase, a) for phrases of 1 to ``longest`` words that occur ``least`` times.

    ``suffixes`` (lang, suffix, n) is a stored table; ``phrase`` is written like a suffix.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers: dict[str | bytes, int] = {}
        number = lambda word: numbers.setdefault(word, len(numbers))
        tables, counts, ends, at = [], [], [], 0
        for batch in batches:
            keys = [*zip(batch["lang"], batch["suffix"], strict=True)]
            table = np.full((len(keys), longest + 1), -1, "int32")
            for row, (lang, suffix) in zip(table, keys, strict=True):
                split = suffix.split(b"\0")
                row[:len(split) + 1] = [number(lang), *map(number, split)]
            ends += [(key, at + keys.index(key)) for key in (min(keys), max(keys))]
            at += len(keys)
            tables.append(table)
            counts.append(batch["n"].to_numpy("int64"))
        if not at:
            return
        words, names = np.concatenate(tables), [*numbers]
        # Phrases that begin the first or last suffix may go on in another task.
        found = frequent_prefixes(words, np.concatenate(counts), least,
                                  [min(ends)[1], max(ends)[1]])
        yield pd.DataFrame(
            [(names[words[row, 0]], b"\0".join([names[w] for w in words[row, 1:length]]), n)
             for row, length, n in found if length > 1], columns=["lang", "phrase", "a"])

    tasks = max(1, -(-suffixes.count() // TASK_ROWS))
    return (suffixes.repartitionByRange(tasks, "lang", "suffix")
            .mapInPandas(count, "lang string, phrase binary, a long")
            .groupBy("lang", "phrase").agg(F.sum("a").alias("a")).where(F.col("a") >= least))


def collocations(documents: DataFrame, top: int, longest: int = LONGEST, least: int = MIN_COUNT
                 ) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``documents`` has lang and text; other columns are ignored, and repeated rows count each
    time. Words are lower-cased (``A-Z``) and end at blanks and tabs, pieces of text at line
    breaks and ``.,;:!?``. ``a``, ``l`` and ``r`` count the phrase and its two parts at the cut
    with the lowest score, ``n`` all words of the language. A null language is ``und``; a null or
    empty text has no words.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequent = np.frombuffer(pairs.value, "u1")
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                for counts in suffix_counts(rows["text"], frequent, longest):
                    yield pd.DataFrame({"lang": lang, "suffix": [*counts], "n": [*counts.values()]})

    texts = documents.where("text is not null").select(
        F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    pairs = documents.sparkSession.sparkContext.broadcast(frequent_pairs(texts, least))
    suffixes = materialise(texts.mapInPandas(read, "lang string, suffix binary, n long"))
    counts = materialise(phrase_counts(suffixes, longest, least))
    totals = suffixes.groupBy("lang").agg(F.sum("n").alias("n"))

    words = F.split(F.col("phrase").cast("string"), "\0")
    join = lambda part: F.array_join(part, "\0").cast("binary")
    candidates = counts.withColumn("words", words).where(F.size("words") > 1)
    inner = (candidates.where(F.size("words") > 2)
             .withColumn("size", F.explode(F.sequence(F.lit(2), F.size("words") - 1)))
             .withColumn("at", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)))
             .select("lang", join(F.slice("words", F.col("at"), F.col("size"))).alias("phrase"), "a")
             .groupBy("lang", "phrase").agg(F.max("a").alias("around")))
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    kept = candidates.join(inner, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * wide("around") < COVERED * wide("a")))

    size = F.size("words")
    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", "a", "k", join(F.slice("words", F.lit(1), F.col("k"))).alias("left"),
        join(F.slice("words", F.col("k") + 1, size - F.col("k"))).alias("right"))
    part = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("a").alias(n))
    scored = (cuts.join(part("left", "l"), ["lang", "left"])
              .join(part("right", "r"), ["lang", "right"])
              .withColumn("score", F.expr(
                  f"{SCALE} * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + r)")))
    lowest = scored.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    shown = F.array_join(F.transform(words, lambda w: F.replace(w, F.lit(" "), F.lit("\0"))), " ")
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (lowest.select("lang", shown.alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
            .withColumn("rank", rank).where(F.col("rank") <= top)
            .join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n",
                    "score"))
