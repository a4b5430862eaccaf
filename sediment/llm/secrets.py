"""Find credentials in texts and link their parts.

Strong patterns (assignments, access identifiers, long hexadecimal keys) are reported wherever
they occur. Two weak ones look like ordinary text when alone: a bare 40-character secret, and a
service address. A bare secret is reported only near an access identifier; an address only near
both an identifier and a secret. Everything runs as column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
BARE = (r"(?<![A-Za-z0-9/+])(?=[A-Za-z/+]*[0-9])(?=[a-z0-9/+]*[A-Z])(?=[A-Z0-9/+]*[a-z])"
        r"[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=_-])")
ADDRESS = r"""https?://[^\s"'<>]+"""
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "bare", "address")
BASE = 3
#: Code points between two parts of one credential, at most.
SCOPE = 200
MASK = "[SECRET]"
#: Matches taken together while their places are added up.
BLOCK = 200

_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _spans(text: Column, found: Column, pattern: str, kind: int, keep: Column) -> Column:
    """Spans of the matches ``found`` of ``pattern`` whose flag in ``keep`` is true.

    The text between matches and the matches themselves give each one's place.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("hit"),
                         keep.alias("keep"))

    def add(seen: Column, part: Column) -> Column:
        start = seen["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(
            end.alias("at"),
            F.when(part["keep"], F.array_append(seen["out"], span)).otherwise(seen["out"])
            .alias("out"))

    return F.when(F.size(found) > 0, _walk(parts, add, _SPANS)).otherwise(F.array().cast(_SPANS))


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _walk(items: Column, add: Callable[[Column, Column], Column], kind: str) -> Column:
    """Go through ``items`` with a place and a list that grows, and return the list.

    ``add`` takes a struct (at, out) and an item and returns the next struct. Appending copies the
    list, so items are taken in blocks whose lists stay short.
    """
    start = lambda at: F.struct(at.alias("at"), F.array().cast(kind).alias("out"))

    def add_block(seen: Column, block: Column) -> Column:
        return _bind(F.aggregate(block, start(seen["at"]), add), lambda done: F.struct(
            done["at"].alias("at"), F.array_append(seen["out"], done["out"]).alias("out")))

    def blocks(items: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK))
        return F.transform(firsts, lambda first: F.slice(items, first, F.lit(BLOCK)))

    zero = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("out"))
    return F.aggregate(_bind(items, blocks), zero, add_block, lambda seen: F.flatten(seen["out"]))


def _near(span: Column, others: Column, scope: int) -> Column:
    return F.exists(others, lambda o: (o["start"] <= span["end"] + scope)
                    & (o["end"] >= span["start"] - scope))


def find_secrets(documents: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``documents`` with ``secrets``: an array of (start, kind, end) sorted by start and kind.

    ``kind`` is a place in ``KINDS``; places count code points and ``end`` is exclusive. A null
    or empty text has no spans. Other columns and repeated rows are kept; a column ``secrets``
    is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    df = documents.withColumns({
        "__assign": F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(0)),
        "__access": F.regexp_extract_all(text, F.lit(ACCESS), F.lit(0)),
        "__hex": F.regexp_extract_all(text, F.lit(HEX), F.lit(0)),
    })
    every = lambda found: F.transform(found, lambda x: F.lit(True))
    values = F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2))
    df = df.withColumns({
        "__assign": _spans(text, F.col("__assign"), ASSIGN, 0,
                           F.transform(values, lambda v: F.length(v) >= 6)),
        "__access": _spans(text, F.col("__access"), ACCESS, 1, every(F.col("__access"))),
        "__hex": _spans(text, F.col("__hex"), HEX, 2, every(F.col("__hex"))),
    })
    # Weak parts count only beside an access identifier, so other texts are not searched.
    linked = F.size("__access") > 0
    none = F.array().cast("array<string>")
    df = df.withColumns({
        "__bare": F.when(linked, F.regexp_extract_all(text, F.lit(BARE), F.lit(0))).otherwise(none),
        "__address": F.when(linked, F.regexp_extract_all(text, F.lit(ADDRESS), F.lit(0)))
        .otherwise(none),
    })
    df = df.withColumns({
        "__bare": F.filter(_spans(text, F.col("__bare"), BARE, 3, every(F.col("__bare"))),
                           lambda s: _near(s, F.col("__access"), scope)),
        "__address": _spans(text, F.col("__address"), ADDRESS, 4, every(F.col("__address"))),
    })
    df = df.withColumn("__address", F.filter("__address", lambda s: (
        _near(s, F.col("__access"), scope)
        & _near(s, F.concat("__assign", "__hex", "__bare"), scope))))
    parts = ["__assign", "__access", "__hex", "__bare", "__address"]
    return df.withColumn("secrets", F.array_sort(F.concat(*parts))).drop(*parts)


def mask_secrets(documents: DataFrame, scope: int = SCOPE, mask: str = MASK) -> DataFrame:
    """``documents`` with every span that :func:`find_secrets` reports replaced by ``mask``.

    Overlapping spans are replaced once. Texts without secrets, null texts included, stay as
    they are.
    """
    def cut(seen: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), seen["at"] + 1, span["start"] - seen["at"])
        return F.struct(
            F.greatest(seen["at"], span["end"]).alias("at"),
            F.when(span["start"] >= seen["at"], F.array_append(
                seen["out"], F.concat(gap, F.lit(mask)))).otherwise(seen["out"]).alias("out"))

    rest = F.substring(F.col("text"), F.array_max(F.transform("secrets", lambda s: s["end"])) + 1,
                       F.length("text"))
    masked = F.concat(F.array_join(_walk(F.col("secrets"), cut, "array<string>"), ""), rest)
    return find_secrets(documents, scope).withColumn(
        "text", F.when(F.size("secrets") > 0, masked).otherwise(F.col("text"))).drop("secrets")


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
