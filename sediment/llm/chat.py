"""Format conversations as training windows with a loss mask.

A conversation becomes one or more windows of whole turns within a token budget. Each window
starts with the system turn and a limited stretch of earlier turns; these repeats are context
only, so every assistant text is a target exactly once. Texts are escaped, so control strings
typed by a user cannot end a turn, and the escape is reversible. Everything runs as column
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tokens of a window's new turns, and of the earlier turns repeated before them.
BUDGET = 2048
HISTORY = 512
#: Code points that count as one token, and tokens of a turn's marks.
CHARS_PER_TOKEN = 4
MARK_TOKENS = 4
END = "<|end|>"


def escape(text: Column) -> Column:
    """``text`` without ``<`` and ``|``, which only the template's own marks contain."""
    for plain, code in (("&", "&amp;"), ("<", "&lt;"), ("|", "&bar;")):
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    for plain, code in (("|", "&bar;"), ("<", "&lt;"), ("&", "&amp;")):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def _window_starts(turns: Column, budget: int) -> Column:
    """Index of the first turn of each window: a turn that no longer fits opens the next one."""
    def add(seen: Column, turn: Column) -> Column:
        full = (seen["used"] > 0) & (seen["used"] + turn["tokens"] > budget)
        return F.struct(
            (seen["at"] + 1).alias("at"),
            F.when(full, turn["tokens"]).otherwise(seen["used"] + turn["tokens"]).alias("used"),
            F.when(full, F.array_append(seen["starts"], seen["at"])).otherwise(seen["starts"])
            .alias("starts"))

    zero = F.struct(F.lit(0).alias("at"), F.lit(0).cast("long").alias("used"),
                    F.array(F.lit(0)).alias("starts"))
    return F.aggregate(turns, zero, add, lambda x: x["starts"])


def format_conversations(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY
                         ) -> DataFrame:
    """Windows of the conversations in ``turns`` (conv_id, turn, role, text).

    Returns one row per window: conv_id, window (from 0), n_repeated (leading turns that repeat
    earlier ones), formatted, and loss, the spans (start, end) of ``formatted`` in code points
    that are targets. Turns are ordered by ``turn``, ties by role and text; rows that repeat are
    turns of their own. Null roles and texts count as empty, and rows with a null ``conv_id``
    form one conversation. A turn above the budget gets a window for itself. Other columns are
    ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    row = F.struct(
        F.col("turn").alias("turn"), role.alias("role"), text.alias("text"),
        (F.ceil(F.length(text) / CHARS_PER_TOKEN) + MARK_TOKENS).cast("long").alias("tokens"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    talks = talks.withColumn("starts", _window_starts(F.col("turns"), budget))
    windows = talks.select(
        "conv_id", "turns", F.size("starts").alias("n"), F.posexplode("starts").alias("window", "first"),
        "starts")
    windows = windows.withColumn("last", F.coalesce(
        F.get("starts", F.col("window") + 1), F.size("turns"))).drop("starts")

    # Earlier turns are repeated from the latest back while they fit in the history budget.
    def back(seen: Column, turn: Column) -> Column:
        fits = seen["open"] & (seen["used"] + turn["tokens"] <= history)
        return F.struct((seen["used"] + turn["tokens"]).alias("used"), fits.alias("open"),
                        (seen["n"] + fits.cast("int")).alias("n"))

    earlier = F.reverse(F.slice("turns", F.greatest(F.lit(1), F.col("first") - history // MARK_TOKENS + 1),
                                F.least(F.col("first"), F.lit(history // MARK_TOKENS))))
    zero = F.struct(F.lit(0).cast("long").alias("used"), F.lit(True).alias("open"),
                    F.lit(0).alias("n"))
    windows = windows.withColumn("back", F.aggregate(earlier, zero, back, lambda x: x["n"]))
    system = ((F.col("first") - F.col("back") > 0)
              & (F.get("turns", F.lit(0))["role"] == "system"))
    windows = windows.withColumn("system", system)
    shown = F.concat(
        F.when(F.col("system"), F.slice("turns", 1, 1)).otherwise(F.slice("turns", 1, 0)),
        F.slice("turns", F.col("first") - F.col("back") + 1,
                F.col("last") - F.col("first") + F.col("back")))
    windows = windows.select(
        "conv_id", "window", (F.col("back") + F.col("system").cast("int")).alias("n_repeated"),
        shown.alias("shown"))
    marked = F.transform("shown", lambda t, i: F.struct(
        F.concat(F.lit("<|"), escape(t["role"]), F.lit("|>")).alias("head"),
        escape(t["text"]).alias("body"),
        ((t["role"] == "assistant") & (i >= F.col("n_repeated"))).alias("target")))
    windows = windows.withColumn("marked", marked)

    def mask(seen: Column, turn: Column) -> Column:
        start = seen["at"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct((end + len(END)).alias("at"),
                        F.when(turn["target"], F.array_append(seen["loss"], span))
                        .otherwise(seen["loss"]).alias("loss"))

    zero = F.struct(F.lit(0).alias("at"),
                    F.array().cast("array<struct<start:int,end:int>>").alias("loss"))
    return windows.select(
        "conv_id", "window", "n_repeated",
        F.array_join(F.transform("marked", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
        .alias("formatted"),
        F.aggregate("marked", zero, mask, lambda x: x["loss"]).alias("loss"))


def read_turns(windows: DataFrame) -> DataFrame:
    """``windows`` with ``turns``, the (role, text) that each window adds, and ``targets``, the
    texts under its loss mask; both unescaped and read from ``formatted`` alone."""
    parts = F.split("formatted", r"<\|end\|>", -1)
    new = F.slice(parts, F.col("n_repeated") + 1, F.size(parts) - 1 - F.col("n_repeated"))
    turns = F.transform(new, lambda p: F.struct(
        unescape(F.substring_index(F.substring(p, 3, F.length(p)), "|>", 1)).alias("role"),
        unescape(F.substring_index(p, "|>", -1)).alias("text")))
    targets = F.transform("loss", lambda s: unescape(
        F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"])))
    return windows.withColumns({"turns": turns, "targets": targets})
