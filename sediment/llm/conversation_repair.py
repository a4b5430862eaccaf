"""Repair the order of turns in conversations with the cheapest edits.

A conversation is sound when it has an optional system turn and then pairs of a user and an
assistant turn, or no turn at all. Each turn becomes one symbol of its role and fault, so that
many conversations share one signature. Signatures are read from their ends: those that end alike
share the nodes of an automaton, and nodes that cost the same to go on from are one. The cheapest
edits from a node to the end are worked out once for each state of the order, whatever number of
conversations passes through it.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sediment.operators.joins import broadcast_if_small
from sediment.sinks.tables import materialise

SPACE = " \t\n\v\f\r"
#: What an edit costs, and what a truncated turn adds when it is not deleted.
DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3
#: From each state of the order, the initials of the roles that may follow and where they lead:
#: 0 nothing yet, 1 after the system turn, 2 after a user turn, 3 after an assistant turn.
ORDER = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
COMPLETE = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
#: Distinct signatures of a task.
TASK_ROWS = 200_000

Node = tuple[tuple[float, ...], str]


def _with_inserts(best: list[tuple[float, str]]) -> tuple[float, Node]:
    """The cheapest way on from each state when turns may be inserted first.

    Returns the least cost of all states, and what each costs beyond it with its first edit.
    """
    for _ in ORDER:
        for state, ways in enumerate(ORDER):
            best[state] = min(best[state],
                              *[(INSERT + best[ways[r]][0], "I") for r in ROLES if r in ways])
    least = min(cost for cost, _ in best)
    return least, (tuple(cost - least for cost, _ in best), "".join(e or "." for _, e in best))


@lru_cache(maxsize=100_000)
def node_before(symbol: str, after: tuple[float, ...]) -> tuple[float, Node]:
    """The node that reads ``symbol`` and goes on to a node whose states cost ``after``.

    A symbol is the initial of a role, in capitals for a truncated turn, or ``-`` for a turn that
    has to go. Of edits that cost the same, the first by letter is taken.
    """
    extra = TRUNCATED if symbol.isupper() else 0
    best = []
    for state, ways in enumerate(ORDER):
        options = [(DELETE + after[state], "D")]
        if symbol != "-":
            options += [(extra + after[to], "K") for r, to in ways.items() if r == symbol.lower()]
            options += [(extra + REROLE + after[ways[r]], "R") for r in ROLES if r in ways]
        best.append(min(options))
    return _with_inserts(best)


def cheapest_edits(signatures: Iterable[str]) -> Iterator[tuple[int, str]]:
    """(cost, edits) of each signature; those that end alike should follow each other."""
    end = [(0.0, "") if s in COMPLETE else (float("inf"), "") for s in range(len(ORDER))]
    path, before = [_with_inserts(end)], ""
    for signature in signatures:
        backwards = signature[::-1]
        shared = len(os.path.commonprefix([before, backwards]))
        del path[shared + 1:]
        for symbol in backwards[shared:]:
            cost, (after, _) = path[-1]
            more, node = node_before(symbol, after)
            path.append((cost + more, node))
        before = backwards
        cost, (beyond, _) = path[-1]
        edits, left, state = [], len(signature), 0
        while (edit := path[left][1][1][state]) != ".":
            edits.append(edit)
            if edit != "D":
                role = signature[-left].lower() if edit == "K" else next(
                    r for r in ROLES if r in ORDER[state])
                state = ORDER[state][role]
            left -= edit != "I"
        yield int(cost + beyond[0]), "".join(edits)


def judge_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with ``place``, from 1, and what is wrong with each.

    Turns are ordered by ``turn``, nulls first, then by role and text. ``fault`` is blank,
    duplicate (role and text came before), truncated (no ``.``, ``!`` or ``?`` at the end) or null;
    ``illegal`` marks a role that may not follow the one before. A null role or text counts as
    empty. Rows without a ``conv_id`` are left out, and so are other columns.
    """
    order = [F.asc_nulls_first("turn"), "role", "text"]
    talk = Window.partitionBy("conv_id").orderBy(*order)
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    end = F.rtrim(F.col("text"), F.lit(SPACE))
    initial = F.substring("role", 1, 1)
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    follows = F.concat(F.lag(initial).over(talk), initial)
    return rows.withColumns({
        "place": F.row_number().over(talk),
        "new_turn": F.col("turn").isNotNull() & ~F.lag("turn").over(talk).eqNullSafe(F.col("turn")),
        "illegal": F.coalesce(~follows.isin("su", "ua", "au"), F.lit(False)),
    }).withColumn("fault", F.when(end == "", "blank")
                  .when(F.row_number().over(same) > 1, "duplicate")
                  .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"))


def audit_conversations(judged: DataFrame) -> DataFrame:
    """One row per conversation of ``judged``: its faults, and the cheapest edits that repair it.

    ``audit`` has a letter per edit in order: Keep, Rerole, Delete or Insert. ``gaps`` counts
    the turn numbers missing between the first and the last. One letter per turn is held at a
    time, never the texts.
    """
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    symbol = (F.when(F.col("fault").isin("blank", "duplicate"), "-")
              .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))
    number = lambda flag: F.count_if(flag).alias
    counts = [number(F.col("fault") == f)(f) for f in ("blank", "duplicate", "truncated")]
    facts = judged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0))
        .cast("long").alias("gaps"), *counts, number(F.col("illegal"))("illegal"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", symbol.alias("s")))),
                                 lambda t: t["s"]), "").alias("signature"))
    facts = materialise(facts)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            edits = pd.DataFrame([*cheapest_edits(batch["signature"])], columns=["cost", "audit"])
            yield batch.assign(**edits.set_index(batch.index))

    signatures = facts.select("signature").distinct()
    tasks = max(1, -(-facts.count() // TASK_ROWS))
    solved = (signatures.repartitionByRange(tasks, F.reverse("signature"))
              .sortWithinPartitions(F.reverse("signature"))
              .mapInPandas(solve, "signature string, cost long, audit string"))
    return facts.join(broadcast_if_small(materialise(solved)), "signature").drop("signature")


def repair_turns(judged: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, edit, at, role and text.

    ``at`` orders them. An inserted turn has an empty text. ``audits`` comes from
    :func:`audit_conversations`.
    """
    letters = F.filter(F.split("audit", ""), lambda e: e != "")
    edits = audits.select("conv_id", F.posexplode(letters).alias("at", "edit"))
    talk = Window.partitionBy("conv_id").orderBy("at")
    place = F.when(F.col("edit") != "I", F.count_if(F.col("edit") != "I").over(talk))
    edits = edits.withColumn("place", place).where("edit <> 'D'")
    turns = edits.join(judged.select("conv_id", "place", "role", "text"), ["conv_id", "place"],
                       "left")
    # Only the first turn left can be the system's; from there on users and assistants alternate.
    number = F.row_number().over(talk)
    system = F.max((F.col("edit") == "K") & F.startswith("role", F.lit("s"))).over(talk)
    turn = number - F.coalesce(system, F.lit(False)).cast("int")
    role = F.when(turn % 2 == 1, ROLES["u"]).otherwise(ROLES["a"])
    return turns.select("conv_id", "at", "edit", F.when(F.col("edit") == "K", F.col("role"))
                        .otherwise(role).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
