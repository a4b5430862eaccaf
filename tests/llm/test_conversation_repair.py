"""Repairs of conversations; all turns are made up for the tests."""

from __future__ import annotations

from sediment.llm import conversation_repair as repair
from sediment.llm.queries import repair_digests

TURNS = "conv_id long, turn long, role string, text string, place string"


def test_cheapest_edits():
    expected = {"": (0, ""), "ua": (0, "KK"), "sua": (0, "KKK"), "u": (3, "KI"), "a": (3, "IK"),
                "s": (4, "D"), "x": (4, "D"), "-": (4, "D"), "ux": (3, "KR"), "uua": (3, "KIKK"),
                "UA": (6, "KK"), "usa": (4, "KDK"), "-ua-": (8, "DKKD")}
    for signatures in (sorted(expected), sorted(expected, key=lambda s: s[::-1])):
        found = dict(zip(signatures, repair.cheapest_edits(signatures), strict=True))
        assert {s: found[s][0] for s in expected} == {s: cost for s, (cost, _) in expected.items()}
        for signature in ("", "ua", "sua", "a", "s", "x", "-", "usa", "-ua-"):
            assert found[signature] == expected[signature]


def test_long_conversation():
    signature = "s" + "ua" * 50_000 + "u"
    assert [*repair.cheapest_edits([signature])] == [(3, "K" * 100_002 + "I")]


def test_repaired_turns_of_odd_rows(spark):
    turns = spark.createDataFrame([
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Why?", "x"), (1, 1, "user", "Why?", "x"),
        (1, 4, "assistant", "So.", "x"),
        (2, None, None, None, "x"), (2, None, "tool", "Done.", "x"), (2, 7, "assistant", "Yes.", "x"),
        (None, 0, "user", "Lost.", "x")], TURNS)
    judged = repair.judge_turns(turns)
    audits = repair.audit_conversations(judged)
    found = {r.conv_id: r for r in audits.collect()}
    assert {c: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
            for c, r in found.items()} == {1: (2, 0, 1, 0, 1, 4, "KKDK"), 2: (0, 1, 0, 0, 2, 7, "DRK")}
    rows = repair.repair_turns(judged, audits).orderBy("conv_id", "at").collect()
    assert [(r.conv_id, r.role, r.text) for r in rows] == [
        (1, "system", "Be kind."), (1, "user", "Why?"), (1, "assistant", "So."),
        (2, "user", "Done."), (2, "assistant", "Yes.")]


def test_conversations_without_turns(spark):
    turns = spark.createDataFrame([(5, 0, "user", "Hm.", "x")], TURNS)
    row, = repair_digests(turns.limit(0), turns).collect()
    assert row.asDict() == {
        "conv_id": 5, "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0,
        "audit": "", "repaired_sha256":
            "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"}
