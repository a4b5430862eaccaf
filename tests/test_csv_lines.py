"""CSV files with malformed lines: what is loaded, what is set aside, and loads that fail."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import types as T

from sediment.plans.ingest import ingest_checked_csv
from sediment.sources.csv import land_lines, read_csv_lines
from sediment.workspace import Workspace

SCHEMA = (T.StructType().add("id", T.LongType()).add("name", T.StringType())
          .add("note", T.StringType()))
# Made-up lines with the row or the reason that each should give.
LINES = {
    '1,"a, b","say ""hi"""': (1, "a, b", 'say "hi"'),
    '2,\\,"c:\\"': (2, "\\", "c:\\"),
    "3": (3, None, None),
    '4,"",': (4, "", None),
    '5," x ", y ': (5, " x ", " y "),
    ",,": (None, None, None),
    "6,a,b,": "too_many_fields",
    '7,"a,b': "open_quote",
    '8,a,"b""': "open_quote",
    "9x,a,b": "bad_value",
    '10,"' + 'é""' * 100_000 + '",end': (10, 'é"' * 100_000, "end"),
}


def landed(spark, ws, lines, folder="f"):
    rows = spark.createDataFrame([(f"{i % 2}/a b+c.csv", x, i) for i, x in enumerate(lines)],
                                 "file string, line string, place int")
    assert land_lines(rows, ws.raw(folder), "id,name,note") == min(2, len(lines))
    return ws.raw(f"{folder}/*")


def test_each_line_is_a_row_or_a_reason(spark):
    ws = Workspace.create(spark)
    path = landed(spark, ws, ["", '"id","name","note"', *[f"{x}\r" for x in LINES]])
    rows = read_csv_lines(spark, path, SCHEMA).collect()
    found = [tuple(r[:3]) if r.reason is None else (r.bad_record, r.reason) for r in rows]
    wanted = [v if isinstance(v, tuple) else (k, v) for k, v in LINES.items()]
    assert sorted(found, key=repr) == sorted(wanted, key=repr)
    assert all(tuple(r[:3]) == (None,) * 3 for r in rows if r.reason)


def test_other_separators_and_encodings(spark, tmp_path):
    (tmp_path / "points.csv").write_bytes("id;name;note\n1;Zürich;\"a;b\"\n2;é;b;c\n".encode("latin-1"))
    rows = read_csv_lines(spark, str(tmp_path), SCHEMA, ";", "latin-1").collect()
    assert sorted((r.id or 0, r.name, r.note, r.bad_record) for r in rows) == [
        (0, None, None, "2;é;b;c"), (1, "Zürich", "a;b", None)]


def test_a_load_keeps_all_lines_or_fails_and_changes_nothing(spark):
    ws = Workspace.create(spark)
    mixed = landed(spark, ws, list(LINES))
    counts = ingest_checked_csv(ws, mixed, "notes", SCHEMA)
    assert counts == {"notes": 7, "notes_quarantine": 4}
    with pytest.raises(PySparkException, match="_quote|_fields|_value"):
        ingest_checked_csv(ws, mixed, "notes", SCHEMA, fail=True)
    assert [spark.table(ws.table(t)).count() for t in counts] == [7, 4]
    clean = landed(spark, ws, ["1,a,b"], "clean")
    assert ingest_checked_csv(ws, clean, "notes", SCHEMA, fail=True) == {
        "notes": 1, "notes_quarantine": 0}
