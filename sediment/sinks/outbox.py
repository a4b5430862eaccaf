"""Event outbox: completion messages stored as ``(topic, key, value)`` rows.

A message broker is not part of this library. Messages are appended to an outbox table with the
columns a Kafka sink expects (``df.select("topic", "key", "value").write.format("kafka")``), so a
relay can publish them and a reader can audit them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sediment.operators.joins import semi_join_small
from sediment.sinks.tables import append_table, read_table, table_exists

EVENT_TOPIC = "pipeline-events"
OUTBOX_COLUMNS = ("run_id", "topic", "key", "value")


def append_events(events: DataFrame, outbox_table: str) -> int:
    """Append ``run_id, topic, key, value`` rows to the outbox table; returns the rows added.

    Events of a run that the table already knows are left out, so an append may be repeated. Two
    appends of one run at the same moment don't see each other.
    """
    events = events.select(*OUTBOX_COLUMNS)
    if table_exists(events.sparkSession, outbox_table):
        stored = read_table(events.sparkSession, outbox_table).select("run_id")
        known = semi_join_small(stored, events, ["run_id"]).distinct()
        events = events.join(known, "run_id", "left_anti")
    return append_table(events, outbox_table)
