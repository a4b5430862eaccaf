"""sediment: bronze -> silver -> gold lakehouse jobs as composable Spark DataFrame functions.

Layout:

* ``sediment.sources``   -- reading landed CSV files, input tables and forecast file drops
* ``sediment.sinks``     -- catalog table writes (replace, schema-checked overwrite, merge) and
  the event outbox
* ``sediment.functions`` -- Column-level helpers (parsing, normalising, WKB, JSON payloads)
* ``sediment.operators`` -- DataFrame -> DataFrame transforms for customers, forecasts, points,
  orders and pipeline runs
* ``sediment.plans``     -- end-to-end jobs that read input tables, write layers and return results
* ``sediment.streaming`` -- Structured Streaming versions of the incremental jobs

Transforms never collect data to the driver; jobs take the caller's ``SparkSession`` and paths.
"""

from sediment.workspace import Workspace, shared_root

__all__ = ["Workspace", "shared_root"]
