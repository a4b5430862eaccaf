"""Where a job keeps its raw zone, tables, checkpoints and streaming state.

A :class:`Workspace` is one folder on shared storage plus one catalog namespace. The folder comes
from the session's ``spark.checkpoint.dir`` (the shared folder the cluster names for checkpoints),
so every executor can read what another wrote and nothing lands on a machine-local disk.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, else one in the session's warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_sediment"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` use the shared root, and return the root."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root


@dataclass(frozen=True)
class Workspace:
    """One namespace of tables with its raw landing zone and streaming checkpoints.

    ``root`` is a folder on shared storage; ``namespace`` is the catalog namespace whose tables
    live under ``{root}/warehouse``. With ``catalog``, the namespace is one of that catalog
    plugin, which places the tables itself and writes them atomically.
    """

    spark: SparkSession
    root: str
    namespace: str
    catalog: str | None = None

    @classmethod
    def create(cls, spark: SparkSession, namespace: str = "medallion", root: str | None = None,
               fresh: bool = True, catalog: str | None = None) -> Workspace:
        """Open a workspace under ``root`` (default: the shared checkpoint folder).

        With ``fresh`` the namespace gets a unique suffix and its own sub-folder, so concurrent
        or repeated runs never see each other's tables.
        """
        for name in (namespace, catalog):
            if name is not None and not _NAME.match(name):
                raise ValueError(f"invalid namespace or catalog name: {name!r}")
        base = (root or ensure_checkpoint_dir(spark)).rstrip("/")
        if fresh:
            tag = uuid.uuid4().hex[:12]
            namespace = f"{namespace}_{tag}"
            base = f"{base}/ws-{tag}"
        ws = cls(spark, base, namespace, catalog)
        ws.ensure_namespace()
        return ws

    def ensure_namespace(self) -> None:
        """``CREATE NAMESPACE IF NOT EXISTS``, located in this workspace unless in a plugin."""
        if self.catalog:
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.catalog}.{self.namespace}")
            return
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} LOCATION '{self.root}/warehouse'"
        )

    def table(self, name: str) -> str:
        """Qualified name of a table in this workspace's namespace."""
        if not _NAME.match(name):
            raise ValueError(f"invalid table name: {name!r}")
        prefix = f"{self.catalog}." if self.catalog else ""
        return f"{prefix}{self.namespace}.{name}"

    def raw(self, relative: str) -> str:
        """Path inside the raw landing zone."""
        return f"{self.root}/raw/{relative.lstrip('/')}"

    def state(self, relative: str) -> str:
        """Path for streaming checkpoints and job ledgers."""
        return f"{self.root}/state/{relative.lstrip('/')}"
