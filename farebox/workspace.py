"""Where jobs put the tables they write.

Jobs that materialise results (loaded tables, models, landed files, stream
sinks and checkpoints) write below the session's checkpoint directory, the
shared folder a cluster names in ``spark.checkpoint.dir``.  Each run takes a
fresh sub-folder, so reruns never collide and nothing is ever deleted.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path on it, to list names without a Spark job."""
    return fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a private folder only when unset."""
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Connect) session has no SparkContext; use the setting.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder") from None
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not (sc.master == "local" or sc.master.startswith("local[")):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="farebox-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


class Workspace:
    """A run-scoped folder and a matching set of catalog names.

    ``path(name)`` gives a folder for one table; ``table(name)`` the
    run-unique catalog name of that table, so that concurrent runs in one
    session do not see each other's tables.
    """

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.spark = spark
        run = uuid.uuid4().hex[:12]
        base = root.rstrip("/") if root else checkpoint_root(spark)
        self.root = f"{base}/farebox/{job}-{run}"
        self.prefix = f"{job}_{run}".replace("-", "_")
        #: Aggregates gathered while tables were written, by table.
        self.measured: dict[str, dict] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> str:
        return f"{self.prefix}_{name}"

    def local_path(self, name: str) -> str:
        """The folder as a plain file-system path, for embedded databases."""
        p = self.path(name)
        for scheme in ("file://", "file:"):
            if p.startswith(scheme):
                p = p[len(scheme):]
                break
        os.makedirs(os.path.dirname(p), exist_ok=True)
        return p
