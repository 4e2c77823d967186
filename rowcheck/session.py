"""Where jobs write: the cluster's shared checkpoint folder.

Jobs that write tables, stream checkpoints or CSV outputs put them under the
folder named by ``spark.checkpoint.dir`` (a shared file system on a cluster),
in a fresh sub-folder per run. On a local master with no folder configured, a
new temporary folder is taken; on a cluster the setting is required, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; set to a new local folder only on a local master."""
    try:
        sc = spark.sparkContext
    except Exception:
        # Without a reachable SparkContext (Spark Connect) only the session setting can name the folder.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
        return configured.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # getCheckpointDir adds a per-application folder below the configured one.
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    local = tempfile.mkdtemp(prefix="rowcheck-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def use_checkpoints(spark: SparkSession) -> None:
    """Let ``DataFrame.checkpoint`` write to the shared folder, unless a folder is set already."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` below the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
