"""Session settings the jobs rely on: a shared checkpoint folder for cutting lineage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    The folder the cluster names in ``spark.checkpoint.dir`` is used as is. A
    session in local mode without one gets a fresh folder of its own; a cluster
    session without one is a configuration error, since a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="postlens-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder, for job outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/postlens-{name}-{uuid.uuid4().hex}"
