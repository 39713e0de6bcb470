"""Session-level helpers: where written tables and checkpoints live.

Jobs cut long lineages by writing tables into the shared folder named by the
cluster's checkpoint directory. On a cluster that folder must be configured
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``); only a local
session without one gets a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, creating one only for local runs."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return _parent_of_context_folder(current)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster before running jobs"
        )
    folder = tempfile.mkdtemp(prefix="ratecraft-ckpt-")
    sc.setCheckpointDir(folder)
    return folder


def _parent_of_context_folder(path: str) -> str:
    # SparkContext.setCheckpointDir appends a per-application sub folder.
    return path.rsplit("/", 1)[0] if "/" in path.rstrip("/") else path


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run's tables."""
    root = checkpoint_root(spark)
    return os.path.join(root, "ratecraft", f"{label}-{uuid.uuid4().hex[:12]}")
