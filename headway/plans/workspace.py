"""Where jobs keep the tables they write.

Jobs that store tables (typed dimensions, the partitioned fact table, rollups,
quarantine, stream sinks and their checkpoints) write under one shared folder
that every executor can reach.  That folder is the cluster's
``spark.checkpoint.dir``; each job run takes a fresh sub-folder of it, so runs
never overwrite each other.  Only a single-machine session without a configured
folder gets a private temporary one (and it is registered as the session's
checkpoint folder, so ``DataFrame.checkpoint`` works too).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, configured on demand for local sessions."""
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="headway-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tables/{job}-{uuid.uuid4().hex[:12]}"
