"""Where jobs put the tables they write when the caller names no path.

Outputs go under the shared folder the cluster names in ``spark.checkpoint.dir``,
which every executor can reach and which survives the loss of an executor. Only
when the session has no such setting (a local session, as in tests) is a fresh
temporary folder created and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session."""
    try:
        sc = spark.sparkContext
    except Exception:  # sessions that expose no SparkContext (Spark Connect)
        sc = None
    root = spark.conf.get("spark.checkpoint.dir", None)
    if sc is not None:
        root = sc.getCheckpointDir() or root
    if not root and sc is not None and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="orderlens-")
        if sc is not None:
            sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A path that no earlier run used, under the shared root."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
