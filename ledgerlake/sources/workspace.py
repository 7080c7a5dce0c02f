"""Shared scratch folders for jobs that write before they read back.

Everything a job writes for itself goes under the folder the cluster names
in ``spark.checkpoint.dir`` (or the SparkContext's checkpoint directory),
which on a cluster is shared storage every executor can reach.  Only a
local-mode session without that setting gets a fresh local folder, and the
session's checkpoint directory is set to it so ``DataFrame.checkpoint``
works there too.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set only if unset in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="ledgerlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/ledgerlake/{purpose}-{uuid.uuid4().hex}"
