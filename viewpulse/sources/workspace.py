"""Where jobs put the datasets they write when the caller names no folder.

Outputs go under the shared folder the cluster names in ``spark.checkpoint.dir``, in a new subfolder
per run, so concurrent or repeated runs never touch each other's files. Only a local session without
that setting gets a private temporary folder, as in tests and single-machine use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a temporary folder only in local mode."""
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
    base = tempfile.mkdtemp(prefix="viewpulse-")
    sc.setCheckpointDir(f"{base}/checkpoints")
    return base


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job: <shared root>/viewpulse/<purpose>/<run id>."""
    return f"{shared_root(spark)}/viewpulse/{purpose}/{uuid.uuid4().hex}"
