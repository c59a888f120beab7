"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that write tables (snapshots, published tables, stream sinks and their
progress) put them under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``.  A local session without one gets a fresh folder of its
own; a cluster session without one is an error, since a machine-local folder
would not survive the loss of that machine.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; set one only for local sessions.

    The configured ``spark.checkpoint.dir`` is returned as configured, so that
    tables kept by one run are found by the next; Spark itself checkpoints into
    a per-application folder below it.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running parcelkit jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="parcelkit-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for the tables a job keeps, below the session's checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return "/".join([base, "parcelkit", *parts])


def source_tag(path: str) -> str:
    """A short stable name for a source folder, so that kept tables of different inputs never mix."""
    norm = os.path.normpath(str(path))
    return os.path.basename(norm).replace(".", "_") + "-" + hashlib.sha1(norm.encode()).hexdigest()[:10]
