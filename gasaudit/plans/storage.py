"""Where the audit keeps materialized intermediates and written results."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder). Only a local session without one gets a fresh
    temporary folder; a cluster session without one is an error, since a
    machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder before running the audit jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gasaudit-"))
    return sc.getCheckpointDir().rstrip("/")


def durable_root(spark: SparkSession) -> str:
    """The configured shared folder itself, the same in every session.

    Results and stream state live here. ``shared_root`` is a new folder below it for
    each session, for intermediates that nobody reads later.
    """
    session_folder = shared_root(spark)
    return (spark.conf.get("spark.checkpoint.dir", None) or session_folder.rpartition("/")[0]).rstrip("/")


def dataset_key(tables_dir: str) -> str:
    """Short stable key of an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
