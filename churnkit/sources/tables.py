"""Locating the input tables and the job's storage folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, quarantines, models and streaming progress under it,
    so that lost executors or a restarted job find them again.  When the
    session names none (a local session), the context's checkpoint folder is
    used, and a fresh scratch folder is made for it if it has none either.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    current = sc.getCheckpointDir()
    if current is None:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="churnkit-"))
        current = sc.getCheckpointDir()
    return current


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A folder for one run of ``job`` under the storage root, never reused."""
    return os.path.join(storage_root(spark), job, uuid.uuid4().hex)
