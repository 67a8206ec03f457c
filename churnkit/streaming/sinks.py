"""Idempotent per-batch sinks and their readers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.sources.snapshots import read_parquet_or_none


def batch_path(out_dir: str, table: str, batch_id: int) -> str:
    return os.path.join(out_dir, table, f"batch={batch_id}")


def write_batch(df: DataFrame, out_dir: str, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a replay of the same batch overwrites them."""
    df.write.mode("overwrite").parquet(batch_path(out_dir, table, batch_id))


def read_batches(spark: SparkSession, out_dir: str, table: str, schema: str | None = None) -> DataFrame:
    """All written batches of ``table`` with their ``batch`` number."""
    batches = read_parquet_or_none(spark, os.path.join(out_dir, table))
    if batches is None and schema is not None:
        return spark.createDataFrame([], schema).withColumn("batch", F.lit(None).cast("long"))
    if batches is None:
        raise FileNotFoundError(f"no batches of {table} under {out_dir}")
    return batches


def latest_per_key(batches: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """For each key, the row written by the greatest batch."""
    best = F.max(F.struct(F.col("batch"), *[F.col(c) for c in columns])).alias("_b")
    return batches.groupBy(*keys).agg(best).select(*keys, *[F.col("_b." + c).alias(c) for c in columns])
