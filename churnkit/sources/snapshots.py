"""Tables kept as versions under one folder, of which a merge rewrites only what it touches.

Rows are dealt into buckets by a hash of their key.  A version writes the buckets that changed into
a ``snapshot-NNNNNN`` folder.  A ``_manifest`` folder holds one small JSON record per version, which
names the snapshot that each bucket is in.  A version's record is written only after everything it
names is completely written, and readers take the greatest version, so a stop at any point leaves
the last complete version current and a rerun writes the next version again from scratch.  Every
read and write goes through Spark, so the folder may be on any filesystem the cluster reaches
(HDFS, object stores, a shared mount).
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "_manifest"
#: Buckets of a table, fixed when it is created.
BUCKETS = 64
BUCKET = "_bucket"


def snapshot_name(version: int) -> str:
    return f"snapshot-{version:06d}"


def write_manifest(spark: SparkSession, table_dir: str, manifest: dict) -> None:
    """Commit ``manifest`` (a dict with an int ``version``) as the table's newest version."""
    record = spark.createDataFrame([(json.dumps(manifest, sort_keys=True),)], "value string")
    record.coalesce(1).write.mode("overwrite").text(f"{table_dir}/{MANIFEST}/version={manifest['version']}")


def read_manifest(spark: SparkSession, table_dir: str) -> dict:
    """The manifest of the greatest committed version."""
    newest = spark.read.text(f"{table_dir}/{MANIFEST}").orderBy(F.col("version").desc()).first()
    if newest is None:
        raise FileNotFoundError(f"no snapshot table at {table_dir}")
    return json.loads(newest["value"])


def read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def bucket_of(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int")


def touched_buckets(rows: DataFrame, keys: Sequence[str]) -> set[str]:
    """The buckets that ``rows`` fall into, ``BUCKETS`` at most."""
    return {str(row[0]) for row in rows.select(bucket_of(keys)).distinct().collect()}


def write_buckets(rows: DataFrame, keys: Sequence[str], table_dir: str, version: int) -> dict[str, str]:
    """Write ``rows`` as the new content of their buckets; return the snapshot of each bucket written."""
    snapshot = snapshot_name(version)
    path = f"{table_dir}/{snapshot}"
    # Few files per bucket, and more than one where a bucket is large.
    dealt = rows.withColumn(BUCKET, bucket_of(keys)).hint("rebalance", BUCKET)
    dealt.write.mode("overwrite").partitionBy(BUCKET).parquet(path)
    written = read_parquet_or_none(rows.sparkSession, path)
    return {} if written is None else {str(row[0]): snapshot for row in written.select(BUCKET).distinct().collect()}


def read_buckets(spark: SparkSession, table_dir: str, buckets: dict[str, str], schema) -> DataFrame:
    """The rows of ``buckets``, a part or all of those that a manifest names."""
    paths = [f"{table_dir}/{snapshot}/{BUCKET}={bucket}" for bucket, snapshot in sorted(buckets.items())]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
