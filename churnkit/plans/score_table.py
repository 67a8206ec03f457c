"""The current-score table, upserted from batches of score deliveries.

The table lives in a folder of numbered snapshots with a manifest that names the snapshot of
each bucket of customers, and the days of receipt applied so far.  A batch rewrites only the
buckets of its customers.  For each day the manifest
keeps a digest of the deliveries applied.  A run applies the days whose deliveries differ
from that digest, oldest first, so a delivery that turns up later under an old or an
equal ``received_at`` is applied too, and a day applied before a stop is not repeated.
A batch is merged by keeping, per (scorer, CustomerId), the delivery with the
greatest (scored_at, score_id), which does not depend on batch sizes, arrival
order or replays.  A manifest version is committed only after its snapshot is written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators.scores import SCORE_COLUMNS, invalid_deliveries, latest_scores
from churnkit.sources.snapshots import read_buckets, read_manifest, touched_buckets, write_buckets, write_manifest

SCORE_SCHEMA = "scorer string, CustomerId bigint, score_id bigint, score double, label int, scored_at timestamp, received_at timestamp"
INVALID = "_invalid"
KEY = ["CustomerId"]


def received_day() -> F.Column:
    """Day of receipt, counted from 1970 in UTC."""
    return F.floor(F.unix_micros(F.col("received_at")) / F.lit(86_400_000_000)).cast("int")


def create_score_table(spark: SparkSession, table_dir: str) -> None:
    write_manifest(spark, table_dir, {"version": 0, "buckets": {}, "days": {}})


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_buckets(spark, table_dir, read_manifest(spark, table_dir)["buckets"], SCORE_SCHEMA)


def day_digests(deliveries: DataFrame) -> dict[int, str]:
    """Per day of receipt, the number of deliveries and the sum of their hashes."""
    content = F.xxhash64(*SCORE_COLUMNS).cast("decimal(38,0)")
    days = deliveries.groupBy(received_day().alias("day")).agg(F.count(F.lit(1)).alias("n"), F.sum(content).alias("h"))
    return {row.day: f"{row.n}:{row.h}" for row in days.collect()}


def upsert_deliveries(spark: SparkSession, table_dir: str, deliveries: DataFrame, batch_days: int | None = None) -> DataFrame:
    """Apply the days of ``deliveries`` that the table has not seen, or has seen otherwise.

    With ``batch_days`` set, they are applied in consecutive batches of that many
    days; otherwise they form one batch.
    """
    manifest = read_manifest(spark, table_dir)
    pending = {day: d for day, d in day_digests(deliveries).items() if manifest["days"].get(str(day)) != d}
    batches: dict[int, list[int]] = {}
    for day in sorted(pending):
        batches.setdefault(day // batch_days if batch_days else 0, []).append(day)
    for days in batches.values():
        batch = deliveries.where(received_day().isin(days))
        manifest = _apply_batch(spark, table_dir, manifest, batch, {str(day): pending[day] for day in days})
    return current_table(spark, table_dir)


def _apply_batch(spark: SparkSession, table_dir: str, manifest: dict, batch: DataFrame, days: dict[str, str]) -> dict:
    version = manifest["version"] + 1
    touched = touched_buckets(batch, KEY)
    current = read_buckets(spark, table_dir, {k: v for k, v in manifest["buckets"].items() if k in touched}, SCORE_SCHEMA)
    invalid_deliveries(batch).write.mode("overwrite").parquet(os.path.join(table_dir, INVALID, f"version={version}"))
    merged = latest_scores(current.select(*SCORE_COLUMNS).unionByName(batch.select(*SCORE_COLUMNS)))
    written = write_buckets(merged, KEY, table_dir, version)
    manifest = {"version": version, "buckets": manifest["buckets"] | written, "days": manifest["days"] | days}
    write_manifest(spark, table_dir, manifest)
    return manifest


def quarantined_deliveries(spark: SparkSession, table_dir: str) -> DataFrame:
    """Deliveries that were never applied, with the reason, each once however often its day was applied."""
    return spark.read.parquet(os.path.join(table_dir, INVALID)).drop("version").distinct()
