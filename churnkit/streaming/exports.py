"""CSV export files ingested as they land.

Each micro-batch holds whole files (the landing layout keeps a file's lines in
one place) and is parsed with the batch parser.  Files already taken are
recorded in the sink's ``files`` table and skipped if offered again; the file
source's checkpoint records which landed files were read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnkit.sources import csv_export
from churnkit.sources.snapshots import read_parquet_or_none
from churnkit.streaming.sinks import read_batches, write_batch

ROWS = "rows"
REJECTS = "rejected_lines"
FILES = "files"


def start_export_ingest(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start ingesting a streaming DataFrame of export lines (file_name, line_no, line, line_id)."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch
        taken = read_parquet_or_none(spark, os.path.join(out_dir, FILES))
        if taken is not None:
            earlier = taken.where(F.col("batch") != batch_id).select("file_name")
            fresh = batch.join(earlier, on="file_name", how="left_anti")
        parsed = csv_export.parse_lines(fresh).persist()
        try:
            write_batch(csv_export.accepted_rows(parsed), out_dir, ROWS, batch_id)
            write_batch(csv_export.rejected_lines(parsed), out_dir, REJECTS, batch_id)
            write_batch(parsed.select("file_name").distinct(), out_dir, FILES, batch_id)
        finally:
            parsed.unpersist()

    return (
        lines.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def export_ingest_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, ROWS).select(*csv_export.TYPED_COLUMNS)


def export_rejects_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, REJECTS).select("file_name", "line_no", "reason", "line")
