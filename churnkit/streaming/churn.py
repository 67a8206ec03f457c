"""Churn figures kept current while customer export rows stream in.

A row repeating an earlier RowNumber is a copy and is counted once however late
it arrives: ``dropDuplicates`` keeps every RowNumber seen in the checkpointed
state.  The aggregate runs in complete mode, so each batch writes the whole
(small) table of figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnkit.functions.exact import percent
from churnkit.operators.segments import SEGMENT_COLUMNS, _segment_pairs, rate_aggregates
from churnkit.streaming.sinks import read_batches, write_batch

OVERALL = "churn_overall"
SEGMENTS = "segment_rates"


def _start(figures: DataFrame, table: str, out_dir: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(df, out_dir, table, batch_id)

    return (
        figures.writeStream.outputMode("complete")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def start_churn_overall(rows: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the overall churn stream over a streaming DataFrame of customer rows."""
    figures = rows.select("RowNumber", "Exited").dropDuplicates(["RowNumber"]).groupBy().agg(*rate_aggregates())
    return _start(figures, OVERALL, out_dir, checkpoint, trigger or {"availableNow": True})


def start_churn_by_segment(rows: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the per-segment churn stream (gender, country, activity, products, all)."""
    distinct = rows.select("RowNumber", "Exited", *SEGMENT_COLUMNS).dropDuplicates(["RowNumber"])
    expanded = distinct.select("Exited", F.inline(_segment_pairs(SEGMENT_COLUMNS, with_all=True)))
    figures = expanded.groupBy("segment_column", "segment_value").agg(*rate_aggregates())
    return _start(figures, SEGMENTS, out_dir, checkpoint, trigger or {"availableNow": True})


def _latest(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    batches = read_batches(spark, out_dir, table)
    last = batches.agg(F.max("batch").alias("batch"))
    return batches.join(last, on="batch", how="left_semi").drop("batch")


def churn_overall_result(spark: SparkSession, out_dir: str) -> DataFrame:
    figures = _latest(spark, out_dir, OVERALL)
    return figures.select(
        "total_customers",
        "churned_customers",
        percent(F.col("churned_customers"), F.col("total_customers")).alias("churn_rate_pct"),
    )


def churn_by_segment_result(spark: SparkSession, out_dir: str) -> DataFrame:
    figures = _latest(spark, out_dir, SEGMENTS)
    return figures.select(
        "segment_column",
        "segment_value",
        "total_customers",
        "churned_customers",
        percent(F.col("churned_customers"), F.col("total_customers")).alias("churn_rate_pct"),
    )
