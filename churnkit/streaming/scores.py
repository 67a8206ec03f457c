"""Score deliveries as a stream: current scores, daily flag counts, outreach alerts.

Deliveries arrive in received_at order, some weeks after they were scored and
some twice.  None is too late to count.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnkit.functions.exact import utc_date
from churnkit.operators.scores import is_valid_delivery
from churnkit.streaming.sinks import batch_path, latest_per_key, read_batches, write_batch

CURRENT = "current_scores"
INVALID = "invalid_deliveries"
DAILY = "daily_flag_counts"
DAILY_EVENTS = "daily_flag_events"
EVENT_COLUMNS = ["scorer", "CustomerId", "kind", "day"]
EVENT_SCHEMA = "scorer string, CustomerId bigint, kind string, day date"
ALERTS = "alert_state"
FLAG_CUTOFF = 0.3


def _sink(out_dir: str, table: str):
    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(df, out_dir, table, batch_id)

    return sink


def start_latest_scores(deliveries: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Keep each customer's latest valid score per scorer.

    The state holds, per (scorer, CustomerId), the delivery with the greatest
    (scored_at, score_id); a late delivery with an older scored_at never
    replaces it.  Update mode writes only the keys a batch changed.  Invalid
    deliveries are quarantined by a second query on the same source.
    """
    trigger = trigger or {"availableNow": True}
    best = F.max(F.struct("scored_at", "score_id", "score", "label", "received_at")).alias("_best")
    current = (
        deliveries.where(is_valid_delivery())
        .groupBy("scorer", "CustomerId")
        .agg(best)
        .select("scorer", "CustomerId", *[F.col("_best." + c).alias(c) for c in ("score_id", "score", "label", "scored_at", "received_at")])
    )
    q1 = (
        current.writeStream.outputMode("update")
        .foreachBatch(_sink(out_dir, CURRENT))
        .option("checkpointLocation", checkpoint + "/current")
        .trigger(**trigger)
        .start()
    )
    q2 = (
        deliveries.where(~is_valid_delivery())
        .writeStream.foreachBatch(_sink(out_dir, INVALID))
        .option("checkpointLocation", checkpoint + "/invalid")
        .trigger(**trigger)
        .start()
    )
    return [q1, q2]


def latest_scores_result(spark: SparkSession, out_dir: str) -> DataFrame:
    cols = ["score_id", "score", "label", "scored_at", "received_at"]
    return latest_per_key(read_batches(spark, out_dir, CURRENT), ["scorer", "CustomerId"], cols)


def start_daily_flags(deliveries: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Count distinct customers scored and flagged per scorer and UTC day of scoring.

    Each valid delivery yields a 'scored' event and, at 0.3 or above, a
    'flagged' event.  Each batch keeps those that no earlier batch stored, and
    writes their counts; the final counts are the sums.  Stored events are
    partitioned by day, and a batch reads only the days it touches, so a delivery
    may be late by any time without state that grows in memory.
    """
    kinds = F.array(F.lit("scored"), F.when(F.col("score") >= FLAG_CUTOFF, F.lit("flagged")))
    events = (
        deliveries.where(is_valid_delivery())
        .select("scorer", "CustomerId", F.explode(kinds).alias("kind"), utc_date(F.col("scored_at")).alias("day"))
        .where(F.col("kind").isNotNull())
    )

    def sink(df: DataFrame, batch_id: int) -> None:
        days = [row["day"] for row in df.select("day").distinct().collect()]  # calendar days, so few
        stored = read_batches(df.sparkSession, out_dir, DAILY_EVENTS, EVENT_SCHEMA)
        # A batch that is run again does not see what it stored before.
        seen = stored.where((F.col("batch") < batch_id) & F.col("day").isin(days)).select(*(F.col(c).alias(f"_{c}") for c in EVENT_COLUMNS))
        same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in EVENT_COLUMNS))
        new = df.distinct().join(seen, same, "left_anti")
        path = batch_path(out_dir, DAILY_EVENTS, batch_id)
        new.write.mode("overwrite").partitionBy("day").parquet(path)
        written = read_batches(df.sparkSession, out_dir, DAILY_EVENTS, EVENT_SCHEMA).where(F.col("batch") == batch_id)
        write_batch(written.groupBy("scorer", "day", "kind").count(), out_dir, DAILY, batch_id)

    return (
        events.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def daily_flags_result(spark: SparkSession, out_dir: str) -> DataFrame:
    counts = read_batches(spark, out_dir, DAILY)
    return counts.groupBy("scorer", "day").agg(
        F.sum(F.when(F.col("kind") == "scored", F.col("count")).otherwise(0)).cast("long").alias("customers_scored"),
        F.sum(F.when(F.col("kind") == "flagged", F.col("count")).otherwise(0)).cast("long").alias("customers_flagged"),
    )


def start_high_risk_alerts(deliveries: DataFrame, out_dir: str, checkpoint: str, scorer: str = "forest_v1", trigger: dict | None = None) -> StreamingQuery:
    """Track, per customer the scorer flags at 0.3 or above, the first flag time,
    the highest flagged score and the number of flagging deliveries."""
    flagged = deliveries.where(is_valid_delivery() & (F.col("scorer") == scorer) & (F.col("score") >= FLAG_CUTOFF))
    state = flagged.groupBy("CustomerId").agg(
        F.min("scored_at").alias("first_flagged_at"),
        F.max("score").alias("max_score"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return (
        state.writeStream.outputMode("update")
        .foreachBatch(_sink(out_dir, ALERTS))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def high_risk_alerts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_per_key(read_batches(spark, out_dir, ALERTS), ["CustomerId"], ["first_flagged_at", "max_score", "deliveries"])
