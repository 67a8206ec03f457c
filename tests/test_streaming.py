import os

from pyspark.sql import functions as F

from churnkit.operators import scores, segments
from churnkit.plans import customer_jobs, score_jobs
from churnkit.sources.tables import read_table
from churnkit.streaming import churn
from churnkit.streaming import scores as stream_scores


def land(df, path, chunks):
    """Append ``df`` to a landing folder as one file per chunk, in order."""
    for c in chunks:
        df.where(c).coalesce(1).write.mode("append").parquet(path)


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_churn_stream_survives_restart_and_late_copies(spark, sf0001, tmp_path):
    raw = read_table(spark, sf0001, "bank_customers")
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    rn = F.col("RowNumber")
    land(raw, landing, [rn % 3 == 0, rn % 3 == 1])
    schema = raw.schema

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        churn.start_churn_by_segment(stream, out, ck).awaitTermination()

    run()
    # More files land after a stop, including copies of rows already counted.
    land(raw, landing, [rn % 3 == 2, rn % 3 == 0])
    run()
    want = segments.segment_rates(customer_jobs.customer_rows(spark, sf0001))
    assert same_rows(churn.churn_by_segment_result(spark, out), want)


def test_latest_scores_stream_equals_batch(spark, sf0001, tmp_path):
    deliveries = score_jobs.deliveries(spark, sf0001)
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    rx = F.col("received_at")
    land(deliveries, landing, [rx < F.lit("2024-07-01").cast("timestamp"), rx >= F.lit("2024-07-01").cast("timestamp")])
    stream = spark.readStream.schema(deliveries.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    for q in stream_scores.start_latest_scores(stream, out, ck):
        q.awaitTermination()
    assert same_rows(stream_scores.latest_scores_result(spark, out), scores.latest_scores(deliveries))
    assert os.path.isdir(os.path.join(out, stream_scores.INVALID))


def test_daily_flags_count_distinct_customers(spark, sf0001, tmp_path):
    deliveries = score_jobs.deliveries(spark, sf0001)
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    rx = F.col("received_at")
    land(deliveries, landing, [rx < F.lit("2025-01-01").cast("timestamp"), rx >= F.lit("2025-01-01").cast("timestamp")])
    stream = spark.readStream.schema(deliveries.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    stream_scores.start_daily_flags(stream, out, ck).awaitTermination()
    valid = scores.valid_deliveries(deliveries).withColumn("day", F.to_date("scored_at"))
    want = valid.groupBy("scorer", "day").agg(
        F.countDistinct("CustomerId").alias("customers_scored"),
        F.countDistinct(F.when(F.col("score") >= 0.3, F.col("CustomerId"))).alias("customers_flagged"),
    )
    assert same_rows(stream_scores.daily_flags_result(spark, out), want)


def test_daily_flags_count_deliveries_however_late(spark, tmp_path):
    schema = "scorer string, CustomerId bigint, score double, scored_at timestamp"
    day = lambda text: F.lit(text).cast("timestamp")
    rows = spark.createDataFrame([("a", 1, 0.5), ("a", 2, 0.1)], "scorer string, CustomerId bigint, score double")
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")

    def deliver(df, scored_at):
        df.withColumn("scored_at", day(scored_at)).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schema).parquet(landing)
        stream_scores.start_daily_flags(stream, out, ck).awaitTermination()

    deliver(rows.where("CustomerId = 1"), "2024-01-05 12:00:00")
    deliver(rows.where("CustomerId = 1"), "2024-06-01 12:00:00")
    deliver(rows, "2024-01-05 13:00:00")  # five months late, and one customer again
    found = {(str(r["day"]), r["customers_scored"], r["customers_flagged"]) for r in stream_scores.daily_flags_result(spark, out).collect()}
    assert found == {("2024-01-05", 2, 1), ("2024-06-01", 1, 1)}
