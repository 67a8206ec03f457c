import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnkit.operators import scores
from churnkit.plans import score_jobs
from churnkit.plans.score_table import create_score_table, quarantined_deliveries, upsert_deliveries
from churnkit.sources.snapshots import read_manifest


@pytest.fixture(scope="module")
def deliveries(spark, sf001):
    return score_jobs.deliveries(spark, sf001)


def test_latest_scores_match_brute_force(deliveries):
    pdf = deliveries.toPandas()
    valid = pdf[pdf.CustomerId.notna() & pdf.score.notna() & ~pdf.score.apply(lambda x: x is not None and math.isnan(x))]
    want = valid.sort_values(["scored_at", "score_id"]).groupby(["scorer", "CustomerId"]).tail(1)
    got = scores.latest_scores(deliveries).toPandas()
    assert len(got) == len(want)
    merged = got.merge(want, on=["scorer", "CustomerId"], suffixes=("", "_w"))
    assert (merged.score_id == merged.score_id_w).all()


def test_dedup_copies_cover_all_rows(deliveries):
    d = scores.dedup_deliveries(deliveries)
    assert d.agg(F.sum("copies")).first()[0] == deliveries.count()
    assert d.select("score_id").distinct().count() == d.count()


def test_out_of_order_matches_brute_force(deliveries):
    pdf = deliveries.select("scorer", "scored_at", "received_at").toPandas()
    pdf["month"] = pdf.received_at.dt.to_period("M").dt.start_time.dt.date  # session zone is UTC
    flags = []
    for _, g in pdf.groupby("scorer"):
        g = g.sort_values("received_at")
        best = pd.NaT
        # Rows with the same received_at must not see each other.
        for _, same in g.groupby("received_at", sort=True):
            for idx, r in same.iterrows():
                flags.append((idx, best is not pd.NaT and r.scored_at < best))
            m = same.scored_at.max()
            best = m if best is pd.NaT else max(best, m)
    pdf["ooo"] = pd.Series(dict(flags))
    want = pdf.groupby(["scorer", "month"]).ooo.sum().to_dict()
    got = {(r["scorer"], r["month"]): r["out_of_order"] for r in scores.lateness_profile(deliveries).collect()}
    assert got == {k: int(v) for k, v in want.items()}


def test_upsert_in_batches_equals_one_pass(spark, deliveries, tmp_path):
    one = scores.latest_scores(deliveries)
    table = str(tmp_path / "scores")
    create_score_table(spark, table)
    first_half = deliveries.where(F.col("received_at") < F.lit("2025-01-01").cast("timestamp"))
    upsert_deliveries(spark, table, first_half, batch_days=90)
    # A rerun over everything continues after the recorded progress point.
    result = upsert_deliveries(spark, table, deliveries, batch_days=200)
    assert result.exceptAll(one).count() == 0 and one.exceptAll(result).count() == 0


def test_upsert_takes_deliveries_received_before_or_at_the_last_one(spark, tmp_path):
    # Made-up deliveries.
    def rows(*values):
        times = "2025-01-{:02d} 10:00:00"
        data = [(i, "s", c, p, None, times.format(scored), times.format(received)) for i, c, p, scored, received in values]
        frame = spark.createDataFrame(data, "score_id long, scorer string, CustomerId long, score double, label int, a string, b string")
        return frame.withColumns({"scored_at": F.to_timestamp("a"), "received_at": F.to_timestamp("b")}).drop("a", "b")

    table = str(tmp_path / "scores")
    create_score_table(spark, table)
    first = [(1, 10, 0.1, 5, 9), (2, None, 0.2, 5, 9)]
    upsert_deliveries(spark, table, rows(*first))
    equal, older = (3, 11, 0.3, 6, 9), (4, 12, 0.4, 2, 3)
    result = upsert_deliveries(spark, table, rows(*first, equal, older))
    assert {r.CustomerId: r.score for r in result.collect()} == {10: 0.1, 11: 0.3, 12: 0.4}
    versions = read_manifest(spark, table)["version"]
    upsert_deliveries(spark, table, rows(*first, equal, older))
    assert read_manifest(spark, table)["version"] == versions
    assert [(r.score_id, r.reason) for r in quarantined_deliveries(spark, table).collect()] == [(2, "null_customer")]


def test_deduplicated_deliveries_are_written(spark, sf001, deliveries):
    written = score_jobs.score_delivery_dedup(spark, sf001)
    assert all("score_delivery_dedup" in file for file in written.inputFiles())
    assert written.agg(F.sum("copies")).first()[0] == deliveries.count()


def test_a_small_batch_rewrites_only_its_buckets(spark, deliveries, tmp_path):
    table = str(tmp_path / "buckets")
    create_score_table(spark, table)
    few = deliveries.where("CustomerId is not null").select("CustomerId").distinct().limit(3)
    late = F.col("received_at") + F.expr("interval 900 days")
    again = deliveries.join(few, "CustomerId").withColumns({"received_at": late, "scored_at": late}).persist()
    upsert_deliveries(spark, table, deliveries)
    before = read_manifest(spark, table)["buckets"]
    result = upsert_deliveries(spark, table, deliveries.unionByName(again))
    after = read_manifest(spark, table)["buckets"]
    assert before.keys() == after.keys() and 1 <= sum(before[k] != after[k] for k in before) <= 3
    want = scores.latest_scores(deliveries.unionByName(again)).select(result.columns)
    assert result.exceptAll(want).isEmpty() and want.exceptAll(result).isEmpty()


def test_a_long_day_is_split(spark):
    """Made-up deliveries of one day, some within the same microsecond."""
    import random

    draw = random.Random(8)
    rows = [("s", 86_400_000_000 + draw.randrange(5_000_000), draw.randrange(10_000_000)) for _ in range(500)]
    moments = spark.createDataFrame(rows, "scorer string, received long, scored long").groupBy("scorer", "received").agg(F.max("scored").alias("scored"))
    for row in scores.latest_before(moments).collect():
        assert row.before == max((scored for _, received, scored in rows if received < row.received), default=None)
