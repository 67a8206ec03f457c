import hashlib
import math
from decimal import Decimal

from pyspark.sql import functions as F

from churnkit.operators import features as fx
from churnkit.plans import model_jobs


def test_split_matches_brute_force_and_ignores_layout(spark, sf001):
    rows = model_jobs.model_rows(spark, sf001)
    ids = [r[0] for r in rows.select("CustomerId").collect()]
    order = sorted(ids, key=lambda k: (hashlib.md5(f"42:{k}".encode()).hexdigest(), k))
    m = math.ceil(Decimal("0.2") * len(ids))
    expected = set(order[:m])
    for parts in (1, 5):
        got = fx.assign_split(rows.repartition(parts)).where(F.col("split") == "test").select("CustomerId").collect()
        assert {r[0] for r in got} == expected


def test_eleven_rows_give_three_test_rows(spark):
    df = spark.range(11).select(F.col("id").alias("CustomerId"), F.lit(0).alias("Exited"))
    assert fx.assign_split(df).where(F.col("split") == "test").count() == 3
    shapes = {r[0]: r[1] for r in fx.split_shapes(fx.assign_split(df)).collect()}
    assert shapes == {"test": 3, "train": 8}


def test_balanced_weights_laws(spark, sf001):
    w = model_jobs.balanced_weights(spark, sf001)
    n, total = w.agg(F.count(F.lit(1)), F.sum("weight")).first()
    assert abs(total - n) < 1e-6
    for _, s in w.groupBy("Exited").agg(F.sum("weight")).collect():
        assert abs(s - n / 2) < 1e-6


def test_encoding_is_exact_and_truncates(spark):
    rows = [(1, "France", "Female", Decimal("1.99")), (2, "germany", "Male", Decimal("-1.99")), (3, "Spain", "male", Decimal("0"))]
    df = spark.createDataFrame(rows, "CustomerId long, Geography string, Gender string, Balance decimal(20,2)")
    for c in fx.NUMERIC_FEATURES:
        if c != "Balance":
            df = df.withColumn(c, F.lit(1))
    df = df.withColumn("Exited", F.lit(0))
    got = {r["CustomerId"]: (r["Balance"], r["Geography_Germany"], r["Geography_Spain"], r["Gender_Male"]) for r in fx.encode(df).collect()}
    assert got == {1: (1, 0, 0, 0), 2: (-1, 0, 0, 1), 3: (0, 0, 1, 0)}
