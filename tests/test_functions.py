import pytest
from pyspark.sql import functions as F

from churnkit.functions.exact import percent, utc_date
from churnkit.functions.welch import welch_columns


def test_percent_rounds_half_away_from_zero_exactly(spark):
    rows = [(2037, 10000), (220, 266), (23, 160), (1, 3), (-23, 160), (0, 5), (5, 0), (None, 5)]
    df = spark.createDataFrame(rows, "num long, den long")
    got = [r[0] for r in df.select(percent(F.col("num"), F.col("den"))).collect()]
    assert got == [20.37, 82.71, 14.38, 33.33, -14.38, 0.0, None, None]


def test_percent_of_money_in_cents(spark):
    df = spark.createDataFrame([(123449999, 1000000000)], "num long, den long")
    df = df.select(F.col("num").cast("decimal(38,0)").alias("num"), F.col("den").cast("decimal(38,0)").alias("den"))
    assert df.select(percent(F.col("num"), F.col("den"))).first()[0] == 12.34


@pytest.mark.parametrize(
    "case, t, dof, p",
    [
        ((7963, 651.85, 95.65, 2037, 645.35, 100.32), 2.634024, 3050.841844, 0.008481),
        ((2, 1.0, 1.0, 2, 0.0, 1.0), 1.0, 2.0, 0.422650),
        ((5, 3.0, 1.0, 7, 3.0, 2.0), 0.0, 9.237592, 1.0),
    ],
)
def test_welch_known_values(spark, case, t, dof, p):
    df = spark.createDataFrame([case], "n0 long, m0 double, s0 double, n1 long, m1 double, s1 double")
    cols = welch_columns(*[F.col(c) for c in df.columns])
    row = df.select(*[v.alias(k) for k, v in cols.items()]).first()
    assert row["t_stat"] == pytest.approx(t, abs=1e-6)
    assert row["df"] == pytest.approx(dof, abs=1e-6)
    assert row["p_value"] == pytest.approx(p, abs=1e-6)


@pytest.mark.parametrize(
    "case",
    [
        (1, 1.0, None, 5, 2.0, 1.0),
        (5, 1.0, 0.0, 5, 2.0, 0.0),
        (5, None, 1.0, 5, 2.0, 1.0),
    ],
)
def test_welch_untestable_rows_are_null(spark, case):
    df = spark.createDataFrame([case], "n0 long, m0 double, s0 double, n1 long, m1 double, s1 double")
    cols = welch_columns(*[F.col(c) for c in df.columns])
    assert df.select(*cols.values()).first() == (None, None, None)


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("SELECT timestamp_micros(1704070800000000) AS ts")  # 2024-01-01 01:00 UTC
        assert str(df.select(utc_date(F.col("ts"))).first()[0]) == "2024-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
