from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from churnkit.operators import segments
from churnkit.plans import customer_jobs
from churnkit.sources.customers import CUSTOMER_SCHEMA, distinct_rows


def make_rows(spark, rows):
    """Customer rows from (RowNumber, Gender, NumOfProducts, IsActiveMember, Balance, Exited) tuples."""
    full = []
    for rn, gender, products, active, balance, exited in rows:
        full.append(
            (rn, 1000 + rn, "Smith", 600, "France", gender, 40, 3,
             None if balance is None else Decimal(balance), products, 1, active, Decimal("1.00"), exited)
        )
    return spark.createDataFrame(full, CUSTOMER_SCHEMA)


def test_overall_counts_null_label_in_total_only(spark):
    df = make_rows(spark, [(1, "Male", 1, 1, "0", 1), (2, "Male", 1, 1, "0", 0), (3, "Male", 1, 1, "0", None)])
    assert segments.churn_rate(df).first() == (3, 1, 33.33)


def test_overall_of_empty_table(spark):
    df = make_rows(spark, []).where(F.lit(False))
    assert segments.churn_rate(df).first() == (0, None, None)


def test_copies_count_once(spark):
    df = make_rows(spark, [(1, "Male", 1, 1, "0", 1), (1, "Male", 1, 1, "0", 1), (2, "Male", 1, 1, "0", 0)])
    assert segments.churn_rate(distinct_rows(df)).first() == (2, 1, 50.0)


def test_products_descending_with_null_first(spark):
    df = make_rows(spark, [(1, "M", 1, 1, "0", 1), (2, "M", None, 1, "0", 0), (3, "M", 4, 1, "0", 1), (4, "M", 2, 0, "0", 0)])
    assert [r[0] for r in segments.churn_by_products(df).collect()] == [None, 4, 2, 1]


def test_balance_share_exact_and_null_when_no_balance(spark):
    df = make_rows(spark, [(1, "M", 1, 1, "1234499.99", 1), (2, "M", 1, 1, "8765500.01", 0)])
    assert segments.balance_share(df).first() == (12.34, 50.0)
    zero = make_rows(spark, [(1, "M", 1, 1, "0", 1), (2, "M", 1, 1, "0", 0)])
    assert segments.balance_share(zero).first()[0] is None


def test_rate_ratio_against_base(spark):
    df = make_rows(spark, [(1, "M", 1, 0, "0", 1), (2, "M", 1, 0, "0", 0), (3, "M", 1, 1, "0", 1), (4, "M", 1, 1, "0", 0),
                           (5, "M", 1, 1, "0", 0), (6, "M", 1, 1, "0", 0)])
    got = {r["segment_value"]: r["rate_ratio"] for r in segments.segment_rate_ratio(df, "IsActiveMember", 1).collect()}
    assert got == {"0": pytest.approx(2.0), "1": pytest.approx(1.0)}


def test_long_tables_agree_with_single_tables(spark, sf001):
    rows = customer_jobs.customer_rows(spark, sf001)
    long = {(r[0], r[1]): tuple(r[2:]) for r in segments.segment_rates(rows).collect()}
    for col in segments.SEGMENT_COLUMNS:
        for r in segments.churn_rate(rows, [col]).collect():
            value = None if r[0] is None else str(r[0])
            assert long[(col, value)] == tuple(r[1:])
    assert long[("all", None)] == tuple(segments.churn_rate(rows).first())
    cube = segments.churn_rate_cube(rows)
    for col in ["Geography", "Gender", "IsActiveMember", "NumOfProducts"]:
        one = {r[col]: (r[5], r[6], r[7]) for r in cube.where(F.col("grouped_by") == col).collect()}
        single = {r[0]: tuple(r[1:]) for r in segments.churn_rate(rows, [col]).collect()}
        assert one == single
    whole = cube.where(F.col("grouped_by") == "").first()
    assert (whole[5], whole[6], whole[7]) == tuple(segments.churn_rate(rows).first())


def test_report_matches_the_separate_questions(spark, sf001):
    rows = customer_jobs.customer_rows(spark, sf001)
    report = {(r["question"], r["segment_value"]): r for r in segments.churn_analysis_report(rows).collect()}
    for r in segments.balance_by_outcome(rows).collect():
        key = ("balance_by_outcome", None if r[0] is None else str(r[0]))
        assert report[key]["avg_balance"] == pytest.approx(r["avg_balance"], rel=1e-12)
    for r in segments.credit_score_moments(rows).collect():
        key = ("credit_score_by_outcome", None if r[0] is None else str(r[0]))
        assert report[key]["mean_creditscore"] == pytest.approx(r["mean_creditscore"], rel=1e-12)
        assert report[key]["std_creditscore"] == pytest.approx(r["std_creditscore"], rel=1e-9)
    share = segments.balance_share(rows).first()
    assert report[("balance_share", None)]["pct_balance_from_churned"] == share[0]


def test_churn_by_geography_matches_duckdb(spark, data_dir):
    path = f"{data_dir}/sf0.01/bank_customers.parquet"
    got = {r[0]: tuple(r[1:]) for r in customer_jobs.churn_by_geography(spark, f"{data_dir}/sf0.01").collect()}
    con = duckdb.connect()
    want = con.execute(
        f"""
        WITH t AS (SELECT DISTINCT * FROM read_parquet('{path}'))
        SELECT Geography, count(*), sum(CASE WHEN Exited = 1 THEN 1 ELSE 0 END)
        FROM t GROUP BY Geography
        """
    ).fetchall()
    for geo, total, churned in want:
        exact = Decimal(100 * churned) / Decimal(total)
        rounded = float(exact.quantize(Decimal("0.01"), rounding="ROUND_HALF_UP"))
        assert got[geo] == (total, churned, rounded)
    assert len(got) == len(want)
