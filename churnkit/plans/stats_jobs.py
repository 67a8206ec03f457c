"""Significance-test jobs over the customer table and over exported summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators import stats
from churnkit.plans.customer_jobs import customer_rows
from churnkit.sources.tables import read_table

TEST_COLUMNS = ["n0", "mean0", "sd0", "n1", "mean1", "sd1", "t_stat", "df", "p_value"]


def welch_from_summaries(spark: SparkSession, root: str) -> DataFrame:
    summaries = read_table(spark, root, "group_summaries")
    return stats.with_welch(summaries).select("summary_id", "measure", "segment", "t_stat", "df", "p_value")


def summary_row_checks(spark: SparkSession, root: str) -> DataFrame:
    return stats.summary_row_problems(read_table(spark, root, "group_summaries"))


def welch_ttest(spark: SparkSession, root: str) -> DataFrame:
    return stats.welch_ttest(customer_rows(spark, root)).select("measure", *TEST_COLUMNS)


def significance_verdict(spark: SparkSession, root: str) -> DataFrame:
    tested = stats.welch_ttest(customer_rows(spark, root))
    return stats.verdict(tested).select("measure", "p_value", "alpha", "significant", "mean_diff")


def welch_by_geography(spark: SparkSession, root: str) -> DataFrame:
    tested = stats.verdict(stats.welch_ttest(customer_rows(spark, root), by=["Geography"]))
    return tested.select("Geography", "measure", *TEST_COLUMNS, "significant")


def credit_score_ttest_job(spark: SparkSession, root: str) -> DataFrame:
    """Welch's test of credit score between retained and churned customers."""
    rows = customer_rows(spark, root).where(F.col("CreditScore").isNotNull() & F.col("Exited").isNotNull())
    tested = stats.verdict(stats.welch_ttest(rows, ["CreditScore"]))
    return tested.select(*TEST_COLUMNS, "significant", "mean_diff")
