"""Outreach jobs: the scored holdout export and the dashboard refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators import outreach, scores
from churnkit.plans.model_jobs import split_rows
from churnkit.plans.score_jobs import FOREST_SCORER, deliveries
from churnkit.sources.tables import new_output_dir


def scored_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Holdout customers of the seeded split with the forest scorer's current score."""
    holdout = split_rows(spark, root).where(F.col("split") == "test")
    return outreach.scored_customers(holdout, scores.latest_scores(deliveries(spark, root)), FOREST_SCORER)


def holdout_outcome_share(spark: SparkSession, root: str) -> DataFrame:
    return outreach.outcome_share(scored_holdout(spark, root))


def holdout_churn_by_geography(spark: SparkSession, root: str) -> DataFrame:
    return outreach.churn_by_geography(scored_holdout(spark, root))


def high_risk_count(spark: SparkSession, root: str) -> DataFrame:
    return outreach.high_risk_count(scored_holdout(spark, root))


def high_risk_list(spark: SparkSession, root: str) -> DataFrame:
    return outreach.high_risk_list(scored_holdout(spark, root))


def export_scored_holdout(scored: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the scored holdout as CSV with a header, quoting like common CSV tools.

    Quotes inside fields are doubled and edge spaces are kept; ``single_file``
    writes one part file, for small exports only.
    """
    out = scored.coalesce(1) if single_file else scored
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Export the scored holdout and write every dashboard panel table.

    Returns the numeric panels as one long table.
    """
    out = new_output_dir(spark, "dashboard_refresh")
    # The scored holdout is written once and every panel reads it back, so the
    # forest scores each row once and a lost executor never rescores.
    scored_holdout(spark, root).write.mode("overwrite").parquet(f"{out}/scored_holdout")
    scored = spark.read.parquet(f"{out}/scored_holdout")
    export_scored_holdout(scored, f"{out}/outreach_export")
    outreach.outcome_share(scored).write.mode("overwrite").parquet(f"{out}/outcome_share")
    outreach.churn_by_geography(scored).write.mode("overwrite").parquet(f"{out}/churn_by_geography")
    outreach.high_risk_count(scored).write.mode("overwrite").parquet(f"{out}/high_risk_count")
    outreach.high_risk_list(scored).write.mode("overwrite").parquet(f"{out}/high_risk_list")
    outreach.dashboard_panels(scored).write.mode("overwrite").parquet(f"{out}/panels")
    return spark.read.parquet(f"{out}/panels")
