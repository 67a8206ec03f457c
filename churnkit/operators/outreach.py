"""The scored holdout export and the retention dashboard's panels.

The export holds the holdout (test) customers with every column of the customer
table, their current forest churn probability and the outreach flag at 0.3.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.operators.ordering import rank_by_score_desc
from churnkit.operators.segments import churn_rate, share_of_rows
from churnkit.sources.customers import CUSTOMER_COLUMNS

PROBABILITY = "rf_predicted_churn_probability"
FLAG = "rf_predicted_churn_flag_threshold_0.3"
OUTREACH_CUTOFF = 0.3


def scored_customers(holdout: DataFrame, current: DataFrame, scorer: str, cutoff: float = OUTREACH_CUTOFF) -> DataFrame:
    """Holdout rows joined to the scorer's current score, with probability and flag.

    ``holdout`` has the customer columns; ``current`` one row per (scorer,
    CustomerId).  Holdout customers without a current score are not exported.
    """
    scores = current.where(F.col("scorer") == scorer).select("CustomerId", F.col("score").alias(PROBABILITY))
    return holdout.select(*CUSTOMER_COLUMNS).join(scores, on="CustomerId", how="inner").select(
        *CUSTOMER_COLUMNS,
        PROBABILITY,
        (F.col(PROBABILITY) >= cutoff).cast("int").alias(FLAG),
    )


def outcome_share(scored: DataFrame) -> DataFrame:
    return share_of_rows(scored, "Exited")


def churn_by_geography(scored: DataFrame) -> DataFrame:
    return churn_rate(scored, ["Geography"])


def high_risk_count(scored: DataFrame) -> DataFrame:
    return scored.agg(
        F.count_if(F.col(f"`{FLAG}`") == 1).alias("flagged"), F.count(F.lit(1)).alias("total_customers")
    )


def high_risk_list(scored: DataFrame, cutoff: float = OUTREACH_CUTOFF) -> DataFrame:
    """Flagged customers ranked by descending probability, then ascending CustomerId.

    Ranks are computed per (probability, key range) cell with cell offsets, so
    the list is never sorted in a single task, even when many customers tie.
    """
    flagged = scored.where(F.col(PROBABILITY) >= cutoff).select(
        "CustomerId", "Surname", "Geography", "Gender", "Age", "Balance", "Exited", PROBABILITY
    )
    ranked = rank_by_score_desc(flagged, PROBABILITY, "CustomerId")
    return ranked.select(
        "rank_no", "CustomerId", "Surname", "Geography", "Gender", "Age", "Balance", "Exited", PROBABILITY
    ).orderBy("rank_no")


def dashboard_panels(scored: DataFrame) -> DataFrame:
    """The dashboard's numeric panels as one long (panel, item, value) table."""
    share = outcome_share(scored).select(
        F.lit("outcome_share").alias("panel"),
        F.col("Exited").cast("string").alias("item"),
        F.col("pct_of_customers").alias("value"),
    )
    geo = churn_by_geography(scored).select(
        F.lit("churn_by_geography").alias("panel"), F.col("Geography").alias("item"), F.col("churn_rate_pct").alias("value")
    )
    count = high_risk_count(scored).select(
        F.lit("high_risk_count").alias("panel"), F.lit(None).cast("string").alias("item"), F.col("flagged").cast("double").alias("value")
    )
    return share.unionByName(geo).unionByName(count)
