"""Churn rates, deposits at risk and credit-score moments by segment.

The "rate columns" of a group are ``total_customers`` (rows),
``churned_customers`` (rows with outcome 1; a null outcome counts in the total
only) and ``churn_rate_pct`` (their ratio in percent, rounded half away from
zero to two decimals from the exact ratio).  Groups compare values exactly as
stored, and a null value is its own group.

Several segment tables are computed in a single aggregation: each row is
expanded into one row per (segment_column, segment_value) with ``inline``, and
the partial aggregate collapses the expansion before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.exact import cents, percent
from churnkit.sources.customers import LABEL

#: Segment columns of the analysis, in report order.
SEGMENT_COLUMNS = ["Gender", "Geography", "IsActiveMember", "NumOfProducts"]


def rate_aggregates(label: str = LABEL) -> list[Column]:
    """Aggregates giving ``total_customers`` and ``churned_customers``."""
    return [
        F.count(F.lit(1)).alias("total_customers"),
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("churned_customers"),
    ]


def rate_pct() -> Column:
    return percent(F.col("churned_customers"), F.col("total_customers")).alias("churn_rate_pct")


def churn_rate(rows: DataFrame, by: Sequence[str] = (), label: str = LABEL) -> DataFrame:
    """Rate columns per group of ``by`` (one row overall when ``by`` is empty).

    Over an empty table the overall row is ``(0, null, null)``.
    """
    return rows.groupBy(*by).agg(*rate_aggregates(label)).select(
        *by, "total_customers", "churned_customers", rate_pct()
    )


def churn_by_products(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Rate columns per product count, highest count first and the null group first."""
    return churn_rate(rows, ["NumOfProducts"], label).orderBy(F.col("NumOfProducts").desc_nulls_first())


def as_text(col: str) -> Column:
    """A segment value as text: numbers in decimal, strings unchanged, null kept."""
    return F.col(col).cast("string")


def _segment_pairs(columns: Sequence[str], with_all: bool) -> Column:
    pairs = [F.struct(F.lit(c).alias("segment_column"), as_text(c).alias("segment_value")) for c in columns]
    if with_all:
        pairs.append(F.struct(F.lit("all").alias("segment_column"), F.lit(None).cast("string").alias("segment_value")))
    return F.array(*pairs)


def segment_rates(rows: DataFrame, columns: Sequence[str] = SEGMENT_COLUMNS, label: str = LABEL) -> DataFrame:
    """All segment rate tables plus the ``all`` row as one long table, in one pass."""
    expanded = rows.select(F.col(label), F.inline(_segment_pairs(columns, with_all=True)))
    return churn_rate(expanded, ["segment_column", "segment_value"], label)


def churn_rate_cube(rows: DataFrame, columns: Sequence[str] = ("Geography", "Gender", "IsActiveMember", "NumOfProducts"), label: str = LABEL) -> DataFrame:
    """Rate columns for every subset of ``columns`` with all subtotals (one Expand)."""
    columns = list(columns)
    gid = F.grouping_id(*columns)
    names = [F.when(gid.bitwiseAND(1 << (len(columns) - 1 - i)) == 0, F.lit(c)) for i, c in enumerate(columns)]
    return (
        rows.cube(*columns)
        .agg(*rate_aggregates(label), F.concat_ws(",", *names).alias("grouped_by"))
        .select("grouped_by", *columns, "total_customers", "churned_customers", rate_pct())
    )


def segment_rate_ratio(rows: DataFrame, column: str, base_value, label: str = LABEL) -> DataFrame:
    """Each group's unrounded churn rate divided by the base group's rate.

    The ratio is null when the base group is missing or its rate is 0.
    """
    rates = (
        rows.groupBy(column)
        .agg(*rate_aggregates(label))
        .select(
            F.lit(column).alias("segment_column"),
            as_text(column).alias("segment_value"),
            "total_customers",
            (F.col("churned_customers") / F.col("total_customers")).alias("churn_rate"),
        )
    )
    base = rates.where(F.col("segment_value") == F.lit(str(base_value))).select(
        "segment_column", F.col("churn_rate").alias("_base_rate")
    )
    # ``base`` holds at most one row: the grouped values are unique.
    return rates.join(F.broadcast(base), on="segment_column", how="left").select(
        "segment_column",
        "segment_value",
        "total_customers",
        "churn_rate",
        F.when(F.col("_base_rate") != 0, F.col("churn_rate") / F.col("_base_rate")).alias("rate_ratio"),
    )


def balance_by_outcome(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Customers and unrounded mean balance per outcome value."""
    return rows.groupBy(label).agg(
        F.count(F.lit(1)).alias("total_customers"),
        (F.sum("Balance").cast("double") / F.count("Balance")).alias("avg_balance"),
    )


def credit_score_moments(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows, mean and sample standard deviation of credit score per outcome."""
    return rows.groupBy(label).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("CreditScore").alias("mean_creditscore"),
        F.stddev_samp("CreditScore").alias("std_creditscore"),
    )


def balance_share(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Share of all balance held by churned customers beside the churn rate.

    Computed in whole cents, so the percentage is rounded from the exact ratio.
    Null when the total balance is zero or there are no balances.
    """
    churned_bal = F.sum(F.when(F.col(label) == 1, cents(F.col("Balance"))).otherwise(F.lit(0).cast("decimal(38,0)")))
    all_bal = F.sum(cents(F.col("Balance")))
    agg = rows.agg(
        *rate_aggregates(label),
        churned_bal.alias("_churned_cents"),
        all_bal.alias("_all_cents"),
        F.count("Balance").alias("_n_bal"),
    )
    return agg.select(
        F.when(F.col("_n_bal") > 0, percent(F.col("_churned_cents"), F.col("_all_cents"))).alias(
            "pct_balance_from_churned"
        ),
        percent(F.col("churned_customers"), F.col("total_customers")).alias("pct_customers_churned"),
    )


REPORT_COLUMNS = [
    "question",
    "segment_value",
    "total_customers",
    "churned_customers",
    "churn_rate_pct",
    "avg_balance",
    "mean_creditscore",
    "std_creditscore",
    "pct_balance_from_churned",
    "pct_customers_churned",
]


def churn_analysis_report(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """The eight questions of the churn analysis as one long table, from one aggregation.

    Questions: overall, gender, geography, activity, products (rate columns),
    balance_by_outcome and credit_score_by_outcome (per outcome value) and
    balance_share (one row).
    """
    keys = [
        ("overall", F.lit(None).cast("string")),
        ("gender", as_text("Gender")),
        ("geography", as_text("Geography")),
        ("activity", as_text("IsActiveMember")),
        ("products", as_text("NumOfProducts")),
        ("outcome", as_text(label)),
    ]
    pairs = F.array(*[F.struct(F.lit(q).alias("_q"), v.alias("segment_value")) for q, v in keys])
    expanded = rows.select(label, "Balance", "CreditScore", F.inline(pairs))
    agg = expanded.groupBy("_q", "segment_value").agg(
        *rate_aggregates(label),
        F.sum(cents(F.col("Balance"))).alias("_bal_cents"),
        F.sum(F.when(F.col(label) == 1, cents(F.col("Balance")))).alias("_churn_bal_cents"),
        F.count("Balance").alias("_n_bal"),
        F.avg("CreditScore").alias("mean_creditscore"),
        F.stddev_samp("CreditScore").alias("std_creditscore"),
    )
    null_d = F.lit(None).cast("double")
    null_l = F.lit(None).cast("long")
    rate = percent(F.col("churned_customers"), F.col("total_customers"))
    avg_bal = (F.col("_bal_cents").cast("double") / 100.0) / F.col("_n_bal")
    share = F.when(F.col("_n_bal") > 0, percent(F.coalesce(F.col("_churn_bal_cents"), F.lit(0)), F.col("_bal_cents")))

    def out(question, seg, total, churned, rate_c, avg_b, mean_c, std_c, share_c, pct_c):
        return F.struct(
            question.alias("question"),
            seg.alias("segment_value"),
            total.alias("total_customers"),
            churned.alias("churned_customers"),
            rate_c.alias("churn_rate_pct"),
            avg_b.alias("avg_balance"),
            mean_c.alias("mean_creditscore"),
            std_c.alias("std_creditscore"),
            share_c.alias("pct_balance_from_churned"),
            pct_c.alias("pct_customers_churned"),
        )

    seg = F.col("segment_value")
    tot = F.col("total_customers")
    ch = F.col("churned_customers")
    rate_row = out(F.col("_q"), seg, tot, ch, rate, null_d, null_d, null_d, null_d, null_d)
    share_row = out(F.lit("balance_share"), seg, null_l, null_l, null_d, null_d, null_d, null_d, share, rate)
    balance_row = out(F.lit("balance_by_outcome"), seg, tot, null_l, null_d, avg_bal, null_d, null_d, null_d, null_d)
    credit_row = out(
        F.lit("credit_score_by_outcome"),
        seg,
        tot,
        null_l,
        null_d,
        null_d,
        F.col("mean_creditscore"),
        F.col("std_creditscore"),
        null_d,
        null_d,
    )
    rows_out = (
        F.when(F.col("_q") == "overall", F.array(rate_row, share_row))
        .when(F.col("_q") == "outcome", F.array(balance_row, credit_row))
        .otherwise(F.array(rate_row))
    )
    return agg.select(F.inline(rows_out)).select(*REPORT_COLUMNS)


def share_of_rows(rows: DataFrame, by: str, count_name: str = "customers", pct_name: str = "pct_of_customers") -> DataFrame:
    """Rows per value of ``by`` and their percentage of all rows (2 decimals, exact)."""
    counts = rows.groupBy(by).agg(F.count(F.lit(1)).alias(count_name))
    # The window runs over the grouped result: one row per distinct value.
    total = F.sum(count_name).over(Window.partitionBy())
    return counts.select(by, count_name, percent(F.col(count_name), total).alias(pct_name))
