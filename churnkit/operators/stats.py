"""Welch's two-sample t-test over summary tables and raw rows.

Summaries are built with one aggregation of sufficient statistics (count, mean
and sample deviation per side), so the test runs on any number of measures and
segments in one job; no value is rounded before the test.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.functions.welch import welch_columns
from churnkit.sources.customers import LABEL

#: Numeric measures compared between retained and churned customers.
MEASURES = ["CreditScore", "Age", "Tenure", "Balance", "EstimatedSalary"]
ALPHA = 0.05

SUMMARY_COLUMNS = ["n0", "mean0", "sd0", "n1", "mean1", "sd1"]


def with_welch(summaries: DataFrame) -> DataFrame:
    """Append ``t_stat``, ``df`` and ``p_value`` to a table of two-group summaries."""
    cols = welch_columns(*[F.col(c) for c in SUMMARY_COLUMNS])
    return summaries.withColumns(cols)


def group_summaries(rows: DataFrame, measures: Sequence[str] = MEASURES, by: Sequence[str] = (), label: str = LABEL) -> DataFrame:
    """Count, mean and sample deviation of each measure for outcome 0 and 1, per ``by`` group.

    Counts are of non-null values.  Rows with a null outcome join no side but
    still make their ``by`` group exist.  Without ``by``, every measure has a row, also when
    there are no rows to test.
    """
    sides = []
    for measure in measures:
        for side in (0, 1):
            v = F.when(F.col(label) == side, F.col(measure).cast("double"))
            sides += [
                F.count(v).alias(f"{measure}_n{side}"),
                F.avg(v).alias(f"{measure}_mean{side}"),
                F.stddev_samp(v).alias(f"{measure}_sd{side}"),
            ]
    entries = [
        F.struct(F.lit(m).alias("measure"), *[F.col(f"{m}_{c}").alias(c) for c in SUMMARY_COLUMNS]) for m in measures
    ]
    return rows.groupBy(*by).agg(*sides).select(*by, F.inline(F.array(*entries)))


def welch_ttest(rows: DataFrame, measures: Sequence[str] = MEASURES, by: Sequence[str] = (), label: str = LABEL) -> DataFrame:
    """Welch's test of each measure between outcome 0 and 1, per ``by`` group."""
    return with_welch(group_summaries(rows, measures, by, label))


def verdict(tested: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Add ``significant`` (strict ``p < alpha``), ``mean_diff`` and ``alpha``."""
    return tested.withColumns(
        {
            "alpha": F.lit(float(alpha)),
            "significant": F.when(F.col("p_value").isNotNull(), F.col("p_value") < alpha),
            "mean_diff": F.col("mean0") - F.col("mean1"),
        }
    )


#: Documented scales of measures with a fixed range.
MEASURE_SCALES = {"CreditScore": (300, 850), "Tenure": (0, 10)}


def summary_row_problems(summaries: DataFrame) -> DataFrame:
    """Summary rows that cannot be tested or are inconsistent, with their problems in order.

    Problems: mean_missing, sd_missing, negative, too_small, no_spread, off_scale.
    """
    n0, n1 = F.col("n0"), F.col("n1")
    mean_missing = ((n0 >= 1) & F.col("mean0").isNull()) | ((n1 >= 1) & F.col("mean1").isNull())
    sd_missing = ((n0 >= 2) & F.col("sd0").isNull()) | ((n1 >= 2) & F.col("sd1").isNull())
    negative = (n0 < 0) | (n1 < 0) | (F.col("sd0") < 0) | (F.col("sd1") < 0)
    too_small = (n0 < 2) | (n1 < 2)
    no_spread = (F.col("sd0") == 0) & (F.col("sd1") == 0)
    off_scale = F.lit(False)
    for measure, (lo, hi) in MEASURE_SCALES.items():
        outside = F.lit(False)
        for m in ("mean0", "mean1"):
            outside = outside | F.coalesce((F.col(m) < lo) | (F.col(m) > hi), F.lit(False))
        off_scale = off_scale | ((F.col("measure") == measure) & outside)
    checks = [
        ("mean_missing", mean_missing),
        ("sd_missing", sd_missing),
        ("negative", negative),
        ("too_small", too_small),
        ("no_spread", no_spread),
        ("off_scale", off_scale),
    ]
    problems = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
        lambda x: x.isNotNull(),
    )
    return summaries.select("summary_id", "measure", "segment", problems.alias("problems")).where(F.size("problems") > 0)
