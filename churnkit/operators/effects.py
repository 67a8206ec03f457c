"""How strongly single features relate to churn, on one scale from 0 to 1."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.sources.customers import LABEL


def driver_effects(rows: DataFrame, numbers: Sequence[str], categories: Sequence[str]) -> DataFrame:
    """``feature``, ``kind``, ``n_rows``, ``effect`` and ``rank_no`` for every feature.

    Numbers are measured by the absolute Pearson correlation with the outcome, categories by the
    correlation ratio: the root of the share of the outcome's variance that lies between the
    category's values.  Only rows with an outcome of 0 or 1 and a value count.  The effect is null
    where the outcome or the feature has a single value.  One aggregation serves all features: the
    grouping sets are one per category, and one over all rows for the numbers.
    """
    outcome = F.col(LABEL).cast("double")
    known = rows.where(F.col(LABEL).isin(0, 1))
    single = lambda value, y: (F.min(value) == F.max(value)) | (F.min(y) == F.max(y))

    def number(name: str) -> F.Column:
        x, y = F.col(f"number_{name}"), F.when(F.col(f"number_{name}").isNotNull(), outcome)
        correlation = F.abs(F.covar_pop(x, y)) / F.sqrt(F.var_pop(x) * F.var_pop(y))
        return F.struct(F.lit(name).alias("feature"), F.count(x).alias("n_rows"), F.when(~single(x, y), correlation).alias("effect"))

    columns = [LABEL, *categories, *[F.col(name).cast("double").alias(f"number_{name}") for name in numbers]]
    grouped = known.select(*columns).groupingSets([*[[name] for name in categories], []], *categories).agg(
        F.grouping_id().alias("without"), F.count("*").alias("n"), F.sum(outcome).alias("churned"), F.array(*map(number, numbers)).alias("numbers")
    )
    every = 2 ** len(categories) - 1
    of_numbers = grouped.where(F.col("without") == every).select(F.inline("numbers"))
    # The grouping id has a bit for each category that a row is not grouped by, the last one lowest.
    entries = [
        F.when((F.col("without") == every - 2 ** (len(categories) - 1 - k)) & F.col(name).isNotNull(), F.lit(name))
        for k, name in enumerate(categories)
    ]
    values = grouped.select(F.coalesce(*entries).alias("feature"), "n", "churned").where("feature is not null")
    total, churned = F.sum("n").over(Window.partitionBy("feature")), F.sum("churned").over(Window.partitionBy("feature"))
    mean = churned / total
    parts = values.select("feature", "n", mean.alias("mean"), (F.col("n") * F.pow(F.col("churned") / F.col("n") - mean, 2)).alias("between"))
    variance = F.sum("n") * F.first("mean") * (1 - F.first("mean"))
    of_categories = parts.groupBy("feature").agg(
        F.sum("n").alias("n_rows"),
        F.when((F.count("*") > 1) & (variance > 0), F.sqrt(F.least(F.lit(1.0), F.sum("between") / F.when(variance > 0, variance)))).alias("effect"),
    )
    # Features without any value have no group.
    kinds = [(name, "numeric") for name in numbers] + [(name, "category") for name in categories]
    names = rows.sparkSession.createDataFrame(kinds, "feature string, kind string")
    place = F.row_number().over(Window.orderBy(F.desc_nulls_last("effect"), "feature"))  # one row per feature
    found = names.join(of_numbers.unionByName(of_categories), "feature", "left").fillna(0, ["n_rows"])
    return found.select("feature", "kind", "n_rows", "effect", place.alias("rank_no"))
