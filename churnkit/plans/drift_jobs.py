"""Watching whether exported customers still look like those that the models were trained on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators import drift
from churnkit.operators import features as fx
from churnkit.plans.export_jobs import parsed_lines
from churnkit.plans.model_jobs import split_rows
from churnkit.sources.csv_export import accepted_rows
from churnkit.sources.customers import LABEL
from churnkit.sources.tables import new_output_dir

NUMBERS = ["CreditScore", "Age", "Tenure", "Balance", "EstimatedSalary"]
CATEGORIES = ["Geography", "Gender", "NumOfProducts", "HasCrCard", "IsActiveMember", LABEL]


def export_month(file_name: Column) -> Column:
    """First day of the month that a ``YYYY-MM`` folder in the path names; null without one."""
    return F.try_to_date(F.concat(F.regexp_extract(file_name, r"(?:^|/)(\d{4}-(?:0[1-9]|1[0-2]))/", 1), F.lit("-01")), "yyyy-MM-dd")


def drift_by_period(rows: DataFrame, base: DataFrame) -> DataFrame:
    """Per ``period`` of ``rows`` and column: rows, nulls and the ``distance`` to ``base`` (null if either side has no values)."""
    columns = [*NUMBERS, *CATEGORIES]
    nulls = rows.groupBy("period").agg(F.count("*").alias("n_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    sizes = nulls.unpivot(["period", "n_rows"], columns, "column_name", "n_null")
    distances = [drift.category_distances(rows, base, CATEGORIES), *[drift.number_distances(rows, base, c) for c in NUMBERS]]
    return sizes.join(reduce(DataFrame.unionByName, distances), ["period", "column_name"], "left")


def monthly_export_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per export month and column, how far the exported customers are from the training rows."""
    out = new_output_dir(spark, "monthly_export_drift")
    columns = [*fx.RAW_FEATURES, LABEL]
    exported = accepted_rows(parsed_lines(spark, root)).select(export_month(F.col("file_name")).alias("period"), *columns)
    # Both sides are read once per column, so they are written first.
    exported.where("period is not null").write.parquet(f"{out}/exported")
    split_rows(spark, root).where("split = 'train'").select(*columns).write.parquet(f"{out}/base")
    found = drift_by_period(spark.read.parquet(f"{out}/exported"), spark.read.parquet(f"{out}/base"))
    return found.select(F.col("period").alias("month"), "column_name", "n_rows", "n_null", "distance")
