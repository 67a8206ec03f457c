"""How far a column's values in each period differ from those of a base table.

Categories differ by half the sum of the absolute differences in share.  Numbers differ by the
greatest difference in the share of values up to any value v.  Between two values of a period only
the base's share grows, so that greatest difference lies at a value of the period, or just below it.

Running shares are taken over ranges of values that hold about as many base rows each, with the
totals of the ranges before added.  So no task sees a whole column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges that a column of numbers is cut into, at approximate quantiles of the base.
RANGES = 256

RESULT = ["period", "column_name", "distance"]


def category_distances(rows: DataFrame, base: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``distance`` per ``period`` of ``rows`` and column, with values compared as exact text.

    The shares of the base add up to 1.  So the values that a period lacks need no rows: they make up
    1 less the base's shares of the values that it has.
    """
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
    n = F.count("*").alias("n")
    share = lambda *of: (F.col("n") / F.sum("n").over(Window.partitionBy(*of))).alias("share")  # one row per distinct value
    own = rows.select("period", pairs).where("value is not null").groupBy("period", "column_name", "value").agg(n)
    own = own.select("period", "column_name", "value", share("period", "column_name"))
    other = base.select(pairs).where("value is not null").groupBy("column_name", "value").agg(n)
    other = other.select("column_name", "value", share("column_name").alias("base_share"))
    present = other.select("column_name").distinct()
    base_share = F.coalesce("base_share", F.lit(0.0))
    total = 1 + F.sum(F.abs(F.col("share") - base_share) - base_share)
    sums = own.join(present, "column_name").join(other, ["column_name", "value"], "left").groupBy("period", "column_name").agg(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), total / 2)).alias("distance")
    )
    return sums.select(RESULT)


def number_distances(rows: DataFrame, base: DataFrame, column: str, ranges: int = RANGES) -> DataFrame:
    """``distance`` per ``period`` of ``rows`` for a column of numbers."""
    value = F.col(column).cast("double").alias("value")
    own, other = rows.select("period", value).where("value is not null"), base.select(value).where("value is not null")
    cuts = other.approxQuantile("value", [k / ranges for k in range(1, ranges)], 0.25 / ranges)
    if not cuts:
        return rows.sparkSession.createDataFrame([], "period date, column_name string, distance double")
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    counts = own.groupBy("period", "value").agg(F.count("*").alias("n"), F.lit(0).cast("long").alias("base_n")).unionByName(
        other.groupBy("value").agg(F.lit(0).cast("long").alias("n"), F.count("*").alias("base_n")), allowMissingColumns=True
    )
    counts = Bucketizer(splits=splits, inputCol="value", outputCol="range").transform(counts)

    upto = Window.unboundedPreceding, Window.currentRow
    base_at = Window.partitionBy("range").orderBy("value").rangeBetween(*upto)
    here = F.sum("base_n").over(Window.partitionBy("range", "value"))
    marked = counts.select("period", "value", "range", "n", F.sum("base_n").over(base_at).alias("base_upto"), here.alias("base_here"))
    marked = marked.where("period is not null").withColumn("upto", F.sum("n").over(Window.partitionBy("period", "range").orderBy("value")))
    # Totals of the ranges before: one row per range, and per period and range.
    before = lambda *of: Window.partitionBy(*of).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    base_totals = counts.groupBy("range").agg(F.sum("base_n").alias("t")).select(
        "range", F.coalesce(F.sum("t").over(before()), F.lit(0)).alias("base_before"), F.sum("t").over(Window.partitionBy()).alias("base_total"))
    totals = counts.where("period is not null").groupBy("period", "range").agg(F.sum("n").alias("t")).select(
        "period", "range", F.coalesce(F.sum("t").over(before("period")), F.lit(0)).alias("before"),
        F.sum("t").over(Window.partitionBy("period")).alias("total"))

    def apart(less: F.Column, base_less: F.Column) -> F.Column:
        own_share = (F.col("before") + F.col("upto") - less) / F.col("total")
        return F.abs(own_share - (F.col("base_before") + F.col("base_upto") - base_less) / F.col("base_total"))

    return marked.join(base_totals, "range").join(totals, ["period", "range"]).groupBy("period").agg(
        F.max(F.greatest(apart(F.lit(0), F.lit(0)), apart(F.col("n"), F.col("base_here")))).alias("distance")
    ).select("period", F.lit(column).alias("column_name"), "distance")
