"""The typed 14-column customer table.

The customer export arrives with copies: rows that repeat a ``RowNumber`` are
the same row.  Every customer-table job therefore counts a ``RowNumber`` once.
Loading keeps the values as they are (no trimming or recasing) and quarantines
rows that cannot be keyed or break the declared text widths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The table's columns in order, with their declared types.
CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("RowNumber", T.LongType()),
        T.StructField("CustomerId", T.LongType()),
        T.StructField("Surname", T.StringType()),
        T.StructField("CreditScore", T.IntegerType()),
        T.StructField("Geography", T.StringType()),
        T.StructField("Gender", T.StringType()),
        T.StructField("Age", T.IntegerType()),
        T.StructField("Tenure", T.IntegerType()),
        T.StructField("Balance", T.DecimalType(20, 2)),
        T.StructField("NumOfProducts", T.IntegerType()),
        T.StructField("HasCrCard", T.IntegerType()),
        T.StructField("IsActiveMember", T.IntegerType()),
        T.StructField("EstimatedSalary", T.DecimalType(20, 2)),
        T.StructField("Exited", T.IntegerType()),
    ]
)
CUSTOMER_COLUMNS = [f.name for f in CUSTOMER_SCHEMA.fields]

#: Declared maximum widths of text columns, in Unicode code points.
TEXT_WIDTHS = {"Surname": 50, "Geography": 20, "Gender": 10}

LABEL = "Exited"


def conform(df: DataFrame) -> DataFrame:
    """Project and cast to the declared 14 columns in table order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CUSTOMER_SCHEMA.fields])


def distinct_rows(df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """One row per ``RowNumber``: copies of a row collapse into one.

    Copies are equal in every column, so any representative is the row.  With ``columns``
    named, only those are read and kept beside ``RowNumber``; text among them then needs no sort.
    """
    if columns:
        return df.select("RowNumber", *columns).distinct()
    return df.dropDuplicates(["RowNumber"])


def shared_keys(rows: DataFrame) -> DataFrame:
    """``CustomerId`` values held by two or more distinct rows, with their count.

    ``rows`` must already hold one row per ``RowNumber``.  Only the conflicting
    keys survive the aggregate, so the result is usually tiny and AQE
    broadcasts it when joined back.
    """
    return (
        rows.where(F.col("CustomerId").isNotNull())
        .groupBy("CustomerId")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") >= 2)
    )


def too_long(col: str) -> F.Column:
    return F.char_length(F.col(col)) > TEXT_WIDTHS[col]


def has_long_text() -> F.Column:
    return F.coalesce(too_long("Surname") | too_long("Geography") | too_long("Gender"), F.lit(False))


def unshared_rows(rows: DataFrame) -> DataFrame:
    """One row for each ``CustomerId`` that a single ``RowNumber`` holds, without ``RowNumber``.

    Finds copies and shared keys in one shuffle.  All columns should have a fixed width, as text needs a sort.
    Rows are dealt out before they are grouped: a task then has few enough to group them in memory.
    """
    number = F.col("RowNumber")
    others = [c for c in rows.columns if c not in ("RowNumber", "CustomerId")]
    keyed = rows.where(F.col("CustomerId").isNotNull()).repartition("CustomerId").groupBy("CustomerId")
    one = keyed.agg(F.min(number).eqNullSafe(F.max(number)).alias("_one"), *[F.first(c).alias(c) for c in others])
    return one.where("_one").drop("_one")


def classify_rows(raw: DataFrame) -> DataFrame:
    """Distinct rows of the export with a ``reject_reason`` column (null when kept).

    Reasons, first match wins: ``null_key`` (no CustomerId), ``shared_key``
    (another RowNumber has the same CustomerId), ``long_text`` (a text column
    over its declared width).
    """
    rows = distinct_rows(conform(raw))
    shared = shared_keys(rows).select("CustomerId", F.lit(True).alias("_shared"))
    return (
        rows.join(shared, on="CustomerId", how="left")
        .withColumn(
            "reject_reason",
            F.when(F.col("CustomerId").isNull(), "null_key")
            .when(F.col("_shared"), "shared_key")
            .when(has_long_text(), "long_text"),
        )
        .select(*CUSTOMER_COLUMNS, "reject_reason")
    )


def kept_customers(raw: DataFrame) -> DataFrame:
    """The loaded customer table: kept rows, 14 columns, one per RowNumber."""
    return classify_rows(raw).where(F.col("reject_reason").isNull()).select(*CUSTOMER_COLUMNS)


def rejected_customers(raw: DataFrame) -> DataFrame:
    """Quarantined rows: RowNumber, reason and the row's values."""
    return classify_rows(raw).where(F.col("reject_reason").isNotNull()).select(
        "RowNumber", F.col("reject_reason").alias("reason"), *CUSTOMER_COLUMNS[1:]
    )
