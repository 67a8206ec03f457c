"""Model rows, feature encoding, the seeded train/test split and class weights."""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.sources.customers import LABEL

#: The ten model features in the analysis's order.
RAW_FEATURES = [
    "CreditScore",
    "Geography",
    "Gender",
    "Age",
    "Tenure",
    "Balance",
    "NumOfProducts",
    "HasCrCard",
    "IsActiveMember",
    "EstimatedSalary",
]
NUMERIC_FEATURES = [c for c in RAW_FEATURES if c not in ("Geography", "Gender")]

#: Category levels of the encoded columns, alphabetical; the first level gets no column.
LEVELS = {"Geography": ["France", "Germany", "Spain"], "Gender": ["Female", "Male"]}

#: The eleven encoded features, in model order.
ENCODED_FEATURES = NUMERIC_FEATURES + [f"{c}_{lvl}" for c, lvls in LEVELS.items() for lvl in lvls[1:]]

KEY = "CustomerId"
TEST_SHARE = 0.2
SPLIT_SEED = 42
#: Hex digits of the hash prefix that buckets the split order (16^4 buckets).
SPLIT_PREFIX = 4


def has_features() -> F.Column:
    return reduce(and_, (F.col(c).isNotNull() for c in RAW_FEATURES))


def model_row_filter() -> F.Column:
    return F.col(LABEL).isNotNull() & has_features()


def model_rows(kept: DataFrame) -> DataFrame:
    """Loaded rows whose label and ten features are all present (all columns kept)."""
    return kept.where(model_row_filter())


def select_features(rows: DataFrame) -> DataFrame:
    return rows.select(KEY, *RAW_FEATURES, LABEL)


def indicator_columns() -> dict[str, F.Column]:
    """0/1 columns for every level but the first; other text gives 0 everywhere."""
    return {
        f"{c}_{lvl}": F.col(c).eqNullSafe(F.lit(lvl)).cast("long")
        for c, lvls in LEVELS.items()
        for lvl in lvls[1:]
    }


def one_hot_encode(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return rows.select(KEY, *NUMERIC_FEATURES, *[v.alias(k) for k, v in indicator_columns().items()], LABEL, *keep)


def truncate_to_int(encoded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every encoded feature as a 64-bit integer; money is truncated toward zero."""
    return encoded.select(KEY, *[F.col(c).cast("long").alias(c) for c in ENCODED_FEATURES], LABEL, *keep)


def encode(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Model rows as key, the eleven integer features, the label and ``keep`` columns."""
    return truncate_to_int(one_hot_encode(rows, keep), keep)


def split_hash(seed: int = SPLIT_SEED) -> F.Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(KEY).cast("string")))


def assign_split(rows: DataFrame, test_share: float = TEST_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``split`` ('test' or 'train') to rows with a unique non-null key.

    Rows are ordered by the hex MD5 of ``'<seed>:<key>'``, then key; the first
    ``ceil(test_share * n)`` are test.  Counts per hash prefix (at most 16^4 rows) tell which
    prefix holds the last test row; only the rows of that prefix are ranked to find it, and
    every row is then labelled by one comparison.  No step depends on partitioning.
    """
    keys = rows.select(KEY, split_hash(seed).alias("_h")).withColumn("_b", F.substring("_h", 1, SPLIT_PREFIX))
    whole = Window.partitionBy()
    upto = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Windows over the prefix counts: one row per prefix in use, at most 16^4.
    counts = keys.groupBy("_b").agg(F.count(F.lit(1)).alias("_n")).select(
        "_b",
        (F.sum("_n").over(upto) - F.col("_n")).alias("_before"),
        F.sum("_n").over(upto).alias("_upto"),
        # Decimal arithmetic keeps ceil(0.2 * 15) at 3, where doubles give 4.
        F.ceil(F.sum("_n").over(whole) * F.lit(Decimal(str(test_share)))).cast("long").alias("_m"),
    )
    cut = counts.where((F.col("_before") < F.col("_m")) & (F.col("_m") <= F.col("_upto")))
    place = F.row_number().over(Window.partitionBy("_b").orderBy("_h", KEY))
    last_test_row = (
        keys.join(F.broadcast(cut), on="_b", how="inner")
        .withColumn("_place", place)
        .where(F.col("_place") == F.col("_m") - F.col("_before"))
        .select(F.struct("_h", KEY))
    )
    is_test = F.struct(split_hash(seed).alias("_h"), F.col(KEY)) <= last_test_row.scalar()
    return rows.withColumn("split", F.when(is_test, "test").otherwise("train"))


def split_shapes(split: DataFrame) -> DataFrame:
    """Rows, feature count and churners of the train and test sets (both always present)."""
    counts = split.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(LABEL) == 1).alias("churned")
    )
    names = split.sparkSession.createDataFrame([("train",), ("test",)], "split string")
    return names.join(counts, on="split", how="left").select(
        "split",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.lit(len(ENCODED_FEATURES)).alias("n_features"),
        F.coalesce("churned", F.lit(0)).cast("long").alias("churned"),
    )


def balanced_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Add ``weight`` = n_train / (2 x n_class), so both classes weigh n_train / 2.

    Class counts come from the training rows only; the count table has one row
    per label value.
    """
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    whole = Window.partitionBy()
    classes = counts.select(
        label,
        (F.sum("_nc").over(whole) / (2 * F.col("_nc"))).alias("weight"),
    )
    return train.join(F.broadcast(classes), on=label, how="inner")


def test_rows_count(n: int, test_share: float = TEST_SHARE) -> int:
    """Size of the test set for n rows."""
    return math.ceil(Decimal(str(test_share)) * n)
