"""Profiles of the customer table: class balance, schema, preview, data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.sources.customers import CUSTOMER_COLUMNS, LABEL, TEXT_WIDTHS, distinct_rows, shared_keys

#: Accuracy of approximate quantiles: rank error at most 1 / QUANTILE_ACCURACY of n.
QUANTILE_ACCURACY = 10_000


def class_counts(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per non-null outcome value, most frequent first, ties by value."""
    return (
        rows.where(F.col(label).isNotNull())
        .groupBy(label)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col(label).asc())
    )


def schema_profile(table: DataFrame) -> DataFrame:
    """Per column: position, type, non-null count and the table's row count (one scan)."""
    fields = table.schema.fields
    counts = table.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_nn{i}").alias("non_null"),
                F.col("_total").alias("total_rows"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(entries))


def preview_rows(table: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows with the smallest RowNumber, copies counted once, in order.

    Only the key column is shuffled to find the ``k`` keys; the rows themselves
    are fetched with a semi join against those ``k`` keys.
    """
    keys = table.select("RowNumber").distinct().orderBy("RowNumber").limit(k)
    # ``keys`` holds at most k rows.
    return distinct_rows(table.join(F.broadcast(keys), on="RowNumber", how="left_semi")).orderBy("RowNumber")


#: Allowed values and ranges of the documented domains.
DOMAINS = {
    "Geography": ["France", "Germany", "Spain"],
    "Gender": ["Female", "Male"],
}
RANGES = {
    "CreditScore": (300, 850),
    "NumOfProducts": (1, 4),
    "HasCrCard": (0, 1),
    "IsActiveMember": (0, 1),
    "Exited": (0, 1),
    "Tenure": (0, 10),
}
OUT_OF_DOMAIN_ORDER = ["Geography", "Gender", "CreditScore", "NumOfProducts", "HasCrCard", "IsActiveMember", "Exited", "Tenure"]


def _out_of_domain(col: str):
    c = F.col(col)
    if col in DOMAINS:
        return c.isNotNull() & ~c.isin(*DOMAINS[col])
    lo, hi = RANGES[col]
    return c.isNotNull() & ((c < lo) | (c > hi))


def validation_report(table: DataFrame) -> DataFrame:
    """Rows breaking each documented rule, one row per (column_name, rule).

    Rules: ``null`` per column, ``repeated_row`` (copies beyond the first per
    RowNumber), ``shared_key``, ``too_long`` and ``out_of_domain``.  Nulls never
    count as too long or out of domain.  One pass for the counts after the
    RowNumber shuffle.
    """
    others = [c for c in CUSTOMER_COLUMNS if c != "RowNumber"]
    rows = table.groupBy("RowNumber").agg(
        F.count(F.lit(1)).alias("_copies"), *[F.first(c).alias(c) for c in others]
    )
    flagged = rows.join(shared_keys(rows).select("CustomerId", F.lit(True).alias("_shared")), "CustomerId", "left")

    checks: list[tuple[str, str, F.Column]] = [(c, "null", F.col(c).isNull()) for c in CUSTOMER_COLUMNS]
    checks.append(("CustomerId", "shared_key", F.coalesce(F.col("_shared"), F.lit(False))))
    checks += [(c, "too_long", F.coalesce(F.char_length(F.col(c)) > w, F.lit(False))) for c, w in TEXT_WIDTHS.items()]
    checks += [(c, "out_of_domain", _out_of_domain(c)) for c in OUT_OF_DOMAIN_ORDER]

    agg = flagged.agg(
        F.count(F.lit(1)).alias("_checked"),
        (F.sum(F.col("_copies") - 1)).alias("_repeats"),
        *[F.count_if(cond).alias(f"_v{i}") for i, (_, _, cond) in enumerate(checks)],
    )
    entries = [
        F.struct(
            F.lit(col).alias("column_name"),
            F.lit(rule).alias("rule"),
            F.col(f"_v{i}").cast("long").alias("violations"),
            F.col("_checked").alias("rows_checked"),
        )
        for i, (col, rule, _) in enumerate(checks)
    ]
    entries.append(
        F.struct(
            F.lit("RowNumber").alias("column_name"),
            F.lit("repeated_row").alias("rule"),
            F.coalesce(F.col("_repeats"), F.lit(0)).cast("long").alias("violations"),
            F.col("_checked").alias("rows_checked"),
        )
    )
    return agg.select(F.inline(F.array(*entries)))


def customer_key_conflicts(rows: DataFrame) -> DataFrame:
    """CustomerIds claimed by two or more distinct rows, with the rows and the differing columns.

    Conflicting keys are found with a partial aggregate first; only their rows
    are then gathered, so single-owner keys never build lists.
    """
    compared = [c for c in CUSTOMER_COLUMNS if c not in ("RowNumber", "CustomerId")]
    conflicted = rows.join(shared_keys(rows).select("CustomerId"), on="CustomerId", how="left_semi")
    # A column differs when its non-null values differ, or when some but not all are null.
    diff_aggs = []
    for c in compared:
        col = F.col(c)
        differs = (F.min(col) != F.max(col)) | ((F.count(col) > 0) & (F.count(col) < F.count(F.lit(1))))
        diff_aggs.append(F.when(F.coalesce(differs, F.lit(False)), F.lit(c)))
    return conflicted.groupBy("CustomerId").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_list("RowNumber")).alias("row_numbers"),
        F.filter(F.array(*diff_aggs), lambda x: x.isNotNull()).alias("differing_columns"),
    )


def approx_quantiles_by(rows: DataFrame, by: str, value: str, probabilities=(0.25, 0.5, 0.75)) -> DataFrame:
    """Exact count and approximate quantiles of ``value`` per group of ``by``."""
    q = F.percentile_approx(value, list(probabilities), QUANTILE_ACCURACY)
    names = ["q" + str(int(round(p * 100))) for p in probabilities]
    agg = rows.groupBy(by).agg(F.count(value).alias("n_" + value.lower() + "s"), q.alias("_q"))
    return agg.select(by, "n_" + value.lower() + "s", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
