"""Cleaning of customer rows, with a log of every change.

Known names of countries and genders get their usual spelling, whatever their case and the white
space around them.  Numbers outside their domain become null.  All else stays as it is, so cleaning
a second time changes nothing.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.operators.profile import DOMAINS, RANGES

#: White space at either end of a text.
EDGES = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def clean_value(name: str) -> Column:
    value = F.col(name)
    if name in RANGES:
        return F.when(value.between(*RANGES[name]), value)
    lower = F.translate(F.regexp_replace(value, EDGES, ""), string.ascii_uppercase, string.ascii_lowercase)
    known = value
    for word in DOMAINS[name]:
        known = F.when(lower == word.lower(), word).otherwise(known)
    return known


def clean(rows: DataFrame) -> DataFrame:
    """``rows`` with clean values, and an array ``changes`` of column name, old and new value."""
    names = [*DOMAINS, *RANGES]
    both = rows.select("*", *[clean_value(name).alias(f"clean_{name}") for name in names])
    text = lambda name: F.col(name).cast("string")
    changes = F.array(*[
        F.when(~F.col(name).eqNullSafe(F.col(f"clean_{name}")), F.struct(
            F.lit(name).alias("column_name"), text(name).alias("old_value"), text(f"clean_{name}").alias("new_value")))
        for name in names
    ])
    return both.select(
        *[F.col(f"clean_{name}").alias(name) if name in names else name for name in rows.columns], F.array_compact(changes).alias("changes")
    )


def change_log(cleaned: DataFrame) -> DataFrame:
    """One row per changed value: ``RowNumber``, ``column_name``, ``old_value`` and ``new_value``."""
    return cleaned.select("RowNumber", F.inline("changes"))
