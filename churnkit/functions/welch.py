"""Welch's unequal-variance t-test as column arithmetic.

With ``a = sd0^2 / n0`` and ``b = sd1^2 / n1``::

    t  = (mean0 - mean1) / sqrt(a + b)
    df = (a + b)^2 / (a^2 / (n0 - 1) + b^2 / (n1 - 1))        (Welch, 1947)
    p  = I_x(df / 2, 1 / 2)  with  x = df / (df + t^2)

where ``I`` is the regularized incomplete beta function, which equals the
two-sided tail probability of Student's t with real-valued ``df``.  Spark has no
t distribution, but it ships Apache Commons Math, whose
``Beta.regularizedBeta(x, a, b)`` is reached with ``try_reflect``; this keeps the
test JVM-side with no Python UDF, and nulls pass through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BETA_CLASS = "org.apache.commons.math3.special.Beta"


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """``I_x(a, b)`` through Commons Math; null when any input is null."""
    return F.try_reflect(
        F.lit(BETA_CLASS), F.lit("regularizedBeta"), x.cast("double"), a.cast("double"), b.cast("double")
    ).cast("double")


def welch_columns(n0: Column, mean0: Column, sd0: Column, n1: Column, mean1: Column, sd1: Column) -> dict[str, Column]:
    """``t_stat``, ``df`` and two-sided ``p_value`` columns of Welch's test.

    All three are null when a count is below 2, a mean or deviation is null, or
    both variance terms are zero.
    """
    n0d = n0.cast("double")
    n1d = n1.cast("double")
    a = sd0 * sd0 / n0d
    b = sd1 * sd1 / n1d
    ok = (
        (n0 >= 2)
        & (n1 >= 2)
        & mean0.isNotNull()
        & mean1.isNotNull()
        & sd0.isNotNull()
        & sd1.isNotNull()
        & ((a + b) > 0)
    )
    t = (mean0 - mean1) / F.sqrt(a + b)
    dof = (a + b) * (a + b) / (a * a / (n0d - 1) + b * b / (n1d - 1))
    p = regularized_beta(dof / (dof + t * t), dof / 2, F.lit(0.5))
    # I_x stays within [0, 1]; the clamp only guards rounding at the ends.
    p = F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))
    return {
        "t_stat": F.when(ok, t),
        "df": F.when(ok, dof),
        "p_value": F.when(ok, p),
    }
