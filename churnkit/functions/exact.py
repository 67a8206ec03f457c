"""Exact arithmetic helpers.

Percentages in reports are rounded half away from zero to two decimals from the
exact ratio.  Dividing doubles turns 23/160 = 14.375 % into 14.37, and Spark's
decimal division truncates long quotients before rounding, so both are avoided:
the rounding is done on integers with ``pmod``, which is exact for longs and
decimals alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(num: Column, den: Column, digits: int = 2) -> Column:
    """``round(100 * num / den, digits)`` half away from zero, exactly.

    ``num`` and ``den`` must be integral (long or scale-0 decimal).  Returns a
    double, or null when ``den`` is null or zero or ``num`` is null.
    """
    unit = 10 ** (digits + 2)
    n = F.abs(num)
    d = F.abs(den)
    x = n * F.lit(2 * unit) + d
    y = d * F.lit(2)
    quotient = (x - F.pmod(x, y)) / y
    sign = F.signum(num) * F.signum(den)
    return F.when(den != 0, (quotient * sign).cast("double") / F.lit(10**digits))


def cents(value: Column) -> Column:
    """A ``decimal(p,2)`` money column as whole cents in ``decimal(38,0)``."""
    return (value * F.lit(100)).cast("decimal(38,0)")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")
