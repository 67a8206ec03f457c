"""Column expressions shared by the operators (all JVM-side built-ins)."""

from churnkit.functions.exact import percent, utc_date, utc_month
from churnkit.functions.welch import welch_columns

__all__ = ["percent", "utc_date", "utc_month", "welch_columns"]
