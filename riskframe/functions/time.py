"""Time features of a purchase.

All timestamps are zone-less (``timestamp_ntz``): calendar fields are read as
stored, with no session time-zone shift.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gap_micros(signup: str | Column = "signup_time",
               purchase: str | Column = "purchase_time") -> Column:
    """Purchase minus signup in whole microseconds (exact, signed)."""
    return F.timestamp_diff("MICROSECOND", _col(signup), _col(purchase))


def signup_purchase_gap(signup: str | Column = "signup_time",
                        purchase: str | Column = "purchase_time") -> Column:
    """Signed gap in fractional seconds, microsecond precision (1.5 stays 1.5)."""
    return gap_micros(signup, purchase) / F.lit(float(MICROS_PER_SECOND))


def is_flash(signup: str | Column = "signup_time",
             purchase: str | Column = "purchase_time") -> Column:
    """True exactly when the purchase came one second after signup; never null."""
    return F.coalesce(gap_micros(signup, purchase) == F.lit(MICROS_PER_SECOND), F.lit(False))


def weekday_name(ts: str | Column) -> Column:
    """Full English weekday name, Monday to Sunday."""
    return F.date_format(_col(ts), "EEEE")


def iso_week(ts: str | Column) -> Column:
    """ISO-8601 week number, 1 to 53, without the year."""
    return F.weekofyear(_col(ts))
