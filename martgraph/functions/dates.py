"""Time-zone independent date and timestamp arithmetic.

Business dates are calendar days; ``updated_at`` is a UTC instant. Working in epoch days and
microseconds keeps results the same whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MICROS_PER_DAY = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def day_start_micros(date: Column | str) -> Column:
    """Microseconds since the epoch at the start (UTC) of a date."""
    return F.unix_date(_c(date)).cast("long") * F.lit(MICROS_PER_DAY)


def lag_days(date: Column | str, ts: Column | str) -> Column:
    """Whole days from the start of ``date`` to ``ts``, rounded down."""
    return F.floor((F.unix_micros(_c(ts)) - day_start_micros(date)) / F.lit(MICROS_PER_DAY)).cast("int")


def written_after_days(date: Column | str, ts: Column | str, days: int) -> Column:
    """True when ``ts`` is more than ``days`` days after the start of ``date``."""
    return F.unix_micros(_c(ts)) > day_start_micros(date) + F.lit(days * MICROS_PER_DAY)


def before_end_of_day(ts: Column | str, date: Column | str) -> Column:
    """True when ``ts`` is on or before the end of ``date`` (UTC)."""
    return F.unix_micros(_c(ts)) < day_start_micros(date) + F.lit(MICROS_PER_DAY)


def month_start(date: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_c(date), "month")
