"""Date and ``timestamp_ntz`` expressions that are independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.periods import band_cutoff, recent_cutoff


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal with the same wall-clock time in any time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def is_recent(column: str, as_of: date) -> Column:
    """Check whether a date is strictly after the three-month cutoff. There is no upper bound, so future dates match."""
    return F.col(column) > F.lit(recent_cutoff(as_of))


def is_in_band(column: str, as_of: date) -> Column:
    """Check whether a date is strictly between the three-month and two-month cutoffs, both at midnight."""
    return is_recent(column, as_of) & (F.col(column) < F.lit(band_cutoff(as_of)))


def floor_days_between(start: Column, end: Column) -> Column:
    """Return the number of 24-hour days from ``start`` to ``end``, rounded towards negative infinity.

    By contrast, ``datediff`` counts date boundaries and ``timestampdiff`` truncates towards zero.
    """
    elapsed = end.cast("timestamp_ntz") - start.cast("timestamp_ntz")
    days = F.extract(F.lit("DAY"), elapsed)
    return (days - (elapsed < F.make_dt_interval(days)).cast("int")).cast("bigint")


def month_start(column: str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(F.to_date(column), "month")


def month_index(date_col: Column) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def year_month(column: str, prefix: str) -> dict[str, Column]:
    """Extract the calendar year and month as ``<prefix>_year`` and ``<prefix>_month``."""
    return {f"{prefix}_year": F.year(column), f"{prefix}_month": F.month(column)}
