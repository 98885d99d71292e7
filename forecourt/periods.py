"""Date cutoffs derived from the reporting date rather than the system clock, so reruns are deterministic."""

import calendar
from datetime import date, datetime, time, timedelta

DEFAULT_AS_OF = date(2024, 6, 15)
"""Default reporting date for the built-in queries."""


def add_months(day: date, months: int) -> date:
    """Add calendar months, clamping the day to the end of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def recent_cutoff(as_of: date) -> date:
    """Return the date three months before ``as_of``. Facts dated strictly after it are recent."""
    return add_months(as_of, -3)


def band_cutoff(as_of: date) -> date:
    """Return the date two months before ``as_of``. Recent facts strictly before it are in the 60-90 day band."""
    return add_months(as_of, -2)


def previous_month_end(as_of: date) -> date:
    """Return the last day of the month before ``as_of``."""
    return as_of.replace(day=1) - timedelta(days=1)


def month_ends(as_of: date, count: int) -> list[date]:
    """Return the last ``count`` month ends before the month of ``as_of``, oldest first."""
    return [
        previous_month_end(add_months(as_of, -months_back))
        for months_back in reversed(range(count))
    ]


def midnight(day: date) -> datetime:
    """Return midnight at the start of ``day``."""
    return datetime.combine(day, time.min)


def run_dates(start_date: date, num_runs: int) -> list[date]:
    """Return the dates of ``num_runs`` consecutive nightly runs, beginning on ``start_date``."""
    return [start_date + timedelta(days=offset) for offset in range(num_runs)]
