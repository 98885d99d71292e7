"""Null-safe sums and ratios shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum values, treating nulls as 0 so the result is never null."""
    return or_zero(F.sum(value))


def sum_where(column: str, condition: Column) -> Column:
    """Sum a column over the rows that match ``condition``."""
    return total(F.when(condition, F.col(column)))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Perform true division, returning 0 if the denominator is 0 or either operand is null."""
    return or_zero(F.try_divide(numerator, denominator))


def cents(amount: Column | str) -> Column:
    """Convert an amount to whole cents, so sums are exact regardless of task completion order."""
    return F.rint((F.col(amount) if isinstance(amount, str) else amount) * 100)


def money_total(amount: Column | str) -> Column:
    """Sum monetary amounts, exact to the cent."""
    return total(cents(amount)) / 100
