"""Conditional expressions for flags and labels."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.rules import NO_PARAMETER


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the value of the first true condition, or ``default``."""
    first_case, *remaining_cases = cases
    case_expr = F.when(*first_case)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def by_realm(values: Mapping[int, Any], default: Any = None) -> Column:
    """Look up the row's ``realm_id`` in ``values``, falling back to ``default``."""
    return first_match(
        ((F.col("realm_id") == realm, value) for realm, value in values.items()),
        default,
    )


def parameter_name(parameters: Mapping[int, str]) -> Column:
    """Build the ``parameter_name`` column, which holds an indicator's realm-specific name."""
    return by_realm(parameters, NO_PARAMETER).alias("parameter_name")


def format_number_or_label(condition: Column, number: Column, label: str) -> Column:
    """Format an integer with one decimal place (e.g. '5.0') if the condition is true; otherwise return ``label``."""
    return F.when(condition, F.concat(number.cast("string"), F.lit(".0"))).otherwise(
        label
    )
