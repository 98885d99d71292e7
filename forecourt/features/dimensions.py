"""Dealer dimension, dealer-to-realm lookup and co-op calendar."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import year_month
from forecourt.operators.joins import resolve_lookup
from forecourt.sources.tables import Tables


def get_dealers_with_realm(tables: Tables) -> DataFrame:
    """Return dealers with ``realm_name`` replaced by ``realm_id``. Names must match exactly."""
    return resolve_lookup(
        tables["dealer_master"], tables["realm_type"], "realm_name", "realm_id"
    )


def dealer_realm_map(tables: Tables) -> DataFrame:
    """Return the lookup from dealer to realm (line of business) shared by all feature jobs."""
    return get_dealers_with_realm(tables).select("dealer_id", "realm_id")


def dealer_dimension(tables: Tables) -> DataFrame:
    """Return dealers with realm and category ids. A duplicate category name produces one row per match."""
    return resolve_lookup(
        get_dealers_with_realm(tables),
        tables["category"],
        "category_name",
        "category_id",
    )


def co_op_calendar(claims: DataFrame) -> DataFrame:
    """Replace each co-op claim's date with its calendar year and month."""
    return claims.withColumns(year_month("co_op_date", "co_op")).drop("co_op_date")


def has_cancelled(as_of: date | Column) -> Column:
    """Return whether a dealer cancelled on or before ``as_of``."""
    return F.coalesce(F.col("cancel_date") <= F.lit(as_of), F.lit(False))


def is_under_contract(as_of: date | Column) -> Column:
    """Return whether a dealer had signed up and not yet cancelled by the end of ``as_of``."""
    return (F.col("signup_date") <= F.lit(as_of)) & ~has_cancelled(as_of)
