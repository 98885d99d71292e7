"""Dealer web traffic features from shopper hits two to three months before the reporting date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt import rules
from forecourt.functions.dates import is_in_band
from forecourt.operators.groups import add_totals
from forecourt.operators.joins import join_lookup
from forecourt.operators.skew import HotKeys


def filter_hits_in_band(hits: DataFrame, as_of: date) -> DataFrame:
    """Return hits in the date band with a non-null ``dealer_id``."""
    return hits.filter(F.isnotnull("dealer_id") & is_in_band("hit_date", as_of))


def web_hits_60_90(
    hits: DataFrame, realm_map: DataFrame, as_of: date, hot: HotKeys | None = None
) -> DataFrame:
    """Return hits in the date band for web realm dealers, with ``realm_id`` added.

    ``hot`` optionally supplies the precomputed hot keys (skewed dealer IDs) for the band.
    """
    return join_lookup(
        filter_hits_in_band(hits, as_of),
        get_web_dealers(realm_map),
        "dealer_id",
        "inner",
        hot=hot,
    )


def compute_click_counts(hits: DataFrame, as_of: date) -> DataFrame:
    """Emit a click count of 1 for each hit in the date band, to be summed per dealer."""
    return hits.filter(is_in_band("hit_date", as_of)).select(
        "dealer_id", F.lit(1).alias(rules.CLICKS_PARAMETER)
    )


def count_web_clicks(hits: DataFrame, realm_map: DataFrame, as_of: date) -> DataFrame:
    """Count ``web_hits_60_90`` rows per web realm dealer, returning 0 for dealers with no hits."""
    return add_totals(
        get_web_dealers(realm_map).select("dealer_id"),
        ["dealer_id"],
        compute_click_counts(hits, as_of),
    )


def get_web_dealers(realm_map: DataFrame) -> DataFrame:
    """Return dealers in the web realm, which is scored on traffic."""
    return realm_map.filter(F.col("realm_id") == rules.WEB_REALM)
