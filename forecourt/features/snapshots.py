"""Wide tables of realm-agnostic dealer metrics, for one or more reporting dates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.features.dimensions import dealer_realm_map
from forecourt.features.payments import paid_late
from forecourt.functions.dates import is_recent
from forecourt.functions.labels import flag
from forecourt.functions.literals import json_literal
from forecourt.functions.numbers import cents, ratio_or_zero
from forecourt.operators.groups import add_totals
from forecourt.operators.joins import join_lookup
from forecourt.periods import band_cutoff, previous_month_end, recent_cutoff
from forecourt.session import materialize
from forecourt.sources.tables import Tables


def add_recent_metrics(dealers: DataFrame, tables: Tables, as_of: date) -> DataFrame:
    """Add per-dealer totals of ads, photos, visits, time spent, hits, billing and late invoices since the cutoff."""
    ads = tables["ads_data"].filter(is_recent("create_date", as_of))
    activity = tables["dealer_activity"].filter(is_recent("date", as_of))
    hits = tables["omniture_data"].filter(is_recent("hit_date", as_of))
    invoices = tables["billing_data"].filter(is_recent("invoice_date", as_of))
    totals = add_totals(
        dealers,
        ["dealer_id"],
        ads.selectExpr("dealer_id", "1 AS ads", "photo_count AS photos"),
        activity.selectExpr(
            "dealer_id", "total_visits AS visits", "total_time_spend AS time_spent"
        ),
        hits.selectExpr("dealer_id", "1 AS hits"),
        invoices.select(
            "dealer_id",
            cents("invoice_amount").alias("billed"),
            flag(paid_late()).alias("late_invoices"),
        ),
    )
    return totals.withColumn("billed", F.col("billed") / 100)


def build_feature_snapshot(tables: Tables, as_of: date) -> DataFrame:
    """Build one row per dealer with its recent metrics and the fraction of dealers in its realm with fewer hits."""
    metrics = add_recent_metrics(dealer_realm_map(tables), tables, as_of)
    dealers = materialize(
        metrics.withColumn("standing", F.concat_ws("/", "realm_id", "hits"))
    )
    return join_lookup(
        dealers, _compute_hit_percentiles(dealers), "standing", "inner"
    ).select(
        "dealer_id",
        "realm_id",
        "ads",
        ratio_or_zero("photos", "ads").alias("photos_per_ad"),
        "visits",
        "time_spent",
        "hits",
        "billed",
        "late_invoices",
        "hits_percentile",
    )


def build_feature_history(tables: Tables, dates: Sequence[date]) -> DataFrame:
    """Build point-in-time features per dealer and reporting date, using per-date cutoffs and excluding later facts.

    Each fact table is scanned once for all dates, and only between the first cutoff and the last date.
    """

    def filter_by_period(
        table: str, column: str, end_filter: str, end_date: date
    ) -> DataFrame:
        in_range = (F.col(column) > recent_cutoff(min(dates))) & (
            F.to_date(column) <= end_date
        )
        return (
            tables[table]
            .filter(in_range)
            .select("*", explode_reporting_dates(dates))
            .filter(f"{column} > t3 AND {end_filter}")
        )

    ads = filter_by_period(
        "ads_data", "create_date", "to_date(create_date) <= as_of", max(dates)
    )
    activity = filter_by_period(
        "dealer_activity", "date", "to_date(date) <= as_of", max(dates)
    )
    hits = filter_by_period(
        "omniture_data", "hit_date", "hit_date < t2", band_cutoff(max(dates))
    )
    keys = ["as_of", "dealer_id"]
    return add_totals(
        tables["dealer_master"].select("dealer_id", explode_reporting_dates(dates)),
        keys,
        ads.selectExpr(*keys, "1 AS ads"),
        activity.selectExpr(
            *keys,
            "total_visits AS visits",
            "IF(date < t2, total_time_spend, 0) AS time_spent_60_90",
        ),
        hits.selectExpr(*keys, "1 AS hits_60_90"),
    )


def explode_reporting_dates(dates: Sequence[date]) -> Column:
    """Explode each row into one per reporting date ``as_of``, with cutoffs ``t3``, ``t2`` and ``event_date``."""
    periods = [
        {
            "as_of": day,
            "t3": recent_cutoff(day),
            "t2": band_cutoff(day),
            "event_date": previous_month_end(day),
        }
        for day in sorted(set(dates))
    ]
    return F.inline(
        json_literal(
            periods, "array<struct<as_of: date, t3: date, t2: date, event_date: date>>"
        )
    )


def _compute_hit_percentiles(dealers: DataFrame) -> DataFrame:
    """Compute the percentile of each distinct hit count within its realm.

    Ranking counts instead of dealers keeps the window small: n hits yield at most about sqrt(2n) distinct counts.
    """
    realm_window = Window.partitionBy("realm_id")
    num_below = F.sum("count").over(realm_window.orderBy("hits")) - F.col("count")
    counts = dealers.groupBy("realm_id", "hits", "standing").count()
    return counts.select(
        "standing",
        (num_below / F.sum("count").over(realm_window)).alias("hits_percentile"),
    )
