"""Dealer portal usage features."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt import rules
from forecourt.functions.dates import is_in_band, is_recent
from forecourt.functions.labels import first_match
from forecourt.functions.numbers import or_zero, sum_where, total
from forecourt.operators.groups import sum_by_key
from forecourt.operators.joins import join_lookup
from forecourt.operators.skew import HotKeys
from forecourt.periods import add_months, band_cutoff

BANDS = ("60_90", "30_60", "0_30")
DORMANT_AFTER_DAYS = 30


def compute_portal_counts(activity: DataFrame, as_of: date) -> DataFrame:
    """Return each recent row's contribution to its dealer's visits and to time spent two to three months ago."""
    return activity.filter(is_recent("date", as_of)).select(
        "dealer_id",
        F.col("total_visits").alias(rules.VISITS_PARAMETER),
        F.when(is_in_band("date", as_of), F.col("total_time_spend")).alias(
            rules.TIME_SPENT_PARAMETER
        ),
    )


def activity_features(
    activity: DataFrame, realm_map: DataFrame, as_of: date, hot: HotKeys | None = None
) -> DataFrame:
    """Add the dealer's visit and time-spent totals to each activity row, or 0 where the row doesn't contribute.

    ``hot`` optionally provides the precomputed hot dealer keys of ``activity``.
    """
    period_filters = {
        rules.VISITS_PARAMETER: is_recent("date", as_of),
        rules.TIME_SPENT_PARAMETER: is_in_band("date", as_of),
    }
    in_realm = F.col("realm_id") == rules.ACTIVITY_REALM
    # If a dealer appears twice in the realm map, the join duplicates its rows, so its totals double too.
    realm_entries = realm_map.filter(in_realm).select(
        "dealer_id", F.lit(1).alias("listings")
    )
    totals = sum_by_key(
        ["dealer_id"], compute_portal_counts(activity, as_of), realm_entries
    ).select(
        "dealer_id",
        *((F.col(name) * F.col("listings")).alias(name) for name in period_filters)
    )
    joined = join_lookup(
        activity.select("id", "dealer_id", "total_time_spend", "total_visits", "date"),
        realm_map.join(totals, "dealer_id", "left"),
        "dealer_id",
        "left",
        lookup_like=realm_map,
        hot=hot,
    )
    return joined.withColumns(
        {
            name: or_zero(F.when(in_realm & in_period, F.col(name)))
            for name, in_period in period_filters.items()
        }
    )


def compute_activity_bands(activity: DataFrame, as_of: date) -> DataFrame:
    """Return one row per recently active dealer for each of the last three months, with the change in visits."""
    oldest, middle, newest = BANDS
    day = F.col("date")
    band = first_match(
        [(day < band_cutoff(as_of), oldest), (day < add_months(as_of, -1), middle)],
        newest,
    )
    daily_totals = (
        activity.filter(F.isnotnull("dealer_id") & is_recent("date", as_of))
        .groupBy("dealer_id", F.to_date("date").alias("date"))
        .agg(
            total("total_visits").alias("visits"),
            total("total_time_spend").alias("time_spent"),
            F.bool_or(F.col("total_visits") > 0).cast("int").alias("days_visited"),
        )
        .withColumn("band", band)
    )
    metrics = ["days_visited", "visits", "time_spent"]
    band_structs = [
        F.struct(
            F.lit(name).alias("band"),
            *(sum_where(m, F.col("band") == name).alias(m) for m in metrics)
        )
        for name in BANDS
    ]
    return (
        daily_totals.groupBy("dealer_id")
        .agg(F.array(*band_structs).alias("bands"))
        .selectExpr("*", "posexplode(bands) AS (position, totals)")
        .selectExpr(
            "dealer_id",
            "totals.*",
            "try_divide(totals.time_spent, totals.visits) AS time_per_visit",
            "totals.visits - get(bands, position - 1).visits AS visit_change",
        )
    )


def find_dormancy_periods(
    activity: DataFrame, as_of: date, threshold_days: int = DORMANT_AFTER_DAYS
) -> DataFrame:
    """Find gaps longer than ``threshold_days`` between a dealer's active days. ``next_active`` is null if ongoing.

    Rows are first deduplicated by dealer and day, so the number of days bounds every window partition.
    """
    active_days = (
        activity.filter(F.isnotnull("dealer_id") & (F.col("total_visits") > 0))
        .select("dealer_id", F.to_date("date").alias("last_active"))
        .filter(F.col("last_active") <= as_of)
        .distinct()
    )
    next_active = F.lead("last_active").over(
        Window.partitionBy("dealer_id").orderBy("last_active")
    )
    return (
        active_days.withColumn("next_active", next_active)
        .withColumn(
            "gap_days",
            F.datediff(F.coalesce("next_active", F.lit(as_of)), "last_active"),
        )
        .filter(F.col("gap_days") > threshold_days)
    )
