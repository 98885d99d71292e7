"""Dealer feature queries over a folder of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.features import (
    activity,
    ads,
    billing,
    dimensions,
    indicators,
    payments,
    snapshots,
    web,
)
from forecourt.periods import DEFAULT_AS_OF, add_months
from forecourt.sources.tables import read_table, read_tables


def dealer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dealer dimension, with realm and category names replaced by their IDs."""
    return dimensions.dealer_dimension(read_tables(spark, folder))


def dealer_realm_map(spark: SparkSession, folder: str) -> DataFrame:
    """Map each dealer to its realm (line of business)."""
    return dimensions.dealer_realm_map(read_tables(spark, folder))


def co_op_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return co-op claims with the date replaced by calendar year and month."""
    return dimensions.co_op_calendar(read_table(spark, folder, "co_op_data"))


def ad_features(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Enrich each ad with its dealer's mean photo count per recent ad, using the realm-specific rule."""
    return ads.ad_features(
        read_table(spark, folder, "ads_data"), dealer_realm_map(spark, folder), as_of
    )


def dealer_ad_photo_summary(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize recent ads per dealer: qualifying ad count, photos, and the share with enough photos."""
    return ads.summarize_photos(
        read_table(spark, folder, "ads_data"), dealer_realm_map(spark, folder), as_of
    )


def activity_features(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Enrich each activity row with its dealer's recent visits and time spent two to three months ago."""
    activity_df = read_table(spark, folder, "dealer_activity")
    return activity.activity_features(
        activity_df, dealer_realm_map(spark, folder), as_of
    )


def dealer_activity_bands(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate portal usage per dealer for each of the last three months."""
    return activity.compute_activity_bands(
        read_table(spark, folder, "dealer_activity"), as_of
    )


def dealer_dormancy_spells(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find periods of more than 30 days in which a dealer had no portal activity."""
    return activity.find_dormancy_periods(
        read_table(spark, folder, "dealer_activity"), as_of
    )


def billing_features(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return invoices by date, with the amount change, dealer's standing amount, flags and calendar fields."""
    invoices = read_table(spark, folder, "billing_data")
    return billing.billing_features(invoices, dealer_realm_map(spark, folder), as_of)


def billing_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Return all invoices, flagging those whose dealer's standing amount is below the realm's threshold."""
    return billing.billing_parameters(
        read_table(spark, folder, "billing_data"), dealer_realm_map(spark, folder)
    )


def billing_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the point-in-time low-billing flag for each invoice."""
    invoices = read_table(spark, folder, "billing_data")
    return billing.compute_point_in_time_billing(
        invoices, dealer_realm_map(spark, folder)
    )


def payment_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many days past the grace period each invoice was paid."""
    return payments.payment_features(
        read_table(spark, folder, "billing_data"), dealer_realm_map(spark, folder)
    )


def dealer_payment_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize on-time, late and undecided invoices per dealer."""
    return payments.build_payment_scorecard(read_table(spark, folder, "billing_data"))


def web_hits_60_90(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return web hits for realm 2 dealers from two to three months before the reporting date."""
    return web.web_hits_60_90(
        read_table(spark, folder, "omniture_data"),
        dealer_realm_map(spark, folder),
        as_of,
    )


def dealer_web_clicks(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count web hits per realm 2 dealer from two to three months before the reporting date."""
    return web.count_web_clicks(
        read_table(spark, folder, "omniture_data"),
        dealer_realm_map(spark, folder),
        as_of,
    )


def dealer_parameter_values(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return all realm-specific indicators in long format: dealer, parameter name and value."""
    return indicators.compute_parameter_values(read_tables(spark, folder), as_of)


def dealer_health_index(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Combine each dealer's realm-specific indicators into a weighted score from 0 to 100."""
    return indicators.health_index(read_tables(spark, folder), as_of)


def dealer_feature_snapshot(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return one wide row per dealer with its recent metrics and its hit percentile within its realm."""
    return snapshots.build_feature_snapshot(read_tables(spark, folder), as_of)


def dealer_indicator_changes(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    earlier: date | None = None,
) -> DataFrame:
    """Find indicators that crossed a warning threshold since ``earlier`` (default: one month before ``as_of``)."""
    return indicators.find_indicator_changes(
        read_tables(spark, folder), earlier or add_months(as_of, -1), as_of
    )
