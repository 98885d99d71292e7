"""Queries that apply the generic operators to a folder of dealer tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators import groups, joins, ordering
from forecourt.operators.columns import stack_tables
from forecourt.schemas import AUDIT_COLUMNS
from forecourt.sources.tables import read_table, read_tables


def filter_equal(
    spark: SparkSession, folder: str, dealer_id: int | None = None
) -> DataFrame:
    """Return one dealer's full invoice history, defaulting to the dealer with the most web hits.

    The dealer id is resolved first, so the filter uses a literal and can be pushed down to the Parquet reader.
    """
    if dealer_id is None:
        top_dealer = groups.get_most_frequent_key(
            read_table(spark, folder, "omniture_data"), "dealer_id"
        ).first()
        dealer_id = top_dealer.dealer_id if top_dealer else None
    return read_table(spark, folder, "billing_data").filter(
        F.col("dealer_id") == F.lit(dealer_id)
    )


def merge_features(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer join ads to their hit counts, keeping ads without hits and hits on unknown ads."""
    tables = read_tables(spark, folder)
    hit_counts_df = (
        tables["omniture_data"].groupBy("ad_id").agg(F.count("*").alias("hit_count"))
    )
    return joins.merge_features(
        tables["ads_data"].select("ad_id", "dealer_id", "photo_count"),
        hit_counts_df,
        "ad_id",
    )


def distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct dealer ids in the fact tables, with flags for the tables that contain each."""
    tables = read_tables(spark, folder)
    fact_tables = {
        "in_ads": tables["ads_data"],
        "in_activity": tables["dealer_activity"],
        "in_billing": tables["billing_data"],
        "in_hits": tables["omniture_data"],
        "in_co_op": tables["co_op_data"],
    }
    dealers_df = groups.distinct_keys(
        {**fact_tables, "in_master": tables["dealer_master"]}, "dealer_id"
    )
    return dealers_df.filter(" OR ".join(fact_tables))


def filter_groups(spark: SparkSession, folder: str, more_than: int = 0) -> DataFrame:
    """Return the activity rows of dealers whose row count exceeds ``more_than``, along with that count."""
    activity_df = read_table(spark, folder, "dealer_activity").drop(*AUDIT_COLUMNS)
    return groups.filter_groups_by_size(activity_df, "dealer_id", more_than)


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest invoice for each dealer. A null invoice date is treated as the latest."""
    return groups.get_latest_per_key(
        read_table(spark, folder, "billing_data"), "dealer_id", ["invoice_date"]
    )


def sort_within_key(spark: SparkSession, folder: str) -> DataFrame:
    """Number each dealer's web hits in date order."""
    hits_df = read_table(spark, folder, "omniture_data").select(
        "dealer_id", "id", "create_date"
    )
    numbered_df = ordering.sort_within_key(hits_df, "dealer_id", ["create_date", "id"])
    return numbered_df.select("dealer_id", "row_no", "id", "create_date")


def sort_global(spark: SparkSession, folder: str) -> DataFrame:
    """Sort all invoices by date and add a global row number."""
    columns = ["invoice_date", "invoice_no", "dealer_id", "invoice_amount"]
    invoices_df = read_table(spark, folder, "billing_data").select(*columns)
    return ordering.sort_global(
        invoices_df, [F.asc_nulls_last(name) for name in columns]
    )


def union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Union ads, activity and invoices by name into one dealer history, allowing missing columns."""
    columns = [
        "dealer_id",
        "create_date",
        "date",
        "invoice_date",
        "photo_count",
        "total_visits",
        "invoice_amount",
        "rep_id",
        "created_at",
    ]
    table_names = ["ads_data", "dealer_activity", "billing_data"]
    return stack_tables(
        {name: read_table(spark, folder, name) for name in table_names}, columns
    )
