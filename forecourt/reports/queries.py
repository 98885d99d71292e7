"""Entry points for computing the reports from a folder of tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.features.dimensions import dealer_realm_map, get_dealers_with_realm
from forecourt.periods import DEFAULT_AS_OF
from forecourt.reports import retention, revenue, sales, traffic
from forecourt.sources.tables import read_table, read_tables


def monthly_billing_movement(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Break down each realm's monthly billing change by new, returning, expanding, contracting and lost dealers."""
    tables = read_tables(spark, folder)
    return revenue.monthly_revenue_movement(
        tables["billing_data"], dealer_realm_map(tables), as_of
    )


def receivables_aging(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Summarise each dealer's unpaid invoices by aging bucket."""
    return revenue.receivables_aging(read_table(spark, folder, "billing_data"), as_of)


def billing_contract_mismatches(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the months in which a dealer was under contract but not billed, or billed without a contract."""
    tables = read_tables(spark, folder)
    return revenue.find_contract_mismatches(
        tables["dealer_master"], tables["billing_data"], as_of
    )


def co_op_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each dealer's monthly co-op claims with its billed amount."""
    tables = read_tables(spark, folder)
    return revenue.co_op_monthly_totals(tables["co_op_data"], tables["billing_data"])


def dealer_ownership_groups(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each dealer's ultimate parent, with the ownership group's size and recent billing."""
    tables = read_tables(spark, folder)
    return revenue.ownership_groups(
        tables["dealer_master"], tables["billing_data"], as_of
    )


def approx_billing_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate percentiles of invoice amounts and payment delays per realm."""
    tables = read_tables(spark, folder)
    return revenue.billing_quantiles(tables["billing_data"], dealer_realm_map(tables))


def dealer_assignment_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each dealer's rep and manager assignments with their validity periods."""
    return sales.assignment_periods(
        read_table(spark, folder, "dealer_rep_manager_mapping")
    )


def low_billing_call_list(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Rank each sales rep's active dealers whose billing is below the realm's threshold."""
    return sales.low_billing_call_list(read_tables(spark, folder), as_of)


def rep_manager_billing_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up monthly billing by rep, by manager and overall, using each dealer's assignment on the invoice date."""
    tables = read_tables(spark, folder)
    return sales.billing_rollup(
        tables["billing_data"], tables["dealer_rep_manager_mapping"]
    )


def billing_cohort_retention(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return monthly billing retention for dealer cohorts defined by first billed month."""
    return retention.cohort_retention(read_table(spark, folder, "billing_data"), as_of)


def dealer_survival_curve(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each realm's dealer survival curve, treating dealers still under contract as right-censored."""
    return retention.survival_curve(
        get_dealers_with_realm(read_tables(spark, folder)), as_of
    )


def churn_rate_by_indicator(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the churn rate over the last three months for dealers with and without each warning flag."""
    return retention.churn_by_indicator(read_tables(spark, folder), as_of)


def ad_hits_by_photo_count(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate hits in each ad's first 30 days by realm and photo count."""
    tables = read_tables(spark, folder)
    return traffic.hits_by_photo_count(
        tables["ads_data"], tables["omniture_data"], dealer_realm_map(tables), as_of
    )


def dealer_click_quality(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count the duplicate and crawler hits included in each dealer's web indicator."""
    tables = read_tables(spark, folder)
    return traffic.click_quality(
        tables["omniture_data"], dealer_realm_map(tables), as_of
    )


def approx_dealer_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct visitors per dealer, by month and over the trailing three months."""
    return traffic.estimate_distinct_visitors(
        read_table(spark, folder, "omniture_data")
    )


def approx_heavy_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Find visitors, such as crawlers, that account for at least 0.5% of a month's hits."""
    return traffic.find_heavy_visitors(read_table(spark, folder, "omniture_data"))
