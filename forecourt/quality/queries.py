"""Entry points for running the data quality checks on a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.quality import links, profiles
from forecourt.sources.tables import read_tables


def column_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Return null counts for every stored column and the number of rows lost by dropping rows with nulls."""
    return profiles.column_completeness(read_tables(spark, folder))


def repeated_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return row ids stored more than once, either as exact duplicates or as conflicting versions."""
    return profiles.find_duplicate_keys(read_tables(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return fact table ingestion lag, which shows how long a reporting date's features can still change."""
    return profiles.profile_late_arrivals(read_tables(spark, folder))


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return dealer, ad, rep and manager ids that are referenced but do not exist."""
    return links.foreign_key_violations(read_tables(spark, folder))


def unresolved_lookup_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return realm and category names that resolve to no id, with the likely match."""
    return links.unresolved_lookup_names(read_tables(spark, folder))
