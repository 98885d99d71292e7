"""Predefined queries over the landing table in a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.schemas import DECLARED_TABLES, Columns
from forecourt.sources import deliveries
from forecourt.sources.archives import list_archive_entries
from forecourt.sources.landing import build_manifest
from forecourt.sources.tables import LANDING_TABLE, read_table


def landing_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List every landing object with its size and the path segments of its key."""
    return build_manifest(read_table(spark, folder, LANDING_TABLE))


def archive_members(spark: SparkSession, folder: str) -> DataFrame:
    """List the entries of each archive, with the target table for CSV members."""
    return list_archive_entries(read_table(spark, folder, LANDING_TABLE))


def read_zipped_csv(
    spark: SparkSession,
    folder: str,
    table: str = "co_op_data",
    columns: Columns | None = None,
) -> DataFrame:
    """Read one table directly from all archives, including incomplete records and lineage columns."""
    objects = read_table(spark, folder, LANDING_TABLE)
    return deliveries.read_zipped_csv(objects, table, columns or DECLARED_TABLES[table])
