"""Predefined loads and delivery checks over a folder of input tables.

Each load writes to a new store in the session's shared scratch folder and leaves the input tables unchanged.
"""

from collections.abc import Iterator
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.dates import timestamp_ntz_literal
from forecourt.ingest import checks
from forecourt.ingest.history import DealerHistory
from forecourt.ingest.reconcile import (
    profile_inferred_tables,
    count_inferred_table_values,
    reconcile,
)
from forecourt.ingest.run_log import run_with_logging
from forecourt.ingest.upsert import CurrentTable
from forecourt.operators.columns import union_by_name
from forecourt.periods import DEFAULT_AS_OF, midnight, run_dates
from forecourt.schemas import AUDIT_COLUMNS, DECLARED_TABLES, ddl
from forecourt.session import new_scratch_path
from forecourt.sources.deliveries import read_validated_blocks
from forecourt.sources.landing import read_landing_folder
from forecourt.sources.parts import empty_table
from forecourt.sources.store import FileStore
from forecourt.sources.tables import LANDING_HISTORY, LANDING_TABLE, read_table


def billing_upsert(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Upsert the delivered invoices into a stored table with one current row per invoice."""
    invoices = CurrentTable(spark, new_scratch_path(spark, "invoices"), "billing_data")
    invoices.start(read_table(spark, folder, "billing_data"))
    invoices.merge(read_table(spark, folder, LANDING_TABLE), midnight(as_of))
    return invoices.read()


def delivery_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report unexpected columns, absent columns and type mismatches in pending deliveries."""
    return checks.detect_schema_drift(read_table(spark, folder, LANDING_TABLE))


def repeated_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Find delivered files that duplicate an earlier one and would append duplicate rows if loaded."""
    return checks.find_duplicate_members(read_table(spark, folder, LANDING_TABLE))


def dealer_master_history(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF, nights: int = 4
) -> DataFrame:
    """Build SCD Type 2 dealer history from consecutive nightly batches of master deliveries."""
    history = DealerHistory(spark, new_scratch_path(spark, "dealer-history"))
    history.start(read_table(spark, folder, "dealer_master"))
    for run_date, archives in _iter_nightly_batches(spark, folder, as_of, nights):
        history.apply(archives, run_date)
    return history.read()


def _iter_nightly_batches(
    spark: SparkSession, folder: str, start: date, nights: int
) -> Iterator[tuple[date, DataFrame]]:
    """Yield each run date with the objects that arrived before its midnight cutoff and are not in an earlier batch."""
    pending = read_table(spark, folder, LANDING_HISTORY)
    for run_date in run_dates(start, nights):
        has_arrived = F.col("last_modified") < timestamp_ntz_literal(midnight(run_date))
        yield run_date, pending.filter(has_arrived)
        pending = pending.filter(~has_arrived)


def _create_temp_store(spark: SparkSession) -> FileStore:
    return FileStore(spark, new_scratch_path(spark, "store"))
