"""Upsert deliveries into a table with one current row per ID, so corrections replace earlier versions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.dates import timestamp_ntz_literal
from forecourt.functions.labels import first_match
from forecourt.operators.groups import get_current_versions
from forecourt.schemas import DECLARED_TABLES, ddl, row_id, stored_columns
from forecourt.session import materialize
from forecourt.sources.archives import ARRIVAL_ORDER
from forecourt.sources.deliveries import (
    drop_incomplete,
    read_table_blocks,
    parse_records,
)
from forecourt.sources.upserts import DEFAULT_BUCKETS, UpsertTable


class CurrentTable:
    """A declared table with one row per ID. A merge reads only affected buckets and writes only the incoming IDs."""

    def __init__(
        self, spark: SparkSession, path: str, table: str, buckets: int = DEFAULT_BUCKETS
    ):
        self._table, self._key = table, row_id(table)
        self._rows = UpsertTable(
            spark,
            path,
            [self._key],
            ddl({**stored_columns(table), "outcome": "string"}),
            buckets,
        )

    def start(self, source: DataFrame) -> None:
        """Initialize with the latest version of each ID in an append-only table. No-op if already initialized."""
        self._rows.upsert(
            0,
            get_current_versions(source, self._key).withColumn(
                "outcome", F.lit("kept")
            ),
        )

    def merge(self, objects: DataFrame, run_ts: datetime) -> None:
        """Upsert this table's rows from the delivered archives. The operation is idempotent."""
        batch_id = self._rows.next_batch()
        changes = materialize(get_latest_changes(objects, self._table))
        self._rows.upsert(
            batch_id,
            merge_changes(
                self._rows.lookup(changes, batch_id), changes, self._key, run_ts
            ),
        )

    def read(self) -> DataFrame:
        """Return the current rows with their ``outcome`` from the latest merge."""
        df = self._rows.read(changed_as="merged")
        return df.withColumn("outcome", F.expr("IF(merged, outcome, 'kept')")).drop(
            "merged"
        )


def get_latest_changes(objects: DataFrame, table: str) -> DataFrame:
    """Return the latest complete record per ID by arrival order. Archive members without the ID column are skipped."""
    columns = DECLARED_TABLES[table]
    key = F.col("value")[row_id(table)]
    records = parse_records(
        drop_incomplete(read_table_blocks(objects, table, columns)), columns
    )
    latest_record = F.max_by("value", F.struct(*ARRIVAL_ORDER, "record_no"))
    return (
        records.filter(key.isNotNull())
        .groupBy(key)
        .agg(latest_record.alias("change"))
        .select("change.*")
    )


def merge_changes(
    current: DataFrame, changes: DataFrame, key: str, run_ts: datetime
) -> DataFrame:
    """Merge changes by ID and set each row's ``outcome`` to 'inserted', 'updated' or 'kept'.

    Changes are complete records, so a null means the source file lacked that column and the current
    value is preserved. The join key is unique on both sides, so there is no join skew.
    """
    now = timestamp_ntz_literal(run_ts)
    unchanged = F.isnull(f"new.{key}")
    inserted_by_this_run = (F.col("old.outcome") == "inserted") & (
        F.col("old.created_at") == now
    )
    outcome = first_match(
        [
            (unchanged, "kept"),
            (F.isnull(f"old.{key}") | inserted_by_this_run, "inserted"),
        ],
        "updated",
    )
    joined = current.alias("old").join(
        changes.alias("new"), F.col(f"old.{key}") == F.col(f"new.{key}"), "full"
    )
    return joined.select(
        *(
            F.coalesce(f"new.{name}", f"old.{name}").alias(name)
            for name in changes.columns
        ),
        F.coalesce("old.created_at", now).alias("created_at"),
        F.when(unchanged, F.col("old.last_updated_at"))
        .otherwise(now)
        .alias("last_updated_at"),
        outcome.alias("outcome"),
    )
