"""Maintain SCD Type 2 dealer history, since simply appending master deliveries would fan out joins to fact tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.schemas import DECLARED_TABLES, ddl
from forecourt.session import materialize
from forecourt.sources.archives import ARRIVAL_ORDER
from forecourt.sources.deliveries import (
    drop_incomplete,
    read_table_blocks,
    parse_records,
)
from forecourt.sources.upserts import DEFAULT_BUCKETS, UpsertTable

_COLUMNS = DECLARED_TABLES["dealer_master"]
_ATTRIBUTES = [name for name in _COLUMNS if name != "dealer_id"]
_HISTORY_SCHEMA = {
    "dealer_id": "bigint",
    "version_no": "int",
    **_COLUMNS,
    "valid_from": "date",
    "valid_to": "date",
}


class DealerHistory:
    """SCD Type 2 table with one row per dealer and version. The current version has a null ``valid_to``."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS):
        self._versions = UpsertTable(
            spark, path, ["dealer_id"], ddl(_HISTORY_SCHEMA), buckets
        )

    def start(self, dealers: DataFrame) -> None:
        """Initialize each dealer at version 1 with null validity dates. No-op if already initialized."""
        null_dates = dict.fromkeys(["valid_from", "valid_to"], F.lit(None).cast("date"))
        self._versions.upsert(
            0,
            dealers.withColumns({"version_no": F.lit(1), **null_dates}).select(
                *_HISTORY_SCHEMA
            ),
        )

    def apply(self, objects: DataFrame, run_date: date) -> None:
        """Add one version for each new or changed dealer in a nightly batch. Only those dealers are written.

        Only each dealer's final state in the batch is used, so reapplying the latest batch is idempotent.
        """
        batch_id = self._versions.next_batch()
        changes = materialize(_get_latest_values(objects))
        existing = self._versions.lookup(changes, batch_id)
        old_values = F.struct(*_ATTRIBUTES).alias("old")
        current = existing.filter(F.isnull("valid_to")).select(
            "dealer_id", "version_no", old_values
        )
        new_values = F.struct(
            *(F.coalesce(name, f"old.{name}").alias(name) for name in _ATTRIBUTES)
        )
        inserts = (
            changes.join(current, "dealer_id", "left")
            .withColumn("new", new_values)
            .filter("NOT new <=> old")
            .selectExpr(
                "dealer_id", "coalesce(version_no, 0) + 1 AS version_no", "new.*"
            )
            .withColumns(
                {"valid_from": F.lit(run_date), "valid_to": F.lit(None).cast("date")}
            )
        )
        expired = existing.join(inserts, "dealer_id", "semi").withColumn(
            "valid_to", F.coalesce("valid_to", F.lit(run_date))
        )
        self._versions.upsert(batch_id, expired.unionByName(inserts))

    def read(self) -> DataFrame:
        """Return all versions of all dealers."""
        return self._versions.read()


def _get_latest_values(objects: DataFrame) -> DataFrame:
    """Return each dealer's latest non-null value per column from complete records, or null if there is none."""
    records = parse_records(
        drop_incomplete(read_table_blocks(objects, "dealer_master", _COLUMNS)), _COLUMNS
    )
    updates = records.select(
        "value.*", F.struct(*ARRIVAL_ORDER, "record_no").alias("arrival")
    )
    latest_values = [
        F.max_by(name, F.when(F.isnotnull(name), F.col("arrival"))).alias(name)
        for name in _ATTRIBUTES
    ]
    return (
        updates.filter(F.isnotnull("dealer_id"))
        .groupBy("dealer_id")
        .agg(*latest_values)
    )
