"""Incrementally refresh stored billing changes without re-sorting every dealer's history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.features.billing import (
    CHANGE,
    LAST_AMOUNT,
    STATUS,
    select_dealer_invoices,
    add_invoice_changes,
)
from forecourt.functions.dates import timestamp_ntz_literal
from forecourt.operators.joins import join_lookup
from forecourt.schemas import ddl
from forecourt.session import materialize
from forecourt.sources.upserts import DEFAULT_BUCKETS, UpsertTable

_COLUMNS = {
    "invoice_no": "bigint",
    "dealer_id": "bigint",
    "invoice_date": "date",
    "invoice_amount": "double",
    CHANGE: "double",
    STATUS: "string",
    LAST_AMOUNT: "double",
}


class BillingChanges:
    """Upsert table, keyed by dealer, holding the change, status and last amount of every invoice with a dealer."""

    def __init__(
        self, spark: SparkSession, path: str, num_buckets: int = DEFAULT_BUCKETS
    ):
        self._rows = UpsertTable(
            spark, path, ["dealer_id"], ddl(_COLUMNS), num_buckets, large_groups=True
        )

    def build(self, billing_df: DataFrame) -> None:
        """Run the initial full load for all dealers. No-op if the table is already built."""
        self._rows.upsert(
            0, add_invoice_changes(select_dealer_invoices(billing_df)).select(*_COLUMNS)
        )

    def refresh(self, billing_df: DataFrame, since: datetime) -> None:
        """Recompute dealers with rows loaded at or after ``since``. Other dealers are neither read nor written.

        A late-arriving invoice may fall anywhere in a dealer's history, so affected dealers are recomputed in
        full. The result depends only on ``billing_df``, which makes the refresh idempotent.
        """
        affected_dealers_df = materialize(
            billing_df.filter(F.col("created_at") >= timestamp_ntz_literal(since))
            .select("dealer_id")
            .distinct()
        )
        affected_invoices_df = materialize(
            join_lookup(
                select_dealer_invoices(billing_df),
                affected_dealers_df,
                "dealer_id",
                "semi",
            )
        )
        self._rows.upsert(
            self._rows.next_batch(),
            add_invoice_changes(affected_invoices_df).select(*_COLUMNS),
        )

    def read(self) -> DataFrame:
        """Return all rows, with ``refreshed`` flagging those of dealers recomputed by the last refresh."""
        return self._rows.read(changed_as="refreshed")
