"""Incrementally update each dealer's billing status from invoices that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.features.billing import (
    INVOICE_ORDER,
    LAST_AMOUNT,
    STATUS,
    amount_change,
    classify_change,
    select_dealer_invoices,
    is_low_amount,
)
from forecourt.functions.labels import flag
from forecourt.functions.sorting import nulls_last_sort_key
from forecourt.operators.groups import add_totals
from forecourt.operators.ordering import OrderedGroups
from forecourt.session import checkpoint
from forecourt.sources.upserts import DEFAULT_BUCKETS, UpsertTable
from forecourt.streaming.job import StreamingJob


class BillingStatus(StreamingJob):
    """Maintain each dealer's invoice count, latest invoice status, last non-decreasing amount and low-billing flag.

    State is limited to the *tail* of each dealer's history, starting one invoice before the last non-decreasing
    one. If late invoices fall between those two, at least one step in that range is still non-decreasing, so earlier
    invoices can never affect the result. Only this tail, usually two or three invoices, is stored and re-sorted.
    """

    TABLE = "billing_data"
    COLUMNS = ("dealer_id", *INVOICE_ORDER)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        realm_map: DataFrame,
        num_buckets: int = DEFAULT_BUCKETS,
    ):
        super().__init__(path)
        self._realm_map = realm_map
        self._tails = UpsertTable(
            spark,
            f"{self.path}/tails",
            ["dealer_id"],
            "dealer_id bigint, invoice_date date, invoice_no bigint, invoice_amount double, "
            "repeated boolean, change double",
            num_buckets,
        )
        self._status = UpsertTable(
            spark,
            f"{self.path}/status",
            ["dealer_id"],
            "dealer_id bigint, realm_id bigint, invoices bigint, latest_invoice_no bigint, "
            f"{STATUS} string, {LAST_AMOUNT} double, low_billing int",
            num_buckets,
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return select_dealer_invoices(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Two copies can represent any number of duplicates, since every copy after the first has zero change.
        state = self._tails.lookup(batch_df, batch_id).selectExpr(
            "*", "explode(IF(repeated, array(1, 2), array(1)))"
        )
        tails = self._tails.upsert(
            batch_id,
            trim_invoice_history(batch_df.unionByName(select_dealer_invoices(state))),
        )
        dealers = add_totals(
            _latest_billing_status(tails),
            ["dealer_id"],
            batch_df.selectExpr("dealer_id", "1L AS invoices"),
            self._status.lookup(batch_df, batch_id).select("dealer_id", "invoices"),
        )
        status = dealers.join(self._realm_map, "dealer_id", "left").withColumn(
            "low_billing", flag(is_low_amount(LAST_AMOUNT))
        )
        self._status.upsert(batch_id, status)

    def read(self) -> DataFrame:
        return self._status.read()


def trim_invoice_history(invoices: DataFrame) -> DataFrame:
    """Return each dealer's distinct invoices and amount changes, starting one before the last non-decreasing one."""
    lag_columns = dict(
        zip(["previous_date", "previous_no", "previous_amount"], INVOICE_ORDER)
    )
    sort_key = nulls_last_sort_key(INVOICE_ORDER)
    change = amount_change()
    history = (
        OrderedGroups.of(checkpoint(invoices), "dealer_id", INVOICE_ORDER)
        .with_previous(**lag_columns)
        .with_final(
            F.least(nulls_last_sort_key(list(lag_columns), INVOICE_ORDER), sort_key),
            tail_start=change >= 0,
        )
    )
    has_duplicates = F.count("*") > 1
    return (
        history.rows()
        .filter(sort_key >= F.col("tail_start"))
        .groupBy("dealer_id", *INVOICE_ORDER)
        .agg(
            has_duplicates.alias("repeated"),
            F.when(has_duplicates, 0.0).otherwise(F.max(change)).alias("change"),
        )
    )


def _latest_billing_status(tails: DataFrame) -> DataFrame:
    sort_key = nulls_last_sort_key(INVOICE_ORDER)
    return tails.groupBy("dealer_id").agg(
        F.max_by("invoice_no", sort_key).alias("latest_invoice_no"),
        classify_change(F.max_by("change", sort_key)).alias(STATUS),
        F.max_by("invoice_amount", F.when(F.col("change") >= 0, sort_key)).alias(
            LAST_AMOUNT
        ),
    )
