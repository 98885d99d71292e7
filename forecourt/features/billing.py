"""Dealer billing features: invoice amount changes and low-billing flags based on realm thresholds.

A dealer's *standing amount* is the amount of its latest invoice that is not a decrease: for 400, 600 and 450
it is 600. "Previous month" in a column name refers to the previous invoice, regardless of its date.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt import rules
from forecourt.functions.dates import year_month
from forecourt.functions.labels import by_realm, first_match, flag, parameter_name
from forecourt.functions.numbers import or_zero
from forecourt.functions.sorting import nulls_last_sort_key
from forecourt.operators.ordering import OrderedGroups, sort_table
from forecourt.periods import previous_month_end

INVOICE_ORDER = ["invoice_date", "invoice_no", "invoice_amount"]
CHANGE = "billing_change_previous_month"
STATUS = "dealer_change_status"
LAST_AMOUNT = "last_month_billing_amount"


def build_invoice_history(invoices: DataFrame) -> OrderedGroups:
    """Order each dealer's invoices, with null dates last, and add ``previous_amount``."""
    order_columns = [
        *INVOICE_ORDER,
        *(
            name
            for name in ["payment_due_date", "payment_date"]
            if name in invoices.columns
        ),
    ]
    return OrderedGroups.of(invoices, "dealer_id", order_columns).with_previous(
        previous_amount="invoice_amount"
    )


def select_dealer_invoices(billing: DataFrame) -> DataFrame:
    """Select invoices with a non-null dealer, keeping only the columns that ``build_invoice_history`` needs."""
    return billing.filter(F.isnotnull("dealer_id")).select("dealer_id", *INVOICE_ORDER)


def amount_change() -> Column:
    """Return the change from the previous invoice in a history, or 0 for the first invoice or a null amount."""
    return or_zero(F.col("invoice_amount") - F.col("previous_amount"))


def classify_change(change: Column) -> Column:
    """Return the status code for an increase, a decrease or no change."""
    return first_match(
        [(change > 0, rules.UP), (change < 0, rules.DOWN)], rules.UNCHANGED
    )


def is_low_amount(amount_col: str) -> Column:
    """Return whether the amount is strictly below the realm's threshold, or null if either is null."""
    return F.col(amount_col) < by_realm(rules.BILLING_THRESHOLDS)


def compute_standing_amounts(billing: DataFrame) -> DataFrame:
    """Compute ``standing_amount`` for each dealer that has invoices."""
    return (
        build_invoice_history(select_dealer_invoices(billing))
        .rows()
        .filter(amount_change() >= 0)
        .groupBy("dealer_id")
        .agg(
            F.max(nulls_last_sort_key(INVOICE_ORDER))["invoice_amount"].alias(
                "standing_amount"
            )
        )
    )


def add_invoice_changes(invoices: DataFrame) -> DataFrame:
    """Add each invoice's change and status, and its dealer's standing amount after the last invoice.

    Invoices with a null dealer have no history, so they are marked unchanged and get a null standing amount.
    """
    return _add_change_columns(
        _build_history_with_final_amounts(invoices).rows()
    ).select(*invoices.columns, CHANGE, STATUS, LAST_AMOUNT)


def compute_changes_with_realm(invoices: DataFrame, realm_map: DataFrame) -> DataFrame:
    """Return the ``add_invoice_changes`` columns plus ``realm_id``, one row per invoice and matching realm map entry.

    Loads are append-only, so a dealer may appear twice in the map, duplicating every invoice in its history.
    The duplicate counts as unchanged, so even a final decrease becomes the standing amount. Applying that rule
    after the join lets the history be sorted directly from the stored table. Map entries are pre-aggregated
    before the shuffle, so each dealer's window partition has only one row per realm.
    """
    realm_counts = (
        realm_map.groupBy("dealer_id", "realm_id")
        .agg(F.count("*").alias("copies"))
        .selectExpr(
            "*",
            "sum(copies) OVER (PARTITION BY dealer_id ORDER BY realm_id NULLS LAST) AS last_listing_no",
            "sum(copies) OVER (PARTITION BY dealer_id) AS listings",
        )
    )
    listing_no = F.explode_outer(
        F.expr("sequence(last_listing_no - copies + 1, last_listing_no)")
    )
    duplicate_overrides = {
        "previous_amount": F.expr(
            "IF(listing_no > 1, invoice_amount, previous_amount)"
        ),
        "standing_amount": F.expr("IF(listings > 1, final_amount, standing_amount)"),
    }
    joined = (
        _build_history_with_final_amounts(invoices)
        .with_lookup(realm_counts, lookup_like=realm_map)
        .rows()
    )
    exploded = joined.withColumn("listing_no", listing_no).withColumns(
        duplicate_overrides
    )
    return _add_change_columns(exploded).select(
        *invoices.columns, "realm_id", CHANGE, STATUS, LAST_AMOUNT
    )


def billing_features(
    billing: DataFrame, realm_map: DataFrame, as_of: date
) -> DataFrame:
    """Return every invoice with its change, status, standing amount, flags and calendar fields, sorted by date."""
    return format_billing_features(
        compute_changes_with_realm(billing, realm_map), as_of
    )


def billing_parameters(billing: DataFrame, realm_map: DataFrame) -> DataFrame:
    """Return every invoice with its dealer's standing amount, the low-billing flags and its realm's label."""
    return format_billing_parameters(
        compute_changes_with_realm(
            billing.select("dealer_id", *INVOICE_ORDER), realm_map
        )
    )


def format_billing_features(changes: DataFrame, as_of: date) -> DataFrame:
    """Format the output of ``compute_changes_with_realm`` as the ``billing_features`` table."""
    ordered = sort_table(
        changes, [F.asc_nulls_last("invoice_date"), F.asc_nulls_last("invoice_no")]
    )
    return ordered.withColumns(year_month("invoice_date", "invoice")).select(
        *changes.drop("invoice_date", "realm_id", CHANGE, STATUS, LAST_AMOUNT).columns,
        "realm_id",
        *_build_low_billing_flags([2, 3, 4]),
        CHANGE,
        STATUS,
        LAST_AMOUNT,
        *_build_low_billing_flags([1]),
        F.lit(previous_month_end(as_of)).alias("event_date"),
        "invoice_year",
        "invoice_month",
    )


def format_billing_parameters(changes: DataFrame) -> DataFrame:
    """Format the output of ``compute_changes_with_realm`` as the ``billing_parameters`` table."""
    return changes.select(
        "invoice_no",
        "dealer_id",
        "realm_id",
        LAST_AMOUNT,
        *_build_low_billing_flags(rules.BILLING_THRESHOLDS),
        "invoice_date",
        parameter_name(rules.BILLING_PARAMETERS),
    )


def compute_point_in_time_billing(
    billing: DataFrame, realm_map: DataFrame
) -> DataFrame:
    """Compute the standing amount and low-billing flag as of each invoice, to avoid leakage in training data."""
    history = (
        build_invoice_history(select_dealer_invoices(billing))
        .with_latest(
            "standing_amount", F.col("invoice_amount"), where=amount_change() >= 0
        )
        .with_row_number("row_no")
    )
    return (
        history.with_lookup(realm_map)
        .rows()
        .select(
            "dealer_id",
            "row_no",
            "invoice_no",
            "invoice_date",
            "invoice_amount",
            "realm_id",
            "standing_amount",
            flag(is_low_amount("standing_amount")).alias("low_billing"),
        )
    )


def _build_history_with_final_amounts(invoices: DataFrame) -> OrderedGroups:
    """Build the history with each dealer's final ``standing_amount`` and last invoice amount (``final_amount``)."""
    history = build_invoice_history(invoices)
    return history.with_final(
        F.col("invoice_amount"), standing_amount=amount_change() >= 0, final_amount=None
    )


def _add_change_columns(history: DataFrame) -> DataFrame:
    """Add the published change, status and last amount columns to an invoice history with final amounts."""
    has_dealer = F.isnotnull("dealer_id")
    change = or_zero(F.when(has_dealer, amount_change()))
    last_amount = F.when(has_dealer, F.col("standing_amount"))
    return history.withColumns(
        {CHANGE: change, STATUS: classify_change(change), LAST_AMOUNT: last_amount}
    )


def _build_low_billing_flags(realm_ids: Iterable[int]) -> list[Column]:
    """Build a 0/1 low-billing flag column per realm. Flags are null, not 0, for invoices with a null dealer."""
    is_low = is_low_amount(LAST_AMOUNT)
    has_dealer = F.isnotnull("dealer_id")
    return [
        F.when(has_dealer, flag(is_low & (F.col("realm_id") == realm_id))).alias(
            rules.BILLING_PARAMETERS[realm_id]
        )
        for realm_id in realm_ids
    ]
