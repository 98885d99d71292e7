"""Dealer payment timeliness features, measured against the grace period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt import rules
from forecourt.functions.dates import floor_days_between
from forecourt.functions.labels import format_number_or_label, parameter_name
from forecourt.operators.joins import join_lookup


def payment_time() -> Column:
    """Return the whole days from the end of the grace period to payment, or null if either date is null."""
    return (
        floor_days_between(F.col("payment_due_date"), F.col("payment_date"))
        - rules.GRACE_DAYS
    )


def paid_late() -> Column:
    """Return whether an invoice was paid after the grace period, or null if the due or payment date is null."""
    return payment_time() > 0


def payment_features(billing: DataFrame, realm_map: DataFrame) -> DataFrame:
    """Return every invoice with its ``payment_time``, that value as a string if late, and its realm's label.

    Unpaid invoices are also labelled 'on time', but can be distinguished by their null ``payment_time``.
    """
    invoices = billing.select(
        "invoice_no", "dealer_id", payment_time().alias("payment_time")
    )
    return _label_payments(join_lookup(invoices, realm_map, "dealer_id", "left"))


def compute_payment_features_from_joined(invoices: DataFrame) -> DataFrame:
    """Compute ``payment_features`` for invoices already joined to the realm map."""
    return _label_payments(invoices.withColumn("payment_time", payment_time()))


def build_payment_scorecard(billing: DataFrame) -> DataFrame:
    """Summarize payments per dealer, counting invoices with a null ``payment_time`` separately from on-time ones."""
    days = F.col("payment_time")
    on_time_count = F.count_if(days <= 0)
    days_late = F.when(days > 0, days)
    return (
        billing.filter(F.isnotnull("dealer_id"))
        .select("dealer_id", payment_time().alias("payment_time"))
        .groupBy("dealer_id")
        .agg(
            F.count("*").alias("invoices"),
            on_time_count.alias("on_time_invoices"),
            F.count(days_late).alias("late_invoices"),
            F.count_if(F.isnull(days)).alias("undecided_invoices"),
            F.try_divide(on_time_count, F.count(days)).alias("on_time_share"),
            F.avg(days_late).alias("mean_days_late"),
            F.max(days_late).alias("max_days_late"),
        )
    )


def _label_payments(invoices: DataFrame) -> DataFrame:
    days = F.col("payment_time")
    return invoices.select(
        "invoice_no",
        "dealer_id",
        "realm_id",
        "payment_time",
        format_number_or_label(days > 0, days, rules.ON_TIME).alias("on_time_payments"),
        parameter_name(rules.PAYMENT_PARAMETERS),
    )
