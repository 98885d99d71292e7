"""Predict the probability that an invoice is paid after the grace period."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt import rules
from forecourt.features.payments import paid_late
from forecourt.functions.dates import floor_days_between
from forecourt.models.logistic import fit_logistic
from forecourt.operators.groups import add_totals
from forecourt.operators.joins import join_lookup
from forecourt.periods import add_months
from forecourt.session import checkpoint

TRAINING_MONTHS = 6
L2_PENALTY = 0.001

FEATURES = {
    "late_before": "log1p(coalesce(IF(is_new, late_by_cutoff, late_by_start), 0))",
    "on_time_before": "log1p(coalesce(IF(is_new, on_time_by_cutoff, on_time_by_start), 0))",
    "amount": "log1p(greatest(invoice_amount, 0))",
    **{
        f"in_realm_{realm}": f"double(realm_id <=> {realm})"
        for realm in rules.BILLING_THRESHOLDS
    },
}


def compute_late_payment_scores(
    billing_df: DataFrame,
    realm_map_df: DataFrame,
    cutoff: date,
    training_months: int = TRAINING_MONTHS,
) -> DataFrame:
    """Score invoices dated on or after ``cutoff``, using only payments made before that date.

    Features are the dealer's payment history as of the cutoff, the invoice amount and the realm. Training uses
    invoices from the preceding ``training_months``, with payment history as of the start of that window.
    Invoices still in their grace period are excluded from training, since only early payments would be observed.
    """
    training_start = add_months(cutoff, -training_months)
    invoices_df = billing_df.withColumn("paid_late", paid_late())
    payment_flags_df = invoices_df.filter(F.col("payment_date") < cutoff).selectExpr(
        "dealer_id",
        "int(paid_late) AS late_by_cutoff",
        "int(NOT paid_late) AS on_time_by_cutoff",
        f"int(paid_late AND payment_date < DATE '{training_start}') AS late_by_start",
        f"int(NOT paid_late AND payment_date < DATE '{training_start}') AS on_time_by_start",
    )
    payment_history_df = add_totals(realm_map_df, ["dealer_id"], payment_flags_df)
    grace_expired = (
        floor_days_between(F.col("payment_due_date"), F.lit(cutoff)) > rules.GRACE_DAYS
    )
    split_flags = {
        "is_new": F.col("invoice_date") >= cutoff,
        "is_settled": (F.col("payment_date") < cutoff) & grace_expired,
    }
    output_cols = ["invoice_no", "dealer_id", "invoice_date", "paid_late"]
    examples_df = checkpoint(
        join_lookup(
            invoices_df.filter(F.col("invoice_date") >= training_start),
            payment_history_df,
            "dealer_id",
            "left",
            lookup_like=realm_map_df,
        )
        .withColumns(split_flags)
        .selectExpr(
            *output_cols,
            *split_flags,
            *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
        )
    )
    model = fit_logistic(
        examples_df.filter("is_settled AND NOT is_new"),
        list(FEATURES),
        "paid_late",
        L2_PENALTY,
    )
    return examples_df.filter("is_new").select(
        *output_cols, model.probability().alias("late_score")
    )
