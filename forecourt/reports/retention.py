"""Reports on dealer retention and how well the warning indicators predict churn."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.features.billing import is_low_amount, compute_standing_amounts
from forecourt.features.dimensions import (
    get_dealers_with_realm,
    has_cancelled,
    is_under_contract,
)
from forecourt.features.payments import paid_late
from forecourt.functions.dates import month_index, month_start
from forecourt.functions.numbers import or_zero
from forecourt.operators.groups import add_totals
from forecourt.periods import previous_month_end, recent_cutoff
from forecourt.sources.tables import Tables


def cohort_retention(billing: DataFrame, as_of: date) -> DataFrame:
    """Group dealers into cohorts by first billed month and return the share billed in each complete month since.

    The collected sets and maps hold one entry per calendar month, regardless of the number of invoices.
    """
    billed_months = (
        billing.filter("dealer_id IS NOT NULL AND invoice_amount > 0")
        .filter(F.col("invoice_date") < as_of.replace(day=1))
        .groupBy("dealer_id")
        .agg(F.collect_set(month_start("invoice_date")).alias("months"))
        .select(
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("month"),
        )
    )

    def months_since_cohort(date_col: Column) -> Column:
        return month_index(date_col) - month_index(F.col("cohort_month"))

    cohorts = (
        billed_months.groupBy(
            "cohort_month", months_since_cohort(F.col("month")).alias("months_later")
        )
        .count()
        .groupBy("cohort_month")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("months_later", "count"))).alias(
                "billed"
            )
        )
    )
    month_offsets = F.sequence(
        F.lit(0), months_since_cohort(F.lit(previous_month_end(as_of)))
    )
    cohort_size = F.col("billed")[0]
    billed_count = or_zero(F.try_element_at("billed", "months_later"))
    return cohorts.withColumn("months_later", F.explode(month_offsets)).select(
        "cohort_month",
        "months_later",
        cohort_size.alias("cohort_dealers"),
        billed_count.alias("billed_dealers"),
        (billed_count / cohort_size).alias("retention"),
    )


def survival_curve(dealers: DataFrame, as_of: date) -> DataFrame:
    """Compute the Kaplan-Meier survival curve per realm. Dealers still under contract are censored at ``as_of``.

    Dealers are pre-aggregated by tenure, so each realm's window partition has at most one row per day of tenure.
    """
    is_cancelled = has_cancelled(as_of)
    signup_date = F.col("signup_date")
    tenure = F.datediff(
        F.when(is_cancelled, F.col("cancel_date")).otherwise(F.lit(as_of)), signup_date
    )
    tenure_counts = (
        dealers.filter((signup_date <= as_of) & (tenure >= 0))
        .groupBy("realm_id", tenure.alias("tenure_days"))
        .agg(F.count("*").alias("dealers"), F.count_if(is_cancelled).alias("cancelled"))
    )
    realm_window = Window.partitionBy("realm_id")
    conditional_survival = 1 - F.col("cancelled") / F.col("at_risk")
    return (
        tenure_counts.withColumn(
            "at_risk",
            F.sum("dealers").over(realm_window.orderBy(F.desc("tenure_days"))),
        )
        .filter("cancelled > 0")
        .withColumn(
            "survival",
            F.product(conditional_survival).over(realm_window.orderBy("tenure_days")),
        )
        .select("realm_id", "tenure_days", "at_risk", "cancelled", "survival")
    )


def churn_by_indicator(tables: Tables, as_of: date) -> DataFrame:
    """Evaluate the warning flags three months before ``as_of`` and return the churn since, per realm and flag."""
    flag_date = recent_cutoff(as_of)

    def filter_to_lookback(table: str, column: str) -> DataFrame:
        return tables[table].filter(
            (F.to_date(column) > recent_cutoff(flag_date))
            & (F.to_date(column) <= flag_date)
        )

    dealers = add_totals(
        get_dealers_with_realm(tables).filter(is_under_contract(flag_date)),
        ["dealer_id"],
        filter_to_lookback("ads_data", "create_date").selectExpr(
            "dealer_id", "1 AS ads"
        ),
        filter_to_lookback("dealer_activity", "date")
        .filter("total_visits > 0")
        .selectExpr("dealer_id", "1 AS visited"),
        filter_to_lookback("billing_data", "payment_date")
        .filter(paid_late())
        .selectExpr("dealer_id", "1 AS late"),
    )
    standing_amounts = compute_standing_amounts(
        tables["billing_data"].filter(F.to_date("invoice_date") <= flag_date)
    )
    warning_flags = {
        "no_ads": F.col("ads") == 0,
        "no_visits": F.col("visited") == 0,
        "late_payment": F.col("late") > 0,
        "low_billing": F.coalesce(is_low_amount("standing_amount"), F.lit(False)),
    }
    return (
        dealers.join(standing_amounts, "dealer_id", "left")
        .withColumns(warning_flags)
        .unpivot(
            ["realm_id", "cancel_date"], list(warning_flags), "indicator", "flagged"
        )
        .groupBy("realm_id", "indicator", "flagged")
        .agg(
            F.count("*").alias("dealers"),
            F.count_if(has_cancelled(as_of)).alias("churned"),
        )
        .withColumn("churn_rate", F.col("churned") / F.col("dealers"))
    )
