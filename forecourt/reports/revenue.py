"""Reports on revenue, outstanding receivables and dealer co-op claims."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt import rules
from forecourt.features.payments import payment_time
from forecourt.functions.dates import (
    is_recent,
    month_start,
    floor_days_between,
    year_month,
)
from forecourt.functions.labels import first_match
from forecourt.functions.literals import json_literal
from forecourt.functions.numbers import cents, money_total, total
from forecourt.operators.groups import get_current_versions, sum_by_key, add_totals
from forecourt.operators.hierarchy import find_roots
from forecourt.operators.joins import join_lookup
from forecourt.periods import month_ends, previous_month_end

# Aging buckets for open invoices, each with its inclusive upper bound in days past due.
AGE_BANDS = {"not_due": 0, "in_grace": rules.GRACE_DAYS, "31_60": 60, "61_90": 90}

PERCENTS = (10, 25, 50, 75, 90, 99)
QUANTILE_ACCURACY = 2_000


def monthly_revenue_movement(
    billing: DataFrame, realm_map: DataFrame, as_of: date
) -> DataFrame:
    """Break down each realm's month-over-month billing change by movement type, for complete months only.

    Each dealer is classified as 'new', 'returned', 'up', 'down', 'same' or 'lost'. Invoices are pre-aggregated
    by month, so the window and the join process at most one row per dealer and month.
    """
    last_month = previous_month_end(as_of).replace(day=1)
    monthly_billing = (
        billing.filter("dealer_id IS NOT NULL AND invoice_amount IS NOT NULL")
        .filter(F.col("invoice_date") < as_of.replace(day=1))
        .groupBy("dealer_id", month_start("invoice_date").alias("month"))
        .agg(F.sum(cents("invoice_amount")).alias("billed"))
    )
    dealer_window = Window.partitionBy("dealer_id").orderBy("month")
    monthly_changes = monthly_billing.withColumns(
        {
            "month_before": F.lag("month").over(dealer_window),
            "month_after": F.lead("month").over(dealer_window),
            "rise": F.col("billed") - F.lag("billed").over(dealer_window),
        }
    )
    is_consecutive = F.col("month_before") == F.add_months("month", -1)
    movement = first_match(
        [
            (F.isnull("month_before"), "new"),
            (~is_consecutive, "returned"),
            (F.col("rise") > 0, "up"),
            (F.col("rise") < 0, "down"),
        ],
        "same",
    )
    change = F.when(is_consecutive, F.col("rise")).otherwise(F.col("billed"))
    next_month = F.add_months("month", 1)
    lost_label = F.when(
        ~F.equal_null("month_after", next_month) & (next_month <= last_month), "lost"
    )
    movement_rows = F.stack(
        F.lit(2),
        "month",
        movement,
        change,
        next_month,
        lost_label,
        F.negative("billed"),
    )
    return (
        monthly_changes.join(realm_map, "dealer_id", "left")
        .select("realm_id", movement_rows.alias("month_start", "movement", "change"))
        .filter(F.isnotnull("movement"))
        .groupBy("month_start", "realm_id", "movement")
        .agg(
            F.count("*").alias("dealers"),
            (F.sum("change") / 100).alias("amount_change"),
        )
    )


def receivables_aging(billing: DataFrame, as_of: date) -> DataFrame:
    """Summarise invoices unpaid at the start of ``as_of`` by dealer and aging bucket, counting each invoice once."""
    age = F.col("age")
    buckets = [
        (F.isnull(age), "no_due_date"),
        *((age <= max_age, label) for label, max_age in AGE_BANDS.items()),
    ]
    return (
        get_current_versions(billing, "invoice_no")
        .filter(F.isnull("payment_date") | (F.col("payment_date") > as_of))
        .withColumn("age", floor_days_between(F.col("payment_due_date"), F.lit(as_of)))
        .groupBy("dealer_id", first_match(buckets, "over_90").alias("age_band"))
        .agg(
            F.count("*").alias("invoices"),
            money_total("invoice_amount").alias("open_amount"),
        )
    )


def find_contract_mismatches(
    dealers: DataFrame, billing: DataFrame, as_of: date, months: int = 12
) -> DataFrame:
    """Find mismatches between each dealer's billing and contract over the last ``months`` complete months.

    A month is 'unbilled' if it was fully under contract but has no charges, and 'outside_contract' if it
    has charges but falls entirely outside the contract. Credit notes do not count as charges.
    """
    end_dates = month_ends(as_of, months)
    in_date_range = F.to_date("invoice_date").between(
        end_dates[0].replace(day=1), end_dates[-1]
    )
    charges = billing.filter(in_date_range & (F.col("invoice_amount") > 0))
    totals = add_totals(
        dealers.withColumn(
            "month_end", F.explode(json_literal(end_dates, "array<date>"))
        ),
        ["dealer_id", "month_end"],
        charges.select(
            "dealer_id",
            F.last_day(F.to_date("invoice_date")).alias("month_end"),
            F.lit(1).alias("invoices"),
            cents("invoice_amount").alias("billed"),
        ),
    )
    mismatch_rules = {
        "unbilled": "invoices = 0 AND signup_date <= month_start AND coalesce(cancel_date > month_end, true)",
        "outside_contract": "invoices > 0 AND (signup_date > month_end OR cancel_date < month_start)",
    }
    return (
        totals.withColumn("month_start", month_start("month_end"))
        .withColumn(
            "finding",
            first_match(
                (F.expr(condition), name) for name, condition in mismatch_rules.items()
            ),
        )
        .filter("finding IS NOT NULL")
        .selectExpr(
            "dealer_id", "month_start", "finding", "invoices", "billed / 100 AS billed"
        )
    )


def co_op_monthly_totals(claims: DataFrame, billing: DataFrame) -> DataFrame:
    """Compare each dealer's monthly co-op claims with its billed amount for the same month."""
    keys = ["dealer_id", "co_op_year", "co_op_month"]

    def key_by_month(df: DataFrame, date_col: str) -> DataFrame:
        return df.filter(
            f"dealer_id IS NOT NULL AND {date_col} IS NOT NULL"
        ).withColumns(year_month(date_col, "co_op"))

    totals = sum_by_key(
        keys,
        key_by_month(claims, "co_op_date").select(
            *keys, F.lit(1).alias("claims"), cents("claim_amount").alias("claimed")
        ),
        key_by_month(billing, "invoice_date").select(
            *keys, cents("invoice_amount").alias("billed")
        ),
    )
    return totals.filter("claims > 0").selectExpr(
        *keys,
        "claims",
        "claimed / 100 AS claimed",
        "billed / 100 AS billed",
        "IF(billed > 0, (claimed / 100) / (billed / 100), NULL) AS claimed_share",
    )


def ownership_groups(dealers: DataFrame, billing: DataFrame, as_of: date) -> DataFrame:
    """Return each dealer's ultimate parent, with the ownership group's size and recent billing."""
    members = find_roots(dealers, "dealer_id", "parent_dealer_id").withColumnRenamed(
        "root", "root_dealer_id"
    )
    recent_billing = billing.filter(is_recent("invoice_date", as_of))
    group_totals = (
        add_totals(
            members,
            ["dealer_id"],
            recent_billing.select("dealer_id", cents("invoice_amount").alias("billed")),
        )
        .groupBy("root_dealer_id")
        .agg(
            F.count("*").alias("group_dealers"),
            (total("billed") / 100).alias("group_billed"),
        )
    )
    return join_lookup(
        members, group_totals, "root_dealer_id", "inner", lookup_like=dealers
    )


def billing_quantiles(billing: DataFrame, realm_map: DataFrame) -> DataFrame:
    """Return approximate percentiles of invoice amounts and payment times per realm.

    The aggregation shuffles fixed-size sketches instead of raw values. Each estimate is an observed value
    with a relative rank error of at most 1 / ``QUANTILE_ACCURACY``.
    """
    measures = ["invoice_amount", "payment_time"]
    invoices = billing.select(
        "dealer_id", "invoice_amount", payment_time().alias("payment_time")
    )
    quantiles = [percent / 100 for percent in PERCENTS]
    summaries = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("value_count"),
            F.percentile_approx(
                F.col(measure).cast("double"), quantiles, QUANTILE_ACCURACY
            ).alias("estimate"),
        )
        for measure in measures
    ]
    return (
        join_lookup(invoices, realm_map, "dealer_id", "left")
        .groupBy("realm_id")
        .agg(F.array(*summaries).alias("summaries"))
        .select(
            "realm_id", F.lit(list(PERCENTS)).alias("percent"), F.inline("summaries")
        )
        .select(
            "realm_id",
            "measure",
            "value_count",
            F.inline(F.arrays_zip("percent", "estimate")),
        )
        .select("realm_id", "measure", "percent", "value_count", "estimate")
    )
