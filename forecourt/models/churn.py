"""Predict which dealers will churn within three months and explain the predictions.

Each example is a dealer snapshot with point-in-time features. The model for a scoring date is trained on
``num_snapshots`` earlier snapshots, three months apart, whose labels were known by that date.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.features.billing import is_low_amount
from forecourt.features.dimensions import (
    get_dealers_with_realm,
    has_cancelled,
    is_under_contract,
)
from forecourt.features.payments import paid_late
from forecourt.functions.labels import first_match, flag
from forecourt.functions.literals import json_literal
from forecourt.functions.numbers import cents, money_total
from forecourt.models.logistic import LogisticModel, fit_logistic
from forecourt.operators.groups import add_totals
from forecourt.periods import add_months
from forecourt.reports.sales import get_assignments_as_of
from forecourt.schemas import FACT_DATES, ddl
from forecourt.session import checkpoint
from forecourt.sources.tables import Tables

HORIZON_MONTHS = 3
TRAINING_DAYS = 2
L2_PENALTY = 0.01
SCORE_BANDS = (0.0, 0.01, 0.02, 0.05, 0.1, 0.2, 0.5)

# SQL feature expressions over dealer aggregates, grouped by indicator. Each volume metric covers the
# last month, the last quarter and the prior quarter so that the model can detect a decline.
INDICATORS = {
    "portal_visits": [
        "log1p(visits_month)",
        "log1p(visits_quarter)",
        "log1p(visits_before)",
    ],
    "ads_posted": ["log1p(ads_month)", "log1p(ads_quarter)", "log1p(ads_before)"],
    "web_hits": ["log1p(hits_month)", "log1p(hits_quarter)", "log1p(hits_before)"],
    "ad_photos": ["log1p(photos / greatest(ads_quarter + ads_before, 1))"],
    "billing": [
        "log1p(cents_quarter / 100)",
        "log1p(cents_before / 100)",
        "low_billing",
    ],
    "payments": ["late_invoices / (invoices + 1)", "overdue_invoices / (invoices + 1)"],
    "tenure": ["log1p(datediff(day, signup_date))"],
}
_FEATURES = {
    indicator: {f"{indicator}_{index}": expr for index, expr in enumerate(exprs)}
    for indicator, exprs in INDICATORS.items()
}

_MONTH_OFFSETS = {
    "day": 0,
    "month_ago": -1,
    "quarter_ago": -3,
    "half_year_ago": -6,
    "horizon": HORIZON_MONTHS,
}
_PERIOD_CONDITIONS = {
    "month": "dated > month_ago",
    "quarter": "dated > quarter_ago",
    "before": "dated <= quarter_ago",
}


def compute_churn_scores(
    tables: Tables, as_of: date, num_snapshots: int = TRAINING_DAYS
) -> DataFrame:
    """Return the ``churn_score`` and actual ``churned`` label for each dealer under contract on ``as_of``."""
    dealers_df, model = _train(tables, as_of, num_snapshots)
    return dealers_df.select(
        "dealer_id", "churned", model.probability().alias("churn_score")
    )


def explain_churn_scores(
    tables: Tables,
    as_of: date,
    max_reasons: int = 3,
    num_snapshots: int = TRAINING_DAYS,
) -> DataFrame:
    """Rank the indicators that most increase churn risk for each dealer under contract, strongest first.

    ``odds_factor`` is the indicator's churn odds ratio relative to an average dealer. A dealer with no
    risk-increasing indicator gets one row with a null reason. ``rep_id`` and ``manager_id`` reflect
    the dealer's assignment on ``as_of`` and are null if it is unassigned.
    """
    dealers_df, model = _train(tables, as_of, num_snapshots)
    effects = [
        F.struct(
            F.exp(model.contribution(features)).alias("odds_factor"),
            F.lit(indicator).alias("indicator"),
        )
        for indicator, features in _FEATURES.items()
    ]
    top_effects = F.slice(F.sort_array(F.array(*effects), asc=False), 1, max_reasons)
    reasons = F.posexplode_outer(
        F.filter(top_effects, lambda effect: effect["odds_factor"] > 1)
    )
    with_assignments_df = dealers_df.join(
        get_assignments_as_of(tables["dealer_rep_manager_mapping"], as_of),
        "dealer_id",
        "left",
    )
    output_cols = ["rep_id", "manager_id", "dealer_id", "realm_id"]
    return with_assignments_df.select(
        *output_cols, model.probability().alias("churn_score"), reasons
    ).selectExpr(
        *output_cols,
        "churn_score",
        "pos + 1 AS reason_rank",
        "col.indicator",
        "col.odds_factor",
    )


def compute_score_calibration(scores_df: DataFrame) -> DataFrame:
    """Compare predicted and actual churn per score band to check the calibration of ``compute_churn_scores``."""
    band = first_match(
        (F.col("churn_score") >= lower_bound, lower_bound)
        for lower_bound in sorted(SCORE_BANDS, reverse=True)
    )
    return scores_df.groupBy(band.alias("score_from")).agg(
        F.count("*").alias("dealers"),
        F.count_if("churned").alias("churned"),
        F.round(F.avg("churn_score"), 6).alias("mean_score"),
        F.expr("avg(int(churned)) AS churn_rate"),
    )


def compute_revenue_at_risk(
    tables: Tables, as_of: date, num_snapshots: int = TRAINING_DAYS
) -> DataFrame:
    """Aggregate the last quarter's billing and the expected loss from churn by manager and rep."""
    dealers_df, model = _train(tables, as_of, num_snapshots)
    return (
        dealers_df.withColumn("churn_score", model.probability())
        .join(
            get_assignments_as_of(tables["dealer_rep_manager_mapping"], as_of),
            "dealer_id",
            "left",
        )
        .groupBy("manager_id", "rep_id")
        .agg(
            F.count("*").alias("dealers"),
            F.round(F.sum("churn_score"), 6).alias("expected_cancellations"),
            money_total("charged").alias("quarterly_billing"),
            money_total(F.col("charged") * F.col("churn_score")).alias(
                "billing_at_risk"
            ),
        )
    )


def _train(
    tables: Tables, as_of: date, num_snapshots: int
) -> tuple[DataFrame, LogisticModel]:
    """Return the ``as_of`` examples and a model trained only on earlier snapshots to avoid label leakage."""
    snapshot_dates = [
        add_months(as_of, -HORIZON_MONTHS * lag) for lag in range(num_snapshots + 1)
    ]
    features = {
        name: expr for exprs in _FEATURES.values() for name, expr in exprs.items()
    }
    feature_exprs = [f"double({expr}) AS {name}" for name, expr in features.items()]
    base_exprs = [
        "dealer_id",
        "realm_id",
        "day",
        "churned",
        "cents_quarter / 100 AS charged",
    ]
    examples_df = checkpoint(
        _aggregate_dealer_days(tables, snapshot_dates).selectExpr(
            *base_exprs, *feature_exprs
        )
    )
    model = fit_logistic(
        examples_df.filter(F.col("day") < as_of), list(features), "churned", L2_PENALTY
    )
    return examples_df.filter(F.col("day") == as_of), model


def _aggregate_dealer_days(tables: Tables, snapshot_dates: Sequence[date]) -> DataFrame:
    """Compute trailing six-month totals per dealer and snapshot date, scanning each table once."""
    exploded_dates = _explode_days(snapshot_dates)

    def get_windowed_facts(table_name: str) -> DataFrame:
        """Return each fact row once per snapshot date whose six-month lookback window contains it."""
        event_date = F.to_date(FACT_DATES[table_name])
        in_date_range = (
            event_date
            > add_months(min(snapshot_dates), _MONTH_OFFSETS["half_year_ago"])
        ) & (event_date <= max(snapshot_dates))
        exploded_df = (
            tables[table_name]
            .filter(in_date_range)
            .select("*", event_date.alias("dated"), exploded_dates)
        )
        return exploded_df.filter("dated > half_year_ago AND dated <= day")

    keys = ["dealer_id", "day"]
    paid_by_snapshot = "coalesce(to_date(payment_date) <= day, false)"
    invoices_df = get_windowed_facts("billing_data").withColumns(
        {"late": paid_late(), "cents": cents("invoice_amount")}
    )
    totals_df = add_totals(
        get_dealers_with_realm(tables)
        .select("*", exploded_dates)
        .filter(is_under_contract(F.col("day"))),
        keys,
        get_windowed_facts("dealer_activity").selectExpr(
            *keys, *_build_period_expressions("visits", "total_visits")
        ),
        get_windowed_facts("ads_data").selectExpr(
            *keys,
            *_build_period_expressions("ads", "1"),
            "greatest(photo_count, 0) AS photos",
        ),
        get_windowed_facts("omniture_data").selectExpr(
            *keys, *_build_period_expressions("hits", "1")
        ),
        invoices_df.selectExpr(
            *keys,
            *_build_period_expressions("invoices", "1"),
            *_build_period_expressions("cents", "cents"),
            "1 AS invoices",
            f"int({paid_by_snapshot} AND late) AS late_invoices",
            f"int(NOT {paid_by_snapshot} AND payment_due_date < day) AS overdue_invoices",
        ),
    )
    return totals_df.withColumn(
        "mean_invoice", F.expr("try_divide(cents_quarter / 100, invoices_quarter)")
    ).withColumns(
        {
            "low_billing": flag(is_low_amount("mean_invoice")),
            "churned": has_cancelled(F.col("horizon")),
        }
    )


def _explode_days(snapshot_dates: Sequence[date]) -> Column:
    """Explode each row into one per snapshot date, with a date column for each ``_MONTH_OFFSETS`` entry."""
    offset_dates = [
        {name: add_months(day, months) for name, months in _MONTH_OFFSETS.items()}
        for day in snapshot_dates
    ]
    return F.inline(
        json_literal(
            offset_dates, f"array<struct<{ddl(dict.fromkeys(_MONTH_OFFSETS, 'date'))}>>"
        )
    )


def _build_period_expressions(prefix: str, value_expr: str) -> list[str]:
    """Build per-row SQL for ``<prefix>_month``, ``<prefix>_quarter`` and ``<prefix>_before``, clamping negatives to 0."""
    return [
        f"IF({condition}, greatest({value_expr}, 0), 0) AS {prefix}_{period}"
        for period, condition in _PERIOD_CONDITIONS.items()
    ]
