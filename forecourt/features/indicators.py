"""Combine each dealer's realm-specific indicators into a long-format table and a weighted health score."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt import rules
from forecourt.features.activity import compute_portal_counts
from forecourt.features.ads import compute_photo_counts, build_photo_metrics
from forecourt.features.billing import is_low_amount, compute_standing_amounts
from forecourt.features.dimensions import dealer_realm_map, has_cancelled
from forecourt.features.payments import paid_late
from forecourt.features.web import compute_click_counts
from forecourt.functions.dates import timestamp_ntz_literal
from forecourt.functions.labels import by_realm, first_match, flag
from forecourt.functions.numbers import ratio_or_zero
from forecourt.operators.groups import add_totals
from forecourt.periods import midnight, previous_month_end
from forecourt.session import checkpoint
from forecourt.sources.tables import Tables


@dataclass(frozen=True)
class Indicator:
    """A dealer metric, its parameter name in each realm that uses it, and its weight in the health score."""

    column: str
    parameters: Mapping[int, str]
    weight: int


# Billing is the most direct churn signal, so it has the highest weight. The two portal metrics split one weight.
INDICATORS = (
    Indicator("photo_mean", rules.AD_PARAMETERS, 2),
    Indicator(
        rules.VISITS_PARAMETER, {rules.ACTIVITY_REALM: rules.VISITS_PARAMETER}, 1
    ),
    Indicator(
        rules.TIME_SPENT_PARAMETER,
        {rules.ACTIVITY_REALM: rules.TIME_SPENT_PARAMETER},
        1,
    ),
    Indicator("low_billing", rules.BILLING_PARAMETERS, 3),
    Indicator("on_time_share", rules.PAYMENT_PARAMETERS, 2),
    Indicator(rules.CLICKS_PARAMETER, {rules.WEB_REALM: rules.CLICKS_PARAMETER}, 2),
)

HEALTHY_FROM, WATCH_FROM = 70, 40


def compute_parameter_values(tables: Tables, as_of: date) -> DataFrame:
    """Return one row per dealer and parameter of its realm, including dealers with no fact rows."""
    return _build_indicator_rows(tables, as_of).select(
        "dealer_id",
        "realm_id",
        F.lit(previous_month_end(as_of)).alias("event_date"),
        "parameter_name",
        "parameter_value",
    )


def health_index(tables: Tables, as_of: date) -> DataFrame:
    """Score each dealer whose realm has indicators from 0 to 100, and report the parameter with the largest penalty.

    The index is the weighted mean of indicator scores, each from 0 to 1. Billing scores 1 unless it is low
    or missing, and payments score their on-time share if there are invoices. Volume metrics have no natural
    scale, so they are standardized within the realm: the mean maps to 0.5, and 0 and 1 are two standard
    deviations away. Values are log-transformed first so that a few national dealers don't dominate the scale.

    Dealers that cancelled by ``as_of`` are excluded from peer statistics and get the 'cancelled' band and a null score.
    """
    churn_flags = (
        tables["dealer_master"]
        .groupBy("dealer_id")
        .agg(F.bool_or(has_cancelled(as_of)).alias("has_left"))
    )
    all_rows = checkpoint(
        _build_indicator_rows(tables, as_of).join(churn_flags, "dealer_id")
    )
    active_rows = all_rows.filter("NOT has_left")
    cancelled = (
        all_rows.filter("has_left")
        .selectExpr("dealer_id", "realm_id", "'cancelled' AS health_band")
        .distinct()
    )
    value = F.col("parameter_value")
    log_value = F.log1p(F.greatest(value, F.lit(0)))
    # Safe to broadcast: the rules define a small, fixed set of realms and parameters.
    peer_stats = active_rows.groupBy("realm_id", "parameter_name").agg(
        F.avg(log_value).alias("typical"), F.stddev_pop(log_value).alias("spread")
    )
    relative_score = 0.5 + ratio_or_zero(
        log_value - F.col("typical"), F.round("spread", 9) * 4
    )
    score = first_match(
        [
            (
                F.col("indicator") == "low_billing",
                F.when(F.col("invoices") > 0, 1 - value).otherwise(0),
            ),
            (F.col("indicator") == "on_time_share", value),
        ],
        F.least(F.greatest(relative_score, F.lit(0)), F.lit(1)),
    )
    joined = active_rows.filter(F.isnotnull(value)).join(
        F.broadcast(peer_stats), ["realm_id", "parameter_name"]
    )
    index = F.col("health_index")
    loss = F.round((1 - score) * F.col("weight"), 9)
    band = first_match(
        [(index >= HEALTHY_FROM, "healthy"), (index >= WATCH_FROM, "watch")], "at_risk"
    )
    return (
        joined.withColumn("loss", loss)
        .groupBy("dealer_id", "realm_id")
        .agg(
            F.round(100 * (1 - F.sum("loss") / F.sum("weight")), 4).alias(
                "health_index"
            ),
            F.count("*").alias("indicators"),
            F.expr(
                "max(IF(loss > 0, struct(loss, parameter_name), NULL)).parameter_name AS weakest_parameter"
            ),
        )
        .withColumn("health_band", band)
        .unionByName(cancelled, allowMissingColumns=True)
    )


def find_indicator_changes(tables: Tables, earlier: date, later: date) -> DataFrame:
    """Find parameters whose warning state differs between two reporting dates, using data as of midnight on each.

    A warning is a billing flag of 1, an on-time share below 1, or any other parameter at or below 0. Only dealers
    created before the earlier date are compared, regardless of cancellation status.
    """
    dealers = tables["dealer_master"].filter(
        F.col("created_at") < timestamp_ntz_literal(midnight(earlier))
    )
    value = F.col("parameter_value")
    join_keys = ["dealer_id", "realm_id", "parameter_name"]
    warning_rules = [
        (F.col("indicator") == "low_billing", value == 1),
        (F.col("indicator") == "on_time_share", value < 1),
    ]
    is_warning = F.coalesce(first_match(warning_rules, value <= 0), F.lit(False))

    def build_snapshot(as_of: date, prefix: str) -> DataFrame:
        cutoff = timestamp_ntz_literal(midnight(as_of))
        fact_tables = ("ads_data", "dealer_activity", "billing_data", "omniture_data")
        snapshot = {
            table: tables[table].filter(F.col("created_at") < cutoff)
            for table in fact_tables
        }
        payment_date = F.when(F.col("payment_date") < cutoff, F.col("payment_date"))
        snapshot["billing_data"] = snapshot["billing_data"].withColumn(
            "payment_date", payment_date
        )
        rows = _build_indicator_rows(
            snapshot | {"dealer_master": dealers, "realm_type": tables["realm_type"]},
            as_of,
        )
        return rows.select(
            *join_keys,
            value.alias(f"{prefix}_value"),
            is_warning.alias(f"{prefix}_warns"),
        )

    changed = (
        build_snapshot(earlier, "earlier")
        .join(build_snapshot(later, "later"), join_keys)
        .filter("earlier_warns != later_warns")
    )
    return changed.join(dealers, "dealer_id").selectExpr(
        "dealer_id",
        "realm_id",
        "cancel_date",
        "parameter_name",
        "earlier_value",
        "later_value",
        "IF(later_warns, 'raised', 'cleared') AS direction",
    )


def _build_indicator_rows(tables: Tables, as_of: date) -> DataFrame:
    billing = tables["billing_data"]
    totals = add_totals(
        dealer_realm_map(tables),
        ["dealer_id"],
        compute_photo_counts(tables["ads_data"], as_of),
        compute_portal_counts(tables["dealer_activity"], as_of),
        compute_click_counts(tables["omniture_data"], as_of),
        billing.select(
            "dealer_id",
            F.lit(1).alias("invoices"),
            (1 - flag(paid_late())).alias("not_late"),
        ),
    )
    dealers = totals.join(
        compute_standing_amounts(billing), "dealer_id", "left"
    ).withColumns(
        {
            "photo_mean": build_photo_metrics()["photo_mean"],
            "low_billing": flag(is_low_amount("standing_amount")),
            "on_time_share": F.try_divide("not_late", "invoices"),
        }
    )
    rows = dealers.select(
        "dealer_id",
        "realm_id",
        "invoices",
        F.inline(F.array(*map(_indicator_to_struct, INDICATORS))),
    )
    return rows.filter(F.isnotnull("parameter_name"))


def _indicator_to_struct(indicator: Indicator) -> Column:
    return F.struct(
        F.lit(indicator.column).alias("indicator"),
        F.lit(indicator.weight).alias("weight"),
        by_realm(indicator.parameters).alias("parameter_name"),
        F.col(indicator.column).cast("double").alias("parameter_value"),
    )
