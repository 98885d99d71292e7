"""Model changes in dealer invoice amounts with one Markov chain per realm."""

from collections.abc import Callable
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt import rules
from forecourt.features.billing import (
    amount_change,
    classify_change,
    select_dealer_invoices,
    build_invoice_history,
)

STATUSES = [rules.UNCHANGED, rules.DOWN, rules.UP]
_STATUS_INDICES = range(len(STATUSES))


def forecast_billing_status(
    billing_df: DataFrame, realm_map_df: DataFrame, invoices_ahead: int = 12
) -> DataFrame:
    """Forecast status transition probabilities per realm for each of the next ``invoices_ahead`` invoices.

    Transitions are pre-aggregated by dealer before the realm join. Each realm is then a single row holding
    a 3 x 3 transition matrix, whose powers are computed within that row.
    """
    status = classify_change(amount_change())
    history = build_invoice_history(select_dealer_invoices(billing_df)).with_latest(
        "before", status, inclusive=False
    )
    transitions_df = history.rows().withColumn("after", status)
    transition_conditions = {
        f"{a}_to_{b}": f"before = '{a}' AND after = '{b}'"
        for a, b in product(STATUSES, repeat=2)
    }
    matrices_df = (
        transitions_df.groupBy("dealer_id")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in transition_conditions.items()
            )
        )
        .join(realm_map_df, "dealer_id", "left")
        .groupBy("realm_id")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in transition_conditions))
        .select(
            "realm_id",
            F.expr(_build_matrix_sql(_build_transition_probability_sql)).alias("step"),
        )
    )
    last_power_sql = "element_at(powers, -1)"
    next_power_sql = _build_matrix_sql(
        lambda i, j: " + ".join(
            f"{last_power_sql}[{i}][{k}] * step[{k}][{j}]" for k in _STATUS_INDICES
        )
    )
    powers_sql = (
        f"aggregate(array_repeat(0, {invoices_ahead - 1}), CAST(array(step) AS array<array<array<double>>>), "
        f"(powers, _) -> array_append(powers, {next_power_sql}))"
    )
    cells_sql = ", ".join(
        f"struct('{STATUSES[i]}' AS from_status, '{STATUSES[j]}' AS to_status, power[{i}][{j}] AS probability)"
        for i, j in product(_STATUS_INDICES, repeat=2)
    )
    return (
        matrices_df.selectExpr(
            "realm_id", f"posexplode({powers_sql}) AS (position, power)"
        )
        .selectExpr(
            "realm_id", "position + 1 AS invoices_ahead", f"inline(array({cells_sql}))"
        )
        .select("realm_id", "from_status", "to_status", "invoices_ahead", "probability")
    )


def _build_matrix_sql(build_cell_sql: Callable[[int, int], str]) -> str:
    rows = (
        ", ".join(build_cell_sql(i, j) for j in _STATUS_INDICES)
        for i in _STATUS_INDICES
    )
    return f"array({', '.join(f'array({row})' for row in rows)})"


def _build_transition_probability_sql(i: int, j: int) -> str:
    """Build SQL for the ``i`` to ``j`` transition probability. A status with no outgoing transitions is absorbing."""
    outgoing_count_sql = " + ".join(
        f"{STATUSES[i]}_to_{to_status}" for to_status in STATUSES
    )
    return f"coalesce(try_divide({STATUSES[i]}_to_{STATUSES[j]}, {outgoing_count_sql}), {int(i == j)})"
