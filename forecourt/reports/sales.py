"""Sales reports that attribute billing to each dealer's assigned rep and manager."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt import rules
from forecourt.features.billing import is_low_amount, compute_standing_amounts
from forecourt.features.dimensions import get_dealers_with_realm
from forecourt.functions.dates import month_start
from forecourt.functions.labels import by_realm, first_match
from forecourt.functions.numbers import cents, total
from forecourt.operators.columns import union_by_name
from forecourt.operators.joins import salted_join
from forecourt.operators.ordering import OrderedGroups
from forecourt.operators.skew import HotKeys, find_hot_keys
from forecourt.session import materialize
from forecourt.sources.tables import Tables


def get_assignments_as_of(mapping: DataFrame, as_of: date) -> DataFrame:
    """Return the rep and manager assigned to each dealer on ``as_of``."""
    assignments = mapping.filter(
        F.isnotnull("dealer_id") & (F.col("assigned_date") <= as_of)
    )
    latest = assignments.groupBy("dealer_id").agg(
        F.max(_assignment_struct()).alias("latest")
    )
    return latest.select("dealer_id", "latest.rep_id", "latest.manager_id")


def assignment_periods(mapping: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each dealer's rep and manager. The current period has a null ``valid_to``.

    The mapping has only start dates and may contain duplicates and conflicting assignments for the same day. It is
    first deduplicated to one assignment per dealer and day, which bounds the size of each window partition.
    """
    daily_assignments = (
        mapping.dropna(subset=["dealer_id", "assigned_date"])
        .groupBy("dealer_id", F.col("assigned_date").alias("valid_from"))
        .agg(F.max(F.struct("rep_id", "manager_id")).alias("holder"))
    )
    dealer_window = Window.partitionBy("dealer_id").orderBy("valid_from")
    return (
        daily_assignments.withColumn(
            "unchanged", F.equal_null("holder", F.lag("holder").over(dealer_window))
        )
        .filter("NOT unchanged")
        .withColumn("valid_to", F.date_sub(F.lead("valid_from").over(dealer_window), 1))
        .select("dealer_id", "holder.*", "valid_from", "valid_to")
    )


def low_billing_call_list(tables: Tables, as_of: date) -> DataFrame:
    """Rank each rep's active low-billing dealers by their shortfall against the billing threshold."""
    shortfall = (
        cents(by_realm(rules.BILLING_THRESHOLDS) - F.col("standing_amount")) / 100
    )
    call_list = materialize(
        get_dealers_with_realm(tables)
        .filter(F.isnull("cancel_date"))
        .join(compute_standing_amounts(tables["billing_data"]), "dealer_id")
        .filter(is_low_amount("standing_amount"))
        .select(
            "dealer_id",
            "realm_id",
            "standing_amount",
            F.negative(shortfall).alias("surplus"),
        )
        .join(
            get_assignments_as_of(tables["dealer_rep_manager_mapping"], as_of),
            "dealer_id",
            "left",
        )
    )
    ranked_calls = OrderedGroups.of(
        call_list, "rep_id", ["surplus", "dealer_id"]
    ).with_row_number("call_rank")

    def join_names(df: DataFrame, role: str, hot_keys: HotKeys) -> DataFrame:
        names = (
            tables[f"{role}_master"]
            .filter(F.isnotnull(hot_keys.key))
            .selectExpr(hot_keys.key, f"name AS {role}_name")
        )
        return salted_join(df, names, hot_keys.key, "left", hot_keys)

    with_rep_names = join_names(ranked_calls.rows(), "rep", ranked_calls.hot_keys)
    return join_names(
        with_rep_names, "manager", find_hot_keys(call_list, "manager_id")
    ).selectExpr(
        "dealer_id",
        "realm_id",
        "standing_amount AS last_amount",
        "-surplus AS shortfall",
        "rep_id",
        "rep_name",
        "manager_id",
        "manager_name",
        "call_rank",
    )


def billing_rollup(billing: DataFrame, mapping: DataFrame) -> DataFrame:
    """Roll up monthly billing by rep, by manager and overall, using each dealer's assignment on the invoice date."""
    level = first_match(
        [
            (F.grouping("manager_id") == 1, "all"),
            (F.grouping("rep_id") == 1, "manager"),
        ],
        "rep",
    )
    grouping_sets = [
        ["month_start", "manager_id", "rep_id"],
        ["month_start", "manager_id"],
        ["month_start"],
    ]
    return (
        _attribute_daily_billing(billing, mapping)
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            level.alias("total_level"),
            F.sum("invoices").alias("invoices"),
            F.count_distinct("dealer_id").alias("dealers"),
            (total("billed") / 100).alias("billed"),
        )
        .select(
            "month_start",
            "total_level",
            "manager_id",
            "rep_id",
            "invoices",
            "dealers",
            "billed",
        )
    )


def _assignment_struct() -> Column:
    """Return an assignment struct that sorts by start date, breaking ties by rep id then manager id, nulls first."""
    return F.struct("assigned_date", "rep_id", "manager_id")


def _attribute_daily_billing(billing: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return each dealer's daily billing with the assignment in effect on that day.

    A range join would match every invoice to every earlier assignment. Instead, both inputs are unioned and
    aggregated to one row per dealer and day, and the latest assignment is forward-filled.
    """
    invoices = billing.select(
        "dealer_id",
        F.to_date("invoice_date").alias("day"),
        F.lit(1).alias("invoice"),
        cents("invoice_amount").alias("billed"),
    )
    assignments = mapping.filter(F.isnotnull("dealer_id")).select(
        "dealer_id",
        F.col("assigned_date").alias("day"),
        _assignment_struct().alias("assignment"),
    )
    timeline = (
        union_by_name([invoices, assignments])
        .filter(F.isnotnull("day"))
        .groupBy("dealer_id", "day")
        .agg(
            F.count("invoice").alias("invoices"),
            F.sum("billed").alias("billed"),
            F.max("assignment").alias("assignment"),
        )
    )
    effective_assignment = F.last("assignment", ignorenulls=True).over(
        Window.partitionBy("dealer_id").orderBy("day")
    )
    return (
        timeline.withColumns(
            {"assignment": effective_assignment, "month_start": month_start("day")}
        )
        .filter("invoices > 0")
        .select(
            "dealer_id",
            "month_start",
            "assignment.rep_id",
            "assignment.manager_id",
            "invoices",
            "billed",
        )
    )
