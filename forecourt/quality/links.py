"""Referential integrity checks for foreign keys and lookup names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.columns import union_by_name
from forecourt.schemas import FACT_DATES, row_id
from forecourt.sources.tables import Tables

_ASSIGNMENTS = "dealer_rep_manager_mapping"

# Maps each table to the (table, column) pairs that reference its id.
FOREIGN_KEYS = {
    "dealer_master": [
        *((table, "dealer_id") for table in [*FACT_DATES, _ASSIGNMENTS]),
        ("dealer_master", "parent_dealer_id"),
    ],
    "ads_data": [("omniture_data", "ad_id")],
    "rep_master": [(_ASSIGNMENTS, "rep_id")],
    "manager_master": [(_ASSIGNMENTS, "manager_id")],
}

# Maps each lookup table to the dealer column that references it by name.
LOOKUP_NAMES = {"realm_type": "realm_name", "category": "category_name"}


def foreign_key_violations(tables: Tables) -> DataFrame:
    """Return foreign key values missing from the referenced table, with their row count and first load time."""
    return union_by_name(
        _find_orphan_keys(tables, target, sources)
        for target, sources in FOREIGN_KEYS.items()
    )


def unresolved_lookup_names(tables: Tables) -> DataFrame:
    """Return realm and category names that resolve to no id, which silently disables those dealers' features.

    ``likely_id`` is the id, if any, whose name matches when case and leading or trailing spaces are ignored.
    """

    def find_unresolved(lookup: str, column: str) -> DataFrame:
        counts = (
            tables["dealer_master"]
            .groupBy(F.col(column).alias("given_name"))
            .agg(F.count("*").alias("dealers"))
        )
        return (
            counts.join(
                tables[lookup],
                F.expr("lower(trim(given_name)) <=> lower(trim(name))"),
                "left",
            )
            .groupBy("given_name", "dealers")
            .agg(
                F.expr("min(id) AS likely_id"),
                F.expr("count_if(id IS NOT NULL AND name <=> given_name) AS exact"),
            )
            .filter("exact = 0")
            .selectExpr(
                f"'{lookup}' AS lookup_table", "given_name", "dealers", "likely_id"
            )
        )

    return union_by_name(
        find_unresolved(lookup, column) for lookup, column in LOOKUP_NAMES.items()
    )


def _find_orphan_keys(
    tables: Tables, target: str, sources: Sequence[tuple[str, str]]
) -> DataFrame:
    """Find orphan keys by grouping the target's ids with all references to them, using one shuffle and no join."""
    references = [
        tables[table].selectExpr(
            f"{column} AS missing_id", f"{index} AS source_no", "created_at"
        )
        for index, (table, column) in enumerate(sources)
    ]
    target_ids = tables[target].selectExpr(f"{row_id(target)} AS missing_id")
    source_stats = [
        F.expr(
            f"struct('{table}' AS table_name, '{column}' AS column_name, count_if(source_no = {index}) AS row_count, "
            f"min(IF(source_no = {index}, created_at, NULL)) AS first_loaded_at)"
        )
        for index, (table, column) in enumerate(sources)
    ]
    return (
        union_by_name([*references, target_ids])
        .filter("missing_id IS NOT NULL")
        .groupBy("missing_id")
        .agg(
            F.expr("bool_or(source_no IS NULL) AS known"),
            F.array(*source_stats).alias("findings"),
        )
        .filter("NOT known")
        .select("missing_id", F.inline("findings"))
        .filter("row_count > 0")
        .select(
            "table_name", "column_name", "missing_id", "row_count", "first_loaded_at"
        )
    )
