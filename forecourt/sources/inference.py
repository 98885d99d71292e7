"""Schema inference and type casting for delivered tables with no declared schema.

Input blocks must be parsed, contain only complete records, and have ``created_at`` and ``last_updated_at`` columns.
Table and header names are untrusted input from senders, so they are never interpolated into SQL.
"""

from collections.abc import Iterator
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.csv_fields import fits
from forecourt.functions.labels import first_match
from forecourt.schemas import AUDIT_COLUMNS, Columns, widest_type
from forecourt.sources.deliveries import parse_records

# Candidate types in priority order. A column that matches none of them, or has no values, falls back to string.
INFERRED_TYPES = ("bigint", "double", "boolean")

DELIVERED_AS = "delivered_as"
"""Metadata key that stores a renamed column's original header name."""

PROFILED_COLUMNS: Columns = {
    **AUDIT_COLUMNS,
    "table_name": "string",
    "header": "array<string>",
    "first_record_no": "bigint",
    "records": "array<array<string>>",
    "row_count": "bigint",
    "fits": f"array<struct<{', '.join(f'{dtype}: boolean' for dtype in INFERRED_TYPES)}>>",
}


def profile_block_types(blocks: DataFrame) -> DataFrame:
    """Return ``PROFILED_COLUMNS``, where ``fits`` flags the types matching all of a block's values in each column."""
    type_checks = ", ".join(
        f"IF(size(records) > 0, forall(records, fields -> {fits('fields[place]', dtype)}), NULL) AS {dtype}"
        for dtype in INFERRED_TYPES
    )
    exprs = {
        "row_count": "bigint(size(records))",
        "fits": f"transform(header, (name, place) -> struct({type_checks}))",
    }
    return blocks.selectExpr(
        *(f"{exprs.get(name, name)} AS {name}" for name in PROFILED_COLUMNS)
    )


def infer_column_types(profiled_df: DataFrame) -> DataFrame:
    """Return one row per table and header name, with its ``data_type``, ``filled_rows`` and ``position`` sort key.

    The records themselves are not read.
    """
    data_type = first_match(
        (
            (F.bool_and(F.get("fits", "place")[dtype]), dtype)
            for dtype in INFERRED_TYPES
        ),
        "string",
    )
    return (
        profiled_df.selectExpr(
            "table_name",
            "created_at",
            "row_count",
            "fits",
            "posexplode(header) AS (place, column_name)",
        )
        .groupBy("table_name", "column_name")
        .agg(
            data_type.alias("data_type"),
            F.sum("row_count").alias("filled_rows"),
            F.min(F.struct("created_at", "place")).alias("position"),
        )
    )


def infer_table_schemas(profiled_df: DataFrame) -> Iterator[tuple[str, Columns]]:
    """Yield each table's name and schema, with columns from earlier loads first. Fetches one partition at a time."""
    sorted_columns = F.sort_array(
        F.collect_list(F.struct("position", "column_name", "data_type"))
    )
    for table, columns in (
        infer_column_types(profiled_df)
        .groupBy("table_name")
        .agg(sorted_columns)
        .toLocalIterator()
    ):
        yield table, {column.column_name: column.data_type for column in columns}


def resolve_column_names(
    columns: Columns, existing_names: dict[str, str] | None = None
) -> dict[str, str]:
    """Map header names to unique column names, extending the ``existing_names`` mapping.

    Spark and most databases are case-insensitive, so a name that collides with an earlier one gets a numeric suffix.
    """
    names = dict(existing_names or {})
    used_names = {name.lower() for name in chain(AUDIT_COLUMNS, names.values())}
    header_names = set(map(str.lower, columns))
    for name in columns:
        if name not in names:
            suffixed = (
                f"{name}_{suffix}"
                for suffix in count(2)
                if f"{name}_{suffix}".lower() not in header_names
            )
            names[name] = next(
                candidate
                for candidate in chain([name], suffixed)
                if candidate.lower() not in used_names
            )
            used_names.add(names[name].lower())
    return names


def table_rows(
    blocks: DataFrame, columns: Columns, existing_df: DataFrame | None = None
) -> DataFrame:
    """Parse blocks into rows with audit columns first, resolving names and widening types against ``existing_df``."""
    existing_names, existing_types = (
        (get_header_mapping(existing_df), dict(existing_df.dtypes))
        if existing_df is not None
        else ({}, {})
    )
    names = resolve_column_names(columns, existing_names)
    widened_types = {
        name: widest_type({dtype, existing_types.get(names[name], dtype)})
        for name, dtype in columns.items()
    }
    value_cols = [
        F.col("value")[names[name]].alias(
            names[name], metadata={} if names[name] == name else {DELIVERED_AS: name}
        )
        for name in columns
    ]
    return parse_records(
        blocks, widened_types, stored_as=[names[name] for name in columns]
    ).select(*AUDIT_COLUMNS, *value_cols)


def get_header_mapping(df: DataFrame) -> dict[str, str]:
    """Map original header names to a stored table's column names, excluding audit columns."""
    fields = (field for field in df.schema if field.name not in AUDIT_COLUMNS)
    return {
        field.metadata.get(DELIVERED_AS, field.name): field.name for field in fields
    }
