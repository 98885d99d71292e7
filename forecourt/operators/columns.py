"""Helpers for column selection, validation, audit columns and unions."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import timestamp_ntz_literal
from forecourt.schemas import AUDIT_COLUMNS


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    df: DataFrame, table_name: str, required_cols: Iterable[str]
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumnsError`` listing the missing required columns."""
    missing_cols = [name for name in required_cols if name not in df.columns]
    if missing_cols:
        raise MissingColumnsError(
            f"{table_name} lacks the column(s) {', '.join(missing_cols)}"
        )
    return df


def select_existing(df: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Select the ``wanted`` columns in the given order, skipping any that are missing from ``df``."""
    return df.select(*(name for name in wanted if name in df.columns))


def add_audit_columns(df: DataFrame, run_ts: datetime) -> DataFrame:
    """Prepend ``created_at`` and ``last_updated_at`` columns, both set to the run timestamp."""
    audit_ts = timestamp_ntz_literal(run_ts)
    return df.select(*(audit_ts.alias(name) for name in AUDIT_COLUMNS), "*")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def stack_tables(tables: Mapping[str, DataFrame], wanted: Sequence[str]) -> DataFrame:
    """Union the ``wanted`` columns present in each table, prepending the table name as ``source_table``."""
    union_df = union_by_name(
        select_existing(df, wanted).withColumn("source_table", F.lit(name))
        for name, df in tables.items()
    )
    return select_existing(union_df, ["source_table", *wanted])
