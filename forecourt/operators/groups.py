"""Per-key aggregations. Partial aggregation runs before the shuffle, so hot keys add no extra cost."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.numbers import total
from forecourt.functions.sorting import nulls_last_sort_key
from forecourt.operators.columns import union_by_name
from forecourt.operators.joins import salted_join
from forecourt.schemas import AUDIT_COLUMNS


def sum_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Sum all non-key columns across ``dfs`` by key in a single shuffle. Missing columns count as 0."""
    union_df = union_by_name(dfs)
    return union_df.groupBy(*keys).agg(
        *(total(name).alias(name) for name in union_df.columns if name not in keys)
    )


def add_totals(base_df: DataFrame, keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Left join the ``sum_by_key`` of ``dfs`` onto ``base_df``, which must be unique by key. Missing totals are 0."""
    totals_df = sum_by_key(keys, *dfs)
    return base_df.join(totals_df, list(keys), "left").fillna(
        0, totals_df.columns[len(keys) :]
    )


def distinct_keys(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return the distinct non-null keys across ``tables``, with a boolean presence column named after each table."""
    tagged_df = union_by_name(
        df.select(key, F.lit(index).alias("table_no"))
        for index, df in enumerate(tables.values())
    )
    presence_flags = [
        F.bool_or(F.col("table_no") == index).alias(name)
        for index, name in enumerate(tables)
    ]
    return tagged_df.filter(F.col(key).isNotNull()).groupBy(key).agg(*presence_flags)


def get_most_frequent_key(df: DataFrame, key: str) -> DataFrame:
    """Return at most one row containing the most frequent non-null key, breaking ties by smallest key."""
    counts_df = df.filter(F.col(key).isNotNull()).groupBy(key).count()
    return counts_df.orderBy(F.desc("count"), key).limit(1).select(key)


def filter_groups_by_size(df: DataFrame, key: str, more_than: int = 0) -> DataFrame:
    """Keep rows whose group size exceeds ``more_than``, adding the size as ``group_rows``.

    Rows with a null key are always dropped.
    """
    non_null_df = df.filter(F.col(key).isNotNull())
    group_sizes_df = non_null_df.groupBy(key).agg(F.count("*").alias("group_rows"))
    return salted_join(
        non_null_df,
        group_sizes_df.filter(F.col("group_rows") > more_than),
        key,
        "inner",
    )


def get_latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the last row per non-null key, ordered by ``order_by`` and then the other columns. Nulls count as latest."""
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name != key and name not in order_by),
    ]
    latest_df = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(nulls_last_sort_key(sort_cols)).alias("latest"))
    )
    return latest_df.select(key, "latest.*").select(*df.columns)


def get_current_versions(df: DataFrame, key: str) -> DataFrame:
    """Return the most recently loaded row per key. Ties within a load go to the greatest values, with nulls lowest."""
    value_cols = [
        name for name in df.columns if name != key and name not in AUDIT_COLUMNS
    ]
    latest_df = df.groupBy(key).agg(
        F.max(F.struct("created_at", *value_cols, "last_updated_at")).alias("newest")
    )
    return latest_df.select(key, "newest.*").select(*df.columns)
