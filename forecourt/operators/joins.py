"""Join fact tables to lookup tables. Joins are null-safe, consistent with lookups in the stored tables."""

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.numbers import or_zero, total
from forecourt.functions.sorting import nulls_last_sort_key
from forecourt.operators.skew import HotKeys, find_hot_keys, get_shuffle_partitions

# Maximum lookup size per shuffle partition for a shuffle hash join, since the hash table can't spill to disk.
HASHED_BYTES_PER_PARTITION = 16 * 1024 * 1024

_LOOKUP_KEY = "_lookup_key"


def join_lookup(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    *,
    lookup_like: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join facts to a flat lookup table. ``how`` is 'inner', 'left', 'semi' or 'anti'.

    If the lookup's estimated size is within ``spark.sql.autoBroadcastJoinThreshold``, it is broadcast to avoid
    shuffling the facts. Otherwise this falls back to ``salted_join``, using a shuffle hash join if the lookup's
    partitions are small enough. If the lookup is expensive to count, pass a cheaper DataFrame with at least as
    many rows as ``lookup_like``.
    """
    spark = lookup_df.sparkSession
    size_bytes = _estimate_size_bytes(
        lookup_df, lookup_df if lookup_like is None else lookup_like
    )
    if (threshold := _broadcast_limit(spark)) > 0 and size_bytes <= threshold:
        return null_safe_join(facts_df, F.broadcast(lookup_df), key, how)
    use_shuffle_hash = (
        size_bytes <= HASHED_BYTES_PER_PARTITION * get_shuffle_partitions(spark)
    )
    return salted_join(facts_df, lookup_df, key, how, hot, hashed=use_shuffle_hash)


def fits_broadcast(lookup_df: DataFrame, lookup_like: DataFrame | None = None) -> bool:
    """Whether a table's measured size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = _broadcast_limit(lookup_df.sparkSession)
    return (
        threshold > 0
        and _estimate_size_bytes(
            lookup_df, lookup_df if lookup_like is None else lookup_like
        )
        <= threshold
    )


def salted_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    hot: HotKeys | None = None,
    *,
    hashed: bool = False,
) -> DataFrame:
    """Join on ``key``, salting hot keys to distribute their fact rows across as many tasks as needed.

    Only lookup rows for hot keys are replicated, so shuffle overhead is minimal. Spark's built-in skew join
    optimization is not enough: it skips full joins and joins whose lookup is an aggregate on the join key.
    Hot keys are detected by sampling the facts unless ``hot`` is provided. ``hashed`` requests a shuffle hash
    join, which holds each lookup partition in memory and avoids sorting the shuffled facts.
    """
    hot = find_hot_keys(facts_df, key) if hot is None else hot
    if not hot:
        return null_safe_join(
            facts_df, lookup_df.hint("shuffle_hash") if hashed else lookup_df, key, how
        )
    num_salts = F.coalesce("_salts", F.lit(1))
    # Salting by row position also spreads exact duplicates. Sorting first keeps salts deterministic across task retries.
    salted_df = (
        _with_salt_counts(facts_df, hot)
        .sortWithinPartitions(
            F.when(
                F.isnotnull("_salts"), F.xxhash64(nulls_last_sort_key(facts_df.columns))
            )
        )
        .withColumn(
            "_salt", F.pmod(F.monotonically_increasing_id(), num_salts).cast("int")
        )
        .drop("_salts")
    )
    replicated_df = _with_salt_counts(lookup_df, hot).withColumn(
        "_lookup_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    joined_df = null_safe_join(
        salted_df,
        replicated_df.hint("shuffle_hash") if hashed else replicated_df,
        key,
        how,
        salted=True,
    )
    if how == "full":
        # Hot keys always have fact rows, so unmatched replicas are salting artifacts, not unmatched lookup rows.
        joined_df = joined_df.filter(
            F.col("_salt").isNotNull() | F.col("_salts").isNull()
        )
    return joined_df.drop("_salt", "_lookup_salt", "_salts")


def resolve_lookup(
    df: DataFrame, lookup_df: DataFrame, name_col: str, id_col: str
) -> DataFrame:
    """Replace names with ids from an ``(id, name)`` lookup. Unmatched names get null; duplicates yield one row per id."""
    ids_df = lookup_df.select(F.col("name").alias(name_col), F.col("id").alias(id_col))
    return join_lookup(df, ids_df, name_col, "left").drop(name_col)


def merge_features(base_df: DataFrame, features_df: DataFrame, key: str) -> DataFrame:
    """Full outer join features onto base rows by ``key``. ``side`` is 'both', 'base' or 'feature'."""
    merged_df = salted_join(
        base_df.withColumn("_in_base", F.lit(True)),
        features_df.withColumn("_in_features", F.lit(True)),
        key,
        "full",
    )
    side = (
        F.when(F.isnull("_in_features"), "base")
        .when(F.isnull("_in_base"), "feature")
        .otherwise("both")
    )
    return merged_df.withColumn("side", side).drop("_in_base", "_in_features")


def _broadcast_limit(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def _estimate_size_bytes(lookup_df: DataFrame, count_proxy_df: DataFrame) -> int:
    """Estimate in-memory size: per row, 8 bytes for each column and for the null bitmap, plus variable-length data."""
    fixed_row_bytes = 8 * (len(lookup_df.columns) + 1)
    string_sizes = [
        F.octet_length(name)
        for name, data_type in lookup_df.dtypes
        if data_type in ("string", "binary")
    ]
    nested_sizes = [
        F.octet_length(F.to_json(name))
        for name, data_type in lookup_df.dtypes
        if "<" in data_type
    ]
    if not string_sizes and not nested_sizes:
        return count_proxy_df.count() * fixed_row_bytes
    return lookup_df.agg(
        total(sum(map(or_zero, string_sizes + nested_sizes), F.lit(fixed_row_bytes)))
    ).first()[0]


def null_safe_join(
    facts_df: DataFrame, lookup_df: DataFrame, key: str, how: str, salted: bool = False
) -> DataFrame:
    """Join on ``key`` with null-safe equality. If ``salted``, also match the salt columns from ``salted_join``."""
    join_condition = F.col(key).eqNullSafe(F.col(_LOOKUP_KEY))
    if salted:
        join_condition &= F.col("_salt") == F.col("_lookup_salt")
    joined_df = facts_df.join(
        lookup_df.withColumnRenamed(key, _LOOKUP_KEY), join_condition, how
    )
    if how == "full":
        joined_df = joined_df.withColumn(key, F.coalesce(key, _LOOKUP_KEY))
    return joined_df.drop(_LOOKUP_KEY)


def _with_salt_counts(df: DataFrame, hot: HotKeys) -> DataFrame:
    """Add each hot key's salt count as ``_salts``, null for other keys. Broadcasts at most ``MAX_SLICES`` rows."""
    salt_counts_df = df.sparkSession.createDataFrame(
        pa.table({hot.key: list(hot.slices), "_salts": list(hot.slices.values())}),
        df.select(hot.key).schema.toNullable().add("_salts", "integer"),
    )
    return null_safe_join(df, F.broadcast(salt_counts_df), hot.key, "left")
