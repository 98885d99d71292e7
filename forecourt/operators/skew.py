"""Detect data skew by finding hot keys, which have too many rows for a single task."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.numbers import or_zero, total

# Slices are hash partitioned, so they must be much smaller than a partition to keep partitions balanced.
SLICES_PER_PARTITION = 4
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 32
# Inverse sampling rate for tables of unknown size. The sample is cheap relative to the shuffle it helps balance.
ROWS_PER_SAMPLE = 100
# A key known to have at most this many rows cannot cause a straggler task, whatever its share of the table.
MIN_SLICE_ROWS = 1000


@dataclass(frozen=True)
class HotKeys:
    """The values of ``key`` that span more than one slice, and the number of slices each needs.

    A table is divided into at most ``MAX_SLICES`` slices, which bounds the size of this summary. It may be
    estimated from a sample and is only used for partitioning, so a poor estimate affects performance but
    never correctness.
    """

    key: str
    slice_rows: int = 0
    slices: Mapping[Any, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.slices)

    @property
    def is_hot(self) -> Column:
        """Predicate matching rows with a hot key. Null can be a hot key."""
        is_non_null_hot_key = F.col(self.key).isin(
            [value for value in self.slices if value is not None]
        )
        return (
            is_non_null_hot_key | F.col(self.key).isNull()
            if None in self.slices
            else is_non_null_hot_key
        )


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Detect hot keys from a row count and a key sample. ``df`` is scanned twice, so it should be materialized."""
    slice_count = min(
        SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession), MAX_SLICES
    )
    slice_rows = df.count() // slice_count + 1
    sample_df, samples_per_slice = sample_slices(df.select(key), slice_rows)
    hot_key_counts = (
        sample_df.groupBy(key)
        .count()
        .filter(F.col("count") > samples_per_slice)
        .collect()
    )
    return HotKeys(
        key,
        slice_rows,
        {
            value: math.ceil(count / samples_per_slice)
            for value, count in hot_key_counts
        },
    )


def sample_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Detect hot keys in a single scan by also estimating the table size from the sample.

    Falls back to ``find_hot_keys`` if the table is too small for a reliable sample.
    """
    slice_count = min(
        SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession), MAX_SLICES
    )
    top_counts = (
        df.select(key)
        .sample(fraction=1 / ROWS_PER_SAMPLE, seed=0)
        .rollup(key)
        .agg(F.count("*").alias("samples"), F.grouping(key).alias("is_total"))
        .filter(F.col("samples") > SAMPLES_PER_SLICE)
        .orderBy(F.desc("is_total"), F.desc("samples"))
        .take(1 + slice_count)
    )
    samples_per_slice = top_counts[0].samples // slice_count + 1 if top_counts else 0
    if samples_per_slice < SAMPLES_PER_SLICE:
        return find_hot_keys(df, key)
    slices_per_key = {
        value: math.ceil(samples / samples_per_slice)
        for value, samples, _ in top_counts[1:]
        if samples > samples_per_slice
    }
    return HotKeys(key, samples_per_slice * ROWS_PER_SAMPLE, slices_per_key)


def hot_keys_from_counts(counts_df: DataFrame, key: str) -> HotKeys:
    """Detect hot keys from a materialized table with a ``count`` per key, without rescanning the source."""
    slice_count = min(
        SLICES_PER_PARTITION * get_shuffle_partitions(counts_df.sparkSession),
        MAX_SLICES,
    )
    total_rows, max_count = counts_df.agg(
        total("count"), or_zero(F.max("count"))
    ).first()
    slice_rows = max(total_rows // slice_count + 1, MIN_SLICE_ROWS)
    hot_key_counts = (
        counts_df.filter(F.col("count") > slice_rows).select(key, "count").collect()
        if max_count > slice_rows
        else []
    )
    return HotKeys(
        key,
        slice_rows,
        {value: math.ceil(count / slice_rows) for value, count in hot_key_counts},
    )


def sample_slices(df: DataFrame, slice_rows: int) -> tuple[DataFrame, int]:
    """Return a uniform sample and the number of sampled rows that represent one slice."""
    samples_per_slice = min(SAMPLES_PER_SLICE, slice_rows)
    return df.sample(samples_per_slice / slice_rows, seed=0), samples_per_slice


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
