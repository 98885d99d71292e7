"""Deduplicate the append-only store: keep the latest row per id in each fact table and store the rest separately."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.labels import first_match
from forecourt.functions.numbers import money_total
from forecourt.operators.columns import union_by_name
from forecourt.operators.joins import join_lookup
from forecourt.operators.skew import HotKeys, hot_keys_from_counts
from forecourt.schemas import DECLARED_TABLES, row_id, stored_columns
from forecourt.session import materialize, run_concurrently, using_settings
from forecourt.sources.store import KEPT, FileStore

# The SQL expression summed into the per-dealer total for each fact table.
MEASURES = {
    "ads_data": "photo_count",
    "dealer_activity": "total_visits",
    "billing_data": "invoice_amount",
    "omniture_data": "1",
    "co_op_data": "claim_amount",
}

_SETTINGS = {
    # Allow more concurrent writers than there are row kinds, so tasks can skip sorting by kind before writing.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # An id takes a few bytes in a shuffle but about a hundred during aggregation, so only coalesce small partitions.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m",
}


def compact_facts(store: FileStore) -> None:
    """Compact all fact tables concurrently."""
    with using_settings(store.spark, _SETTINGS):
        run_concurrently(
            store.spark, lambda table: compact_table(store, table), MEASURES
        )


def compact_table(store: FileStore, table: str) -> None:
    """Keep the most recently loaded row per id, breaking ties by greatest values. No-op if there are no duplicates.

    A removed row is a 'copy' if it matches the kept row on all non-audit columns, and 'superseded' otherwise.
    Duplicate and hot ids are detected from the id column alone, and only their rows are compared in full.
    """
    files, key = store.files(table), row_id(table)
    stored_df = store.read(table, files).select(*stored_columns(table))
    duplicate_counts_df = materialize(
        stored_df.groupBy(key).count().filter("count > 1")
    )
    if duplicate_counts_df.isEmpty():
        return
    hot_keys = hot_keys_from_counts(duplicate_counts_df, key)
    non_hot_df = (
        stored_df.filter(~hot_keys.is_hot.eqNullSafe(True)) if hot_keys else stored_df
    )
    # The two joins share one shuffle of the rows, or need none if the ids can be broadcast.
    unique_df, duplicates_df = (
        join_lookup(
            non_hot_df, duplicate_counts_df.select(key), key, how, hot=HotKeys(key)
        )
        for how in ("anti", "semi")
    )
    classified_dfs = [
        unique_df.withColumn("kind", F.lit(KEPT)),
        _classify_rows(duplicates_df, table),
    ]
    if hot_keys:
        classified_dfs.append(
            _classify_hot_key_rows(stored_df.filter(hot_keys.is_hot), table)
        )
    store.rewrite(table, files, union_by_name(classified_dfs))


def build_duplicate_impact_report(store: FileStore) -> DataFrame:
    """Report kept and removed row counts, and totals before and after deduplication, per fact table and dealer."""
    measures_df = union_by_name(
        df.selectExpr(
            f"'{table}' AS table_name",
            "dealer_id",
            "kind",
            f"double({measure}) AS measure",
        )
        for table, measure in MEASURES.items()
        for df in (
            store.read(table).withColumn("kind", F.lit(KEPT)),
            store.set_aside(table),
        )
    )
    return measures_df.groupBy("table_name", "dealer_id").agg(
        *(
            F.count_if(F.col("kind") == kind).alias(f"{kind}_rows")
            for kind in (KEPT, "copy", "superseded")
        ),
        money_total("measure").alias("total_before"),
        money_total(F.when(F.col("kind") == KEPT, F.col("measure"))).alias(
            "total_after"
        ),
    )


def _classify_rows(df: DataFrame, table: str) -> DataFrame:
    """Add the ``kind`` column using a window, which sorts all rows of an id in a single task."""
    values = F.struct(*DECLARED_TABLES[table])
    order_by = map(F.desc, ["created_at", *DECLARED_TABLES[table], "last_updated_at"])
    window = (
        Window.partitionBy(row_id(table))
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.select(
        "*",
        _row_kind(
            F.row_number().over(window) == 1, values == F.first(values).over(window)
        ),
    )


def _classify_hot_key_rows(df: DataFrame, table: str) -> DataFrame:
    """Add the ``kind`` column without shuffling all rows of an id to a single task."""
    key = row_id(table)
    values = F.struct(*DECLARED_TABLES[table])
    # Identical rows can only be distinguished by a generated id, which must be materialized to stay stable.
    numbered_df = materialize(df.withColumn("row_no", F.monotonically_increasing_id()))
    version = F.struct(
        "created_at", values.alias("values"), "last_updated_at", "row_no"
    )
    latest_df = materialize(
        numbered_df.groupBy(key).agg(F.max(version).alias("newest"))
    )
    kind = _row_kind(
        F.col("row_no") == F.col("newest.row_no"), values == F.col("newest.values")
    )
    return join_lookup(numbered_df, latest_df, key, "left").select(*df.columns, kind)


def _row_kind(is_kept: Column, is_copy: Column) -> Column:
    return first_match([(is_kept, KEPT), (is_copy, "copy")], "superseded").alias("kind")
