"""Reconcile stored data against the load audit trail."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.labels import first_match
from forecourt.functions.numbers import total
from forecourt.ingest import journal
from forecourt.operators.columns import union_by_name
from forecourt.schemas import DECLARED_TABLES
from forecourt.sources.inference import infer_column_types
from forecourt.sources.store import FileStore


def summarize_load_by_table(report: DataFrame) -> DataFrame:
    """Aggregate a load report by table, with one sample error each. Unreadable archives have a null table name."""
    return report.groupBy("table_name").agg(
        F.expr("count_if(status = 'loaded') AS loaded_members"),
        F.expr("count_if(status = 'failed') AS failed_members"),
        F.sum("rows_written").alias("rows_written"),
        F.sum("rows_dropped").alias("rows_dropped"),
        F.min("error").alias("error"),
    )


def reconcile(store: FileStore) -> DataFrame:
    """Return stored row counts alongside audited row and member counts, per run timestamp and table."""
    audit = journal.audit(store).read().filter(F.isnotnull("table_name"))
    undeclared = store.undeclared.read_all().selectExpr(
        "table_name", "created_at AS run_ts", "row_count"
    )
    declared = [
        store.read(table).selectExpr(
            f"'{table}' AS table_name", "created_at AS run_ts", "1 AS row_count"
        )
        for table in DECLARED_TABLES
        if store.exists(table)
    ]
    return (
        union_by_name([audit, undeclared, *declared])
        .groupBy("run_ts", "table_name")
        .agg(
            total("row_count").alias("stored_rows"),
            total("rows_written").alias("audited_rows"),
            F.count_if(F.col("status") == "loaded").alias("loaded_members"),
            F.count_if(F.col("status") == "failed").alias("failed_members"),
        )
    )


def profile_inferred_tables(store: FileStore) -> DataFrame:
    """Profile the type and completeness of each delivered column in tables with an inferred schema."""
    blocks = store.undeclared.read_all()
    row_counts = blocks.groupBy("table_name").agg(
        F.sum("row_count").alias("table_rows")
    )
    return infer_column_types(blocks).drop("position").join(row_counts, "table_name")


def count_inferred_table_values(store: FileStore) -> DataFrame:
    """Compute value counts, including nulls, for each column in tables with an inferred schema.

    Doubles are returned in ``value_number`` and all other values in ``value_text``.
    """
    blocks = store.undeclared.read_all()
    keys = ["table_name", "column_name"]
    profile = profile_inferred_tables(store)
    raw_counts = (
        blocks.selectExpr("table_name", "header", "explode(records) AS fields")
        .selectExpr(
            "table_name", "inline(arrays_zip(header, fields)) AS (column_name, text)"
        )
        .groupBy(*keys, "text")
        .agg(F.count("*").alias("row_count"))
    )
    dtype, text = F.col("data_type"), F.col("text")
    cast_cases = [
        (dtype == name, text.try_cast(name).cast("string"))
        for name in ("bigint", "boolean", "string")
    ]
    values = {
        "value_text": first_match(cast_cases),
        "value_number": F.when(dtype == "double", text.try_cast("double")),
    }
    null_counts = profile.withColumn(
        "row_count", F.expr("table_rows - filled_rows")
    ).filter("row_count > 0")
    return (
        union_by_name([raw_counts.join(profile, keys).withColumns(values), null_counts])
        .groupBy(*keys, "data_type", *values)
        .agg(F.sum("row_count").alias("row_count"))
    )
