"""Profile the stored tables for completeness, duplicate keys and late-arriving data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.literals import json_literal
from forecourt.operators.columns import union_by_name
from forecourt.operators.joins import join_lookup
from forecourt.schemas import AUDIT_COLUMNS, DECLARED_TABLES, FACT_DATES, row_id
from forecourt.session import materialize, run_concurrently
from forecourt.sources.tables import Tables

# A fact row is on time if it arrives by the nightly load following its event date.
ON_TIME_LAG_DAYS = 1


def column_completeness(tables: Tables) -> DataFrame:
    """Count the nulls in each column of every declared table, and the rows where only that column is null.

    Each row is encoded as a bitmask string of its null columns, so one small aggregation covers all tables.
    """
    table_names = list(DECLARED_TABLES)
    masks = union_by_name(
        _null_masks(tables[name], index) for index, name in enumerate(table_names)
    )
    empty_table_placeholders = masks.sparkSession.range(
        0, len(table_names), numPartitions=1
    ).selectExpr("int(id) AS table_no", "'' AS mask", "0L AS count")
    columns = json_literal(
        [tables[name].columns for name in table_names], "array<array<string>>"
    )
    return (
        masks.groupBy("table_no", "mask")
        .count()
        .unionByName(empty_table_placeholders)
        .select(
            "*", F.posexplode(F.get(columns, "table_no")).alias("bit", "column_name")
        )
        .groupBy(
            F.get(json_literal(table_names, "array<string>"), "table_no").alias(
                "table_name"
            ),
            "column_name",
        )
        .agg(
            F.expr("sum(count) AS table_rows"),
            F.expr("sum(IF(contains(mask, '1'), 0, count)) AS complete_rows"),
            F.expr("sum(IF(substr(mask, bit + 1, 1) = '1', count, 0)) AS null_rows"),
            F.expr(
                "sum(IF(trim(TRAILING '0' FROM mask) = repeat('0', bit) || '1', count, 0)) AS only_null_rows"
            ),
        )
    )


def find_duplicate_keys(tables: Tables) -> DataFrame:
    """Return the duplicate row ids in each fact table. ``versions`` is 1 if the rows match on all non-audit columns.

    Duplicates are rare, so they are detected from the id column alone and only those rows are compared in full.
    """

    def get_duplicate_versions(name: str) -> DataFrame:
        df, key = tables[name], row_id(name)
        duplicate_keys = df.groupBy(key).count().filter("count > 1").select(key)
        return (
            join_lookup(df, materialize(duplicate_keys), key, "semi")
            .groupBy(*(column for column in df.columns if column not in AUDIT_COLUMNS))
            .agg(
                F.count("*").alias("copies"),
                F.min("created_at").alias("first"),
                F.max("created_at").alias("last"),
            )
            .selectExpr(
                f"'{name}' AS table_name", f"{key} AS row_id", "copies", "first", "last"
            )
        )

    return (
        union_by_name(
            run_concurrently(
                tables["ads_data"].sparkSession, get_duplicate_versions, FACT_DATES
            )
        )
        .groupBy("table_name", "row_id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("versions"),
            F.min("first").alias("first_loaded_at"),
            F.max("last").alias("last_loaded_at"),
        )
    )


def profile_late_arrivals(tables: Tables) -> DataFrame:
    """Return late, future-dated and undated row counts and the maximum lag per fact table and load date."""
    lags = union_by_name(
        tables[name].selectExpr(
            f"'{name}' AS table_name",
            "to_date(created_at) AS load_date",
            f"datediff(to_date(created_at), to_date({event_date_col})) AS lag",
        )
        for name, event_date_col in FACT_DATES.items()
    )
    lag = F.col("lag")
    return lags.groupBy("table_name", "load_date").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull(lag)).alias("undated_rows"),
        F.count_if(lag < 0).alias("future_rows"),
        F.count_if(lag > ON_TIME_LAG_DAYS).alias("late_rows"),
        F.max(lag).alias("max_lag_days"),
    )


def _null_masks(df: DataFrame, table_index: int) -> DataFrame:
    aliases = [f"column_{index}" for index in range(len(df.columns))]
    null_flags = ", ".join(f"IF({alias} IS NULL, '1', '0')" for alias in aliases)
    return df.toDF(*aliases).selectExpr(
        f"{table_index} AS table_no", f"concat({null_flags}) AS mask"
    )
