"""Data quality checks that find delivery issues to report to the senders."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.csv_fields import is_complete, is_missing
from forecourt.operators.joins import salted_join
from forecourt.schemas import DECLARED_TABLES, Columns
from forecourt.session import checkpoint
from forecourt.sources.archives import ARRIVAL_ORDER, MEMBER_KEY, compute_member_digests
from forecourt.sources.deliveries import (
    read_validated_blocks,
    declared_types,
    filter_valid_blocks,
)


def find_dropped_records(blocks: DataFrame) -> DataFrame:
    """Return incomplete records from valid archive members, with their missing column names and fields as JSON.

    Blocks are pruned to these records first, to minimize the data checkpointed and joined with validation results.
    """
    missing_columns = (
        f"filter(header, (name, place) -> {is_missing('get(fields, place)')})"
    )
    record_expr = f"""IF({is_complete('fields', 'header')}, NULL, struct(
        first_record_no + position AS record_no,
        table_name,
        array_join({missing_columns}, ',') AS missing_columns,
        to_json(fields) AS record_text
    ))"""
    dropped = f"IF(rows_dropped > 0, array_compact(transform(records, (fields, position) -> {record_expr})), NULL)"
    pruned_blocks = checkpoint(
        blocks.selectExpr(
            *MEMBER_KEY, "malformed", "mismatched", f"{dropped} AS dropped"
        )
    )
    return filter_valid_blocks(pruned_blocks).selectExpr(*MEMBER_KEY, "inline(dropped)")


def detect_schema_drift(
    objects: DataFrame, schemas: Mapping[str, Columns] = DECLARED_TABLES
) -> DataFrame:
    """Report schema drift in well-formed archive members as 'unexpected', 'absent' or 'bad_value' columns.

    An absent column is loaded as null. The other two problems cause the member to fail.
    """
    drift_expr = """concat(
        zip_with(
            header, misfits, (name, bad) -> (name, IF(map_contains_key(types, name), 'bad_value', 'unexpected'), bad)
        ),
        transform(array_except(map_keys(types), header), name -> (name, 'absent', 0 AS bad))
    )"""
    blocks = checkpoint(
        read_validated_blocks(objects, schemas, lambda table: table in schemas).drop(
            "records"
        )
    )
    return (
        blocks.withColumn("types", declared_types(schemas))
        .selectExpr(
            *MEMBER_KEY,
            "table_name",
            f"inline_outer({drift_expr}) AS (column_name, problem, bad_records)",
        )
        .filter("problem != 'bad_value' OR bad_records > 0")
        .groupBy(*MEMBER_KEY, "table_name", "column_name", "problem")
        .agg(F.sum("bad_records").alias("bad_records"))
        .join(
            blocks.filter("malformed IS NOT NULL").select(*MEMBER_KEY).distinct(),
            MEMBER_KEY,
            "anti",
        )
    )


def find_duplicate_members(objects: DataFrame) -> DataFrame:
    """Find archive members with the same table name and content as an earlier one, and identify the first occurrence.

    Members are compared by digest, so their content is never shuffled.
    """
    content_id = F.concat("digest", F.encode("table_name", "UTF-8"))
    members = checkpoint(
        compute_member_digests(objects).withColumn("digest", content_id)
    )
    first_occurrences = (
        members.groupBy("digest")
        .agg(
            F.min(F.struct(*ARRIVAL_ORDER)).alias("first"),
            F.count("*").alias("deliveries"),
        )
        .filter("deliveries > 1")
    )
    return (
        salted_join(members, first_occurrences, "digest", "inner")
        .filter(F.struct(*ARRIVAL_ORDER) != F.col("first"))
        .selectExpr(
            *MEMBER_KEY,
            "table_name",
            "size_bytes",
            "first.object_key AS first_object_key",
            "first.member_no AS first_member_no",
        )
    )
