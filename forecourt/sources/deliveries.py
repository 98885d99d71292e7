"""Parse delivered CSV members, validate them against the declared schemas, and cast their records.

The unit of work is a block: one row holding about a hundred records from one member, plus their header.
A member is rejected as a whole, so validation results must be aggregated per member and joined back. This is
done on blocks, before they are exploded into records.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.csv_fields import fits, is_complete, is_missing, split_fields
from forecourt.functions.labels import first_match
from forecourt.functions.literals import json_literal
from forecourt.operators.joins import join_lookup
from forecourt.schemas import AUDIT_COLUMNS, DECLARED_TABLES, Columns
from forecourt.session import checkpoint
from forecourt.sources.archives import MEMBER_KEY, read_text_blocks
from forecourt.sources.unzip import TableFilter

BLOCK_COLUMNS: Columns = {
    "object_key": "string",
    "last_modified": "timestamp_ntz",
    "member_no": "int",
    "table_name": "string",
    "header": "array<string>",
    "first_record_no": "bigint",
    "records": "array<array<string>>",
    "rows_read": "int",
    "rows_dropped": "int",
    "misfits": "array<int>",
    "malformed": "string",
    "mismatched": "string",
}

# True if the block has no validation errors. Other blocks of the same member may still be invalid.
IS_CLEAN = "(malformed IS NULL AND mismatched IS NULL)"

_COMPLETE = is_complete("fields", "header")


def read_validated_blocks(
    objects: DataFrame,
    schemas: Mapping[str, Columns] = DECLARED_TABLES,
    wanted: TableFilter | None = None,
) -> DataFrame:
    """Read the archives into validated blocks with the ``BLOCK_COLUMNS`` schema.

    ``rows_dropped`` counts incomplete records, and ``misfits`` counts type mismatches per header column.
    ``malformed`` and ``mismatched`` hold the block's error messages, if any.
    An unreadable archive produces a single malformed block for member 0.
    """
    parsed_df = read_text_blocks(objects, wanted).withColumns(
        {
            "header": F.expr(split_fields("header")),
            "records": F.expr(
                f"transform(records, record -> {split_fields('record')})"
            ),
            "types": declared_types(schemas),
        }
    )
    counts_df = parsed_df.selectExpr(
        "*",
        "size(records) AS rows_read",
        f"size(filter(records, fields -> NOT {_COMPLETE})) AS rows_dropped",
        f"transform(header, (name, place) -> {_count_type_mismatches_sql(schemas)}) AS misfits",
    )
    return counts_df.withColumns(
        {"malformed": _malformed_error(), "mismatched": _schema_mismatch_error()}
    ).select(*BLOCK_COLUMNS)


def declared_types(schemas: Mapping[str, Columns]) -> Column:
    """Return the map of column names to types for the row's ``table_name``, or null for an undeclared table."""
    return F.try_element_at(
        json_literal(schemas, "map<string, map<string, string>>"), F.col("table_name")
    )


def summarize_member_validation(blocks: DataFrame) -> DataFrame:
    """Return one row per member with its record counts and validation ``error`` (null if valid)."""
    return blocks.groupBy(*MEMBER_KEY, "last_modified", "table_name").agg(
        F.sum("rows_read").alias("rows_read"),
        F.sum("rows_dropped").alias("rows_dropped"),
        F.coalesce(F.min("malformed"), F.min("mismatched")).alias("error"),
        F.bool_or(F.expr(IS_CLEAN)).alias("has_clean_block"),
    )


def filter_valid_blocks(blocks: DataFrame) -> DataFrame:
    """Keep blocks from members with no errors. ``blocks`` is scanned more than once, so materialize it first."""
    keyed_df = blocks.withColumn("member", F.concat_ws("#", *MEMBER_KEY))
    return join_lookup(
        keyed_df,
        keyed_df.filter(f"NOT {IS_CLEAN}").select("member").distinct(),
        "member",
        "anti",
    ).drop("member")


def drop_incomplete(blocks: DataFrame) -> DataFrame:
    """Drop records with any missing field. Record order is preserved, but record numbers are not."""
    complete_records_sql = (
        f"IF(rows_dropped > 0, filter(records, fields -> {_COMPLETE}), records)"
    )
    return blocks.withColumn("records", F.expr(complete_records_sql))


def parse_records(
    blocks: DataFrame, columns: Columns, stored_as: Sequence[str] | None = None
) -> DataFrame:
    """Explode valid blocks into one row per record, with ``record_no`` and a typed ``value`` struct of ``columns``.

    Columns are matched by header name and are null if missing from the header. ``stored_as`` renames them.
    """
    with_names_df = blocks.withColumn(
        "names", json_literal(list(columns), "array<string>")
    )
    indexed_df = with_names_df.selectExpr(
        "*", "transform(names, name -> array_position(header, name)) AS places"
    )
    # Names may come from a header, so keep them out of SQL text, where Spark would substitute '${...}' variables.
    value_cols = [
        F.expr(f"CAST(get(fields, places[{index}] - 1) AS {data_type})").alias(name)
        for index, (name, data_type) in enumerate(
            zip(stored_as or columns, columns.values())
        )
    ]
    # With a non-outer explode, the optimizer adds an empty-array filter that evaluates the array a second time.
    exploded_df = indexed_df.selectExpr(
        "*", "posexplode_outer(records) AS (position, fields)"
    ).filter("position >= 0")
    return exploded_df.withColumns(
        {
            "record_no": F.expr("first_record_no + position"),
            "value": F.struct(*value_cols),
        }
    )


def read_table_blocks(objects: DataFrame, table: str, columns: Columns) -> DataFrame:
    """Read the blocks of one table's valid members. Members of other tables are not decompressed."""
    return filter_valid_blocks(
        checkpoint(
            read_validated_blocks(objects, {table: columns}, lambda name: name == table)
        )
    )


def read_zipped_csv(objects: DataFrame, table: str, columns: Columns) -> DataFrame:
    """Read one table directly from the archives, with lineage columns for each record. Missing fields are null."""
    nullify_missing_sql = f"transform(records, fields -> transform(fields, field -> IF({is_missing('field')}, NULL, field)))"
    blocks = read_table_blocks(objects, table, columns).withColumn(
        "records", F.expr(nullify_missing_sql)
    )
    return parse_records(blocks, columns).select(*MEMBER_KEY, "record_no", "value.*")


def _count_type_mismatches_sql(schemas: Mapping[str, Columns]) -> str:
    """Build SQL that counts a block's fields at index ``place`` that don't match the type of column ``name``."""
    field = "get(fields, place)"
    checked_types = {
        data_type for columns in schemas.values() for data_type in columns.values()
    } - {"string"}
    when_clauses = " ".join(
        f"WHEN '{dtype}' THEN size(filter(records, fields -> NOT {fits(field, dtype)} AND NOT {is_missing(field)}))"
        for dtype in sorted(checked_types)
    )
    return (
        f"CASE try_element_at(types, name) {when_clauses} ELSE 0 END"
        if when_clauses
        else "0"
    )


def _malformed_error() -> Column:
    forbidden_names = ", ".join(f"'{name}'" for name in ["", *AUDIT_COLUMNS])
    checks = {
        f"arrays_overlap(header, array({forbidden_names}))": "a header name is empty or that of an audit column",
        "size(array_distinct(header)) < size(header)": "a header name is repeated",
        "exists(records, fields -> size(fields) > size(header))": "a record has more fields than the header",
    }
    first_error = first_match(
        (F.expr(condition), f"malformed: {message}")
        for condition, message in checks.items()
    )
    return F.coalesce("fault", first_error)


def _schema_mismatch_error() -> Column:
    checks = {
        "array_except(header, map_keys(types))": "the table has no column",
        "filter(header, (name, place) -> misfits[place] > 0)": "values of the wrong type in",
    }
    return first_match(
        (
            F.expr(f"size({names_sql}) > 0"),
            F.expr(f"'mismatched: {message} ' || array_join({names_sql}, ', ')"),
        )
        for names_sql, message in checks.items()
    )
