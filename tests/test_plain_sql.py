"""Tests that each query with reference SQL returns the same schema and rows as that SQL does in DuckDB."""

import pytest

from forecourt.catalog import load_reference_sql, discover_queries
from tests.support import assert_same_rows, connect_duckdb, collect_rows

QUERIES = discover_queries()
SQL = load_reference_sql()

SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "TIMESTAMP": "timestamp_ntz",
}


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(spark, folder, name):
    result_df = QUERIES[name](spark, folder)
    with connect_duckdb(folder) as connection:
        expected = connection.sql(SQL[name])
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, expected_types))
        expected_rows = expected.fetchall()
    assert expected_rows
    assert_same_rows(collect_rows(result_df), expected_rows)
