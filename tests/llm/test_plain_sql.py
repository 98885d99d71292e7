"""Check that corpus queries with a reference SQL implementation return the same results as that SQL."""

import duckdb

from forecourt.llm import queries
from tests.support import assert_same_rows, collect_rows


def assert_matches_sql(result_df, sql, data_dir, table_name):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert_same_rows(collect_rows(result_df), expected.fetchall())


def test_near_duplicate_components(spark, sample):
    components_df = queries.near_duplicate_components(spark, sample)
    assert_matches_sql(
        components_df, queries.NEAR_DUPLICATE_COMPONENTS_SQL, sample, "documents"
    )


def test_archived_pages_with_skewed_duplicate_payloads(
    spark, sample, at_scale, tmp_path
):
    html_expr = "CASE WHEN page_id % 3 = 1 THEN max(html) OVER () WHEN page_id % 10 > 0 THEN html END"
    with duckdb.connect() as connection:
        pages = connection.sql(
            f"SELECT page_id, url, {html_expr} AS html FROM '{sample}/pages.parquet'"
        )
        pages.write_parquet(f"{tmp_path}/pages.parquet")
    archived_df = queries.archived_pages(spark, str(tmp_path))
    assert_matches_sql(archived_df, queries.ARCHIVED_PAGES_SQL, tmp_path, "pages")
    assert not archived_df.filter("record_type = 'revisit'").isEmpty()
