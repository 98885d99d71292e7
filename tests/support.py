"""Helpers for building small inputs and comparing results."""

import io
import math
import warnings
import zipfile
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.schemas import DECLARED_TABLES, LANDING_COLUMNS, ddl
from forecourt.sources.tables import LANDING_TABLE

AS_OF = date(2024, 6, 15)
RUN_TS = datetime(2024, 6, 15)


def make_df(spark, schema, rows):
    """Create a DataFrame from literal rows. Dates and timestamps may be given as ISO strings."""
    spark_schema = StructType.fromDDL(schema)
    parsers = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}

    def parse_value(field, value):
        parser = parsers.get(field.dataType.simpleString())
        return parser(value) if parser and isinstance(value, str) else value

    records = [
        {
            f.name: parse_value(f, value)
            for f, value in zip(spark_schema, row, strict=True)
        }
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def collect_rows(df, *columns):
    """Collect a DataFrame's rows as tuples, optionally selecting only the given columns."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_same_rows(actual, expected):
    """Assert that the rows match, including duplicates, ignoring order and comparing floats with a small tolerance."""

    def sort_key(row):
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    def values_match(left, right):
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
        return left == right

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"extra {actual[len(expected):][:5]}, lacking {expected[len(actual):][:5]}"


def max_partition_share(df):
    """Return the fraction of a DataFrame's rows that are in its largest partition."""
    partition_ids = [row[0] for row in collect_rows(df, F.spark_partition_id(), "*")]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def explain_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def with_read_counter(df):
    """Return a pass-through DataFrame and an accumulator counting the rows read from it across all jobs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def file_mtimes(root_dir):
    """Map the relative path of every file under a directory to its modification time in nanoseconds."""
    return {
        path.relative_to(root_dir): path.stat().st_mtime_ns
        for path in root_dir.rglob("*")
        if path.is_file()
    }


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection and load the directory's Parquet tables."""
    connection = duckdb.connect()
    for table_name in [*DECLARED_TABLES, LANDING_TABLE]:
        connection.execute(
            f"CREATE TABLE {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
    return connection


def make_zip(*entries, compression=zipfile.ZIP_DEFLATED):
    """Build an in-memory ZIP archive from (name, text or bytes) entries. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, content in entries:
            archive.writestr(name, content)
    return buffer.getvalue()


def landing(spark, *archives):
    """Create a landing DataFrame with the archives keyed 1.zip, 2.zip and so on, in arrival order."""
    rows = [
        (f"{index}.zip", datetime(2024, 6, 14, index), content)
        for index, content in enumerate(archives, 1)
    ]
    return make_df(spark, ddl(LANDING_COLUMNS), rows)


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
