"""Look up input tables by name."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from forecourt.schemas import LANDING_COLUMNS, stored_columns

Tables = Mapping[str, DataFrame]
"""Job inputs: DataFrames keyed by table name. A plain dict is sufficient."""

LANDING_TABLE = "landing_objects"
LANDING_HISTORY = "landing_history"


class LazyTables(dict):
    """Mapping that loads each table on first access, so a job reads only the tables it needs."""

    def __init__(self, read: Callable[[str], DataFrame]):
        super().__init__()
        self._read = read

    def __missing__(self, name: str) -> DataFrame:
        return self.setdefault(name, self._read(name))


def table_path(folder: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read and cast a table's declared columns. Missing ones are omitted, so using one raises an error naming it."""
    schema = (
        LANDING_COLUMNS
        if name in (LANDING_TABLE, LANDING_HISTORY)
        else stored_columns(name)
    )
    df = spark.read.parquet(table_path(folder, name))
    available_columns = [column for column in schema if column in df.columns]
    return df.selectExpr(
        *(
            f"CAST({column} AS {schema[column]}) AS {column}"
            for column in available_columns
        )
    )


def read_tables(spark: SparkSession, folder: str) -> Tables:
    """Return a lazy mapping of the tables in a folder."""
    return LazyTables(lambda name: read_table(spark, folder, name))
