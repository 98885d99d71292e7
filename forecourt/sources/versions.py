"""Tables with atomic overwrites: an interrupted write leaves the old version or the new one, never a mix."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.operators.columns import union_by_name
from forecourt.sources.parts import PartFolder, list_paths


class VersionedTable:
    """A table that is fully replaced on each write. Readers see the latest committed version."""

    def __init__(self, spark: SparkSession, path: str):
        self._versions = PartFolder(spark, path)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._versions.finished())

    def replace(self, df: DataFrame) -> None:
        """Write the next version. ``df`` may be derived from the current one."""
        self._versions.write(_next_version(self._versions), df)

    def read(self) -> DataFrame:
        """Read the current version. The result stays readable after the table is replaced."""
        return self._versions.read(self.current())

    def current(self) -> list[str]:
        """Return a list containing the current version's path, or an empty list if there is none."""
        return list(self._versions.finished().values())[-1:]


class DatedTable:
    """A date-partitioned table. Each write overwrites only the partitions present in its input."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        date_column: str,
        schema: StructType | None = None,
    ):
        self._versions = PartFolder(spark, path, schema)
        self._date_column = date_column

    def replace_dates(self, df: DataFrame) -> None:
        """Atomically write the next version of the date partitions in ``df``."""
        self._versions.write(
            _next_version(self._versions), df, partition_by=self._date_column
        )

    def read(self) -> DataFrame:
        """Read the latest version of each date partition, with the date column first."""
        latest_by_date = {}
        for version in self._versions.finished().values():
            for folder in list_paths(
                self._versions.spark, f"{version}/{self._date_column}=*"
            ):
                latest_by_date[date.fromisoformat(folder.rpartition("=")[2])] = version
        scans = [
            self._versions.read([version]).filter(
                F.col(self._date_column).isin(
                    [day for day in latest_by_date if latest_by_date[day] == version]
                )
            )
            for version in sorted(set(latest_by_date.values()))
        ]
        df = union_by_name(scans or [self._versions.read([])])
        return df.select(self._date_column, *df.drop(self._date_column).columns)


def _next_version(versions: PartFolder) -> str:
    latest = max(versions.finished(), default="v0")
    return f"v{int(latest[1:]) + 1:08d}"
