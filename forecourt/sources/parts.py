"""Folders of immutable Parquet parts.

Each write goes to its own folder and is committed only once Spark writes the ``_SUCCESS`` marker.
Readers therefore never see partial writes, and a rerun skips parts that are already committed. Nothing is
renamed or overwritten, which makes this as safe on an object store as on HDFS.
"""

import hashlib
import re
import uuid
from collections.abc import Iterable
from itertools import islice
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class PartFolder:
    """Labelled Parquet parts under one path, each stored in ``<label>.<schema digest>-<attempt>/``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._schema = schema
        self._written: dict[str, StructType] = {}

    def finished(self, label_pattern: str = "*") -> dict[str, str]:
        """Return the path of each committed part whose label matches a glob pattern, in label order."""
        paths = sorted(
            map(
                dirname,
                list_paths(self.spark, f"{self.path}/{label_pattern}.*/_SUCCESS"),
            )
        )
        return {basename(path).rpartition(".")[0]: path for path in paths}

    def has_attempts(self) -> bool:
        """Return whether any write has been attempted, committed or not."""
        return bool(list_paths(self.spark, f"{self.path}/*.{'?' * 12}-{'?' * 12}"))

    def find(self, label: str) -> str | None:
        """Return the path of the committed part with this label, or None."""
        return self.finished(label).get(label)

    def write(self, label: str, df: DataFrame, partition_by: str | None = None) -> str:
        """Write a part unless one with this label is already committed, and return its path."""
        if not re.fullmatch(r"[A-Za-z0-9][\w-]*", label):
            raise ValueError(
                f"{label!r} can't name a folder: use letters, digits, '-' and '_'"
            )
        if existing_path := self.find(label):
            return existing_path
        schema_digest = hashlib.sha256(df.schema.json().encode()).hexdigest()[:12]
        path = f"{self.path}/{label}.{schema_digest}-{uuid.uuid4().hex[:12]}"
        df.write.option(_MARK_SUCCESS, "true").parquet(path, partitionBy=partition_by)
        self._written[basename(path)] = df.schema
        return path

    def read(self, paths: Iterable[str]) -> DataFrame:
        """Read parts that share a schema. At least one path is required if no schema was declared."""
        paths = list(paths)
        if not paths and self._schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        if not paths:
            return empty_table(self.spark, self._schema)
        schema = self._schema or self._written.get(basename(paths[-1]))
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            *paths
        )

    def read_all(self) -> DataFrame:
        """Read all committed parts."""
        return self.read(self.finished().values())

    def discard_own(self, path: str) -> None:
        """Delete a part only if this instance wrote it. Parts from earlier runs are never deleted."""
        name = basename(path)
        if self._written.pop(name, None) is not None:
            file_system, hadoop_path = resolve_hadoop_path(
                self.spark, f"{self.path}/{name}"
            )
            file_system.delete(hadoop_path, True)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer detect that it is empty and prune joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern on any Hadoop-compatible file system."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of an existing path, including its scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getPath().toString()


def write_text(spark: SparkSession, path: str, lines: Iterable[str]) -> None:
    """Write lines to a new text file in batches of 1,000. Never overwrites an existing file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream, lines = file_system.create(hadoop_path, False), iter(lines)
    try:
        while chunk := "".join(f"{line}\n" for line in islice(lines, 1000)):
            stream.write(chunk.encode())
    finally:
        stream.close()


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path, using Spark's configuration and credentials."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )
