"""Read the landing area as one row per delivered object, with its key, arrival time, and content or location."""

import re
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.operators.columns import union_by_name
from forecourt.operators.skew import get_shuffle_partitions
from forecourt.session import checkpoint
from forecourt.sources import unzip
from forecourt.sources.parts import qualified_path

cloudpickle.register_pickle_by_value(unzip)

# Folders are distributed across tasks down to this depth. Deeper levels are listed recursively within each task.
_PARALLEL_LISTING_DEPTH = 3

_LISTING_SCHEMA = (
    "object_key string, last_modified timestamp_ntz, size_bytes bigint, location string"
)
_GLOB_SYNTAX = {"**": ".*", "*": "[^/]*", "?": "[^/]"}

# Maps PyArrow S3 options to the equivalent Hadoop configuration keys.
_S3_SETTINGS = {
    "access_key": "fs.s3a.access.key",
    "secret_key": "fs.s3a.secret.key",
    "session_token": "fs.s3a.session.token",
    "endpoint_override": "fs.s3a.endpoint",
    "region": "fs.s3a.endpoint.region",
}


def read_landing(spark: SparkSession, path: str, pattern: str = "") -> DataFrame:
    """Read the landing objects whose keys match ``pattern`` from a ``.parquet`` table or a folder."""
    if path.rstrip("/").endswith(".parquet"):
        return matching(spark.read.parquet(path), pattern)
    return read_landing_folder(spark, path, pattern)


def read_landing_folder(
    spark: SparkSession, folder: str, pattern: str = ""
) -> DataFrame:
    """List the files under a folder or bucket as landing objects, keyed by relative path.

    Spark's file sources skip empty files and names that start with '.' or '_', and don't support range reads of
    binary files. PyArrow file systems are therefore used for listing and for reading files of any size.
    Each object has a ``location`` instead of ``content``.

    Tasks list folders breadth-first, pruning those that can't match the pattern's literal prefix. Each level is
    checkpointed, so files that arrive later never appear in the result, even if a task is retried.
    """
    prefix = F.lit(re.match(r"[^*?{\[]*", pattern)[0])
    key = F.col("object_key")
    root = qualified_path(spark, folder).rstrip("/")
    folders_df = (
        spark.range(1, numPartitions=1)
        .select(F.lit(""), F.lit(root))
        .toDF("object_key", "location")
    )
    file_dfs = []
    for depth in range(_PARALLEL_LISTING_DEPTH + 1):
        entries_df = checkpoint(
            _list_folder_entries(folders_df, recursive=depth == _PARALLEL_LISTING_DEPTH)
        )
        file_dfs.append(entries_df.where(~key.endswith("/")))
        folders_df = entries_df.where(
            key.endswith("/") & (key.startswith(prefix) | prefix.startswith(key))
        )
        if folders_df.isEmpty():
            break
        folders_df = folders_df.repartition(get_shuffle_partitions(spark), key)
    return matching(union_by_name(file_dfs), pattern).repartition(
        get_shuffle_partitions(spark), key
    )


def s3_options(spark: SparkSession) -> dict[str, str]:
    """Build PyArrow S3 options from Spark's Hadoop configuration. PyArrow reads unset options from the environment."""
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    return {
        option: value
        for option, conf_key in _S3_SETTINGS.items()
        if (value := hadoop_conf.get(conf_key))
    }


def matching(objects: DataFrame, pattern: str) -> DataFrame:
    """Keep objects whose key or any parent folder matches a glob like '*/2024-06-1[45]'. An empty glob keeps all."""
    is_match = F.col("object_key").rlike(
        rf"(?s)\A{_glob_to_regex(pattern.rstrip('/'))}(/|\z)"
    )
    return objects.where(is_match) if pattern else objects


def is_archive() -> Column:
    """Return a predicate that identifies ZIP archives by their key's extension alone."""
    return F.col("object_key").endswith(".zip")


def build_manifest(objects: DataFrame) -> DataFrame:
    """List every object with its size and the path segments of its key, including empty ones."""
    size = (
        F.col("size_bytes")
        if "size_bytes" in objects.columns
        else F.octet_length("content")
    )
    segments = F.split("object_key", "/")
    return objects.select(
        "object_key",
        "last_modified",
        size.cast("bigint").alias("size_bytes"),
        segments.alias("path_segments"),
        F.element_at(segments, -1).alias("file_name"),
        is_archive().alias("is_archive"),
    )


def _list_folder_entries(folders_df: DataFrame, recursive: bool) -> DataFrame:
    schema = StructType.fromDDL(_LISTING_SCHEMA)
    list_entries = partial(unzip.folder_entries, recursive=recursive)
    options = s3_options(folders_df.sparkSession)
    map_fn = partial(
        unzip.flat_map,
        read=list_entries,
        schema=to_arrow_schema(schema),
        s3_options=options,
    )
    return folders_df.mapInArrow(map_fn, schema)


def _glob_to_regex(glob: str) -> str:
    def translate_token(token: str) -> str:
        if len(token) > 1 and token[0] == "{":
            return f"(?:{'|'.join(map(_glob_to_regex, token[1:-1].split(',')))})"
        if len(token) > 1 and token[0] == "[":
            return token.replace("[!", "[^", 1)
        return _GLOB_SYNTAX.get(token) or re.escape(token)

    return "".join(
        map(translate_token, re.findall(r"(?s)\*\*|\{[^{}]*\}|\[[^\[\]]+\]|.", glob))
    )
