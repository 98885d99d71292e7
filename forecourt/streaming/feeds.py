"""Streaming sources for table rows and landing objects."""

import math
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.schemas import Columns, ddl
from forecourt.sources.landing import read_landing_folder
from forecourt.sources.parts import PartFolder, list_paths


def read_feed(
    spark: SparkSession, folder: str, columns: Columns, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files under a folder recursively, reading each file once.

    For a store table, only parts committed at call time are included, so reopen the feed for each run.
    """
    parts = PartFolder(spark, folder)
    if parts.has_attempts():
        folder = f"{parts.path}/{{{','.join(['none', *map(basename, parts.finished().values())])}}}"
    # By default, Spark skips files that are more than a week old.
    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": "36500d",
    }
    return spark.readStream.load(folder, "parquet", ddl(columns), **options)


def landing_feed(
    spark: SparkSession, folder: str, listings: str, files_per_batch: int
) -> DataFrame:
    """Stream one row for each file currently in a landing folder, regardless of name or size.

    New files are appended to the ``listings`` table, which is the stream's source. Keep it with the job's state.
    """
    objects = read_landing_folder(spark, folder)
    if listings_exist := bool(list_paths(spark, listings)):
        objects = objects.join(
            spark.read.schema(objects.schema).parquet(listings), "object_key", "anti"
        )
    if not listings_exist or not objects.isEmpty():
        sorted_objects = objects.orderBy("last_modified", "object_key")
        sorted_objects.write.option("maxRecordsPerFile", files_per_batch).parquet(
            listings, mode="append"
        )
    return read_feed(spark, listings, dict(objects.dtypes), files_per_batch=1)


def replay(df: DataFrame, folder: str, num_batches: int) -> DataFrame:
    """Replay a stored table as a stream of about ``num_batches`` micro-batches, e.g. to backfill a new job.

    A file source can't split a file across batches, so the rows are first staged, unchanged, in a new ``folder``.
    They are hash-partitioned, which balances batch sizes and leaves each key's rows in arbitrary order.
    """
    bucketed_df = df.withColumn(
        "share", F.pmod(F.xxhash64(*df.columns), F.lit(num_batches))
    )
    bucketed_df.write.partitionBy("share").parquet(folder)
    num_files = len(list_paths(df.sparkSession, f"{folder}/share=*/*.parquet"))
    return read_feed(
        df.sparkSession,
        folder,
        dict(df.dtypes),
        max(1, math.ceil(num_files / num_batches)),
    )
