"""Read the landing area's ZIP archives on the executors.

Archive members are compressed independently. One task reads only the archive's central directory, and the members
are then distributed across tasks, each with just its own compressed bytes or their byte range in the file.
"""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.operators.columns import select_existing
from forecourt.operators.skew import get_shuffle_partitions
from forecourt.sources import unzip
from forecourt.sources.landing import is_archive, s3_options

cloudpickle.register_pickle_by_value(unzip)

MEMBER_KEY = ["object_key", "member_no"]
ARRIVAL_ORDER = ["last_modified", "object_key", "member_no"]

_ORIGIN_SCHEMA = "object_key string, last_modified timestamp_ntz, member_no int, table_name string, fault string"
_PACKED_SCHEMA = "method int, crc bigint, size bigint, start bigint, length bigint, content binary, location string"


def list_archive_entries(objects: DataFrame) -> DataFrame:
    """Return one row per entry of each readable archive, with the target table for CSV members."""
    entries_df = _flat_map(
        _select_archives(objects), unzip.entries, "entry_name string, size_bytes bigint"
    )
    return entries_df.where(F.isnull("fault")).select(
        *MEMBER_KEY, "entry_name", "size_bytes", "table_name"
    )


def compute_member_digests(objects: DataFrame) -> DataFrame:
    """Return the ``digest`` and ``size_bytes`` of each CSV member that decompresses with a valid checksum."""
    digests_df = _flat_map(
        _compressed_members(objects), unzip.digests, "digest binary, size_bytes bigint"
    )
    return digests_df.where(F.isnull("fault")).drop("fault")


def read_text_blocks(
    objects: DataFrame, wanted: unzip.TableFilter | None = None
) -> DataFrame:
    """Read CSV members, optionally filtered by ``wanted``, as blocks of raw records with their raw header.

    Compressed streams are not splittable, so one task decompresses a whole member. Its blocks are then
    repartitioned evenly so that parsing, validating and writing a large member use the whole cluster.
    """
    block_ddl = "header string, first_record_no bigint, records array<string>"
    blocks = _flat_map(_compressed_members(objects, wanted), unzip.blocks, block_ddl)
    return blocks.repartition(*MEMBER_KEY, "first_record_no")


def _select_archives(objects: DataFrame) -> DataFrame:
    return select_existing(
        objects.where(is_archive()),
        ["object_key", "last_modified", "content", "location"],
    )


def _compressed_members(
    objects: DataFrame, wanted: unzip.TableFilter | None = None
) -> DataFrame:
    """Return the compressed members. The partition count is fixed because row size is a poor proxy for workload."""
    members = _flat_map(
        _select_archives(objects),
        partial(unzip.packed_members, wanted=wanted),
        _PACKED_SCHEMA,
    )
    return members.repartition(
        get_shuffle_partitions(objects.sparkSession), *MEMBER_KEY
    )


def _flat_map(
    df: DataFrame, read: Callable[[dict], Iterable[dict]], columns_ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(f"{_ORIGIN_SCHEMA}, {columns_ddl}")
    map_fn = partial(
        unzip.flat_map,
        read=read,
        schema=to_arrow_schema(schema),
        s3_options=s3_options(df.sparkSession),
    )
    return df.mapInArrow(map_fn, schema)
