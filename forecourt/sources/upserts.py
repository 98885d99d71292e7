"""A table that supports upserts by key, with write cost proportional to the changed data."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import chain
from posixpath import dirname

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.operators.joins import join_lookup
from forecourt.sources.parts import PartFolder, list_paths

DEFAULT_BUCKETS = 16

_BATCH, _PARTITION = "_batch_id", "part"
_WHOLE = "_whole"


class UpsertTable:
    """A merge-on-read table. Each batch writes only changed keys, superseding all earlier rows for those keys.

    ``partition`` is either a number of hash buckets or an integer expression derived from the keys, such as
    their week. It must not change for the life of the table. Lookups scan only the partitions of the requested
    keys. A partition is compacted after ``compact_every`` writes, without rewriting the others.
    Set ``large_groups`` if the table has a single key column and one value may have too many rows for a task.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str,
        partition: int | Column = DEFAULT_BUCKETS,
        compact_every: int = 16,
        large_groups: bool = False,
    ):
        self._parts = PartFolder(spark, path, f"{schema}, {_BATCH} bigint")
        self._keys = list(keys)
        self._partition = (
            F.pmod(F.xxhash64(*keys), F.lit(partition))
            if isinstance(partition, int)
            else partition
        )
        self._compact_every = compact_every
        self._large_groups = large_groups

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, or 0 if there is none."""
        return max(
            (_batch_id(label) + 1 for label in self._parts.finished()), default=0
        )

    def upsert(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch atomically and idempotently, and return its rows as stored."""
        if self._parts.find(_batch_label(batch_id)):
            # Spark commits streaming aggregation state only when the output is consumed.
            df.write.format("noop").mode("append").save()
        batch_path = self._write(
            _batch_label(batch_id), df.selectExpr("*", f"{batch_id}L AS {_BATCH}")
        )
        if batch_id + 1 >= self._compact_every:
            self._compact(batch_id)
        return self._parts.read([batch_path]).drop(_BATCH, _PARTITION)

    def read(self, changed_as: str | None = None) -> DataFrame:
        """Return the current rows. Column ``changed_as`` flags rows from the latest batch, unless it was the first."""
        df = self._merge(self._live())
        if changed_as:
            df = df.withColumn(
                changed_as, F.col(_BATCH) == max(self.next_batch() - 1, 1)
            )
        return df.drop(_BATCH)

    def lookup(self, keys_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows for the keys in ``keys_df`` as they were before ``batch_id``."""
        partitions = self._live(before=batch_id)
        if partitions:
            required_ids = {
                row[0] for row in keys_df.select(self._partition).distinct().collect()
            }
            partitions = {
                part_id: folders
                for part_id, folders in partitions.items()
                if part_id in required_ids
            }
        return self._merge(partitions, keys_df).drop(_BATCH)

    def _write(self, label: str, df: DataFrame) -> str:
        partitioned_df = df.withColumn(_PARTITION, self._partition).hint(
            "rebalance", _PARTITION
        )
        return self._parts.write(label, partitioned_df, partition_by=_PARTITION)

    def _live(self, before: int | None = None) -> dict[int, list[str]]:
        """Return each partition's folders from its latest compaction onward, oldest first."""
        labels_by_path = {path: label for label, path in self._parts.finished().items()}
        partitions = defaultdict(list)
        for folder in sorted(
            list_paths(self._parts.spark, f"{self._parts.path}/*/{_PARTITION}=*")
        ):
            label, part_id = labels_by_path.get(dirname(folder)), int(
                folder.rpartition("=")[2]
            )
            if label and (before is None or _batch_id(label) < before):
                partitions[part_id] = (
                    [folder]
                    if label.endswith(_WHOLE)
                    else [*partitions[part_id], folder]
                )
        return partitions

    def _merge(
        self, partitions: Mapping[int, Sequence[str]], keys_df: DataFrame | None = None
    ) -> DataFrame:
        df = self._scan(chain(*partitions.values()))
        if keys_df is not None:
            df = df.join(keys_df.select(*self._keys).distinct(), self._keys, "semi")
        if not (
            delta_folders := [
                folder for folders in partitions.values() for folder in folders[1:]
            ]
        ):
            return df
        if self._large_groups:
            latest_batch_ids = (
                self._scan(delta_folders)
                .groupBy(*self._keys)
                .agg(F.max(_BATCH).alias("_newest"))
            )
            df = join_lookup(df, latest_batch_ids, *self._keys, "left")
        else:
            df = df.withColumn(
                "_newest", F.max(_BATCH).over(Window.partitionBy(*self._keys))
            )
        return df.filter(f"_newest IS NULL OR _newest = {_BATCH}").drop("_newest")

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        return self._parts.read(folders).drop(_PARTITION)

    def _compact(self, batch_id: int) -> None:
        """Compact partitions that have reached the threshold, retaining the previous snapshot for in-flight readers."""
        if to_compact := {
            part_id: dirs
            for part_id, dirs in self._live().items()
            if len(dirs) >= self._compact_every
        }:
            retained_paths = set(
                map(dirname, chain(*self._live(before=batch_id).values()))
            )
            self._write(_batch_label(batch_id) + _WHOLE, self._merge(to_compact))
            for label, path in self._parts.finished().items():
                if _batch_id(label) < batch_id and path not in retained_paths:
                    self._parts.discard_own(path)


def _batch_label(batch_id: int) -> str:
    return f"batch{batch_id:010d}"


def _batch_id(label: str) -> int:
    return int(label.removeprefix("batch").removesuffix(_WHOLE))
