"""Skew-resistant window functions and sorting.

``Window.partitionBy(key)`` sends a whole group to one task. This module splits oversized groups into
slices of consecutive rows (see ``slices``). The window runs per slice, and a summary table with one row
per slice propagates counts and values across slice boundaries. Other groups form one slice each and need
no summary, so a table without hot keys uses a plain window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forecourt.functions.literals import json_literal
from forecourt.functions.numbers import or_zero
from forecourt.functions.sorting import nulls_last_sort_key
from forecourt.operators.joins import fits_broadcast, null_safe_join
from forecourt.operators.skew import HotKeys, find_hot_keys, get_shuffle_partitions
from forecourt.operators.slices import COPIES, SLICE, Slices
from forecourt.session import checkpoint

# Struct of the key and slice number. It is never null, so a plain equi-join on it can reuse the window's shuffle.
_GROUP = "_group"


@dataclass(frozen=True)
class OrderedGroups:
    """Builder for window columns over ordered groups. Create with ``of``, add columns, then call ``rows``."""

    _slices: Slices
    _window: WindowSpec
    _rows: DataFrame
    _row_numbers: Sequence[str] = ()

    @classmethod
    def of(cls, df: DataFrame, key: str, order_by: Sequence[str]) -> Self:
        """Partition by ``key`` and sort by ``order_by``, ascending with nulls last. Null keys form one group.

        Ties are broken by the remaining columns, left to right, so results are deterministic.
        ``df`` is scanned several times, so it should be materialized.
        """
        tie_breakers = [
            name for name in df.columns if name != key and name not in order_by
        ]
        slices = Slices(df, [*order_by, *tie_breakers], find_hot_keys(df, key))
        window = Window.partitionBy(_GROUP).orderBy(
            *map(F.asc_nulls_last, slices.order)
        )
        return cls(slices, window, _with_group_key(slices.rows, key))

    @property
    def hot_keys(self) -> HotKeys:
        """The detected hot keys, exposed so that a downstream join on the same key can reuse them."""
        return self._slices.hot

    def with_row_number(self, name: str) -> Self:
        """Add a 1-based bigint row number within each group."""
        source_df = _with_group_key(self._slices.rows, self.hot_keys.key)
        df = self._with_carried(
            source_df, {name: F.col(COPIES)}, F.sum, F.sum, until=-1
        )
        preceding_count = F.sum(COPIES).over(self._frame(until=-1))
        numbered = self._with(
            df, {name: or_zero(_carry_column_name(name)) + or_zero(preceding_count) + 1}
        )
        return replace(numbered, _row_numbers=(*self._row_numbers, name))

    def with_previous(self, **columns: str) -> Self:
        """Add input columns lagged by one row, under new names. The first row of each group gets nulls."""
        is_first_in_slice = F.row_number().over(self._window) == 1
        lag_columns = {
            name: F.when(
                is_first_in_slice, self._slices.before_slice(column)
            ).otherwise(F.lag(column).over(self._window))
            for name, column in columns.items()
        }
        return self._with(self._rows, lag_columns)

    def with_latest(
        self,
        name: str,
        value: Column,
        where: Column | None = None,
        inclusive: bool = True,
    ) -> Self:
        """Forward-fill ``value``, even if null, from the latest row matching ``where``.

        The current row is considered only if ``inclusive`` is true.
        """
        wrapped = _wrap_nullable(value, where)
        df = self._with_carried(
            self._rows, {name: wrapped}, self._last_in_slice, _last_non_null, until=-1
        )
        latest_in_slice = _last_non_null(wrapped).over(
            self._frame(until=Window.currentRow if inclusive else -1)
        )
        return self._with(
            df, {name: _unwrap_first(latest_in_slice, _carry_column_name(name))}
        )

    def with_final(self, value: Column, **conditions: Column | None) -> Self:
        """For each named condition, add ``value``, even if null, from the group's last matching row."""
        wrapped_columns = {
            name: _wrap_nullable(value, where) for name, where in conditions.items()
        }
        df = self._with_carried(
            self._rows,
            wrapped_columns,
            self._last_in_slice,
            _last_non_null,
            until=Window.unboundedFollowing,
        )
        full_frame = self._frame(until=Window.unboundedFollowing)
        return self._with(
            df,
            {
                name: _unwrap_first(
                    _carry_column_name(name), _last_non_null(wrapped).over(full_frame)
                )
                for name, wrapped in wrapped_columns.items()
            },
        )

    def with_lookup(
        self, lookup_df: DataFrame, lookup_like: DataFrame | None = None
    ) -> Self:
        """Left join a flat lookup table on the key without reshuffling the rows. Must be the last step.

        The lookup is broadcast if it fits. Otherwise each lookup row is replicated to every slice of its key.
        ``lookup_like`` is a size proxy: a DataFrame with at least as many rows that is cheaper to count.
        """
        key = self.hot_keys.key
        if fits_broadcast(lookup_df, lookup_like):
            return replace(
                self,
                _rows=null_safe_join(self._rows, F.broadcast(lookup_df), key, "left"),
            )
        cast_df = lookup_df.withColumn(
            key, F.col(key).cast(self._rows.schema[key].dataType)
        )
        replicated_df = _with_group_key(
            cast_df.withColumn(SLICE, F.explode(self._slices.of_key())), key
        )
        return replace(
            self, _rows=self._rows.join(replicated_df.drop(key, SLICE), _GROUP, "left")
        )

    def rows(self) -> DataFrame:
        """Return one row per input row, with the added columns."""
        return self._slices.restore(self._rows.drop(_GROUP), self._row_numbers)

    def _frame(self, until: int) -> WindowSpec:
        return self._window.rowsBetween(Window.unboundedPreceding, until)

    def _last_in_slice(self, wrapped: Column) -> Column:
        return F.max_by(
            wrapped,
            F.when(F.isnotnull(wrapped), nulls_last_sort_key(self._slices.order)),
        )

    def _with(self, df: DataFrame, columns: dict[str, Column]) -> Self:
        return replace(
            self, _rows=df.withColumns(columns).drop(*map(_carry_column_name, columns))
        )

    def _with_carried(
        self,
        source_df: DataFrame,
        values: Mapping[str, Column],
        slice_agg: Callable[[Column], Column],
        cross_slice_agg: Callable[[str], Column],
        until: int,
    ) -> DataFrame:
        """Join each hot-key row to ``values`` aggregated over its group's slices, up to frame bound ``until``.

        The broadcast table has one row per slice boundary and per hot key, both bounded by ``MAX_SLICES``.
        """
        if not self.hot_keys:
            return self._rows.withColumns(
                {_carry_column_name(name): F.lit(None) for name in values}
            )
        key = f"{_GROUP}.{self.hot_keys.key}"
        cross_slice_window = (
            Window.partitionBy(key)
            .orderBy(_GROUP)
            .rowsBetween(Window.unboundedPreceding, until)
        )
        carry_df = (
            source_df.filter(replace(self.hot_keys, key=key).is_hot)
            .groupBy(_GROUP)
            .agg(
                *(
                    slice_agg(value).alias(_carry_column_name(name))
                    for name, value in values.items()
                )
            )
            .withColumns(
                {
                    _carry_column_name(name): cross_slice_agg(
                        _carry_column_name(name)
                    ).over(cross_slice_window)
                    for name in values
                }
            )
        )
        return self._rows.join(F.broadcast(carry_df), _GROUP, "left")


def sort_within_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add ``row_no``, the row number within each key. Rows with a null key are dropped."""
    return (
        OrderedGroups.of(df.filter(F.isnotnull(key)), key, order_by)
        .with_row_number("row_no")
        .rows()
    )


def sort_table(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Sort like ``orderBy``, but spread heavily duplicated sort keys over several tasks.

    The source partition id breaks ties. The partition count is fixed because duplicate rows
    compress so well that adaptive query execution would coalesce their partitions again.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned_df = df.withColumn(
        "_origin", F.spark_partition_id()
    ).repartitionByRange(num_partitions, *order_by, "_origin")
    return partitioned_df.drop("_origin").sortWithinPartitions(*order_by)


def sort_global(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Sort the whole table and add a global row number, ``row_no``, as the first column.

    Each range partition is numbered independently, then offset by the row count of the preceding partitions.
    Range bounds are sampled, so the checkpoint keeps partitions stable between counting and applying offsets.
    """
    position_columns = {
        "_range": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    sorted_df = checkpoint(sort_table(df, order_by).withColumns(position_columns))
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets, next_row_no = {}, 1
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_row_no - first_id
        next_row_no += row_count
    offset_list = [
        offsets.get(partition_id) for partition_id in range(max(offsets, default=0) + 1)
    ]
    offset = F.get(json_literal(offset_list, "array<bigint>"), "_range")
    return sorted_df.select((F.col("_id") + offset).alias("row_no"), *df.columns)


def _with_group_key(df: DataFrame, key: str) -> DataFrame:
    return df.withColumn(_GROUP, F.struct(key, SLICE))


def _wrap_nullable(value: Column, where: Column | None) -> Column:
    """Wrap ``value`` in a struct on rows matching ``where``, to distinguish a null value from no match."""
    wrapped = F.struct(value.alias("value"))
    return wrapped if where is None else F.when(where, wrapped)


def _unwrap_first(*wrapped_columns: Column | str) -> Column:
    return F.coalesce(*wrapped_columns)["value"]


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _last_non_null(value: Column | str) -> Column:
    return F.last(value, ignorenulls=True)
