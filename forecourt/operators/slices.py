"""Split hot-key groups into slices of consecutive rows, using sampled range boundaries."""

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from forecourt.functions.sorting import nulls_last_sort_key
from forecourt.operators.skew import HotKeys, sample_slices, get_shuffle_partitions

SLICE, COPIES = "_slice", "_copies"
_COPY_NO = "_copy_no"

# Slice boundaries are serialized as JSON, which must preserve full timestamp precision.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# From the third copy of a row onwards, every copy has the same two preceding rows.
_DISTINCT_COPIES = 3
_MAX_COPIES_PER_ARRAY = 1_000_000


class Slices:
    """Assigns each row a ``SLICE`` number, increasing with ``order`` within its group, and a ``COPIES`` count.

    A boundary cannot separate identical rows, so a row with more exact duplicates than fit in a slice is
    collapsed: its first copies are kept and one row represents the remaining ``COPIES`` until ``restore``.
    """

    def __init__(self, df: DataFrame, order: Sequence[str], hot: HotKeys):
        self.hot, self.order = hot, list(order)
        self.rows = df.withColumns({SLICE: F.lit(0), COPIES: F.lit(1)})
        self._cuts: list[str] = []
        if not hot:
            return
        sort_key = nulls_last_sort_key([hot.key, *order])
        self._place_type = df.select(sort_key).schema[0].dataType.toNullable()
        self._cuts, duplicate_hashes = self._sample_cuts(df, sort_key)
        if duplicate_hashes:
            self.rows = _collapse_duplicates(df, duplicate_hashes).withColumn(
                SLICE, F.lit(0)
            )
            self.order.append(_COPY_NO)
        self.rows = self._count_cuts_before(
            self.rows, F.when(hot.is_hot, sort_key.cast(self._place_type))
        )

    def before_slice(self, column: str) -> Column:
        """Return ``column`` from the group's last row before this slice, which is the boundary row itself."""
        if not self._cuts:
            return F.lit(None)
        boundary = F.get(self._literal(self._cuts), F.col(SLICE) - 1)
        return F.when(
            F.equal_null(boundary[self.hot.key], self.hot.key), boundary[column]
        )

    def of_key(self) -> Column:
        """Return an array of the slice numbers that may contain the current row's key."""
        if not self._cuts:
            return F.array(F.lit(0))
        boundaries = self._literal(self._cuts)
        key = F.col(self.hot.key)

        def count_boundaries(predicate: Callable[[Column], Column]) -> Column:
            return F.size(
                F.filter(boundaries, lambda boundary: predicate(boundary[self.hot.key]))
            )

        first_slice = count_boundaries(
            lambda boundary_key: (boundary_key < key)
            | (boundary_key.isNotNull() & key.isNull())
        )
        return F.when(
            self.hot.is_hot,
            F.sequence(first_slice, first_slice + count_boundaries(key.eqNullSafe)),
        ).otherwise(F.array(F.lit(0)))

    def restore(self, df: DataFrame, row_number_columns: Sequence[str]) -> DataFrame:
        """Expand collapsed duplicates across all partitions, incrementing ``row_number_columns`` for each copy."""
        if _COPY_NO in self.order:
            chunk_size = min(self.hot.slice_rows, _MAX_COPIES_PER_ARRAY)
            expanded_df = (
                df.filter(f"{COPIES} > 1")
                .selectExpr(
                    "*", f"explode(sequence(0, {COPIES} - 1, {chunk_size})) AS _first"
                )
                .repartition(get_shuffle_partitions(df.sparkSession), SLICE, "_first")
                .selectExpr(
                    "*",
                    f"explode(sequence(_first, least(_first + {chunk_size}, {COPIES}) - 1)) AS _offset",
                )
                .withColumns(
                    {
                        name: F.col(name) + F.col("_offset")
                        for name in row_number_columns
                    }
                )
            )
            df = df.filter(f"{COPIES} = 1").unionByName(
                expanded_df.drop("_first", "_offset")
            )
        return df.drop(SLICE, COPIES, _COPY_NO)

    def _sample_cuts(
        self, df: DataFrame, sort_key: Column
    ) -> tuple[list[str], list[int]]:
        """Return the sorted boundaries (each slice's last row) and the hashes of rows selected more than once."""
        sample_df, samples_per_slice = sample_slices(
            df.filter(self.hot.is_hot), self.hot.slice_rows
        )
        boundaries_df = (
            sample_df.select(
                self.hot.key, sort_key.alias("cut"), F.xxhash64("*").alias("hash")
            )
            .withColumn(
                "position",
                F.row_number().over(Window.partitionBy(self.hot.key).orderBy("cut")),
            )
            .filter(F.col("position") % samples_per_slice == 0)
            .agg(F.sort_array(F.collect_list(F.struct("cut", "hash"))).alias("cuts"))
            .select(F.inline("cuts"))
            .select(F.to_json("cut", _JSON_OPTIONS).alias("cut"), "hash")
        )
        boundary_counts = Counter(boundaries_df.collect())
        return [row.cut for row in boundary_counts], [
            row.hash for row, count in boundary_counts.items() if count > 1
        ]

    def _count_cuts_before(self, df: DataFrame, sort_key: Column) -> DataFrame:
        """Assign slice numbers by binary search over the boundaries, with one projection per search step."""
        df = df.withColumn("_place", sort_key)
        for level in reversed(range(len(self._cuts).bit_length())):
            midpoints = self._literal(self._cuts[2**level - 1 :: 2 ** (level + 1)])
            upper_half = F.when(F.get(midpoints, SLICE) < F.col("_place"), 1).otherwise(
                0
            )
            df = df.withColumn(SLICE, F.col(SLICE) * 2 + upper_half)
        return df.drop("_place")

    def _literal(self, boundaries: Sequence[str]) -> Column:
        return F.from_json(
            F.lit(f"[{','.join(boundaries)}]"),
            ArrayType(self._place_type),
            _JSON_OPTIONS,
        )


def _collapse_duplicates(df: DataFrame, duplicate_hashes: Sequence[int]) -> DataFrame:
    should_collapse = F.xxhash64("*").isin(list(duplicate_hashes))
    collapsed_df = (
        df.filter(should_collapse)
        .groupBy(*df.columns)
        .agg(F.count("*").alias(COPIES))
        .selectExpr(
            "*",
            f"explode(sequence(1, least({COPIES}, {_DISTINCT_COPIES}))) AS {_COPY_NO}",
        )
        .withColumn(
            COPIES,
            F.expr(
                f"IF({_COPY_NO} = {_DISTINCT_COPIES}, {COPIES} - {_COPY_NO} + 1, 1)"
            ),
        )
    )
    return (
        df.filter(~should_collapse)
        .withColumns({_COPY_NO: F.lit(1), COPIES: F.lit(1)})
        .unionByName(collapsed_df)
    )
