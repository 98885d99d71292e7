"""Column expressions for strings and arrays. Each runs in roughly O(n log n) or better on a row of n elements."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_CHARS = r"\x20\x09-\x0D"
"""ASCII whitespace, for use inside a regex character class."""


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would re-evaluate it at each use in an array lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Return 0 for null."""
    return F.regexp_count(
        F.coalesce(text, F.lit("")), F.lit(f"[^{WHITESPACE_CHARS}]+")
    ).cast("bigint")


def prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an array, doubling the stride in each pass."""

    def scan_step(sums: Column, stride: Column) -> Column:
        return F.transform(
            sums,
            lambda value, position: value
            + F.coalesce(F.get(sums, position - stride), F.lit(0)),
        )

    return let(
        numbers,
        lambda values: F.aggregate(_powers_of_two(F.size(values)), values, scan_step),
    )


def sorted_contains(sorted_array: Column, value: Column) -> Column:
    """Check whether a sorted array contains a value using binary search. Return false for a null array."""

    def binary_search(target: Column) -> Column:
        def advance(position: Column, step: Column) -> Column:
            return F.when(
                F.get(sorted_array, position + step) <= target, position + step
            ).otherwise(position)

        return (
            F.get(
                sorted_array,
                F.aggregate(
                    F.reverse(_powers_of_two(F.size(sorted_array))), F.lit(0), advance
                ),
            )
            == target
        )

    return F.coalesce(let(value, binary_search), F.lit(False))


def find_pattern_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    Each match is a struct of ``start`` and exclusive ``end`` (zero-based code point offsets) and the matched ``value``.
    """

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = prefix_sums(
            F.zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value))
        )
        return F.when(
            F.size(values) > 0, F.zip_with(values, ends, build_match)
        ).otherwise(F.array())

    def build_match(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _powers_of_two(limit: Column) -> Column:
    """Return 1, 2, 4, ... with enough terms to sum to at least ``limit``."""
    exponents = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(limit, F.lit(1)))))
    return F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))
