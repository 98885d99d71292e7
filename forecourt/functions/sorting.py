"""Sort key expressions for use with ``max``, ``max_by`` and comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.schemas import quoted


def nulls_last_sort_key(
    columns: Sequence[str], aliases: Sequence[str] | None = None
) -> Column:
    """Build a struct that sorts by ``columns`` in ascending order with nulls last.

    The struct holds the column values under their original names, or under ``aliases`` if given.
    """
    pairs = zip(map(quoted, columns), map(quoted, aliases or columns))
    return F.expr(
        f"struct({', '.join(f'{column} IS NULL, {column} AS {alias}' for column, alias in pairs)})"
    )
