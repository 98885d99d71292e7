"""Literals for nested data types."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_literal(value: Any, data_type: str) -> Column:
    """Encode a list or dict as a single literal. ``F.lit`` would build an expression for every element."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)
