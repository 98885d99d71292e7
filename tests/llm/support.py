"""Small synthetic corpora and reference implementations for testing the operators."""

import random
import re
import string

from pyspark.sql import functions as F

from tests.support import make_df

EDGE_CASE_TEXTS = [None, "", " \t\n\x0b\x0c\r", "x", "12 34", "Ünï 😀 İ ß 字", "a\x00b"]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_CONFLICTING_COLUMNS = [
    "row",
    "key",
    "size",
    "site",
    "range",
    "chunk",
    "count",
    "guess",
    "lines",
    "shard",
    "Score",
    "odd.na`me",
]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def random_text(seed, length, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(length))


def documents(spark, texts, partitions=3):
    """Create a (doc_id, text) DataFrame with IDs starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts)).repartition(
        partitions
    )


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with the operators' internal columns."""
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in [*_CONFLICTING_COLUMNS, *names])
    )
