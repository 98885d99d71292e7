"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from forecourt.llm.arrays import lengths_to_offsets, is_run_start
from forecourt.session import materialize

CHUNK_BYTES = 2 * 1024 * 1024
"""Target size of the text a task processes at once. Documents are never split, so a chunk can exceed this size."""

_ROW_BYTES = 64
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared folder and let Spark clean up the shuffle files that are no longer needed."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def join_totals(df: DataFrame, totals: DataFrame, *keys: str) -> DataFrame:
    """Join ``df`` to an aggregate that covers all its keys, in a way that lets Spark split skewed partitions.

    Skew join handling needs both sides to come directly from a shuffle. A struct join key forces one for ``totals``.
    """
    join_key = {"keys": F.struct(*keys)}
    return (
        df.withColumns(join_key)
        .join(totals.withColumns(join_key).drop(*keys), "keys")
        .drop("keys")
    )


def wrap_rows(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions with temporary columns."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_cols.items())
    )


def unwrap_rows(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, which replace any columns of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        *(value.alias(name) for name, value in result_cols.items())
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of consecutive rows with about ``CHUNK_BYTES`` of data in ``column``."""
    for batch in batches:
        for chunk_slice in _compute_chunk_slices(batch[column]):
            yield batch[chunk_slice]


def compress_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize a batch to zstd-compressed Arrow IPC bytes, which more than halves its storage and shuffle size."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def decompress_batch(value: pa.BinaryScalar) -> pa.RecordBatch:
    """Deserialize a batch written by ``compress_batch``."""
    return pa.ipc.open_stream(value.as_py()).read_next_batch()


def map_text(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one chunk at a time. It must return one result per row."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array([], return_type),
                *(
                    func(texts[chunk_slice])
                    for chunk_slice in _compute_chunk_slices(texts)
                ),
            ]
        )

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF for each filter on its result.
    return F.arrow_udf(apply, from_arrow_type(return_type)).asNondeterministic()(
        F.make_valid_utf8(text.cast("string"))
    )


def _compute_chunk_slices(texts: pa.Array) -> list[slice]:
    starts = lengths_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    )[:-1]
    boundaries = np.flatnonzero(is_run_start(starts // CHUNK_BYTES)).tolist()
    return [slice(start, end) for start, end in pairwise([*boundaries, len(texts)])]
