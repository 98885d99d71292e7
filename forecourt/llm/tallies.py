"""Compute corpus-wide counts for each chunk's keys, such as n-grams.

The counts are too large to broadcast, and one row per key is several times the size of the text. Instead, each chunk
pre-aggregates its keys and sends them as packed requests to the shards that own them. Each shard sums the counts and
responds in request order, so responses don't need to include the keys.

The numbers of chunks and shards both grow with the corpus. In a direct all-to-all shuffle, messages would shrink to
single keys, and a hot key present in every document would send its shard a message from every chunk. Keys are
therefore shuffled over enough hops to bound each receiver's fan-in: a relay partially aggregates a subset of the keys
for a group of senders and forwards requests on their behalf.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import mix64, pack_lists, is_run_start, unpack_lists
from forecourt.llm.frames import stored
from forecourt.operators.skew import SLICES_PER_PARTITION, get_shuffle_partitions

LocalCountsFn = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
"""Returns a chunk's distinct 64-bit keys and a matrix with one row of counts per key."""

CorpusCountsFn = Callable[[np.ndarray], np.ndarray]
"""Takes the keys from ``LocalCountsFn``, in the same order, and returns their counts summed over all chunks."""

KEYS_PER_SHARD = 1_000_000

KEYS_PER_MESSAGE = 256
"""Minimum average number of keys per message when adding shards to increase parallelism."""

MAX_SENDERS = 16_384
"""Approximate maximum fan-in per receiver. Above this, addressing overhead would dominate a chunk's messages."""

# Counts are encoded as one byte. This sentinel means that the actual count is stored in ``large``.
_COUNT_OVERFLOW_MARKER = 255
_FULL_KEY_BYTES = 8

_RESPONSE_SCHEMA = "sender bigint, receiver bigint, small binary, large binary"
_REQUEST_SCHEMA = f"{_RESPONSE_SCHEMA}, keys binary"


def materialize_numbered_chunks(chunks: DataFrame) -> DataFrame:
    """Add a unique ``chunk`` id and materialize the rows, so retried tasks see the same chunks that were counted.

    Each row is one chunk, and its ``n_keys`` is an upper bound on its number of distinct keys.
    """
    return stored(chunks.withColumn("chunk", F.monotonically_increasing_id()))


def map_with_corpus_counts(
    chunks: DataFrame,
    local_counts_fn: LocalCountsFn,
    map_fn: Callable[[pa.Table, CorpusCountsFn], pa.Table],
    schema: str,
    *,
    counts_per_key: int,
    key_bytes: int,
) -> DataFrame:
    """Aggregate key counts across all chunks, then map each chunk and its corpus counts to rows of ``schema``.

    ``chunks`` must come from ``materialize_numbered_chunks``. Both callbacks receive a chunk as a single-row table.
    Keys in the same shard whose lowest ``key_bytes`` bytes collide are counted as one key.
    """
    n_chunks, n_keys = chunks.agg(F.count("*"), F.sum("n_keys")).first()
    *relays, last = plan_shuffle_hops(
        n_chunks,
        compute_shard_count(
            n_chunks, n_keys or 0, get_shuffle_partitions(chunks.sparkSession)
        ),
    )
    # Relays need untruncated keys to route them to the next hop.
    hops = [
        *(_Hop(*layout, counts_per_key, _FULL_KEY_BYTES) for layout in relays),
        _Hop(*last, counts_per_key, key_bytes),
    ]

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, chunk_id in enumerate(batch["chunk"]):
                yield hops[0].questions(
                    chunk_id, *local_counts_fn(pa.table(batch.slice(row, 1)))
                )

    def map_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        return map_fn(chunk, lambda chunk_keys: hops[0].totals(chunk_keys, responses))

    responses = _resolve_count_requests(
        chunks.mapInArrow(build_requests, _REQUEST_SCHEMA), *hops
    )
    return (
        chunks.groupBy("chunk")
        .cogroup(responses.groupBy("sender"))
        .applyInArrow(map_chunk, schema)
    )


def compute_shard_count(chunks: int, keys: int, partitions: int) -> int:
    """Return enough shards for each to fit in a task, adding more to fill all partitions if message sizes allow."""
    max_efficient_shards = keys // (max(chunks, 1) * KEYS_PER_MESSAGE)
    return max(
        keys // KEYS_PER_SHARD + 1,
        min(SLICES_PER_PARTITION * partitions, max_efficient_shards),
    )


def plan_shuffle_hops(chunks: int, shards: int) -> list[tuple[int, int]]:
    """Return the number of sender groups and key shards for each shuffle hop.

    Every hop merges groups and splits shards by the same factors, ending with one group and at least ``shards`` shards.
    """
    n_hops = next(n_hops for n_hops in count(1) if MAX_SENDERS**n_hops >= chunks)
    fan_in, fan_out = (math.ceil(total ** (1 / n_hops)) for total in (chunks, shards))
    return [(fan_in ** (n_hops - hop), fan_out**hop) for hop in range(1, n_hops + 1)]


def _resolve_count_requests(
    requests_df: DataFrame, hop: "_Hop", *next_hops: "_Hop"
) -> DataFrame:
    """Return the responses to a hop's count requests. Its receivers act as relays if there are ``next_hops``."""

    def build_responses(requests: pa.Table) -> pa.Table:
        key_indices = (
            pa.array(hop.keys(requests)).dictionary_encode().indices.to_numpy()
        )
        return hop.answers(requests, hop.sums(requests, key_indices)[key_indices])

    # Relays sort their keys so that requests and responses use the same order, regardless of message arrival order.
    def forward_requests(requests: pa.Table) -> pa.Table:
        keys, key_indices = np.unique(hop.keys(requests), return_inverse=True)
        return pa.table(
            next_hops[0].questions(
                requests["receiver"][0], keys, hop.sums(requests, key_indices)
            )
        )

    def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        keys, key_indices = np.unique(hop.keys(requests), return_inverse=True)
        return hop.answers(requests, next_hops[0].totals(keys, responses)[key_indices])

    by_receiver = requests_df.groupBy("receiver")
    if not next_hops:
        return by_receiver.applyInArrow(build_responses, _RESPONSE_SCHEMA)
    responses = _resolve_count_requests(
        by_receiver.applyInArrow(forward_requests, _REQUEST_SCHEMA), *next_hops
    )
    return by_receiver.cogroup(responses.groupBy("sender")).applyInArrow(
        relay_responses, _RESPONSE_SCHEMA
    )


@dataclass(frozen=True)
class _Hop:
    """Message encoding and routing for one shuffle hop, with one receiver per (sender group, key shard) pair."""

    groups: int
    shards: int
    counts_per_key: int
    key_bytes: int

    def questions(
        self, sender: pa.Scalar, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        order, shards = self._by_shard(keys)
        starts = np.flatnonzero(is_run_start(shards))
        offsets = np.append(starts, len(keys))
        group = mix64(np.array([sender.as_py()])).item() % self.groups
        receivers = shards[starts].astype(np.int64) * self.groups + group
        address = {"sender": pa.repeat(sender, len(starts)), "receiver": receivers}
        truncated_keys = (
            keys[order]
            .astype("<u8")
            .view(np.uint8)
            .reshape(-1, _FULL_KEY_BYTES)[:, : self.key_bytes]
        )
        packed_keys = {
            "keys": pack_lists(truncated_keys.ravel(), offsets * self.key_bytes)
        }
        return pa.record_batch(
            address | self._pack_counts(counts[order], offsets) | packed_keys
        )

    def keys(self, requests: pa.Table) -> np.ndarray:
        truncated_keys = unpack_lists(requests["keys"], np.uint8)[0].reshape(
            -1, self.key_bytes
        )
        return (
            np.pad(truncated_keys, [(0, 0), (0, _FULL_KEY_BYTES - self.key_bytes)])
            .ravel()
            .view("<u8")
        )

    def sums(self, requests: pa.Table, key_indices: np.ndarray) -> np.ndarray:
        """Sum the counts into one row per distinct key. ``key_indices`` maps each requested key to its row."""
        return np.column_stack(
            [
                np.bincount(key_indices, counts).astype(np.int64)
                for counts in self._counts(requests).T
            ]
        )

    def answers(self, requests: pa.Table, totals: np.ndarray) -> pa.Table:
        address = {"sender": requests["sender"], "receiver": requests["receiver"]}
        return pa.table(
            address
            | self._pack_counts(
                totals, unpack_lists(requests["keys"], np.uint8)[1] // self.key_bytes
            )
        )

    def totals(self, keys: np.ndarray, responses: pa.Table) -> np.ndarray:
        totals = np.empty((len(keys), self.counts_per_key), np.int64)
        if len(keys):
            totals[self._by_shard(keys)[0]] = self._counts(
                responses.sort_by("receiver")
            )
        return totals

    def _by_shard(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shards = (mix64(keys) % self.shards).astype(np.min_scalar_type(self.shards))
        order = np.argsort(shards, kind="stable")
        return order, shards[order]

    def _pack_counts(
        self, counts: np.ndarray, offsets: np.ndarray
    ) -> dict[str, pa.Array]:
        counts = counts.astype(np.int64, copy=False).ravel()
        offsets = offsets * self.counts_per_key
        overflow_indices = np.flatnonzero(counts >= _COUNT_OVERFLOW_MARKER)
        return {
            "small": pack_lists(
                np.minimum(counts, _COUNT_OVERFLOW_MARKER).astype(np.uint8), offsets
            ),
            "large": pack_lists(
                counts[overflow_indices], np.searchsorted(overflow_indices, offsets)
            ),
        }

    def _counts(self, messages: pa.Table) -> np.ndarray:
        counts = unpack_lists(messages["small"], np.uint8)[0].astype(np.int64)
        counts[counts == _COUNT_OVERFLOW_MARKER] = unpack_lists(
            messages["large"], np.int64
        )[0]
        return counts.reshape(-1, self.counts_per_key)
