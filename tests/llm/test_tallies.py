import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm import tallies
from forecourt.llm.frames import CHUNK_BYTES
from forecourt.llm.tallies import (
    MAX_SENDERS,
    map_with_corpus_counts,
    materialize_numbered_chunks,
    plan_shuffle_hops,
    compute_shard_count,
)
from tests.support import make_df, collect_rows


@pytest.mark.parametrize(("max_senders", "hops"), [(MAX_SENDERS, 1), (6, 2), (3, 3)])
def test_chunks_receive_exact_corpus_counts_for_any_hop_count(
    spark, monkeypatch, max_senders, hops
):
    def count_chunk_keys(chunk):
        keys, counts = np.unique(
            chunk["keys"][0].values.to_numpy().view(np.uint64), return_counts=True
        )
        return keys, np.column_stack([counts, np.ones_like(counts)])

    def build_counts_table(chunk, lookup_corpus_counts):
        keys = count_chunk_keys(chunk)[0]
        key_counts, chunk_counts = lookup_corpus_counts(keys).T
        return pa.table(
            {"key": keys.view(np.int64), "uses": key_counts, "holders": chunk_counts}
        )

    rng = random.Random(0)
    corpus = [
        [],
        *(
            [7] * 300 + rng.choices(range(2000), k=rng.randrange(400))
            for _ in range(25)
        ),
    ]
    monkeypatch.setattr(tallies, "MAX_SENDERS", max_senders)
    monkeypatch.setattr(tallies, "KEYS_PER_MESSAGE", 1)
    assert len(plan_shuffle_hops(len(corpus), 32)) == hops
    chunks = materialize_numbered_chunks(
        make_df(
            spark,
            "keys array<bigint>, n_keys bigint",
            [(keys, len(keys)) for keys in corpus],
        )
    )
    schema = "key bigint, uses bigint, holders bigint"
    result_df = map_with_corpus_counts(
        chunks,
        count_chunk_keys,
        build_counts_table,
        schema,
        counts_per_key=2,
        key_bytes=5,
    )
    key_counts = Counter(key for keys in corpus for key in keys)
    chunk_counts = Counter(key for keys in corpus for key in set(keys))
    assert sorted(collect_rows(result_df)) == sorted(
        (key, key_counts[key], chunk_counts[key]) for key in chunk_counts.elements()
    )


@pytest.mark.parametrize("partitions", [8, 200, 5000])
def test_small_corpus_message_count_is_bounded_as_partitions_increase(partitions):
    num_keys = 20 * tallies.KEYS_PER_SHARD
    num_shards = compute_shard_count(
        chunks=partitions, keys=num_keys, partitions=partitions
    )
    assert num_shards > 20 and partitions * num_shards <= max(
        num_keys // tallies.KEYS_PER_MESSAGE, partitions * 21
    )


@pytest.mark.parametrize("corpus_bytes", [0, 10**6, 10**10, 10**12, 10**14, 10**16])
def test_shuffle_fan_in_and_fan_out_are_bounded_for_any_corpus_size(corpus_bytes):
    num_chunks = corpus_bytes // CHUNK_BYTES
    layouts = [(num_chunks, 1), *plan_shuffle_hops(num_chunks, shards=num_chunks + 1)]
    assert layouts[-1][0] == 1 and layouts[-1][1] > num_chunks
    for (groups, shards), (next_groups, next_shards) in pairwise(layouts):
        assert next_shards % shards == 0
        assert max(groups / next_groups, next_shards / shards) <= MAX_SENDERS
