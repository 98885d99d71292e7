import math

import numpy as np
import pytest

from forecourt.llm.hamming import BinaryEncoder, MultiIndexHash
from forecourt.llm.neighbours import VectorIndex, recall
from forecourt.llm.queries import nearest_embeddings
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def naive_neighbours(vectors, k=20):
    return [
        (query, rank, neighbour, -neg_score)
        for query in vectors
        if query % 20 == 0
        for rank, (neg_score, neighbour) in enumerate(
            sorted(
                (-np.dot(vectors[query], vectors[neighbour]), neighbour)
                for neighbour in vectors
                if neighbour != query
            )[:k],
            1,
        )
    ]


@pytest.mark.parametrize(
    "radius, at_least",
    [(0, 0), (7, 0), (8, 0), (55, 0), (128, 0), (0, 40), (60, 5), (0, 9999)],
)
def test_probing_retrieves_every_code_within_hamming_radius(radius, at_least):
    rng = np.random.default_rng(0)
    flipped_bits = rng.random((600, 128)) < np.linspace(0, 1, 600)[:, None]
    query = rng.integers(0, 2**63, 2).astype(np.uint64)
    distances = flipped_bits.sum(axis=1)
    effective_radius = max([radius, *np.sort(distances)[:at_least]])
    matches = MultiIndexHash(
        np.packbits(flipped_bits, axis=1).view(np.uint64) ^ query
    ).within(query, radius, at_least)
    assert sorted(matches) == np.flatnonzero(distances <= effective_radius).tolist()


def test_learned_rotation_reduces_quantization_error():
    rng = np.random.default_rng(0)
    sample = (
        rng.standard_normal((8, 64)).repeat(50, axis=0)
        + rng.standard_normal((400, 64)) * 0.1
    )
    encoder = BinaryEncoder.fit(sample, 64)
    assert np.allclose(encoder.planes.T @ encoder.planes, np.eye(64))
    assert (
        np.abs((sample - encoder.centre) @ encoder.planes).mean()
        > 1.1 * np.abs(sample - encoder.centre).mean()
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_sample_search_has_high_recall_and_exact_scores(spark, data_root, scale):
    vectors = dict(
        collect_rows(
            spark.read.parquet(f"{data_root}/{scale}/embeddings.parquet"),
            "vec_id",
            "embedding",
        )
    )
    actual = collect_rows(nearest_embeddings(spark, f"{data_root}/{scale}"))
    exact = naive_neighbours(vectors)
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in exact)
    assert all(
        math.isclose(score, np.dot(vectors[query], vectors[neighbour]))
        for query, _, neighbour, score in actual
    )
    assert len({row[::2] for row in actual} & {row[::2] for row in exact}) >= 0.9 * len(
        exact
    )


def test_recall_across_shards_with_unequal_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((3000, 24)) * rng.lognormal(0, 0.2, (3000, 1))
    matrix[::3] = matrix[0]
    vectors = make_df(spark, SCHEMA, enumerate(matrix.tolist()))
    index = VectorIndex.build(vectors, sample_rows=500, shard_rows=400)
    queries = vectors.filter("vec_id % 20 = 0")
    exact = index.scan(queries, k=5)
    assert_same_rows(
        collect_rows(exact), naive_neighbours(dict(enumerate(matrix)), k=5)
    )
    assert recall(index.search(queries, k=5), exact) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (3, [1.0, 0.0]),
        (2, [1.0]),
        (4, [-1e200, 0.0]),
        (None, [5.0, 5.0]),
    ]
    rows += [
        (5, [0.0, 3.0]),
        (5, [0.0, 3.0]),
        *((20 * i, vector) for i, vector in enumerate(invalid_vectors, 1)),
    ]
    vectors = with_conflicting_columns(make_df(spark, SCHEMA, rows), "code", "rank")
    index = VectorIndex.build(vectors)
    result = index.search(vectors.filter("vec_id % 20 = 0"))
    assert sorted(collect_rows(result)) == [
        (0, 1, 5, 6),
        (0, 2, 5, 6),
        (0, 3, 2, 1),
        (0, 4, 3, 1),
        (0, 5, 4, -1e200),
    ]
    assert (
        index.search(vectors.limit(0)).count()
        == VectorIndex.build(vectors.limit(0)).search(vectors).count()
        == 0
    )
