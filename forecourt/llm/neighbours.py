"""Approximate nearest neighbour search by inner product, using multi-index hashing of learned binary codes.

Vectors are partitioned into shards of bounded size, and queries into blocks. Each task indexes one shard's codes,
retrieves all candidates within a Hamming radius for each query in one block, and reranks them using the original
vectors. Codes capture direction but not magnitude, so each shard holds vectors with similar norms.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.arrays import pack_lists, unpack_lists
from forecourt.llm.frames import stored
from forecourt.llm.hamming import BinaryEncoder, MultiIndexHash

QUERIES_PER_BLOCK = 1024

_VALUES_PER_SHARD = 4_000_000
# Maximum ratio between norms in the same band. The full range of doubles spans about 15,000 bands.
_NORM_RATIO = 1.1

_CandidateSelector = Callable[[pa.Table, np.ndarray], Iterable[np.ndarray]]
"""Takes a shard and the query vectors, and returns the shard row indices to score for each query."""


@dataclass(frozen=True)
class VectorIndex:
    """Index of all valid vectors with their binary codes and shard ids, materialized in shared storage.

    Rows and queries are skipped if the id is null, or if the vector is null, empty, all zeros, or contains a null
    or non-finite value. Shorter vectors are zero-padded. Duplicate rows count as separate neighbours, duplicate
    queries are deduplicated, and different queries with the same id share one ranking. Other columns are ignored.
    A search returns an empty result if there are no rows or no queries.
    """

    rows: DataFrame
    coder: BinaryEncoder
    shards: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        bits: int = 128,
        sample_rows: int = 10_000,
        shard_rows: int = 32_768,
    ) -> Self:
        """Index ``vectors`` (vec_id, embedding), fitting the encoder on a sample of at most ``sample_rows`` rows."""
        valid_vectors = _filter_valid_vectors(vectors)
        count, dimension = valid_vectors.agg(
            F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))
        ).first()
        sample_key = F.pmod(F.xxhash64("vec_id"), F.lit(count + 1))
        sample = (
            valid_vectors.filter(sample_key <= sample_rows)
            .orderBy(sample_key, "embedding")
            .limit(sample_rows)
            .toArrow()
        )
        unit_vectors = (
            _normalize_vectors(_to_matrix(sample["embedding"], dimension))[0]
            if len(sample)
            else np.ones((1, dimension))
        )
        encoder = BinaryEncoder.fit(unit_vectors, bits)

        def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                unit_vectors, log_norms = _normalize_vectors(
                    _to_matrix(batch["embedding"], dimension)
                )
                codes = pack_lists(
                    encoder.encode(unit_vectors).ravel(),
                    np.arange(len(batch) + 1) * (bits // 64),
                )
                bands = np.round(log_norms / math.log(_NORM_RATIO)).astype(np.int64)
                yield batch.append_column("code", codes).append_column(
                    "band", pa.array(bands)
                )

        encoded = stored(
            valid_vectors.mapInArrow(
                encode,
                "vec_id bigint, embedding array<double>, code binary, band bigint",
            )
        )
        shard_capacity = max(1, min(shard_rows, _VALUES_PER_SHARD // dimension))
        layout = []
        n_shards = 0
        for band, band_size in sorted(encoded.groupBy("band").count().collect()):
            layout.append((band, n_shards, math.ceil(band_size / shard_capacity)))
            n_shards += layout[-1][-1]
        bands = F.broadcast(
            vectors.sparkSession.createDataFrame(
                layout, "band bigint, first bigint, parts bigint"
            )
        )
        shard = F.col("first") + F.pmod(F.xxhash64("vec_id"), "parts")
        return cls(
            encoded.join(bands, "band").select(
                "vec_id", "embedding", "code", shard.alias("shard")
            ),
            encoder,
            n_shards,
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        candidate_factor: float = 3.0,
        min_radius: int = 0,
    ) -> DataFrame:
        """Find ``k`` approximate nearest neighbours for each of ``queries`` (vec_id, embedding), excluding its own id.

        Returns query_id, rank (1-based), vec_id and score (the exact inner product), breaking ties by smaller vec_id.
        For a shard of n rows, the Hamming radius expands from ``min_radius`` until it covers
        candidate_factor * sqrt(k * n) codes and at least k rows with other ids. All candidates within that radius
        are reranked, with no upper limit.
        """
        encoder = self.coder

        def select_candidates(
            shard: pa.Table, query_vectors: np.ndarray
        ) -> Iterable[np.ndarray]:
            index = MultiIndexHash(
                unpack_lists(shard["code"], np.uint64)[0].reshape(len(shard), -1)
            )
            max_self_matches = pc.max(
                pc.value_counts(shard["vec_id"]).field("counts")
            ).as_py()
            min_candidates = max(
                k + max_self_matches,
                math.ceil(candidate_factor * math.sqrt(k * len(shard))),
            )
            return (
                index.within(code, min_radius, min_candidates)
                for code in encoder.encode(_normalize_vectors(query_vectors)[0])
            )

        return self._rerank(queries, k, select_candidates)

    def scan(self, queries: DataFrame, k: int = 20) -> DataFrame:
        """Find the exact nearest neighbours by brute force, in the same format as ``search``."""
        return self._rerank(
            queries,
            k,
            lambda shard, query_vectors: [np.arange(len(shard))] * len(query_vectors),
        )

    def _rerank(
        self, queries: DataFrame, k: int, select_candidates: _CandidateSelector
    ) -> DataFrame:
        dimension = len(self.coder.centre)
        schema = pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        )

        def rerank(shard: pa.Table, block: pa.Table) -> pa.Table:
            if not len(shard) or not len(block):
                return schema.empty_table()
            ids, results = shard["vec_id"].to_numpy(), []
            vectors = _to_matrix(shard["embedding"], dimension)
            query_vectors = _to_matrix(block["embedding"], dimension)
            for query_id, query, rows in zip(
                block["vec_id"].to_numpy(),
                query_vectors,
                select_candidates(shard, query_vectors),
            ):
                rows = rows[ids[rows] != query_id]
                scores = (vectors.take(rows, axis=0) * query).sum(axis=1)
                top_k = np.lexsort((ids[rows], -scores))[:k]
                results.append(
                    (np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k])
                )
            return pa.table(
                [np.concatenate(column) for column in zip(*results)], schema=schema
            )

        valid_queries = stored(_filter_valid_vectors(queries).distinct())
        n_blocks = valid_queries.count() // QUERIES_PER_BLOCK + 1
        shards = self.rows.selectExpr(
            "*", f"explode(sequence(0L, {n_blocks - 1})) AS block"
        )
        valid_queries = valid_queries.selectExpr(
            "*",
            f"pmod(xxhash64(vec_id), {n_blocks}) AS block",
            f"explode(sequence(0L, {self.shards - 1})) AS shard",
        )
        cogrouped = shards.groupBy("shard", "block").cogroup(
            valid_queries.groupBy("shard", "block")
        )
        scored = cogrouped.applyInArrow(
            rerank, "query_id bigint, vec_id bigint, score double"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return scored.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            F.col("rank") <= k
        )


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours (from ``VectorIndex.scan``) retrieved, or 1 if there are none."""
    total = exact.count()
    return (
        exact.join(approximate, ["query_id", "vec_id"], "semi").count() / total
        if total
        else 1.0
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    # Spark treats NaN as greater than infinity, so this also rejects NaN.
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    return typed.filter(
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Stack vectors, zero-padded or truncated to ``dimension``. Extra query dimensions would only multiply zeros."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    return matrix[:, :dimension]


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and log norms, rescaling first to avoid overflow."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True, initial=math.ulp(0))
    norms = np.maximum(np.linalg.norm(vectors / max_abs, axis=1, keepdims=True), 1)
    return vectors / max_abs / norms, (np.log(max_abs) + np.log(norms)).ravel()
