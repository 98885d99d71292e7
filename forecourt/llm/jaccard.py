"""Exact similarity self-join of documents, using the Jaccard similarity of their word shingles.

1. Count shingles across the corpus and prune documents with too many unique shingles to reach the threshold.
2. Deduplicate identical shingle sets and compute PartEnum signatures for each distinct set.
3. Treat sets that share a signature as candidates. To avoid materializing pairs, partition connected candidates
   into blocks of bounded size and route each set once to every block that contains one of its candidates.
4. Verify each block pair exactly within a task, emitting one row per set rather than one per link.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit fingerprints.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    lengths_to_offsets,
    get_parent_indices,
    pack_lists,
    unpack_lists,
)
from forecourt.llm.components import connected_components, find_component_roots
from forecourt.llm.frames import (
    compress_batch,
    decompress_batch,
    join_totals,
    stored,
    iter_text_chunks,
    unwrap_rows,
    wrap_rows,
)
from forecourt.llm.partenum import signatures
from forecourt.llm.tallies import (
    CorpusCountsFn,
    map_with_corpus_counts,
    materialize_numbered_chunks,
)
from forecourt.llm.words import build_shingle_sets, tokenize_whitespace

# A set uses one unit of block capacity per this many shingles, which bounds memory per block.
_SHINGLES_PER_PLACE = 1024
_SHINGLES_PER_PRODUCT = 4096

_CHUNK_SCHEMA = "documents array<struct<doc_id bigint, n_shingles bigint, fingerprint binary>>, texts binary, n_keys bigint"
_LINKABLE_SCHEMA = "fingerprint binary, doc_id bigint, size bigint, shingles binary, frequencies binary"
_SET_SCHEMA = "fingerprint binary, doc_id bigint, copies bigint, size bigint, shingles binary, signatures array<bigint>"
_LINK_SCHEMA = "set_no bigint, root bigint, links bigint"


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    count_links: bool = True,
    block_sets: int = 512,
) -> DataFrame:
    """Link rows of ``docs`` (doc_id, text) whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Its shingle set contains the distinct n-grams of
    ``width`` words; a shorter text forms a single shingle. Returns each row's doc_id, ``n_shingles``,
    ``component_id`` (the smallest id in its connected component) and ``n_links`` (the number of other rows
    directly linked to it). There are no false negatives, and the threshold is inclusive.

    Counting links requires pairwise block comparisons within each near-duplicate cluster. With
    ``count_links=False``, ``n_links`` is omitted and a cluster's connected core needs only a single pass.

    Null or blank text has no shingles and no links. Rows with null or duplicate ids are included, and each
    produces an output row; ``component_id`` is null only if all ids in the component are null. Other columns are
    ignored, and empty input returns an empty result.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the width at least 1"
        )
    similarity = _Similarity(Fraction(threshold).limit_denominator(10_000), width)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    chunks = materialize_numbered_chunks(
        texts.mapInArrow(similarity.encode, _CHUNK_SCHEMA)
    )
    sets = _deduplicate_sets(chunks, similarity)
    links = _find_links(sets, similarity, block_sets, count_links)
    documents = chunks.select(F.inline("documents")).join(
        _assign_components(sets, links), "fingerprint", "left"
    )
    result = documents.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_join`` component, preserving all columns.

    Rows with the same id, including null, are kept or dropped together, then deduplicated by id and text.
    """
    components = jaccard_join(docs, threshold, width, count_links=False)
    join_key = F.coalesce(F.col("doc_id").cast("bigint").cast("string"), F.lit(""))
    canonical_keys = components.filter(
        F.col("doc_id").eqNullSafe(F.col("component_id"))
    ).select(join_key.alias("key"))
    canonical_docs = wrap_rows(docs, key=join_key, content=F.xxhash64("text")).join(
        canonical_keys, "key", "semi"
    )
    return unwrap_rows(canonical_docs.dropDuplicates(["key", "content"]))


def _deduplicate_sets(chunks: DataFrame, similarity: "_Similarity") -> DataFrame:
    """Return distinct sets that have duplicates or potential links, each with a ``set_no`` and its smallest doc_id."""
    linkable = map_with_corpus_counts(
        chunks,
        similarity.count,
        similarity.linkable,
        _LINKABLE_SCHEMA,
        counts_per_key=1,
        key_bytes=4,
    )
    distinct = linkable.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        *(F.first(name).alias(name) for name in ("size", "shingles", "frequencies")),
    )
    return stored(
        distinct.mapInArrow(similarity.sign, _SET_SCHEMA).withColumn(
            "set_no", F.monotonically_increasing_id()
        )
    )


def _find_links(
    sets: DataFrame, similarity: "_Similarity", block_sets: int, count_links: bool
) -> DataFrame:
    """Return rows of ``set_no``, a ``root`` set it is connected to, and a partial count of its ``links``."""
    members = _bucket_by_signature(sets)
    groups = connected_components(members.select("set_no", "first")).toDF(
        "set_no", "group"
    )
    set_weights = sets.select(
        "set_no", F.ceil(F.col("size") / _SHINGLES_PER_PLACE).alias("places")
    )
    assignments = _assign_blocks(
        groups.join(set_weights, "set_no").withColumn("in_core", F.lit(False)),
        block_sets,
    )
    if count_links or assignments.filter(F.col("blocks") > 1).isEmpty():
        return _verify(
            _route_to_candidate_blocks(members, assignments), sets, similarity
        )
    core_sets = _find_core_sets(members, assignments, sets, similarity)
    flagged = (
        assignments.drop("blocks")
        .join(core_sets, "set_no", "left")
        .withColumn("in_core", F.isnotnull("root"))
    )
    return _verify(
        _route_to_candidate_blocks(members, _assign_blocks(flagged, block_sets)),
        sets,
        similarity,
    ).unionByName(core_sets)


def _bucket_by_signature(sets: DataFrame) -> DataFrame:
    """Group sets by shared signature. Signatures with identical members are merged into one ``bucket``."""
    postings = sets.select("set_no", F.explode("signatures").alias("signature"))
    buckets = postings.groupBy("signature").agg(
        F.count("*").alias("members"),
        F.min("set_no").alias("first"),
        F.bit_xor(F.xxhash64("set_no")).alias("bucket"),
    )
    shared_buckets = stored(buckets.filter(F.col("members") > 1))
    return stored(
        postings.join(shared_buckets, "signature").drop("signature").distinct()
    )


def _assign_blocks(candidates: DataFrame, block_sets: int) -> DataFrame:
    """Hash-partition each group into the required number of ``blocks``. Core sets get negative ``block`` ids."""
    block_counts = candidates.groupBy("group", "in_core").agg(
        F.ceil(F.sum("places") / block_sets).alias("blocks")
    )
    block_index = F.pmod(F.xxhash64("set_no"), "blocks")
    block_id = F.when(F.col("in_core"), -1 - block_index).otherwise(block_index)
    return stored(
        join_totals(candidates, block_counts, "group", "in_core").withColumn(
            "block", block_id
        )
    )


def _route_to_candidate_blocks(members: DataFrame, assignments: DataFrame) -> DataFrame:
    """Route each set to every block it shares a bucket with, skipping core-to-core comparisons.

    Core blocks are filtered out before the join, so core sets never carry a list that grows with the core's size.
    """
    member_blocks = members.select("set_no", "bucket").join(assignments, "set_no")
    buckets = member_blocks.groupBy("bucket").agg(F.collect_set("block").alias("reach"))
    eligible_blocks = F.filter("reach", lambda block: (block >= 0) | ~F.col("in_core"))
    targets = buckets.withColumn("in_core", F.explode(F.lit([False, True]))).withColumn(
        "reach", eligible_blocks
    )
    distinct_targets = F.array_distinct(F.flatten(F.collect_set("reach"))).alias(
        "reach"
    )
    routes = (
        join_totals(member_blocks, targets, "bucket", "in_core")
        .groupBy("set_no", "group", "block")
        .agg(distinct_targets)
    )
    return routes.selectExpr(
        "set_no", "group", "block", "explode(reach) AS other", "false AS is_anchor"
    )


def _find_core_sets(
    members: DataFrame,
    assignments: DataFrame,
    sets: DataFrame,
    similarity: "_Similarity",
) -> DataFrame:
    """In multi-block groups, find sets connected within their own block to the group's anchor (most central set)."""
    multi_block_sets = assignments.filter(F.col("blocks") > 1).select(
        "set_no", "group", "blocks", "block"
    )
    centrality = members.groupBy("set_no").agg(F.sum("members").alias("centrality"))
    most_central = F.max_by("set_no", F.struct("centrality", "set_no")).alias("set_no")
    anchors = stored(
        multi_block_sets.join(centrality, "set_no")
        .groupBy("group", "blocks")
        .agg(most_central)
    )
    anchor_replicas = anchors.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    routes = multi_block_sets.withColumn("is_anchor", F.lit(False)).unionByName(
        anchor_replicas.withColumn("is_anchor", F.lit(True))
    )
    links = _verify(routes.withColumn("other", F.col("block")), sets, similarity)
    core_sets = links.join(
        anchors.select(F.col("set_no").alias("root")), "root", "semi"
    )
    return core_sets.select(
        "set_no", "root", F.lit(0).cast("bigint").alias("links")
    ).distinct()


def _verify(routes: DataFrame, sets: DataFrame, similarity: "_Similarity") -> DataFrame:
    def verify_block_pair(block_pair: pa.Table) -> pa.Table:
        return similarity.verify(block_pair)

    routed_sets = routes.join(
        sets.select("set_no", "copies", "size", "shingles"), "set_no"
    )
    block_pairs = routed_sets.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )
    return stored(
        block_pairs.groupBy("group", "low", "high").applyInArrow(
            verify_block_pair, _LINK_SCHEMA
        )
    )


def _assign_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Compute ``component_id`` and ``n_links`` for each document fingerprint."""
    components = connected_components(links.select("set_no", "root")).toDF(
        "set_no", "component"
    )
    degrees = links.groupBy("set_no").agg(F.sum("links").alias("links"))
    labelled = stored(
        sets.join(components.join(degrees, "set_no"), "set_no", "left").select(
            "fingerprint",
            "doc_id",
            F.coalesce("component", "set_no").alias("component"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_totals(labelled, component_ids, "component").select(
        "fingerprint", "component_id", "n_links"
    )


@dataclass(frozen=True)
class _Similarity:
    """Executor-side steps of the similarity join."""

    threshold: Fraction
    width: int

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one row per chunk, storing compressed text because it is a third the size of the shingles."""
        for chunk in iter_text_chunks(batches):
            shingles, offsets = build_shingle_sets(
                tokenize_whitespace(chunk["text"]), self.width
            )
            fields = [
                chunk["doc_id"],
                np.diff(offsets),
                _compute_fingerprints(shingles, offsets),
            ]
            documents = pa.StructArray.from_arrays(
                fields, ["doc_id", "n_shingles", "fingerprint"]
            )
            document_list = pa.ListArray.from_arrays([0, len(chunk)], documents)
            texts = compress_batch(chunk.select(["text"]))
            yield pa.record_batch(
                {
                    "documents": document_list,
                    "texts": [texts],
                    "n_keys": [len(shingles)],
                }
            )

    def count(self, chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        distinct, counts = np.unique(self._sets(chunk)[0], return_counts=True)
        return distinct, counts[:, None]

    def linkable(self, chunk: pa.Table, corpus_counts: CorpusCountsFn) -> pa.Table:
        """Return documents with enough shared shingles to reach the threshold, keeping only those shingles.

        Corpus counts are never underestimated, and an overestimate only admits extra candidates.
        """
        shingles, offsets = self._sets(chunk)
        distinct, inverse = np.unique(shingles, return_inverse=True)
        frequencies = corpus_counts(distinct)[inverse, 0]
        is_shared = frequencies > 1
        sizes = np.diff(offsets)
        shared_offsets = lengths_to_offsets(is_shared)[offsets]
        documents = chunk["documents"][0].values
        columns = {
            name: documents.field(name) for name in ("fingerprint", "doc_id")
        } | {
            "size": sizes,
            "shingles": pack_lists(shingles[is_shared], shared_offsets),
            "frequencies": pack_lists(frequencies[is_shared], shared_offsets),
        }
        return pa.table(columns).filter(
            (sizes > 0) & self._reaches(np.diff(shared_offsets), sizes)
        )

    def sign(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Drop shingles found only in a set's exact duplicates, then compute signatures from the rest."""
        for batch in iter_text_chunks(batches, "shingles"):
            shingles, offsets = unpack_lists(batch["shingles"], np.uint64)
            counts = unpack_lists(batch["frequencies"], np.int64)[0].astype(float)
            is_shared = counts > batch["copies"].to_numpy()[get_parent_indices(offsets)]
            shingles, counts, offsets = (
                shingles[is_shared],
                counts[is_shared],
                lengths_to_offsets(is_shared)[offsets],
            )
            set_signatures = [
                signatures(
                    shingles[start:end],
                    counts[start:end],
                    size - (end - start),
                    self.threshold,
                ).view(np.int64)
                for start, end, size in zip(
                    offsets.tolist(), offsets[1:].tolist(), batch["size"].to_pylist()
                )
            ]
            columns = {
                name: batch[name]
                for name in ("fingerprint", "doc_id", "copies", "size")
            }
            yield pa.record_batch(
                columns
                | {
                    "shingles": pack_lists(shingles, offsets),
                    "signatures": pa.array(set_signatures),
                }
            )

    def verify(self, block_pair: pa.Table) -> pa.Table:
        """Link similar sets across two blocks or within one. An anchor is always the root of its component."""
        block_pair = block_pair.sort_by(
            [("is_anchor", "descending"), ("set_no", "ascending")]
        )
        blocks, set_ids, sizes, copies = (
            block_pair[name].to_numpy()
            for name in ("block", "set_no", "size", "copies")
        )
        left = np.flatnonzero(blocks == blocks.min())
        right = np.flatnonzero(blocks == blocks.max())
        overlaps = _count_shared_shingles(
            *unpack_lists(block_pair["shingles"], np.uint64), left, right
        )
        rows, columns = np.nonzero(
            self._reaches(overlaps, sizes[left, None] + sizes[right] - overlaps)
        )
        src, dst = left[rows], right[columns]
        is_unique_pair = (src < dst) | (blocks[src] != blocks[dst])
        src = src[is_unique_pair]
        dst = dst[is_unique_pair]
        degrees = (
            np.bincount(src, copies[dst], len(sizes))
            + np.bincount(dst, copies[src], len(sizes))
        ).astype(np.int64)
        roots = set_ids[find_component_roots(len(sizes), src, dst)]
        return pa.table(
            {
                "set_no": set_ids[degrees > 0],
                "root": roots[degrees > 0],
                "links": degrees[degrees > 0],
            }
        )

    def _sets(self, chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return build_shingle_sets(
            tokenize_whitespace(decompress_batch(chunk["texts"][0])["text"]), self.width
        )

    def _reaches(self, overlap: np.ndarray, union: np.ndarray) -> np.ndarray:
        return overlap * self.threshold.denominator >= union * self.threshold.numerator


def _compute_fingerprints(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    sets = np.split(shingles, offsets[1:-1])
    return pa.array(
        [xxhash.xxh3_128_digest(hashes) if len(hashes) else None for hashes in sets],
        pa.binary(),
    )


def _count_shared_shingles(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute left-right intersection sizes by multiplying membership matrices. Not valid for self-pairs."""
    _, inverse, set_counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = set_counts[inverse] > 1
    rows = get_parent_indices(offsets)[is_shared]
    columns = lengths_to_offsets(set_counts > 1)[inverse[is_shared]]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    n_shared = np.count_nonzero(set_counts > 1)
    for start in range(0, n_shared, _SHINGLES_PER_PRODUCT):
        membership = np.zeros(
            (len(offsets) - 1, min(_SHINGLES_PER_PRODUCT, n_shared - start)), np.float32
        )
        in_slice = (columns >= start) & (columns < start + _SHINGLES_PER_PRODUCT)
        membership[rows[in_slice], columns[in_slice] - start] = 1
        overlaps += (membership[left] @ membership[right].T).astype(np.int64)
    return overlaps
