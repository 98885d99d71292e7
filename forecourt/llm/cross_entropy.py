"""Score documents by how much better a target language model predicts them than a background model does.

This is the cross-entropy difference of Moore and Lewis (2010). The two n-gram models share the same
vocabulary, order and smoothing, and the background counts are scaled to the size of the target.

The vocabulary and counts both grow with the corpus, so they stay distributed. Each chunk of documents does two
distributed lookups: one for the vocabulary membership of its words, then one for its n-gram counts.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    mix64,
    lengths_to_offsets,
    get_parent_indices,
    unpack_lists,
)
from forecourt.llm.frames import (
    compress_batch,
    decompress_batch,
    stored,
    iter_text_chunks,
)
from forecourt.llm.tallies import (
    CorpusCountsFn,
    map_with_corpus_counts,
    materialize_numbered_chunks,
)
from forecourt.llm.words import tokenize_whitespace

# Special token IDs. Regular words use their 64-bit hash as the token ID.
_BOUNDARY, _UNKNOWN = 1, 2

# With a million keys per shard, this key width gives a collision rate of about one in a million.
_KEY_BYTES = 5

_CHUNK_SCHEMA = "documents binary, n_tokens bigint, n_keys bigint"
_VOCABULARY_MASK_SCHEMA = "chunk bigint, is_known binary, vocabulary_share double"
_SCORE_SCHEMA = "doc_id bigint, in_target boolean, n_tokens bigint, target_loss double, background_loss double, score double"


def score_cross_entropy_difference(
    docs: DataFrame,
    in_target: Column,
    order: int = 2,
    min_count: int = 2,
    prior: float = 500.0,
) -> DataFrame:
    """Score each row of ``docs`` (doc_id, text). A lower ``score`` means more similar to the target.

    The target model is trained on rows where ``in_target`` is true, and the background model on all rows.
    Scoring is leave-one-out: a document's own counts are excluded so that neither model memorises it.
    ``target_loss`` and ``background_loss`` are mean bits per token, and ``score`` is their difference.

    Tokens are whitespace-separated, ASCII-lowercased words plus an end-of-document token. The vocabulary has no size
    limit and contains every word that occurs at least ``min_count`` times in the target. Other words map to the
    unknown token. Each order is interpolated with the next lower one using ``prior`` pseudo-counts, and unigrams use
    add-one smoothing. Words and n-grams are identified by hash, so about one in a million collides and includes
    another's count, regardless of corpus size. ``docs`` is read once.

    Null or blank text has 0 tokens and null losses. A null ``in_target`` is treated as false, and with no target rows
    all scores are 0. IDs are only labels, so rows with null or duplicate IDs are each counted and returned. Other
    columns are ignored, and empty input gives empty output.
    """
    if order < 1 or min_count < 1 or prior <= 0:
        raise ValueError(
            "order and min_count must be at least 1, and the prior positive"
        )
    labelled_df = docs.select(
        F.col("doc_id").cast("bigint"),
        "text",
        F.coalesce(in_target, F.lit(False)).alias("in_target"),
    )
    chunks_df = materialize_numbered_chunks(
        labelled_df.mapInArrow(_build_chunks, _CHUNK_SCHEMA)
    )
    build_mask = partial(_build_vocabulary_mask, min_count=min_count)
    masks_df = stored(
        map_with_corpus_counts(
            chunks_df,
            _count_target_words,
            build_mask,
            _VOCABULARY_MASK_SCHEMA,
            counts_per_key=1,
            key_bytes=_KEY_BYTES,
        )
    )
    models = _NgramModels(
        round(masks_df.agg(F.sum("vocabulary_share")).first()[0] or 0), order, prior
    )
    # Scoring already shuffles by chunk ID, so a sort-merge join reuses that shuffle.
    joined_df = chunks_df.withColumn("n_keys", F.col("n_tokens") * order + 1).join(
        masks_df.hint("merge"), "chunk"
    )
    return map_with_corpus_counts(
        joined_df,
        models.count,
        models.score,
        _SCORE_SCHEMA,
        counts_per_key=2,
        key_bytes=_KEY_BYTES,
    )


def _build_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = tokenize_whitespace(chunk["text"])
        sizes = {
            "n_tokens": [len(words.indices) + len(chunk)],
            "n_keys": [len(words.distinct)],
        }
        yield pa.record_batch({"documents": [compress_batch(chunk)]} | sizes)


def _count_target_words(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's distinct word hashes and their counts in its target documents."""
    documents = decompress_batch(chunk["documents"][0])
    words = tokenize_whitespace(documents["text"])
    in_target = documents["in_target"].to_numpy(zero_copy_only=False)[
        get_parent_indices(words.offsets)
    ]
    return (
        words.distinct_hashes(),
        np.bincount(words.indices[in_target], minlength=len(words.distinct))[:, None],
    )


def _build_vocabulary_mask(
    chunk: pa.Table, corpus_counts: CorpusCountsFn, min_count: int
) -> pa.Table:
    """Build a bitmask marking which of a chunk's distinct words are in the vocabulary.

    A chunk's share of a word is its fraction of the word's target count, so all shares sum to the vocabulary size.
    """
    words, local_counts = _count_target_words(chunk)
    totals = corpus_counts(words)[:, 0]
    is_known = totals >= min_count
    bitmask = np.packbits(is_known).tobytes()
    share = (local_counts[is_known, 0] / totals[is_known]).sum()
    return pa.table(
        {"chunk": chunk["chunk"], "is_known": [bitmask], "vocabulary_share": [share]}
    )


@dataclass(frozen=True)
class _Ngrams:
    """A chunk's n-grams of one length: the distinct ``keys``, plus each occurrence's end position and key index."""

    keys: np.ndarray
    positions: np.ndarray
    numbers: np.ndarray


class _Tokens:
    """A tokenized chunk. Context wraps around within a document, so its end token also serves as its start token."""

    def __init__(self, chunk: pa.Table):
        self.documents = decompress_batch(chunk["documents"][0])
        words = tokenize_whitespace(self.documents["text"])
        is_known = np.unpackbits(
            unpack_lists(chunk["is_known"], np.uint8)[0], count=len(words.distinct)
        )
        token_ids = np.where(is_known, words.distinct_hashes(), _UNKNOWN)[words.indices]
        has_words = np.diff(words.offsets) > 0
        self.values = np.insert(token_ids, words.offsets[1:][has_words], _BOUNDARY)
        self.lengths = np.diff(words.offsets) + has_words
        offsets = lengths_to_offsets(self.lengths)
        position = np.arange(len(self.values))
        self.document = get_parent_indices(offsets)
        self.depth = position - offsets[self.document]
        self.previous = (
            np.where(self.depth > 0, position, offsets[self.document + 1]) - 1
        )
        self.in_target = self.documents["in_target"].to_numpy(zero_copy_only=False)[
            self.document
        ]

    def ngrams(self, order: int) -> Iterator[_Ngrams]:
        """Yield the n-grams of lengths 0 to ``order``. No n-gram extends back past its document's start token."""
        keys = np.zeros(len(self.values), np.uint64)
        for length in range(order + 1):
            keys = mix64(keys[self.previous] + self.values) if length else keys
            positions = np.flatnonzero(self.depth >= length - 2)
            encoded = pa.array(keys[positions]).dictionary_encode()
            yield _Ngrams(
                encoded.dictionary.to_numpy(), positions, encoded.indices.to_numpy()
            )


@dataclass(frozen=True)
class _NgramModels:
    """Parameters shared by the target and background models. The n-gram counts stay distributed."""

    vocabulary_size: int
    order: int
    prior: float

    def count(self, chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the chunk's distinct n-grams of all lengths with their target and background counts."""
        tokens = _Tokens(chunk)
        levels = list(tokens.ngrams(self.order))
        target = [
            np.bincount(level.numbers, tokens.in_target[level.positions])
            for level in levels
        ]
        background = [np.bincount(level.numbers) for level in levels]
        counts = np.column_stack([np.concatenate(target), np.concatenate(background)])
        return np.concatenate([level.keys for level in levels]), counts

    def score(self, chunk: pa.Table, corpus_counts: CorpusCountsFn) -> pa.Table:
        tokens = _Tokens(chunk)
        lengths = tokens.lengths
        target, background = (
            np.bincount(tokens.document, -np.log2(probs), len(lengths))
            / np.maximum(lengths, 1)
            for probs in self._probabilities(tokens, corpus_counts)
        )
        metadata = {
            name: tokens.documents[name] for name in ("doc_id", "in_target")
        } | {"n_tokens": lengths}
        losses = {
            "target_loss": target,
            "background_loss": background,
            "score": target - background,
        }
        return pa.table(
            metadata
            | {
                name: pa.array(values, mask=lengths == 0)
                for name, values in losses.items()
            }
        )

    def _probabilities(
        self, tokens: _Tokens, corpus_counts: CorpusCountsFn
    ) -> np.ndarray:
        """Return each token's probability under the target model (row 0) and the background model (row 1)."""
        n_outcomes = self.vocabulary_size + len({_BOUNDARY, _UNKNOWN})
        probs = np.full((2, len(tokens.values)), 1 / n_outcomes)
        if not len(tokens.values):
            return probs
        levels = list(tokens.ngrams(self.order))
        totals = corpus_counts(np.concatenate([level.keys for level in levels]))
        scale = 1, totals[0, 0] / totals[0, 1]
        lower_order_counts = None
        for length, (level, offset) in enumerate(
            zip(levels, lengths_to_offsets([len(level.keys) for level in levels]))
        ):
            positions = level.positions
            doc_counts = _count_occurrences(
                tokens.document[positions] * len(level.keys) + level.numbers
            )
            counts = np.zeros_like(probs)
            for model, held_out in enumerate(
                [doc_counts * tokens.in_target[positions], doc_counts]
            ):
                counts[model, positions] = ngram_counts = (
                    totals[offset + level.numbers, model] - held_out
                ) * scale[model]
                if length:
                    weight = n_outcomes if length == 1 else self.prior
                    context_counts = lower_order_counts[
                        model, tokens.previous[positions]
                    ]
                    probs[model, positions] = (
                        ngram_counts + weight * probs[model, positions]
                    ) / (context_counts + weight)
            lower_order_counts = counts
        return probs


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs in the array."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.bincount(codes)[codes]
