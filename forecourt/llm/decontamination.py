"""Detect training documents that leak benchmark items.

Questions and answers are split into segments and indexed with BM25. A document's query consists of the words in
n-grams that it shares with any item. Each candidate item is then verified by the verbatim overlap of its question and
answer with the whole document, and scored against the passages that contain the matches.

Retrieval has no false negatives. A leaked part has the required overlap in at least one of its segments, those words
are in the query, and a segment's threshold is the lowest possible score for that many of its words.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from forecourt.llm.arrays import (
    lengths_to_offsets,
    get_parent_indices,
    find_sorted_positions,
    concat_ranges,
    hash_windows,
)
from forecourt.llm.bm25 import (
    Bm25Index,
    CollectionStats,
    compute_score_lower_bounds,
    compute_term_weights,
)
from forecourt.llm.expressions import WHITESPACE_CHARS
from forecourt.llm.frames import map_text, stored, unwrap_rows, wrap_rows
from forecourt.llm.words import tokenize_alphanumeric

SEGMENT_WORDS = 32
PASSAGE_WORDS = 96

_STRIDE = PASSAGE_WORDS - SEGMENT_WORDS
_METRIC_FIELDS = dict.fromkeys(
    ["score", "question_overlap", "answer_overlap"], pa.float64()
)
_LEAKS_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "leaked": pa.string()} | _METRIC_FIELDS)
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for flagging a benchmark item as leaked.

    The overlap of a question or answer is the fraction of its words covered by n-grams (n = ``run_words``) found in
    the document. It must reach ``min_overlap`` in both parts, or in one with at least ``min_words_alone`` such words.
    """

    run_words: int = 4
    min_overlap: float = 0.5
    min_words_alone: int = 10


def split_questions_and_answers(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` after its last question mark, or before the last quarter of its words if none."""
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(f"[^{WHITESPACE_CHARS}]+"), 0)
    question_length = F.ceil(F.size(words) * 0.75).cast("int")
    answer = F.substring_index(text, "?", -1)
    has_question_mark = text.contains("?")
    question = F.when(
        has_question_mark, F.left(text, F.length(text) - F.length(answer))
    )
    return benchmark.select(
        "item_id",
        question.otherwise(F.array_join(F.slice(words, 1, question_length), " ")).alias(
            "question"
        ),
        F.when(has_question_mark, answer)
        .otherwise(
            F.array_join(F.slice(words, question_length + 1, F.size(words)), " ")
        )
        .alias("answer"),
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    index_bytes: int = 8 * 1024 * 1024,
) -> DataFrame:
    """Add ``leaks``: the ``items`` (item_id, question, answer) leaked anywhere in a row's ``text``, sorted by item_id.

    Each leak has the part that ``leaked`` ('question', 'answer' or 'both'), its best BM25 ``score``, and its
    ``question_overlap`` and ``answer_overlap``, which are null for a part without words. Matching ignores case and
    punctuation. The corpus is never shuffled: items are sharded by size and sent to the tasks as indexes of at most
    about ``index_bytes`` of text. A larger benchmark takes several passes and gives the same leaks and scores.

    Null or empty text has no leaks. A null question or answer is treated as empty. Items shorter than one n-gram could
    match by chance, so they are never reported. Items are deduplicated, but documents are not. Either input may be
    empty. Other columns are preserved, except that an existing ``leaks`` column is replaced.
    """
    if not 0 < rules.min_overlap <= 1:
        raise ValueError("min_overlap must be above 0 and at most 1")
    text_cols = [
        F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
        for name in ("question", "answer")
    ]
    items = stored(items.select(F.col("item_id").cast("bigint"), *text_cols).distinct())
    total_bytes = (
        items.agg(
            F.sum(F.octet_length("question") + F.octet_length("answer") + 8)
        ).first()[0]
        or 0
    )
    n_shards = math.ceil(total_bytes / index_bytes)
    result_df = docs.withColumn("leaks", F.array().cast(from_arrow_type(_LEAKS_TYPE)))
    for pass_index, finder in enumerate(
        _build_leak_finders(items, rules, n_shards) if n_shards else ()
    ):
        leaks = map_text(F.col("text"), finder.find, _LEAKS_TYPE)
        result_df = (stored(result_df) if pass_index else result_df).withColumn(
            "leaks", F.sort_array(F.concat("leaks", leaks))
        )
    return result_df


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` detects a leak, preserving all columns."""
    return unwrap_rows(
        find_leaks(wrap_rows(docs, text=F.col("text")), items, rules).where(
            F.size("leaks") == 0
        )
    )


@dataclass(frozen=True)
class _BenchmarkItem:
    """A benchmark item as word hashes. The first ``asked`` words are the question and the rest are the answer."""

    item_id: int | None
    words: np.ndarray
    asked: int

    def segments(self, min_words: int) -> list[np.ndarray]:
        """Split all words into segments. A part too short to count as a leak alone is padded with adjacent words."""
        question_length = self.asked
        length = len(self.words)
        if (
            question_length in (0, length)
            or max(question_length, length - question_length) < min_words
        ):
            parts = [self.words]
        else:
            parts = [
                self.words[: max(question_length, min_words)],
                self.words[min(question_length, length - min_words) :],
            ]
        return [
            segment
            for part in parts
            for segment in np.array_split(part, math.ceil(len(part) / SEGMENT_WORDS))
        ]


def _parse_items(items: pa.Table, rules: LeakRules) -> list[_BenchmarkItem]:
    def hash_words(texts: pa.ChunkedArray) -> list[np.ndarray]:
        words = tokenize_alphanumeric(texts.combine_chunks())
        return np.split(words.distinct_hashes()[words.indices], words.offsets[1:-1])

    ids = items["item_id"].to_pylist()
    questions = hash_words(items["question"])
    answers = hash_words(items["answer"])
    return [
        _BenchmarkItem(item_id, np.concatenate([question, answer]), len(question))
        for item_id, question, answer in zip(ids, questions, answers)
        if len(question) + len(answer) >= rules.run_words
    ]


def _build_leak_finders(
    items: DataFrame, rules: LeakRules, n_shards: int
) -> Iterator["_LeakFinder"]:
    """Yield a finder for each shard with valid items. Term weights use the segments of the whole benchmark."""
    items = items.withColumn("shard", F.pmod(F.xxhash64("*"), F.lit(n_shards)))
    segments_df = stored(_build_segment_table(items, rules))
    n_segments, n_words = segments_df.agg(F.count("*"), F.sum(F.size("words"))).first()
    words_df = segments_df.select(
        "shard", F.explode(F.array_distinct("words")).alias("word")
    )
    counts_df = stored(
        words_df.groupBy("word").agg(
            F.count("*").alias("holders"), F.collect_set("shard").alias("shards")
        )
    )
    for shard in range(n_shards):
        if shard_items := _parse_items(
            items.where(F.col("shard") == shard).toArrow().sort_by("question"), rules
        ):
            doc_freqs = (
                counts_df.where(F.array_contains("shards", shard))
                .drop("shards")
                .toArrow()
            )
            words, order = np.unique(
                doc_freqs["word"].to_numpy().view(np.uint64), return_index=True
            )
            yield _LeakFinder(
                shard_items,
                rules,
                CollectionStats(
                    n_segments,
                    n_words / n_segments,
                    words,
                    doc_freqs["holders"].to_numpy()[order],
                ),
            )


def _build_segment_table(items: DataFrame, rules: LeakRules) -> DataFrame:
    """Return one row per segment, with its item's shard and its word hashes."""

    def split_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = _parse_items(pa.Table.from_batches([batch]), rules)
            rows = [
                (item.item_id, words)
                for item in parsed
                for words in item.segments(rules.min_words_alone)
            ]
            hashes = pa.array(
                [words.view(np.int64) for _, words in rows], pa.list_(pa.int64())
            )
            yield pa.record_batch(
                {
                    "shard": pa.array([shard for shard, _ in rows], pa.int64()),
                    "words": hashes,
                }
            )

    labelled_df = items.select(F.col("shard").alias("item_id"), "question", "answer")
    return labelled_df.mapInArrow(split_segments, "shard bigint, words array<bigint>")


def _runs(words: np.ndarray, width: int) -> np.ndarray:
    return hash_windows(words, np.arange(len(words) - width + 1), width)


class _LeakFinder:
    """Index over one shard of benchmark items, used by tasks to detect leaks."""

    def __init__(
        self,
        items: list[_BenchmarkItem],
        rules: LeakRules,
        collection: CollectionStats | None = None,
    ):
        self._items, self._rules = items, rules
        segments_by_item = [item.segments(rules.min_words_alone) for item in items]
        segments = [
            segment for item_segments in segments_by_item for segment in item_segments
        ]
        self._first_segment = lengths_to_offsets(list(map(len, segments_by_item)))
        self._item_of_segment = get_parent_indices(self._first_segment)
        self._words = np.concatenate(segments)
        self._offsets = lengths_to_offsets(list(map(len, segments)))
        self._shares = compute_term_weights(self._words, self._offsets, collection)
        thresholds = compute_score_lower_bounds(
            self._shares, self._offsets, rules.min_overlap
        )
        self._index = Bm25Index(self._words, self._offsets, thresholds, self._shares)
        self._runs = np.unique(
            np.concatenate([_runs(item.words, rules.run_words) for item in items])
        )

    def find(self, texts: pa.Array) -> pa.Array:
        words = tokenize_alphanumeric(texts)
        distinct = words.distinct_hashes()
        hashes = distinct[words.indices]
        terms = find_sorted_positions(self._index.vocabulary, distinct)[words.indices]
        starts, ngrams, ngram_offsets = self._shared_runs(
            hashes, terms >= 0, words.offsets
        )
        candidates = defaultdict(set)
        leaks = [[] for _ in range(len(texts))]
        for doc_index, segment, _ in self._index.search(
            *self._queries(terms, starts, ngram_offsets)
        ):
            candidates[doc_index].add(self._item_of_segment[segment])
        for doc_index, item_indices in candidates.items():
            doc_slice, (start, end) = (
                slice(*ngram_offsets[doc_index : doc_index + 2]),
                words.offsets[doc_index : doc_index + 2],
            )
            for item_index in item_indices:
                if leak := self._verify(self._items[item_index], ngrams[doc_slice]):
                    score = self._score(
                        item_index,
                        hashes[start:end],
                        starts[doc_slice] - start,
                        ngrams[doc_slice],
                    )
                    leaks[doc_index].append(
                        leak
                        | {
                            "item_id": self._items[item_index].item_id,
                            "score": round(score, 9),
                        }
                    )
        return pa.array(leaks, _LEAKS_TYPE)

    def _shared_runs(
        self, hashes: np.ndarray, is_indexed: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return starts, hashes and document offsets of n-grams shared with any item, sorted by document and hash."""
        width = self._rules.run_words
        indexed_cumsum = lengths_to_offsets(is_indexed)
        starts = np.flatnonzero(
            indexed_cumsum[width:] - indexed_cumsum[:-width] == width
        )
        ngrams = hash_windows(hashes, starts, width)
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        matches = np.flatnonzero(
            (find_sorted_positions(self._runs, ngrams) >= 0)
            & (starts + width <= offsets[doc_indices + 1])
        )
        matches = matches[np.lexsort((ngrams[matches], doc_indices[matches]))]
        return (
            starts[matches],
            ngrams[matches],
            np.searchsorted(doc_indices[matches], np.arange(len(offsets))),
        )

    def _queries(
        self, terms: np.ndarray, starts: np.ndarray, ngram_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build one query per document from the distinct terms of the n-grams at ``starts``."""
        vocabulary_size = len(self._index.vocabulary)
        positions = starts + np.arange(self._rules.run_words)[:, None]
        doc_indices, terms = np.divmod(
            np.unique(
                get_parent_indices(ngram_offsets) * vocabulary_size + terms[positions]
            ),
            vocabulary_size,
        )
        return terms, np.searchsorted(doc_indices, np.arange(len(ngram_offsets)))

    def _score(
        self, item_index: int, words: np.ndarray, starts: np.ndarray, ngrams: np.ndarray
    ) -> float:
        """Return the best BM25 score of an item's segments against the passages where one of its n-grams starts.

        Passages overlap by a full segment length, so every segment fits entirely within some passage.
        """
        item_ngrams = np.unique(
            _runs(self._items[item_index].words, self._rules.run_words)
        )
        range_starts = np.searchsorted(ngrams, item_ngrams)
        match_starts = starts[
            concat_ranges(
                range_starts,
                np.searchsorted(ngrams, item_ngrams, "right") - range_starts,
            )
        ]
        passage_starts = (
            np.union1d(
                match_starts // _STRIDE,
                np.maximum(match_starts - SEGMENT_WORDS, 0) // _STRIDE,
            )
            * _STRIDE
        )
        offsets = self._offsets[
            self._first_segment[item_index] : self._first_segment[item_index + 1] + 1
        ]
        item_slice = slice(offsets[0], offsets[-1])
        segments = get_parent_indices(offsets)
        match_masks = (
            find_sorted_positions(
                np.sort(words[start : start + PASSAGE_WORDS]), self._words[item_slice]
            )
            >= 0
            for start in passage_starts
        )
        return max(
            np.bincount(segments, self._shares[item_slice] * is_matched).max()
            for is_matched in match_masks
        )

    def _verify(self, item: _BenchmarkItem, ngrams: np.ndarray) -> dict | None:
        """Apply the leak rules to an item and a document's sorted n-grams. Return None if the item is not leaked."""
        rules = self._rules
        item_ngrams = _runs(item.words, rules.run_words)
        is_matched = (
            np.convolve(
                find_sorted_positions(ngrams, item_ngrams) >= 0,
                np.ones(rules.run_words),
            )
            > 0
        )
        match_masks = {
            "question": is_matched[: item.asked],
            "answer": is_matched[item.asked :],
        }
        parts = {name: part for name, part in match_masks.items() if len(part)}
        leaked = [
            name for name, part in parts.items() if part.mean() >= rules.min_overlap
        ]
        if len(leaked) < len(parts) and not any(
            parts[name].sum() >= rules.min_words_alone for name in leaked
        ):
            return None
        overlaps = {f"{name}_overlap": part.mean() for name, part in parts.items()}
        return overlaps | {"leaked": "both" if len(leaked) == 2 else leaked[0]}
