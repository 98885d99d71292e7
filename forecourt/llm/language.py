"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word
gets the mean score of its known n-grams at the longest matching length. A text's scores are summed over its words.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    lengths_to_offsets,
    find_sorted_positions,
    concat_ranges,
    is_run_start,
    unpack_lists,
    hash_windows,
)
from forecourt.llm.frames import map_text, iter_text_chunks, unwrap_rows, wrap_rows
from forecourt.llm.words import TokenizedTexts, tokenize_alphanumeric

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Smoothing probability for a feature seen only in other languages.
_UNSEEN_PROBABILITY = 1e-7
_WHOLE_WORD = 0
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set used to measure accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


@dataclass(frozen=True)
class LanguageIdentifier:
    """Sparse model mapping sorted ``features`` to per-language log-likelihood ratios against an unseen feature."""

    languages: list[str]
    longest_ngram: int
    features: np.ndarray
    offsets: np.ndarray
    known_to: np.ndarray
    gains: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        rows_per_language: int = 2_000,
        features_per_length: int = 20_000,
        longest_ngram: int = 5,
    ) -> Self:
        """Train on a hash-based sample of at most ``rows_per_language`` rows (doc_id, text, lang) per language.

        For each language, the model keeps the top ``features_per_length`` words and n-grams of each length by
        frequency. Together with ``MAX_LANGUAGES``, this bounds the model size sent to executors. Rows with a null
        text or language are ignored, and duplicate rows count each time they are sampled.
        """
        labelled = labelled.select(
            "doc_id", "text", F.col("lang").cast("string")
        ).dropna(subset=["text", "lang"])
        lang_counts = (
            labelled.groupBy("lang")
            .count()
            .orderBy(F.desc("count"), "lang")
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(lang_counts) > MAX_LANGUAGES:
            raise ValueError(
                f"the rows are labelled with more than {MAX_LANGUAGES} languages"
            )
        languages = [lang for lang, _ in lang_counts]
        lang_id = (
            F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
        )
        row_count = F.get(
            F.lit([count for _, count in lang_counts]).cast("array<bigint>"),
            lang_id.cast("int"),
        )
        sample_key = F.xxhash64("doc_id", "text")
        sample = (
            labelled.filter(F.pmod(sample_key, row_count) < 2 * rows_per_language)
            .select(
                lang_id.alias("language"),
                sample_key.alias("draw"),
                F.make_valid_utf8("text").alias("text"),
            )
            .withColumn(
                "place",
                F.row_number().over(Window.partitionBy("language").orderBy("draw")),
            )
            .filter(F.col("place") <= rows_per_language)
            .repartition("language", "place")
        )
        count_features = partial(
            _count_features, languages=len(languages), longest_ngram=longest_ngram
        )
        feature_counts = sample.mapInArrow(
            count_features,
            "language bigint, length bigint, feature bigint, uses double",
        )
        window = Window.partitionBy("language", "length")
        top_features = (
            feature_counts.groupBy("language", "length", "feature")
            .agg(F.sum("uses").alias("uses"))
            .withColumn(
                "place", F.row_number().over(window.orderBy(F.desc("uses"), "feature"))
            )
            .filter(F.col("place") <= features_per_length)
            .select(
                "feature",
                "language",
                (F.col("uses") / F.sum("uses").over(window)).alias("frequency"),
            )
            .toArrow()
            .sort_by("feature")
        )
        features, lang_ids, frequencies = (
            column.to_numpy() for column in top_features.columns
        )
        starts = np.flatnonzero(is_run_start(features))
        gains = np.log(np.maximum(frequencies / _UNSEEN_PROBABILITY, 1)).astype(
            np.float32
        )
        offsets = np.append(starts, len(top_features))
        return cls(
            languages,
            longest_ngram,
            features[starts],
            offsets,
            lang_ids.astype(np.uint8),
            gains,
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score`` columns, computed from each row's full ``text`` without a shuffle.

        The score is the predicted language's softmax probability, with the square root of the word count as the
        temperature. Ties are broken by most labelled rows, then by language name. Null text and text without
        letters get 'und' with score 0, as does all text if the model has no languages. Duplicate rows are preserved,
        and empty input returns an empty result. Existing columns are kept unless these two replace them.
        """
        predictions = wrap_rows(
            docs, guess=map_text(F.col("text"), self.guess, _PREDICTION_TYPE)
        )
        return unwrap_rows(
            predictions, lang_pred=F.col("guess.lang_pred"), score=F.col("guess.score")
        )

    def drop_unidentified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Keep rows predicted as a known language with a score of at least ``min_score``, preserving all columns."""
        predictions = self.predict(wrap_rows(docs, text=F.col("text")))
        return unwrap_rows(
            predictions.filter(
                (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
            )
        )

    def guess(self, texts: pa.Array) -> pa.Array:
        """Return ``lang_pred`` and ``score`` for an in-memory array of texts. See ``predict``."""
        if not self.languages:
            return pa.array([(UNDETERMINED, 0.0)] * len(texts), _PREDICTION_TYPE)
        words = tokenize_alphanumeric(texts, digits=False)
        lengths = np.diff(words.offsets)
        totals = np.zeros((len(texts), len(self.languages)))
        for lang_id, gains in enumerate(self._word_gains(words)):
            totals[lengths > 0, lang_id] = np.add.reduceat(
                gains[words.indices], words.offsets[:-1][lengths > 0]
            )
        logits = (totals - totals.max(axis=1, keepdims=True)) / np.sqrt(
            np.maximum(lengths, 1)
        )[:, None]
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        lang_pred = pc.if_else(
            has_letter,
            pa.array(self.languages).take(totals.argmax(axis=1)),
            UNDETERMINED,
        )
        score = pc.if_else(has_letter, 1 / np.exp(logits).sum(axis=1), 0.0)
        return pa.StructArray.from_arrays([lang_pred, score], type=_PREDICTION_TYPE)

    def _word_gains(self, words: TokenizedTexts) -> np.ndarray:
        """Return a score matrix with one row per language and one column per distinct word."""
        code_points = _PaddedCodePoints(words.distinct)
        unscored = np.arange(len(words.distinct))
        gains = np.zeros((len(self.languages), len(unscored)))
        match_counts = np.zeros(len(unscored), np.int64)
        for length in [_WHOLE_WORD, *range(self.longest_ngram, 0, -1)]:
            word_ids, features = (
                code_points.ngrams(unscored, length)
                if length
                else (unscored, words.distinct_hashes())
            )
            feature_ids = find_sorted_positions(self.features, features.view(np.int64))
            word_ids = word_ids[feature_ids >= 0]
            feature_ids = feature_ids[feature_ids >= 0]
            match_counts += np.bincount(word_ids, minlength=len(match_counts))
            sizes = self.offsets[feature_ids + 1] - self.offsets[feature_ids]
            entries = concat_ranges(self.offsets[feature_ids], sizes)
            flat_indices = self.known_to[entries].astype(np.int64) * len(
                match_counts
            ) + np.repeat(word_ids, sizes)
            np.add.at(
                gains.reshape(-1), flat_indices, self.gains[entries].astype(float)
            )
            unscored = np.flatnonzero(match_counts == 0)
        return gains / np.maximum(match_counts, 1)


class _PaddedCodePoints:
    """Code points of words, padded with a space on each side so that n-grams capture word boundaries."""

    def __init__(self, words: pa.Array):
        padded = pc.binary_join_element_wise("", words, "", " ")
        self._points = np.frombuffer(
            unpack_lists(padded, np.uint8)[0].tobytes().decode().encode("utf-32-le"),
            "<u4",
        )
        self._offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())

    def ngrams(
        self, word_ids: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and hash of every n-gram in the selected words."""
        counts = np.maximum(np.diff(self._offsets)[word_ids] - length + 1, 0)
        return np.repeat(word_ids, counts), hash_windows(
            self._points, concat_ranges(self._offsets[word_ids], counts), length
        )


def _count_features(
    batches: Iterable[pa.RecordBatch], languages: int, longest_ngram: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang_id in range(languages):
            for chunk in iter_text_chunks(
                [batch.filter(pc.equal(batch["language"], lang_id))]
            ):
                words = tokenize_alphanumeric(chunk["text"], digits=False)
                code_points = _PaddedCodePoints(words.distinct)
                word_counts = words.distinct_counts()
                all_ids = np.arange(len(word_counts))
                for length in range(longest_ngram + 1):
                    word_ids, features = (
                        code_points.ngrams(all_ids, length)
                        if length
                        else (all_ids, words.distinct_hashes())
                    )
                    features, inverse = np.unique(
                        features.view(np.int64), return_inverse=True
                    )
                    group_keys = {
                        "language": np.full(len(features), lang_id),
                        "length": np.full(len(features), length),
                    }
                    feature_counts = np.bincount(inverse, word_counts[word_ids]).astype(
                        float
                    )
                    yield pa.record_batch(
                        group_keys | {"feature": features, "uses": feature_counts}
                    )
