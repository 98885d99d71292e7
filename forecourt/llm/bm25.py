"""Inverted index over short entries that uses block-max WAND to retrieve all entries meeting a BM25 threshold.

Scores and thresholds are normalised by the entry's self-score (its score against itself). All posting lists share
the same block boundaries (Ding and Suel, 2011; Dimopoulos, Nepomnyachiy and Suel, 2013). This lets a task compute
upper bounds for all blocks and many queries at once, and advance cursors only in the few blocks left after pruning.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from forecourt.llm.arrays import (
    get_parent_indices,
    find_sorted_positions,
    concat_ranges,
    is_run_start,
)

ENTRIES_PER_BLOCK = 8

_BOUNDS_PER_BATCH = 1_000_000
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class CollectionStats:
    """Collection-wide statistics for an index shard. ``holders`` is the document frequency of its sorted ``words``."""

    size: int
    mean_length: float
    words: np.ndarray
    holders: np.ndarray


def compute_term_weights(
    words: np.ndarray,
    offsets: np.ndarray,
    collection: CollectionStats | None = None,
    k1: float = 1.2,
    b: float = 0.75,
) -> np.ndarray:
    """Return each word's fraction of its entry's BM25 self-score. Repeated words split their weight evenly.

    If ``collection`` is omitted, the statistics are computed from the given entries.
    """
    lengths = np.diff(offsets)
    entries = get_parent_indices(offsets)
    vocabulary, terms = np.unique(words, return_inverse=True)
    postings, posting_ids, term_freqs = np.unique(
        terms * len(lengths) + entries, return_inverse=True, return_counts=True
    )
    stats = collection or CollectionStats(
        len(lengths), lengths.mean(), vocabulary, np.bincount(postings // len(lengths))
    )
    doc_freqs = stats.holders[find_sorted_positions(stats.words, vocabulary)][terms]
    idf = np.log1p((stats.size - doc_freqs + 0.5) / (doc_freqs + 0.5))
    weights = (
        idf
        * (k1 + 1)
        / (
            term_freqs[posting_ids]
            + k1 * (1 - b + b * lengths[entries] / stats.mean_length)
        )
    )
    return weights / np.bincount(entries, weights)[entries]


def compute_score_lower_bounds(
    weights: np.ndarray, offsets: np.ndarray, overlap: float
) -> np.ndarray:
    """Return each entry's minimum score for a query matching ``overlap`` of its words, using the lowest weights."""
    entries = get_parent_indices(offsets)
    is_needed = (np.arange(len(weights)) - offsets[entries]) / np.diff(offsets)[
        entries
    ] < overlap
    return np.bincount(entries, weights[np.lexsort((weights, entries))] * is_needed)


class Bm25Index:
    """BM25 index built from word hashes and entry offsets. Entries must not be empty.

    ``threshold`` is a positive scalar or per-entry array. ``weights`` is the output of ``compute_term_weights``.
    """

    def __init__(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        threshold: float | np.ndarray,
        weights: np.ndarray | None = None,
    ):
        n_entries = len(offsets) - 1
        self.vocabulary, term_ids = np.unique(words, return_inverse=True)
        self._thresholds = np.full(n_entries, threshold * (1 - _ROUNDING_TOLERANCE))
        self._blocks = n_entries // ENTRIES_PER_BLOCK + 1
        postings, posting_ids = np.unique(
            term_ids * n_entries + get_parent_indices(offsets), return_inverse=True
        )
        terms, entries = np.divmod(postings, n_entries)
        # Impacts are divided by their entry's threshold, so any entry matches once they sum to 1.
        impacts = np.bincount(
            posting_ids,
            compute_term_weights(words, offsets) if weights is None else weights,
        )
        impacts /= self._thresholds[entries]
        self._index_blocks(terms, entries, impacts)
        self._index_bounds(terms, entries, impacts, np.bincount(terms)[terms])

    def search(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every (query, entry, score) that meets the threshold.

        Each query is a list of distinct terms, given as ascending indices into ``vocabulary``.
        """
        batch_size = _BOUNDS_PER_BATCH // self._blocks + 1
        for batch_start in range(0, len(offsets) - 1, batch_size):
            batch_offsets = offsets[batch_start : batch_start + batch_size + 1]
            for query, block in self._live_blocks(
                terms[batch_offsets[0] : batch_offsets[-1]], batch_offsets
            ):
                for entry, score in self._wand(
                    terms[batch_offsets[query] : batch_offsets[query + 1]], block
                ):
                    yield batch_start + query, entry, score

    def _index_blocks(
        self, terms: np.ndarray, entries: np.ndarray, impacts: np.ndarray
    ) -> None:
        """Build the posting list and maximum impact for each (block, term) pair."""
        list_keys = entries // ENTRIES_PER_BLOCK * len(self.vocabulary) + terms
        order = np.argsort(list_keys, kind="stable")
        starts = np.flatnonzero(is_run_start(list_keys[order]))
        self._entries, self._impacts = entries[order], impacts[order]
        self._list_offsets = np.append(starts, len(order))
        self._list_maxima = np.maximum.reduceat(self._impacts, starts)
        blocks, self._list_terms = np.divmod(
            list_keys[order][starts], len(self.vocabulary)
        )
        self._block_offsets = np.searchsorted(blocks, np.arange(self._blocks + 1))

    def _index_bounds(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        doc_freqs: np.ndarray,
    ) -> None:
        """Index the block maxima by term, skipping the long posting lists of common words.

        An entry's most common words, up to a third of its threshold, are assumed to match every query.
        """
        order = np.lexsort((-doc_freqs, entries))
        is_common = np.empty(len(order), bool)
        thresholds = self._thresholds[entries[order]]
        # Each entry's weights sum to 1, so subtracting the entry index resets the cumulative sum.
        is_common[order] = (
            np.cumsum(impacts[order] * thresholds) - entries[order] <= thresholds / 3
        )
        common_impacts = np.bincount(
            entries, impacts * is_common, self._blocks * ENTRIES_PER_BLOCK
        )
        self._granted = common_impacts.reshape(self._blocks, -1).max(axis=1)
        list_keys = (terms * self._blocks + entries // ENTRIES_PER_BLOCK)[~is_common]
        starts = np.flatnonzero(is_run_start(list_keys))
        self._bound_maxima = np.maximum.reduceat(impacts[~is_common], starts)
        bound_terms, self._bound_blocks = np.divmod(list_keys[starts], self._blocks)
        self._bound_offsets = np.searchsorted(
            bound_terms, np.arange(len(self.vocabulary) + 1)
        )

    def _live_blocks(self, terms: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
        """Return the (query, block) pairs whose summed block maxima meet the threshold."""
        starts = self._bound_offsets[terms]
        counts = self._bound_offsets[terms + 1] - starts
        list_ids = concat_ranges(starts, counts)
        pair_keys = (
            np.repeat(get_parent_indices(offsets), counts) * self._blocks
            + self._bound_blocks[list_ids]
        )
        upper_bounds = np.bincount(
            pair_keys, self._bound_maxima[list_ids], (len(offsets) - 1) * self._blocks
        )
        return np.argwhere(
            upper_bounds.reshape(-1, self._blocks) + self._granted >= 1
        ).tolist()

    def _wand(self, terms: np.ndarray, block: int) -> Iterator[tuple[int, float]]:
        """Run WAND on one block, scoring only the pivot entries whose upper bound meets the threshold."""
        list_start, list_end = self._block_offsets[block : block + 2]
        list_ids = list_start + np.flatnonzero(
            find_sorted_positions(terms, self._list_terms[list_start:list_end]) >= 0
        )
        base = self._list_offsets[list_start]
        limit = self._list_offsets[list_end]
        entries = self._entries[base:limit].tolist()
        impacts = self._impacts[base:limit].tolist()
        starts = (self._list_offsets[list_ids] - base).tolist()
        ends = (self._list_offsets[list_ids + 1] - base).tolist()
        cursors, target = (
            list(zip(starts, ends, self._list_maxima[list_ids].tolist())),
            0,
        )
        while True:
            advanced = (
                (bisect_left(entries, target, pos, end), end, max_impact)
                for pos, end, max_impact in cursors
            )
            cursors = [
                (pos, end, max_impact) for pos, end, max_impact in advanced if pos < end
            ]
            cursors.sort(key=lambda cursor: entries[cursor[0]])
            upper_bounds = accumulate(max_impact for _, _, max_impact in cursors)
            pivot = next(
                (
                    entries[pos]
                    for (pos, _, _), bound in zip(cursors, upper_bounds)
                    if bound >= 1
                ),
                None,
            )
            if pivot is None:
                return
            target = pivot
            if entries[cursors[0][0]] == pivot:
                score = sum(
                    impacts[pos] for pos, _, _ in cursors if entries[pos] == pivot
                )
                if score >= 1:
                    yield pivot, score * self._thresholds[pivot]
                target += 1
