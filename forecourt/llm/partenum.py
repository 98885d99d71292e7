"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): sufficiently similar sets always share a signature.

Within a size band, sets that meet a Jaccard threshold differ in at most k elements. The domain is partitioned into
more than k / 2 parts, so at least one part contains at most one difference. Each part is split into three cells,
and a set gets one signature for its elements in each pair of cells. One of those pairs excludes the difference.

Empty or boilerplate-only signatures would produce many false-positive candidates. To avoid this, we use 1.5 times
the required number of parts and rank signatures in the same order for all sets, rarest first. Each set keeps the
shortest prefix that a similar set must overlap, so both sets keep the first signature they share (prefix filtering).
"""

import math
from fractions import Fraction
from itertools import combinations

import numpy as np

from forecourt.llm.arrays import mix64

_CELLS_PER_PART = 3
_CELL_SUBSETS = np.array(
    list(combinations(range(_CELLS_PER_PART), _CELLS_PER_PART - 1))
)
_PARTS_PER_DIFFERENCE = Fraction(3, 4)


def signatures(
    shared_hashes: np.ndarray,
    frequencies: np.ndarray,
    n_unshared: int,
    threshold: Fraction,
) -> np.ndarray:
    """Compute a set's signatures, returning an empty array if it cannot meet the threshold with any other set.

    ``shared_hashes`` holds the elements that may occur in other sets, and ``frequencies`` their corpus counts.
    ``n_unshared`` counts the remaining elements, each a guaranteed difference. Size bands are powers of two. A pair
    matches in the smaller set's band, so signatures are also generated for lower bands that could contain a match.
    """
    band_signatures = [np.empty(0, np.uint64)]
    for band in range(
        math.ceil(len(shared_hashes) * threshold).bit_length(),
        len(shared_hashes).bit_length() + 1,
    ):
        max_size = 2**band - 1
        max_distance = (
            _max_hamming_distance(min(len(shared_hashes), max_size), threshold)
            - n_unshared
        )
        if max_distance >= 0:
            n_parts = math.ceil(
                (_max_hamming_distance(max_size, threshold) + 1) * _PARTS_PER_DIFFERENCE
            )
            band_signatures.append(
                _select_rarest_signatures(
                    *_enumerate_signatures(shared_hashes, frequencies, band, n_parts),
                    max_distance
                )
            )
    return np.concatenate(band_signatures)


def _max_hamming_distance(overlap: int, threshold: Fraction) -> int:
    """Return the largest Hamming distance at which two sets with this overlap still meet the threshold."""
    return math.floor(overlap * (1 - threshold) / threshold)


def _enumerate_signatures(
    shared_hashes: np.ndarray, frequencies: np.ndarray, band: int, n_parts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signature and minimum element corpus count for each cell subset of each part."""
    cell_ids = (shared_hashes % (n_parts * _CELLS_PER_PART)).astype(np.int64)
    cell_hashes = np.zeros(n_parts * _CELLS_PER_PART, np.uint64)
    min_counts = np.full(n_parts * _CELLS_PER_PART, np.inf, frequencies.dtype)
    np.add.at(cell_hashes, cell_ids, shared_hashes)
    np.minimum.at(min_counts, cell_ids, frequencies)
    salts = mix64(
        np.arange(n_parts * len(_CELL_SUBSETS)).reshape(n_parts, -1) << 8 | band
    )
    part_signatures = mix64(
        cell_hashes.reshape(n_parts, _CELLS_PER_PART)[:, _CELL_SUBSETS].sum(axis=2)
        + salts
    )
    return part_signatures, min_counts.reshape(n_parts, _CELLS_PER_PART)[
        :, _CELL_SUBSETS
    ].min(axis=2)


def _select_rarest_signatures(
    part_signatures: np.ndarray, frequencies: np.ndarray, max_distance: int
) -> np.ndarray:
    """Select signatures, rarest first, until missing all of them requires more than ``max_distance`` differences.

    Missing one or two of a part's signatures requires one difference; missing all three requires two.
    """
    order = np.argsort(frequencies.T.ravel(), kind="stable")
    ranks = np.argsort(order).reshape(len(_CELL_SUBSETS), -1)
    cost = np.zeros(len(order), np.int64)
    cost[ranks.min(axis=0)] = cost[ranks.max(axis=0)] = 1
    return part_signatures.T.ravel()[order[np.cumsum(cost) - cost <= max_distance]]
