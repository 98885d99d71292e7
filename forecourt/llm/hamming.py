"""Learned binary vector codes and the multi-index hash tables used for Hamming search within a shard."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from forecourt.llm.arrays import lengths_to_offsets, concat_ranges

SUBSTRING_BITS = 16

_ITQ_ITERATIONS = 30


@dataclass(frozen=True)
class BinaryEncoder:
    """Iterative quantization (ITQ) encoder (Gong and Lazebnik, 2011): bits are signs of rotated PCA projections."""

    centre: np.ndarray
    planes: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, bits: int, seed: int = 0) -> Self:
        """Learn a rotation that minimizes quantization error, or several if ``bits`` exceeds the input dimension."""
        if bits < 64 or bits % 64:
            raise ValueError("a code must have a positive multiple of 64 bits")
        rng = np.random.default_rng(seed)
        mean = sample.mean(axis=0)
        centred = sample - mean
        principal_axes = np.linalg.eigh(centred.T @ centred)[1][:, -bits:]
        projected = centred @ principal_axes
        n_components = principal_axes.shape[1]
        planes = []
        for _ in range(0, bits, n_components):
            rotation = np.linalg.qr(rng.standard_normal((n_components, n_components)))[
                0
            ]
            for _ in range(_ITQ_ITERATIONS):
                u, _, vh = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
                rotation = u @ vh
            planes.append(principal_axes @ rotation)
        return cls(mean, np.hstack(planes)[:, :bits])

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a row of packed 64-bit words."""
        return np.packbits((unit_vectors - self.centre) @ self.planes > 0, axis=1).view(
            np.uint64
        )


class MultiIndexHash:
    """Hamming search index with one hash table per 16-bit code substring (Norouzi, Punjani and Fleet, 2012).

    If two codes of m substrings differ in fewer than m * (s + 1) bits, at least one substring differs in at most
    s bits. Probing each table within s bits of the query's substring therefore finds every code in that radius.
    """

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        substrings = codes.view(np.uint16)
        self._tables = np.arange(substrings.shape[1]) << SUBSTRING_BITS
        buckets = (substrings + self._tables).ravel()
        self._rows = np.argsort(buckets, kind="stable") // len(self._tables)
        self._sizes = np.bincount(
            buckets, minlength=len(self._tables) << SUBSTRING_BITS
        )
        self._starts, self._filled = lengths_to_offsets(self._sizes), self._sizes > 0
        masks = np.arange(1 << SUBSTRING_BITS)
        self._flips = [
            masks[np.bitwise_count(masks) == n_bits]
            for n_bits in range(SUBSTRING_BITS + 1)
        ]

    def within(
        self, query_code: np.ndarray, radius: int = 0, min_results: int = 0
    ) -> np.ndarray:
        """Return row indices of all codes within ``radius``, expanding it just enough to include ``min_results``."""
        min_results = min(min_results, len(self._codes))
        for searched_radius, rows, distances in self._probe(query_code):
            if (
                searched_radius >= radius
                and np.count_nonzero(distances <= searched_radius) >= min_results
            ):
                break
        if min_results:
            radius = max(
                radius, np.partition(distances, min_results - 1)[min_results - 1]
            )
        return rows[distances <= radius]

    def _probe(
        self, query_code: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each substring radius, yield the fully searched radius, the rows found so far and their distances."""
        query_buckets = query_code.view(np.uint16) + self._tables
        seen = np.zeros(len(self._codes), bool)
        rows = np.empty(0, np.int64)
        distances = np.empty(0, np.int64)
        for substring_radius, flip_masks in enumerate(self._flips):
            buckets = (query_buckets[:, None] ^ flip_masks).ravel()
            buckets = buckets.compress(self._filled[buckets])
            next_seen = seen.copy()
            next_seen[
                self._rows[concat_ranges(self._starts[buckets], self._sizes[buckets])]
            ] = True
            new_rows = np.flatnonzero(next_seen != seen)
            seen = next_seen
            word_distances = np.bitwise_count(
                self._codes.take(new_rows, axis=0) ^ query_code
            )
            rows = np.append(rows, new_rows)
            distances = np.append(distances, sum(word_distances.T.astype(np.int64)))
            yield len(self._tables) * (substring_radius + 1) - 1, rows, distances
