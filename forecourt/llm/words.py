"""Tokenize a batch of texts within a task, without allocating a Python object per token."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from forecourt.llm.arrays import (
    lengths_to_offsets,
    pack_lists,
    concat_ranges,
    is_run_start,
    unpack_lists,
    hash_windows,
)

_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN]"
_UNSPACED_LETTER = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens for a batch: text ``i`` is ``distinct[indices[offsets[i] : offsets[i + 1]]]``."""

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct token."""
        token_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, token_bytes), np.uint64, len(token_bytes)
        )

    def distinct_counts(self) -> np.ndarray:
        """Return the number of occurrences of each distinct token."""
        return np.bincount(self.indices, minlength=len(self.distinct))


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace. Null texts produce no tokens."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    tokens = token_lists.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(non_empty).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(non_empty)[token_lists.offsets.to_numpy()],
    )


def tokenize_alphanumeric(texts: pa.Array, digits: bool = True) -> TokenizedTexts:
    """Split texts into lowercase Unicode alphanumeric tokens, one per character for scripts without spaces.

    If ``digits`` is false, 0-9 are treated as separators, like punctuation.
    """
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts.fill_null("")), _NON_ASCII_SEPARATOR, " "
    )
    texts = pc.replace_substring_regex(texts, _UNSPACED_LETTER, r" \0 ")
    is_token_char = str.isalnum if digits else str.isalpha
    translation_table = bytes(
        code if code > 127 or is_token_char(chr(code)) else ord(" ")
        for code in range(256)
    )
    data, offsets = unpack_lists(texts, np.uint8)
    return tokenize_whitespace(
        pack_lists(
            np.frombuffer(data.tobytes().translate(translation_table), np.uint8),
            offsets,
        ).view(pa.string())
    )


def build_shingle_sets(
    tokens: TokenizedTexts, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated shingle hashes, along with the per-text offsets.

    A text with fewer than ``shingle_size`` tokens produces one shingle of all its tokens, or none if it has no tokens.
    """
    hashes = tokens.distinct_hashes()[tokens.indices]
    starts = tokens.offsets[:-1]
    lengths = np.diff(tokens.offsets)
    counts = np.where(lengths >= shingle_size, lengths - shingle_size + 1, lengths > 0)
    offsets = lengths_to_offsets(counts)
    shingles = np.empty(offsets[-1], np.uint64)
    for size in range(1, shingle_size + 1):
        mask = np.minimum(lengths, shingle_size) == size
        window_hashes = hash_windows(
            hashes, concat_ranges(starts[mask], counts[mask]), size
        )
        shingles[concat_ranges(offsets[:-1][mask], counts[mask])] = window_hashes
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = is_run_start(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]
