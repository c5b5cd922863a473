"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, FOCS 2017).

Each round hashes every element into one of `t` bins, and a bin keeps the minimum value from the
earliest round that fills it. The first `t` rounds choose bins at random; round `t + i` assigns all
elements to bin `i`, so every bin is guaranteed to fill. Two sketches match in a bin with probability
equal to the sets' Jaccard similarity, and the number of matching bins is as concentrated as for `t`
independent MinHashes, at an expected cost of `size + t log t` instead of `size * t`.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from smogmill.llm.core.arrays import (
    sizes_to_offsets,
    is_run_start,
    row_sums,
    offsets_to_row_indices,
)
from smogmill.llm.core.hashing import GOLDEN_GAMMA, hash_ngrams, mix64, top_bits
from smogmill.llm.core.texts import split_words

EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their shingle sets is at least `min_percent`.

    Words are split on ASCII whitespace, with A to Z lowercased. A shingle is `shingle_words`
    consecutive words; a shorter text is one shingle, and a text without words has none.
    """

    shingle_words: int = 5
    min_percent: int = 80

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes in ascending order, and their offsets."""
        words = split_words(pc.ascii_lower(texts))
        n_words = np.diff(words.offsets)
        padding = np.where(n_words > 0, np.maximum(self.shingle_words - n_words, 0), 0)
        padded = np.insert(words.hashes, np.repeat(words.offsets[1:], padding), 0)
        hashes, offsets = hash_ngrams(
            padded, sizes_to_offsets(n_words + padding), self.shingle_words
        )
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        is_first = is_run_start(hashes, offsets_to_row_indices(offsets))
        return hashes[is_first], sizes_to_offsets(row_sums(is_first, offsets))

    def links(self, left_text: bytes, right_text: bytes) -> bool:
        """Return whether the exact Jaccard similarity of the unhashed shingles meets the threshold."""
        left = self._shingles(left_text)
        right = self._shingles(right_text)
        n_shared = len(left & right)
        return n_shared > 0 and 100 * n_shared >= self.min_percent * (
            len(left) + len(right) - n_shared
        )

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        tokens = text.lower().split()
        return set(
            zip(
                *(
                    tokens[offset:]
                    for offset in range(min(self.shingle_words, len(tokens)))
                )
            )
        )


def compute_minhash_sketches(
    elements: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return one row of `n_bins` values per set. Only the rows of empty sets contain `EMPTY_BIN`."""
    bins = np.full((len(offsets) - 1, n_bins), EMPTY_BIN)
    row_indices = offsets_to_row_indices(offsets)
    is_incomplete = np.diff(offsets) > 0
    next_round = 0
    while len(elements):
        # Later rounds never overwrite a value, so small sets can run many rounds at once.
        rounds = np.arange(
            next_round, next_round := min(next_round + 1 + next_round // 2, 2 * n_bins)
        )
        hashes = mix64(elements[:, None] + rounds.view(np.uint64) * GOLDEN_GAMMA)
        bin_indices = np.where(
            rounds < n_bins, top_bits(hashes, 32) * n_bins >> 32, rounds - n_bins
        )
        values = (rounds << 32).view(np.uint64) | hashes & np.uint64(2**32 - 1)
        np.minimum.at(
            bins.ravel(),
            (row_indices[:, None] * n_bins + bin_indices).ravel(),
            values.ravel(),
        )
        is_incomplete[is_incomplete] = (bins[is_incomplete] == EMPTY_BIN).any(axis=1)
        is_active = is_incomplete[row_indices]
        elements = elements[is_active]
        row_indices = row_indices[is_active]
    return bins


def compute_band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one signed 64-bit LSH key per band of adjacent bins, for each sketch."""
    n_sketches, n_bins = sketches.shape
    salted = mix64(sketches + np.arange(n_bins, dtype=np.uint64) * GOLDEN_GAMMA)
    return (
        salted.reshape(n_sketches, n_bands, n_bins // n_bands)
        .sum(axis=2)
        .view(np.int64)
    )
