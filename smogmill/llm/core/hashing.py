"""Vectorized 64-bit hashing of byte strings, and a compact hash table keyed by the results.

The hashes are deterministic across machines and runs. They are not cryptographic.
"""

import numpy as np

from smogmill.llm.core.arrays import sizes_to_offsets, concat_ranges

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, OOPSLA 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer to uint64 values. Each seed gives a different mapping."""
    mixed = values + np.uint64((seed + 1) * int(GOLDEN_GAMMA) % 2**64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Return the most significant bits of each hash as an index below `2 ** bits`."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the bytes of each half-open span."""
    words, sizes = sliding_uint64(data), ends - starts
    hashes = mix64(words[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    long_spans = np.flatnonzero(sizes > 8)
    if len(long_spans):
        n_extra_words = (sizes[long_spans] - 1) // 8
        word_indices = concat_ranges(np.ones_like(long_spans), n_extra_words)
        word_starts = np.repeat(starts[long_spans], n_extra_words) + 8 * word_indices
        remaining = np.repeat(ends[long_spans], n_extra_words) - word_starts
        word_hashes = mix64(
            words[word_starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        ) + word_indices.view(np.uint64)
        hashes[long_spans] += np.add.reduceat(
            mix64(word_hashes), sizes_to_offsets(n_extra_words)[:-1]
        )
    return mix64(hashes + sizes.astype(np.uint64))


def hash_ngrams(
    tokens: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each row's n-grams, in order, and their row offsets."""
    n_windows = max(len(tokens) - n + 1, 0)
    hashes = tokens[:n_windows].astype(np.uint64)
    for step in range(1, n):
        hashes *= GOLDEN_GAMMA
        hashes += tokens[step : step + n_windows]
    is_within_row = np.ones(n_windows, bool)
    cross_row_starts = (offsets[1:, None] - np.arange(1, n)).ravel()
    is_within_row[
        cross_row_starts[(cross_row_starts >= 0) & (cross_row_starts < n_windows)]
    ] = False
    return mix64(hashes[is_within_row], n), sizes_to_offsets(
        np.maximum(np.diff(offsets) - n + 1, 0)
    )


class HashTable:
    """A map from 64-bit hashes to positive counts, using two flat arrays and linear probing.

    It holds up to `capacity` keys, at 24 to 48 bytes each.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.size = 0
        self._bits = max(2 * capacity - 1, 1).bit_length()
        self._keys = np.zeros(2**self._bits, np.uint64)
        self._values = np.zeros(2**self._bits, np.int32)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or 0 if the key is absent."""
        return self._values[self._slots(keys)]

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be distinct and not already in the table."""
        if self.size + len(keys) > self.capacity:
            raise ValueError("the table is full")
        self.size += len(keys)
        while len(keys):
            slots = self._slots(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or the empty slot where it would be inserted."""
        slots = top_bits(keys, self._bits)
        unresolved = np.flatnonzero(self._keys[slots] != keys)
        while len(unresolved := unresolved[self._values[slots[unresolved]] > 0]):
            slots[unresolved] = (slots[unresolved] + 1) % len(self._keys)
            unresolved = unresolved[self._keys[slots[unresolved]] != keys[unresolved]]
        return slots
