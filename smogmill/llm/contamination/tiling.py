"""Greedy string tiling of two token sequences, with running Karp-Rabin matching (Wise, 1993).

A tile is a pair of matching spans, one in each sequence. The longest match between unmarked tokens
is tiled first, so no token is used twice. Tiles may appear in any order in either sequence.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from smogmill.llm.core.arrays import sizes_to_offsets
from smogmill.llm.core.hashing import GOLDEN_GAMMA

_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))


class Tile(NamedTuple):
    """A match of `length` tokens, with its start positions in the item and the document."""

    item_start: int
    doc_start: int
    length: int


class _TokenSequence:
    """A token sequence with a mask of tiled tokens and prefix sums for hashing any window."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(
            tokens * np.cumprod(np.full(len(tokens), GOLDEN_GAMMA)), out=self._sums[1:]
        )
        self._shifts = np.cumprod(np.full(len(tokens), _GOLDEN_GAMMA_INVERSE))

    def free_windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and Karp-Rabin hash of every window with no marked tokens."""
        n_marked = sizes_to_offsets(self.marked)
        starts = np.flatnonzero(n_marked[size:] == n_marked[:-size])
        return (
            starts,
            (self._sums[starts + size] - self._sums[starts]) * self._shifts[starts],
        )


def find_greedy_tiles(
    item_tokens: np.ndarray, doc_tokens: np.ndarray, min_length: int
) -> list[Tile]:
    """Find tiles of at least `min_length` tokens between two uint64 token arrays.

    Ties in match length are broken by earliest position in the item, then in the document.
    """
    item = _TokenSequence(item_tokens)
    doc = _TokenSequence(doc_tokens)
    tiles = []
    search_length = max(len(item_tokens), min_length)
    while not item.marked.all():
        queue = [
            (-match.length, match)
            for match in _find_maximal_matches(item, doc, search_length)
        ]
        heapq.heapify(queue)
        while queue and not item.marked.all():
            _, match = heapq.heappop(queue)
            item_marks = item.marked[match.item_start :][: match.length]
            doc_marks = doc.marked[match.doc_start :][: match.length]
            if (occluded := item_marks | doc_marks).any():
                for fragment in _split_occluded_match(match, occluded, search_length):
                    heapq.heappush(queue, (-fragment.length, fragment))
            else:
                item_marks[:] = doc_marks[:] = True
                tiles.append(match)
        if search_length == min_length:
            break
        search_length = max(search_length // 2, min_length)
    return tiles


def _find_maximal_matches(
    item: _TokenSequence, doc: _TokenSequence, search_length: int
) -> Iterator[Tile]:
    """Find windows with equal hashes, then verify and extend each match token by token."""
    item_starts, item_hashes = item.free_windows(search_length)
    doc_starts, doc_hashes = doc.free_windows(search_length)
    item_starts_by_hash = defaultdict(list)
    for start, window_hash in zip(item_starts.tolist(), item_hashes.tolist()):
        item_starts_by_hash[window_hash].append(start)
    hits = np.isin(doc_hashes, item_hashes)
    match_end_by_diagonal = {}
    for doc_start, window_hash in zip(
        doc_starts[hits].tolist(), doc_hashes[hits].tolist()
    ):
        for item_start in item_starts_by_hash[window_hash]:
            diagonal = doc_start - item_start
            if match_end_by_diagonal.get(diagonal, 0) <= doc_start:
                length = _match_length(item, doc, item_start, doc_start)
                match_end_by_diagonal[diagonal] = doc_start + length
                if length >= search_length:
                    yield Tile(item_start, doc_start, length)


def _match_length(
    item: _TokenSequence, doc: _TokenSequence, item_start: int, doc_start: int
) -> int:
    max_length = min(len(item.tokens) - item_start, len(doc.tokens) - doc_start)
    left = slice(item_start, item_start + max_length)
    right = slice(doc_start, doc_start + max_length)
    ends_match = (
        (item.tokens[left] != doc.tokens[right]) | item.marked[left] | doc.marked[right]
    )
    return int(ends_match.argmax()) if ends_match.any() else max_length


def _split_occluded_match(
    match: Tile, occluded: np.ndarray, min_length: int
) -> Iterator[Tile]:
    boundaries = np.flatnonzero(np.diff(occluded, prepend=True, append=True))
    for start, end in boundaries.reshape(-1, 2).tolist():
        if end - start >= min_length:
            yield Tile(match.item_start + start, match.doc_start + start, end - start)
