"""Compare the prefixes of adjacent suffixes within one batch of the suffix array.

A suffix that starts between anchors is a head of a few bytes followed by an anchor's suffix. When
sorted by head and then by that anchor's rank, suffixes that begin with the same window are adjacent.

A window that may have duplicates in another batch is emitted with its SHA-256 for later matching.
"""

from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from smogmill.llm.core.arrays import has_equal_neighbour, is_run_start
from smogmill.llm.core.tasks import Arrays
from smogmill.llm.core.texts import utf8_bytes
from smogmill.llm.repeats.anchors import Anchors

OCCURRENCE_FIELDS = "start: int, end: int, is_repeated: boolean, digest: binary"


class Occurrence(NamedTuple):
    """A span of repeated windows, or a single window with a digest for matching its duplicates."""

    start: int
    end: int
    is_repeated: bool
    digest: bytes | None


def compare_neighbours(suffixes: pa.RecordBatch, window: int) -> Arrays:
    """Find the occurrences in a batch of anchors in suffix order, each with its `head` and `tail`."""
    heads, head_offsets = utf8_bytes(suffixes["head"])
    tails, tail_offsets = utf8_bytes(suffixes["tail"])
    head_sizes = np.diff(head_offsets)
    tail_sizes = np.diff(tail_offsets)
    lcp = _common_prefix_lengths(tails, tail_sizes, window)

    min_head_sizes = np.full(len(lcp), window)
    max_head_sizes = np.full(len(lcp), -1)
    order = np.arange(len(lcp))
    head_groups = np.zeros(len(lcp), np.int64)
    boundary_windows = []
    for size in range(head_sizes.max() + 1):
        if size:
            is_long_enough = head_sizes[order] >= size
            keys = (
                head_groups[is_long_enough] * 256
                + heads[head_offsets[1:][order[is_long_enough]] - size]
            )
            head_order = np.argsort(keys, kind="stable")
            order = order[is_long_enough][head_order]
            head_groups = np.cumsum(is_run_start(keys[head_order]))
        tail_groups = np.cumsum(lcp < window - size)
        is_group_start = is_run_start(head_groups, tail_groups[order])
        is_repeated = has_equal_neighbour(is_group_start)
        repeated = order[is_repeated]
        min_head_sizes[repeated], max_head_sizes[repeated] = (
            np.minimum(min_head_sizes[repeated], size),
            size,
        )

        is_boundary = (tail_groups[order] == tail_groups[0]) | (
            tail_groups[order] == tail_groups[-1]
        )
        needs_digest = (
            is_group_start & is_boundary & (tail_sizes[order] >= window - size)
        )
        boundary_windows.append(
            (
                order[needs_digest],
                np.full(needs_digest.sum(), size),
                is_repeated[needs_digest],
            )
        )

    boundary_rows, boundary_sizes, boundary_is_repeated = map(
        np.concatenate, zip(*boundary_windows)
    )
    digests = [
        sha256(
            heads[end - n : end].tobytes() + tails[start:][: window - n].tobytes()
        ).digest()
        for end, start, n in zip(
            head_offsets[1:][boundary_rows], tail_offsets[boundary_rows], boundary_sizes
        )
    ]
    # All windows of an anchor overlap in its lookahead, so its repeated windows form a single span.
    rows = np.flatnonzero(max_head_sizes >= 0)
    anchors = suffixes["anchor"].to_numpy()
    boundary_starts = anchors[boundary_rows] - boundary_sizes
    return {
        "text_id": suffixes["text_id"].take(np.append(rows, boundary_rows)),
        "start": np.append((anchors - max_head_sizes)[rows], boundary_starts),
        "end": np.append((anchors - min_head_sizes)[rows], boundary_starts) + window,
        "is_repeated": np.append(np.ones(len(rows), bool), boundary_is_repeated),
        "digest": [None] * len(rows) + digests,
    }


def find_unanchored_occurrences(
    data: np.ndarray, offsets: np.ndarray, anchors: Anchors, window: int
) -> list[list[Occurrence]]:
    """Return, for each text, the occurrences among its unanchored windows.

    Unanchored text is nearly periodic, so it has few distinct windows. Each is emitted once per run.
    """
    occurrences = [[] for _ in offsets[1:]]
    for text_index, first_start, last_start in zip(
        *(column.tolist() for column in anchors.bare_windows())
    ):
        segment, shift = (
            data[first_start : last_start + window].tobytes(),
            first_start - offsets[text_index],
        )
        first_seen: dict[bytes, int] = {}
        starts = range(last_start - first_start + 1)
        first_positions = np.array(
            [first_seen.setdefault(segment[pos : pos + window], pos) for pos in starts]
        )
        is_repeated = np.bincount(first_positions)[first_positions] > 1
        run_bounds = (
            np.flatnonzero(np.diff(is_repeated, prepend=False, append=False)) + shift
        )
        occurrences[text_index] += [
            Occurrence(a, b - 1 + window, True, None)
            for a, b in run_bounds.reshape(-1, 2)
        ]
        occurrences[text_index] += [
            Occurrence(
                shift + pos,
                shift + pos + window,
                is_repeated[pos],
                sha256(content).digest(),
            )
            for content, pos in first_seen.items()
        ]
    return occurrences


def _common_prefix_lengths(
    tails: np.ndarray, sizes: np.ndarray, window: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in bytes, of each tail and the previous one."""
    padded = np.zeros((len(sizes), window + 1), np.uint8)
    padded[np.arange(window + 1) < sizes[:, None]] = tails
    is_mismatch = padded[1:] != padded[:-1]
    is_mismatch[np.arange(len(is_mismatch)), np.minimum(sizes[1:], sizes[:-1])] = True
    return np.append(0, is_mismatch.argmax(axis=1))
