"""A double-array trie over bytes (Aoe, 1989), with vectorised matching at all positions of a batch."""

from collections import deque
from collections.abc import Mapping
from itertools import groupby

import numpy as np

# Sentinel outside the byte range. No key contains it, so no match can cross it.
END_SYMBOL = 256


class DoubleArrayTrie:
    """A trie where node `n`'s child for symbol `s` is `base[n] + s`, if `check[base[n] + s] == n`."""

    def __init__(self, values: Mapping[bytes, int]):
        """Build the trie. Keys must be non-empty and values must be non-negative."""
        bases, parents, node_values = {}, {}, {}
        occupied = bytearray(b"\1")
        queue = deque([(0, 0, sorted(values))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                node_values[node] = values[keys.pop(0)]
            branches = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if branches:
                bases[node] = base = _allocate_slots(occupied, list(branches))
                for byte, group in branches.items():
                    parents[base + byte] = node
                    queue.append((base + byte, depth + 1, group))

        def to_array(entries: dict[int, int], default: int) -> np.ndarray:
            array = np.full(len(occupied) + END_SYMBOL + 1, default, np.int32)
            array[list(entries)] = list(entries.values())
            return array

        self._base = to_array(bases, 0)
        self._check = to_array(parents, -1)
        self._value = to_array(node_values, -1)

    def matches(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and value of every key match. `symbols` must end with `END_SYMBOL`."""
        starts = np.arange(len(symbols), dtype=np.int32)
        nodes = np.zeros_like(starts)
        matches_by_depth = []
        while len(starts):
            depth = len(matches_by_depth)
            children = self._base.take(nodes) + symbols[depth:].take(starts)
            active_indices = np.flatnonzero(self._check.take(children) == nodes)
            starts = starts.take(active_indices)
            nodes = children.take(active_indices)
            values = self._value.take(nodes)
            terminal_indices = np.flatnonzero(values >= 0)
            matches_by_depth.append(
                (
                    match_starts := starts.take(terminal_indices),
                    match_starts + depth + 1,
                    values.take(terminal_indices),
                )
            )
        return tuple(map(np.concatenate, zip(*matches_by_depth)))


def _allocate_slots(occupied: bytearray, labels: list[int]) -> int:
    """Reserve a free slot for each label and return their base. `labels` must be in ascending order."""
    # Only single-child nodes fill gaps. Multiple children rarely fit, so search near the end for them.
    slot = (
        labels[0]
        if len(labels) == 1
        else max(labels[0], len(occupied) - 2 * END_SYMBOL)
    )
    while True:
        occupied.extend(bytes(max(0, slot + END_SYMBOL + 1 - len(occupied))))
        if occupied[slot]:
            slot = occupied.index(0, slot)
        elif any(occupied[slot - labels[0] + label] for label in labels):
            slot += 1
        else:
            break
    for label in labels:
        occupied[slot - labels[0] + label] = 1
    return slot - labels[0]
