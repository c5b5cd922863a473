"""Content-defined anchors: positions selected by the following bytes, so equal passages share them.

Anchors form a string synchronising set (Kempa and Kociumaka, STOC 2019) and split a text into
phrases. A phrase extends from its anchor through the bytes that determine the next anchor. No phrase
is therefore a prefix of another, and comparing suffixes by phrase is equivalent to comparing by byte.
"""

from dataclasses import dataclass

import numpy as np

from smogmill.llm.core.arrays import offsets_to_row_indices
from smogmill.llm.core.hashing import GOLDEN_GAMMA, sliding_uint64


@dataclass(frozen=True)
class AnchorConfig:
    """Anchor selection parameters for detecting repeats of `window` bytes."""

    window: int

    def __post_init__(self):
        if self.window < 4:
            raise ValueError("a repeat must have at least 4 bytes")

    @property
    def spacing(self) -> int:
        """The number of positions that contain about two anchors on average."""
        return self.window // 3

    @property
    def gram(self) -> int:
        """The number of bytes hashed at each position."""
        return min(8, self.spacing)

    @property
    def lookahead(self) -> int:
        """The number of bytes that determine whether a position is an anchor."""
        return self.spacing + self.gram

    @property
    def longest_head(self) -> int:
        """How far before an anchor a window can start and still contain the anchor's full lookahead."""
        return self.window - self.lookahead


class Anchors:
    """The anchors of a batch of texts. All positions are relative to the start of the batch.

    A position is an anchor if, among the hashes from that position through `spacing` positions
    later, the first or the last is the strict minimum. Text with a short period has no anchors.
    """

    def __init__(
        self, data: np.ndarray, text_offsets: np.ndarray, config: AnchorConfig
    ):
        ngrams = sliding_uint64(data) & np.uint64(2 ** (8 * config.gram) - 1)
        hashes = (ngrams * GOLDEN_GAMMA >> np.uint64(32)).astype(np.uint32)
        minima = _sliding_minimum(hashes, config.spacing)
        last_hashes = hashes[config.spacing :]
        starts = np.flatnonzero(
            (hashes[: len(last_hashes)] < minima[1:]) | (last_hashes < minima[:-1])
        )
        starts = starts[starts < len(data)]
        text_ends = text_offsets[np.searchsorted(text_offsets, starts, "right")]

        self._geometry = config
        self._text_offsets = text_offsets
        self.starts = starts[starts + config.lookahead <= text_ends]
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self.texts = offsets_to_row_indices(self.offsets)

    def head_starts(self) -> np.ndarray:
        """Return, for each anchor, the start of the earliest window in which it is the first anchor."""
        after_previous = np.append(0, self.starts + 1)[:-1]
        earliest = np.maximum(after_previous, self._text_offsets[self.texts])
        return np.maximum(earliest, self.starts - self._geometry.longest_head)

    def tail_ends(self) -> np.ndarray:
        """Return the end of the window starting at each anchor, clipped to the end of the text."""
        return np.minimum(
            self.starts + self._geometry.window, self._text_offsets[self.texts + 1]
        )

    def phrase_ends(self) -> np.ndarray:
        """Return the end of each anchor's phrase. Bytes beyond its tail never affect a comparison."""
        next_starts = np.append(self.starts, self._text_offsets[-1])[1:]
        return np.minimum(next_starts + self._geometry.lookahead, self.tail_ends())

    def bare_windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first start and last start of each run of unanchored windows."""
        config = self._geometry
        text_offsets = self._text_offsets
        first_starts = np.insert(self.starts + 1, self.offsets[:-1], text_offsets[:-1])
        last_starts = np.insert(
            self.starts - config.longest_head - 1,
            self.offsets[1:],
            text_offsets[1:] - config.window,
        )
        text_indices = offsets_to_row_indices(
            self.offsets + np.arange(len(self.offsets))
        )
        is_nonempty = first_starts <= last_starts
        return (
            text_indices[is_nonempty],
            first_starts[is_nonempty],
            last_starts[is_nonempty],
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
