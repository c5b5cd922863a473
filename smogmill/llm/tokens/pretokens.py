r"""Split a batch of texts into byte-level BPE pre-tokens. Tokens never cross their boundaries.

Boundaries are found by a vectorised comparison of adjacent characters and match the standard regex:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import sys

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from smogmill.llm.core.texts import Spans, code_points, utf8_bytes

_UNSEEN, _LETTER, _NUMBER, _SYMBOL, _BLANK = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _SYMBOL: "!"}
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class PreTokenizer:
    """A pre-tokenizer that lazily infers and caches character classes from the `tokenizers` library.

    Python's own tables may use a different Unicode version, which would give different boundaries.
    """

    def __init__(self):
        self._library = ByteLevel(add_prefix_space=False)
        self._classes = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)

    def split(self, texts: pa.Array) -> Spans:
        """Return the pre-token spans of each text."""
        codepoints, offsets = code_points(texts)
        classes = self._classify(codepoints)
        is_text_boundary = np.zeros(len(codepoints) + 1, bool)
        is_text_boundary[offsets] = True
        is_boundary = is_text_boundary.copy()
        is_boundary[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before a word. If it is a space, attach it to the word.
        last_whitespace = np.flatnonzero(
            (classes == _BLANK) & is_boundary[1:] & ~is_text_boundary[1:]
        )
        is_boundary[last_whitespace] = True
        is_boundary[last_whitespace + 1] = codepoints[last_whitespace] != ord(" ")

        apostrophes = np.flatnonzero(is_boundary[:-1] & (codepoints == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for step, letter in enumerate(suffix, 1):
                matches = matches[~is_text_boundary[matches + step]]
                matches = matches[codepoints[matches + step] == ord(letter)]
            is_boundary[matches + 1] = False
            is_boundary[matches + 1 + len(suffix)] = True

        data, byte_offsets = utf8_bytes(texts)
        char_starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        bounds = char_starts[np.flatnonzero(is_boundary)]
        return Spans(
            data, bounds[:-1], bounds[1:], np.searchsorted(bounds, byte_offsets)
        )

    def _classify(self, codepoints: np.ndarray) -> np.ndarray:
        classes = self._classes.take(codepoints)
        if classes.all():
            return classes
        for codepoint in np.unique(codepoints[classes == _UNSEEN]):
            matching_classes = (
                char_class
                for char_class, example in _CHAR_CLASS_EXAMPLES.items()
                if self._is_uncut(example + chr(codepoint))
            )
            self._classes[codepoint] = next(matching_classes, _BLANK)
        return self._classes.take(codepoints)

    def _is_uncut(self, text: str) -> bool:
        return len(self._library.pre_tokenize_str(text)) == 1
