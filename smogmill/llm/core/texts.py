"""Flat array representations of text batches: bytes, code points and word spans."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from smogmill.llm.core.arrays import sizes_to_offsets, concat_ranges
from smogmill.llm.core.hashing import hash_spans


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of non-null texts, and their row offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of non-null texts and their row offsets."""
    joined = str(utf8_bytes(texts)[0], "utf-8")
    points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return points, sizes_to_offsets(pc.utf8_length(texts).to_numpy())


def as_binary(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from bytes and offsets. The inverse of `utf8_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def extract_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    """Return the bytes of each half-open span."""
    return as_binary(
        data[concat_ranges(starts, ends - starts)], sizes_to_offsets(ends - starts)
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, or tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass
class Spans:
    """Byte spans in a batch of texts. Spans `offsets[i]:offsets[i + 1]` belong to text `i`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def runs(
        cls, data: np.ndarray, text_offsets: np.ndarray, byte_classes: np.ndarray
    ) -> "Spans":
        """Find maximal runs of same-class bytes within each text. Class 0 marks delimiters."""
        is_boundary = np.empty(len(data) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[text_offsets] = True
        in_span = byte_classes.astype(bool, copy=False)
        starts = np.flatnonzero(is_boundary[:-1] & in_span)
        ends = np.flatnonzero(is_boundary[1:] & in_span) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each span."""
        return hash_spans(self.data, self.starts, self.ends)


def split_words(texts: pa.Array) -> Spans:
    """Split texts on ASCII whitespace, preserving case and punctuation."""
    data, offsets = utf8_bytes(texts)
    return Spans.runs(data, offsets, ~is_whitespace(data))


def extract_terms(texts: pa.Array) -> Spans:
    """Tokenize texts into lowercase runs of Unicode letters and digits."""
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    )
