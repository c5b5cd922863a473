"""SentencePiece encoding by unigram Viterbi search (Kudo, ACL 2018), and decoding.

Each text is segmented into the pieces with the highest total log score. Pieces represent a space
as the marker U+2581, and one is prepended to every text. Out-of-vocabulary characters use byte
fallback. Encoding and decoding are each a single map over the rows with a broadcast vocabulary.

Unigram models store log scores. BPE models store merge ranks instead, which are converted to log
probabilities using Zipf's law. The resulting ids are valid and decode exactly, but may differ from
those produced by BPE merging when several segmentations exist.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from smogmill.llm.core.arrays import (
    to_list_array,
    span_coverage_mask,
    sizes_to_offsets,
    concat_ranges,
    row_sums,
)
from smogmill.llm.core.tasks import Arrays, Shared, add_computed_columns
from smogmill.llm.core.texts import as_binary, utf8_bytes
from smogmill.llm.tokens.files import read_tokenizer_file
from smogmill.llm.tokens.trie import END_SYMBOL, DoubleArrayTrie

SPACE_MARKER = "▁"
_SPACE = ord(" ")
# As in SentencePiece, an out-of-vocabulary character scores this far below the lowest piece score.
_FALLBACK_PENALTY = 10
_FALLBACK = -1
_ENCODING_SCHEMA = "token_ids array<int>, n_tokens bigint"
_CHUNK_BYTES = 2**20


def encode_pieces(docs: DataFrame, model_file: str | Path) -> DataFrame:
    """Encode each full text, adding its `token_ids` and token count `n_tokens`.

    Null and empty texts have no tokens. Ties between segmentations are broken in favour of the
    longest final piece. A literal U+2581 is encoded as bytes so that it does not decode to a
    space. Models that normalise text or lack byte fallback raise `ValueError`.
    """
    vocabulary = Shared(docs.sparkSession, Vocabulary(read_tokenizer_file(model_file)))

    def encode(texts: pa.Array) -> Arrays:
        ids = vocabulary.value.encode(texts)
        return {"token_ids": ids, "n_tokens": ids.value_lengths()}

    return add_computed_columns(
        docs, encode, _ENCODING_SCHEMA, chunk_bytes=_CHUNK_BYTES
    )


def decode_pieces(
    df: DataFrame, model_file: str | Path, output_col: str = "text"
) -> DataFrame:
    """Decode each row's `token_ids` into `output_col`. This is the inverse of `encode_pieces`.

    Null and empty lists decode to an empty string, and control tokens are skipped. Null, unknown
    or out-of-range ids and invalid UTF-8 bytes decode to U+FFFD.
    """
    vocabulary = Shared(df.sparkSession, Vocabulary(read_tokenizer_file(model_file)))
    ids = col("token_ids").cast("array<int>")

    def decode(id_lists: pa.Array) -> Arrays:
        return {output_col: vocabulary.value.decode(id_lists)}

    decoded = add_computed_columns(df, decode, f"`{output_col}` binary", ids)
    return decoded.withColumn(
        output_col, make_valid_utf8(col(output_col).cast("string"))
    )


def encode_and_verify(docs: DataFrame, model_file: str | Path) -> DataFrame:
    """Encode as in `encode_pieces` and add `round_trip`, true if the ids decode to the input text.

    Encoding and decoding run in one pass, since chaining them would need two Python workers per task.
    """
    vocabulary = Shared(docs.sparkSession, Vocabulary(read_tokenizer_file(model_file)))

    def encode_and_verify_batch(texts: pa.Array) -> Arrays:
        ids = vocabulary.value.encode(texts)
        matches_input = pc.equal(vocabulary.value.decode(ids), texts.cast(pa.binary()))
        return {
            "token_ids": ids,
            "n_tokens": ids.value_lengths(),
            "round_trip": matches_input,
        }

    schema = f"{_ENCODING_SCHEMA}, round_trip boolean"
    return add_computed_columns(
        docs, encode_and_verify_batch, schema, chunk_bytes=_CHUNK_BYTES
    )


class Vocabulary:
    """A `.model` file's vocabulary: a trie and log scores for encoding, piece bytes for decoding."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{n:02X}>") for n in range(256)]
        )
        self._unknown_id = processor.unk_id()
        probe = " Ａ́  b\t"
        if self._unknown_id in self._byte_ids:
            raise ValueError("the model has no byte fallback")
        if processor.normalize(probe) != f" {probe}".replace(" ", SPACE_MARKER):
            raise ValueError(
                "the model normalises texts, so they could not be decoded exactly"
            )

        piece_bytes, piece_to_id = [], {}
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                piece_bytes.append(bytes.fromhex(piece[3:5]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                piece_bytes.append(
                    b"" if processor.is_control(piece_id) else "�".encode()
                )
            else:
                piece_bytes.append(piece.replace(SPACE_MARKER, " ").encode())
                if not processor.is_unused(piece_id):
                    piece_to_id[piece_bytes[-1]] = piece_id
        self._spellings = pa.array(piece_bytes, pa.binary())
        self._trie = DoubleArrayTrie(piece_to_id)
        self._spans_words = any(b" " in piece.lstrip(b" ") for piece in piece_to_id)

        # The last entry holds the byte fallback score.
        self.scores = np.zeros(len(piece_bytes) + 1)
        piece_ids = list(piece_to_id.values())
        self.scores[piece_ids] = _log_scores(np.array(processor.get_score(piece_ids)))
        self.scores[_FALLBACK] = self.scores.min() - _FALLBACK_PENALTY

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Each distinct word in the batch is segmented once."""
        data, offsets = utf8_bytes(texts)
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], _SPACE)
        offsets = offsets + sizes_to_offsets(is_nonempty)
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self._spans_words:
            is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = as_binary(data, bounds).dictionary_encode()
        ids = self._segment(words.dictionary).take(words.indices)
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(bounds, offsets)]
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, stripping the leading space added during encoding."""
        flat_ids = ids.flatten().fill_null(self._unknown_id).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._spellings)),
            flat_ids,
            self._unknown_id,
        )
        data, offsets = utf8_bytes(self._spellings.take(flat_ids))
        texts = as_binary(
            data, offsets[sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
        )
        without_first_byte = pc.binary_replace_slice(texts, 0, 1, b"")
        return pc.if_else(pc.starts_with(texts, " "), without_first_byte, texts)

    def _segment(self, words: pa.Array) -> pa.ListArray:
        data, offsets = utf8_bytes(words)
        symbols = np.insert(data.astype(np.int32), offsets, END_SYMBOL)
        offsets = offsets + np.arange(len(offsets))
        starts, ends, piece_ids = self._lattice(symbols)
        path = _find_best_path(len(symbols), starts, ends, self.scores.take(piece_ids))

        ids_by_position = np.full(len(symbols), -1, np.int32)
        ids_by_position[starts[path]] = piece_ids[path]
        fallback_edges = path[piece_ids[path] == _FALLBACK]
        fallback_positions = concat_ranges(
            starts[fallback_edges], ends[fallback_edges] - starts[fallback_edges]
        )
        ids_by_position[fallback_positions] = self._byte_ids[
            symbols[fallback_positions]
        ]
        return to_list_array(
            ids_by_position[ids_by_position >= 0],
            sizes_to_offsets(row_sums(ids_by_position >= 0, offsets)),
        )

    def _lattice(
        self, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return an edge per piece match, plus a fallback edge per out-of-vocabulary character."""
        starts, ends, piece_ids = self._trie.matches(symbols)
        char_starts = np.flatnonzero(symbols & 0xC0 != 0x80)
        char_ends = np.zeros(len(symbols), np.int32)
        char_ends[char_starts[:-1]] = char_starts[1:]
        char_ends[symbols == END_SYMBOL] = 0
        char_ends[starts[char_ends.take(starts) == ends]] = 0
        oov_starts = np.flatnonzero(char_ends)
        fallback_edges = (
            oov_starts,
            char_ends[oov_starts],
            np.full(len(oov_starts), _FALLBACK),
        )
        return tuple(
            map(np.concatenate, zip((starts, ends, piece_ids), fallback_edges))
        )


def _log_scores(raw_scores: np.ndarray) -> np.ndarray:
    """Return log scores, converting BPE merge ranks using Zipf's law.

    All-integer scores are treated as merge ranks. BPE models list pieces by descending frequency.
    """
    if (raw_scores != np.round(raw_scores)).any():
        return raw_scores
    weights = 1 / np.arange(1, len(raw_scores) + 1)
    return np.log(weights / weights.sum()).astype(np.float32)


def _find_best_path(
    size: int, starts: np.ndarray, ends: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Return the edge indices of the highest-scoring path through each segment of a lattice.

    Every path passes through the positions that no edge spans, so the segments between them are
    searched in parallel: step `k` extends the paths that end `k` bytes into their segment.
    """
    is_interior = span_coverage_mask(size, starts + 1, ends)
    positions = np.arange(size)
    position_depths = positions - np.maximum.accumulate(
        np.where(is_interior, 0, positions)
    )
    edge_depths = position_depths.astype(
        np.min_scalar_type(position_depths.max())
    ).take(starts)
    order = np.argsort(edge_depths, kind="stable")

    best_scores = np.full(size, -np.inf)
    backpointers = np.full(size, -1)
    for depth, edges in enumerate(
        np.split(order, np.cumsum(np.bincount(edge_depths))[:-1])
    ):
        path_scores = scores.take(edges) + (
            best_scores.take(starts.take(edges)) if depth else 0
        )
        targets = ends.take(edges)
        improved_indices = np.flatnonzero(path_scores > best_scores.take(targets))
        improved_targets = targets.take(improved_indices)
        best_scores[improved_targets], backpointers[improved_targets] = (
            path_scores.take(improved_indices),
            edges.take(improved_indices),
        )

    path = [backpointers[~is_interior & (backpointers >= 0)]]
    while len(path[-1]):
        sources = starts.take(path[-1])
        path.append(backpointers.take(sources[is_interior.take(sources)]))
    return np.concatenate(path)
