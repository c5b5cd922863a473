"""Tests for token counts and SentencePiece IDs using reference libraries and round trips."""

import random
import struct

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from smogmill.llm import queries
from smogmill.llm.queries import BYTE_TOKENIZER, PIECE_MODEL
from smogmill.llm.tokens.counts import count_tokens
from smogmill.llm.tokens.files import read_tokenizer_file
from smogmill.llm.tokens.pieces import decode_pieces, encode_pieces
from smogmill.llm.tokens.trie import END_SYMBOL, DoubleArrayTrie
from tests.checks import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_fuzz_texts,
    read_rows,
)

TEXT_FRAGMENTS = [
    *(" ", " ", "  ", "\n", "\t", "\x1c", "\x85", " ", " ", "\x00"),
    *(
        "'",
        "'s",
        "'ll",
        "'re",
        "'S",
        "s",
        "l",
        "e",
        "the",
        "B",
        "1",
        "٣",
        "!",
        "é",
        "́",
    ),
    *("中", "😀", "\U00011f04", "\U0010ffff", "<|endoftext|>", "<|", "<s>", "<0x41>"),
]


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialise a unigram model with the given synthetic pieces, byte fallback and no normalisation."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(f"<0x{n:02X}>", 0, 6) for n in range(256)),
    ]
    pieces += [encode_piece(text, score, 1) for text, score in scores.items()]
    byte_fallback_spec = encode_field(2, b"\x18\x01\x98\x02\x01")
    keep_whitespace_spec = encode_field(3, b"\x20\x00")
    return b"".join([*pieces, byte_fallback_spec, keep_whitespace_spec])


def get_reference_counts(texts: list[str | None]) -> list[tuple[int, int]]:
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(BYTE_TOKENIZER))
    filled_texts = [text or "" for text in texts]
    encoded = tokenizer.encode_batch(filled_texts, add_special_tokens=False)
    return [
        (len(text.encode()), len(tokens)) for text, tokens in zip(filled_texts, encoded)
    ]


@pytest.mark.parametrize(
    "sizes", [{}, {"table_size": 5, "cache_size": 50}], ids=["roomy", "tight"]
)
def test_counts_match_reference_regardless_of_table_and_cache_size(spark, sizes):
    texts = [*generate_fuzz_texts(TEXT_FRAGMENTS, 20_000, 10), *EDGE_CASE_TEXTS]
    counts = count_tokens(make_documents_df(spark, texts), BYTE_TOKENIZER, **sizes)
    assert "Exchange" not in get_physical_plan(counts)
    assert collect_by_doc_id(counts, "n_bytes", "n_tokens") == get_reference_counts(
        texts
    )


def test_count_report_matches_reference_on_sample_data(spark, small_corpus):
    expected = get_reference_counts(
        [row["text"] for row in read_rows(small_corpus, "documents")]
    )
    report = collect_by_doc_id(
        queries.token_counts(spark, small_corpus), "n_bytes", "n_tokens", "over_limit"
    )
    assert report == [
        (n_bytes, n_tokens, n_tokens > 512) for n_bytes, n_tokens in expected
    ]


def test_count_tokens_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(make_documents_df(spark, ["a"]), "word_bpe_49k.json")


def test_trie_finds_all_key_occurrences():
    rng = random.Random(0)
    alphabet = [0, 1, 2, 97, 254, 255]
    keys = {bytes(rng.choices(alphabet, k=rng.randint(1, 5))): n for n in range(400)}
    text = bytes(rng.choices(alphabet, k=500))
    matches = DoubleArrayTrie(keys).matches(np.array([*text, END_SYMBOL]))
    assert set(zip(*matches)) == {
        (start, start + len(key), value)
        for key, value in keys.items()
        for start in range(500)
        if text.startswith(key, start)
    }


@pytest.mark.parametrize("inner", ["abé", "abé▁"], ids=["within words", "across words"])
def test_unigram_encoding_matches_sentencepiece(spark, tmp_path, inner):
    rng = random.Random(1)
    pieces = {
        rng.choice(["", "▁"]) + piece for piece in generate_fuzz_texts(inner, 150, 4)
    } - {"", "é"}
    scores = {piece: -rng.randrange(2**6, 2**12) / 2**8 for piece in sorted(pieces)}
    (tmp_path / "unigram.model").write_bytes(build_unigram_model(scores))
    texts = generate_fuzz_texts("aabbé  中", 3000, 25)
    encoded = encode_pieces(make_documents_df(spark, texts), tmp_path / "unigram.model")
    processor = SentencePieceProcessor(model_proto=build_unigram_model(scores))
    assert collect_by_doc_id(encoded, "token_ids") == processor.encode(texts)


def test_texts_round_trip_through_decode_pieces_and_sentencepiece(spark):
    texts = [
        *generate_fuzz_texts([*TEXT_FRAGMENTS, "▁"], 5000, 12),
        *EDGE_CASE_TEXTS,
        "a" * 3000,
        " " * 3000,
        "中文" * 50_000,
    ]
    encoded = encode_pieces(make_documents_df(spark, texts), PIECE_MODEL)
    ids, decoded = zip(
        *collect_by_doc_id(decode_pieces(encoded, PIECE_MODEL), "token_ids", "text")
    )
    processor = SentencePieceProcessor(model_proto=read_tokenizer_file(PIECE_MODEL))
    assert (
        list(decoded)
        == list(map(processor.decode, ids))
        == [text or "" for text in texts]
    )


def test_decode_handles_null_special_and_invalid_ids(spark):
    id_lists = [None, [], [1, 2], [0], [None], [-1, 10**6], [3 + 0xFF]]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, token_ids array<int>"
    )
    assert collect_by_doc_id(decode_pieces(df, PIECE_MODEL), "text") == [
        "",
        "",
        "",
        "�",
        "�",
        "��",
        "�",
    ]


def test_sample_texts_round_trip_with_token_count_close_to_bpe(spark, small_corpus):
    processor = SentencePieceProcessor(model_proto=read_tokenizer_file(PIECE_MODEL))
    bpe_encodings = processor.encode(
        [row["text"] for row in read_rows(small_corpus, "documents")]
    )
    report = queries.piece_encodings(spark, small_corpus)
    counts, round_trips = zip(*collect_by_doc_id(report, "n_tokens", "round_trip"))
    assert all(round_trips)
    assert sum(counts) == pytest.approx(sum(map(len, bpe_encodings)), rel=0.03)
