"""Compute exact token counts for a byte-level BPE tokenizer using a two-tier map-side lookup.

A text's token count is the sum over its pre-tokens, most of which are frequent ones. The token
counts of frequent pre-tokens are broadcast in a compact hash table. Each worker encodes the misses
and stores their counts in a local cache. Pre-tokens are never shuffled.
"""

import json
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from smogmill.llm.core.arrays import row_sums
from smogmill.llm.core.hashing import HashTable
from smogmill.llm.core.tasks import (
    Arrays,
    Shared,
    add_computed_columns,
    map_chunks,
    sanitize_text,
)
from smogmill.llm.core.texts import Spans, extract_spans, utf8_bytes
from smogmill.llm.tokens.files import read_tokenizer_file
from smogmill.llm.tokens.pretokens import PreTokenizer


def _build_byte_alphabet() -> np.ndarray:
    """Map printable bytes to themselves and the rest to U+0100 onwards, as byte-level BPE does."""
    is_printable = np.array(
        [chr(value).isprintable() and value != 0x20 for value in range(256)]
    )
    return np.where(
        is_printable, np.arange(256), 0xFF + np.cumsum(~is_printable)
    ).astype("<u2")


_BYTE_ALPHABET = _build_byte_alphabet()


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    table_size: int = 2**18,
    cache_size: int = 2**21,
    sample_bytes: int = 2**24,
) -> DataFrame:
    """Add `n_bytes` and `n_tokens` for each full text. Both are 0 for null or empty texts.

    Counts match the `tokenizers` library for the same `.json` file, excluding BOS and EOS tokens.
    A special token's string counts as one token. Unsupported tokenizers raise `ValueError`.

    The broadcast table holds the `table_size` most frequent pre-tokens in a sample of about
    `sample_bytes`, and each worker caches up to `cache_size` others. These three parameters only
    affect performance.
    """
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer_file(tokenizer_file).decode()
    with Shared(
        spark, _TokenCounter(tokenizer_json, HashTable(0), cache_size)
    ) as sample_counter:
        length_table = _build_pretoken_length_table(
            docs, sample_counter, table_size, sample_bytes
        )
    counter = Shared(spark, _TokenCounter(tokenizer_json, length_table, cache_size))
    return add_computed_columns(
        docs, lambda texts: counter.value.count(texts), "n_bytes long, n_tokens long"
    )


class _TokenCounter:
    """A per-worker token counter backed by a broadcast lookup table and a local cache."""

    def __init__(self, tokenizer_json: str, length_table: HashTable, cache_size: int):
        self._definition = tokenizer_json
        self._special = _special_token_pattern(json.loads(tokenizer_json))
        self._frequent = length_table
        self._cache_size = cache_size
        self._cache = HashTable(0)

    @cached_property
    def _model(self):
        return Tokenizer.from_str(self._definition).model

    @cached_property
    def pre_tokenizer(self) -> PreTokenizer:
        return PreTokenizer()

    def count(self, texts: pa.Array) -> Arrays:
        segments = pc.split_pattern_regex(texts, self._special)
        pretokens = self.pre_tokenizer.split(segments.flatten())
        lengths = self._frequent.get(pretokens.hashes)
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = self.lengths_through_cache(pretokens, misses)
        # Every segment of a text except the last is followed by a special token.
        segment_counts = row_sums(lengths, pretokens.offsets).astype(np.int64) + 1
        n_tokens = row_sums(segment_counts, segments.offsets.to_numpy()) - 1
        return {"n_bytes": pc.binary_length(texts), "n_tokens": n_tokens}

    def lengths_through_cache(
        self, pretokens: Spans, indices: np.ndarray
    ) -> np.ndarray:
        hashes = pretokens.hashes[indices]
        lengths = self._cache.get(hashes)
        misses = np.flatnonzero(lengths == 0)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        new_lengths = self._encode(pretokens, indices[misses[first_indices]])
        lengths[misses] = new_lengths[inverse]
        if self._cache.size + len(new_hashes) > self._cache.capacity:
            self._cache = HashTable(self._cache_size)
        self._cache.add(new_hashes[: self._cache_size], new_lengths[: self._cache_size])
        return lengths

    def _encode(self, pretokens: Spans, indices: np.ndarray) -> np.ndarray:
        pretoken_bytes = extract_spans(
            pretokens.data, pretokens.starts[indices], pretokens.ends[indices]
        )
        data, offsets = utf8_bytes(pretoken_bytes)
        chars = _BYTE_ALPHABET[data].tobytes().decode("utf-16-le")
        bounds = offsets.tolist()
        tokenize = self._model.tokenize
        return np.array(
            [len(tokenize(chars[start:end])) for start, end in zip(bounds, bounds[1:])],
            np.int32,
        )


def _special_token_pattern(config: dict) -> str:
    """Validate that counts are additive over pre-tokens and return a regex for the added tokens."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or config["model"].get("dropout")
        or any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
    longest_first = sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )
    return "|".join(map(re.escape, longest_first)) or r"[^\s\S]"


def _build_pretoken_length_table(
    docs: DataFrame, counter: Shared[_TokenCounter], table_size: int, sample_bytes: int
) -> HashTable:
    """Build the first-tier lookup table from pre-tokens repeated within chunks of a bounded sample."""

    def count_repeated_pretokens(batch: pa.RecordBatch) -> Arrays:
        pretokens = counter.value.pre_tokenizer.split(batch["text"])
        hashes, first_indices, counts = np.unique(
            pretokens.hashes, return_index=True, return_counts=True
        )
        lengths = counter.value.lengths_through_cache(
            pretokens, first_indices[counts > 1]
        )
        return {
            "hash": hashes[counts > 1].view(np.int64),
            "uses": counts[counts > 1],
            "length": lengths,
        }

    texts = docs.select(sanitize_text().alias("text"))
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    sample = texts.sample(min(sample_bytes / n_bytes, 1.0), seed=0)
    stats = map_chunks(
        sample, count_repeated_pretokens, "hash long, uses int, length int"
    ).toArrow()
    hashes, first_indices, inverse = np.unique(
        stats["hash"], return_index=True, return_inverse=True
    )
    top_indices = np.argsort(-np.bincount(inverse, stats["uses"]), kind="stable")[
        :table_size
    ]
    table = HashTable(len(top_indices))
    table.add(
        hashes[top_indices].view(np.uint64),
        stats["length"].to_numpy()[first_indices[top_indices]],
    )
    return table
