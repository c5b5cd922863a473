"""Tests for repeated-passage removal against a brute-force count of sliding windows."""

import hashlib
import random
import re
from collections import Counter
from itertools import compress, pairwise

import pytest

from smogmill.llm import queries
from smogmill.llm.repeats import passages
from smogmill.llm.repeats.difference_cover import compute_suffix_ranks
from smogmill.sources.scratch import Workspace
from tests.checks import collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_fuzz_texts,
    generate_random_text,
    read_rows,
)


def brute_force_repeats(
    texts: list[str | None], window: int
) -> list[tuple[list[dict], bytes]]:
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [text[start : start + window] for start in range(len(text) - window + 1)]
        for text in encoded
    ]
    counts = Counter(
        substring for text_windows in windows for substring in text_windows
    )
    results = []
    for text, text_windows in zip(encoded, windows):
        keep_mask = bytearray(b"\1" * len(text))
        for start, substring in enumerate(text_windows):
            if counts[substring] > 1:
                keep_mask[start : start + window] = bytes(window)
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\0+", keep_mask)
        ]
        results.append((spans, bytes(compress(text, keep_mask))))
    return results


@pytest.mark.parametrize("depth", [3, 27])
def test_suffix_ranks_are_lexicographic_up_to_depth(spark, in_several_tasks, depth):
    texts = [
        *generate_fuzz_texts("aab", 40, 40),
        "a" * 50,
        "ab" * 20,
        "mississippi",
        "mississippi",
    ]
    rows = [
        (text_id, pos, ord(char))
        for text_id, text in enumerate(texts)
        for pos, char in enumerate(text)
    ]
    with Workspace(spark) as workspace:
        symbols = spark.createDataFrame(rows, "text_id long, position int, symbol long")
        ranked = sorted(
            collect_tuples(
                compute_suffix_ranks(workspace, symbols, depth),
                "rank",
                "text_id",
                "position",
            )
        )
    assert len(ranked) == len(rows)
    prefixes = [
        (rank, texts[text_id][pos : pos + depth]) for rank, text_id, pos in ranked
    ]
    for (rank, prefix), (next_rank, next_prefix) in pairwise(prefixes):
        assert prefix == next_prefix or (prefix < next_prefix and rank < next_rank)


@pytest.mark.parametrize("window", [24, 400])
def test_removed_spans_match_brute_force(spark, in_several_tasks, monkeypatch, window):
    # Limit each chunk to a few suffixes so that most matching suffixes fall in different chunks.
    monkeypatch.setattr(passages, "_STRETCH_BYTES", 40 * window + 3000)
    rng = random.Random(window)

    def make_filler() -> str:
        return generate_random_text(rng, rng.randint(0, 30))

    source = generate_random_text(rng, window)[: 6 * window]
    shared = generate_random_text(rng, window // 4)
    # Excerpts overlap by about one window, producing many matches just below the length threshold.
    starts = rng.choices(range(5 * window), k=60)
    excerpts = [
        source[start:][: window + rng.randint(-2, window // 8)] for start in starts
    ]
    texts = [make_filler() + excerpt + make_filler() for excerpt in excerpts]
    texts += [make_filler() + shared + make_filler() for _ in range(60)]
    for size in (window - 1, window, window + 1):
        passage = generate_random_text(rng, window)[:size]
        duplicated = generate_random_text(rng, window)[:size]
        texts += [f"<{passage}>{make_filler()}[{passage}]", duplicated, duplicated]
    for pattern in (
        "x",
        "\x00",
        "é ",
        "seven7 ",
        generate_random_text(rng, 9),
        generate_random_text(rng, 25),
    ):
        for size in (window, window + 3, 2 * window):
            texts.append(make_filler() + (pattern * 2 * window)[:size] + make_filler())
    texts += [
        "y" * window,
        "z" * (window + 1),
        f"1{'w' * window}2",
        f"3{'w' * window}4",
    ]
    # A passage split across two adjacent documents must not count as a repeat.
    full_passage = generate_random_text(rng, window)[:window]
    first_half = full_passage[: window // 2]
    second_half = full_passage[window // 2 :]
    texts += [
        full_passage,
        generate_random_text(rng, window) + first_half,
        second_half + generate_random_text(rng, window),
        *EDGE_CASE_TEXTS,
    ]

    result = passages.remove_repeats(make_documents_df(spark, texts), window)
    assert collect_by_doc_id(
        result, "removed_spans", "kept_bytes"
    ) == brute_force_repeats(texts, window)


def test_texts_with_same_doc_id_have_repeats_removed_independently(spark):
    rng = random.Random(0)
    duplicated = generate_random_text(rng, 300)
    passage = generate_random_text(rng, 70)
    texts_with_passage = [
        f"{generate_random_text(rng, n_words)} {passage} {generate_random_text(rng, 5)}"
        for n_words in (5, 90)
    ]
    texts = [
        duplicated,
        duplicated,
        *texts_with_passage,
        generate_random_text(rng, 70),
        "short",
    ]
    docs = make_documents_df(
        spark, texts, doc_id=[1, 2, 2, 2, 2, 2], row=list(range(6))
    )
    result = (
        passages.remove_repeats(docs).drop("doc_id").withColumnRenamed("row", "doc_id")
    )
    assert collect_by_doc_id(
        result, "removed_spans", "kept_bytes"
    ) == brute_force_repeats(texts, 400)


def test_report_matches_brute_force_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    texts = [row["text"] for row in read_rows(data_dir, "documents")]
    sizes = [len(text.encode()) for text in texts]
    expected = [
        (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for size, (spans, kept_bytes) in zip(sizes, brute_force_repeats(texts, 400))
    ]
    report = queries.repeated_passages(spark, data_dir)
    assert (
        collect_by_doc_id(report, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
