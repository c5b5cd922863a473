"""Tests for benchmark contamination detection, checked against naive tiling of every pair."""

import random
import re
from itertools import product

import numpy as np
import pytest

from smogmill.llm import queries
from smogmill.llm.contamination import leaks
from smogmill.llm.contamination.tiling import find_greedy_tiles
from smogmill.llm.core.hashing import mix64
from tests.checks import collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_fuzz_texts,
    generate_random_text,
    read_rows,
)


def naive_greedy_tiling(item, doc, min_length: int) -> list[tuple[int, int, int]]:
    item, doc, tiles = [*item, None], [*doc, None], []
    while True:
        longest_match = 0, 0, 0
        for i, j in product(range(len(item)), range(len(doc))):
            length = 0
            while item[i + length] is not None and item[i + length] == doc[j + length]:
                length += 1
            if length > longest_match[2]:
                longest_match = i, j, length
        i, j, length = longest_match
        if length < min_length:
            return tiles
        tiles.append(longest_match)
        item[i : i + length] = doc[j : j + length] = [None] * length


def make_benchmark_df(spark, texts, **columns):
    return make_documents_df(spark, texts, **columns).withColumnRenamed(
        "doc_id", "item_id"
    )


@pytest.mark.parametrize("min_length", [1, 2, 4])
def test_greedy_tiling_matches_naive_implementation(min_length):
    for item, doc in zip(
        generate_fuzz_texts("aab", 300, 25, seed=1),
        generate_fuzz_texts("aabc", 300, 40, seed=2),
    ):
        tokens = (
            mix64(np.array(list(text.encode()), np.uint64)) for text in (item, doc)
        )
        assert find_greedy_tiles(*tokens, min_length) == naive_greedy_tiling(
            item, doc, min_length
        )


def test_detects_reordered_and_partial_copies(spark):
    rng = random.Random(0)
    tokens = generate_random_text(rng, 40).split()
    item = " ".join(tokens)
    chunks = [" ".join(tokens[i : i + 5]) for i in range(0, 40, 5)]
    texts = [
        f"{generate_random_text(rng, 20_000)} {item}",
        "; so, ".join(reversed(chunks)).upper(),
        " ".join(tokens[:20]),
        " ".join(tokens[:19]),
        " and ".join(" ".join(tokens[i : i + 3]) for i in range(0, 40, 3)),
        " ".join(chunks[:2] * 4),
        "is it a short item",
        "is it a short one",
        *EDGE_CASE_TEXTS,
    ]
    items = make_benchmark_df(
        spark,
        [item, item, "Is it a short item?", "a short", "", None],
        doc_id=[5, 5, None, 6, 7, 8],
    )
    actual = collect_by_doc_id(
        leaks.find_leaks(make_documents_df(spark, texts), items),
        "doc_id",
        "item_id",
        "coverage",
    )
    assert actual == [(0, 5, 1.0), (1, 5, 1.0), (2, 5, 0.5), (6, None, 1.0)]


def test_drops_contaminated_rows_by_text_regardless_of_doc_id(spark, in_several_tasks):
    rng = random.Random(1)
    item = generate_random_text(rng, 40)
    clean = f"{item[:50]} {generate_random_text(rng, 30)}"
    contaminated = f"{generate_random_text(rng, 30)} {item}"
    ids = [1, 1, None, None, 2, 2, 3]
    docs = make_documents_df(
        spark,
        [clean, contaminated, clean, contaminated, contaminated, contaminated, item],
        doc_id=ids,
    )
    items = make_benchmark_df(spark, [item])
    assert collect_by_doc_id(leaks.find_leaks(docs, items), "doc_id") == [1, 2, 3, None]
    clean_docs = leaks.drop_contaminated(docs, items)
    assert collect_by_doc_id(clean_docs, "doc_id", "text") == [
        (1, clean),
        (None, clean),
    ]


def test_seed_join_finds_all_matching_pairs(spark, in_several_tasks):
    fragments = ["a ", "a ", "a ", "b ", "c ", "d "]
    items = generate_fuzz_texts(fragments, 25, 24, seed=3)
    texts = generate_fuzz_texts(fragments, 60, 50, seed=4)
    expected = []
    for (doc_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        n_tokens = len(item.split())
        n_covered = sum(
            length
            for _, _, length in naive_greedy_tiling(item.split(), text.split(), 4)
        )
        if n_covered and n_covered >= max(n_tokens / 2, min(n_tokens, 10)):
            expected.append((doc_id, item_id, n_covered / n_tokens))
    actual = leaks.find_leaks(
        make_documents_df(spark, texts), make_benchmark_df(spark, items)
    )
    assert len(expected) > 50
    assert sorted(collect_tuples(actual, "doc_id", "item_id", "coverage")) == expected


def test_report_flags_sample_documents_containing_benchmark_items(spark, small_corpus):
    def read_normalized_texts(table_name: str) -> list[str]:
        texts = (row["text"].lower() for row in read_rows(small_corpus, table_name))
        return [" ".join(re.findall(r"\w+", text)) for text in texts]

    items = read_normalized_texts("benchmark")
    expected_item_ids = [
        [n for n, item in enumerate(items) if item in text]
        for text in read_normalized_texts("documents")
    ]
    report = queries.benchmark_contamination(spark, small_corpus)
    assert collect_by_doc_id(report, "contaminated", "item_ids") == [
        (bool(ids), ids) for ids in expected_item_ids
    ]
