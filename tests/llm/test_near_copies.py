"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pytest

from smogmill.llm import queries
from smogmill.llm.core.hashing import mix64
from smogmill.llm.near_copies.groups import drop_near_duplicates, near_duplicate_groups
from smogmill.llm.near_copies.links import SimilarityGraph
from smogmill.llm.near_copies.sketches import (
    EMPTY_BIN,
    SimilarityConfig,
    compute_band_keys,
    compute_minhash_sketches,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_random_text,
    read_rows,
)

GROUP_COLUMNS = "n_shingles", "component_id", "kept"


def brute_force_near_duplicates(
    texts: list[str | None], shingle_size: int
) -> list[tuple[int, int, bool]]:
    def get_shingles(text: str) -> set:
        tokens = re.findall(
            r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
        )
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        return {" ".join(tokens[start : start + shingle_size]) for start in starts}

    shingle_sets = [get_shingles(text or "") for text in texts]
    component_ids = list(range(len(texts)))
    for (a, shingles_a), (b, shingles_b) in combinations(enumerate(shingle_sets), 2):
        n_shared = len(shingles_a & shingles_b)
        if n_shared and 100 * n_shared >= 80 * (
            len(shingles_a) + len(shingles_b) - n_shared
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(component_ids)
    ]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = generate_random_text(rng, 1)
    return " ".join(tokens)


@pytest.mark.parametrize("size", [9, 90, 900])
def test_sketches_fill_all_bins_and_match_minhash_accuracy(size):
    n_pairs, n_bins, n_exclusive = 300, 200, size // 9
    hashes = mix64(np.arange(n_pairs * (size + n_exclusive), dtype=np.uint64)).reshape(
        n_pairs, -1
    )
    offsets = np.arange(n_pairs + 1) * size
    left, right = (
        compute_minhash_sketches(part.ravel(), offsets, n_bins)
        for part in (hashes[:, n_exclusive:], hashes[:, :-n_exclusive])
    )
    assert (left != EMPTY_BIN).all()
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.005)
    assert estimates.std() <= 1.1 * np.sqrt(0.8 * 0.2 / n_bins)
    assert (
        (compute_band_keys(left, 40) == compute_band_keys(right, 40)).any(axis=1).all()
    )


def test_singleton_set_fills_all_bins_and_empty_set_fills_none():
    empty, singleton = compute_minhash_sketches(
        np.array([7], np.uint64), np.array([0, 0, 1]), 200
    )
    assert (empty == EMPTY_BIN).all() and (singleton != EMPTY_BIN).all()


def test_groups_match_brute_force(spark, in_several_tasks):
    rng = random.Random(1)
    tokens = generate_random_text(rng, 103).split()
    template = generate_random_text(rng, 120)
    chain = [generate_random_text(rng, 100)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    # Of the first text's 100 shingles, the second has exactly 80 and the third 79.
    texts = [" ".join(tokens), " ".join(tokens[:83]), " ".join(tokens[21:]), *chain]
    # A cluster with pairwise similarities near the threshold and no central document.
    texts += [apply_random_edits(rng, template, rng.randint(2, 3)) for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB\n",
        "a b c",
        "É",
        "a a a a",
        "a a a a a a",
    ]
    rng.shuffle(texts)
    groups = near_duplicate_groups(
        make_documents_df(spark, texts), SimilarityConfig(shingle_words=4)
    )
    assert collect_by_doc_id(groups, *GROUP_COLUMNS) == brute_force_near_duplicates(
        texts, 4
    )


def test_large_clusters_need_few_comparisons_without_missing_duplicates(
    spark, monkeypatch
):
    rng = random.Random(2)
    boilerplate = generate_random_text(rng, 70)
    template = generate_random_text(rng, 150)
    dissimilar = [f"{boilerplate} {generate_random_text(rng, 20)}" for _ in range(1000)]
    near_duplicates = [f"{text} twin" for text in dissimilar[-50:]]
    similar = [apply_random_edits(rng, template, 1) for _ in range(1000)]
    comparison_counts = []
    original_verify = SimilarityGraph.verify

    def count_and_verify(graph, pairs):
        comparison_counts.append(pairs.select("text_id", "pivot").distinct().count())
        original_verify(graph, pairs)

    monkeypatch.setattr(SimilarityGraph, "verify", count_and_verify)
    groups = near_duplicate_groups(
        make_documents_df(
            spark, dissimilar + near_duplicates + similar + [template] * 1000
        )
    )
    assert collect_by_doc_id(groups, "component_id") == [
        *range(1000),
        *range(950, 1000),
        *[1050] * 2000,
    ]
    assert sum(comparison_counts) < 15 * 2050


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_random_text(random.Random(3), 60)
    docs = make_documents_df(
        spark, [text, text, f"{text} x", "", "", text], doc_id=[7, 7, 9, 1, 2, None]
    )
    assert collect_by_doc_id(drop_near_duplicates(docs), "doc_id") == [1, 2, 7, None]


def test_texts_with_same_doc_id_are_deduplicated_independently(spark):
    rng = random.Random(4)
    duplicated, unique, base_text = (generate_random_text(rng, 60) for _ in range(3))
    near_duplicates = [base_text, f"{base_text} x"]
    docs = make_documents_df(
        spark,
        [duplicated, duplicated, unique, "", *near_duplicates],
        doc_id=[1, 2, 2, 2, 3, 3],
    )
    lowest_hash_text = min(
        near_duplicates, key=lambda text: hashlib.sha256(text.encode()).digest()
    )
    retained_rows = sorted(
        collect_by_doc_id(drop_near_duplicates(docs), "doc_id", "text")
    )
    assert retained_rows == [
        (1, duplicated),
        (2, ""),
        (2, unique),
        (3, lowest_hash_text),
    ]


def test_report_matches_brute_force_on_sample_data(spark, small_corpus):
    texts = [row["text"] for row in read_rows(small_corpus, "documents")]
    report = queries.near_duplicates(spark, small_corpus)
    assert collect_by_doc_id(report, *GROUP_COLUMNS) == brute_force_near_duplicates(
        texts, 4
    )
