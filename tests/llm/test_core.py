"""Tests for hashing, counting and sorting, checked against plain Python implementations."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from smogmill.llm.core.arrays import iter_chunk_slices
from smogmill.llm.core.counting import count_cells
from smogmill.llm.core.hashing import HashTable, hash_ngrams, mix64
from smogmill.llm.core.sorting import add_prefix_counts
from smogmill.llm.core.texts import extract_terms, split_words
from smogmill.sources.scratch import Workspace
from tests.checks import collect_tuples
from tests.llm.corpora import generate_fuzz_texts


@pytest.mark.parametrize("n", [1, 2, 5])
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(n):
    texts = generate_fuzz_texts(["a", "\x00", "12345678", "é", " ", " ", "\n"], 500, 30)
    words = split_words(pa.array(["sliced off", *texts])[1:])
    hashes, offsets = hash_ngrams(words.hashes, words.offsets, n)
    ngrams = [
        list(zip(*(text.split()[start:] for start in range(n)))) for text in texts
    ]
    assert np.diff(offsets).tolist() == list(map(len, ngrams))
    all_ngrams = sum(ngrams, [])
    assert len(set(zip(all_ngrams, hashes))) == len(set(all_ngrams)) == len(set(hashes))


def test_terms_ignore_case_and_punctuation():
    terms = extract_terms(pa.array(["Ça, VA—bien_2!", "ça va bien 2"]))
    assert terms.offsets.tolist() == [0, 4, 8]
    assert terms.hashes[:4].tolist() == terms.hashes[4:].tolist()


def test_hash_table_handles_collisions_in_last_slot():
    colliding_keys = np.uint64(2**64 - 1) - np.arange(40, dtype=np.uint64)
    keys = np.concatenate(
        [colliding_keys, np.zeros(1, np.uint64), mix64(np.arange(59, dtype=np.uint64))]
    )
    table = HashTable(100)
    assert not table.get(keys).any()
    table.add(keys, np.arange(1, 101))
    assert table.get(keys).tolist() == list(range(1, 101))
    assert not table.get(colliding_keys - np.uint64(40)).any()
    with pytest.raises(ValueError, match="full"):
        table.add(colliding_keys[:1] - np.uint64(40), np.ones(1))


def test_chunks_end_after_row_that_reaches_limit():
    assert list(iter_chunk_slices(np.array([4, 4, 50, 1, 1]), 10)) == [
        slice(0, 3),
        slice(3, 5),
    ]


def test_counts_cells_across_partitions(spark):
    df = spark.range(5000, numPartitions=3)
    counts = count_cells(df, lambda batch: batch["id"].to_numpy() ** 2 % 1001, 1001)
    assert (
        counts.tolist()
        == np.bincount(np.arange(5000) ** 2 % 1001, minlength=1001).tolist()
    )


def test_prefix_counts_span_range_partitions_of_skewed_key(spark, in_several_tasks):
    rng = random.Random(0)
    rows = [
        (rng.choice([0, 1, 1, 1, 2]), number, rng.randrange(2)) for number in range(300)
    ]
    running_counts, expected = Counter(), []
    for row in sorted(rows):
        expected.append((*row, running_counts[0], running_counts[1]))
        running_counts[row[2]] += 1
    with Workspace(spark) as workspace:
        df = spark.createDataFrame(rows, "key int, number int, kind int")
        assert (
            sorted(
                collect_tuples(add_prefix_counts(workspace, df, ["key", "number"], 2))
            )
            == expected
        )
