"""Tests for rule metrics against reference SQL, and for host blocking on synthetic hosts."""

import random

import duckdb
import numpy as np
import pytest

from smogmill.llm import queries
from smogmill.llm.host_rules import (
    METRIC_COLUMNS,
    estimate_host_failure_rates,
    judge_documents,
)
from tests.checks import assert_matches, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_fuzz_texts,
    generate_random_text,
    read_rows,
)


def test_metrics_match_reference_sql(spark, sample_data, tmp_path):
    fragments = ["a ", "a ", "b ", "é", "A", "\n", "\n", "\r", "#|", " ", "\x0c"]
    texts = [row["text"] for row in read_rows(sample_data / "sf0.001", "documents")]
    docs = make_documents_df(
        spark, [*texts, *generate_fuzz_texts(fragments, 1000, 60), *EDGE_CASE_TEXTS]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        expected = connection.sql(queries.RULE_MEASURES_SQL).to_arrow_table()
    assert_matches(queries.quality_verdicts(spark, str(tmp_path)), expected)


def test_base_rule_threshold_boundaries(spark):
    def make_numeric_text(n: int) -> str:
        return " ".join(map(str, range(10, 10 + n)))

    duplicate_lines = "a b c d #\na b c d #\n"
    texts = [
        make_numeric_text(9),
        make_numeric_text(10),
        duplicate_lines + make_numeric_text(39),
        duplicate_lines + make_numeric_text(40),
    ]
    docs = make_documents_df(spark, texts, source=["h"] * 4)
    assert collect_by_doc_id(judge_documents(docs), *METRIC_COLUMNS, "base_failed") == [
        (9, 18, 0, 0, 0, True),
        (10, 20, 0, 0, 0, False),
        (49, 88, 2, 1, 10, True),
        (50, 90, 2, 1, 10, False),
    ]


def test_blocks_high_failure_host_unless_sample_is_small(spark, in_several_tasks):
    valid_text = generate_random_text(random.Random(0), 30)
    rows = [
        (valid_text, "https://www.Spam.example:8080/a?b"),
        (valid_text, "unlucky.example"),
        (valid_text, None),
    ]
    rows += (
        [("bad", "spam.example")] * 90
        + [("bad", "unlucky.example")] * 2
        + [("bad", None)] * 9
    )
    rows += [
        (text, f"fine{n}.example")
        for n in range(60)
        for text in ["bad", *[valid_text] * 9]
    ]
    texts, sources = zip(*rows)
    result_df = judge_documents(
        make_documents_df(spark, texts, source=sources), rows_per_salt=16
    )
    actual = collect_by_doc_id(result_df, "host", "host_blocked", "kept")
    assert actual[:3] == [
        ("spam.example", True, False),
        ("unlucky.example", False, True),
        (None, False, True),
    ]
    assert [is_kept for _, _, is_kept in actual[1:]] == [
        text == valid_text for text in texts[1:]
    ]
    assert all(is_blocked == (host == "spam.example") for host, is_blocked, _ in actual)


def test_smoothed_host_rates_match_posterior_mean_under_true_prior(spark):
    rng, n_docs = np.random.default_rng(0), 20
    failed = rng.random((2000, n_docs)) < rng.beta(2, 8, (2000, 1))
    hosts = np.arange(failed.size) // n_docs
    rule_results_df = make_documents_df(
        spark, [""] * failed.size, host=hosts, any_failed=failed.ravel()
    )
    for n_failed, rate in collect_tuples(
        estimate_host_failure_rates(rule_results_df), "n_failed", "host_rate"
    ):
        assert rate == pytest.approx((n_failed + 2) / (n_docs + 10), abs=0.02)
