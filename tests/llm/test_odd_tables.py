"""Contract tests for all operators on empty tables, edge-case rows and column name collisions."""

import pytest
from pyspark.sql.functions import lit

from smogmill.llm.contamination.leaks import find_leaks
from smogmill.llm.host_rules import judge_documents
from smogmill.llm.language import fit_language_identifier
from smogmill.llm.near_copies.groups import near_duplicate_groups
from smogmill.llm.quality_classifier import fit_quality_classifier
from smogmill.llm.queries import BYTE_TOKENIZER, PIECE_MODEL
from smogmill.llm.repeats.passages import remove_repeats
from smogmill.llm.secret_scan import find_secrets
from smogmill.llm.tokens.counts import count_tokens
from smogmill.llm.tokens.pieces import encode_pieces
from smogmill.llm.toxicity import fit_toxicity_classifier
from tests.checks import recording_plans
from tests.llm.corpora import (
    BENCHMARK_ITEM,
    collect_by_doc_id,
    make_edge_case_documents_df,
)


def find_benchmark_leaks(docs):
    items = docs.sparkSession.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    return find_leaks(docs, items)


# Each entry is (operator, output column, expected value for null or empty text).
OPERATORS = {
    "language": (
        lambda docs: fit_language_identifier(docs).predict(docs),
        "lang_pred",
        "und",
    ),
    "secrets": (find_secrets, "secrets", []),
    "repeats": (remove_repeats, "kept_bytes", b""),
    "near copies": (near_duplicate_groups, "kept", True),
    "pieces": (lambda docs: encode_pieces(docs, PIECE_MODEL), "token_ids", []),
    "rules": (judge_documents, "kept", False),
    "counts": (lambda docs: count_tokens(docs, BYTE_TOKENIZER), "n_tokens", 0),
    "toxicity": (
        lambda docs: fit_toxicity_classifier(docs).score(docs),
        "score",
        pytest.approx(0.5, abs=0.5),
    ),
    "quality": (lambda docs: fit_quality_classifier(docs).score(docs), "score", 0.5),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_case_rows_and_empty_input(spark, name):
    operator, column, expected_default = OPERATORS[name]
    docs = make_edge_case_documents_df(spark)
    with recording_plans() as plans:
        result = operator(docs)
    assert not any("CartesianProduct" in plan or "NestedLoop" in plan for plan in plans)
    assert len(result.columns) == len({col_name.lower() for col_name in result.columns})
    ids, values = zip(
        *collect_by_doc_id(result.select("doc_id", column), "doc_id", column)
    )
    assert ids == (0, 1, 2, 2, 3, 4, None)
    assert values[0] == values[1] == expected_default
    assert values[2] == values[3]
    assert None not in values

    empty_result = operator(docs.limit(0))
    assert empty_result.dtypes == result.dtypes
    assert empty_result.collect() == []


def test_finds_leaks_at_end_of_long_text_and_with_null_doc_id(spark):
    docs = make_edge_case_documents_df(spark)
    assert collect_by_doc_id(find_benchmark_leaks(docs), "doc_id", "coverage") == [
        (3, 1.0),
        (None, 1.0),
    ]
    assert find_benchmark_leaks(docs.limit(0)).collect() == []
    assert find_leaks(docs, docs.limit(0).withColumn("item_id", lit(1))).collect() == []
