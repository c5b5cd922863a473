"""Tests for what each pipeline stage filters or transforms. The test credential is fake."""

import random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from smogmill.llm.queries import PIECE_MODEL
from smogmill.llm.tokens.pieces import decode_pieces
from tests.llm.corpora import (
    BENCHMARK_ITEM,
    collect_by_doc_id,
    make_documents_df,
    make_edge_case_documents_df,
    generate_random_text,
)

STAGES = dict(corpus_pipeline.STAGES)
RETAINED_EDGE_CASE_IDS = {
    "language_id": [2, 2, 3, 4, None],
    "near_dedup": [0, 1, 2, 3, 4, None],
    "decontamination": [0, 1, 2, 2, 4],
    "secret_scan": [0, 1, 2, 2, 3, 4, None],
    "sentencepiece": [0, 1, 2, 2, 3, 4, None],
}


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    items = make_documents_df(spark, [BENCHMARK_ITEM]).toDF("item_id", "text")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, data_dir):
    rng = random.Random(0)
    clean_texts = [
        generate_random_text(rng, 80, alphabet)
        for alphabet in ["abcdefghilmnorstu", "αβγδεζ"] * 15
    ]
    secret_template = generate_random_text(rng, 50) + ' password = "{}"'
    rejected_texts = [
        "123 456",
        None,
        clean_texts[0],
        f"{clean_texts[1]} αβ",
        f"{generate_random_text(rng, 50)} {BENCHMARK_ITEM}",
    ]
    texts = [*clean_texts, secret_template.format("hunter2!"), *rejected_texts]
    docs = make_documents_df(
        spark, texts, lang=["aa", "bb"] * 15 + [None] * 6, source=["h"] * 36
    )
    docs = docs.withColumn("n_chars", length("text").cast("long"))
    docs.write.parquet(f"{data_dir}/documents.parquet")

    result = decode_pieces(corpus_pipeline.run(spark, data_dir), PIECE_MODEL)
    expected = [*clean_texts, secret_template.format("[REDACTED]")]
    assert collect_by_doc_id(result, "doc_id", "text", "n_chars", "round_trip") == [
        (doc_id, text, len(text), True) for doc_id, text in enumerate(expected)
    ]


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name):
    docs = make_edge_case_documents_df(spark)
    result = STAGES[name](spark, docs, data_dir)
    assert collect_by_doc_id(result.select("doc_id", "kept"), "doc_id", "kept") == [
        (doc_id, "mine") for doc_id in RETAINED_EDGE_CASE_IDS[name]
    ]
    assert name == "sentencepiece" or result.dtypes == docs.dtypes
    assert STAGES[name](spark, docs.limit(0), data_dir).collect() == []
