"""One report per corpus operator. Each takes `(spark, data_dir)` and reads the tables in `data_dir`.

Every report has one row per document. Classifiers exclude the `held_out` documents from training so
that accuracy can be measured on them. The `*_SQL` constants are naive reference implementations in
DuckDB SQL, which the tests compare the reports against.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    crc32,
    isnotnull,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from smogmill.llm.contamination.leaks import find_leaks
from smogmill.llm.core.identity import DOCUMENT_KEY, join_findings
from smogmill.llm.host_rules import METRIC_COLUMNS, judge_documents
from smogmill.llm.language import fit_language_identifier
from smogmill.llm.learning.labels import with_labels
from smogmill.llm.near_copies.groups import near_duplicate_groups
from smogmill.llm.near_copies.sketches import SimilarityConfig
from smogmill.llm.quality_classifier import fit_quality_classifier
from smogmill.llm.repeats.passages import remove_repeats
from smogmill.llm.secret_scan import LITERAL, PATTERNS, find_secrets
from smogmill.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from smogmill.llm.tokens.counts import count_tokens
from smogmill.llm.tokens.pieces import encode_and_verify
from smogmill.llm.toxicity import fit_toxicity_classifier

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the predicted language and its probability, training on two thirds of the documents."""
    docs = DOCUMENTS.read(spark, data_dir).withColumn("held_out", _in_fold(1, of=3))
    identifier = fit_language_identifier(docs.where("NOT held_out"))
    return identifier.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secret spans as `kind:start:end`, counts by kind, and a digest of the pattern matches."""

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        return size(F.filter("secrets", lambda finding: finding.kind == kind)).cast(
            "bigint"
        )

    pattern_findings = F.filter("secrets", lambda finding: finding.kind != LITERAL)
    return find_secrets(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        *(count_findings(kind).alias(f"n_{kind}") for kind in PATTERNS),
        sha2(format_spans(pattern_findings), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_findings(LITERAL).alias("n_literal"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 400-byte repeats and report the removal counts and a digest of the remaining bytes."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return remove_repeats(DOCUMENTS.read(spark, data_dir), min_bytes=400).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's group at 80 percent Jaccard similarity on four-word shingles."""
    docs = DOCUMENTS.read(spark, data_dir)
    return near_duplicate_groups(docs, SimilarityConfig(shingle_words=4)).drop("digest")


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each text's SentencePiece ids and whether they decode back to the original text."""
    encoded = encode_and_verify(DOCUMENTS.read(spark, data_dir), PIECE_MODEL)
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's rule metrics and whether it and its host pass the quality filters."""
    host_columns = "any_failed", "host", "host_rate", "host_blocked"
    results = judge_documents(DOCUMENTS.read(spark, data_dir))
    return results.select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", *host_columns
    )


RULE_MEASURES_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, start, words[start:start + 4] AS five
    FROM split, unnest(range(1, len(words) - 3)) AS starts(start)
    QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n
    FROM windows, range(5) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each text's byte and byte-level BPE token counts, and whether it exceeds the context limit."""
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    counts = count_tokens(DOCUMENTS.read(spark, data_dir), BYTE_TOKENIZER)
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the probability that each text is toxic, training on four fifths of the labels."""
    docs, examples = _load_documents_and_examples(spark, data_dir, "toxic")
    return _select_predictions(
        fit_toxicity_classifier(examples).score(docs), threshold=0.5
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the probability that each text is high quality, training on four fifths of the labels.

    The threshold is low so that borderline texts are predicted to be high quality.
    """
    docs, examples = _load_documents_and_examples(spark, data_dir, "quality")
    return _select_predictions(
        fit_quality_classifier(examples).score(docs), threshold=0.3
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, their ids and their maximum coverage."""
    docs = DOCUMENTS.read(spark, data_dir)
    leaks = (
        find_leaks(docs, BENCHMARK.read(spark, data_dir))
        .groupBy(DOCUMENT_KEY)
        .agg(
            F.max("coverage").alias("most"),
            sort_array(collect_set("item_id")).alias("items"),
        )
    )
    return join_findings(docs, leaks, "left").select(
        "doc_id",
        isnotnull("most").alias("contaminated"),
        coalesce("most", lit(0.0)).alias("coverage"),
        coalesce("items", array()).alias("item_ids"),
    )


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold


def _load_documents_and_examples(
    spark: SparkSession, data_dir: str, label: str
) -> tuple[DataFrame, DataFrame]:
    docs = DOCUMENTS.read(spark, data_dir).withColumn("held_out", _in_fold(0, of=5))
    labels = (
        LABELS.read(spark, data_dir).where(~_in_fold(0, of=5)).select("doc_id", label)
    )
    return docs, with_labels(docs, labels.dropna())


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", "held_out", "score", predicted)
