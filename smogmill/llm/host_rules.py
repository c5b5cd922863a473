"""Rule-based document quality filtering and host-level blocking.

A host whose documents often fail the rules is blocked entirely, since its other documents are
suspect too. Its failure rate is shrunk towards the mean across hosts using a beta prior fitted to
them (empirical Bayes). A small host is therefore not blocked over two bad pages, while a large
host's estimate stays close to its observed rate.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    sequence,
    var_samp,
    when,
    xxhash64,
)

from smogmill.llm.core.arrays import (
    span_coverage_mask,
    has_equal_neighbour,
    is_run_start,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
)
from smogmill.llm.core.hashing import hash_ngrams, mix64
from smogmill.llm.core.tasks import Arrays, add_computed_columns
from smogmill.llm.core.texts import Spans, is_whitespace, utf8_bytes
from smogmill.operators.joins import broadcast_if_small
from smogmill.sources.scratch import materialize_as_parquet

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPEAT_WINDOW = 5
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_URL_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*?)\.?\s*(?:[/?#:]|$)"


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. Percentages are relative to the document's word count."""

    min_words: int = 10
    max_repeated_percent: int = 20
    max_symbol_percent: int = 10
    max_duplicate_line_percent: int = 10
    mean_word_length: tuple[int, int] = (2, 15)

    def base_failed(self) -> Column:
        """Flag documents that are too short or too repetitive. These are always rejected."""
        n_words = col("n_words")
        is_repetitive = (
            100 * col("n_repeat_words") > self.max_repeated_percent * n_words
        )
        return (n_words < self.min_words) | is_repetitive

    def any_failed(self) -> Column:
        """Flag documents that fail any rule.

        Tables and code fail the soft rules, so those only count towards the host's failure rate.
        """
        n_words, (min_length, max_length) = col("n_words"), self.mean_word_length
        return (
            self.base_failed()
            | (100 * col("n_symbols") > self.max_symbol_percent * n_words)
            | (100 * col("n_dup_lines") > self.max_duplicate_line_percent * n_words)
            | ~col("word_chars").between(min_length * n_words, max_length * n_words)
        )


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the metrics used by the quality rules. All are 0 for null or empty text.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_symbols` the
    characters `#*$%&|<>`, `n_dup_lines` the non-blank lines that duplicate an earlier line, and
    `n_repeat_words` the words covered by any 5-gram that occurs more than once.
    """
    return add_computed_columns(
        docs, _compute_metrics, ", ".join(f"{name} bigint" for name in METRIC_COLUMNS)
    )


def judge_documents(
    docs: DataFrame,
    origin: str = "source",
    rules: QualityRules = QualityRules(),
    max_host_rate: float = 0.5,
    rows_per_salt: int = 100_000,
) -> DataFrame:
    """Return `doc_id`, `host`, quality metrics, and document and host flags for each input row.

    The `origin` column holds a URL or hostname. A document is `kept` unless `base_failed` is true
    or `host_rate`, the smoothed fraction of the host's rows with `any_failed`, exceeds
    `max_host_rate`. Documents without a host have a null rate and are evaluated individually.
    Rows are not deduplicated.

    Text is read once and never shuffled. The join back to documents is salted to handle skew:
    each host's rate is replicated once per `rows_per_salt` of its documents.
    """
    host = regexp_extract(lower(col(origin).cast("string")), _URL_HOST_PATTERN, 1)
    metrics_df = add_quality_metrics(
        docs.select("doc_id", nullif(host, lit("")).alias("host"), "text")
    )
    failure_flags = {
        "base_failed": rules.base_failed(),
        "any_failed": rules.any_failed(),
    }
    flagged_df = materialize_as_parquet(
        metrics_df.drop("text").withColumns(failure_flags)
    )

    n_salts = ceil(col("n_docs") / rows_per_salt).alias("n_salts")
    host_rates = estimate_host_failure_rates(flagged_df).select(
        "host", "host_rate", n_salts
    )
    skewed_hosts = broadcast_if_small(
        host_rates.where("n_salts > 1").select("host", "n_salts")
    )
    salted_df = flagged_df.join(skewed_hosts, "host", "left").withColumn(
        "salt",
        when(isnull("host"), xxhash64("doc_id")).otherwise(
            pmod(xxhash64("doc_id"), coalesce("n_salts", lit(1)))
        ),
    )
    salt = explode(sequence(lit(0), col("n_salts") - 1)).alias("salt")
    is_blocked = coalesce(col("host_rate") > max_host_rate, lit(False))
    return salted_df.join(
        host_rates.select("host", "host_rate", salt), ["host", "salt"], "left"
    ).select(
        *flagged_df.columns,
        "host_rate",
        is_blocked.alias("host_blocked"),
        (~col("base_failed") & ~is_blocked).alias("kept"),
    )


def estimate_host_failure_rates(flagged_df: DataFrame) -> DataFrame:
    """Return `n_docs`, `n_failed` and the posterior mean `host_rate` for each non-null `host`."""
    host_counts = materialize_as_parquet(
        flagged_df.where(isnotnull("host"))
        .groupBy("host")
        .agg(count("*").alias("n_docs"), count_if("any_failed").alias("n_failed"))
    )
    prior_mean, prior_strength = _fit_beta_prior(host_counts)
    rate = (col("n_failed") + prior_mean * prior_strength) / (
        col("n_docs") + prior_strength
    )
    return host_counts.withColumn("host_rate", rate)


def _fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and strength by the method of moments (Kleinman, 1973).

    Hosts are weighted equally so that a very large one cannot dominate the prior. The strength is
    a document pseudo-count, clamped between 2 (the uniform prior) and 2 plus the mean host size.
    """
    rate = col("n_failed") / col("n_docs")
    mean, variance, mean_inverse_size, mean_size = host_counts.agg(
        avg(rate), var_samp(rate), avg(1 / col("n_docs")), avg("n_docs")
    ).first()
    min_strength = 2.0
    max_strength = 2.0 + (mean_size or 0)
    if not variance or mean_inverse_size == 1:
        return mean or 0.0, max_strength
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    return mean, (
        min(max(1 / correlation - 1, min_strength), max_strength)
        if correlation > 0
        else max_strength
    )


def _compute_metrics(texts: pa.Array) -> Arrays:
    data, offsets = utf8_bytes(texts)
    in_word = ~is_whitespace(data)
    words = Spans.runs(data, offsets, in_word)
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": row_sums(in_word & (data & 0xC0 != 0x80), offsets),
        "n_symbols": row_sums(_IS_SYMBOL[data], offsets),
        "n_dup_lines": _count_duplicate_lines(
            Spans.runs(data, offsets, data != ord("\n")), words
        ),
        "n_repeat_words": _count_repeated_words(words),
    }


def _group_hashes_by_text(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices that group equal hashes from the same text, and a group-start mask."""
    keys = hashes ^ mix64(offsets_to_row_indices(offsets).view(np.uint64))
    order = np.argsort(keys)
    return order, is_run_start(keys[order])


def _count_duplicate_lines(lines: Spans, words: Spans) -> np.ndarray:
    order, is_group_start = _group_hashes_by_text(lines.hashes, lines.offsets)
    word_start_idx, word_end_idx = np.searchsorted(
        words.starts, [lines.starts, lines.ends]
    )
    is_duplicate = word_end_idx > word_start_idx
    is_duplicate[order[is_group_start]] = False
    return row_sums(is_duplicate, lines.offsets)


def _count_repeated_words(words: Spans) -> np.ndarray:
    hashes, offsets = hash_ngrams(words.hashes, words.offsets, REPEAT_WINDOW)
    order, is_group_start = _group_hashes_by_text(hashes, offsets)
    starts = concat_ranges(words.offsets[:-1], np.diff(offsets))[
        order[has_equal_neighbour(is_group_start)]
    ]
    return row_sums(
        span_coverage_mask(len(words.starts), starts, starts + REPEAT_WINDOW),
        words.offsets,
    )
