"""Document keys and deduplication, so that each distinct text is processed only once.

IDs in a merged corpus can be null or duplicated, so a document is identified by its ID and a digest
of its text. This composite join key also avoids skew by spreading duplicate texts across tasks.
"""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    sha2,
    unhex,
)

from smogmill.llm.core.tasks import unique_column_name

DOCUMENT_KEY = ["doc_id", "digest"]


def text_digest() -> Column:
    """Return the binary SHA-256 digest of `text`, treating null as an empty string."""
    digest = unhex(sha2(col("text").cast("string"), 256))
    return coalesce(digest, lit(hashlib.sha256().digest()))


def select_keyed_texts(docs: DataFrame, text: Column) -> DataFrame:
    """Select `doc_id`, the `digest` of the original text, and the given expression as `text`."""
    doc_id = col("doc_id").cast("bigint")
    return docs.select(doc_id, text_digest().alias("digest"), text.alias("text"))


def deduplicate_by_digest(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per `digest` with its minimum `doc_id`, the aggregates and a `text_id`.

    `text_id` is a compact surrogate key. It is nondeterministic, so the result must be materialized
    before use.
    """
    unique_texts = df.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), *aggregates
    )
    return unique_texts.withColumn("text_id", monotonically_increasing_id())


def join_findings(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Join documents to findings on `doc_id` (null-safe) and `digest`."""
    left_digest, right_id, right_digest = (
        unique_column_name(docs, base_name) for base_name in ("own", "id", "digest")
    )
    renamed = findings.withColumnsRenamed({"doc_id": right_id, "digest": right_digest})
    join_condition = col("doc_id").eqNullSafe(col(right_id)) & (
        col(left_digest) == col(right_digest)
    )
    joined = docs.withColumn(left_digest, text_digest()).join(
        renamed, join_condition, how
    )
    return joined.drop(left_digest, right_id, right_digest)
