"""Near-duplicate document detection with locality-sensitive hashing (LSH).

1. Sketch every text and deduplicate exact copies.
2. Bucket the unique texts by each band of their sketches. Verify each text against its bucket's
   first member, using the full shingle sets.
3. Apply an exact filter to the remaining pairs in buckets of three or more; see `crowds`.
4. Compute the connected components of the verified edges.

There are no false positives. A true match is missed only if the two sketches share no band: with
the default 40 bands of 5 bins, about once in ten million pairs at exactly 80 percent similarity,
and less often above that.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    isnotnull,
    isnull,
    struct,
    when,
)

from smogmill.llm.core.arrays import to_list_array
from smogmill.llm.core.identity import (
    DOCUMENT_KEY,
    select_keyed_texts,
    deduplicate_by_digest,
    text_digest,
)
from smogmill.llm.core.tasks import (
    Arrays,
    add_computed_columns,
    unique_column_name,
    sanitize_text,
)
from smogmill.llm.near_copies.crowds import link_oversized_buckets
from smogmill.llm.near_copies.links import SimilarityGraph
from smogmill.llm.near_copies.sketches import (
    SimilarityConfig,
    compute_band_keys,
    compute_minhash_sketches,
)
from smogmill.operators.joins import join_null_safe
from smogmill.sources.scratch import Workspace, materialize_as_parquet


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    n_bands: int = 40,
    band_size: int = 5,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `digest` for each input row.

    `component_id` is the minimum id in the connected component, and that document is `kept`; ties
    within a component go to the smallest `digest`. Texts without words and rows with a null id are
    never matched and always kept. Thresholds well below 80 percent need more or shorter bands.
    """

    def compute_lsh_buckets(texts: pa.Array) -> Arrays:
        shingles, offsets = similarity.hashed_sets(texts)
        band_keys = compute_band_keys(
            compute_minhash_sketches(shingles, offsets, n_bands * band_size), n_bands
        )
        buckets = to_list_array(band_keys.ravel(), np.arange(len(offsets)) * n_bands)
        return {"n_shingles": np.diff(offsets), "buckets": buckets}

    texts = select_keyed_texts(docs, sanitize_text())
    with Workspace(docs.sparkSession) as workspace:
        with_buckets = add_computed_columns(
            texts, compute_lsh_buckets, "n_shingles bigint, buckets array<bigint>"
        )
        sketched = workspace.table(with_buckets.drop("text"))
        comparable = sketched.where("doc_id IS NOT NULL AND n_shingles > 0")
        unique_texts = workspace.table(
            deduplicate_by_digest(comparable, first("buckets").alias("buckets"))
        )
        members = workspace.table(_find_shared_buckets(unique_texts))
        text_keys = unique_texts.drop("buckets")
        candidate_keys = workspace.table(
            text_keys.join(members.select("text_id").distinct(), "text_id")
        )
        candidates = texts.join(candidate_keys, DOCUMENT_KEY).dropDuplicates(
            DOCUMENT_KEY
        )
        graph = SimilarityGraph(
            workspace, workspace.table(candidates.select("text_id", "text")), similarity
        )
        candidate_pairs = members.where("text_id != pivot")
        graph.verify(candidate_pairs)
        link_oversized_buckets(
            graph, candidate_pairs.where("n_members > 2").select("text_id")
        )
        return materialize_as_parquet(
            _build_dedup_results(sketched, text_keys, graph.components)
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each near-duplicate group, unchanged."""
    digest_col = unique_column_name(docs, "digest")
    join_keys = ["doc_id", digest_col]
    duplicates = (
        near_duplicate_groups(docs, similarity).where("NOT kept").select(DOCUMENT_KEY)
    )
    keyed_docs = docs.where(isnotnull("doc_id")).withColumn(digest_col, text_digest())
    deduplicated = keyed_docs.join(
        duplicates.toDF(*join_keys), join_keys, "left_anti"
    ).dropDuplicates(join_keys)
    return docs.where(isnull("doc_id")).unionByName(deduplicated.drop(digest_col))


def _find_shared_buckets(unique_texts: DataFrame) -> DataFrame:
    members = unique_texts.select("text_id", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("text_id").alias("pivot"), count("*").alias("n_members")
    )
    return join_null_safe(members, buckets.where("n_members > 1"), ["bucket"])


def _build_dedup_results(
    sketched: DataFrame, text_keys: DataFrame, components: DataFrame
) -> DataFrame:
    doc_key = struct(*DOCUMENT_KEY)
    keyed_components = components.join(text_keys, "text_id")
    min_keys = keyed_components.groupBy("component").agg(F.min(doc_key).alias("least"))
    with_min_keys = join_null_safe(components, min_keys, ["component"])
    canonical_by_digest = text_keys.join(with_min_keys, "text_id", "left").select(
        "digest", coalesce("least", doc_key).alias("least")
    )
    canonical_key = coalesce(when(isnotnull("doc_id"), col("least")), doc_key)
    return sketched.join(canonical_by_digest, "digest", "left").select(
        "doc_id",
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        canonical_key.eqNullSafe(doc_key).alias("kept"),
        "digest",
    )
