"""Exact similarity join for oversized LSH buckets, whose members may not all match the first one.

Texts that share boilerplate collide in the same buckets without being similar. To avoid an
all-pairs comparison, they are regrouped by their rarest shingles: under any global shingle order,
the prefixes of two similar sets must overlap (prefix and positional filtering: Xiao, Wang, Lin and
Yu, WWW 2008). A mostly unique text has only unique shingles in its prefix and is pruned.

In the remaining groups, each iteration compares a growing number of pivots with the members of
other components and then removes those pivots. A group is resolved once it is a single component,
so a cluster of near duplicates costs a few comparisons per text. Only large clusters whose pairwise
similarities fall just below the threshold cost more.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from smogmill.llm.core.arrays import offsets_to_row_indices
from smogmill.llm.core.counting import count_cells
from smogmill.llm.core.hashing import top_bits
from smogmill.llm.core.tasks import Arrays, Shared, map_chunks
from smogmill.llm.near_copies.links import SimilarityGraph
from smogmill.llm.near_copies.sketches import SimilarityConfig
from smogmill.operators.joins import join_null_safe

# Shingles are ordered by hashed counts. Collisions weaken pruning but never affect correctness.
_COUNT_BITS = 22
_PIVOT_GROWTH = 8


def link_oversized_buckets(graph: SimilarityGraph, candidate_ids: DataFrame) -> None:
    """Add every edge between the `text_id`s in `candidate_ids` that would merge two components."""
    workspace = graph.work
    texts = workspace.table(graph.texts.join(candidate_ids, "text_id", "left_semi"))
    if texts.isEmpty():
        return
    members = workspace.table(_select_prefix_shingles(texts, graph.similarity))
    for iteration in count(1):
        members = workspace.table(
            _find_unresolved_members(
                members, graph.components, _PIVOT_GROWTH**iteration
            )
        )
        if members.isEmpty():
            return
        graph.verify(_join_with_pivots(members))
        members = members.where("NOT is_pivot").select(
            "shingle", "text_id", "size", "reach"
        )


def _select_prefix_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Select each text's shingles that could be the rarest one it shares with a similar text.

    `reach` is the maximum `size` that the other text can have in that case.
    """

    def compute_cell_indices(batch: pa.RecordBatch) -> np.ndarray:
        return top_bits(similarity.hashed_sets(batch["text"])[0], _COUNT_BITS)

    counts = count_cells(texts.select("text"), compute_cell_indices, 2**_COUNT_BITS)
    shared_counts = Shared(
        texts.sparkSession, counts.astype(np.min_scalar_type(counts.max()))
    )
    min_percent = similarity.min_percent

    def extract_prefixes(batch: pa.RecordBatch) -> Arrays:
        shingles, offsets = similarity.hashed_sets(batch["text"])
        row_indices = offsets_to_row_indices(offsets)
        frequency = shared_counts.value[top_bits(shingles, _COUNT_BITS)]
        order = np.lexsort((frequency, row_indices))
        size = np.diff(offsets)[row_indices]
        remaining = offsets[1:][row_indices] - np.arange(len(order))
        keep = (100 * remaining >= min_percent * size) & (frequency[order] > 1)
        return {
            "shingle": shingles[order][keep].view(np.int64),
            "text_id": batch["text_id"].take(row_indices[keep]),
            "size": size[keep],
            "reach": ((100 + min_percent) * remaining // min_percent - size)[keep],
        }

    return map_chunks(
        texts, extract_prefixes, "shingle bigint, text_id bigint, size int, reach int"
    )


def _find_unresolved_members(
    members: DataFrame, components: DataFrame, n_pivots: int
) -> DataFrame:
    """Return members that may have undiscovered edges, sampling about `n_pivots` pivots per group.

    The smaller of two matching texts has `reach >= size`, so only such members need to be pivots.
    """
    labelled = members.join(components, "text_id")
    is_pivot_candidate = col("reach") >= col("size")
    sample_key = pmod(xxhash64("text_id", lit(n_pivots)), lit(2**40)) / 2**40
    groups = (
        labelled.groupBy("shingle")
        .agg(
            (F.min("component") != F.max("component")).alias("is_divided"),
            count_if(is_pivot_candidate).alias("n_leaders"),
            F.min(when(is_pivot_candidate, col("size"))).alias("least_size"),
            min_by("component", sample_key).alias("usual_component"),
        )
        .where("is_divided AND n_leaders > 0")
    )
    return (
        join_null_safe(labelled, groups, ["shingle"])
        .where("reach >= least_size")
        .select(
            *labelled.columns,
            (is_pivot_candidate & (sample_key * col("n_leaders") < n_pivots)).alias(
                "is_pivot"
            ),
            (col("component") == col("usual_component")).alias("is_usual"),
        )
    )


def _join_with_pivots(members: DataFrame) -> DataFrame:
    """Pair members with pivots. Two joins avoid generating pairs within a group's `usual_component`."""
    pivots = members.where("is_pivot").select(
        "shingle",
        struct("text_id", "size", "reach", "component", "is_usual").alias("leader"),
    )
    candidate_pairs = members.join(
        pivots.where("NOT leader.is_usual"), "shingle"
    ).union(
        members.where("NOT is_usual").join(pivots.where("leader.is_usual"), "shingle")
    )
    return candidate_pairs.where(
        "component != leader.component AND size <= leader.reach AND leader.size <= reach"
    ).select("text_id", col("leader.text_id").alias("pivot"))
