"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each pass merges every node into its leader, the locally reachable node with the lowest hash, and
contracts the graph to the edges between leaders. A pass removes at least a quarter of the nodes on
average, so the number of passes is logarithmic in the graph's size, regardless of its diameter.
Local reachability spans one task's batch of edges, which usually eliminates most passes. Edges are
never grouped by node, so even a node with a third of all edges does not cause task skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from smogmill.operators.joins import join_null_safe
from smogmill.sources.scratch import Workspace, checkpoint_rows

MAX_EDGES_IN_MEMORY = 2_000_000


def label_components(
    nodes: DataFrame, edges: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Add a `component` label to rows with a bigint `node`. Connected nodes share a label.

    `edges` is undirected, with the bigint columns `a` and `b`. Each component is labelled with one
    of its node ids, which may differ between runs.
    """
    labelled_nodes = nodes.withColumn("component", col("node"))
    with Workspace(edges.sparkSession) as workspace:
        edges = workspace.table(_deduplicate_edges(edges))
        mappings = []
        while n_edges := edges.count():
            # Coalesce as the graph shrinks, or each task would have too few edges to contract.
            n_partitions = -(-n_edges // edges_in_memory)
            chosen_leaders = _choose_leaders(
                edges.coalesce(n_partitions), len(mappings), edges_in_memory
            )
            leaders = workspace.table(chosen_leaders.coalesce(n_partitions))
            contracted_edges = _replace_with_leaders(
                _replace_with_leaders(edges, "a", leaders), "b", leaders
            )
            edges = workspace.table(
                _deduplicate_edges(contracted_edges).coalesce(n_partitions)
            )
            mappings.append(leaders)

        # Later passes have fewer nodes, so compose the leader mappings in reverse order.
        while len(mappings) > 1:
            later_mapping = mappings.pop()
            mappings.append(
                workspace.table(
                    _replace_with_leaders(mappings.pop(), "leader", later_mapping)
                )
            )
        return (
            _replace_with_leaders(
                labelled_nodes, "component", checkpoint_rows(mappings[0])
            )
            if mappings
            else labelled_nodes
        )


def find_component_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Map each node from 0 to `n_nodes` - 1 to the lowest node in its connected component."""
    root = np.arange(n_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, compressed := root[root]):
            root = compressed
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    return root


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, leaving unmatched nodes unchanged."""
    lookup = leaders.select(col("member").alias(column), col("leader").alias("_new"))
    joined_df = join_null_safe(df, lookup, [column], "left")
    return joined_df.withColumn(column, coalesce("_new", column)).drop("_new")


def _choose_leaders(edges: DataFrame, seed: int, edges_in_memory: int) -> DataFrame:
    def propose_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(batch)
            n_buffered += batch.num_rows
            if n_buffered >= edges_in_memory:
                yield _find_local_leaders(pa.Table.from_batches(buffer))
                buffer, n_buffered = [], 0
        if buffer:
            yield _find_local_leaders(pa.Table.from_batches(buffer))

    # For a fixed seed, xxhash64 of a bigint is one-to-one, so ranks never tie.
    ranks = {
        f"rank_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")
    }
    return (
        edges.withColumns(ranks)
        .mapInArrow(propose_leaders, "member bigint, leader bigint, rank bigint")
        .groupBy("member")
        .agg(min_by("leader", "rank").alias("leader"))
    )


def _find_local_leaders(edges: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["a"], edges["b"]])
    endpoint_ranks = np.concatenate([edges["rank_a"], edges["rank_b"]])
    ranks, first_idx, inverse_idx = np.unique(
        endpoint_ranks, return_index=True, return_inverse=True
    )
    members = endpoints[first_idx]
    leader_idx = find_component_roots(len(members), *np.split(inverse_idx, 2))
    return pa.record_batch(
        {"member": members, "leader": members[leader_idx], "rank": ranks[leader_idx]}
    )
