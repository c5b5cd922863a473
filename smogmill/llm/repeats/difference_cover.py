"""Suffix sorting by the difference cover {1, 2} modulo 3, using joins, windows and distributed sorts.

This is DC3 (Kärkkäinen and Sanders, ICALP 2003; parallel version: Kulla and Sanders, 2007):

1. Sort the symbol triples at positions 1 and 2 modulo 3, and assign them order-preserving codes.
2. Recursively sort the suffixes of the encoded strings. This ranks the sampled suffixes.
3. Merge in the remaining suffixes. After skipping one or two symbols, any two suffixes being
   compared both continue with a sampled suffix.

Each document is a separate string, so no suffix crosses a document boundary and no window partition
is larger than one document. Rows keep their position through the recursion: at stride `s`, the
positions of a document that are equal modulo `s` form one string.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, lead, lit, when

from smogmill.llm.core.sorting import add_prefix_counts, encode_sort_keys
from smogmill.sources.scratch import Workspace

POSITION_KEY = ["text_id", "position"]
_TRIPLE_COLUMNS = ["first", "second", "third"]
_END_SENTINEL = -1


def compute_suffix_ranks(
    workspace: Workspace, symbols: DataFrame, depth: int, stride: int = 1
) -> DataFrame:
    """Compute the `rank` of the suffix at each `text_id` and `position`, across all documents.

    Each document's positions must be contiguous from 0, each with a non-negative `symbol`. Recursion
    stops once a code represents `depth` symbols: suffixes that differ within that many symbols are
    ranked correctly, and the others may be ranked in any order or tie.
    """
    triple = [
        _lead_by_stride("symbol", n, stride).alias(name)
        for n, name in enumerate(_TRIPLE_COLUMNS)
    ]
    sample = symbols.select(*POSITION_KEY, *triple).where(_residue(stride) != 0)
    if 3 * stride < depth:
        encoded_triples = encode_sort_keys(workspace, sample, _TRIPLE_COLUMNS, "symbol")
        sample_ranks = compute_suffix_ranks(
            workspace, encoded_triples, depth, 3 * stride
        )
    else:
        counts = add_prefix_counts(
            workspace,
            sample.withColumn("kind", lit(0)),
            _TRIPLE_COLUMNS + POSITION_KEY,
            1,
        )
        sample_ranks = counts.select(*POSITION_KEY, col("before_0").alias("rank"))
    return _merge_suffix_ranks(
        workspace, symbols.join(sample_ranks, POSITION_KEY, "left"), stride
    )


def _residue(stride: int) -> Column:
    return (floor(col("position") / stride) % 3).cast("int")


def _lead_by_stride(column: str, offset: int, stride: int) -> Column:
    window_spec = Window.partitionBy("text_id", col("position") % stride).orderBy(
        "position"
    )
    return (
        lead(column, offset, _END_SENTINEL).over(window_spec) if offset else col(column)
    )


def _merge_suffix_ranks(
    workspace: Workspace, suffixes: DataFrame, stride: int
) -> DataFrame:
    """Rank all suffixes, given the `rank` of the sampled ones.

    No single sort key compares all three residues, so there are two sorted lists. Residues 0 and 1
    (kinds 0 and 1) compare by one symbol and a rank, and residues 2 and 0 (kinds 2 and 3) by two
    symbols and a rank. A suffix's rank is the number of suffixes before it, of any residue.
    """
    with_leads = suffixes.select(
        *POSITION_KEY,
        "symbol",
        "rank",
        _lead_by_stride("symbol", 1, stride).alias("next_symbol"),
        _lead_by_stride("rank", 1, stride).alias("next_rank"),
        _lead_by_stride("rank", 2, stride).alias("rank_after_next"),
    )
    residue, kind = _residue(stride), col("kind")
    kinds = when(residue == 0, lit([0, 3])).otherwise(array(residue))
    with_sort_keys = with_leads.withColumn("kind", explode(kinds)).select(
        *POSITION_KEY,
        "kind",
        "rank",
        (kind >= 2).alias("in_second_list"),
        col("symbol").alias("first"),
        when(kind >= 2, col("next_symbol")).otherwise(col("next_rank")).alias("second"),
        when(kind >= 2, col("rank_after_next")).alias("third"),
    )
    counts = add_prefix_counts(
        workspace,
        with_sort_keys,
        ["in_second_list", *_TRIPLE_COLUMNS, *POSITION_KEY],
        4,
    )
    n_smaller = (
        when(kind == 0, col("before_0") + col("before_1"))
        .when(kind == 3, col("before_2"))
        .when(kind == 1, col("rank") + col("before_0"))
        .when(kind == 2, col("rank") + col("before_3"))
    )
    return counts.groupBy(*POSITION_KEY).agg(F.sum(n_smaller).alias("rank"))
