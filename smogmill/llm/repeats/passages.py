"""Remove every substring that occurs two or more times in a corpus (Lee et al., ACL 2022).

A suffix array with one row per byte would be many times the size of the corpus. Two lossless
reductions keep this one small: its alphabet is phrases instead of bytes (see `anchors`), and it
skips suffixes that have a unique prefix or belong to a duplicate of another text.

1. Find the anchors and keep those whose lookahead occurs more than once.
2. Encode their phrases as symbols in byte order and sort the symbol suffixes (`difference_cover`).
3. Scan the suffix array, merge in the suffixes that start between anchors, and compare the bytes
   of adjacent suffixes (`neighbours`).
4. Remove the repeated windows from their documents.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    first,
    inline,
    isnotnull,
    length,
    lit,
    size,
    sort_array,
    struct,
)

from smogmill.llm.core.arrays import (
    to_list_array,
    from_list_array,
    has_equal_neighbour,
    sizes_to_offsets,
    is_run_start,
    concat_ranges,
    offsets_to_row_indices,
)
from smogmill.llm.core.hashing import hash_spans
from smogmill.llm.core.identity import (
    DOCUMENT_KEY,
    select_keyed_texts,
    join_findings,
    deduplicate_by_digest,
)
from smogmill.llm.core.sorting import encode_sort_keys
from smogmill.llm.core.tasks import (
    Arrays,
    add_computed_columns,
    map_chunks,
    unique_column_name,
)
from smogmill.llm.core.texts import as_binary, extract_spans, utf8_bytes
from smogmill.llm.repeats.anchors import Anchors, AnchorConfig
from smogmill.llm.repeats.difference_cover import compute_suffix_ranks
from smogmill.llm.repeats.neighbours import (
    OCCURRENCE_FIELDS,
    find_unanchored_occurrences,
    compare_neighbours,
)
from smogmill.operators.joins import join_null_safe
from smogmill.sources.scratch import Workspace, materialize_as_parquet

_ANCHOR_SUMMARY_SCHEMA = f"anchors array<int>, lookaheads array<bigint>, bare array<struct<{OCCURRENCE_FIELDS}>>"
_PHRASE_SCHEMA = "text_id bigint, position int, phrase binary, depth int"
_SUFFIX_SCHEMA = "rank bigint, text_id bigint, anchor int, head binary, tail binary"
_STRETCH_BYTES = 2**23


def remove_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Add `removed_spans` (the maximal runs of repeated bytes) and `kept_bytes` (the remainder).

    A byte is repeated if it lies in a window of `min_bytes` consecutive bytes that also occurs at
    another position in any text. All occurrences are removed, including overlapping ones. Texts
    are treated as raw bytes, so a span boundary may fall inside a character. Null texts are
    treated as empty, and nothing is removed from rows without an id.
    """
    spans_col = unique_column_name(docs, "spans")
    repeated_spans = find_repeated_spans(docs, min_bytes).withColumnRenamed(
        "spans", spans_col
    )
    joined = join_findings(docs, repeated_spans, "left")
    schema = "removed_spans array<struct<start: int, end: int>>, kept_bytes binary"
    cleaned = add_computed_columns(
        joined,
        _remove_spans,
        schema,
        _text_bytes(),
        col(spans_col)["start"],
        col(spans_col)["end"],
    )
    return cleaned.drop(spans_col)


def find_repeated_spans(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Return each `doc_id` and `digest` with repeats, and their half-open `spans` sorted by start."""
    shape = AnchorConfig(min_bytes)
    texts = select_keyed_texts(docs, _text_bytes())
    texts = texts.where(isnotnull("doc_id") & (length("text") >= min_bytes))
    with Workspace(docs.sparkSession) as workspace:
        summaries = add_computed_columns(
            texts,
            partial(_summarise_anchors, shape),
            _ANCHOR_SUMMARY_SCHEMA,
            col("text"),
        )
        summaries = workspace.table(
            summaries.withColumn("end", length("text")).drop("text")
        )
        has_copies = (F.min("doc_id") != F.max("doc_id")).alias("has_copies")
        summary_aggs = (
            first(name).alias(name) for name in ("anchors", "lookaheads", "bare")
        )
        unique_summaries = workspace.table(
            deduplicate_by_digest(summaries, has_copies, *summary_aggs)
        )
        duplicates = summaries.join(
            unique_summaries.where("has_copies"), "digest", "left_semi"
        )
        full_text_span = array(struct(lit(0).alias("start"), "end")).alias("spans")
        duplicate_doc_spans = workspace.table(
            duplicates.select(*DOCUMENT_KEY, full_text_span).distinct()
        )
        workspace.drop(summaries)

        doc_keys = unique_summaries.select("text_id", *DOCUMENT_KEY, "has_copies")
        recurring_anchors = workspace.table(
            _find_recurring_anchors(unique_summaries).join(doc_keys, "text_id")
        )
        candidates = texts.join(recurring_anchors, DOCUMENT_KEY).dropDuplicates(
            DOCUMENT_KEY
        )
        candidates = workspace.table(candidates.select("text_id", "text", "anchors"))
        ranks = _rank_anchors(workspace, candidates, shape)
        occurrences = workspace.table(_scan_suffix_array(candidates, ranks, shape))
        spans = _filter_repeated_occurrences(
            occurrences.union(unique_summaries.select("text_id", inline("bare")))
        )
        sorted_spans = sort_array(collect_set(struct("start", "end"))).alias("spans")
        passage_spans = (
            spans.groupBy("text_id").agg(sorted_spans).join(doc_keys, "text_id")
        )
        return materialize_as_parquet(
            duplicate_doc_spans.union(
                passage_spans.where("NOT has_copies").select(*DOCUMENT_KEY, "spans")
            )
        )


def _text_bytes() -> Column:
    return coalesce(col("text").cast("binary"), lit(b""))


def _summarise_anchors(shape: AnchorConfig, texts: pa.Array) -> Arrays:
    data, offsets = utf8_bytes(texts)
    anchors = Anchors(data, offsets, shape)
    lookahead_hashes = hash_spans(
        data, anchors.starts, anchors.starts + shape.lookahead
    )
    return {
        "anchors": to_list_array(
            anchors.starts - offsets[anchors.texts], anchors.offsets
        ),
        "lookaheads": to_list_array(lookahead_hashes.view(np.int64), anchors.offsets),
        "bare": find_unanchored_occurrences(data, offsets, anchors, shape.window),
    }


def _find_recurring_anchors(unique_summaries: DataFrame) -> DataFrame:
    """Return each document's `anchors` whose lookahead may also occur elsewhere.

    Uses a sort because range partitioning splits a hot key across partitions. The first and last
    rows of each chunk are always kept, since false positives are harmless.
    """

    def filter_recurring(batch: pa.RecordBatch) -> Arrays:
        keep_mask = has_equal_neighbour(is_run_start(batch["lookaheads"].to_numpy()))
        keep_mask[[0, -1]] = True
        return batch.filter(keep_mask)

    sorted_anchors = (
        unique_summaries.select("text_id", inline(arrays_zip("anchors", "lookaheads")))
        .repartitionByRange("lookaheads", "text_id")
        .sortWithinPartitions("lookaheads")
    )
    recurring_anchors = map_chunks(
        sorted_anchors, filter_recurring, "text_id bigint, anchors int", _STRETCH_BYTES
    )
    return recurring_anchors.groupBy("text_id").agg(
        sort_array(collect_list("anchors")).alias("anchors")
    )


class _SelectedAnchors:
    """The subset of a batch's anchors that is listed in its `anchors` column."""

    def __init__(self, shape: AnchorConfig, batch: pa.RecordBatch):
        self.data, text_offsets = utf8_bytes(batch["text"])
        self.in_text, self.offsets = from_list_array(batch["anchors"])
        self.owners = offsets_to_row_indices(self.offsets)
        self.starts = self.in_text + text_offsets[self.owners]
        anchors = Anchors(self.data, text_offsets, shape)
        selected_indices = np.searchsorted(anchors.starts, self.starts)
        self.head_starts = anchors.head_starts()[selected_indices]
        self.phrase_ends = anchors.phrase_ends()[selected_indices]
        self.tail_ends = anchors.tail_ends()[selected_indices]


def _rank_anchors(
    output_workspace: Workspace, candidates: DataFrame, shape: AnchorConfig
) -> DataFrame:
    """Return the `ranks` of the suffixes that start at each document's selected anchors.

    Omitting the other anchors from the symbol sequence is safe: the phrase before an omitted
    anchor contains its lookahead, so it is unique and resolves any comparison that reaches it.
    """

    def extract_phrases(batch: pa.RecordBatch) -> Arrays:
        anchors = _SelectedAnchors(shape, batch)
        anchor_indices = np.arange(len(anchors.starts))
        last_in_window = anchors.tail_ends - shape.lookahead
        return {
            "text_id": batch["text_id"].take(anchors.owners),
            "position": anchor_indices - anchors.offsets[anchors.owners],
            "phrase": extract_spans(anchors.data, anchors.starts, anchors.phrase_ends),
            "depth": np.searchsorted(anchors.starts, last_in_window, "right")
            - anchor_indices,
        }

    with Workspace(candidates.sparkSession) as workspace:
        phrases = workspace.table(
            map_chunks(candidates, extract_phrases, _PHRASE_SCHEMA)
        )
        max_phrases_per_window = phrases.agg(F.max("depth")).first()[0] or 1
        symbols = encode_sort_keys(
            workspace, phrases.drop("depth"), ["phrase"], "symbol"
        )
        ranks = compute_suffix_ranks(workspace, symbols, max_phrases_per_window)
        ranks_by_position = sort_array(collect_list(struct("position", "rank")))["rank"]
        return output_workspace.table(
            ranks.groupBy("text_id").agg(ranks_by_position.alias("ranks"))
        )


def _scan_suffix_array(
    candidates: DataFrame, ranks: DataFrame, shape: AnchorConfig
) -> DataFrame:
    """Compare adjacent suffixes in rank order and return the candidate occurrences.

    Suffix bytes are only attached at this stage. Ranks are based on suffix counts, so they can be
    partitioned into equal-sized ranges.
    """

    def extract_suffixes(batch: pa.RecordBatch) -> Arrays:
        anchors = _SelectedAnchors(shape, batch)
        return {
            "rank": batch["ranks"].flatten(),
            "text_id": batch["text_id"].take(anchors.owners),
            "anchor": anchors.in_text,
            "head": extract_spans(anchors.data, anchors.head_starts, anchors.starts),
            "tail": extract_spans(anchors.data, anchors.starts, anchors.tail_ends),
        }

    n_suffixes = ranks.agg(F.sum(size("ranks"))).first()[0] or 0
    n_partitions = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    suffix_array = (
        map_chunks(candidates.join(ranks, "text_id"), extract_suffixes, _SUFFIX_SCHEMA)
        .repartitionById(
            n_partitions, (col("rank") / (n_suffixes + 1) * n_partitions).cast("int")
        )
        .sortWithinPartitions("rank")
    )
    compare = partial(compare_neighbours, window=shape.window)
    return map_chunks(
        suffix_array, compare, f"text_id: bigint, {OCCURRENCE_FIELDS}", _STRETCH_BYTES
    )


def _filter_repeated_occurrences(occurrences: DataFrame) -> DataFrame:
    """Keep the occurrences that matched an adjacent one or share a digest with another."""
    duplicate_digests = (
        occurrences.where(isnotnull("digest"))
        .groupBy("digest")
        .count()
        .where("count > 1")
    )
    matched = join_null_safe(
        occurrences.where("NOT is_repeated"), duplicate_digests, ["digest"], "semi"
    )
    return (
        occurrences.where("is_repeated")
        .unionByName(matched)
        .select("text_id", "start", "end")
    )


def _remove_spans(
    texts: pa.Array, span_starts: pa.ListArray, span_ends: pa.ListArray
) -> Arrays:
    data, offsets = utf8_bytes(texts)
    (starts, span_offsets), (ends, _) = from_list_array(span_starts), from_list_array(
        span_ends
    )
    row_indices = offsets_to_row_indices(span_offsets)
    starts = starts + offsets[row_indices]
    running_max_end = np.maximum.accumulate(ends + offsets[row_indices])
    is_new_run = is_run_start(row_indices) | (starts > np.roll(running_max_end, 1))
    row_indices = row_indices[is_new_run]
    starts = starts[is_new_run]
    ends = running_max_end[np.roll(is_new_run, -1)]

    keep_mask = np.ones(len(data), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False
    run_offsets = np.searchsorted(row_indices, np.arange(len(offsets)))
    runs = [starts - offsets[row_indices], ends - offsets[row_indices]]
    return {
        "removed_spans": to_list_array(
            pa.StructArray.from_arrays(runs, ["start", "end"]), run_offsets
        ),
        "kept_bytes": as_binary(
            data[keep_mask], offsets - sizes_to_offsets(ends - starts)[run_offsets]
        ),
    }
