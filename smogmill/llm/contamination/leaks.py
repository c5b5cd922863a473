"""Detect documents that contain a benchmark item, either whole or as fragments in any order.

Tokens are lowercased alphanumeric runs, and a seed is a token n-gram of the minimum tile length.
Documents are joined to items on seeds. Pairs whose shared seeds could reach the coverage threshold
are then verified by greedy string tiling. Neither side has to fit in memory: only a fixed-size
Bloom filter is broadcast, to drop seeds that appear in no item before the shuffle. Texts are
fetched only for candidate pairs, and only once per distinct text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    try_element_at,
)

from smogmill.llm.contamination.tiling import find_greedy_tiles
from smogmill.llm.core.arrays import to_list_array, sizes_to_offsets, row_sums
from smogmill.llm.core.hashing import hash_ngrams, top_bits
from smogmill.llm.core.identity import (
    DOCUMENT_KEY,
    select_keyed_texts,
    join_findings,
    deduplicate_by_digest,
)
from smogmill.llm.core.tasks import (
    Arrays,
    Shared,
    add_computed_columns,
    map_chunks,
    sanitize_text,
)
from smogmill.llm.core.texts import extract_terms
from smogmill.operators.joins import join_null_safe
from smogmill.sources.scratch import Workspace, materialize_as_parquet

# The Bloom filter has 2 ** 21 64-bit words, or 16 MiB regardless of benchmark size. Each seed sets
# two bits in one word.
_WORD_BITS = 21
_TILES_SCHEMA = "tiles array<struct<item_start: int, doc_start: int, length: int>>"


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Tiles of at least `min_tile` tokens must cover `min_percent` of the item's tokens. To avoid
    chance matches on short items, they must also cover at least `min_tokens` tokens, or the whole
    item if it has fewer. Items shorter than `min_tile` never match.
    """

    min_tile: int = 4
    min_percent: int = 50
    min_tokens: int = 10

    def needed(self, n_tokens: Column) -> Column:
        """Return the number of an item's tokens that must be covered."""
        percent_threshold = ceil(n_tokens * self.min_percent / 100)
        return greatest(
            percent_threshold, least(n_tokens, lit(self.min_tokens)), lit(1)
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return `coverage` and `tiles` for each document (`doc_id`, `digest`) and matched `item_id`.

    `benchmark` must have `item_id` and `text` columns. In both inputs, duplicate rows count once,
    null and empty texts never match, and rows with null or non-unique IDs are still checked.
    """
    texts = select_keyed_texts(docs, sanitize_text())
    with Workspace(docs.sparkSession) as workspace:
        items = workspace.table(_build_item_seeds(benchmark, config))
        candidate_docs = workspace.table(
            _find_candidate_documents(texts, items, config)
        )
        unique_docs = workspace.table(
            deduplicate_by_digest(candidate_docs, first("seeds").alias("seeds"))
        )
        candidate_pairs = _find_candidate_pairs(workspace, items, unique_docs, config)
        candidate_pairs = workspace.table(
            candidate_pairs.join(unique_docs, "text_id").select(*DOCUMENT_KEY, "item")
        )
        candidate_texts = join_null_safe(
            texts, candidate_pairs, DOCUMENT_KEY, "left_semi"
        )
        text_pairs = (
            candidate_texts.select("digest", "text")
            .dropDuplicates(["digest"])
            .join(candidate_pairs, "digest")
            .join(items.drop("seeds"), "item")
        )

        def compute_tiles(item_texts: pa.Array, doc_texts: pa.Array) -> Arrays:
            sequences = zip(
                _tokenize_and_hash(item_texts), _tokenize_and_hash(doc_texts)
            )
            return {
                "tiles": [
                    find_greedy_tiles(*pair, config.min_tile) for pair in sequences
                ]
            }

        tiled_pairs = add_computed_columns(
            text_pairs, compute_tiles, _TILES_SCHEMA, col("item_text"), col("text")
        )
        n_covered = aggregate("tiles", lit(0), lambda acc, tile: acc + tile["length"])
        coverage = (n_covered / col("n_tokens")).alias("coverage")
        verified_pairs = tiled_pairs.where(n_covered >= col("needed"))
        leaks = workspace.table(
            verified_pairs.select("item_id", coverage, "tiles", "digest")
        )
        doc_keys = candidate_docs.select(DOCUMENT_KEY).distinct()
        return materialize_as_parquet(
            doc_keys.join(leaks, "digest").select("doc_id", *leaks.columns)
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows that contain a benchmark item, leaving the remaining rows unchanged."""
    return join_findings(
        docs, find_leaks(docs, benchmark, config).select(DOCUMENT_KEY), "left_anti"
    )


def _tokenize_and_hash(texts: pa.Array) -> list[np.ndarray]:
    tokens = extract_terms(texts)
    return np.split(tokens.hashes, tokens.offsets[1:-1])


def _hash_seed_ngrams(
    texts: pa.Array, config: OverlapConfig
) -> tuple[np.ndarray, np.ndarray]:
    tokens = extract_terms(texts)
    return hash_ngrams(tokens.hashes, tokens.offsets, config.min_tile)


def _build_item_seeds(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return items with ordered seeds and a surrogate key `item`, as IDs may repeat or be null."""

    def compute_seeds(texts: pa.Array) -> Arrays:
        seeds, offsets = _hash_seed_ngrams(texts, config)
        return {"seeds": to_list_array(seeds.view(np.int64), offsets)}

    items = benchmark.select("item_id", sanitize_text().alias("item_text")).distinct()
    n_tokens = size("seeds").cast("bigint") + config.min_tile - 1
    return (
        add_computed_columns(
            items, compute_seeds, "seeds array<bigint>", col("item_text")
        )
        .where(size("seeds") > 0)
        .withColumn("item", monotonically_increasing_id())
        .withColumns({"n_tokens": n_tokens, "needed": config.needed(n_tokens)})
    )


def _find_candidate_documents(
    texts: DataFrame, items: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return documents that hit the items' Bloom filter, with their distinct matching `seeds`."""
    bitmask_sql = "bit_or(shiftleft(1L, int(seed & 63)) | shiftleft(1L, int(shiftright(seed, 6) & 63)))"
    nonzero_words = (
        items.select(explode("seeds").alias("seed"))
        .groupBy(shiftrightunsigned("seed", 64 - _WORD_BITS).alias("word"))
        .agg(expr(bitmask_sql).alias("bits"))
        .toArrow()
    )
    words = np.zeros(2**_WORD_BITS, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    bloom_filter = Shared(texts.sparkSession, words)

    def apply_bloom_filter(batch: pa.RecordBatch) -> Arrays:
        seeds, offsets = _hash_seed_ngrams(batch["text"], config)
        word = bloom_filter.value[top_bits(seeds, _WORD_BITS)]
        seeds = seeds.view(np.int64)
        is_hit = (word >> (seeds & 63)) & (word >> (seeds >> 6 & 63)) & 1 == 1
        n_hits = row_sums(is_hit, offsets)
        with_seeds = batch.append_column(
            "seeds", to_list_array(seeds[is_hit], sizes_to_offsets(n_hits))
        )
        return with_seeds.filter(n_hits > 0)

    candidate_docs = map_chunks(
        texts, apply_bloom_filter, "doc_id bigint, digest binary, seeds array<bigint>"
    )
    return candidate_docs.withColumn("seeds", array_distinct("seeds"))


def _find_candidate_pairs(
    workspace: Workspace,
    items: DataFrame,
    unique_docs: DataFrame,
    config: OverlapConfig,
) -> DataFrame:
    """Return all pairs that could reach the coverage threshold, with few false positives.

    Boilerplate shared by many items and documents would cause a join explosion. To avoid this, each
    item's most frequent tokens (less than half of the required coverage) are assumed to match, and
    only the seeds of the remaining tokens are used as join keys.
    """
    doc_seeds = unique_docs.select("text_id", explode("seeds").alias("seed"))
    item_seeds = workspace.table(
        items.select("item", "needed", posexplode("seeds").alias("start", "seed"))
        .join(doc_seeds.groupBy("seed").agg(count("*").alias("n_docs")), "seed")
        .withColumn("tokens", sequence("start", col("start") + config.min_tile - 1))
    )
    max_doc_frequency = try_element_at(
        "commonness", ceil(col("needed") / 2).cast("int")
    )
    n_frequent_tokens = size(
        F.filter("commonness", lambda n_docs: n_docs > col("limit"))
    )
    item_thresholds = (
        item_seeds.select("item", "needed", "n_docs", explode("tokens").alias("token"))
        .groupBy("item", "needed", "token")
        .agg(F.max("n_docs").alias("n_docs"))
        .groupBy("item", "needed")
        .agg(sort_array(collect_list("n_docs"), asc=False).alias("commonness"))
        .where(size("commonness") >= col("needed"))
        .withColumn("limit", max_doc_frequency)
        .select(
            "item", "limit", (col("needed") - n_frequent_tokens).alias("still_needed")
        )
    )
    selective_seeds = item_seeds.join(item_thresholds, "item").where("n_docs <= limit")
    return (
        doc_seeds.join(selective_seeds, "seed")
        .groupBy("text_id", "item", "still_needed")
        .agg(size(array_distinct(flatten(collect_list("tokens")))).alias("n_seeded"))
        .where("n_seeded >= still_needed")
        .select("text_id", "item")
    )
