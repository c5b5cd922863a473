"""Verify candidate pairs on their full shingle sets and track the resulting connected components."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from smogmill.llm.core.tasks import Arrays, map_chunks
from smogmill.llm.near_copies.sketches import SimilarityConfig
from smogmill.operators.components import label_components
from smogmill.sources.scratch import Workspace


class SimilarityGraph:
    """Graph of the matches verified so far among `texts`, which has one `text` per `text_id`."""

    def __init__(
        self, workspace: Workspace, texts: DataFrame, similarity: SimilarityConfig
    ):
        self.work = workspace
        self.texts = texts
        self.similarity = similarity
        self._confirmed: DataFrame | None = None
        self.components = texts.select("text_id", col("text_id").alias("component"))

    def verify(self, pairs: DataFrame) -> None:
        """Verify (`text_id`, `pivot`) pairs and merge the `components` of those that match."""
        is_similar = self.similarity.links

        def verify_batch(batch: pa.RecordBatch) -> Arrays:
            texts = batch["text"].to_pylist(), batch["pivot_text"].to_pylist()
            matches = batch.select(["text_id", "pivot"]).filter(
                list(map(is_similar, *texts))
            )
            return {"a": matches["text_id"], "b": matches["pivot"]}

        texts = self.texts.select("text_id", col("text").cast("binary"))
        # Join the pivot's text last: rows are wide by then, so skewed partitions are detected and split.
        with_texts = (
            pairs.select("text_id", "pivot")
            .distinct()
            .join(texts, "text_id")
            .join(texts.toDF("pivot", "pivot_text"), "pivot")
        )
        new_edges = self.work.table(
            map_chunks(with_texts, verify_batch, "a bigint, b bigint")
        )
        if not new_edges.isEmpty():
            self._confirmed = (
                new_edges
                if self._confirmed is None
                else self._confirmed.union(new_edges)
            )
            nodes = self.texts.select(col("text_id").alias("node"))
            labelled = label_components(nodes, self._confirmed)
            self.components = self.work.table(labelled.toDF("text_id", "component"))
