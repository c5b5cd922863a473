"""Distributed rank encoding and prefix counts. Each task processes only its range partition."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.types import LongType, StructField, StructType

from smogmill.sources.scratch import Workspace


def encode_sort_keys(
    workspace: Workspace, df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Replace non-null key columns with one non-negative, order-preserving ID. IDs have gaps."""
    sorted_keys = df.select(*keys).distinct().orderBy(*keys)
    key_ids = workspace.table(
        sorted_keys.withColumn("_name", monotonically_increasing_id())
    )
    encoded_df = workspace.table(
        df.join(key_ids, list(keys)).drop(*keys).withColumnRenamed("_name", output_col)
    )
    workspace.drop(key_ids)
    return encoded_df


def add_prefix_counts(
    workspace: Workspace, df: DataFrame, sort_cols: Sequence[str], n_kinds: int
) -> DataFrame:
    """Add `before_0`, `before_1`, etc., counting the preceding rows of each `kind`.

    `sort_cols` must define a total order. Each task counts within its range partition, and the
    per-kind totals of earlier partitions are then added as offsets.
    """
    count_cols = [f"before_{kind}" for kind in range(n_kinds)]

    def count_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_counts = [0] * n_kinds
        for batch in batches:
            for kind, name in enumerate(count_cols):
                kind_mask = batch["kind"].to_numpy() == kind
                batch = batch.append_column(
                    name, running_counts[kind] + np.cumsum(kind_mask) - kind_mask
                )
                running_counts[kind] += kind_mask.sum()
            yield batch

    schema = StructType(
        [*df.schema, *(StructField(name, LongType()) for name in count_cols)]
    )
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    counted_df = workspace.table(
        sorted_df.mapInArrow(count_in_partition, schema).withColumn(
            "_range", spark_partition_id()
        )
    )
    totals = counted_df.groupBy("kind", "_range").count().collect()
    counts = np.zeros(
        (n_kinds, 2 + max((total["_range"] for total in totals), default=0)), np.int64
    )
    for kind, partition_id, count in totals:
        counts[kind, partition_id + 1] = count
    offsets = [lit(np.cumsum(kind_counts))[col("_range")] for kind_counts in counts]
    global_counts = {
        name: col(name) + offset for name, offset in zip(count_cols, offsets)
    }
    return counted_df.withColumns(global_counts).drop("_range")
