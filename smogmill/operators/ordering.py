"""Sorting and row numbering. Throughout the library, null sorts as the greatest value."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_first,
    first,
    floor,
    isnotnull,
    isnull,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from smogmill.operators.joins import join_null_safe
from smogmill.sources.scratch import checkpoint_rows

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def ascending(*names: str) -> list[Column]:
    """Return ascending sort keys with nulls last."""
    return [asc_nulls_last(name) for name in names]


def descending(*names: str) -> list[Column]:
    """Return descending sort keys with nulls first."""
    return [desc_nulls_first(name) for name in names]


def take_top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top `n` rows, numbered in `list_position`. Each task keeps only its top `n`."""
    position = row_number().over(Window.orderBy(*order_by)).alias("list_position")
    return df.orderBy(*order_by).limit(n).select(position, "*")


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Assign consecutive row numbers from 1, globally or within groups of any size.

    `row_number` would sort a whole group in one task. This uses a distributed sort instead, and
    offsets each partition by the row counts of the preceding ones. The sorted rows are
    checkpointed because Spark resamples partition bounds on every sort. Without `within`, the
    result remains sorted.
    """
    # Use the source partition id as the last sort key, so ties can be split across partitions.
    sorted_df = checkpoint_rows(
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*within, *order_by, "_origin")
        .select(*df.columns, monotonically_increasing_id().alias("_slot"))
    )
    partition_id = shiftright("_slot", _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = np.cumsum(
        [1, *(sizes.get(index, 0) for index in range(max(sizes, default=0)))]
    )
    position = lit(offsets)[partition_id] + col("_slot").bitwiseAND(2**_ROW_BITS - 1)
    numbered = sorted_df.select(*df.columns, position.alias(output_col))
    if not within:
        return numbered

    group_starts = numbered.groupBy(*within).agg(
        F.min(output_col).alias("_group_start")
    )
    position_in_group = (col(output_col) - col("_group_start") + 1).alias(output_col)
    return join_null_safe(numbered, group_starts, within).select(
        *df.columns, position_in_group
    )


def with_successor(
    df: DataFrame, keys: Sequence[str], position_col: str, block_size: int
) -> DataFrame:
    """Return each key's distinct integer positions, with the next one (or null) as `successor`.

    Equivalent to `lead` for series too long for one task: it applies `lead` within blocks of
    `block_size` positions, then links the blocks using a second window with one row per block.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(position_col)
    positions = (
        df.select(
            *keys, position_col, floor(col(position_col) / block_size).alias("_block")
        )
        .distinct()
        .withColumns(
            {
                "successor": lead(position_col).over(block_window),
                "_block_start": first(position_col).over(block_window),
            }
        )
    )
    next_block_start = lead("_block_start").over(
        Window.partitionBy(*keys).orderBy("_block")
    )
    block_ends = positions.where(isnull("successor")).withColumn(
        "successor", next_block_start
    )
    interior_rows = positions.where(isnotnull("successor"))
    return interior_rows.unionByName(block_ends).select(
        *keys, position_col, "successor"
    )
