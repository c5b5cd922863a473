"""Corpus-wide aggregation of hashed features into a fixed-size count table."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from smogmill.llm.core.arrays import to_list_array, from_list_array
from smogmill.llm.core.tasks import split_batch

_N_BLOCKS = 256
_BLOCK_SCHEMA = "block int, cells array<int>, counts array<bigint>"


def count_cells(
    df: DataFrame,
    get_cell_indices: Callable[[pa.RecordBatch], np.ndarray],
    n_cells: int,
) -> np.ndarray:
    """Count how often `get_cell_indices` returns each index, 0 to `n_cells - 1`, across all rows.

    Each task pre-aggregates its partition and shuffles only non-zero counts, in blocks of cells.
    This avoids skew from frequent features, and only one table is collected to the driver.
    """
    block_size = -(-n_cells // _N_BLOCKS)

    def to_sparse_blocks(totals: np.ndarray, first_cell: int) -> pa.RecordBatch:
        nonzero = np.flatnonzero(totals)
        cells = (nonzero + first_cell).astype(np.int32)
        blocks, starts = np.unique(cells // block_size, return_index=True)
        offsets = np.append(starts, len(cells))
        columns = [
            pa.array(blocks),
            to_list_array(cells, offsets),
            to_list_array(totals[nonzero], offsets),
        ]
        return pa.record_batch(columns, ["block", "cells", "counts"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_cells, np.int64)
        for batch in batches:
            for chunk in split_batch(batch):
                np.add.at(totals, get_cell_indices(chunk), 1)
        yield to_sparse_blocks(totals, 0)

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        first_cell = key[0].as_py() * block_size
        totals = np.zeros(block_size, np.int64)
        for batch in batches:
            cells = from_list_array(batch["cells"])[0]
            counts = from_list_array(batch["counts"])[0]
            np.add.at(totals, cells - first_cell, counts)
        yield to_sparse_blocks(totals, first_cell)

    partial_counts = df.mapInArrow(count_partition, _BLOCK_SCHEMA)
    table = np.zeros(n_cells, np.int64)
    blocks = (
        partial_counts.groupBy("block")
        .applyInArrow(merge_counts, _BLOCK_SCHEMA)
        .toArrow()
    )
    for batch in blocks.to_batches():
        table[from_list_array(batch["cells"])[0]] = from_list_array(batch["counts"])[0]
    return table
