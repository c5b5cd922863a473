"""Sparse matrix of hashed features for a batch of texts."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np

from smogmill.llm.core.arrays import sizes_to_offsets, is_run_start, row_sums
from smogmill.llm.core.hashing import top_bits


@dataclass(frozen=True)
class Features:
    """A compressed sparse row (CSR) matrix: one row per text, with sorted, unique column indices."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def counts(
        cls, ragged_hashes: Iterable[tuple[np.ndarray, np.ndarray]], bits: int
    ) -> "Features":
        """Build a count matrix with `2 ** bits` columns from ragged `(hashes, offsets)` arrays."""
        keys = []
        for hashes, offsets in ragged_hashes:
            row_keys = np.arange(len(offsets)) << bits
            row_keys = row_keys.astype(np.min_scalar_type(row_keys[-1]))
            columns = top_bits(hashes, bits).astype(row_keys.dtype)
            keys.append(np.repeat(row_keys[:-1], np.diff(offsets)) | columns)
        keys = np.sort(np.concatenate(keys))
        run_starts = np.flatnonzero(is_run_start(keys))
        unique_keys = keys[run_starts]
        counts = np.diff(run_starts, append=len(keys))
        columns = unique_keys.astype(np.int64) & (2**bits - 1)
        return cls(
            columns, counts.astype(np.float32), np.searchsorted(unique_keys, row_keys)
        )

    @classmethod
    def stacked(cls, matrices: list["Features"]) -> "Features":
        """Stack feature matrices vertically."""
        columns = np.concatenate([matrix.columns for matrix in matrices])
        values = np.concatenate([matrix.values for matrix in matrices])
        return cls(
            columns,
            values,
            sizes_to_offsets(np.concatenate([matrix.sizes for matrix in matrices])),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The number of stored entries in each row."""
        return np.diff(self.offsets)

    def batches(self, batch_size: int) -> Iterator[tuple[slice, "Features"]]:
        """Yield `(row_slice, batch)` pairs of up to `batch_size` consecutive rows."""
        for start in range(0, len(self), batch_size):
            offsets = self.offsets[start : start + batch_size + 1]
            entry_slice = slice(offsets[0], offsets[-1])
            batch = Features(
                self.columns[entry_slice],
                self.values[entry_slice],
                offsets - offsets[0],
            )
            yield slice(start, start + batch_size), batch

    def with_values(self, values: np.ndarray) -> "Features":
        """Return a matrix with the same sparsity pattern and the given values."""
        return replace(self, values=values)

    def where(self, mask: np.ndarray) -> "Features":
        """Filter the stored entries by a boolean mask."""
        offsets = sizes_to_offsets(row_sums(mask, self.offsets))
        return Features(self.columns[mask], self.values[mask], offsets)

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once per stored entry in that row."""
        return np.repeat(row_values, self.sizes, axis=0)

    def normalised(self) -> "Features":
        """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
        norms = np.sqrt(row_sums(self.values**2, self.offsets))
        return self.with_values(
            self.values / self.per_entry(np.where(norms > 0, norms, 1))
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense vector or matrix that has one row per feature."""
        entry_weights = weights.take(self.columns, axis=0)
        return row_sums((entry_weights.T * self.values).T, self.offsets).astype(
            np.float64
        )
