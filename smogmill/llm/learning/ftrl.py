"""Multinomial logistic regression by follow-the-regularised-leader (McMahan et al., KDD 2013).

FTRL-Proximal keeps two accumulators per weight, linear (`z` in the paper) and squared-gradient
(`n`), and derives the weight from them in closed form, so the L1 term of the elastic net yields
exact zeros. The accumulators are averaged across shards after each pass (iterative parameter
mixing: McDonald, Hall and Mann, NAACL 2010).
"""

from dataclasses import dataclass, replace

import numpy as np

from smogmill.llm.learning.calibration import log_softmax
from smogmill.llm.learning.shards import Shard, ShardedDataset


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer.

    The per-weight learning rate is `rate / (smoothing + sqrt(sum of squared gradients))`.
    """

    l1: float = 0.02
    l2: float = 0.01
    rate: float = 0.5
    smoothing: float = 0.05
    passes: int = 3
    batch_size: int = 8

    def fit(
        self, shards: ShardedDataset, n_features: int, n_classes: int
    ) -> np.ndarray:
        """Fit and return a weight matrix of shape `(n_features, n_classes)`."""
        state = np.zeros((2, n_features, n_classes), np.float32)
        for _ in range(self.passes):
            updates = shards.train(self._one_pass, state)
            for columns, delta in updates:
                state[:, columns] += delta / len(updates)
        return self._weights(*state)

    def _weights(
        self, linear_accum: np.ndarray, squared_accum: np.ndarray
    ) -> np.ndarray:
        thresholded = np.sign(linear_accum) * np.maximum(
            np.abs(linear_accum) - self.l1, 0
        )
        return -thresholded / (
            (self.smoothing + np.sqrt(squared_accum)) / self.rate + self.l2
        )

    def _one_pass(
        self, initial_state: np.ndarray, shard: Shard
    ) -> tuple[np.ndarray, np.ndarray]:
        linear_accum, squared_accum = state = initial_state.copy()
        for row_slice, batch in shard.features.batches(self.batch_size):
            columns, local_columns = np.unique(batch.columns, return_inverse=True)
            old_squared = squared_accum[columns]
            weights = self._weights(linear_accum[columns], old_squared)
            errors = np.exp(
                log_softmax(replace(batch, columns=local_columns).dot(weights))
            )
            errors[np.arange(len(batch)), shard.labels[row_slice]] -= 1
            gradient = np.column_stack(
                [
                    np.bincount(local_columns, batch.values * batch.per_entry(error))
                    for error in errors.T
                ]
            )
            squared_accum[columns] = new_squared = old_squared + gradient**2
            linear_accum[columns] += (
                gradient
                - (np.sqrt(new_squared) - np.sqrt(old_squared)) / self.rate * weights
            )
        active_columns = np.flatnonzero(np.bincount(shard.features.columns))
        return (
            active_columns,
            state[:, active_columns] - initial_state[:, active_columns],
        )
