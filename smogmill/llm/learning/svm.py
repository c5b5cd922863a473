"""A linear hinge-loss SVM trained by dual coordinate descent (Hsieh et al., ICML 2008).

Each shard updates the dual variables of its own examples against a shared weight vector. Dividing
the step size by the number of shards makes it safe to sum their updates (CoCoA+: Ma et al.,
ICML 2015), so training converges to the same optimum for any number of shards.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from smogmill.llm.learning.shards import Shard, ShardedDataset


class _ShardUpdate(NamedTuple):
    """A shard's updated dual variables, weight delta, and loss before the update."""

    shard: int
    duals: np.ndarray
    columns: np.ndarray
    change: np.ndarray
    loss_before: float


@dataclass(frozen=True)
class DualCoordinateDescent:
    """Solver that minimises `||w||^2 / 2 + cost * sum of hinge losses` for labels 0 and 1.

    Training stops when the duality gap falls below `tolerance` times the objective, or after
    `max_exchanges` communication rounds. Each shard runs `local_passes` passes per round.
    """

    cost: float = 1.0
    tolerance: float = 0.05
    max_exchanges: int = 10
    local_passes: int = 3

    def fit(self, shards: ShardedDataset, n_features: int) -> np.ndarray:
        """Fit the model and return one weight per feature."""
        weights = np.zeros(n_features, np.float32)
        duals = {}
        for _ in range(self.max_exchanges):
            updates = shards.train(self._improve, (weights, duals))
            l2_penalty = float(weights @ weights) / 2
            primal = l2_penalty + self.cost * sum(
                update.loss_before for update in updates
            )
            dual = sum(values.sum() for values in duals.values()) - l2_penalty
            if primal - dual <= self.tolerance * primal:
                break
            for update in updates:
                duals[update.shard] = update.duals
                weights[update.columns] += update.change
        return weights

    def _improve(self, state: tuple[np.ndarray, dict], shard: Shard) -> _ShardUpdate:
        initial_weights, duals_by_shard = state
        signs = 2.0 * shard.labels - 1
        loss = np.maximum(1 - signs * shard.features.dot(initial_weights), 0).sum()
        duals = duals_by_shard.get(shard.number, np.zeros(len(signs))).copy()
        examples = [example for _, example in shard.features.batches(1)]
        weights = initial_weights.copy()
        for _ in range(self.local_passes):
            for index, (example, sign) in enumerate(zip(examples, signs)):
                columns, values = example.columns, example.values
                curvature = shard.of * float(values @ values)
                gradient = sign * float(weights[columns] @ values) - 1
                unclipped_dual = (
                    duals[index] - gradient / curvature if curvature else self.cost
                )
                if step := min(max(unclipped_dual, 0), self.cost) - duals[index]:
                    duals[index] += step
                    weights[columns] += float(shard.of * step * sign) * values
        changed_columns = np.flatnonzero(weights != initial_weights)
        delta = (weights[changed_columns] - initial_weights[changed_columns]) / shard.of
        return _ShardUpdate(
            shard.number, duals, changed_columns.astype(np.int32), delta, float(loss)
        )
