"""A second-order factorization machine on binary features (Rendle, ICDM 2010).

The log odds of a text with `n` terms are

    bias + sum of weight[i] + (sum over pairs i < j of factors[i] . factors[j]) / sqrt(n)

The pairwise sum is computed in linear time as half of (square of the sum - sum of the squares).
Scaling it keeps the many spurious interactions in a long text from dominating the score. Each shard
minimises logistic loss with AdaGrad, and the shard models are averaged every few passes.
"""

from dataclasses import dataclass, replace

import numpy as np

from smogmill.llm.core.arrays import row_sums
from smogmill.llm.learning.calibration import sigmoid
from smogmill.llm.learning.features import Features
from smogmill.llm.learning.shards import Shard, ShardedDataset

# Pseudo-count added to each term's frequency to prevent overfitting on rare terms.
_PRIOR_COUNT = 16.0


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters: a bias, plus a linear weight and a latent factor vector per term."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def log_odds(self, features: Features) -> np.ndarray:
        """Return the log odds of label 1 for each row."""
        factor_sums = features.dot(self.factors)
        squared_norms = _squared_lengths(self.factors.take(features.columns, axis=0))
        interactions = (
            (factor_sums**2).sum(axis=1) - row_sums(squared_norms, features.offsets)
        ) / 2
        return (
            self.bias
            + features.dot(self.weights)
            + _pair_scale(features) * interactions
        )


@dataclass(frozen=True)
class FactorizationTrainer:
    """Hyperparameters and training loop for a factorization machine.

    Weights have a lasso penalty `l1` and factor vectors a group lasso penalty `factor_l1`, so
    uninformative terms shrink to zero. Both penalties scale with the square root of a term's
    frequency, as does its gradient noise.
    """

    rank: int = 4
    rate: float = 6.0
    factor_rate: float = 0.5
    l1: float = 0.005
    factor_l1: float = 0.06
    exchanges: int = 4
    local_passes: int = 5
    batch_size: int = 32
    seed: int = 0

    def fit(
        self, shards: ShardedDataset, relevance: np.ndarray
    ) -> FactorizationMachine:
        """Fit a model on labels 0 and 1. With no examples, its log odds are 0.

        `relevance` holds a value in (0, 1] per term. Lower values give the term's linear weight
        smaller updates and a stronger penalty (adaptive lasso: Zou, JASA 2006). It does not apply
        to the factors, since a term that is uninformative alone can still matter in an interaction.
        """
        factors = np.random.default_rng(self.seed).normal(
            0, 0.05, (len(relevance), self.rank)
        )
        model = FactorizationMachine(
            0.0, np.zeros(len(relevance)), factors.astype(np.float32)
        )
        for _ in range(self.exchanges):
            if shard_models := shards.train(self._descend, (model, relevance)):
                params = zip(*((m.bias, m.weights, m.factors) for m in shard_models))
                model = FactorizationMachine(
                    *(np.mean(param, axis=0) for param in params)
                )
        return model

    def _descend(
        self, state: tuple[FactorizationMachine, np.ndarray], shard: Shard
    ) -> FactorizationMachine:
        model, relevance = state
        bias = model.bias
        weights = model.weights.copy()
        factors = model.factors.copy()
        frequency = np.bincount(shard.features.columns, minlength=len(weights))
        penalty_per_occurrence = np.sqrt(frequency + _PRIOR_COUNT) / np.maximum(
            frequency, 1
        )
        # Seed the AdaGrad accumulators with the frequency so common terms do not all overshoot at once.
        weight_accum = _PRIOR_COUNT + frequency
        factor_accum = _PRIOR_COUNT + frequency
        batches = []
        for row_slice, batch in shard.features.batches(self.batch_size):
            terms, local_columns, counts = np.unique(
                batch.columns, return_inverse=True, return_counts=True
            )
            penalty = counts * penalty_per_occurrence[terms]
            batches.append(
                (
                    terms,
                    penalty,
                    replace(batch, columns=local_columns),
                    shard.labels[row_slice],
                )
            )

        for terms, penalty, batch, labels in batches * self.local_passes:
            batch_model = FactorizationMachine(
                bias, weights[terms], factors.take(terms, axis=0)
            )
            errors = sigmoid(batch_model.log_odds(batch)) - labels
            bias -= errors.sum() / self.batch_size

            gradient = np.bincount(batch.columns, batch.per_entry(errors))
            weight_accum[terms] += gradient**2
            step_size = self.rate / np.sqrt(weight_accum[terms])
            updated = batch_model.weights - step_size * relevance[terms] * gradient
            weights[terms] = updated * _shrinkage(
                np.abs(updated), step_size * self.l1 * penalty
            )

            gradient = _factor_gradient(batch_model.factors, batch, errors)
            factor_accum[terms] += _squared_lengths(gradient)
            step_size = self.factor_rate / np.sqrt(factor_accum[terms])
            updated = batch_model.factors - step_size[:, None] * gradient
            scale = _shrinkage(
                np.sqrt(_squared_lengths(updated)), step_size * self.factor_l1 * penalty
            )
            factors[terms] = updated * scale[:, None]
        return FactorizationMachine(bias, weights, factors)


def _squared_lengths(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _pair_scale(features: Features) -> np.ndarray:
    return 1 / np.sqrt(np.maximum(features.sizes, 1))


def _factor_gradient(
    factors: np.ndarray, batch: Features, errors: np.ndarray
) -> np.ndarray:
    """Compute each term's factor gradient from the summed factors of the text's other terms."""
    other_factor_sums = batch.per_entry(batch.dot(factors)) - factors[batch.columns]
    entry_gradients = (
        other_factor_sums * batch.per_entry(errors * _pair_scale(batch))[:, None]
    )
    gradient = np.zeros(factors.shape)
    for dimension, values in enumerate(entry_gradients.T):
        gradient[:, dimension] = np.bincount(batch.columns, values)
    return gradient


def _shrinkage(magnitudes: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the soft-thresholding scale factor for each magnitude."""
    return np.maximum(magnitudes - thresholds, 0) / np.where(
        magnitudes > 0, magnitudes, 1
    )
