"""Quality classifier: an SVM on naive Bayes features (NBSVM; Wang and Manning, ACL 2012).

Features indicate the presence of token n-grams and token shape n-grams. Shapes generalise to unseen
words (all caps, symbol runs, repeated words). Each feature is scaled by its log-count ratio between
good and bad texts, computed over all labelled texts. A hinge-loss model is then fitted on a bounded
sample of them.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from smogmill.llm.core.arrays import is_run_start, offsets_to_row_indices
from smogmill.llm.core.hashing import hash_ngrams
from smogmill.llm.core.tasks import Shared, add_computed_columns
from smogmill.llm.core.texts import Spans, utf8_bytes
from smogmill.llm.learning.calibration import fit_temperature, sigmoid
from smogmill.llm.learning.features import Features
from smogmill.llm.learning.labels import binary_examples, count_doc_frequencies_by_label
from smogmill.llm.learning.shards import SampleLimit, Shard, ShardedDataset
from smogmill.llm.learning.svm import DualCoordinateDescent

TOKEN_NGRAM_SIZES = (1, 2)
SHAPE_NGRAM_SIZES = (2, 4, 8)
# With too few examples to calibrate on, a text on the margin gets a probability of 98 percent.
_DEFAULT_TEMPERATURE = 0.25

_BLANK, _SYMBOL, _DIGIT, _LETTER, _CAPITAL = range(5)


def _classify_byte(byte: bytes) -> int:
    if byte.isalpha() or not byte.isascii():
        return _CAPITAL if byte.isupper() else _LETTER
    return _BLANK if byte.isspace() else _DIGIT if byte.isdigit() else _SYMBOL


_BYTE_CLASSES = np.array(
    [_classify_byte(bytes([value])) for value in range(256)], np.uint8
)


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model; see `fit_quality_classifier`."""

    log_ratios: np.ndarray
    weights: np.ndarray
    temperature: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that the whole text has label 1.

        Null and empty texts are scored from the intercept alone. A model trained on no examples
        returns 0.5.
        """
        model = Shared(docs.sparkSession, self)
        return add_computed_columns(
            docs, lambda texts: {"score": model.value._score(texts)}, "score double"
        )

    def _score(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            _build_scaled_features(self.log_ratios, texts).dot(self.weights)
            / self.temperature
        )


def fit_quality_classifier(
    docs: DataFrame,
    label: str = "quality",
    bits: int = 20,
    smoothing: float = 1.0,
    optimizer: DualCoordinateDescent = DualCoordinateDescent(),
    limit: SampleLimit = SampleLimit(),
) -> QualityClassifier:
    """Train on the rows whose `label` is 0 or 1, hashing n-grams into `2 ** bits` features.

    `smoothing` is added to every n-gram's count in each class.
    """
    with binary_examples(docs, label) as examples:
        counts = smoothing + count_doc_frequencies_by_label(
            examples, partial(_count_ngrams, bits=bits), bits
        )
        negative_probs, positive_probs = counts / counts.sum(axis=1, keepdims=True)
        log_ratios = np.log(positive_probs / negative_probs).astype(np.float32)
        shards = ShardedDataset(
            examples, partial(_build_scaled_features, log_ratios), limit, calibrate=True
        )
    weights = optimizer.fit(shards, 2**bits + 1)
    temperature = (
        shards.calibrate(_fit_shard_temperature, weights) or _DEFAULT_TEMPERATURE
    )
    return QualityClassifier(log_ratios, weights, temperature)


def _count_ngrams(texts: pa.Array, bits: int) -> Features:
    data, offsets = utf8_bytes(texts)
    byte_classes = _BYTE_CLASSES[data]
    tokens = Spans.runs(data, offsets, np.minimum(byte_classes, _LETTER))
    repeats_previous = ~is_run_start(
        tokens.hashes, offsets_to_row_indices(tokens.offsets)
    )
    shapes = (
        byte_classes[tokens.starts] * 8 + byte_classes[tokens.ends - 1]
    ) * 2 + repeats_previous
    ngrams = [hash_ngrams(tokens.hashes, tokens.offsets, n) for n in TOKEN_NGRAM_SIZES]
    ngrams += [hash_ngrams(shapes, tokens.offsets, n) for n in SHAPE_NGRAM_SIZES]
    return Features.counts(ngrams, bits)


def _build_scaled_features(log_ratios: np.ndarray, texts: pa.Array) -> Features:
    """Scale indicators by their log-count ratios, normalise to unit length and append a bias column."""
    ngram_counts = _count_ngrams(texts, bits=len(log_ratios).bit_length() - 1)
    scaled = ngram_counts.with_values(log_ratios[ngram_counts.columns]).normalised()
    row_ends = scaled.offsets[1:]
    return Features(
        np.insert(scaled.columns, row_ends, len(log_ratios)),
        np.insert(scaled.values, row_ends, 1),
        scaled.offsets + np.arange(len(scaled.offsets)),
    )


def _fit_shard_temperature(weights: np.ndarray, shard: Shard) -> float:
    margins = shard.features.dot(weights)
    return fit_temperature(
        np.column_stack([np.zeros_like(margins), margins]), shard.labels
    )
