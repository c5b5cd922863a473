"""A toxicity classifier based on a factorization machine over hashed terms.

In addition to per-term weights, it learns pairwise interactions, such as an insult co-occurring
with a mention of a group, regardless of position. Terms are counted over all labelled texts, and
the model is fitted on a bounded sample of them. Scoring is a single map with a broadcast model.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from smogmill.llm.core.hashing import HashTable, hash_spans, mix64
from smogmill.llm.core.tasks import Shared, add_computed_columns
from smogmill.llm.core.texts import extract_terms
from smogmill.llm.learning.calibration import sigmoid
from smogmill.llm.learning.factorization import (
    FactorizationMachine,
    FactorizationTrainer,
)
from smogmill.llm.learning.features import Features
from smogmill.llm.learning.labels import binary_examples, count_doc_frequencies_by_label
from smogmill.llm.learning.shards import SampleLimit, ShardedDataset

HASH_BITS = 22
# Word prefixes of these lengths are also features, so the model generalises across inflections.
STEM_BYTES = range(4, 8)
_MIN_RELEVANCE = 0.01


@dataclass(frozen=True)
class ToxicityClassifier:
    """A fitted model; see `fit_toxicity_classifier`."""

    vocabulary: HashTable
    machine: FactorizationMachine

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that the full text has label 1.

        Case, punctuation and term frequency are ignored. Null and empty texts are scored using
        only the bias. A model fitted on no examples returns 0.5.
        """
        model = Shared(docs.sparkSession, self)
        return add_computed_columns(
            docs, lambda texts: {"score": model.value._score(texts)}, "score double"
        )

    def _score(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            self.machine.log_odds(_extract_vocabulary_features(self.vocabulary, texts))
        )


def fit_toxicity_classifier(
    docs: DataFrame,
    label_col: str = "toxic",
    max_terms: int = 2**16,
    trainer: FactorizationTrainer = FactorizationTrainer(),
    limit: SampleLimit = SampleLimit(),
) -> ToxicityClassifier:
    """Fit a classifier on the rows where `label_col` is 0 or 1.

    The vocabulary holds up to `max_terms` hashed terms that occur in at least two labelled texts,
    selected by highest document frequency among toxic texts.
    """
    with binary_examples(docs, label_col) as examples:
        doc_frequencies = count_doc_frequencies_by_label(
            examples, _hash_terms, HASH_BITS
        )
        candidate_terms = np.flatnonzero(doc_frequencies.sum(axis=0) > 1)
        selected_terms = candidate_terms[
            np.lexsort(-doc_frequencies[:, candidate_terms])[:max_terms]
        ]
        vocabulary = HashTable(len(selected_terms))
        vocabulary.add(
            mix64(selected_terms.view(np.uint64)), np.arange(1, len(selected_terms) + 1)
        )
        shards = ShardedDataset(
            examples, partial(_extract_vocabulary_features, vocabulary), limit
        )
    return ToxicityClassifier(
        vocabulary,
        trainer.fit(shards, _score_term_relevance(doc_frequencies, selected_terms)),
    )


def _hash_terms(texts: pa.Array) -> Features:
    terms = extract_terms(texts)
    stem_hashes = [
        hash_spans(
            terms.data, terms.starts, np.minimum(terms.starts + size, terms.ends)
        )
        for size in STEM_BYTES
    ]
    counts = Features.counts(
        ((hashes, terms.offsets) for hashes in (terms.hashes, *stem_hashes)), HASH_BITS
    )
    return counts.with_values(np.ones_like(counts.values))


def _extract_vocabulary_features(vocabulary: HashTable, texts: pa.Array) -> Features:
    hashed_features = _hash_terms(texts)
    term_indices = vocabulary.get(mix64(hashed_features.columns.view(np.uint64))) - 1
    return replace(hashed_features, columns=term_indices).where(term_indices >= 0)


def _score_term_relevance(
    doc_frequencies: np.ndarray, selected_terms: np.ndarray
) -> np.ndarray:
    """Score each term's association with the label, with a penalty for multiple comparisons.

    The score is the penalised log-likelihood ratio (Dunning, 1993) per occurrence, capped at 1.
    """
    observed = doc_frequencies[:, selected_terms]
    totals = doc_frequencies.sum(axis=1, keepdims=True) + 1
    expected = observed.sum(axis=0) * totals / totals.sum()
    log_likelihood_ratio = (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=0
    )
    penalty = np.log1p(len(selected_terms)) / 2
    return np.clip(
        (log_likelihood_ratio - penalty) / observed.sum(axis=0), _MIN_RELEVANCE, 1
    )
