"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. Weights are fitted on a bounded sample
using FTRL with an elastic net penalty, and the temperature is calibrated on a held-out split of
that sample. Prediction is a single map over the texts with a fixed-size broadcast model.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, isnotnull, lit

from smogmill.llm.core.counting import count_cells
from smogmill.llm.core.hashing import hash_ngrams
from smogmill.llm.core.tasks import (
    Arrays,
    Shared,
    add_computed_columns,
    unique_column_name,
    sanitize_text,
)
from smogmill.llm.core.texts import code_points
from smogmill.llm.learning.calibration import fit_temperature, log_softmax
from smogmill.llm.learning.features import Features
from smogmill.llm.learning.ftrl import Ftrl
from smogmill.llm.learning.shards import SampleLimit, Shard, ShardedDataset

UNDETERMINED = "und"
NGRAM_SIZES = (1, 2, 3)
# Bounds the model size, since there is one weight column per language.
MAX_LANGUAGES = 256


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language identification model. See `fit_language_identifier`."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, the most likely language of the full text, and its probability `score`.

        Ties go to the language that sorts first. Texts that are null or contain no letters get
        `und` and a score of 0, as do all texts if the model has no languages.
        """
        broadcast_model = Shared(docs.sparkSession, self)
        return add_computed_columns(
            docs,
            lambda texts: broadcast_model.value._identify(texts),
            "lang_pred string, score double",
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to rows whose language is identified with a probability of at least `min_score`.

        A model with no languages cannot score texts, so it only drops those without letters.
        """
        if not self.languages:
            return docs.where(sanitize_text().rlike(r"\p{L}"))
        broadcast_model = Shared(docs.sparkSession, self)
        flag_col = unique_column_name(docs, "verdict")

        def is_identified(texts: pa.Array) -> Arrays:
            scores = broadcast_model.value._identify(texts)["score"]
            return {flag_col: (scores > 0) & (scores >= min_score)}

        return (
            add_computed_columns(docs, is_identified, f"{flag_col} boolean")
            .where(flag_col)
            .drop(flag_col)
        )

    def _identify(self, texts: pa.Array) -> Arrays:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            logits = _tf_idf(self.idf, texts).dot(self.weights) / self.temperature
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            predictions[has_letter] = np.array(self.languages, object)[
                logits.argmax(axis=1)
            ][has_letter]
            scores[has_letter] = np.exp(log_softmax(logits).max(axis=1))[has_letter]
        return {"lang_pred": predictions, "score": scores}


def fit_language_identifier(
    docs: DataFrame,
    label: str = "lang",
    bits: int = 17,
    optimizer: Ftrl = Ftrl(),
    limit: SampleLimit = SampleLimit(),
) -> LanguageIdentifier:
    """Fit a language classifier on the `label` column, hashing n-grams into `2 ** bits` features.

    Rows with a null label or no letters are ignored.
    """
    labelled_df = docs.select(
        sanitize_text().alias("text"), col(label).cast("string").alias("name")
    )
    labelled_df = labelled_df.where(isnotnull("name") & col("text").rlike(r"\p{L}"))
    label_counts = dict(
        labelled_df.groupBy("name").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label} has more than {MAX_LANGUAGES} different values")
    if not label_counts:
        return LanguageIdentifier((), np.zeros(0), np.zeros((0, 0)), 1.0)

    languages = tuple(sorted(label_counts))
    doc_frequencies = count_cells(
        labelled_df.select("text"),
        lambda batch: _count_ngrams(batch["text"], bits).columns,
        2**bits,
    )
    idf = (1 + np.log((1 + sum(label_counts.values())) / (1 + doc_frequencies))).astype(
        np.float32
    )
    label_index = array_position(lit(list(languages)), col("name")) - 1
    examples = labelled_df.select("text", label_index.alias("label"))
    shards = ShardedDataset(examples, partial(_tf_idf, idf), limit, calibrate=True)
    weights = optimizer.fit(shards, 2**bits, len(languages))
    temperature = shards.calibrate(_fit_shard_temperature, weights) or 1.0
    return LanguageIdentifier(languages, idf, weights, temperature)


def _count_ngrams(texts: pa.Array, bits: int) -> Features:
    """Count hashed character n-grams in lowercased text.

    Runs of non-letters carry little language signal, so each is replaced with a single space.
    """
    cleaned_texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM]{2,}|[^\pL\pM ]", " "
    )
    points, offsets = code_points(cleaned_texts)
    return Features.counts((hash_ngrams(points, offsets, n) for n in NGRAM_SIZES), bits)


def _tf_idf(idf: np.ndarray, texts: pa.Array) -> Features:
    counts = _count_ngrams(texts, bits=len(idf).bit_length() - 1)
    return counts.with_values(
        (1 + np.log(counts.values)) * idf[counts.columns]
    ).normalised()


def _fit_shard_temperature(weights: np.ndarray, shard: Shard) -> float:
    return fit_temperature(shard.features.dot(weights), shard.labels)
