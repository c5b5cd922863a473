"""Training examples with binary labels, and per-label document frequencies."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from smogmill.llm.core.counting import count_cells
from smogmill.llm.core.tasks import sanitize_text
from smogmill.llm.learning.features import Features
from smogmill.sources.scratch import Workspace

MAX_LABELLED_ROWS = 200_000


def with_labels(
    docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELLED_ROWS
) -> DataFrame:
    """Build a training set by inner joining `docs` to `labels` on `doc_id`.

    Labels are sampled uniformly by `doc_id` hash down to at most `max_labels` rows, so they can be
    broadcast and the join does not shuffle any text.
    """
    sampled_labels = labels.orderBy(xxhash64("doc_id")).limit(max_labels)
    return docs.drop(*labels.drop("doc_id").columns).join(
        broadcast(sampled_labels), "doc_id"
    )


@contextmanager
def binary_examples(docs: DataFrame, label: str) -> Iterator[DataFrame]:
    """Yield `text` and `label` for rows labelled 0 or 1, materialized until the context exits.

    Labels usually come from a join with the full corpus, so this avoids repeating it on each pass.
    """
    examples = docs.select(
        sanitize_text().alias("text"), col(label).try_cast("int").alias("label")
    )
    with Workspace(docs.sparkSession) as workspace:
        yield workspace.table(examples.where(col("label").isin(0, 1)))


def count_doc_frequencies_by_label(
    examples: DataFrame, featurize: Callable[[pa.Array], Features], bits: int
) -> np.ndarray:
    """Return each feature's document frequency for labels 0 and 1, with shape `(2, 2 ** bits)`."""

    def get_cell_indices(batch: pa.RecordBatch) -> np.ndarray:
        features = featurize(batch["text"])
        return features.columns + (
            features.per_entry(batch["label"].to_numpy()) << bits
        )

    return count_cells(examples, get_cell_indices, 2 * 2**bits).reshape(2, -1)
