"""A bounded sample of labelled texts, featurized and sharded for data-parallel training."""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, pmod, when, xxhash64

from smogmill.llm.core.arrays import to_list_array, from_list_array
from smogmill.llm.core.tasks import Arrays, Shared, add_computed_columns
from smogmill.llm.learning.features import Features
from smogmill.sources.scratch import checkpoint_rows

Model = TypeVar("Model")
Result = TypeVar("Result")

_N_SAMPLING_BUCKETS = 2**40
_CALIBRATION_SHARE = 8
_MIN_CALIBRATION_EXAMPLES = 200


@dataclass(frozen=True)
class SampleLimit:
    """Size limit for a classifier's training sample: `max_shards * shard_bytes` bytes of text.

    Larger inputs are sampled uniformly by text hash, so the limit holds in expectation.
    """

    shard_bytes: int = 6 * 2**20
    max_shards: int = 8


@dataclass(frozen=True)
class Shard:
    """One task's examples, in a deterministic pseudorandom order.

    `number` is the shard index and `of` is the number of training shards.
    """

    number: int
    of: int
    features: Features
    labels: np.ndarray


class ShardedDataset:
    """Examples with a `text` and an integer `label`, featurized and checkpointed for reuse.

    Examples are deduplicated. Sampling, shard assignment and ordering depend only on the texts,
    so training is independent of input partitioning. With `calibrate`, one eighth of the examples
    is held out in an extra shard, unless the dataset is too small.
    """

    def __init__(
        self,
        examples: DataFrame,
        featurize: Callable[[pa.Array], Features],
        limit: SampleLimit,
        calibrate: bool = False,
    ):
        self._spark = examples.sparkSession
        n_rows, n_bytes = examples.agg(
            count("*"), F.sum(octet_length("text") + 1)
        ).first()
        required_shards = (n_bytes or 1) / limit.shard_bytes
        self.count = min(limit.max_shards, int(np.ceil(required_shards)))

        def hash_bucket(salt: str, n_buckets: int):
            return pmod(xxhash64(lit(salt), "text"), lit(n_buckets))

        shard_id = hash_bucket("shard", self.count)
        if calibrate and n_rows >= _MIN_CALIBRATION_EXAMPLES:
            shard_id = when(
                hash_bucket("calibrate", _CALIBRATION_SHARE) == 0, self.count
            ).otherwise(shard_id)
        sampled_df = (
            examples.select("text", "label")
            .where(
                hash_bucket("draw", _N_SAMPLING_BUCKETS)
                < _N_SAMPLING_BUCKETS * self.count / required_shards
            )
            .distinct()
            .withColumn("shard", shard_id.cast("int"))
            .repartitionById(self.count + 1, "shard")
            .sortWithinPartitions(hash_bucket("order", _N_SAMPLING_BUCKETS), "label")
        )
        broadcast_featurizer = Shared(self._spark, featurize)

        def compute_features(texts: pa.Array) -> Arrays:
            features = broadcast_featurizer.value(texts)
            return {
                "columns": to_list_array(features.columns, features.offsets),
                "values": to_list_array(features.values, features.offsets),
            }

        features_df = add_computed_columns(
            sampled_df, compute_features, "columns array<int>, values array<float>"
        )
        self._rows = checkpoint_rows(features_df.drop("text"))

    def train(
        self, step_fn: Callable[[Model, Shard], Result], model: Model
    ) -> list[Result]:
        """Collect the result of `step_fn` on each training shard. It must not mutate the model."""
        return self._run(self._rows.where(col("shard") < self.count), step_fn, model)

    def calibrate(
        self, step_fn: Callable[[Model, Shard], Result], model: Model
    ) -> Result | None:
        """Return the result of `step_fn` on the held-out examples, or None if there are none."""
        results = self._run(
            self._rows.where(col("shard") == self.count), step_fn, model
        )
        return results[0] if results else None

    def _run(self, df: DataFrame, step_fn: Callable, model: object) -> list:
        n_shards = self.count
        with Shared(self._spark, model) as broadcast_model:

            def process_shard(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                if shard_batches := list(batches):
                    result = step_fn(
                        broadcast_model.value, _as_shard(shard_batches, n_shards)
                    )
                    yield pa.record_batch({"result": [cloudpickle.dumps(result)]})

            results = df.mapInArrow(process_shard, "result binary").toArrow()["result"]
        return [pickle.loads(result.as_buffer()) for result in results]


def _as_shard(batches: list[pa.RecordBatch], n_shards: int) -> Shard:
    matrices = [
        Features(
            from_list_array(batch["columns"])[0], *from_list_array(batch["values"])
        )
        for batch in batches
    ]
    labels = np.concatenate([batch["label"].to_numpy() for batch in batches])
    return Shard(
        batches[0]["shard"][0].as_py(), n_shards, Features.stacked(matrices), labels
    )
