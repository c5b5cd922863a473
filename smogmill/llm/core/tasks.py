"""Helpers for applying vectorized functions to DataFrame text in size-bounded chunks."""

import pickle
from collections.abc import Callable, Iterator, Mapping
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from smogmill.llm.core.arrays import iter_chunk_slices

# Small enough for intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 2**19
_ROW_BYTES = 128

Arrays = Mapping[str, np.ndarray | pa.Array | list]
T = TypeVar("T")


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8 text, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def split_batch(
    batch: pa.RecordBatch, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks of whole rows, sized by its string, binary and list values."""
    row_sizes = np.full(batch.num_rows, _ROW_BYTES)
    for column in batch.columns:
        if pa.types.is_list(column.type):
            row_sizes += 4 * column.value_lengths().fill_null(0).to_numpy()
        elif column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return (batch[row_slice] for row_slice in iter_chunk_slices(row_sizes, chunk_bytes))


def add_computed_columns(
    df: DataFrame,
    compute: Callable[..., Arrays],
    schema: str,
    *inputs: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by running `compute` as a scalar Arrow UDF.

    `compute` must return one row per input row. `inputs` defaults to the full sanitized text.
    Only the inputs leave the JVM, and no shuffle is needed.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    def evaluate(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(list(columns), [str(i) for i in range(len(columns))])
        chunks = split_batch(batch, chunk_bytes)
        return pa.concat_arrays(
            [_as_struct(compute(*chunk.columns), arrow_type) for chunk in chunks]
        )

    # Mark the UDF nondeterministic so that filter pushdown does not evaluate it twice.
    compute_udf = arrow_udf(evaluate, output_schema).asNondeterministic()
    result_col = unique_column_name(df, "results")
    return (
        df.withColumn(result_col, compute_udf(*(inputs or [sanitize_text()])))
        .withColumns({name: col(result_col)[name] for name in output_schema.names})
        .drop(result_col)
    )


def map_chunks(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Arrays],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `compute` to each chunk of consecutive rows. It may return any number of rows."""
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch, chunk_bytes):
                yield pa.RecordBatch.from_struct_array(
                    _as_struct(compute(chunk), arrow_type)
                )

    return df.mapInArrow(evaluate, output_schema)


def _as_struct(arrays: Arrays, arrow_type: pa.StructType) -> pa.StructArray:
    columns = [pa.array(arrays[field.name], field.type) for field in arrow_type]
    return pa.StructArray.from_arrays(columns, fields=list(arrow_type))


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    return prefix.ljust(1 + max(map(len, df.columns), default=0), "_")


class Shared(Generic[T]):
    """A size-bounded object that is broadcast once and deserialized once per Python worker.

    Unlike a plain broadcast, it is serialized with its code, so executors do not need the library
    installed. Mutations to a worker's copy persist across tasks.
    """

    def __init__(self, spark: SparkSession, value: T):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> T:
        """The worker-local copy, deserialized on first access."""
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["packed"])
            del cache["packed"]
        return cache["value"]

    def __enter__(self) -> "Shared[T]":
        return self

    def __exit__(self, *_) -> None:
        self._broadcast.destroy()
