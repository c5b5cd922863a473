"""Repartitioning helpers that scale task count with input size to keep tasks small.

By default, Spark aggregates or sorts a whole input split before it shuffles, and coalesces shuffle
partitions by their compressed size. Readings compress so well that either can hold many millions of
rows. When groups have only a few rows each, partial aggregation saves little anyway.
"""

from pyspark.sql import DataFrame

from smogmill.functions import clock
from smogmill.schema import DATE

ROWS_PER_TASK = 500_000


def repartition_by_keys(
    df: DataFrame, *keys: str, n_rows: int | None = None
) -> DataFrame:
    """Repartition by `keys`, targeting about `ROWS_PER_TASK` rows per partition.

    Aggregations and windows whose keys include these need no further shuffle. Triggers a count
    unless `n_rows` provides an estimate; pass one if `df` is expensive to compute. Streaming
    DataFrames have no known size and are returned unchanged.
    """
    if df.isStreaming:
        return df
    n_tasks = -(-(df.count() if n_rows is None else n_rows) // ROWS_PER_TASK)
    return df.repartition(
        max(n_tasks, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def repartition_by_date(df: DataFrame, time: str) -> DataFrame:
    """Rebalance by measurement date before a write, splitting skewed dates across tasks."""
    return (
        df.select("*", clock.measurement_date(time)).hint("rebalance", DATE).drop(DATE)
    )
