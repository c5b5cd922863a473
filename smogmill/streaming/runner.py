"""Helper for starting streaming queries that write micro-batches to a warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from smogmill.sources.warehouse import Warehouse


def start(
    job: str,
    stream: DataFrame,
    warehouse: Warehouse,
    write_batch: Callable[[DataFrame, int], object],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes new or updated rows to `write_batch`, which must be idempotent."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", warehouse.stream_checkpoint(job))
        .trigger(**trigger)
        .start()
    )
