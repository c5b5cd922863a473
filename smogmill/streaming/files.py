"""Streaming ingestion of the landing files listed by `landing.stream_files`."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from smogmill.plans import derive, load
from smogmill.sources.warehouse import Warehouse
from smogmill.streaming import runner


def ingest_raw(
    files: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append each valid file to the raw table exactly once. Invalid files do not block others."""

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        load.load_files(warehouse, batch, abort_folder=False, trust_listing=True)

    return runner.start("ingest_raw", files, warehouse, write_batch, interval)


def keep_all_layers(
    files: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Load each batch of files and refresh the derived tables for the affected dates.

    If the job is interrupted between the two steps, the retried batch loads nothing, but its dates
    remain in the backlog and are still refreshed.
    """

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        load.load_files(warehouse, batch, abort_folder=False, trust_listing=True)
        derive.refresh(warehouse)

    return runner.start("all_layers", files, warehouse, write_batch, interval)
