"""Compact the small files produced by frequent loads."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, input_file_name

from smogmill.functions import clock
from smogmill.schema import DATE
from smogmill.sources import tables
from smogmill.sources.warehouse import (
    Warehouse,
    collect_distinct_dates,
    target_file_count,
)

log = logging.getLogger(__name__)


def compact_raw(warehouse: Warehouse) -> set[date]:
    """Compact raw table partitions that exceed their target file count, and return their dates.

    The data is unchanged, so the derived tables need no refresh. Only partitions appended to since
    their last rewrite are checked. If interrupted, any later job completes the rewrite.
    """
    warehouse.recover(tables.RAW)
    appended = with_stored_file(
        warehouse.read(tables.RAW, warehouse.appended_dates(tables.RAW))
    )
    partition_stats = appended.groupBy(clock.measurement_date()).agg(
        (count_distinct("stored_file") > target_file_count()).alias("is_scattered")
    )
    if fragmented_dates := collect_distinct_dates(
        partition_stats.where("is_scattered"), DATE
    ):
        warehouse.update(tables.RAW, lambda df: df, fragmented_dates)
        if warehouse.has(tables.SEEN_FILES):
            warehouse.update(tables.SEEN_FILES, lambda df: df)
    log.info("compacted %d dates of %s", len(fragmented_dates), tables.RAW.path)
    return fragmented_dates


def with_stored_file(df: DataFrame) -> DataFrame:
    """Add each row's data file path as `stored_file`. `df` must come directly from a table scan."""
    return df.withColumn("stored_file", input_file_name())
