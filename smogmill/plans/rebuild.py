"""End-to-end jobs, from the landing area to the daily city AQI."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, unix_seconds

from smogmill.plans import derive, load
from smogmill.quality.feed import LOAD_INTERVAL_SECONDS
from smogmill.sources import landing, tables
from smogmill.sources.warehouse import Warehouse


def rebuild(spark: SparkSession, landing_root: str, warehouse_root: str) -> Warehouse:
    """Rebuild the raw table and all seven derived tables from the landing area.

    Invalid files and unparseable rows are quarantined. The job is safe to rerun after a failure:
    every table is overwritten, so no duplicates or partial writes remain.
    """
    warehouse = Warehouse(spark, warehouse_root)
    # List files first, so that a mistyped landing root fails before any table is truncated.
    files = landing.list_files(spark, landing_root)
    derive.invalidate(warehouse)
    _clear_seen_files(warehouse)
    warehouse.clear(tables.RAW)
    warehouse.clear(tables.INVALID_FILES)
    load.load_files(warehouse, files, abort_folder=False)
    derive.build(warehouse)
    return warehouse


def load_incremental(
    warehouse: Warehouse, landing_root: str, *, verify: bool = False
) -> load.LoadReport:
    """Load new, late-arriving and corrected files, and refresh only the affected dates.

    With `verify`, also reread seen files to detect changes that kept the same size and mtime.
    """
    report = load.load_landing(
        warehouse, landing_root, abort_folder=False, trust_listing=not verify
    )
    derive.refresh(warehouse)
    return report


def import_raw(warehouse: Warehouse, raw: DataFrame) -> None:
    """Overwrite the raw table with `raw`, preserving the imported ids and lineage columns."""
    derive.invalidate(warehouse)
    _clear_seen_files(warehouse)
    warehouse.replace(tables.RAW, raw)


def import_raw_in_batches(warehouse: Warehouse, raw: DataFrame) -> None:
    """Like `import_raw`, but write one batch per half-hourly load to recreate the load layout."""
    import_raw(warehouse, raw.limit(0))
    loaded_at = unix_seconds("_copy_data_ts")
    load_start = loaded_at - pmod(loaded_at, lit(LOAD_INTERVAL_SECONDS))
    partitioned = raw.repartition(
        warehouse.spark.sparkContext.defaultParallelism, load_start
    )
    warehouse.append(tables.RAW, partitioned, load_start)


def _clear_seen_files(warehouse: Warehouse) -> None:
    if warehouse.has(tables.SEEN_FILES):
        warehouse.clear(tables.SEEN_FILES)
