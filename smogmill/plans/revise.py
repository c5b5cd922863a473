"""Load a warehouse from station hours and their revisions instead of landed files."""

from pyspark.sql import DataFrame

from smogmill.operators import revisions
from smogmill.plans import backlog, derive
from smogmill.sources import tables
from smogmill.sources.warehouse import (
    Warehouse,
    is_clustered_by_date,
    collect_distinct_dates,
)


def import_station_hours(warehouse: Warehouse, hours: DataFrame) -> None:
    """Write station hours as the base table that revisions are merged into."""
    _require_no_raw_table(warehouse)
    derive.invalidate(warehouse)
    delivery = revisions.mark_as_first_delivery(hours)
    warehouse.replace(tables.STATION_HOURS, delivery, None, is_clustered_by_date(hours))


def merge_revisions(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Upsert full snapshots into the station hours table, rewriting only the affected partitions.

    Call `derive.refresh` afterwards to propagate the changes to the derived tables.
    """
    _require_no_raw_table(warehouse)
    if dates := collect_distinct_dates(deliveries):
        backlog.add(warehouse, dates)
        warehouse.update(
            tables.STATION_HOURS,
            lambda existing: revisions.merge_deliveries(existing, deliveries),
            dates,
        )


def _require_no_raw_table(warehouse: Warehouse) -> None:
    if warehouse.has(tables.RAW):
        raise ValueError(
            f"the station hours in {warehouse.root} are derived from its raw table, and a refresh "
            "would undo any other change; land corrected files instead"
        )
