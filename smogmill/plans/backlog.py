"""Track the dates for which the derived tables are stale.

A job marks dates as stale *before* modifying their rows, and a refresh clears them only *after* its
final write. If a job fails at any point, the next refresh knows which dates to reprocess.
"""

from collections.abc import Iterable
from datetime import date

from smogmill.sources.warehouse import Warehouse

_STALE_DATES_KEY = "stale_dates"


def get_pending_dates(warehouse: Warehouse) -> set[date]:
    """Return the dates that need a refresh."""
    return {date.fromisoformat(day) for day in warehouse.recall(_STALE_DATES_KEY) or ()}


def add(warehouse: Warehouse, dates: Iterable[date]) -> None:
    """Mark the given dates as stale. Call this before modifying their rows."""
    pending_dates = get_pending_dates(warehouse)
    stale_dates = pending_dates.union(dates)
    if stale_dates != pending_dates:
        warehouse.remember(
            _STALE_DATES_KEY, sorted(day.isoformat() for day in stale_dates)
        )


def clear(warehouse: Warehouse) -> None:
    """Mark all derived tables as up to date."""
    warehouse.remember(_STALE_DATES_KEY, [])
