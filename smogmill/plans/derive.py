"""Build the derived tables and refresh them incrementally for changed dates.

    raw -> readings -> station hours -+-> date dimension
                                      +-> location dimension -+-> city hours -> city days
                                      +-> facts --------------+

A build and a refresh run the same steps over different dates. Each date can be derived
independently, with one exception: adding or removing a location name at a coordinate pair changes
the city means on every date with readings from those coordinates. `store_city_hours` handles this.
"""

import logging
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from smogmill.functions import clock
from smogmill.operators import cleaning, revisions, rollups, star, transform
from smogmill.operators.joins import broadcast_if_small, join_null_safe
from smogmill.operators.partitions import repartition_by_date
from smogmill.plans import backlog
from smogmill.schema import CITY, DATE
from smogmill.session import run_concurrently
from smogmill.sources import tables
from smogmill.sources.scratch import (
    WITH_DICTIONARIES,
    Workspace,
    cached,
    checkpoint_rows,
)
from smogmill.sources.tables import Table
from smogmill.sources.warehouse import (
    Dates,
    Warehouse,
    is_clustered_by_date,
    collect_distinct_dates,
    writing,
)

log = logging.getLogger(__name__)

# Build targets in dependency order. The date dimension is built together with the fact table.
STAGES = (tables.LOCATION_DIM, tables.FACT, tables.CITY_HOURS, tables.CITY_DAYS)

_BUILT_THROUGH_KEY = "built_through"


def build(warehouse: Warehouse, through: Table = tables.CITY_DAYS) -> None:
    """Create or replace the derived tables up to and including `through`, one of `STAGES`.

    The source is the raw table or, if the warehouse has none, the station hours table.
    """
    stages = STAGES[: STAGES.index(through) + 1]
    invalidate(warehouse)
    _derive(warehouse, stages, None)
    warehouse.remember(_BUILT_THROUGH_KEY, through.name)


def refresh(warehouse: Warehouse) -> None:
    """Refresh the last build's tables, or run a full build if no completed build is recorded."""
    built_through = warehouse.recall(_BUILT_THROUGH_KEY)
    if built_through is None:
        build(warehouse)
    elif dates := backlog.get_pending_dates(warehouse):
        stage_names = [stage.name for stage in STAGES]
        _derive(warehouse, STAGES[: stage_names.index(built_through) + 1], dates)


def invalidate(warehouse: Warehouse) -> None:
    """Force a full build on the next refresh. Call this before replacing a source table."""
    warehouse.remember(_BUILT_THROUGH_KEY, None)


def read_star(warehouse: Warehouse) -> star.Star:
    """Read the fact and dimension tables as the star schema used by dashboard queries."""
    return star.Star(
        *map(warehouse.read, (tables.FACT, tables.DATE_DIM, tables.LOCATION_DIM))
    )


def store_readings(warehouse: Warehouse, raw: DataFrame, dates: Dates = None) -> None:
    """Flatten and write each snapshot's latest file, quarantining records with invalid coordinates.

    Parsing is much more expensive than materializing the records, so both writes share one parse.
    """
    with Workspace(warehouse.spark) as workspace, writing(warehouse.spark):
        records = workspace.table(cleaning.current_records(raw), WITH_DICTIONARIES)
        _store_all(warehouse, _split_records_by_validity(records), dates)


def store_station_hours(warehouse: Warehouse, readings: DataFrame) -> None:
    """Pivot, clean and write readings, quarantining station hours with an invalid value."""
    with cached(transform.pivot(readings)) as pivoted:
        _store_all(warehouse, _split_pivoted_by_validity(pivoted), None)


def build_current_locations(warehouse: Warehouse) -> DataFrame:
    """Build the current location dimension from the location days table."""
    return checkpoint_rows(star.location_dim(warehouse.read(tables.LOCATION_DAYS)))


def store_locations(warehouse: Warehouse, locations: DataFrame) -> None:
    """Write the location dimension only if it changed, since every reader depends on it."""
    if warehouse.has(tables.LOCATION_DIM):
        changes = revisions.diff_locations(
            warehouse.read(tables.LOCATION_DIM), locations
        )
        if changes.where(col("change_type") != "kept").isEmpty():
            return
    warehouse.replace(tables.LOCATION_DIM, locations)


def store_city_hours(
    warehouse: Warehouse, facts: Table, locations: DataFrame, dates: Dates
) -> Dates:
    """Write city hours for `dates` and backfill those reweighted by the new `locations`.

    The stored location dimension must still be the version used to compute the stored city hours.
    Returns all dates that were written.
    """
    hourly = rollups.aggregate_city_hours(
        warehouse.read(facts, dates), locations, by_date=True
    )
    if dates is not None:
        old_locations = warehouse.read(tables.LOCATION_DIM)
        reweighted = checkpoint_rows(
            revisions.find_reweighted_cities(old_locations, locations)
        )
        changed_keys = reweighted.select("location_pk").distinct()
        days = warehouse.read(tables.LOCATION_DAYS).join(
            changed_keys, "location_pk", "semi"
        )
        if backfill_dates := collect_distinct_dates(days, DATE).difference(dates):
            backlog.add(warehouse, backfill_dates)
            existing = warehouse.read(tables.CITY_HOURS, backfill_dates)
            cities = reweighted.select(*CITY).distinct()
            backfill = _recompute_cities(
                existing, warehouse.read(facts, backfill_dates), locations, cities
            )
            hourly = hourly.unionByName(backfill)
            dates = backfill_dates.union(dates)
    warehouse.replace(tables.CITY_HOURS, hourly, dates, True)
    return dates


def _derive(warehouse: Warehouse, stages: tuple[Table, ...], dates: Dates) -> None:
    scope = "all" if dates is None else len(dates)
    log.info("deriving %s dates through %s", scope, stages[-1].name)
    warehouse.recover(tables.RAW, tables.STATION_HOURS)
    _store_row_tables(warehouse, stages, dates)
    locations = build_current_locations(warehouse)
    if tables.CITY_HOURS in stages:
        dates = store_city_hours(warehouse, tables.FACT, locations, dates)
    if tables.CITY_DAYS in stages:
        daily = rollups.aggregate_city_days(warehouse.read(tables.CITY_HOURS, dates))
        warehouse.replace(tables.CITY_DAYS, daily, dates)
    store_locations(warehouse, locations)
    backlog.clear(warehouse)


def _store_row_tables(
    warehouse: Warehouse, stages: tuple[Table, ...], dates: Dates
) -> None:
    """Write the readings, then all tables up to the facts concurrently from one cached pivot."""
    with ExitStack() as cache_stack:
        if warehouse.has(tables.RAW):
            store_readings(warehouse, warehouse.read(tables.RAW, dates), dates)
            pivoted = transform.pivot(warehouse.read(tables.READINGS, dates))
            outputs = _split_pivoted_by_validity(
                cache_stack.enter_context(cached(pivoted))
            )
            hours = outputs[tables.STATION_HOURS]
        else:
            outputs, hours = {}, warehouse.read(tables.STATION_HOURS, dates)

        outputs[tables.LOCATION_DAYS] = star.get_location_days(hours)
        if tables.FACT in stages:
            outputs |= {
                tables.FACT: star.aqi_fact(hours),
                tables.DATE_DIM: star.date_dim(hours),
            }
        _store_all(warehouse, outputs, dates)


def _split_records_by_validity(records: DataFrame) -> dict[Table, DataFrame]:
    return {
        tables.READINGS: cleaning.parse_readings(records),
        tables.UNREADABLE_RECORDS: cleaning.unreadable_records(records),
    }


def _split_pivoted_by_validity(pivoted: DataFrame) -> dict[Table, DataFrame]:
    return {
        tables.STATION_HOURS: revisions.mark_as_first_delivery(
            transform.station_hours(pivoted)
        ),
        tables.UNREADABLE_STATION_HOURS: transform.unreadable_station_hours(pivoted),
    }


def _store_all(
    warehouse: Warehouse, outputs: dict[Table, DataFrame], dates: Dates
) -> None:
    writes = (
        partial(_store, warehouse, table, rows, dates)
        for table, rows in outputs.items()
    )
    with writing(warehouse.spark):
        run_concurrently(warehouse.spark, *writes)


def _store(warehouse: Warehouse, table: Table, rows: DataFrame, dates: Dates) -> None:
    if table is tables.DATE_DIM and dates is not None:
        # The date dimension is too small to partition, so rows for other dates are copied over.
        is_unaffected = ~clock.measurement_date("measurement_time").isin(*dates)
        warehouse.update(
            table, lambda existing: existing.where(is_unaffected).unionByName(rows)
        )
    else:
        # Without a raw table, facts are a row-wise projection of date-partitioned station hours.
        clustered_by_date = table is tables.FACT and not warehouse.has(tables.RAW)
        warehouse.replace(table, rows, dates, clustered_by_date)
    if table.layer == "quarantine" and (n_rows := warehouse.read(table, dates).count()):
        log.warning("%d unreadable rows are set aside in %s", n_rows, table.path)


def _recompute_cities(
    existing: DataFrame, facts: DataFrame, locations: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return the existing city hours, clustered by date, with the given cities recomputed.

    A single new location name can affect every date, so rows for other cities are copied without
    a shuffle, unless earlier refreshes have fragmented them into too many small files.
    """
    cities = broadcast_if_small(cities)
    city_locations = join_null_safe(locations, cities, CITY, "semi")
    location_keys = broadcast_if_small(city_locations.select("location_pk").distinct())
    city_facts = facts.join(
        location_keys, col("location_fk") == col("location_pk"), "semi"
    )
    unaffected = join_null_safe(existing, cities, CITY, "anti")
    if not is_clustered_by_date(unaffected, "measurement_time"):
        unaffected = repartition_by_date(unaffected, "measurement_time")
    return unaffected.unionByName(
        rollups.aggregate_city_hours(city_facts, city_locations, by_date=True)
    )
