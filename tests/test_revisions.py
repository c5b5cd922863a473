"""Tests for merging late and corrected snapshots into stored station hours."""

import pytest
from pyspark.sql.functions import day

from smogmill.operators import revisions, rollups, star
from smogmill.plans import derive, revise
from smogmill.schema import TIME
from smogmill.sources import tables
from smogmill.sources.scratch import checkpoint_rows
from tests.builders import (
    AIRPORT,
    MILL,
    make_df,
    make_station_hours_df,
    parse_utc_time,
    make_station_hour,
)
from tests.checks import (
    collect_multiset,
    stopping_after,
    stopping_in_swap,
    list_partition_files,
    collect_tuples,
)


def make_delivery(snapshot_time: str, delivery_time: str, stations: dict) -> list[dict]:
    delivered_at = parse_utc_time(delivery_time)
    return [
        make_station_hour(snapshot_time, *station, delivered_at=delivered_at)
        for station in stations.items()
    ]


def merge(warehouse, rows: list[dict]) -> None:
    revise.merge_revisions(
        warehouse, make_df(warehouse.spark, tables.STATION_HOURS.columns, rows)
    )


EXISTING_ROWS = [
    make_station_hour("2024-03-01 10:00", MILL, 10),
    make_station_hour("2024-03-01 10:00", AIRPORT, 70),
    make_station_hour("2024-03-02 10:00", MILL._replace(station="Old name"), 20),
    make_station_hour("2024-03-02 11:00", MILL, 21),
]
EARLIER_DELIVERY = make_delivery(
    "2024-03-02 10:00", "2024-03-05", {MILL: 31, AIRPORT: 32}
)
LATER_DELIVERY = make_delivery("2024-03-02 10:00", "2024-03-06", {AIRPORT: 42}) * 2
NEW_SNAPSHOT_DELIVERY = make_delivery("2024-03-03 10:00", "2024-03-04", {MILL: 50})


@pytest.mark.parametrize(
    "batches",
    [
        [EARLIER_DELIVERY + LATER_DELIVERY + NEW_SNAPSHOT_DELIVERY],
        [EARLIER_DELIVERY, NEW_SNAPSHOT_DELIVERY, LATER_DELIVERY],
        [LATER_DELIVERY + NEW_SNAPSHOT_DELIVERY, EARLIER_DELIVERY, LATER_DELIVERY],
    ],
    ids=["at once", "in order", "out of order and twice"],
)
def test_latest_delivery_replaces_entire_snapshot(spark, warehouse, batches):
    revise.import_station_hours(warehouse, make_station_hours_df(spark, EXISTING_ROWS))
    files_before = list_partition_files(warehouse, tables.STATION_HOURS, "2024-03-01")
    for batch in batches:
        merge(warehouse, batch)
    merged_rows = collect_tuples(
        warehouse.read(tables.STATION_HOURS), day(TIME), "pm25_avg"
    )
    assert sorted(merged_rows) == [(1, 10), (1, 70), (2, 21), (2, 42), (2, 42), (3, 50)]
    assert (
        list_partition_files(warehouse, tables.STATION_HOURS, "2024-03-01")
        == files_before
    )


def test_removed_station_name_restates_unrevised_day_despite_interrupted_merge(
    spark, warehouse
):
    revise.import_station_hours(warehouse, make_station_hours_df(spark, EXISTING_ROWS))
    derive.build(warehouse)
    before_df = checkpoint_rows(warehouse.read(tables.CITY_DAYS))

    with stopping_after(tables.STATION_HOURS):
        merge(warehouse, LATER_DELIVERY)
    merge(warehouse, NEW_SNAPSHOT_DELIVERY)
    derive.refresh(warehouse)

    after_df = warehouse.read(tables.CITY_DAYS)
    assert collect_multiset(after_df) == collect_multiset(
        rollups.city_days_of(warehouse.read(tables.STATION_HOURS))
    )
    restated_df = revisions.diff_city_days(before_df, after_df)
    assert sorted(
        collect_tuples(restated_df, day("measurement_date"), "previous_aqi", "aqi")
    ) == [
        (1, 30, 40),
        (2, 21, 32),
        (3, None, 50),
    ]


@pytest.mark.parametrize("swap_began", [False, True])
def test_refresh_after_interrupted_merge_leaves_no_stale_data(
    spark, warehouse, swap_began
):
    revise.import_station_hours(warehouse, make_station_hours_df(spark, EXISTING_ROWS))
    derive.build(warehouse)
    old_files = list_partition_files(warehouse, tables.STATION_HOURS, "2024-03-02")
    with stopping_in_swap(old_files if swap_began else ()):
        merge(warehouse, LATER_DELIVERY)
    derive.refresh(warehouse)
    merge(warehouse, NEW_SNAPSHOT_DELIVERY)
    derive.refresh(warehouse)

    station_hours_df = warehouse.read(tables.STATION_HOURS)
    assert collect_multiset(station_hours_df, "pm25_avg")[42,] == 2
    for table, build_expected in {
        tables.FACT: star.aqi_fact,
        tables.DATE_DIM: star.date_dim,
        tables.LOCATION_DIM: star.location_dim,
        tables.CITY_HOURS: rollups.city_hours_of,
        tables.CITY_DAYS: rollups.city_days_of,
    }.items():
        assert collect_multiset(warehouse.read(table)) == collect_multiset(
            build_expected(station_hours_df), *table.columns
        )


def test_merge_rejects_station_hours_derived_from_landing_files(warehouse):
    warehouse.clear(tables.RAW)
    with pytest.raises(ValueError, match="land corrected files"):
        merge(warehouse, NEW_SNAPSHOT_DELIVERY)
