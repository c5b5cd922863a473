"""An incremental refresh must match a full rebuild, regardless of where it was interrupted."""

import shutil
from pathlib import Path
from typing import NamedTuple

import pytest

from smogmill.plans import backlog, derive, rebuild
from smogmill.sources import landing, tables
from smogmill.sources.warehouse import Warehouse
from smogmill.streaming import files
from tests.builders import (
    AIRPORT,
    MILL,
    PALACE,
    Place,
    make_document,
    write_landing_file,
)
from tests.checks import (
    collect_multiset,
    stopping_after,
    list_partition_files,
    collect_tuples,
)

DERIVED = (
    *(
        tables.READINGS,
        tables.UNREADABLE_RECORDS,
        tables.STATION_HOURS,
        tables.DATE_DIM,
    ),
    *(tables.LOCATION_DIM, tables.FACT, tables.CITY_HOURS, tables.CITY_DAYS),
)


class Scenario(NamedTuple):
    built_before: Path
    landing_root: str
    rebuilt_after: dict


def collect_table_contents(warehouse: Warehouse) -> dict:
    dfs_by_table = {
        table.name: warehouse.read(table) for table in (tables.RAW, *DERIVED)
    }
    return {
        name: collect_multiset(df.drop("id", "_copy_data_ts"))
        for name, df in dfs_by_table.items()
    }


@pytest.fixture(scope="module")
def scenario(spark, tmp_path_factory) -> Scenario:
    base_dir = tmp_path_factory.mktemp("scenario")
    landing_root = base_dir / "landing"

    def write_snapshot(name, day, stations, modified_at="2024-03-20"):
        write_landing_file(
            landing_root,
            f"{name}.json.gz",
            make_document(f"2024-03-0{day} 10:00", stations),
            modified_at,
        )

    write_snapshot("quiet", 1, {PALACE: 11})
    write_snapshot("reweighted", 2, {MILL: 30, AIRPORT: 90, PALACE: 12})
    write_snapshot("corrected", 3, {MILL: 33, Place(city="Gone", latitude="1"): 13})
    write_snapshot("emptied", 4, {MILL: 44})
    rebuild.rebuild(spark, str(landing_root), str(base_dir / "before"))

    write_snapshot("late/correction", 3, {AIRPORT: 93}, "2024-03-21")
    write_snapshot("late/older_edition", 3, {MILL: 999}, "2024-01-01")
    write_snapshot("late/only_junk", 4, {Place(latitude="NA"): 44}, "2024-03-21")
    write_snapshot("late/renaming", 5, {MILL._replace(station="Mill Square"): 55})
    rebuilt_warehouse = rebuild.rebuild(
        spark, str(landing_root), str(base_dir / "after")
    )
    return Scenario(
        base_dir / "before",
        str(landing_root),
        collect_table_contents(rebuilt_warehouse),
    )


@pytest.fixture
def stale(spark, scenario, tmp_path) -> Warehouse:
    """Return a copy of the warehouse built before the late files arrived."""
    return Warehouse(
        spark, str(shutil.copytree(scenario.built_before, tmp_path / "copy"))
    )


def test_refresh_matches_rebuild_and_skips_unaffected_partitions(scenario, stale):
    def list_unaffected_files():
        files_by_table = [
            list_partition_files(stale, table, "2024-03-01") for table in DERIVED
        ]
        return files_by_table, list_partition_files(stale, tables.FACT, "2024-03-02")

    files_before = list_unaffected_files()
    rebuild.load_incremental(stale, scenario.landing_root)
    assert collect_table_contents(stale) == scenario.rebuilt_after
    assert list_unaffected_files() == files_before

    # On March 2, MILL is now counted under both of its station names: (30 + 30 + 90) / 3.
    daily_rows = collect_tuples(
        stale.read(tables.CITY_DAYS), "measurement_date", "city", "aqi"
    )
    assert sorted((day.day, city, aqi) for day, city, aqi in daily_rows) == [
        *((1, "Birch", 11), (2, "Alder", 50), (2, "Birch", 12)),
        *((3, "Alder", 93), (5, "Alder", 55)),
    ]

    refreshed_files = list_partition_files(stale, tables.FACT, "2024-03-05")
    assert rebuild.load_incremental(stale, scenario.landing_root).n_loaded == 0
    assert list_partition_files(stale, tables.FACT, "2024-03-05") == refreshed_files


@pytest.mark.parametrize(
    "last_written",
    [tables.RAW, tables.FACT, tables.CITY_HOURS, tables.LOCATION_DIM],
    ids=lambda table: table.name,
)
def test_retry_completes_interrupted_refresh(scenario, stale, last_written):
    with stopping_after(last_written):
        rebuild.load_incremental(stale, scenario.landing_root)
    rebuild.load_incremental(stale, scenario.landing_root)
    assert collect_table_contents(stale) == scenario.rebuilt_after
    assert not backlog.get_pending_dates(stale)


def test_stream_recovers_from_failure_between_append_and_refresh(
    spark, scenario, stale
):
    def run_stream():
        file_stream = landing.stream_files(spark, scenario.landing_root)
        files.keep_all_layers(file_stream, stale).awaitTermination()

    with stopping_after(tables.RAW):
        run_stream()
    run_stream()
    assert collect_table_contents(stale) == scenario.rebuilt_after


def test_initial_refresh_builds_all_tables(scenario, warehouse):
    rebuild.load_incremental(warehouse, scenario.landing_root)
    assert collect_table_contents(warehouse) == scenario.rebuilt_after


def test_refresh_updates_only_existing_tables(scenario, stale, warehouse):
    rebuild.import_raw(warehouse, stale.read(tables.RAW))
    derive.build(warehouse, through=tables.FACT)
    rebuild.load_incremental(warehouse, scenario.landing_root)
    assert (
        collect_multiset(warehouse.read(tables.FACT))
        == scenario.rebuilt_after[tables.FACT.name]
    )
    assert not warehouse.has(tables.CITY_HOURS)
