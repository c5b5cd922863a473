"""End-to-end tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from smogmill.cli import main
from smogmill.sources import inputs, tables
from tests.builders import (
    MILL,
    make_document,
    parse_utc_time,
    write_landing_file,
    make_station_hour,
    write_input,
)
from tests.checks import collect_tuples

pytestmark = pytest.mark.usefixtures("spark")


def run(*args) -> int:
    return main([str(arg) for arg in args])


def test_end_to_end_from_poll_responses_to_dashboard(
    warehouse, landing_root, tmp_path, capsys
):
    poll_response = (
        1,
        parse_utc_time("2024-03-01 05:00"),
        200,
        make_document("2024-03-01 10:00", {MILL: 123}),
    )
    write_input(tmp_path, inputs.POLL_RESPONSES, [poll_response])
    assert run("land", tmp_path, landing_root) == 0
    assert run("files", landing_root, "--name", "*10_30_00*") == 0
    assert "air_quality_data_2024_03_01_10_30_00.json.gz" in capsys.readouterr().out
    assert run("rebuild", landing_root, warehouse.root) == 0

    write_landing_file(
        landing_root, "new/good.json", make_document("2024-03-01 11:00", {MILL: 234})
    )
    write_landing_file(landing_root, "other/empty.json", "")
    assert run("load", landing_root, warehouse.root) == 1
    assert run("refresh", warehouse.root) == 0

    run("map", warehouse.root)
    assert "#FF0000" in capsys.readouterr().out
    run("sql", warehouse.root, "SELECT sum(aqi) FROM aqi_fact")
    assert "357" in capsys.readouterr().out
    selection = (MILL.state, MILL.city, MILL.station, "2024-03-01")
    run("trend", warehouse.root, *selection, "--output", tmp_path / "trend")
    assert pq.read_table(tmp_path / "trend")["aqi"].to_pylist() == [123, 234]


@pytest.mark.parametrize("command", ["map", "refresh"])
def test_nonexistent_warehouse_path_raises(tmp_path, command):
    with pytest.raises(FileNotFoundError, match="no warehouse"):
        run(command, tmp_path / "typo")
    assert not (tmp_path / "typo").exists()


def test_revise_stream_and_query_commands(warehouse, tmp_path, capsys):
    revision = make_station_hour(
        "2024-03-01", MILL, 77, delivered_at=parse_utc_time("2024-03-02")
    )
    write_input(
        tmp_path, inputs.STATION_HOURS, [make_station_hour("2024-03-01", MILL, 55)]
    )
    write_input(tmp_path, inputs.SNAPSHOT_REVISIONS, [revision])
    run("adopt", tmp_path, warehouse.root, "station_hours")
    run("revise", tmp_path, warehouse.root)
    assert collect_tuples(warehouse.read(tables.CITY_DAYS), "aqi") == [(77,)]

    run("stream", "station-board", tmp_path, warehouse.root)
    assert collect_tuples(warehouse.read(tables.STATION_BOARD), "aqi") == [(55,)]

    run("queries")
    run("query", "list_cities", tmp_path)
    stdout = capsys.readouterr().out
    assert "list_cities: " in stdout and MILL.city in stdout
