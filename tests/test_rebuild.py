"""End-to-end tests from three valid landing files to the dashboard, with hand-computed results."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import hour

from smogmill import adhoc
from smogmill.plans import derive, export, rebuild
from smogmill.schema import SCORES, VALUES
from smogmill.serving import Dashboard
from smogmill.sources import tables
from tests.builders import (
    ABSENT,
    AIRPORT,
    MILL,
    PALACE,
    Place,
    parse_feed_time,
    make_document,
    write_landing_file,
)
from tests.checks import collect_multiset, stopping_after, collect_tuples

DAY = date(2024, 3, 1)

CITY_DAYS = {
    ("Alder", 100, 63, 10, 21, 7, 39, 7, "PM25", 100): 1,
    ("Birch", 30, 45, 0, 0, 0, 20, 0, "PM10", 0): 1,
}


@pytest.fixture(scope="module")
def landed(tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("landing")
    superseded = {MILL: [999] * 7, PALACE: [1] * 7}
    readings_10am = {
        MILL: [56, 70, 12, 4, 17, 47, 3],
        AIRPORT: [100, "NA", 10, 20, ABSENT, 30, 5],
    }
    readings_11am = {
        MILL: [120.5, 90, 8, 30, 6, 40, 10],
        PALACE: [30, 45, "NA", "NA", "NA", 20, "NA"],
        # The malformed records and the truncated file below are synthetic.
        Place(station="Lost", latitude="NA"): [5],
        Place(station="Garbled"): ["12,5"],
    }
    write_landing_file(
        root,
        "z/old.json.gz",
        make_document("2024-03-01 10:00", superseded),
        "2024-03-01 10:05",
    )
    write_landing_file(
        root,
        "a/ten.json.gz",
        make_document("2024-03-01 10:00", readings_10am),
        "2024-03-01 10:35",
    )
    write_landing_file(
        root,
        "a/eleven.json",
        make_document("2024-03-01 11:00", readings_11am),
        "2024-03-01 11:05",
    )
    write_landing_file(root, "a/cut.json", '{"version": ')
    return str(root)


@pytest.fixture(scope="module")
def built(spark, landed, tmp_path_factory):
    return rebuild.rebuild(spark, landed, str(tmp_path_factory.mktemp("warehouse")))


def make_dashboard_selection(place: Place, day: date = DAY) -> tuple:
    return place.state.replace("_", " "), place.city, place.station, day


def test_every_layer_has_expected_row_count(built):
    expected = {
        tables.RAW: 3,
        tables.READINGS: 28,
        tables.STATION_HOURS: 4,
        tables.DATE_DIM: 2,
    }
    expected |= {
        tables.LOCATION_DIM: 3,
        tables.FACT: 4,
        tables.CITY_HOURS: 3,
        tables.CITY_DAYS: 2,
    }
    assert {table: built.read(table).count() for table in expected} == expected


def test_invalid_files_and_records_are_quarantined(built):
    assert collect_tuples(built.read(tables.INVALID_FILES), "_stg_file_name") == [
        ("a/cut.json",)
    ]
    assert collect_tuples(
        built.read(tables.UNREADABLE_RECORDS), "station", "latitude"
    ) == [("Lost", "NA")]
    quarantined = built.read(tables.UNREADABLE_STATION_HOURS)
    assert collect_tuples(quarantined, "station", "pm25_avg") == [("Garbled", "12,5")]


def test_hourly_and_daily_city_aggregates(built):
    hourly = built.read(tables.CITY_HOURS)
    assert collect_multiset(
        hourly, hour("measurement_time"), "city", *VALUES, *SCORES
    ) == {
        (10, "Alder", 78, 35, 11, 12, 8.5, 38.5, 4, "PM25", 78): 1,
        (11, "Alder", 121, 90, 8, 30, 6, 40, 10, "PM25", 121): 1,
        (11, "Birch", 30, 45, 0, 0, 0, 20, 0, "PM10", 0): 1,
    }
    assert (
        collect_multiset(built.read(tables.CITY_DAYS), "city", *VALUES, *SCORES)
        == CITY_DAYS
    )


def test_dashboard_selectors_are_sorted_for_display(built):
    dashboard = Dashboard(built)
    assert collect_tuples(dashboard.states()) == [("East Coast",), ("North",)]
    assert collect_tuples(dashboard.cities("North")) == [("Alder",)]
    assert collect_tuples(dashboard.stations("North", "Alder")) == [
        (MILL.station,),
        (AIRPORT.station,),
    ]
    assert collect_tuples(dashboard.dates()) == [(DAY,)]


def test_dashboard_panels_return_expected_values(built):
    dashboard = Dashboard(built)
    trend = collect_tuples(
        dashboard.trend(*make_dashboard_selection(MILL)),
        "measurement_hour",
        "no2_avg",
        "color",
    )
    assert trend == [(10, 4, "#96CD5D"), (11, 30, "#FFFF00")]
    assert collect_tuples(
        dashboard.headline(*make_dashboard_selection(MILL)), "aqi"
    ) == [(121,)]
    assert collect_tuples(
        dashboard.history(*make_dashboard_selection(MILL)), "list_position", "aqi"
    ) == [(1, 121), (2, 70)]
    assert collect_tuples(
        dashboard.map_points(*make_dashboard_selection(MILL)), "lat", "aqi"
    ) == [(28.68, 70), (28.68, 121)]
    series = dashboard.pollutant_series(*make_dashboard_selection(MILL))
    assert collect_tuples(series.where("pollutant = 'NO2'"), "reading") == [(4,), (30,)]
    assert collect_tuples(
        dashboard.city_hour("Alder", parse_feed_time("2024-03-01 10:00")), "aqi"
    ) == [(78,)]
    assert collect_tuples(dashboard.city_day("Alder", DAY), "aqi") == [(100,)]
    assert collect_multiset(dashboard.latest_map(), "aqi", "color") == {
        (121, "#FFFF00"): 1,
        (0, "#00B150"): 1,
    }


def test_selections_are_treated_as_literals_and_may_match_no_rows(built, warehouse):
    dashboard = Dashboard(built)
    assert dashboard.trend(*make_dashboard_selection(PALACE)).count() == 1
    assert dashboard.headline(
        *make_dashboard_selection(MILL, date(2024, 3, 2))
    ).isEmpty()
    assert dashboard.trend(
        *make_dashboard_selection(Place(station="x' OR '1' = '1"))
    ).isEmpty()
    assert Dashboard(warehouse).latest_map().isEmpty()


def test_registered_tables_and_functions_work_in_sql(spark, built):
    adhoc.register_functions(spark)
    assert "city_day_aqi" in adhoc.register_tables(built)
    value_columns = ", ".join(VALUES)
    query = f"SELECT prominent_pollutant({value_columns}), aqi({value_columns}) FROM station_hours"
    assert collect_multiset(spark.sql(query)) == collect_multiset(
        spark.table("aqi_fact"), *SCORES
    )

    calls = "sufficiency(NULL, 1, 0, 0, 0, 0, 5), reading_value('NA'), reading_value('-2.5')"
    assert collect_tuples(spark.sql(f"SELECT {calls}, reading_value('2x5')")) == [
        (2, 0, -3, None)
    ]


def test_export_is_globally_sorted_and_does_not_overwrite(
    built, tmp_path, as_on_a_cluster
):
    output_dir = tmp_path / "export"
    export.export_sorted(derive.read_star(built), str(output_dir))
    files = sorted(output_dir.glob("*.parquet"))
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert len(files) > 1
    assert [row["sort_position"] for row in rows] == [1, 2, 3, 4]
    assert [row["aqi"] for row in rows] == [0, 100, 70, 121]
    with pytest.raises(AnalysisException, match="already exists"):
        export.export_sorted(derive.read_star(built), str(output_dir))


def test_missing_landing_root_fails_without_deleting_data(spark, built, tmp_path):
    with pytest.raises(FileNotFoundError, match="does not exist"):
        rebuild.rebuild(spark, str(tmp_path / "nowhere"), built.root)
    assert built.read(tables.RAW).count() == 3


def test_rerun_after_interruption_creates_no_duplicates(spark, landed, warehouse):
    with stopping_after(tables.FACT):
        rebuild.rebuild(spark, landed, warehouse.root)
    rebuild.rebuild(spark, landed, warehouse.root)
    counts = [
        warehouse.read(t).count()
        for t in (tables.RAW, tables.INVALID_FILES, tables.FACT)
    ]
    assert counts == [3, 1, 4]
    assert (
        collect_multiset(warehouse.read(tables.CITY_DAYS), "city", *VALUES, *SCORES)
        == CITY_DAYS
    )
