"""Test audits, reports and dashboard panels against hand-computed results for boundary cases."""

import json
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from smogmill.queries import audits, dashboard, layers, reports
from smogmill.schema import TIME
from smogmill.sources import inputs
from tests.builders import (
    AIRPORT,
    MILL,
    Place,
    parse_feed_time,
    parse_utc_time,
    make_station_records,
    make_station_hour,
    write_input,
)
from tests.checks import collect_tuples

START = parse_feed_time("2024-03-01")


@pytest.fixture
def result(spark, tmp_path):
    """Provide a helper that runs a query on one table's rows and returns selected columns as sorted tuples."""

    def run_query(query, rows, *columns, table=inputs.STATION_HOURS):
        write_input(tmp_path, table, rows)
        return sorted(collect_tuples(query(spark, str(tmp_path)), *columns))

    return run_query


def hour(number: float, values=50, place: Place = MILL) -> dict:
    return make_station_hour(START + timedelta(hours=number), place, values)


def make_town(number: int) -> Place:
    return Place(city=f"Town {number:02}", latitude=str(number + 1))


def make_reading(avg_value, min_value=None, max_value=None, number=0) -> dict:
    raw_values = {
        "pollutant_avg": avg_value,
        "pollutant_min": min_value,
        "pollutant_max": max_value,
    }
    return hour(number) | {"id": 1, "pollutant_id": "PM2.5"} | raw_values


def make_raw_snapshot(
    load_id: int, number: int, records: list, waited: float = 0
) -> dict:
    modified_at = parse_utc_time("2024-03-02") + timedelta(minutes=load_id)
    return {
        "id": load_id,
        TIME: START + timedelta(hours=number),
        "json_data": json.dumps({"records": records}),
        "record_count": 7,
        "json_version": "1",
        "_stg_file_load_ts": modified_at,
        "_copy_data_ts": modified_at + timedelta(seconds=waited),
    }


ORIGINAL_RECORDS = make_station_records("2024-03-01", MILL, 50)
RAW_FILES = [
    make_raw_snapshot(1, 0, ORIGINAL_RECORDS, waited=1800.9),
    make_raw_snapshot(
        2,
        0,
        make_station_records("2024-03-01", MILL, [51, "NA", 1, 1, 0, 0]) * 2,
        waited=1801,
    ),
    make_raw_snapshot(
        3,
        1,
        [*make_station_records("2024-03-01", AIRPORT, ["junk", 5]), 7],
        waited=-0.5,
    ),
    make_raw_snapshot(
        4,
        4,
        make_station_records("2024-03-01 04:00", Place(latitude="NA"), [9]),
        waited=10,
    ),
]


@pytest.mark.parametrize(
    ("query", "columns", "expected"),
    [
        (audits.raw_load_counts, "n_files n_superseded declared_records", [(4, 1, 28)]),
        (
            audits.file_rank_audit,
            "id latest_file_rank",
            [(1, 2), (2, 1), (3, 1), (4, 1)],
        ),
        (
            audits.snapshot_completeness,
            "id n_short n_stations n_other_time",
            [(1, 0, 1, 0), (2, -5, 1, 0), (3, 4, 1, 3), (4, 6, 1, 0)],
        ),
        (
            audits.snapshot_correction_diff,
            "pollutant_id change_type new_avg",
            [
                ("OZONE", "removed", None),
                ("PM10", "changed", "NA"),
                ("PM2.5", "changed", "51"),
            ],
        ),
        (
            audits.missing_snapshot_hours,
            "gap_start n_hours",
            [(parse_feed_time("2024-03-01 02:00"), 2)],
        ),
        (
            audits.load_latency,
            "n_files n_late p50_seconds p95_seconds",
            [(4, 1, 10, 1801)],
        ),
        (audits.unreadable_records, "id latitude", [(4, "NA")]),
        (
            audits.reconcile_layers,
            "n_records n_superseded n_bad_coordinates n_unknown_pollutant n_in_unreadable_row"
            " n_repeated n_missing n_published n_facts n_scored",
            [(23, 7, 1, 1, 2, 6, 1, 5, 2, 1)],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_raw_snapshot_audits(result, query, columns, expected):
    assert (
        result(query, RAW_FILES, *columns.split(), table=inputs.RAW_SNAPSHOTS)
        == expected
    )


@pytest.mark.parametrize(
    ("query", "columns", "expected"),
    [
        (
            audits.duplicate_reading_conflicts,
            "n_rows kept_text loses_peak",
            [(3, "9", True)],
        ),
        (audits.unreadable_station_hours, "pm25_avg", [("na",)]),
        (
            audits.sensor_quality_profile,
            "n_numeric n_na n_null n_junk n_out_of_range n_hours",
            [(2, 1, 1, 1, 1, 1)],
        ),
    ],
    ids=["conflicts", "unreadable", "profile"],
)
def test_pollutant_reading_audits(result, query, columns, expected):
    rows = [
        make_reading("9", "9.01", "20"),
        make_reading("100", "100", "100"),
        make_reading(None),
    ]
    rows += [make_reading("NA", number=1), make_reading("na", number=2)]
    assert (
        result(query, rows, *columns.split(), table=inputs.POLLUTANT_READINGS)
        == expected
    )


def test_invalid_value_nulls_scores_only_for_its_basis(result):
    gas_readings = [
        make_reading("1", "0", "1") | {"pollutant_id": gas} for gas in ("CO", "SO2")
    ]
    rows = [make_reading("7.5", "3", "12,5"), *gas_readings]
    columns = ("basis", "sufficiency", "aqi")
    actual = result(
        layers.sql_aqi_range, rows, *columns, table=inputs.POLLUTANT_READINGS
    )
    assert actual == [("avg", 3, 8), ("max", None, None), ("min", 1, 0)]


def test_stuck_sensor_requires_twelve_identical_hourly_readings(result):
    rows = [hour(n, [7 if n < 11 else 8, 0, 0, 0, 0, 0, 0]) for n in range(23)]
    assert result(audits.stuck_sensor_runs, rows, "reading", "n_hours") == [(8, 12)]


def test_outage_requires_three_consecutive_missed_snapshots(result):
    rows = [hour(n, place=AIRPORT) for n in range(11)] + [hour(n) for n in (0, 3, 7)]
    columns = F.hour("outage_start"), F.hour("outage_end"), "n_missed", "is_ongoing"
    assert result(audits.station_outages, rows, *columns) == [
        (4, 6, 3, False),
        (8, 10, 3, True),
    ]


def test_outliers_exclude_exactly_twice_or_half_the_median(result):
    rows = [hour(0, value) for value in (49, 50, 100, 200, 201)] + [
        hour(1, 1),
        hour(1, 900),
    ]
    actual = result(audits.station_city_outliers, rows, "pm25_avg", "direction")
    assert actual == [(49, "low"), (201, "high")]


def test_location_key_collision_duplicates_joined_facts(result):
    rows = [
        hour(0),
        hour(0),
        hour(1, place=Place(station="New")),
        hour(0, place=AIRPORT),
    ]
    columns = "n_locations", "n_facts", "n_joined", "n_repeated_times"
    assert result(audits.location_key_collisions, rows, *columns) == [(2, 3, 6, 1)]


def test_reports_insufficient_data_reasons_and_zero_fill_bias(result):
    rows = [
        hour(0, [*values, 0, 0, 0])
        for values in ([6, 6, 1, 0], [0, 0, 1, -1], [-3, 0, 0, 0])
    ]
    columns = "n_scored", "n_no_pm", "n_few_gases", "n_neither", "n_near_miss"
    assert result(audits.insufficient_data_report, rows, *columns) == [(0, 1, 1, 1, 1)]
    bias = dict(result(audits.zero_fill_bias, rows, "pollutant", "bias"))
    assert (bias["PM25"], bias["PM10"], bias["O3"]) == (-0.5, -4, None)


def test_interpolates_only_gaps_up_to_six_hours(result):
    rows = [hour(0, 10), hour(7, 80), hour(15, 5)]
    actual = result(reports.fill_sensor_gaps, rows, "hour_start", "pm25")
    assert [value for _, value in actual] == [*range(10, 90, 10), *[None] * 7, 5]


def test_worst_cities_include_ties_at_rank_ten(result):
    aqi_values = [*range(109, 100, -1), 90, 90, 80]
    rows = [hour(0, aqi, make_town(n)) for n, aqi in enumerate(aqi_values)] + [
        hour(24, 85, make_town(11))
    ]
    columns = F.day("measurement_date"), "day_rank", "aqi_change", "previous_rank"
    assert result(reports.worst_cities_per_day, rows, *columns) == [
        *((1, rank, None, None) for rank in [*range(1, 11), 10]),
        (2, 1, 5, 12),
    ]


def test_band_upper_bound_is_inclusive_and_missing_day_ends_streak(result):
    rows = [hour(24 * day, aqi) for day, aqi in {0: 50, 1: 50, 3: 50, 4: 51}.items()]
    actual = result(reports.city_band_days, rows, "band", "day_share", "longest_streak")
    assert actual == [("1-50", 0.75, 2), ("51-100", 0.25, 1)]


def test_mix_profile_and_summary_aqi_stats_exclude_unscored_rows(result):
    rows = [
        hour(0, [200, 200, 1, 1, 0, 0, 0]),
        hour(0, [1, 0, 1, 202, 0, 0, 0], AIRPORT),
    ]
    rows += [hour(1, 201), hour(25, 201), hour(2, [999, 0, 0, 0, 0, 0, 0])]
    mix = result(
        reports.prominent_pollutant_mix, rows, "prominent_pollutant", "row_share"
    )
    assert mix == [("NO2", 0.25), ("PM25", 0.75)]
    columns = "measurement_hour", "median_aqi", "clean_rank"
    assert result(reports.city_diurnal_profile, rows, *columns) == [
        (0, 201, 1),
        (1, 201, 2),
    ]
    columns = "n_rows", "n_scored", "n_over_200", "n_stations", "mean_aqi", "max_aqi"
    assert (
        result(reports.region_month_summary, rows, *columns)
        == [(5, 4, 3, 2, 201, 202)] * 3
    )


def test_frequent_exceeders_require_one_percent_of_state_exceedances(result):
    rows = [hour(0, 201, make_town(n)) for n in [0] * 296 + [1] * 3 + [2]] + [
        hour(0, 200, make_town(2))
    ] * 9
    actual = result(
        reports.approx_frequent_exceeders, rows, "n_exceedances", "state_total"
    )
    assert actual == [(3, 300), (296, 300)]


def test_surface_grid_interpolates_only_within_site_radius(result):
    # Grid points are 11.1 km apart at the equator, so a 25 km radius covers
    # a 5 x 5 block except for its four corners.
    sites = [Place(latitude="0", longitude=longitude) for longitude in ("10", "10.4")]
    rows = [hour(0, 100, sites[0]), hour(0, 200, sites[1])]
    actual = result(
        reports.aqi_surface_grid, rows, F.round("aqi_estimate", 6), "n_sites"
    )
    assert actual == [(100, 1)] * 18 + [(150, 2)] * 3 + [(200, 1)] * 18


def test_pollution_regions_connect_cells_diagonally_and_across_days(result):
    cells = [(0, "10", 151), (1, "10.5", 160), (1, "11", 150), (1, "11.5", 170)]
    rows = [
        hour(24 * day, aqi, Place(latitude=coord, longitude=coord))
        for day, coord, aqi in cells
    ]
    actual = result(
        reports.pollution_regions, rows, "seed_row", "n_cell_days", "peak_aqi"
    )
    assert actual == [(20, 2, 160), (23, 1, 170)]


def test_panels_filter_by_site_and_date_regardless_of_station_name(result, tmp_path):
    request = {"request_id": 1, "measurement_date": date(2024, 3, 1)} | MILL._asdict()
    write_input(tmp_path, inputs.DASHBOARD_REQUESTS, [request, {"request_id": 2}])
    rows = [hour(1, 90), hour(23.5, 30), hour(23.5, 40, Place(station="New"))]
    rows += [hour(24, 99), hour(2, 98, AIRPORT)]
    assert result(dashboard.station_trend, rows, "time_rank", "aqi") == [
        (1, 90),
        (2, 30),
        (2, 40),
    ]
    assert result(dashboard.station_headline, rows, "request_id", "aqi") == [(1, 40)]
    history = result(dashboard.station_history, rows, "list_position", "aqi")
    assert history == [(1, 40), (2, 30), (3, 90)]
    series = result(dashboard.station_pollutant_series, rows, "reading", "pollutant")
    assert len(series) == 21 and series[-3:] == [
        (30, "PM2.5"),
        (40, "PM2.5"),
        (90, "PM2.5"),
    ]
