"""Tests for cleaning, pivoting, keys and rollups, on inputs small enough to verify by hand."""

from decimal import Decimal
from itertools import product

from pyspark.sql.functions import col

from smogmill.operators import cleaning, rollups, star, transform
from smogmill.schema import COORDINATES, LOCATION, TIME
from smogmill.sources import inputs, scratch
from tests.builders import (
    AIRPORT,
    MILL,
    PALACE,
    Place,
    parse_feed_time,
    make_document,
    make_df,
    make_station_hours_df,
    parse_utc_time,
    make_location,
    make_station_hour,
    write_input,
)
from tests.checks import collect_multiset, collect_tuples

TEN = "2024-03-01 10:00"
ELEVEN = "2024-03-01 11:00"


def make_readings_df(spark, *rows):
    return make_df(
        spark,
        inputs.POLLUTANT_READINGS.columns,
        [
            {
                TIME: parse_feed_time(TEN),
                "pollutant_id": pollutant,
                "pollutant_avg": raw_value,
            }
            | make_location(place)
            for place, pollutant, raw_value in rows
        ],
    )


def test_latest_file_is_ranked_by_modification_time_nulls_first_then_name(spark):
    files = [
        (1, TEN, "2024-03-01 10:35", "a"),
        (2, TEN, "2024-03-01 10:35", "b"),
        (3, TEN, "2024-03-01 10:05", "c"),
        (4, ELEVEN, None, "d"),
        (5, ELEVEN, "2024-03-09 00:00", "e"),
        (6, None, "2024-03-09 00:00", "f"),
    ]
    rows = [
        {
            "id": file_id,
            TIME: snapshot_time and parse_feed_time(snapshot_time),
            "_stg_file_name": name,
        }
        | {"_stg_file_load_ts": modified_at and parse_utc_time(modified_at)}
        for file_id, snapshot_time, modified_at, name in files
    ]
    raw_df = make_df(spark, inputs.RAW_SNAPSHOTS.columns, rows)
    assert sorted(collect_tuples(cleaning.rank_latest_files(raw_df), "id")) == [
        (2,),
        (4,),
    ]


def test_coordinates_round_away_from_zero_and_invalid_records_are_quarantined(spark):
    places = [Place(latitude=latitude) for latitude in ("-12.12345675", None, "NA", "")]
    places.append(Place(latitude=None, longitude="12345"))
    row = {
        TIME: parse_feed_time(TEN),
        "json_data": make_document(TEN, dict.fromkeys(places, ["1"])),
    }
    records_df = cleaning.current_records(
        make_df(spark, inputs.RAW_SNAPSHOTS.columns, [row])
    )
    valid_df = cleaning.parse_readings(records_df)
    invalid_df = cleaning.unreadable_records(records_df)
    assert collect_tuples(valid_df, "latitude") == [(Decimal("-12.1234568"),), (None,)]
    assert collect_tuples(invalid_df, "latitude") == [("NA",), ("",), (None,)]


def test_pivot_keeps_lexicographic_max_of_duplicate_readings(spark):
    readings_df = make_readings_df(
        spark,
        *[
            (MILL, "PM2.5", "9"),
            (MILL, "PM2.5", "100"),
            (MILL, "PM10", "55"),
            (MILL, "PM10", "NA"),
        ],
        (AIRPORT, "BENZENE", "junk"),
        (PALACE, "SO2", "na"),
    )
    pivoted_df = transform.pivot(readings_df)
    station_hours = collect_multiset(
        transform.station_hours(pivoted_df), "station", "pm25_avg", "pm10_avg"
    )
    assert station_hours == {(MILL.station, 9, 0): 1, (AIRPORT.station, 0, 0): 1}
    assert collect_tuples(
        transform.unreadable_station_hours(pivoted_df), "so2_avg"
    ) == [("na",)]


def test_state_spelling_variants_produce_two_station_hours_and_one_location(spark):
    readings_df = make_readings_df(
        spark, (PALACE, "CO", "1"), (PALACE._replace(state="East Coast"), "CO", "2")
    )
    station_hours_df = transform.station_hours(transform.pivot(readings_df))
    assert collect_multiset(station_hours_df, "state") == {("East Coast",): 2}
    assert star.location_dim(station_hours_df).count() == 1


def test_location_keys_map_one_to_one_to_coordinates(spark):
    boundary_values = [
        None,
        "0",
        "0.0000001",
        "-90",
        "90",
        "90.0000001",
        "-180",
        "180",
        "-99999.9999999",
    ]
    places = [
        Place(latitude=lat, longitude=lon)
        for lat, lon in product(boundary_values, repeat=2)
    ]
    renamed_places = [place._replace(station="Renamed") for place in places]
    station_hours_df = make_station_hours_df(
        spark, [make_station_hour(TEN, place) for place in places + renamed_places]
    )
    location_dim_df = star.location_dim(station_hours_df)
    keys = collect_multiset(location_dim_df, "location_pk")
    assert (None,) not in keys
    assert (
        len(keys)
        == len(collect_multiset(location_dim_df, "location_pk", *COORDINATES))
        == len(places)
    )


def test_keys_match_across_tables_and_are_independent_of_other_rows(
    spark, awkward_data
):
    station_hours_df = inputs.STATION_HOURS.read(spark, awkward_data)
    full_star = star.Star.of(station_hours_df)
    subset_star = star.Star.of(station_hours_df.where(col("pm25_avg") == 77))
    fact_df = full_star.fact
    assert set(collect_multiset(fact_df, "date_fk", TIME)) == set(
        collect_multiset(full_star.dates, "date_pk", "measurement_time")
    )
    assert set(collect_multiset(fact_df, "location_fk", *COORDINATES)) == set(
        collect_multiset(full_star.locations, "location_pk", *COORDINATES)
    )
    assert len(collect_multiset(fact_df, "date_fk")) == len(
        collect_multiset(fact_df, TIME)
    )
    assert len(collect_multiset(fact_df, "aqi_pk")) == len(
        collect_multiset(fact_df, TIME, *COORDINATES)
    )
    assert collect_multiset(subset_star.fact) < collect_multiset(fact_df)


def test_colocated_stations_fan_out_unless_join_key_includes_names(spark):
    colocated_station = MILL._replace(station="Twin", city="Cedar")
    station_hours_df = make_station_hours_df(
        spark,
        [
            make_station_hour(TEN, MILL, 10),
            make_station_hour(TEN, colocated_station, 30),
        ],
    )
    assert star.Star.of(station_hours_df).joined().count() == 4
    assert dict(
        collect_tuples(rollups.city_days_of(station_hours_df), "city", "aqi")
    ) == {"Alder": 20, "Cedar": 20}

    assert star.Star.of(station_hours_df, LOCATION).joined().count() == 2
    keyed_by_name_df = rollups.city_days_of(station_hours_df, LOCATION)
    assert dict(collect_tuples(keyed_by_name_df, "city", "aqi")) == {
        "Alder": 10,
        "Cedar": 30,
    }


def test_city_hours_round_means_for_prominent_pollutant_but_keep_fractional_aqi(spark):
    pm_values = [(11, 12), (10, 10), (10, 10), (10, 10), (10, 10)]
    station_hours_df = make_station_hours_df(
        spark, [make_station_hour(TEN, MILL, (*pm, 1, 1, 0, 0, 0)) for pm in pm_values]
    )
    star_schema = star.Star.of(station_hours_df)
    for round_means, expected_pollutant in [(True, "PM25"), (False, "PM10")]:
        hourly_df = rollups.aggregate_city_hours(
            star_schema.fact, star_schema.locations, whole_values=round_means
        )
        assert collect_tuples(hourly_df, "prominent_pollutant", "aqi") == [
            (expected_pollutant, Decimal("10.4"))
        ]


def test_hourly_means_round_half_away_from_zero(spark):
    # 1/128 is 0.0078125, an exact tie when rounding to six decimal places.
    rows = [make_station_hour(TEN, MILL, (1, -1, 128 * 10**9 + 1, 0, 0, 0, 0))]
    rows += [make_station_hour(TEN, MILL, (0,) * 7)] * 127
    hourly_df = rollups.city_hours_of(make_station_hours_df(spark, rows))
    means = collect_tuples(hourly_df, "pm25_avg", "pm10_avg", "so2_avg")
    assert means == [
        (Decimal("0.007813"), Decimal("-0.007813"), Decimal("1000000000.007813"))
    ]


def test_daily_mean_is_unweighted_mean_of_hourly_means(spark):
    rows = [
        make_station_hour(TEN, MILL, (10, 2, -2, 0, 0, 0, 0)),
        make_station_hour(TEN, AIRPORT, (10, 2, -2, 0, 0, 0, 0)),
        make_station_hour(ELEVEN, MILL, (40, 3, -3, 0, 0, 0, 0)),
    ]
    daily_df = rollups.city_days_of(make_station_hours_df(spark, rows))
    assert collect_tuples(daily_df, "pm25_avg", "pm10_avg", "so2_avg") == [(25, 3, -3)]


def test_materialized_temp_view_ignores_later_input_changes(spark, tmp_path):
    write_input(tmp_path, inputs.STATION_HOURS, [make_station_hour(TEN, MILL, 10)])
    scratch.materialize_temp_view(
        inputs.STATION_HOURS.read(spark, str(tmp_path)), "kept_hours"
    )
    write_input(tmp_path, inputs.STATION_HOURS, [make_station_hour(TEN, MILL, 99)] * 2)
    assert collect_tuples(spark.sql("SELECT pm25_avg FROM kept_hours")) == [(10,)]
