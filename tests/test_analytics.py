"""Tests for report-specific edge cases that the shared edge-case data does not cover."""

import math
import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from smogmill.analytics import cities, nearest, sketches, stations
from smogmill.operators import lookups, rollups
from smogmill.queries import reports
from smogmill.schema import COORDINATES, TIME, VALUES
from smogmill.sources import inputs
from smogmill.sources.scratch import Workspace
from tests.builders import (
    AIRPORT,
    MILL,
    Place,
    parse_feed_time,
    make_df,
    make_station_hours_df,
    make_station_hour,
    write_input,
)
from tests.checks import assert_matches, collect_multiset, run_sql, collect_tuples

NOON = parse_feed_time("2024-03-01 12:00")


def make_place_at(latitude: float, longitude: float) -> Place:
    return Place(
        latitude=f"{latitude:.7f}", longitude=f"{(longitude + 180) % 360 - 180:.7f}"
    )


def test_nearest_sites_handle_clusters_poles_and_antimeridian(spark, tmp_path):
    rng = random.Random(5)
    clusters = [
        (28.6, 77.2, 0.001),
        (0.0, 180.0, 0.5),
        (-89.5, 0.0, 0.5),
        (0.0, 0.0, 89.0),
    ]
    places = [
        make_place_at(
            lat + rng.uniform(-1, 1) * spread, lon + rng.uniform(-2, 2) * spread
        )
        for lat, lon, spread in clusters
        for _ in range(100)
    ]
    places += [
        make_place_at(89.9 + rng.random() / 10, rng.uniform(-180, 180))
        for _ in range(30)
    ]
    write_input(
        tmp_path,
        inputs.STATION_HOURS,
        [make_station_hour(NOON, place) for place in places],
    )
    result = reports.nearest_stations(spark, str(tmp_path))
    assert_matches(result, run_sql(reports.NEAREST_SITES_SQL, tmp_path))


def test_candidate_pairs_are_bounded_for_isolated_and_polar_sites(spark):
    rng = random.Random(7)
    cluster = [
        make_place_at(28 + rng.random() / 10, 77 + rng.random() / 10)
        for _ in range(5000)
    ]
    places = [
        *cluster,
        *(make_place_at(-90, n / 10) for n in range(2000)),
        make_place_at(25, 70),
        make_place_at(31, 85),
    ]
    sites = make_station_hours_df(
        spark, [make_station_hour(NOON, place) for place in places]
    ).select(*COORDINATES)
    with Workspace(spark) as workspace:
        candidate_counts = collect_multiset(
            nearest.find_candidate_pairs(workspace, sites, 3), *COORDINATES
        )
    assert len(candidate_counts) == len(places)
    assert 3 <= min(candidate_counts.values()) and max(candidate_counts.values()) < 500


def test_fewer_sites_than_requested_neighbours(spark):
    antipodes = [
        make_station_hour(NOON, make_place_at(10, 20)),
        make_station_hour(NOON, make_place_at(-10, -160)),
    ]
    distances = collect_tuples(
        nearest.find_nearest_sites(make_station_hours_df(spark, antipodes)),
        "distance_km",
    )
    assert distances == [(pytest.approx(math.pi * 6371),)] * 2
    assert nearest.find_nearest_sites(
        make_station_hours_df(spark, antipodes[:1])
    ).isEmpty()


def test_rolling_means_span_two_week_bucket_boundaries(spark, tmp_path):
    rng = random.Random(6)
    times = [NOON + timedelta(minutes=30 * rng.randrange(2400)) for _ in range(900)]
    rows = [
        make_station_hour(time, MILL, [rng.randrange(-9, 99) for _ in VALUES])
        for time in times
    ]
    write_input(tmp_path, inputs.STATION_HOURS, rows)
    result = reports.rolling_station_means(spark, str(tmp_path))
    assert_matches(result, run_sql(reports.ROLLING_MEANS_SQL, tmp_path))


def test_station_identity_is_stable_across_moves_and_renames(spark):
    places = [
        Place(station=f"Name {n // 2}", latitude=f"{(n + 1) // 2}e-2")
        for n in range(400)
    ]
    rows = [
        make_station_hour(NOON + timedelta(days=n), place)
        for n, place in enumerate(places)
    ]
    result = stations.resolve_station_identities(make_station_hours_df(spark, rows))
    identities = collect_multiset(
        result, "identity_id", "n_locations", "current_station"
    )
    assert identities == {(1, 400, "Name 199"): 400}


def test_correlations_are_stable_for_large_low_variance_values(spark):
    rows = [
        make_station_hour(
            NOON, MILL, (10**6 + n % 2, 10**6 - n % 2, 999_999_999, 0, 0, 0, 0)
        )
        for n in range(1001)
    ]
    result = cities.pollutant_correlations(make_station_hours_df(spark, rows)).where(
        "pollutant_a = 'PM25'"
    )
    correlations = dict(collect_tuples(result, "pollutant_b", "correlation"))
    assert correlations["PM10"] == pytest.approx(-1, abs=1e-12)
    assert correlations["SO2"] is correlations["NO2"] is None


def test_city_lookup_returns_first_100_cities_with_same_name(spark):
    places = [
        AIRPORT._replace(state=f"State {n:03}", latitude=f"{n}e-1") for n in range(120)
    ]
    city_hours = rollups.city_hours_of(
        make_station_hours_df(spark, [make_station_hour(NOON, p) for p in places])
    )
    request = {"request_id": 1, "city": AIRPORT.city, "measurement_time": NOON}
    requests = make_df(spark, inputs.DASHBOARD_REQUESTS.columns, [request])
    states = collect_tuples(lookups.lookup_city_hours(requests, city_hours), "state")
    assert sorted(states) == [(place.state,) for place in places[:100]]


@pytest.mark.parametrize("n_rows", [1, 7, 200_000])
def test_percentile_rank_error_is_within_half_a_percent(spark, n_rows):
    template = make_station_hours_df(spark, [make_station_hour(NOON, Place(city=None))])
    station_hours = template.withColumn(
        "pm25_avg", explode(sequence(lit(1), lit(n_rows)))
    )
    (row,) = sketches.compute_city_percentiles(station_hours.repartition(8)).collect()
    assert (row.city, row.n_rows) == (None, n_rows)
    for percentile in (50, 90, 98):
        assert (
            abs(row[f"p{percentile}"] - percentile * n_rows / 100) <= 0.005 * n_rows + 1
        )


def test_small_station_counts_are_exact(spark, awkward_data):
    reference_sql = r"""
        SELECT pollutant_id, period.kind AS period_kind, period.start AS period_start,
               count(*) AS n_readings,
               count(DISTINCT [replace(state, '_', ' '), city, station]) AS n_stations
        FROM (
            SELECT *, unnest([{kind: 'day', start: idx_record_ts::DATE},
                              {kind: 'month', start: date_trunc('month', idx_record_ts)::DATE},
                              {kind: 'all', start: NULL}]) AS period
            FROM pollutant_readings)
        WHERE regexp_full_match(pollutant_avg, '-?[0-9]{1,9}(\.[0-9]+)?')
          AND pollutant_id IN ('PM2.5', 'PM10', 'SO2', 'NO2', 'NH3', 'CO', 'OZONE')
        GROUP BY ALL"""
    result = reports.approx_reporting_stations(spark, awkward_data)
    assert_matches(result, run_sql(reference_sql, awkward_data))


def test_large_station_counts_are_within_tolerance_and_ignore_duplicates_and_order(
    spark,
):
    n_stations = 90_000
    constants = {
        "state": "North",
        "city": "Alder",
        "pollutant_id": "CO",
        "pollutant_avg": "5",
    }
    readings = spark.range(n_stations).select(
        lit("2024-03-01").cast("timestamp_ntz").alias(TIME),
        col("id").cast("string").alias("station"),
        *(lit(value).alias(name) for name, value in constants.items()),
    )
    estimates = collect_multiset(
        sketches.estimate_reporting_stations(readings), "n_stations"
    )
    assert all(
        estimate == pytest.approx(n_stations, rel=0.03) for (estimate,) in estimates
    )
    duplicated = readings.union(readings).repartition(5)
    assert (
        collect_multiset(sketches.estimate_reporting_stations(duplicated), "n_stations")
        == estimates
    )
