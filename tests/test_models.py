"""Tests for model holdout accuracy, data leakage and agreement with brute-force references."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, get, lit, pmod, when, xxhash64

from smogmill.functions import clock, scoring
from smogmill.models import backtest, bias, faults, forecasts, imputation, profiles
from smogmill.queries import models, sql
from smogmill.schema import STATION, TIME, VALUES
from smogmill.sources import inputs, scratch
from smogmill.sources.warehouse import collect_distinct_dates
from tests.builders import (
    Place,
    parse_feed_time,
    make_station_hours_df,
    make_station_hour,
)
from tests.checks import (
    assert_matches,
    collect_multiset,
    recording_plans,
    run_sql,
    collect_tuples,
)

START = parse_feed_time("2024-03-01")

TEST_DATES = """(
    SELECT d FROM (SELECT DISTINCT idx_record_ts::DATE AS d FROM station_hours)
    QUALIFY 5 * (row_number() OVER (ORDER BY d DESC) - 1) < count(*) OVER ())"""

# Maps each model to its prediction column and the reference SQL for its other columns.
MODELS = {
    forecasts.station_index: (
        "predicted_aqi",
        f"""WITH hourly AS (
                SELECT {sql.STATION}, date_trunc('hour', idx_record_ts) AS hour_start,
                       max(aqi) AS actual_aqi
                FROM {sql.SCORED_ROWS} GROUP BY ALL)
            SELECT now.*, past.actual_aqi AS baseline_aqi
            FROM hourly now LEFT JOIN hourly past ON {sql.null_safe_equal(sql.STATION, "now", "past")}
             AND past.hour_start = now.hour_start - INTERVAL 24 HOUR
            WHERE now.hour_start::DATE IN {TEST_DATES}""",
    ),
    forecasts.city_index: (
        "predicted_aqi",
        f"""WITH daily AS (
                SELECT measurement_date, country, state, city, aqi AS actual_aqi
                FROM {sql.city_days()} WHERE aqi > 0)
            SELECT now.*, past.actual_aqi AS baseline_aqi
            FROM daily now LEFT JOIN daily past ON {sql.null_safe_equal("country, state, city", "now", "past")}
             AND past.measurement_date = now.measurement_date - 1
            WHERE now.measurement_date IN {TEST_DATES}""",
    ),
    forecasts.bad_air_day: (
        "probability",
        f"""SELECT {sql.STATION}, idx_record_ts::DATE AS measurement_date, max(aqi) > 200 AS is_bad
            FROM {sql.SCORED_ROWS} WHERE measurement_date IN {TEST_DATES} GROUP BY ALL""",
    ),
    imputation.estimate_pm25: (
        "estimated_pm25",
        f"""SELECT idx_record_ts, {sql.STATION}, pm10_avg, pm25_avg,
                   CASE WHEN pm25_avg = 0 THEN 'missing' ELSE 'test' END AS row_kind
            FROM station_hours
            WHERE pm10_avg > 0
              AND (pm25_avg = 0 OR pm25_avg > 0 AND idx_record_ts::DATE IN {TEST_DATES})""",
    ),
}
parametrize_models = pytest.mark.parametrize(
    "model", MODELS, ids=lambda model: model.__name__
)


@pytest.fixture(scope="module")
def awkward_hours(spark, awkward_data):
    return inputs.STATION_HOURS.read(spark, awkward_data)


def assert_predictions_in_range(model, predictions) -> None:
    column, _ = MODELS[model]
    upper_bound = 1 if column == "probability" else 1e300
    values = [value for (value,) in collect_tuples(predictions, column)]
    assert values and all(0 <= value <= upper_bound for value in values)


@pytest.mark.parametrize(
    ("model", "scale", "share_of_baseline"),
    [
        (forecasts.station_index, "sf0.01", 0.85),
        (forecasts.city_index, "sf0.1", 0.9),
        (forecasts.bad_air_day, "sf0.01", 0.7),
        (imputation.estimate_pm25, "sf0.01", 0.7),
    ],
)
def test_models_beat_their_baselines(
    spark, sample_data, model, scale, share_of_baseline
):
    result = model(inputs.STATION_HOURS.read(spark, str(sample_data / scale)))
    assert result.n_tested > 300
    assert result.error < share_of_baseline * result.baseline_error


@parametrize_models
def test_every_holdout_row_has_a_prediction(awkward_hours, awkward_data, model):
    predictions = model(awkward_hours).predictions
    assert_matches(predictions, run_sql(MODELS[model][1], awkward_data))
    assert_predictions_in_range(model, predictions)


@parametrize_models
@pytest.mark.parametrize("n_days", [1, 3])
def test_models_handle_minimal_training_data(spark, model, n_days):
    rows = [
        make_station_hour(START + timedelta(days=n), values=[9] * 7)
        for n in range(n_days)
    ]
    assert_predictions_in_range(
        model, model(make_station_hours_df(spark, rows)).predictions
    )


@parametrize_models
def test_predictions_have_no_target_leakage(spark, sample_data, model):
    hours = inputs.STATION_HOURS.read(spark, str(sample_data / "sf0.001"))
    split_date = backtest.first_test_date(hours)
    target_columns = ["pm25_avg"] if model is imputation.estimate_pm25 else VALUES
    factor = when(col(TIME).cast("date") >= split_date, 3).otherwise(1)
    perturbed = hours.withColumns({name: col(name) * factor for name in target_columns})

    def predict_first_test_day(df):
        predictions = model(df).predictions
        (time_column,) = {TIME, "hour_start", "measurement_date"} & set(
            predictions.columns
        )
        first_day_predictions = predictions.where(
            col(time_column).cast("date") == split_date
        )
        return first_day_predictions.select(
            time_column, "state", "city", MODELS[model][0]
        )

    original = predict_first_test_day(hours).toArrow()
    assert original.num_rows > 0
    assert_matches(predict_first_test_day(perturbed), original)


def test_next_day_warnings_beat_base_rate(spark, sample_data):
    hours = inputs.STATION_HOURS.read(spark, str(sample_data / "sf0.01"))
    forecast_date = max(collect_distinct_dates(hours))
    is_history = col(TIME).cast("date") < forecast_date
    warnings = forecasts.predict_bad_air_tomorrow(hours.where(is_history))
    assert set(collect_multiset(warnings, "measurement_date")) == {(forecast_date,)}

    peaks = (
        hours.where(~is_history)
        .groupBy(*STATION)
        .agg(F.max(scoring.aqi()).alias("peak"))
    )
    outcomes = collect_tuples(
        warnings.join(peaks, list(STATION)), "probability", col("peak") > 200
    )
    probability, is_bad = np.array(outcomes).T
    assert len(outcomes) > 50
    assert np.mean((probability - is_bad) ** 2) < 0.7 * is_bad.var()


def test_partial_latest_day_does_not_drop_stations_from_warnings(spark):
    rows = [
        make_station_hour(f"2024-03-{d}", Place(station=name))
        for d in (18, 19)
        for name in "ABC"
    ]
    rows += [
        make_station_hour("2024-03-20", Place(station="A")),
        make_station_hour("2024-03-13"),
    ]
    warnings = forecasts.predict_bad_air_tomorrow(make_station_hours_df(spark, rows))
    actual = collect_multiset(warnings, "station", "measurement_date")
    assert actual == {(name, date(2024, 3, 21)): 1 for name in "ABC"}


@pytest.mark.parametrize(
    "query",
    [
        models.forecast_station_aqi,
        models.forecast_city_day_aqi,
        models.predict_bad_air_day,
        models.estimate_missing_pm25,
    ],
)
def test_backtested_query_reports_error_metric(spark, sample_data, capsys, query):
    query(spark, str(sample_data / "sf0.001"))
    assert "for the baseline, on" in capsys.readouterr().err


def test_latest_20_percent_of_dates_are_held_out(spark):
    rows = [make_station_hour(f"2024-03-{day:02}") for day in (1, 2, 3, 4, 10, 20)]
    assert backtest.first_test_date(make_station_hours_df(spark, rows[1:])) == date(
        2024, 3, 20
    )
    assert backtest.first_test_date(make_station_hours_df(spark, rows)) == date(
        2024, 3, 10
    )


def fit_least_squares_factors(readings: list[tuple]) -> dict[tuple, tuple]:
    """Fit station and snapshot fixed effects by least squares on a dense design matrix."""
    stations = list({reading[:3] for reading in readings})
    snapshots = list({(*reading[:2], reading[3]) for reading in readings})
    design = np.zeros((len(readings), len(stations) + len(snapshots)))
    for row, reading in zip(design, readings):
        row[stations.index(reading[:3])] = 1
        row[len(stations) + snapshots.index((*reading[:2], reading[3]))] = 1
    effects = np.linalg.lstsq(design, np.log([r[4] for r in readings]))[0][
        : len(stations)
    ]

    incidence = design[:, : len(stations)].T @ design[:, len(stations) :]
    reachability = np.linalg.matrix_power(incidence @ incidence.T > 0, len(stations))
    return {
        station: (
            counts.sum(),
            component.sum(),
            math.exp(effect - effects[component].mean()),
        )
        for station, counts, component, effect in zip(
            stations, incidence, reachability, effects
        )
    }


def test_bias_factors_match_least_squares_fit(spark, awkward_hours, monkeypatch):
    monkeypatch.setattr(bias, "CELLS_PER_PART", 2)
    rng = random.Random(8)
    chained_rows = [
        make_station_hour(
            START + timedelta(days=day), Place(city="Chain", station=str(n)), value
        )
        for n in (0, 1, 2, 3, 4, 10, 11, 20)
        for day, value in [(n, rng.randrange(5, 500)), (n + 1, rng.randrange(5, 500))]
    ]
    hours = awkward_hours.union(make_station_hours_df(spark, chained_rows))
    readings = collect_tuples(hours.where("pm25_avg > 0"), *STATION, TIME, "pm25_avg")
    expected = fit_least_squares_factors(readings)
    checkpoint_dir = Path(scratch.get_checkpoint_dir(spark).removeprefix("file:"))
    existing_workspaces = set(checkpoint_dir.glob("workspace-*"))
    actual = collect_tuples(bias.estimate_bias_factors(hours))
    assert set(checkpoint_dir.glob("workspace-*")) <= existing_workspaces
    assert len(actual) == len(expected)
    for row in actual:
        assert row[3:] == pytest.approx(expected[row[:3]], rel=1e-9)


def test_bias_fit_iterations_do_not_broadcast_or_rescan_snapshots(spark):
    rows = [
        make_station_hour(
            START + timedelta(hours=hour), Place(station=name), scale * (10 + hour)
        )
        for name, scale in (("Low", 1), ("High", 4))
        for hour in range(600)
    ]
    with recording_plans() as plans:
        factors = bias.estimate_bias_factors(make_station_hours_df(spark, rows))
    assert dict(collect_tuples(factors, "station", "bias_factor")) == pytest.approx(
        {"Low": 0.5, "High": 2}
    )
    iteration_plans = [plan for plan in plans if "n_open" in plan]
    assert iteration_plans
    assert not any(
        "Broadcast" in plan or "snapshot#" in plan for plan in iteration_plans
    )


def test_bias_fit_handles_small_and_large_cities_together(spark, monkeypatch):
    monkeypatch.setattr(bias, "PAIRED_STATIONS", 3)
    monkeypatch.setattr(bias, "READINGS_PER_BLOCK", 7)
    monkeypatch.setattr(bias, "CELLS_PER_PART", 2)
    rng = random.Random(3)
    rows = [
        make_station_hour(
            START + timedelta(hours=hour), Place(city=city, station=str(n)), value
        )
        for city, n_stations in ((None, 3), ("Crowded", 5))
        for n in range(n_stations)
        for hour in range(12)
        for value in rng.sample(range(5, 500), rng.randrange(3))
    ]
    hours = make_station_hours_df(spark, rows)
    expected = fit_least_squares_factors(
        collect_tuples(hours, *STATION, TIME, "pm25_avg")
    )
    actual = collect_tuples(bias.estimate_bias_factors(hours))
    assert len(actual) == len(expected) == 8
    for row in actual:
        assert row[3:] == pytest.approx(expected[row[:3]], rel=1e-9)


def test_bias_fit_converges_despite_rounding_error_in_large_snapshot(
    spark, monkeypatch
):
    monkeypatch.setattr(bias, "_step_limit", lambda n_stations: 5)
    hours = spark.range(300_000, numPartitions=1).select(
        lit("2024-03-01").cast("timestamp_ntz").alias(TIME),
        lit("North").alias("state"),
        lit("Alder").alias("city"),
        col("id").cast("string").alias("station"),
        (100 + col("id") % 2 * 300).alias("pm25_avg"),
    )
    factors = collect_multiset(
        bias.estimate_bias_factors(hours), F.round("bias_factor", 9)
    )
    assert factors == {(0.5,): 150_000, (2.0,): 150_000}


def make_station_hours_with_peak(
    name: str, peak_hour: int, rng: random.Random, n_hours: int = 24
):
    scale = rng.randrange(50, 200)
    place = Place(station=name)
    profile = [
        2 + math.cos((hour - peak_hour) * math.pi / 12) for hour in range(n_hours)
    ]
    readings = enumerate(round(scale * (level + rng.random() / 5)) for level in profile)
    return [
        make_station_hour(START + timedelta(hours=hour), place, value)
        for hour, value in readings
    ]


def test_clusters_by_daily_profile_shape_regardless_of_scale(spark):
    rng = random.Random(9)
    rows = make_station_hours_with_peak("incomplete", 0, rng, n_hours=23)
    for peak_hour in (0, 6, 12, 18):
        for index in range(8):
            rows += make_station_hours_with_peak(f"{peak_hour}/{index}", peak_hour, rng)
    hours = make_station_hours_df(spark, rows)

    readings = defaultdict(list)
    for row in rows:
        readings[row["station"]].append(row["pm25_avg"])
    distances_by_cluster = defaultdict(dict)
    assignments = profiles.cluster_stations(hours)
    for name, cluster, distance in collect_tuples(
        assignments, "station", "cluster_id", "profile_distance"
    ):
        distances_by_cluster[cluster][name] = distance

    assert sorted(distances_by_cluster) == [0, 1, 2, 3]
    for distances in distances_by_cluster.values():
        assert (
            len(distances) == 8 and len({name.split("/")[0] for name in distances}) == 1
        )
        normalized = np.array(
            [readings[name] / np.mean(readings[name]) for name in distances]
        )
        expected = np.linalg.norm(normalized - normalized.mean(axis=0), axis=1)
        assert list(distances.values()) == pytest.approx(expected)


@pytest.mark.parametrize("n_shapes", [1, 4])
def test_few_distinct_profiles_get_one_cluster_each(spark, n_shapes):
    peaks = [(0, 1), (0, 2), (0, 3), (12, 4)][:n_shapes] * 3
    rows = [
        row
        for index, (peak_hour, seed) in enumerate(peaks)
        for row in make_station_hours_with_peak(
            str(index), peak_hour, random.Random(seed)
        )
    ]
    sizes = collect_multiset(
        profiles.cluster_stations(make_station_hours_df(spark, rows)), "cluster_id"
    )
    assert list(sizes.values()) == [3] * n_shapes


def test_flags_sensor_faults_but_not_shared_pollution_peak(spark):
    rng = random.Random(10)
    places = [Place(station=name) for name in "ABCD"] + [
        Place(city=None, station="Alone")
    ]
    values = {
        (place.station, hour): [rng.randrange(900, 1100) for _ in VALUES]
        for place in places
        for hour in range(24 * 10)
    }
    for place in places:
        values[place.station, 100] = [6 * value for value in values[place.station, 100]]
    # Inject synthetic faults.
    values["A", 30][0] *= 6
    values["Alone", 31][1] *= 6
    values["B", 50][2] = 20
    values["C", 70][3] = -4
    values["C", 71][3] = 0
    for hour in range(150, 162):
        values["D", hour][6] = 1100

    rows = [
        make_station_hour(
            START + timedelta(hours=hour), place, values[place.station, hour]
        )
        for place in places
        for hour in range(24 * 10)
    ]
    detected = faults.detect_faults(make_station_hours_df(spark, rows + rows[:50]))
    flagged = collect_tuples(
        detected, "station", "pollutant", "hour_start", "fault", "expected"
    )
    by_hour = [
        (*row[:2], (row[2] - START) // timedelta(hours=1), row[3]) for row in flagged
    ]
    assert sorted(by_hour) == [
        ("A", "PM25", 30, "spike"),
        ("Alone", "PM10", 31, "spike"),
        ("B", "SO2", 50, "drop"),
        ("C", "NO2", 70, "negative"),
        *(("D", "O3", hour, "stuck") for hour in range(150, 162)),
    ]
    assert all(600 < row[4] < 1400 for row in flagged if row[3] in ("spike", "drop"))


def test_detects_injected_faults_with_few_false_positives(spark, sample_data):
    hours = inputs.STATION_HOURS.read(spark, str(sample_data / "sf0.01"))
    # Inject synthetic faults, each as an extra row in the same hour as the original reading.
    bucket = pmod(xxhash64(*STATION, TIME), lit(400))
    value = col("pm25_avg")
    injected = hours.where((bucket < 3) & (value >= 20)).withColumns(
        {
            "fault": get(lit(["spike", "drop", "negative"]), bucket),
            "pm25_avg": get(array(value * 8, floor(value / 8), -value), bucket),
        }
    )
    detected = faults.detect_faults(hours.union(injected.drop("fault"))).where(
        "pollutant = 'PM25'"
    )
    outliers = detected.where("fault != 'stuck'")
    flagged = collect_multiset(
        outliers, *STATION, clock.hour_number("hour_start"), "fault"
    )
    expected = collect_multiset(injected, *STATION, clock.hour_number(), "fault")
    assert len(expected) > 100
    assert len(expected.keys() & flagged.keys()) > 0.9 * len(expected)
    # The sample data already contains faults, so this overestimates the false positives.
    assert len(flagged.keys() - expected.keys()) < 0.01 * hours.count()
