"""Task count must scale with input size to keep tasks bounded, without unnecessary shuffles."""

import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence, spark_partition_id

from smogmill.operators import partitions, transform
from smogmill.plans import load, revise
from smogmill.quality.stations import find_stuck_runs
from smogmill.queries import catalog
from smogmill.sources import inputs, landing, tables
from smogmill.streaming.files import ingest_raw
from tests.builders import (
    MILL,
    parse_feed_time,
    make_document,
    make_station_hours_df,
    write_landing_file,
    make_station_hour,
)
from tests.checks import (
    collect_multiset,
    get_physical_plan,
    recording_plans,
    list_partition_files,
)

QUERIES = catalog.all_queries()


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure("spark.sql.maxMetadataStringLength", "2000")
    configure("spark.sql.debug.maxToStringFields", "200")


@pytest.fixture
def plans_of(spark, awkward_data):
    """Provide a function that runs a named query and returns its intermediate and final plans."""

    def capture_plans(query_name: str) -> list[str]:
        with recording_plans() as plans:
            result_df = QUERIES[query_name](spark, awkward_data)
        return [*plans, get_physical_plan(result_df)]

    return capture_plans


@pytest.fixture
def many_tasks(spark, awkward_data, monkeypatch):
    """Provide a function that forces more tasks than cores for a table and returns the task count."""

    def lower_rows_per_task(table: inputs.InputTable) -> int:
        n_rows = table.read(spark, awkward_data).count()
        n_cores = spark.sparkContext.defaultParallelism
        monkeypatch.setattr(
            partitions, "ROWS_PER_TASK", max(1, n_rows // (n_cores + 3))
        )
        return max(n_cores, -(-n_rows // partitions.ROWS_PER_TASK))

    return lower_rows_per_task


def assert_repartitioned_first(plan: str, n_tasks: int) -> None:
    """Assert that the scan is shuffled into `n_tasks` partitions before any sort or aggregation."""
    shuffle, *upstream_nodes = plan.rpartition("Exchange ")[2].splitlines()
    assert re.match(rf"hashpartitioning\(.*, {n_tasks}\), REPARTITION_BY_NUM", shuffle)
    assert not re.search("Sort|Aggregate", "".join(upstream_nodes))


def test_conflict_detection_uses_one_shuffle(plans_of, many_tasks):
    n_tasks = many_tasks(inputs.POLLUTANT_READINGS)
    (plan,) = plans_of("duplicate_reading_conflicts")
    assert plan.count("Exchange ") == 1
    assert_repartitioned_first(plan, n_tasks)


def test_row_level_baseline_deviations_are_not_shuffled(plans_of):
    plans = "".join(plans_of("detect_sensor_faults"))
    shuffle_inputs = re.findall(r"Exchange hashpartitioning.*\n(.*)", plans)
    assert shuffle_inputs
    deviation_nodes = [
        node for node in shuffle_inputs if re.search("_own#|_shared#", node)
    ]
    assert all(
        "partial_avg" in node and "hour_number" not in node for node in deviation_nodes
    )


def test_aqi_ranges_sort_readings_in_bounded_tasks(plans_of, many_tasks):
    n_tasks = many_tasks(inputs.POLLUTANT_READINGS)
    (plan,) = plans_of("sql_aqi_range")
    assert plan.count("Exchange ") == 1
    assert_repartitioned_first(plan, n_tasks)


def assert_facts_not_shuffled(plans: list[str], n_writes: int) -> None:
    write_plans = [plan for plan in plans if "AS aqi_pk" in plan]
    assert len(write_plans) == n_writes
    assert not any("Exchange" in plan for plan in write_plans)


def test_publishing_star_schema_does_not_shuffle_facts(plans_of):
    assert_facts_not_shuffled(plans_of("serve_dashboard_from_star"), n_writes=1)


@pytest.mark.parametrize("is_scattered", [False, True])
def test_station_hours_are_shuffled_only_if_dates_span_many_files(
    spark, warehouse, tmp_path, is_scattered
):
    rows = [
        make_station_hour(parse_feed_time("2024-03-01") + timedelta(hours=hour))
        for hour in range(96)
    ]
    input_dir = str(tmp_path / "hours")
    make_station_hours_df(spark, rows).repartition(
        100 if is_scattered else 1
    ).write.parquet(input_dir)
    with recording_plans() as plans:
        revise.import_station_hours(warehouse, spark.read.parquet(input_dir))
    assert ["Exchange" in plan for plan in plans] == [is_scattered]
    assert len(list_partition_files(warehouse, tables.STATION_HOURS, "2024-03-02")) == 1
    assert warehouse.read(tables.STATION_HOURS).count() == 96


@pytest.mark.parametrize("tasks_per_core", [2, 6])
def test_pivot_partition_size_does_not_grow_with_input(
    spark, monkeypatch, tasks_per_core
):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 200)
    n_stations = 200 * tasks_per_core * spark.sparkContext.defaultParallelism
    readings_df = (
        make_station_hours_df(spark, [make_station_hour("2024-03-01")])
        .withColumn("number", explode(sequence(lit(1), lit(n_stations))))
        .withColumn("station", F.bin("number"))
        .withColumns({"pollutant_id": lit("CO"), "pollutant_avg": lit("7")})
    )
    partition_counts_df = (
        transform.pivot(readings_df).groupBy(spark_partition_id()).count()
    )
    row_counts = [row["count"] for row in partition_counts_df.collect()]
    assert sum(row_counts) == n_stations
    assert max(row_counts) < 300


def test_temp_view_is_pivoted_in_bounded_tasks(plans_of, many_tasks):
    n_tasks = many_tasks(inputs.POLLUTANT_READINGS)
    assert_repartitioned_first(plans_of("pivot_pollutants")[0], n_tasks)


def test_invalid_station_hours_are_detected_in_bounded_tasks(plans_of, many_tasks):
    n_tasks = many_tasks(inputs.POLLUTANT_READINGS)
    (plan,) = plans_of("unreadable_station_hours")
    assert_repartitioned_first(plan, n_tasks)


def test_unpivoted_pollutant_series_are_not_shuffled_or_sorted(
    plans_of, as_on_a_cluster
):
    downstream_plan, generate_node, _ = plans_of("station_pollutant_series")[
        -1
    ].partition("Generate inline")
    assert generate_node
    # Skip the requests side of the join, whose plan lines start with a colon.
    downstream_nodes = [
        line
        for line in downstream_plan.splitlines()
        if not line.lstrip().startswith(":")
    ]
    assert not re.search("Exchange|Sort", "".join(downstream_nodes))


def test_streamed_readings_are_pivoted_and_merged_in_bounded_tasks(spark, plans_of):
    batch_plan, merge_plan = (
        p for p in plans_of("stream_station_scores") if "SortAggregate" in p
    )
    for plan in (batch_plan, merge_plan):
        assert_repartitioned_first(plan, spark.sparkContext.defaultParallelism)


def land_hourly_documents(landing_root) -> int:
    """Write 24 equal-length hourly documents to the landing directory and return that length."""
    for hour in range(24):
        document = make_document(f"2024-03-01 {hour:02}:00", {MILL: 50})
        write_landing_file(landing_root, f"{hour}.json", document)
    return len(document)


def test_load_splits_date_partition_by_document_size(
    warehouse, landing_root, monkeypatch
):
    monkeypatch.setattr(
        load, "DOCUMENT_BYTES_PER_FILE", 2 * land_hourly_documents(landing_root)
    )
    with recording_plans() as plans:
        load.load_landing(warehouse, str(landing_root), abort_folder=False)
    n_tasks = max(12, warehouse.spark.sparkContext.defaultParallelism)
    assert re.search(rf"_part#\w+, {n_tasks}\), REPARTITION_BY_NUM", "".join(plans))
    files = list_partition_files(warehouse, tables.RAW, "2024-03-01")
    row_counts = [pq.read_metadata(path).num_rows for path in files]
    assert sum(row_counts) == 24
    assert max(row_counts) <= 10


def test_streaming_id_assignment_avoids_sort_merge_join_and_small_files(
    spark, warehouse, landing_root, as_on_a_cluster
):
    land_hourly_documents(landing_root)
    with recording_plans() as plans:
        ingest_raw(
            landing.stream_files(spark, str(landing_root)), warehouse
        ).awaitTermination()
    (append_plan,) = (
        plan for plan in plans if "json_data" in plan and "_copy_data_ts" in plan
    )
    assert "SortMergeJoin" not in append_plan
    assert len(list_partition_files(warehouse, tables.RAW, "2024-03-01")) == 1


def test_city_hour_refresh_writes_facts_without_shuffle(plans_of):
    assert_facts_not_shuffled(plans_of("refresh_city_hour_aqi"), n_writes=2)


def test_forecast_windows_over_hourly_aqi_use_one_shuffle(plans_of, many_tasks):
    n_tasks = many_tasks(inputs.STATION_HOURS)
    plans = plans_of("forecast_station_aqi")
    (window_plan,) = (plan for plan in plans if "AS usual_at_hour" in plan)
    assert_repartitioned_first(plans[0], n_tasks)
    assert window_plan.count("Exchange ") == 1


def test_city_day_refresh_writes_facts_without_shuffle(plans_of):
    assert_facts_not_shuffled(plans_of("refresh_city_day_aqi"), n_writes=2)


def test_rolling_means_use_one_shuffle_into_bounded_tasks(plans_of, many_tasks):
    n_tasks = many_tasks(inputs.STATION_HOURS)
    (plan,) = plans_of("rolling_station_means")
    assert plan.count("Exchange ") == 1
    assert_repartitioned_first(plan, n_tasks)


def test_documents_are_parsed_once_for_readings_and_quarantine(plans_of):
    assert sum("from_json" in plan for plan in plans_of("build_cleaned_readings")) == 1


def test_stuck_runs_are_grouped_and_windowed_in_bounded_tasks(plans_of, many_tasks):
    n_tasks = many_tasks(inputs.STATION_HOURS)
    (plan,) = plans_of("stuck_sensor_runs")
    assert_repartitioned_first(plan, n_tasks)
    assert plan.count("Exchange ") == plan.count(f", {n_tasks}), REPARTITION_BY_NUM")


@pytest.mark.parametrize(("rows_per_task", "n_shuffles"), [(1000, 1), (20, 2)])
def test_station_exceeding_task_size_is_preaggregated_by_day(
    spark, monkeypatch, rows_per_task, n_shuffles
):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", rows_per_task)
    rows = [
        make_station_hour(parse_feed_time("2024-03-01") + timedelta(hours=hour))
        for hour in range(30)
    ]
    runs_df = find_stuck_runs(make_station_hours_df(spark, rows * 3))
    assert get_physical_plan(runs_df).count("Exchange ") == n_shuffles
    assert collect_multiset(runs_df, "pollutant", "n_hours") == {
        ("PM25", 30): 1,
        ("SO2", 30): 1,
        ("NO2", 30): 1,
    }
