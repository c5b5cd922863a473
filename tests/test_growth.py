"""Scalability tests: per-task data size and shuffle volume must stay small as tables grow."""

import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from smogmill import session
from smogmill.operators import partitions, revisions
from smogmill.plans import derive, load, revise
from smogmill.queries import audits, dashboard, layers
from smogmill.sources import inputs, landing, tables
from smogmill.streaming.files import ingest_raw
from tests import builders, checks

SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def six_splits(spark, awkward_data, tmp_path, monkeypatch):
    """Yield a function that writes a table as six task-sized files Spark would otherwise read in one task."""

    def write_table(table: inputs.InputTable) -> str:
        table_dir = tmp_path / f"{table.name}.parquet"
        table.read(spark, awkward_data).repartition(6).write.parquet(str(table_dir))
        max_file_bytes = max(
            path.stat().st_size for path in table_dir.glob("*.parquet")
        )
        monkeypatch.setitem(session._TASK_BYTE_LIMITS, SPLIT_BYTES, max_file_bytes)
        return str(tmp_path)

    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield write_table
    spark.conf.unset("spark.sql.files.minPartitionNum")


def test_pivot_scans_readings_in_small_splits(spark, six_splits):
    data_dir = six_splits(inputs.POLLUTANT_READINGS)
    original_split_bytes = spark.conf.get(SPLIT_BYTES)
    readings = inputs.POLLUTANT_READINGS.read(spark, data_dir)
    assert readings.rdd.getNumPartitions() == 6
    assert readings.sparkSession is spark
    assert spark.conf.get(SPLIT_BYTES) == original_split_bytes
    assert "Union" not in checks.get_physical_plan(readings)
    expected = checks.run_sql(layers.PIVOTED_POLLUTANTS_SQL, data_dir)
    checks.assert_matches(layers.pivot_pollutants(spark, data_dir), expected)


def test_quarantine_scans_readings_in_small_splits(spark, warehouse, six_splits):
    data_dir = six_splits(inputs.POLLUTANT_READINGS)
    readings = spark.read.parquet(f"{data_dir}/pollutant_readings.parquet")
    # Inject a synthetic invalid value and set each row's station to its input partition ID.
    overrides = {
        "station": spark_partition_id().cast("string"),
        "pollutant_avg": lit("junk"),
    }
    derive.store_station_hours(warehouse, readings.withColumns(overrides))
    assert (
        len(
            checks.collect_multiset(
                warehouse.read(tables.UNREADABLE_STATION_HOURS), "station"
            )
        )
        == 6
    )


def test_fact_selection_join_avoids_sort_and_bounds_task_size(
    spark, awkward_data, as_on_a_cluster, monkeypatch
):
    n_tasks = spark.sparkContext.defaultParallelism + 9
    n_facts = inputs.STATION_HOURS.read(spark, awkward_data).count()
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", n_facts // n_tasks)
    series = dashboard.station_pollutant_series(spark, awkward_data)
    plan = checks.get_physical_plan(series)
    assert "Sort" not in plan
    partition_counts = re.findall(
        r"hashpartitioning\(location_fk.*, (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert [int(count) >= n_tasks for count in partition_counts] == [True, True]
    assert plan.count("hashpartitioning(location_fk") == 2
    checks.assert_matches(
        series, checks.run_sql(dashboard.POLLUTANT_SERIES_SQL, awkward_data)
    )


def test_document_id_join_sizes_partitions_by_document_bytes(
    spark, warehouse, landing_root, as_on_a_cluster, configure, monkeypatch
):
    configure("spark.sql.debug.maxToStringFields", "200")
    for hour in range(24):
        body = builders.make_document(f"2024-03-01 {hour:02}:00", {builders.MILL: 50})
        builders.write_landing_file(landing_root, f"{hour}.json", body)
    monkeypatch.setattr(load, "DOCUMENT_BYTES_PER_FILE", len(body))
    with checks.recording_plans() as plans:
        ingest_raw(
            landing.stream_files(spark, str(landing_root)), warehouse
        ).awaitTermination()
    (append_plan,) = (
        plan for plan in plans if "json_data" in plan and "_copy_data_ts" in plan
    )
    exchanges = re.findall(
        r"hashpartitioning\(_stg_file_name#\d+, (\d+)\), (\w+)", append_plan
    )
    n_tasks = max(24, spark.sparkContext.defaultParallelism)
    assert exchanges == [(str(n_tasks), "REPARTITION_BY_NUM")] * 2
    assert sorted(checks.collect_tuples(warehouse.read(tables.RAW), "id")) == [
        (n,) for n in range(1, 25)
    ]


def build_three_days(spark, warehouse) -> None:
    times = [
        builders.parse_feed_time("2024-03-01") + timedelta(days=day) for day in range(3)
    ]
    places = (builders.MILL, builders.AIRPORT, builders.PALACE)
    rows = [
        builders.make_station_hour(time, place, 30 * index)
        for time in times
        for index, place in enumerate(places, 1)
    ]
    revise.import_station_hours(warehouse, builders.make_station_hours_df(spark, rows))
    derive.build(warehouse)


def test_new_station_name_does_not_shuffle_means_or_unaffected_city_hours(
    spark, warehouse
):
    def add_station_name(name: str, time: str) -> None:
        place = builders.Place(station=name)
        delivered_at = builders.parse_utc_time("2024-03-05")
        row = builders.make_station_hour(time, place, delivered_at=delivered_at)
        revisions_df = builders.make_df(spark, inputs.SNAPSHOT_REVISIONS.columns, [row])
        revise.merge_revisions(warehouse, revisions_df)
        derive.refresh(warehouse)

    build_three_days(spark, warehouse)
    with checks.recording_plans() as plans:
        add_station_name("Mill Lane", "2024-03-04 00:00")
    (write_plan,) = (plan for plan in plans if "Union" in plan and "_judged_" in plan)
    assert "Exchange" not in write_plan.partition("Union")[0]
    rebalance_inputs = re.findall(r"REBALANCE_PARTITIONS_BY_COL.*\n(.*)", write_plan)
    assert ["HashAggregate" in node for node in rebalance_inputs] == [True, True]

    add_station_name("Mill Street", "2024-03-04 01:00")
    assert (
        len(checks.list_partition_files(warehouse, tables.CITY_HOURS, "2024-03-01"))
        <= 2
    )
    refreshed = checks.collect_multiset(warehouse.read(tables.CITY_HOURS))
    derive.build(warehouse)
    assert refreshed == checks.collect_multiset(warehouse.read(tables.CITY_HOURS))


def test_previous_city_hours_are_not_broadcast(spark, warehouse):
    build_three_days(spark, warehouse)
    versions = [warehouse.read(tables.CITY_HOURS) for _ in range(2)]
    assert "Broadcast" not in checks.get_physical_plan(
        revisions.with_previous_aqi(*versions)
    )


def test_city_days_and_upstream_tables_use_zstd_compression(spark, warehouse):
    build_three_days(spark, warehouse)
    for table in (
        tables.STATION_HOURS,
        tables.FACT,
        tables.CITY_HOURS,
        tables.CITY_DAYS,
    ):
        files = checks.list_partition_files(warehouse, table, "2024-03-01")
        codecs = {
            pq.read_metadata(path).row_group(0).column(0).compression for path in files
        }
        assert codecs == {"ZSTD"}


def count_first_stage_tasks(spark, job_group: str, action) -> int:
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    first_job = tracker.getJobInfo(min(tracker.getJobIdsForGroup(job_group)))
    return tracker.getStageInfo(min(first_job.stageIds)).numTasks


def test_stuck_sensor_detection_scans_station_hours_in_small_splits(spark, six_splits):
    data_dir = six_splits(inputs.STATION_HOURS)
    runs = audits.stuck_sensor_runs(spark, data_dir)
    assert count_first_stage_tasks(spark, data_dir, runs.collect) == 6
    checks.assert_matches(runs, checks.run_sql(audits.STUCK_RUNS_SQL, data_dir))
