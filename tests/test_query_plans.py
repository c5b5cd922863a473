"""Tests for the physical plan properties that the jobs need in order to scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when, xxhash64

from smogmill.operators import cleaning, dashboard, rollups, star
from smogmill.operators.joins import broadcast_if_small, join_null_safe
from smogmill.plans import derive, revise
from smogmill.quality import feed
from smogmill.queries import audits, lookups
from smogmill.schema import VALUES
from smogmill.serving import Dashboard
from smogmill.sources import inputs, tables
from smogmill.sources.warehouse import Warehouse
from tests.builders import Place, make_station_hours_df, make_station_hour
from tests.checks import collect_multiset, get_physical_plan, recording_plans


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure("spark.sql.maxMetadataStringLength", "2000")


@pytest.fixture(scope="module")
def stored(spark, awkward_data) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    revise.import_station_hours(
        warehouse, inputs.STATION_HOURS.read(spark, awkward_data)
    )
    derive.build(warehouse)
    return warehouse


def test_fact_table_is_built_without_shuffle(spark, awkward_data):
    assert "Exchange" not in get_physical_plan(
        star.aqi_fact(inputs.STATION_HOURS.read(spark, awkward_data))
    )


@pytest.mark.parametrize(
    "query", [audits.raw_load_counts, audits.file_rank_audit, audits.load_latency]
)
def test_header_audits_prune_json_column(spark, awkward_data, query):
    assert "json_data" not in get_physical_plan(query(spark, awkward_data))


def test_station_filter_is_pushed_down(spark, awkward_data):
    plan = get_physical_plan(lookups.station_wide_readings(spark, awkward_data))
    assert re.search(r"PushedFilters: .*EqualTo\(station,", plan)


def test_single_request_reads_only_its_date_partition(stored):
    files = (
        Dashboard(stored).trend("North", "Alder", "Mill", date(2024, 3, 9)).inputFiles()
    )
    fact_partitions = {path.split("/")[-2] for path in files if "aqi_fact" in path}
    assert fact_partitions == {"measurement_date=2024-03-09"}


def test_requests_table_uses_dynamic_partition_pruning(spark, awkward_data, stored):
    requests = inputs.DASHBOARD_REQUESTS.read(spark, awkward_data)
    readings = dashboard.get_selected_readings(requests, derive.read_star(stored))
    assert "dynamicpruning" in get_physical_plan(
        dashboard.join_panel_to_requests(requests, dashboard.map_points(readings))
    )


def test_all_panels_read_only_requested_and_latest_partitions(
    spark, awkward_data, stored
):
    requests = inputs.DASHBOARD_REQUESTS.read(spark, awkward_data)
    panels = Dashboard(stored).all_panels(
        requests.where("measurement_date = '2024-03-09'")
    )
    scanned_dates = {
        path.split("=")[-1][:10] for path in panels.inputFiles() if "aqi_fact" in path
    }
    assert scanned_dates == {"2024-03-09", max(stored.dates(tables.FACT)).isoformat()}


@pytest.mark.parametrize("step", [cleaning.current_records, feed.corrections])
def test_file_ranking_window_excludes_json_column(spark, awkward_data, step):
    with recording_plans() as plans:
        plans.append(
            get_physical_plan(step(inputs.RAW_SNAPSHOTS.read(spark, awkward_data)))
        )
    assert [("Window" in plan, "json_data" in plan) for plan in plans] == [
        (1, 0),
        (0, 1),
    ]
    assert "BroadcastHashJoin" in plans[-1]


@pytest.mark.parametrize(("n_rows", "is_broadcast"), [(10, True), (10_000, False)])
def test_broadcast_if_small_uses_measured_size(spark, configure, n_rows, is_broadcast):
    configure("spark.sql.autoBroadcastJoinThreshold", "10k")
    large_df = spark.range(100_000)
    keys_df = large_df.select((col("id") % n_rows).alias("id")).distinct()
    plan = get_physical_plan(large_df.join(broadcast_if_small(keys_df), "id"))
    assert ("Broadcast" in plan) == is_broadcast


def test_join_to_group_totals_splits_skewed_partition(
    spark, configure, as_on_a_cluster
):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    key = when(col("id") % 10 == 0, col("id") % 1000).alias("key")
    df = spark.range(100_000, numPartitions=8).select(
        key, xxhash64("id").alias("payload")
    )
    joined = join_null_safe(df, df.groupBy("key").count(), ["key"])
    assert joined.toArrow().num_rows == 100_000
    assert "skew=true" in get_physical_plan(joined)


@pytest.mark.parametrize(("varying", "n_cities"), [("station", 1), ("city", 200_000)])
def test_null_coordinates_do_not_cause_join_explosion(spark, varying, n_cities):
    # A many-to-many join of these rows to their location names would produce 40 billion rows.
    template = make_station_hours_df(
        spark, [make_station_hour("2024-03-01", Place(latitude=None), [7] * 7)]
    )
    row_id = explode(sequence(lit(1), lit(200_000)))
    hours = template.withColumn("number", row_id).withColumn(varying, F.bin("number"))
    assert collect_multiset(rollups.city_days_of(hours), *VALUES) == {
        (7,) * 7: n_cities
    }
