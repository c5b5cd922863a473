"""Streaming output must match the batch result regardless of arrival order, batching or restarts."""

import random

import pytest
from pyspark.errors import AnalysisException

from smogmill.queries import streams
from smogmill.sources import inputs, landing, tables
from smogmill.streaming import cities, files, stations
from tests import awkward
from tests.builders import (
    AIRPORT,
    MILL,
    parse_feed_time,
    make_document,
    write_landing_file,
    make_station_hour,
    write_input,
)
from tests.checks import (
    assert_matches,
    run_sql,
    stopping_after,
    list_partition_files,
    collect_tuples,
)

# Job -> (output table, last table written before the injected failure, reference SQL).
JOBS = {
    stations.keep_station_scores: (
        tables.STATION_SCORES,
        tables.PARTIAL_PIVOTS,
        streams.STATION_SCORES_SQL,
    ),
    stations.keep_station_board: (
        tables.STATION_BOARD,
        tables.STATION_BOARD,
        streams.STATION_BOARD_SQL,
    ),
    stations.keep_episodes: (
        tables.EPISODES,
        tables.EPISODE_PROGRESS,
        streams.POLLUTION_EPISODES_SQL,
    ),
    cities.keep_city_hours: (
        tables.CITY_HOURS,
        tables.LOCATION_DAYS,
        streams.LIVE_CITY_HOURS_SQL,
    ),
    cities.keep_sliding_pm: (
        tables.CITY_PM_WINDOWS,
        tables.CITY_PM_PANES,
        streams.SLIDING_CITY_PM_SQL,
    ),
}


class Feed:
    """Writes batches to an input table and runs a streaming job with one file per micro-batch."""

    def __init__(self, warehouse, folder, job, table=inputs.STATION_HOURS):
        self.warehouse = warehouse
        self.folder = folder
        self.job = job
        self.table = table
        self.n_files = 0

    def deliver(self, *batches: list[dict]) -> None:
        for rows in batches:
            write_input(self.folder, self.table, rows, self.n_files)
            self.n_files += 1
        stream = self.table.stream(
            self.warehouse.spark, str(self.folder), files_per_batch=1
        )
        self.job(stream, self.warehouse).awaitTermination()


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_stream_matches_batch_despite_late_rows_and_mid_batch_failure(
    warehouse, tmp_path, job
):
    output_table, last_written, reference_sql = JOBS[job]
    rng = random.Random(3)
    if job is stations.keep_station_scores:
        input_table = inputs.POLLUTANT_READINGS
        rows = awkward.generate_readings(rng)
    else:
        input_table = inputs.STATION_HOURS
        rows = awkward.station_hours(rng)
    feed = Feed(warehouse, tmp_path, job, input_table)
    out_of_order_rows = rows[:100]
    remaining_rows = rows[100:]
    late_day_rows = [row for row in remaining_rows if row["idx_record_ts"].day == 9]
    on_time_rows = [row for row in remaining_rows if row["idx_record_ts"].day != 9]

    feed.deliver(on_time_rows)
    with stopping_after(last_written):
        feed.deliver(out_of_order_rows)
    feed.deliver([], late_day_rows)
    assert_matches(warehouse.read(output_table), run_sql(reference_sql, tmp_path))


def test_late_reading_merges_two_episodes_across_midnight(warehouse, tmp_path):
    def collect_episodes():
        columns = ("episode_start", "episode_end", "n_snapshots", "peak_aqi")
        return sorted(collect_tuples(warehouse.read(tables.EPISODES), *columns))

    feed = Feed(warehouse, tmp_path, stations.keep_episodes)
    full_day_times = [f"2024-03-02 {hour:02}:00" for hour in range(0, 24, 2)]
    times = [
        "2024-02-20 10:00",
        "2024-03-01 22:00",
        *full_day_times,
        "2024-03-03 02:00",
    ]
    feed.deliver([make_station_hour(time, MILL, 201) for time in times])
    files_before = list_partition_files(warehouse, tables.EPISODES, "2024-02-20")
    assert len(collect_episodes()) == 3

    feed.deliver([make_station_hour("2024-03-03 00:00", MILL, 300)])
    assert collect_episodes()[1:] == [
        (
            parse_feed_time("2024-03-01 22:00"),
            parse_feed_time("2024-03-03 02:00"),
            15,
            300,
        )
    ]
    assert (
        list_partition_files(warehouse, tables.EPISODES, "2024-02-20") == files_before
    )


def test_isolated_late_reading_does_not_rewrite_later_episodes(warehouse, tmp_path):
    def list_later_files():
        episode_tables = tables.EPISODES, tables.EPISODE_PROGRESS
        return [
            list_partition_files(warehouse, table, "2024-03-03")
            for table in episode_tables
        ]

    feed = Feed(warehouse, tmp_path, stations.keep_episodes)
    feed.deliver(
        [
            make_station_hour("2024-03-01", AIRPORT, 201),
            make_station_hour("2024-03-03", MILL, 202),
        ]
    )
    files_before = list_later_files()
    feed.deliver([make_station_hour("2024-03-01", MILL, 203)])
    assert sorted(collect_tuples(warehouse.read(tables.EPISODES), "peak_aqi")) == [
        (201,),
        (202,),
        (203,),
    ]
    assert list_later_files() == files_before


def test_station_rename_updates_existing_city_hours(warehouse, tmp_path):
    feed = Feed(warehouse, tmp_path, cities.keep_city_hours)
    feed.deliver(
        [
            make_station_hour("2024-03-01", MILL, 30),
            make_station_hour("2024-03-01", AIRPORT, 90),
        ]
    )
    assert collect_tuples(warehouse.read(tables.CITY_HOURS), "aqi") == [(60,)]
    feed.deliver(
        [make_station_hour("2024-03-09", MILL._replace(station="Mill Square"), 7)]
    )
    assert sorted(collect_tuples(warehouse.read(tables.CITY_HOURS), "aqi")) == [
        (7,),
        (50,),
    ]


def test_late_invalid_reading_retracts_station_hour(warehouse, tmp_path):
    def make_reading(raw_value):
        return make_station_hour(
            "2024-03-01", pollutant_id="PM2.5", pollutant_avg=raw_value
        )

    feed = Feed(
        warehouse, tmp_path, stations.keep_station_scores, inputs.POLLUTANT_READINGS
    )
    feed.deliver([make_reading("100")], [make_reading("9")])
    assert collect_tuples(
        warehouse.read(tables.STATION_SCORES), "pm25_avg", "n_records"
    ) == [(9, 2)]
    feed.deliver([make_reading("offline")])
    assert warehouse.read(tables.STATION_SCORES).isEmpty()


def test_stream_fails_fast_on_missing_table(spark, tmp_path):
    with pytest.raises(AnalysisException, match="does not exist"):
        inputs.STATION_HOURS.stream(spark, str(tmp_path))


def test_files_are_ingested_exactly_once_regardless_of_age(
    spark, warehouse, landing_root
):
    def start_ingestion(trigger_interval=None):
        return files.ingest_raw(
            landing.stream_files(spark, str(landing_root)), warehouse, trigger_interval
        )

    document = make_document("2024-03-01 10:00", {MILL: 50})
    write_landing_file(landing_root, "a/first.json.gz", document, "2024-03-01")
    # Simulate a truncated gzip file.
    write_landing_file(landing_root, "a/cut.json.gz", b"\x1f\x8b\x08")
    with stopping_after(tables.RAW):
        start_ingestion().awaitTermination()

    def wait_for_full_batch() -> None:
        target_progress_count = len(query.recentProgress) + 2
        while len(query.recentProgress) < target_progress_count:
            assert not query.awaitTermination(0.1)

    query = start_ingestion("1 second")
    try:
        wait_for_full_batch()
        write_landing_file(
            landing_root.parent, "b/ancient.json", document, "2023-01-01"
        )
        (landing_root.parent / "b").rename(landing_root / "b")
        wait_for_full_batch()
    finally:
        query.stop()

    raw_rows = sorted(
        collect_tuples(warehouse.read(tables.RAW), "id", "_stg_file_name", "json_data")
    )
    assert raw_rows == [
        (1, "a/first.json.gz", document),
        (2, "b/ancient.json", document),
    ]
    assert collect_tuples(warehouse.read(tables.INVALID_FILES), "_stg_file_name") == [
        ("a/cut.json.gz",)
    ]
