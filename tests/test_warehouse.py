"""Tests for table replace, append and update operations, and the shared scratch directory."""

from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from smogmill.sources import inputs, scratch
from smogmill.sources.tables import RAW, Table
from smogmill.sources.warehouse import Warehouse
from tests.builders import (
    MILL,
    parse_feed_time,
    make_df,
    make_station_hours_df,
    make_station_hour,
)
from tests.checks import list_partition_files, collect_tuples

PARTITIONED_TABLE = Table("test/dated", inputs.STATION_HOURS.columns, "idx_record_ts")
APPEND_ONLY_TABLE = Table(
    "test/log", inputs.STATION_HOURS.columns, "idx_record_ts", append_only=True
)


def make_daily_df(spark, values_by_day: dict[int, int]):
    rows = [
        make_station_hour(f"2024-03-0{day}", MILL, value)
        for day, value in values_by_day.items()
    ]
    return make_station_hours_df(spark, rows)


def make_march_dates(*days: int) -> list[date]:
    return [date(2024, 3, day) for day in days]


def values(warehouse, table, dates=None) -> list[int]:
    return sorted(
        value for (value,) in collect_tuples(warehouse.read(table, dates), "pm25_avg")
    )


def test_missing_table_reads_as_empty(warehouse):
    assert not warehouse.has(PARTITIONED_TABLE)
    assert warehouse.read(PARTITIONED_TABLE).dtypes == list(
        PARTITIONED_TABLE.columns.items()
    )
    assert (
        values(warehouse, PARTITIONED_TABLE)
        == values(warehouse, PARTITIONED_TABLE, make_march_dates(1))
        == []
    )


def test_partition_overwrite_can_clear_a_date_and_preserves_other_dates(
    spark, warehouse
):
    warehouse.replace(PARTITIONED_TABLE, make_daily_df(spark, {1: 10, 2: 20, 3: 30}))
    files_before = list_partition_files(warehouse, PARTITIONED_TABLE, "2024-03-01")
    warehouse.replace(
        PARTITIONED_TABLE,
        make_daily_df(spark, {3: 31, 4: 41}),
        make_march_dates(2, 3, 4, 5),
    )
    assert values(warehouse, PARTITIONED_TABLE) == [10, 31, 41]
    assert values(warehouse, PARTITIONED_TABLE, make_march_dates(2, 4, 9)) == [41]
    assert (
        list_partition_files(warehouse, PARTITIONED_TABLE, "2024-03-01") == files_before
    )


def test_full_overwrite_drops_old_partitions_even_in_dynamic_mode(
    spark, warehouse, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    warehouse.replace(PARTITIONED_TABLE, make_daily_df(spark, {1: 10}))
    warehouse.replace(PARTITIONED_TABLE, make_daily_df(spark, {2: 20}))
    assert values(warehouse, PARTITIONED_TABLE) == [20]


def test_append_with_batch_id_is_idempotent(spark, warehouse):
    for value, batch_id in [(10, 0), (20, 1), (20, 1), (30, None), (30, None)]:
        warehouse.append(APPEND_ONLY_TABLE, make_daily_df(spark, {1: value}), batch_id)
    assert (
        values(warehouse, APPEND_ONLY_TABLE)
        == values(warehouse, APPEND_ONLY_TABLE, make_march_dates(1))
        == [10, 20, 30, 30]
    )


def test_update_recovers_from_failed_swap_without_data_loss(spark, warehouse):
    def increment_pm25(amount):
        return lambda df: df.withColumn("pm25_avg", col("pm25_avg") + amount)

    def delete_old_files_and_fail(*_):
        for path in list_partition_files(warehouse, PARTITIONED_TABLE, "2024-03-01"):
            path.unlink()
        raise RuntimeError("stopped by the test")

    warehouse.replace(PARTITIONED_TABLE, make_daily_df(spark, {1: 10, 2: 20}))
    with mock.patch.object(Warehouse, "_overwrite", delete_old_files_and_fail):
        with pytest.raises(RuntimeError):
            warehouse.update(PARTITIONED_TABLE, increment_pm25(1), make_march_dates(1))
    warehouse.update(PARTITIONED_TABLE, increment_pm25(5), make_march_dates(2))
    assert values(warehouse, PARTITIONED_TABLE) == [11, 25]


def test_documents_are_stored_in_row_groups_that_fit_in_memory(spark, warehouse):
    rows = [
        {"id": n, "idx_record_ts": parse_feed_time("2024-03-01"), "json_data": "{}"}
        for n in range(200)
    ]
    warehouse.append(RAW, make_df(spark, RAW.columns, rows).coalesce(1))
    (path,) = list_partition_files(warehouse, RAW, "2024-03-01")
    assert pq.read_metadata(path).row_group(0).num_rows <= 32


def test_checkpoint_rows_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(scratch.get_checkpoint_dir(spark).removeprefix("file:"))
    files_before = set(checkpoint_dir.glob("*/*"))
    checkpointed_df = scratch.checkpoint_rows(spark.range(3))
    assert set(checkpoint_dir.glob("*/*")) - files_before
    assert checkpointed_df.count() == 3


def test_workspace_cleans_up_only_its_own_tables_even_after_error(spark):
    def first_file_exists(files: list[str]) -> bool:
        return Path(files[0].removeprefix("file:")).exists()

    with pytest.raises(KeyError), scratch.Workspace(spark) as workspace:
        first_df = workspace.table(spark.range(3))
        second_df = workspace.table(spark.range(4))
        result_df = scratch.materialize_as_parquet(second_df)
        workspace.drop(first_df)
        assert not first_file_exists(first_df.inputFiles()) and first_file_exists(
            second_df.inputFiles()
        )
        workspace.drop(result_df)
    assert not first_file_exists(second_df.inputFiles())
    assert result_df.count() == 4


def make_session_without_checkpoint_dir(master: str, configured_dir: str | None):
    session = mock.Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = configured_dir
    return session


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_session_without_checkpoint_dir(master, None))

    session = make_session_without_checkpoint_dir(master, "hdfs:///scratch")
    scratch.get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")
