"""Tests for small-file compaction of the raw table."""

from datetime import date

import pytest

from smogmill.plans import rebuild
from smogmill.plans.compact import compact_raw
from smogmill.plans.load import load_landing
from smogmill.schema import TIME
from smogmill.sources import warehouse as warehouse_module
from smogmill.sources.tables import RAW
from tests.builders import (
    MILL,
    parse_feed_time,
    make_document,
    make_df,
    parse_utc_time,
    write_landing_file,
)
from tests.checks import collect_multiset, stopping_in_swap, list_partition_files

BODY = make_document("2024-03-01 10:00", {MILL: 50})
LOADS = [
    (1, "10:00"),
    (1, "10:29:59"),
    (1, "10:30"),
    (1, "11:00"),
    (1, None),
    (2, "10:00"),
]


@pytest.fixture
def raw(spark, warehouse):
    """Raw rows written as four load batches in the first date partition and one in the second."""
    rows = [
        {"id": row_id, TIME: parse_feed_time(f"2024-03-0{day}"), "json_data": BODY}
        | {"_copy_data_ts": load_time and parse_utc_time(f"2024-03-03 {load_time}")}
        for row_id, (day, load_time) in enumerate(LOADS)
    ]
    rebuild.import_raw_in_batches(warehouse, rows := make_df(spark, RAW.columns, rows))
    return rows


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(
    warehouse, raw
):
    already_compact_files = list_partition_files(warehouse, RAW, "2024-03-02")
    assert len(list_partition_files(warehouse, RAW, "2024-03-01")) == 4
    assert compact_raw(warehouse) == {date(2024, 3, 1)}
    (compacted_file,) = list_partition_files(warehouse, RAW, "2024-03-01")
    assert compact_raw(warehouse) == set()
    assert list_partition_files(warehouse, RAW, "2024-03-01") == {compacted_file}
    assert list_partition_files(warehouse, RAW, "2024-03-02") == already_compact_files
    assert collect_multiset(warehouse.read(RAW)) == collect_multiset(raw)


def test_large_partition_is_split_into_multiple_files(
    warehouse, raw, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(warehouse_module, "DOCUMENT_BYTES_PER_FILE", 2 * len(BODY))
    compact_raw(warehouse)
    assert len(list_partition_files(warehouse, RAW, "2024-03-01")) in (2, 3)


def test_load_after_interrupted_compaction_does_not_lose_or_duplicate_rows(
    warehouse, raw, landing_root
):
    with stopping_in_swap(list_partition_files(warehouse, RAW, "2024-03-01")):
        compact_raw(warehouse)
    write_landing_file(landing_root, "late.json", BODY)
    load_landing(warehouse, str(landing_root), abort_folder=True)
    assert compact_raw(warehouse) == {date(2024, 3, 1)}
    assert collect_multiset(warehouse.read(RAW), "id") == {
        (row_id,): 1 for row_id in range(7)
    }
