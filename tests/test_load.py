"""Tests for loading landing files into the raw table. Corrupt files are synthetic."""

from datetime import UTC, datetime

import pytest

from smogmill.operators import cleaning
from smogmill.plans.load import LoadReport, load_landing
from smogmill.quality import feed
from smogmill.sources import landing, tables
from smogmill.streaming.files import ingest_raw
from tests.builders import MILL, make_document, write_landing_file
from tests.checks import collect_multiset, collect_tuples

BODY = make_document("2024-03-01 10:00", {MILL: 50})


def collect_raw_snapshots(warehouse, *columns):
    return collect_tuples(warehouse.read(tables.RAW).orderBy("id"), *columns)


def test_loads_full_documents_idempotently_with_increasing_ids(warehouse, landing_root):
    start_time = datetime.now(UTC)
    write_landing_file(landing_root, "day/a.json.gz", BODY, "2024-03-01 11:00")
    write_landing_file(landing_root, "day/b.json", BODY, "2024-03-01 10:30")
    assert load_landing(warehouse, str(landing_root), abort_folder=True) == LoadReport(
        2, 0, 0
    )
    first_load = collect_multiset(warehouse.read(tables.RAW))
    assert all(
        time >= start_time
        for (time,) in collect_raw_snapshots(warehouse, "_copy_data_ts")
    )

    assert load_landing(warehouse, str(landing_root), abort_folder=True) == LoadReport(
        0, 0, 0
    )
    assert collect_multiset(warehouse.read(tables.RAW)) == first_load

    corrected = make_document("2024-03-01 10:00", {MILL: 51})
    write_landing_file(landing_root, "day/b.json", corrected, "2024-03-01 10:30")
    load_landing(warehouse, str(landing_root), abort_folder=True)
    assert collect_raw_snapshots(warehouse, "id", "_stg_file_name", "json_data") == [
        (1, "day/b.json", BODY),
        (2, "day/a.json.gz", BODY),
        (3, "day/b.json", corrected),
    ]


def test_invalid_file_blocks_its_folder_until_fixed(warehouse, landing_root):
    write_landing_file(landing_root, "one/good.json", BODY)
    write_landing_file(landing_root, "one/cut.json", BODY[:-9])
    write_landing_file(landing_root, "one/below/good.json", BODY)
    assert load_landing(warehouse, str(landing_root), abort_folder=True) == LoadReport(
        1, 1, 1
    )
    assert load_landing(warehouse, str(landing_root), abort_folder=True) == LoadReport(
        0, 1, 1
    )
    assert collect_raw_snapshots(warehouse, "_stg_file_name") == [
        ("one/below/good.json",)
    ]
    invalid_files = collect_tuples(
        warehouse.read(tables.INVALID_FILES), "_stg_file_name", "problem"
    )
    assert invalid_files == [("one/cut.json", "not_json_object")]

    write_landing_file(landing_root, "one/cut.json", BODY)
    assert load_landing(warehouse, str(landing_root), abort_folder=True) == LoadReport(
        2, 0, 0
    )


def test_invalid_files_can_be_quarantined_individually(warehouse, landing_root):
    write_landing_file(landing_root, "good.json", BODY)
    write_landing_file(landing_root, "broken.json.gz", b"\x1f\x8b")
    for n_loaded in (1, 0):
        report = load_landing(warehouse, str(landing_root), abort_folder=False)
        assert report == LoadReport(n_loaded, 1, 0)
    assert collect_tuples(warehouse.read(tables.INVALID_FILES), "_stg_file_name") == [
        ("broken.json.gz",)
    ]


@pytest.mark.parametrize("streamed", [False, True], ids=["batch", "stream"])
def test_every_file_is_loaded_or_quarantined_regardless_of_name(
    warehouse, landing_root, streamed
):
    names = [
        "_late/c.json",
        "i/.e.json",
        "i/10:00:00.json",
        "i/_d.json",
        "i/a b%20[1]*.json.gz",
    ]
    for index, name in enumerate(reversed(names)):
        write_landing_file(
            landing_root, name, BODY, f"2024-03-01 12:00:00.{200 * index:06}"
        )
    write_landing_file(landing_root, "i/empty.json", "")
    if streamed:
        file_stream = landing.stream_files(warehouse.spark, str(landing_root))
        ingest_raw(file_stream, warehouse).awaitTermination()
    else:
        load_landing(warehouse, str(landing_root), abort_folder=False)

    assert collect_raw_snapshots(warehouse, "_stg_file_name") == [
        (name,) for name in reversed(names)
    ]
    assert collect_tuples(warehouse.read(tables.INVALID_FILES), "_stg_file_name") == [
        ("i/empty.json",)
    ]
    latest_files = cleaning.rank_latest_files(warehouse.read(tables.RAW))
    assert collect_tuples(latest_files, "_stg_file_name") == [("_late/c.json",)]


def test_incremental_load_reads_only_files_with_changed_metadata(
    warehouse, landing_root
):
    def load(trust_listing: bool) -> LoadReport:
        root = str(landing_root)
        return load_landing(
            warehouse, root, abort_folder=False, trust_listing=trust_listing
        )

    for name in ("disguised.json", "touched.json", "rewritten.json"):
        write_landing_file(landing_root, name, BODY)
    assert load(trust_listing=True) == LoadReport(3, 0, 0)

    write_landing_file(landing_root, "disguised.json", "x" * len(BODY))
    write_landing_file(landing_root, "touched.json", BODY, "2024-03-02")
    write_landing_file(landing_root, "rewritten.json", f"{BODY} ")
    write_landing_file(landing_root, "new.json", BODY)
    assert load(trust_listing=True) == LoadReport(2, 0, 0)
    assert load(trust_listing=True) == LoadReport(0, 0, 0)
    assert load(trust_listing=False) == LoadReport(0, 1, 0)


def test_document_with_duplicate_key_is_loaded_cleaned_and_profiled(
    warehouse, landing_root
):
    write_landing_file(
        landing_root, "a.json", BODY.replace('"city"', '"city": 5, "city"', 1)
    )
    assert load_landing(warehouse, str(landing_root), abort_folder=True) == LoadReport(
        1, 0, 0
    )
    raw = warehouse.read(tables.RAW)
    assert collect_multiset(cleaning.current_records(raw), "city") == {(MILL.city,): 7}
    city_field_types = feed.detect_schema_drift(raw).where("field_name = 'city'")
    assert collect_tuples(city_field_types, "json_type", "n_records") == [("string", 7)]
