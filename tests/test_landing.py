"""Tests for writing, listing and reading landing files. Corrupt files are synthetic."""

import gzip
from datetime import date

import pytest
from pyspark.errors import PythonException

from smogmill.operators import ingest
from smogmill.plans import land
from smogmill.quality import feed
from smogmill.sources import inputs, landing, tables
from smogmill.streaming.files import ingest_raw
from tests.builders import (
    MILL,
    parse_feed_time,
    make_document,
    make_df,
    parse_utc_time,
    write_landing_file,
)
from tests.checks import collect_multiset, collect_tuples

BODY = make_document("2024-03-01 10:00", {MILL: 50})
NAME = "india/2024_03_02/air_quality_data_2024_03_02_00_00_05.json.gz"


def make_polls_df(spark, *responses):
    rows = [
        (poll_id, parse_utc_time(time), 200, body) for poll_id, time, body in responses
    ]
    return make_df(spark, inputs.POLL_RESPONSES.columns, rows)


def texts(spark, root, pattern="*"):
    return landing.with_body(landing.list_files(spark, str(root), pattern))


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_write_read_round_trip(spark, awkward_data, tmp_path, scheme):
    files = inputs.LANDING_FILES.read(spark, awkward_data)
    root = f"{scheme}{tmp_path}/zone ü/"
    assert landing.write_files(files, root) == files.count()
    assert collect_multiset(texts(spark, root), *files.columns) == collect_multiset(
        files
    )


def test_preserves_modification_times_when_store_cannot_set_them(
    spark, warehouse, landing_root, monkeypatch
):
    monkeypatch.setattr(landing, "_is_mounted", lambda uri: False)
    modified = parse_utc_time("2024-03-01 18:30")
    files = make_df(spark, inputs.LANDING_FILES.columns, [(NAME, modified, BODY)])
    assert [landing.write_files(files, str(landing_root)) for _ in range(2)] == [1, 0]
    assert (landing_root / NAME).stat().st_mtime != modified.timestamp()
    assert collect_multiset(
        texts(spark, landing_root), *files.columns
    ) == collect_multiset(files)

    ingest_raw(
        landing.stream_files(spark, str(landing_root)), warehouse
    ).awaitTermination()
    assert collect_tuples(warehouse.read(tables.RAW), "_stg_file_load_ts") == [
        (modified,)
    ]


def test_rejects_path_traversal_in_file_name(spark, landing_root):
    files = make_df(
        spark, {"file_name": "string", "body": "string"}, [("../outside.json", "{}")]
    )
    with pytest.raises(PythonException, match="not a path below"):
        landing.write_files(files, str(landing_root))
    assert not (landing_root.parent / "outside.json").exists()


def test_inventory_reports_sizes_and_listing_filters_by_glob(spark, landing_root):
    for name, body in {
        "a/b.json.gz": BODY,
        "c.json": "é",
        "d.json": "",
        "a/.part": "x",
    }.items():
        write_landing_file(landing_root, name, body)
    columns = ("file_name", "content_bytes", "stored_bytes")
    write_landing_file(
        landing_root, f"a/.{'0' * 32}.part", "an unfinished write of the landing job"
    )
    assert sorted(
        collect_tuples(ingest.build_inventory(texts(spark, landing_root)), *columns)
    ) == [
        ("a/.part", 1, 1),
        ("a/b.json.gz", len(BODY), (landing_root / "a/b.json.gz").stat().st_size),
        ("c.json", 2, 2),
        ("d.json", 0, 0),
    ]
    assert collect_tuples(texts(spark, landing_root, "b.json*"), "file_name") == [
        ("a/b.json.gz",)
    ]


def test_corrupt_files_are_reported_without_failing_the_job(spark, landing_root):
    compressed = gzip.compress(BODY.encode())
    corrupt_files = {
        "cut.json.gz": compressed[:-20],
        "garbled.json.gz": compressed[:30] + b"\xff" * 30 + compressed[60:],
        "plain.json.gz": BODY.encode(),
        "latin.json": '{"a": "é"}'.encode("latin-1"),
        "empty.json.gz": b"",
    }
    for name, content in (corrupt_files | {"fine.json.gz": compressed}).items():
        write_landing_file(landing_root, name, content)
    problems = collect_tuples(
        ingest.scan_headers(texts(spark, landing_root)), "_stg_file_name", "problem"
    )
    assert dict(problems) == dict.fromkeys(corrupt_files, "not_json_object") | {
        "fine.json.gz": None
    }


def test_landing_keeps_earliest_poll_per_second_and_is_idempotent(spark, landing_root):
    polls = make_polls_df(
        spark, (1, "2024-03-01 18:30:05.9", "{}"), (2, "2024-03-01 18:30:05.1", BODY)
    )
    expected = [(NAME, date(2024, 3, 2), 2, 7)]
    assert collect_tuples(land.land_polls(polls, str(landing_root))) == expected
    assert gzip.decompress((landing_root / NAME).read_bytes()).decode() == BODY

    original_mtime = (landing_root / NAME).stat().st_mtime_ns
    assert collect_tuples(land.land_polls(polls, str(landing_root))) == expected
    assert (landing_root / NAME).stat().st_mtime_ns == original_mtime
    assert [path for path in landing_root.rglob("*") if path.is_file()] == [
        landing_root / NAME
    ]


def test_landing_does_not_overwrite_existing_file(spark, landing_root):
    write_landing_file(landing_root, NAME, BODY)
    manifest = land.land_polls(
        make_polls_df(spark, (1, "2024-03-01 18:30:05", "{}")), str(landing_root)
    )
    assert collect_tuples(manifest, "poll_id", "n_records") == [(None, 7)]


def test_unreadable_file_raises_landing_error(spark, landing_root):
    write_landing_file(landing_root, NAME, b"not gzip")
    with pytest.raises(land.LandingError, match=NAME):
        land.land_polls(
            make_polls_df(spark, (1, "2024-03-01 18:30:05", "{}")), str(landing_root)
        )


def test_landing_accepts_duplicate_json_keys_and_logs_rejected_polls(
    spark, landing_root, caplog
):
    polls = make_polls_df(
        spark, (1, "2024-03-01", '{"a": 1, "a": 2}'), (2, "2024-03-02", "{} x")
    )
    assert collect_tuples(land.land_polls(polls, str(landing_root)), "poll_id") == [
        (1,)
    ]
    assert "1 polls were rejected" in caplog.text


def test_arrival_summary_uses_only_file_names_and_modification_times(
    spark, landing_root
):
    for name, modified in {
        "a/air_quality_data_2024_03_02_00_00_05.json.gz": "2024-03-01 18:30:04.5",
        "a/air_quality_data_2024_03_02_00_59_59.json": "2024-03-01 18:00",
        "a/air_quality_data_2024_02_30_00_00_00.json": "2024-03-09",
        "_b/.air_quality_data_2024_03_02_00_00_05.json": "2024-03-08",
    }.items():
        write_landing_file(landing_root, name, b"", modified)
    assert sorted(
        collect_tuples(
            feed.summarize_arrivals(landing.list_files(spark, str(landing_root)))
        )
    ) == [
        ("_b", 1, 1, parse_utc_time("2024-03-08"), 0, None, None),
        (
            "a",
            3,
            1,
            parse_utc_time("2024-03-09"),
            1,
            parse_feed_time("2024-03-02 00:59:59"),
            -1,
        ),
    ]
