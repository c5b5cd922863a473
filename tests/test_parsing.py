"""Tests for parsing feed numbers, timestamps and JSON documents. Malformed inputs are synthetic."""

import pytest
from pyspark.sql.functions import col, transform

from smogmill.functions import clock, documents, numbers
from tests.builders import parse_feed_time, make_df, parse_utc_time
from tests.checks import collect_tuples


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "lenient"])
def ansi_mode(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


def apply_to_texts(spark, function, texts) -> dict:
    df = make_df(spark, {"text": "string"}, [(text,) for text in texts])
    return dict(collect_tuples(df, "text", function(col("text"))))


def test_parses_reading_values(spark):
    expected = {
        None: 0,
        "NA": 0,
        "007": 7,
        "12.5": 13,
        "13.5": 14,
        "-12.5": -13,
        "-0.4": 0,
    }
    expected |= {"0." + "4" + "9" * 60: 0, "999999999.5": 1_000_000_000}
    expected |= dict.fromkeys(
        ["", "na", "NA ", " 5", "5\n", "12,5", "४२", "1e3", "+4", "1" * 10]
    )
    assert apply_to_texts(spark, numbers.reading_value, expected) == expected


def test_whole_number_accepts_only_64_bit_integers(spark):
    expected = {str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63), "012": 12}
    expected |= dict.fromkeys([str(2**63), "1.0", " 1", "", "many", None])
    assert apply_to_texts(spark, numbers.whole_number, expected) == expected


def test_parse_feed_time_accepts_only_valid_day_first_timestamps(spark):
    expected = {
        "01-03-2024 10:00:00": parse_feed_time("2024-03-01 10:00"),
        "1-3-2024 0:0:7": parse_feed_time("2024-03-01 00:00:07"),
        "29-02-2024 23:59:59": parse_feed_time("2024-02-29 23:59:59"),
        "10-03-2024 02:30:00": parse_feed_time("2024-03-10 02:30"),
    }
    invalid = ["29-02-2023 10:00:00", "01-13-2024 10:00:00", "01-03-2024 24:00:00"]
    invalid += ["01-03-2024 10:00:60", "01-03-0000 10:00:00", "01-03-24 10:00:00"]
    invalid += [
        "2024-03-01 10:00:00",
        "01-03-2024 10:00",
        "01-03-2024 10:00:00\n",
        "",
        None,
    ]
    expected |= dict.fromkeys(invalid)
    assert apply_to_texts(spark, clock.parse_feed_time, expected) == expected


@pytest.mark.parametrize(
    "time", ["2024-03-10 02:30:00.000001", "1969-12-31 23:59:59.5"]
)
def test_timestamp_arithmetic_ignores_session_time_zone(spark, time):
    df = make_df(spark, {"time": "timestamp_ntz"}, [(parse_feed_time(time),)])
    actual = collect_tuples(
        df, clock.hour_start(clock.hour_number("time")), clock.epoch_micros("time")
    )
    micros = (parse_feed_time(time) - parse_feed_time("1970-01-01")) // parse_feed_time(
        time
    ).resolution
    assert actual == [(parse_feed_time(time[:13]), micros)]


def test_to_local_time_handles_dst_overlap_in_session_time_zone(spark):
    dst_overlap_rows = [
        (parse_utc_time("2024-11-03 05:30"),),
        (parse_utc_time("2024-11-03 06:30"),),
    ]
    df = make_df(spark, {"moment": "timestamp"}, dst_overlap_rows)
    actual = collect_tuples(df, clock.to_local_time("moment", "Asia/Kolkata"))
    assert actual == [
        (parse_feed_time("2024-11-03 11:00"),),
        (parse_feed_time("2024-11-03 12:00"),),
    ]


def test_well_formed_document_is_exactly_one_json_value(spark):
    expected = dict.fromkeys(["{}", ' {"a": [1]}\n', "[]", "null", "0", '"x"'], True)
    expected['{"a": 1, "a": 2}'] = True
    malformed = [
        "",
        " ",
        "{",
        "{} x",
        "{}{}",
        "{}, 1",
        "{}]",
        "{}, 1]",
        "{'a': 1}",
        "NaN",
        "01",
        None,
    ]
    malformed += ['{"a": [1,]}', '{"a": 1, "a": 2} x', '{"a": {"b": tru}}']
    expected |= dict.fromkeys(malformed, False)
    actual = apply_to_texts(spark, documents.is_well_formed, expected)
    assert actual == expected


def test_json_number_literals_are_preserved(spark):
    texts = ["12.50", "100.0", "0.0005", "1e3", "-7", "12345678.123456789012"]
    expected = {
        f'{{"records": [{{"value" : {text}}}{suffix}]}}': text
        for text in texts
        for suffix in ("", ", 5")
    }
    actual = apply_to_texts(
        spark,
        lambda text: documents.parse_records(text, ["value"])[0]["value"],
        expected,
    )
    assert actual == expected


def test_strings_resembling_json_fields_are_preserved(spark):
    expected = {
        r'{"n": 1.5, "records": [{"value": "\"a\": 1.5, b: 2"}]}': '"a": 1.5, b: 2'
    }
    actual = apply_to_texts(
        spark,
        lambda text: documents.parse_records(text, ["value"])[0]["value"],
        expected,
    )
    assert actual == expected


def test_non_object_records_keep_their_array_position(spark):
    expected = {
        '{"records": [{"value": "a"}, 5, null, [1], {"Value": "b"}]}': [
            "a",
            *[None] * 4,
        ],
        '{"records": []}': [],
        '{"records": {"value": "a"}}': None,
        '{"records": [{"value": "a"}, {"val': None,
    }
    actual = apply_to_texts(
        spark, lambda text: documents.parse_records(text, ["value"])["value"], expected
    )
    assert actual == expected


def test_duplicate_keys_resolve_to_last_value(spark):
    expected = {
        '{"records": [{"value": "a", "value": "b"}]}': ["b"],
        '{"records": [{"value": "a", "value": null}]}': [None],
        r'{"records": [{"value": "a", "value": "b"}, "{\"value\": 1}"]}': ["b", None],
        '{"records": 5, "records": [{"value": "a"}]}': ["a"],
        '{"records": [{"value": "a"}], "records": 5}': None,
    }
    actual = apply_to_texts(
        spark, lambda text: documents.parse_records(text, ["value"])["value"], expected
    )
    assert actual == expected


def test_field_types_are_inferred_from_last_value(spark):
    record = r'{"a": 1, "a": "1", "b\"": -1.5, "c": "true", "d": false, "": null, "f": [], "g": {}}'
    text = rf'{{"records": [{record}, "{{\"h\": 1}}"]}}'
    actual = apply_to_texts(
        spark,
        lambda doc: transform(
            documents.extract_type_tagged_records(doc), documents.field_types
        ),
        [text],
    )
    fields, string_record_fields = actual[text]
    assert string_record_fields is None
    assert sorted(tuple(field.values()) for field in fields) == [
        *(("", "null"), ("a", "string"), ('b"', "number"), ("c", "string")),
        *(("d", "boolean"), ("f", "array"), ("g", "object")),
    ]
