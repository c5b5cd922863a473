"""Builders for small test inputs. All names, places and readings are synthetic."""

import gzip
import json
import os
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from smogmill.schema import POLLUTANTS, TIME, VALUES, Columns, ddl
from smogmill.sources import inputs

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,7)": pa.decimal128(12, 7),
}

ABSENT = object()


class Place(NamedTuple):
    state: str | None = "North"
    city: str | None = "Alder"
    station: str | None = "Mill Road"
    latitude: str | None = "28.68"
    longitude: str | None = "77.08"
    country: str | None = "India"


MILL = Place()
AIRPORT = Place(station="Airport (T3)", latitude="28.56", longitude="77.12")
PALACE = Place("East_Coast", "Birch", "Governor's Road", "16.52", "80.52")


def parse_feed_time(text: str) -> datetime:
    """Parse an ISO timestamp in the feed's local time."""
    return datetime.fromisoformat(text)


def parse_utc_time(text: str) -> datetime:
    """Parse an ISO timestamp as a timezone-aware UTC datetime."""
    return parse_feed_time(text).replace(tzinfo=UTC)


def make_values_for_aqi(aqi: int) -> tuple[int, ...]:
    """Return seven pollutant values in which PM2.5 determines the given AQI."""
    return (aqi, 0, 1, 1, 0, 0, 0)


def make_location(place: Place) -> dict:
    """Return the six location columns for a place."""
    row = place._asdict()
    return row | {
        name: row[name] and Decimal(row[name]) for name in ("latitude", "longitude")
    }


def make_station_hour(
    time: str | datetime, place: Place = MILL, values=50, **extra_columns
) -> dict:
    """Build a station-hour row; `values` is either seven pollutant values or a single AQI."""
    values = make_values_for_aqi(values) if isinstance(values, int) else values
    time = parse_feed_time(time) if isinstance(time, str) else time
    return (
        {TIME: time} | make_location(place) | dict(zip(VALUES, values)) | extra_columns
    )


def make_arrow_table(columns: Columns, rows: list) -> pa.Table:
    """Build an Arrow table with the given schema from dict or tuple rows."""
    schema = pa.schema(
        {name: ARROW_TYPES[sql_type] for name, sql_type in columns.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, columns: Columns, rows: list) -> DataFrame:
    """Build a DataFrame with the given schema from dict or tuple rows."""
    return spark.createDataFrame(make_arrow_table(columns, rows), ddl(columns))


def make_station_hours_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(spark, inputs.STATION_HOURS.columns, rows)


def write_input(
    folder: Path, table: inputs.InputTable, rows: list, part: int | None = None
) -> None:
    """Write rows to Parquet as an input table, or as one of its part files if `part` is set."""
    path = folder / f"{table.name}.parquet"
    if part is not None:
        path.mkdir(parents=True, exist_ok=True)
        path = path / f"part-{part}.parquet"
    pq.write_table(make_arrow_table(table.columns, rows), path)


def make_station_records(time: str, place: Place, values) -> list[dict]:
    """Build one station's records for a snapshot document, skipping `ABSENT` values."""
    values = make_values_for_aqi(values) if isinstance(values, int) else values
    common_fields = place._asdict() | {
        "last_update": parse_feed_time(time).strftime("%d-%m-%Y %H:%M:%S")
    }
    return [
        common_fields
        | {"pollutant_id": pollutant.feed_id}
        | dict.fromkeys(("pollutant_min", "pollutant_max", "pollutant_avg"), str(value))
        for pollutant, value in zip(POLLUTANTS, values)
        if value is not ABSENT
    ]


def make_document(time: str, values_by_place: dict) -> str:
    """Build a pretty-printed JSON snapshot document with the given values per place."""
    records = [
        r
        for place, values in values_by_place.items()
        for r in make_station_records(time, place, values)
    ]
    return json.dumps(
        {"version": "1.0", "total": len(records), "records": records}, indent=2
    )


def write_landing_file(
    root: Path, name: str, body: str | bytes, modified_at: str = "2024-03-01 12:00"
) -> None:
    """Write a landing file. Text is gzipped if the name ends in `.gz`; bytes are written as is."""
    if isinstance(body, str):
        body = gzip.compress(body.encode()) if name.endswith(".gz") else body.encode()
    path = root / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(body)
    os.utime(
        path, ns=(round(parse_utc_time(modified_at).timestamp() * 10**6) * 1000,) * 2
    )
