"""Small input tables with as many edge cases as fit. Everything in them is made up for the tests,
including the deliberately broken documents.

The times span the night of 2024-03-10, whose hour from 02:00 does not exist in the session's zone.
"""

import hashlib
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from smogmill.queries.lookups import DEFAULT_STATION
from smogmill.schema import LINEAGE, POLLUTANTS, TIME
from smogmill.sources import inputs
from tests.builders import Place, make_location, make_station_hour, write_input

START = datetime(2024, 3, 8, 18)
HOUR = timedelta(hours=1)

PLACES = [
    Place("North", "Alder", "Mill", "28.68", "77.08"),
    Place("North", "Alder", "Mill renamed", "28.68", "77.08"),
    Place("North", "Alder", "Mill renamed", "28.7", "77.31"),
    Place("North", "Alder", "mill ", "28.6800001", "77.0800003"),
    Place("North", "Alder", 'O\'Neil | "gate" \\', "28.41", "77.52"),
    Place("North", "Cedar", "Shared site", "28.68", "77.08"),
    Place("South West", "Alder", "Café", "-12.5", "-0.2500001"),
    Place("South West", "Alder", "Café", "-12.4999999", "0.25"),
    Place("South West", "Ａ", "Full width", "0", "0"),
    Place("South West", "\U0001f600", "Beyond the basic plane", "0", "0"),
    Place("South West", "", "", "0", "12"),
    Place("North", None, "No city", None, "12"),
    Place("North", "Alder", None, "12", None),
    Place(None, None, None, None, None, None),
    Place(None, "Alder", "No state", None, None),
    Place("Far", "Pole", "Near the pole", "89.93", "10", "Elsewhere"),
    Place("Far", "Line", "West of the date line", "5.01", "179.97", "Elsewhere"),
    Place("Far", "Line", "East of the date line", "5.03", "-180", "Elsewhere"),
    Place("Far", "Void", "Off the globe", "1234.5", "-9999.9999999", "Elsewhere"),
    *(
        Place("North", f"Town {number}", "Position unknown", None, None)
        for number in range(4)
    ),
]
FEED_PLACES = [
    *PLACES[:7],
    *PLACES[11:15],
    PLACES[6]._replace(state="South_West"),
    Place(DEFAULT_STATION[1], "Somewhere", DEFAULT_STATION[2], "20", "70"),
]

NUMERIC_STRINGS = [
    "9",
    "100",
    "12.5",
    "-12.5",
    "0.49999999999",
    "007",
    "5",
    "5.0",
    "240",
    "NA",
    None,
]
MALFORMED_NUMBERS = [
    "",
    "na",
    " 5",
    "5\n",
    "12,5",
    "٤٢",
    "1e3",
    "+4",
    ".5",
    "5.",
    "1234567890",
]
POLLUTANT_IDS = [*(pollutant.feed_id for pollutant in POLLUTANTS), "O3", "pm2.5", None]

_VALID_RECORDS_JSON = '"records": [{"last_update": "9-3-2024 1:2:3"}]'
EDGE_CASE_DOCUMENTS = [
    "",
    "null",
    "[1, 2]",
    '"text"',
    "<html>busy</html>",
    '{"version": "1", "total": 1, "records": [{"last_update": "09-03',
    f'{{"version": "1", "total": 1, {_VALID_RECORDS_JSON}}} trailing',
    f'{{"version": "1", "total": 1, {_VALID_RECORDS_JSON}}}, 2',
    f'{{"version": "1", "total": 1, {_VALID_RECORDS_JSON}}}]',
    f"{{'version': '1', \"total\": 1, {_VALID_RECORDS_JSON}}}",
    f'[{{"version": "1", "total": 1, {_VALID_RECORDS_JSON}}}]',
    '{"version": "1", "total": 1, "records": []}',
    '{"version": "1", "total": 1, "records": {"last_update": "09-03-2024 01:00:00"}}',
    '{"version": "1", "total": 1, "records": [null]}',
    '{"version": "1", "total": 1, "records": [{"last_update": "30-02-2024 01:00:00"}]}',
    '{"version": "1", "total": 1, "records": [{"last_update": "2024-03-09 01:00:00"}]}',
    f'{{"version": "1", "total": 1.0, {_VALID_RECORDS_JSON}}}',
    f'{{"version": "1", "total": true, {_VALID_RECORDS_JSON}}}',
    f'{{"version": "1", "total": 9223372036854775808, {_VALID_RECORDS_JSON}}}',
    f'{{"version": "1", "Total": 1, {_VALID_RECORDS_JSON}}}',
    f'{{"version": null, "total": 1, {_VALID_RECORDS_JSON}}}',
    f'\n {{"version": 2.0, "total": "-3", {_VALID_RECORDS_JSON}}}\n',
]


def write_tables(folder: Path, seed: int = 7) -> None:
    """Write all seven input tables."""
    dice = random.Random(seed)
    hours = station_hours(dice)
    raw = _generate_raw_snapshots(dice)
    write_input(folder, inputs.STATION_HOURS, hours)
    write_input(folder, inputs.SNAPSHOT_REVISIONS, _generate_revisions(dice))
    write_input(folder, inputs.DASHBOARD_REQUESTS, _generate_requests(dice, hours))
    write_input(folder, inputs.POLLUTANT_READINGS, generate_readings(dice))
    write_input(folder, inputs.RAW_SNAPSHOTS, raw)
    write_input(folder, inputs.LANDING_FILES, _generate_landing_files(dice, raw))
    write_input(folder, inputs.POLL_RESPONSES, _generate_poll_responses(dice))


def station_hours(dice: random.Random) -> list[dict]:
    times = [START + n * HOUR for n in range(66) if n not in (9, 40, 41)]
    times += [START + 32.5 * HOUR, START + 30 * HOUR - timedelta(microseconds=1)]
    times += [datetime(2024, 2, 29, 23, 59, 59), datetime(2024, 3, 1)]
    rows = []
    for place in PLACES:
        outage = START + dice.randrange(66) * HOUR
        outage_hours = dice.choice([2, 3, 6, 7, 30])
        for time in times:
            if not outage <= time < outage + outage_hours * HOUR:
                rows += [
                    _generate_station_hour(dice, time, place)
                    for _ in range(dice.choice([1] * 9 + [2]))
                ]
    rows += [
        make_station_hour(START, PLACES[0]._replace(station="Only once"), 999_999_999)
    ]
    rows += dice.sample(rows, 40)
    dice.shuffle(rows)
    return rows


def generate_readings(dice: random.Random) -> list[dict]:
    rows = []
    for time in (START, START + 5.5 * HOUR, START + 6 * HOUR, START + 32.5 * HOUR):
        for place in FEED_PLACES:
            for pollutant_id in dice.choices(POLLUTANT_IDS, k=dice.choice([1, 14, 14])):
                texts = {
                    f"pollutant_{part}": _generate_value_text(dice)
                    for part in ("min", "max", "avg")
                }
                row = {
                    "id": dice.choice([1, 2]),
                    TIME: time,
                    "pollutant_id": pollutant_id,
                }
                rows.append(
                    row
                    | make_location(place)
                    | texts
                    | _generate_lineage(dice, "a.json", "a")
                )
    rows += dice.sample(rows, 30)
    dice.shuffle(rows)
    return rows


def _generate_station_hour(
    dice: random.Random, time: datetime, place: Place, **more
) -> dict:
    values = [
        dice.choice([0, -3, 1, 50, 200, 201, dice.randrange(460)]) for _ in POLLUTANTS
    ]
    if place is PLACES[4]:
        values[0], values[3] = 77, 300 if time.day == 9 else 0
    return make_station_hour(time, place, values, **more)


def _generate_value_text(dice: random.Random) -> str | None:
    return dice.choice(MALFORMED_NUMBERS if dice.random() < 0.06 else NUMERIC_STRINGS)


def _generate_revisions(dice: random.Random) -> list[dict]:
    newcomers = [
        PLACES[0]._replace(station="Late name"),
        Place("New", "New", "New", "1", "2"),
    ]
    rows = []
    for time in (START, START + 2 * HOUR, START + 2.25 * HOUR, START + 200 * HOUR):
        for minutes in dice.sample(range(5), 2):
            delivered = datetime(2024, 11, 3, 5, 30, tzinfo=UTC) + timedelta(
                minutes=30 * minutes
            )
            places = (
                dice.sample(PLACES, 8)
                + newcomers
                + [Place(station=f"Delivery {minutes}")]
            )
            rows += [
                _generate_station_hour(dice, time, place, delivered_at=delivered)
                for place in places
            ]
    return rows + rows[:5]


def _generate_requests(dice: random.Random, hours: list[dict]) -> list[dict]:
    requests = []
    for number, row in enumerate(dice.choices(hours[:90], k=160)):
        moment = row[TIME] + timedelta(
            seconds=dice.choice([0, 0, 0, -0.5, 1.5, 4e5, -4e6])
        )
        request = {name: row[name] for name in ("state", "city", "station")}
        request |= {"measurement_date": moment.date(), "measurement_time": moment}
        if dice.random() < 0.15:
            request[dice.choice(list(request))] = None
        requests.append({"request_id": number} | request)
    return [*requests, requests[0] | {"request_id": -1, "station": "x' OR '1' = '1"}]


def _generate_lineage(dice: random.Random, name: str, body: str) -> dict:
    modified = datetime(2024, 3, 9, 23, tzinfo=UTC) + dice.randrange(3) * HOUR
    loaded = modified + timedelta(
        seconds=dice.choice([-0.5, 0, 1800, 1800.9, 1801, 9000])
    )
    values = (name, modified, hashlib.md5(body.encode()).hexdigest(), loaded)
    return {
        name: None if dice.random() < 0.1 else v for name, v in zip(LINEAGE, values)
    }


def _generate_document(dice: random.Random, time: datetime) -> str:
    stamp = f"{time.day}-{time.month}-{time.year} {time.hour}:{time.minute:02}:0"
    dirt = [
        {"latitude": "NA"},
        {"latitude": 12.5, "longitude": 0.0005},
        {"latitude": "-12.12345675"},
        {"longitude": "12345"},
        {"pollutant_avg": 100.0},
        {"pollutant_avg": 42, "Station": ["nested"], "extra": {"a": 1}, "flag": True},
        {"last_update": "1-1-2020 0:0:0"},
        {"last_update": None},
    ]
    records = []
    for place in dice.sample(FEED_PLACES, 6):
        for pollutant_id in dice.choices(POLLUTANT_IDS, k=10):
            record = place._asdict() | {
                "last_update": stamp,
                "pollutant_id": pollutant_id,
            }
            record |= {
                "pollutant_avg": _generate_value_text(dice),
                "pollutant_min": _generate_value_text(dice),
            }
            is_dirty = records and dice.random() < 0.2
            records.append(record | dice.choice(dirt) if is_dirty else record)
    records += dice.choice([[], [None], [5, "text", [1], {}, None]])
    return json.dumps(
        {"version": "1.0", "total": len(records), "records": records}, indent=1
    )


def _generate_raw_snapshots(dice: random.Random) -> list[dict]:
    times = [START + n * HOUR for n in (0, 0, 0, 1, 1.5, 5, 5, 12, 32.5, 32.5, 80, 80)]
    bodies = [_generate_document(dice, time) for time in times]
    times += [START + n * HOUR for n in (12, 13, 13)]
    bodies += ["{}", '{"records": [{"station": "cut', '{"records": 7}']
    return [
        {"id": 10 + 3 * number, TIME: time, "json_data": body, "record_count": 60}
        | {"json_version": dice.choice(["1.0", "2"])}
        | _generate_lineage(dice, f"old/{number // 2}.json.gz", body)
        for number, (time, body) in enumerate(zip(times, bodies))
    ]


def _generate_landing_files(dice: random.Random, raw: list[dict]) -> list[dict]:
    bodies = {
        f"old/{number}.json.gz": raw[2 * number]["json_data"] for number in range(3)
    }
    bodies["old/3.json.gz"] = _generate_document(dice, START + 5 * HOUR)
    names = [
        "root.json",
        "a b/x=1/ü%20+[1].json.gz",
        "deep/er/and/deeper/upper.GZ",
        "bad/ok.json",
    ]
    for name, hours in zip(names, (0, 32.5, 100, 100)):
        bodies[name] = _generate_document(dice, START + hours * HOUR)
    bodies["copy/root.json.gz"] = bodies["root.json"]
    bodies |= {
        f"bad/{number}.json": body for number, body in enumerate(EDGE_CASE_DOCUMENTS)
    }
    bodies |= {"deep/er/empty.json.gz": "", "deep/er/and/empty.json": ""}
    first = datetime(2024, 3, 9, 23, tzinfo=UTC)
    return [
        (name, first + dice.choice([-900, 0, 2, 5]) * HOUR, body)
        for name, body in bodies.items()
    ]


def _generate_poll_responses(dice: random.Random) -> list[dict]:
    # 18:30 UTC is midnight in India, and 21:00 UTC is 02:30 there.
    first = datetime(2024, 3, 9, 18, 29, 55, tzinfo=UTC)
    replies = [(200, body, seconds) for seconds, body in enumerate(EDGE_CASE_DOCUMENTS)]
    replies += [
        (200, _generate_document(dice, START), seconds)
        for seconds in (9005.9, 9005.1, 9005.1)
    ]
    replies += [(500, "{}", 9005), (None, None, 50), (200, None, 51), (200, "{", 9005)]
    return [
        {"poll_id": -number, "fetched_at": first + timedelta(seconds=seconds)}
        | {"status_code": status, "body": body}
        for number, (status, body, seconds) in enumerate(replies)
    ]
