"""Generate a full set of input tables with a high proportion of edge cases.

Timestamps fall on a ten-minute grid, plus or minus a microsecond, so they tie and hit window, gap
and range boundaries. Values fall on the rule thresholds. A third of the archive and of the topic
consists of duplicates of a single reading. All names and corrupted text are synthetic.
"""

import json
import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from barograph import schemas
from tests.builders import arrow_table

CITIES = [
    ("Ashby", "North", 10.0, 20.0, 60),
    ("Brill", "North", 10.0, 20.8, -570),
    ("Corve", "North", 10.0, 21.6, None),
    ("Dunmow", "North", 10.0, 20.0, 0),
    ("Eastmark", "Rim", -17.0, 179.9, 720),
    ("Westmark", "Rim", -17.1, -179.8, -720),
    ("Édge", "Rim", -17.0, 180.0, 720),
    ("北極", None, 89.9, 0.0, 0),
    ("Polehaven", None, 89.8, 180.0, 0),
    ("Nowhere", "North", 95.0, None, 0),
]
NAMES = [city[0] for city in CITIES] + ["Ashby"] * 4 + ["ASHBY", "Ashby ", "", None]
VALUES = {
    "temperature_c": [
        -10.1,
        -10.0,
        -5.0,
        0.0,
        21.3,
        38.6,
        39.0,
        40.0,
        40.1,
        45.0,
        45.1,
    ],
    "humidity": [0.0, 50.0, 62.5, 70.0, 95.0, 96.0, 98.0, 99.0],
    "pressure_mb": [
        969.9,
        970.0,
        980.0,
        994.9,
        995.0,
        1003.0,
        1013.2,
        1021.0,
        1040.0,
        1040.1,
    ],
    "wind_kph": [0.0, 12.5, 40.0, 40.1, 63.0],
}
EDGE_CASE_TEXTS = ['a\n"b"', "霧", " ", "", None]
CONDITIONS = [
    "Sunny",
    "CLEAR",
    "Rain and thunder",
    "windstorm",
    "Mist",
    *EDGE_CASE_TEXTS,
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"ping",
    b"[]",
    b"17",
    b"null",
    b"{}",
    b"\xff\xfe",
    b'{"timestamp": "20',
]
NOW = datetime(2024, 1, 31)


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    """Write all ten tables into ``folder``."""
    rng = Random(seed)
    archive = _make_archive(rng)
    recent = [row for row in archive if row["timestamp"] > NOW - timedelta(days=3)]
    tables = {
        "readings": (schemas.ARCHIVED_READING, _with_ids("reading_id", archive)),
        "weather_messages": (schemas.MESSAGE, _make_messages(rng, recent)),
        "weather_responses": (schemas.RESPONSE, _make_responses(rng, recent[::3])),
        "history_docs": (schemas.DOCUMENT, _make_documents(rng, archive[::3])),
        "measurements": (schemas.MEASUREMENT, _make_measurements(rng)),
        "sensors": (schemas.SENSOR, _make_sensors()),
        "cities": (schemas.CITY, CITIES),
        "watchlist": (
            schemas.WATCHLIST,
            [(name,) for name in [*NAMES[::2], None, "Unknown"]],
        ),
        "dashboard_views": (schemas.DASHBOARD_VIEW, _make_views(rng)),
        "alert_rules": (schemas.ALERT_RULE, _rules()),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(arrow_table(schema, rows), folder / f"{name}.parquet")


def _random_timestamp(rng: Random) -> datetime:
    """Return a timestamp within a few hours of a range cutoff or delivery boundary."""
    midnight = NOW - timedelta(days=rng.choice([0, 1, 2, 7, 30]))
    jitter = timedelta(microseconds=rng.choice([-1, 0, 0, 0, 1]))
    return midnight + timedelta(minutes=10 * rng.randint(-36, 24)) + jitter


def _random_reading(rng: Random) -> dict:
    metrics = {
        name: rng.choice([*values * 2, None, math.nan])
        for name, values in VALUES.items()
    }
    text_fields = {"location": rng.choice(NAMES), "condition": rng.choice(CONDITIONS)}
    return {"timestamp": _random_timestamp(rng), **text_fields, **metrics}


def _make_archive(rng: Random) -> list[dict]:
    rows = [_random_reading(rng) for _ in range(1500)]
    stuck_values = dict(
        zip(VALUES, (41.0, 50.0, 990.0, 41.0), strict=True), condition="Sunny"
    )
    for step in range(30):
        timestamp = NOW - timedelta(days=5, minutes=10 * step)
        rows.append({**stuck_values, "location": "Brill", "timestamp": timestamp})
    rows += [
        {**stuck_values, "location": "Ashby", "timestamp": NOW - timedelta(hours=23)}
    ] * 750
    rng.shuffle(rows)
    return rows


def _with_ids(id_column: str, rows: list[dict]) -> list[dict]:
    return [{id_column: row_id, **row} for row_id, row in enumerate(rows)]


def _random_timestamp_text(rng: Random, timestamp: datetime) -> str | None:
    utc_texts = [f"{timestamp.isoformat()}{zone}" for zone in ("", "Z", "+00:00")]
    offset_text = f"{timestamp + timedelta(hours=8)}+08:00"
    return rng.choice(
        [*utc_texts * 8, offset_text, "", "2024", "2024-02-30T00:00:00", None]
    )


def _make_messages(rng: Random, readings: list[dict]) -> list[dict]:
    rows = []
    for reading in readings + [_random_reading(rng) for _ in range(150)]:
        fields = {
            **reading,
            "timestamp": _random_timestamp_text(rng, reading["timestamp"]),
        }
        if rng.random() < 0.15:
            fields[rng.choice(list(VALUES))] = rng.choice(["31.5", "high", "", [1]])
        if rng.random() < 0.15:
            del fields[rng.choice(list(fields))]
            fields["relay"] = {"timestamp": "2024-01-30T00:00:00Z", "location": "Ashby"}
        value = json.dumps(fields, ensure_ascii=rng.random() < 0.5).encode()
        delay = timedelta(minutes=rng.choice([-5, 0, 0, 0, 0, 10, 20, 240]))
        rows.append(
            {
                "topic_partition": rng.choice([0, 0, 1]),
                "topic_offset": len(rows) // 2,
                "received_at": reading["timestamp"] + delay,
                "value": (
                    rng.choice(MALFORMED_PAYLOADS) if rng.random() < 0.04 else value
                ),
            }
        )
    return _with_ids("message_id", rows)


def _make_responses(rng: Random, readings: list[dict]) -> list[dict]:
    rows = []
    for reading in readings:
        current = {
            name.replace("temperature", "temp"): reading[name] for name in VALUES
        }
        current["condition"] = {"text": reading["condition"]}
        if rng.random() < 0.2:
            current[rng.choice(list(current))] = rng.choice(
                ["12", True, {"text": 5}, {}]
            )
        if rng.random() < 0.1:
            del current[rng.choice(list(current))]
        name = rng.choice([reading["location"]] * 12 + [5, "5", "true"])
        body = json.dumps({"location": {"name": name}, "current": current})
        rows.append(
            {
                "fetched_at": reading["timestamp"],
                "requested": (reading["location"] or "Corve").strip().title(),
                "status_code": rng.choice([200] * 6 + [203, 500, None]),
                "body": rng.choice([body] * 30 + [body[:-1], "<html>", "[]", "", None]),
            }
        )
    responses = _with_ids("response_id", rows)
    return responses + responses[::7]


def _make_documents(rng: Random, readings: list[dict]) -> list[dict]:
    def format_metric(value: float | None) -> str | None:
        if value is None:
            return None
        return rng.choice(
            [f"{value}"] * 20 + [f" {value} ", f"{value:+e}", "31,5", "12f", ""]
        )

    rows = []
    for index, reading in enumerate(readings):
        is_native = rng.random() < 0.5
        rows.append(
            {
                **reading,
                **{name: format_metric(reading[name]) for name in VALUES},
                "object_id": f"{index:024x}",
                "native_time": reading["timestamp"] if is_native else None,
                "timestamp": _random_timestamp_text(rng, _random_timestamp(rng)),
                "extra": rng.choice([None, '{"uv": 3}']),
            }
        )
    return rows


def _make_sensors() -> list[tuple]:
    return [
        ("t-1", "Ashby", "temperature", "celsius"),
        ("t-2", "Brill", "temperature", "celsius"),
        ("t-3", None, "temperature", None),
        ("h-1", "Ashby", "humidity", "percent"),
        ("", "Corve", None, "kph"),
    ]


def _make_measurements(rng: Random) -> list[tuple]:
    invalid_metric_units = [
        ("temperature", "fahrenheit"),
        ("Wind", "kph"),
        (None, None),
    ]
    metric_units = [*schemas.LONG_FORM.values(), *invalid_metric_units]
    rows = []
    for _ in range(900):
        sensor_id, location, *registered = rng.choice(_make_sensors())
        metric_type, unit = (
            registered if rng.random() < 0.7 else rng.choice(metric_units)
        )
        rows.append(
            (
                rng.choice([sensor_id] * 12 + ["stray", None]),
                rng.choice([_random_timestamp(rng)] * 20 + [None]),
                metric_type,
                rng.choice([*VALUES["temperature_c"], None, math.nan]),
                unit,
                location,
            )
        )
    return rows + rows[::5]


def _make_views(rng: Random) -> list[tuple]:
    return [
        (
            view_id,
            _random_timestamp(rng),
            rng.choice([rng.choices([*NAMES, "Unknown"], k=6)] * 8 + [[], None]),
            rng.choice(["1h", "24h", "7d", "30d"] * 3 + ["2h", "24H", None]),
            rng.choice([*VALUES, *VALUES, "", "Humidity", None]),
        )
        for view_id in range(150)
    ]


def _rules() -> list[tuple]:
    return [
        (1, "farm", 2, "temperature_c", "<", -5.0, "FROST"),
        (2, "farm", 2, "humidity", ">", 95.0, "MILDEW"),
        (3, "farm", None, "wind_kph", ">", 12.5, None),
        (4, "farm", 1, "temperature_c", "<", math.nan, "NEVER"),
        (5, "port", 1, "wind_kph", ">=", 40.0, "NEVER"),
        (6, "port", 1, "Wind_kph", ">", 40.0, "NEVER"),
        (7, "port", 3, "pressure_mb", "<", 995.0, "LOW"),
        (8, "port", 0, None, None, None, "NEVER"),
    ]
