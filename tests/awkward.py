"""Generate small, random synthetic tables with many ties, boundary cases and corrupt values.

Values are drawn from short lists so that events share timestamps or fall exactly on midnight, a
window boundary or a threshold, and so that amounts break even.
"""

import csv
import io
import json
from datetime import UTC, date, datetime, timedelta, timezone
from math import inf, nan
from random import Random

from kerbside.operators.expenses import CLAIM_COLUMNS
from kerbside.sources.rules import DEFAULT_RULES
from tests.builders import (
    at,
    claim,
    make_log_line,
    message,
    make_reading,
    rule,
    sample,
    text_line,
)

FLEET = ["V1", "V2", "V3", "v1", "Vé", 'V,"4"']
SHARED_TRACKER_ID = "V0"

_MICROSECOND_IN_MINUTES = 1 / 60e6
_STEP_MINUTES = [
    0,
    0,
    _MICROSECOND_IN_MINUTES,
    1,
    4,
    5,
    5,
    5,
    10,
    20,
    20,
    20 + _MICROSECOND_IN_MINUTES,
    20 - _MICROSECOND_IN_MINUTES,
    60,
    90,
    180,
]
_AMOUNTS = [
    0.0,
    0.0,
    0.1,
    0.2,
    0.3,
    0.9,
    1.0,
    2.675,
    9.0,
    10.0,
    10.005,
    0.1234567,
    45.5,
]
_BAD_NUMBERS = [None, nan, inf, -inf, -1.0, -0.0]
_BAD_TIMES = [
    None,
    "",
    "soon",
    "2026-03-01",
    "2026-03-01T08:30",
    "2026-02-30T08:30:00+00:00",
]

_READING_FAULTS = {
    "vehicle_id": [None, "", "  ", " V1 ", "\tV1", "V" * 500],
    "driver_id": [None, "", " ", " D1", "unknown"],
    "trip_id": [None, "", " ", "T-shared", "t-shared"],
    "status": [None, "", "towed", " IDLE ", "On_Trip", "idle\n"],
    "lat": [None, nan, 90.0, -90.0, 90.0001, 0.0],
    "lon": [None, inf, 180.0, -180.0, -180.5, 0.0],
    "speed": _BAD_NUMBERS,
    "fare": _BAD_NUMBERS,
    "event_time": [*_BAD_TIMES, "2019-04-07T00:00:00Z", "1970-01-01T00:00:00+05:30"],
}

_CLAIM_FAULTS = {
    "expense_id": [None, ""],
    "vehicle_id": [None, "", " V1", "V9"],
    "fuel_cost": _BAD_NUMBERS,
    "maintenance_cost": _BAD_NUMBERS,
    "distance_covered": _BAD_NUMBERS,
    "service_flag": [None, "", "service_required", 'see "notes", page 2'],
    "expense_date": [
        None,
        "",
        "2026-02-30",
        "2026-3-1",
        " 2026-03-01 ",
        "2026-03-01T00:00:00",
    ],
    "generated_at": _BAD_TIMES,
}

_LOG_FAULTS = {
    "ts": [*_BAD_TIMES, 17],
    "level": [None, "error", "FATAL", 3],
    "service": [None, "", "unknown"],
    "event": [None, "", 7],
    "method": [None, 1],
    "status": [None, "200", 200.5],
    "duration_ms": [None, "12", -1, [1]],
    "batch_id": [None, "1", 1.5],
    "table": [None, 5],
    "error": [None, "", {"code": 5}],
    "batch_duration_ms": [None, 0, "fast"],
}


def _inject_faults(
    rng: Random, row: dict, faults: dict[str, list], probability: float = 0.2
) -> dict:
    while rng.random() < probability:
        name = rng.choice(list(faults))
        row = row | {name: rng.choice(faults[name])}
    return row


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _reassign_message_ids(rng: Random, rows: list[dict]) -> list[dict]:
    base_ids = rng.sample(range(-len(rows), len(rows)), len(rows))
    return [
        row | {"message_id": n * 2**40} for row, n in zip(rows, base_ids, strict=True)
    ]


def _format_timestamp_randomly(rng: Random, timestamp: datetime) -> str:
    offset = timezone(timedelta(minutes=rng.choice([0, 0, 0, 330, -480])))
    naive_utc = timestamp.astimezone(UTC).replace(tzinfo=None)
    variants = [timestamp.astimezone(offset).isoformat()] * 4
    return rng.choice(
        [*variants, f"{naive_utc.isoformat()}Z", str(naive_utc), f" {naive_utc}Z "]
    )


def _generate_shift(
    rng: Random, vehicle: str, start: datetime, end: datetime
) -> list[dict]:
    rows = []
    timestamp = start
    status = "idle"
    trip = None
    while timestamp < end:
        if rng.random() < (0.15 if status == "idle" else 0.35):
            status = rng.choice(["idle", "enroute", "on_trip", "on_trip"])
            trip = None if status == "idle" else trip or f"T{rng.randrange(400)}"
        delay = timedelta(minutes=rng.choice([0, 0, 0, 0, 0, 1, 10, 15, 40, 1600, -3]))
        row = make_reading(
            received_at=timestamp + delay,
            vehicle_id=vehicle,
            driver_id=rng.choice(["D1", "D2", f"D{vehicle}"]),
            trip_id=trip,
            status=status,
            lat=rng.choice([6.9271, round(rng.uniform(6.87, 6.98), 4)]),
            lon=rng.choice([79.8612, round(rng.uniform(79.81, 79.91), 4)]),
            speed=float(rng.randrange(60)),
            fare=rng.choice(_AMOUNTS),
            event_time=_format_timestamp_randomly(rng, timestamp),
        )
        delivery_count = rng.choice([1] * 9 + [2])
        rows += [
            _inject_faults(rng, row, _READING_FAULTS) for _ in range(delivery_count)
        ]
        timestamp += timedelta(minutes=rng.choice(_STEP_MINUTES))
        if rng.random() < 0.2:
            timestamp = timestamp.replace(
                minute=timestamp.minute // 5 * 5, second=0, microsecond=0
            )
    return rows


def _generate_readings(rng: Random, start: str, end: str) -> list[dict]:
    trackers = FLEET + [SHARED_TRACKER_ID] * 3
    shifts = [_generate_shift(rng, vehicle, at(start), at(end)) for vehicle in trackers]
    parked_readings = [
        make_reading(
            str(at(end) + timedelta(minutes=minutes)), vehicle_id=vehicle, status=status
        )
        for vehicle, idle_minutes in {"P180": 180, "P181": 180.25, "P900": 900}.items()
        for minutes, status in ((-1000, "enroute"), (idle_minutes - 1000, "idle"))
    ]
    return _reassign_message_ids(rng, sum(shifts, parked_readings))


def _generate_claims(rng: Random, start_date: date, num_days: int) -> list[dict]:
    rows = []
    for day in (start_date + timedelta(days=n) for n in range(num_days)):
        for vehicle in [*FLEET, SHARED_TRACKER_ID, "P180"]:
            for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
                row = claim(
                    vehicle,
                    day,
                    expense_id=f"E{rng.randrange(300)}",
                    fuel_cost=rng.choice(_AMOUNTS),
                    maintenance_cost=rng.choice([*_AMOUNTS, 400.0, 400.0, 900.0]),
                    distance_covered=rng.choice([0.0, 12.5, 80.0, 300.0]),
                    service_flag=rng.choice(["OK", "OK", "SERVICE_REQUIRED"]),
                )
                row["received_at"] += timedelta(hours=rng.choice([0, 0, 0, 1, 30]))
                rows.append(_inject_faults(rng, row, _CLAIM_FAULTS))
    return _reassign_message_ids(rng, rows)


def _corrupt_json(rng: Random, text: str, numeric_field: str) -> str | None:
    if rng.random() < 0.85:
        return text
    payload = json.loads(text)
    changes = [
        {numeric_field: "1.5"},
        {numeric_field: {"a": [1]}},
        {numeric_field: True},
        {numeric_field: "NaN"},
        {numeric_field: 3},
    ]
    changes += [
        {"vehicle_id": 7},
        {"extra": {"vehicle_id": "V8"}},
        {"Vehicle_Id": "V8"},
    ]
    malformed = [
        None,
        "",
        "null",
        "ping",
        text[:-1],
        text[:30],
        f"[{text}]",
        text + " x",
        text + text,
    ]
    return rng.choice(
        [*malformed, f" {text}\n", *(json.dumps(payload | c) for c in changes)]
    )


def _generate_topic_messages(
    rng: Random, rows: list[dict], numeric_field: str
) -> list[dict]:
    messages, offsets = [], [0, 99_900, 2**40]
    for row in sorted(rows, key=lambda row: row["received_at"]):
        partition = rng.randrange(len(offsets))
        offsets[partition] += rng.choice([1] * 30 + [2, 7, 250_000])
        record = message(
            row, topic_partition=partition, topic_offset=offsets[partition]
        )
        messages.append(
            record
            | {"msg_value": _corrupt_json(rng, record["msg_value"], numeric_field)}
        )
    rng.shuffle(messages)
    return messages


def _generate_csv_lines(rng: Random, rows: list[dict]) -> list[dict]:
    header = ",".join(CLAIM_COLUMNS)
    files = {name: [header] for name in ("a/1.csv", "B/1.csv", "é/1.csv")} | {
        "headless.csv": []
    }
    for row in rows:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
            row[c] for c in CLAIM_COLUMNS
        )
        text = buffer.getvalue()
        malformed = [
            "",
            header,
            "total,3",
            f"{text},x",
            text.rpartition(",")[0],
            "a;b;1;2;3;OK;x;y",
        ]
        files[rng.choice(list(files))].append(rng.choice([text] * 20 + malformed))
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def _generate_log_lines(rng: Random) -> list[dict]:
    write_events = [
        f"postgres_{action}{suffix}"
        for action in ("write", "upsert")
        for suffix in ("", "_failed")
    ]
    events = ["http_request"] * 4 + [
        "query_progress",
        "streaming_job_started",
        *write_events,
    ]
    events += ["telemetry_batch_published"] * 3 + ["telemetry_batch_failed"]
    lines = []
    for _ in range(1200):
        timestamp = at("2026-03-04 00:01") - timedelta(
            seconds=30 * int(rng.expovariate(1 / 70))
        )
        fields = {
            "ts": _format_timestamp_randomly(rng, timestamp),
            "event": rng.choice(events),
            "level": rng.choice(["INFO", "WARNING", "ERROR"]),
            "method": rng.choice(["GET", "get"]),
            "path": rng.choice(["/a", "/ü", ""]),
            "status": rng.choice([200, 499, 500]),
            "duration_ms": rng.choice(
                [0, 5, 75.0, 100, 100.1, 1000.5, 2000, 2000.5, 1e5]
            ),
            "query": rng.choice(["events", "metrics", None]),
            "table": rng.choice(["events", "metrics"]),
            "batch_id": rng.randrange(8),
            "input_rows": rng.randrange(500),
            "batch_duration_ms": rng.choice([250, 12.5]),
            "watermark": rng.choice(
                [None, "none", _format_timestamp_randomly(rng, timestamp)]
            ),
            "error": rng.choice(['refused: "x"\r\n  at line 1', "\nlate", "plain"]),
            "context": rng.choice(
                [None, {}, {"event": "inner", "ts": None, "list": [1, "]}"]}]
            ),
        }
        text = make_log_line(**_inject_faults(rng, fields, _LOG_FAULTS))["line_text"]
        escaped = text.replace("ERROR", "\\u0045RROR").replace("http_", "\\u0068ttp_")
        edge_cases = [
            "",
            "starting up",
            text[:-1],
            f"\t{text} \r",
            f"{text} ok",
            f"[{text}]",
            escaped,
        ]
        text = rng.choice([text] * 40 + edge_cases)
        site = rng.choice(["north", "north", "south", ""])
        lines += [text_line(text, site) for _ in range(rng.choice([1] * 9 + [2]))]
    rng.shuffle(lines)
    return lines


def _generate_samples(rng: Random) -> list[dict]:
    series = [
        (m, s)
        for m in ("load", "limit", "api_requests_total")
        for s in ("", "a=1", "a=2")
    ]
    rows = []
    for site in ("north", "south"):
        offset_seconds = 1500.0
        values = dict.fromkeys(series, 20.0)
        while offset_seconds < 2200:
            offset_seconds += rng.choice([5] * 20 + [0.5, 8, 8.000001, 10])
            for metric, labels in rng.sample(series, rng.choice([9] * 9 + [3])):
                if rng.random() < 0.15:
                    values[metric, labels] = rng.choice(
                        [0, 0, 5, 10, 20, 40, nan, inf, -inf]
                    )
                value = values[metric, labels]
                rows.append(
                    sample(offset_seconds, value, metric, site=site, label_set=labels)
                )
    return _add_duplicates(rng, rows)


def _generate_rules() -> list[dict]:
    two_metric_options = {"other_metric": "limit", "hold_seconds": 5}
    return [
        *[
            rule(f"load {c}", comparator=c)
            for c in (">", ">=", "<", "<=", "==", "!=", "=")
        ],
        rule("at once", hold_seconds=0, label_filter="", severity=None),
        rule("slowly", hold_seconds=60, label_filter="a=1", other_metric="limit"),
        rule("share", rule_kind="percent", threshold=100.0, **two_metric_options),
        rule(
            "share of one",
            rule_kind="percent",
            label_filter="a=2",
            **two_metric_options,
        ),
        rule("share of itself", rule_kind="percent", other_metric="load"),
        rule("excess", rule_kind="difference", threshold=0.0, **two_metric_options),
        rule("half a rule", rule_kind="difference"),
        rule("unknown kind", rule_kind="ratio", **two_metric_options),
        rule("unknown metric", metric="heat"),
        *[default_rule._asdict() for default_rule in DEFAULT_RULES],
    ]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables for the queries' default report dates."""
    rng = Random(seed)
    archived = _generate_readings(rng, "2026-02-27 18:00", "2026-03-02 01:00")
    streamed = _generate_readings(rng, "2026-03-02 18:00", "2026-03-03 14:00")
    return {
        "telemetry_raw": _add_duplicates(rng, archived),
        "telemetry_topic": _generate_topic_messages(rng, streamed, "speed"),
        "expense_raw": _add_duplicates(
            rng, _generate_claims(rng, date(2026, 2, 20), 10)
        ),
        "expense_topic": _generate_topic_messages(
            rng, _generate_claims(rng, date(2026, 2, 28), 4), "fuel_cost"
        ),
        "expense_files": _generate_csv_lines(
            rng, _generate_claims(rng, date(2026, 2, 9), 7)
        ),
        "fleet_roster": [{"vehicle_id": vehicle} for vehicle in [*FLEET, "V7"]],
        "log_lines": _generate_log_lines(rng),
        "metric_samples": _generate_samples(rng),
        "alert_rules": _generate_rules(),
    }
