"""Generate small test tables with many edge cases. All data is synthetic, including the malformed payloads.

Timestamps are coarse-grained with up to one microsecond of jitter, so ties and exact boundary values are common.
``seq`` is not in time order, IDs include the minimum and maximum 64-bit values, and the data spans midnight.
"""

import json
import random
from datetime import timedelta
from functools import cache

from tests.support import at

PATIENT_IDS = [1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 0, -3, 2**63 - 1, -(2**63)]

_GAP_SECONDS = [
    0,
    0,
    1,
    5,
    5,
    5,
    5,
    10,
    10,
    10,
    15,
    20,
    30,
    30,
    60,
    60,
    70,
    80,
    120,
    300,
    600,
]
_ZONES = [
    "Room 1",
    "room 1 ",
    "\tCafé 2",
    "CAFÉ 2",
    "Hall",
    "静養室",
    "Exit Gate",
    "EXIT GATE",
    " Exit Gate",
    "Exit B",
]
_MISSING_ZONES = [None, "", " ", "unknown"]
_MOVEMENTS = [
    "Seated",
    "Walking",
    "Fall Detected",
    "FALL DETECTED",
    "Fall Detected ",
    "recovered",
    "",
    None,
]
_HEART_RATES = [0, -1, 44, 45, 49, 50, 70, 70, 72, 90, 120, 121, 130, 131, 255]
_OXYGEN_LEVELS = [0, 84, 85, 88, 89, 89, 90, 91, 92, 96, 97, 97, 100, 127]
_INCIDENT_RULES = [
    "VITALS_OXYGEN_LOW",
    "VITALS_OXYGEN_LOW",
    "GEOFENCE_EXIT_GATE",
    "FALL_DETECTED",
]
_EVENTS = (
    ["INCIDENT_OPEN"] * 3
    + ["INCIDENT_RESOLVED"] * 2
    + ["INCIDENT_ESCALATED", "INCIDENT_HEARTBEAT", "x", None]
)
_SEVERITIES = [
    "CRITICAL",
    "CRITICAL",
    "severe_critical",
    "HIGH_RISK",
    "ELEVATED_RISK",
    "NORMAL",
    " CRITICAL",
]

_MALFORMED_PAYLOADS = [
    *(
        None,
        "",
        " \t\n",
        "radio reset",
        "12",
        "null",
        '"ready"',
        "[7]",
        "{}",
        "1,2",
        "[1",
        '{"patient_id": 1',
    ),
    "{'patient_id': 1, 'heart_rate': 70, 'oxygen_level': 80}",
    '{"patient_id": 1, "heart_rate": NaN, "oxygen_level": 80}',
    '{"patient_id": 1, "heart_rate": 70, "oxygen_level": 80,}',
    '{"patient_id": 1, "heart_rate": 70, "oxygen_level": 80} and more',
    '{"patient_id": 1, "heart_rate": 70, "oxygen_level": 80}]',
    '[{"patient_id": 1, "heart_rate": 70, "oxygen_level": 80}]',
    '{"PATIENT_ID": 1, "heart_rate": 70, "oxygen_level": 80, "a.b": {"patient_id": 1, "x": 1, "x": 2}}',
]
_EDGE_CASE_VALUES = [
    *(
        "null",
        "true",
        "false",
        "0",
        "1",
        "-1",
        "2.0",
        "89.9",
        "-0.5",
        "1e2",
        "2147483648",
        "9223372036854775808",
    ),
    *(
        '""',
        '" "',
        '"1"',
        '"+2"',
        '"007"',
        '"88.9"',
        '"97%"',
        '"true"',
        '"TRUE"',
        '"99999999999999999999.5"',
    ),
    *(
        '"[1]"',
        "[]",
        '[1, "é"]',
        '{"z": 1, "a": null}',
        '"2025-02-30T08:00:00Z"',
        '"2025-03-01 08:00:00"',
    ),
]


def _jittered_timestamp(rng: random.Random, second: int):
    return at(second) + timedelta(microseconds=rng.choice([0] * 8 + [1, -1]))


def _with_shuffled_seq(rng: random.Random, rows: list[dict]) -> list[dict]:
    return [
        {**row, "seq": seq}
        for seq, row in zip(rng.sample(range(-50, 10 * len(rows)), len(rows)), rows)
    ]


def _generate_readings(rng: random.Random, num_sessions: int) -> list[dict]:
    """Generate sessions whose values persist across readings, producing incidents, zone stays and flatlines."""
    choices = {
        "heart_rate": _HEART_RATES,
        "oxygen_level": _OXYGEN_LEVELS,
        "location_zone": _ZONES + _MISSING_ZONES,
        "movement_status": _MOVEMENTS,
        "dementia_flag": [True, False, None],
    }
    rows = []
    for _ in range(num_sessions):
        second, change_prob = rng.randrange(-4000, 2000, 10), rng.choice(
            [0.02, 0.1, 0.3]
        )
        state = {
            "patient_id": rng.choice(PATIENT_IDS),
            **{name: rng.choice(values) for name, values in choices.items()},
        }
        for _ in range(60):
            second += rng.choice(
                _GAP_SECONDS if change_prob > 0.05 else _GAP_SECONDS[:14]
            )
            state |= {
                name: rng.choice(values)
                for name, values in choices.items()
                if rng.random() < change_prob
            }
            delay = rng.choice([0] * 12 + [5, 10, 15, 20, 900, -30, -7200])
            row = {
                **state,
                "event_time": _jittered_timestamp(rng, second - delay),
                "ingest_ts": _jittered_timestamp(rng, second),
            }
            rows.append(row)
            while rng.random() < 0.1:
                row = {
                    **row,
                    "ingest_ts": row["ingest_ts"]
                    + timedelta(seconds=rng.choice([0, 400, 600, 600.000001])),
                }
                rows.append(row)
    return rows


def _generate_long_incident() -> list[dict]:
    base_row = {
        "patient_id": 9,
        "heart_rate": 80,
        "location_zone": "Hall",
        "movement_status": "Lying",
    }
    return [
        {
            **base_row,
            "oxygen_level": 84 if second == 5000 else 88,
            "event_time": at(second),
            "ingest_ts": at(second),
        }
        for second in range(-4200, 9000, 23)
    ]


def _generate_alerts(rng: random.Random, count: int) -> list[dict]:
    rows, second = [], -7200
    for index in range(count):
        second += rng.choice(_GAP_SECONDS[:16]) if index % 200 else 3 * 3600
        row = {
            "alert_id": f"{rng.randrange(16**6):06x}-{index}",
            "patient_id": rng.choice(PATIENT_IDS[:5] * 6 + PATIENT_IDS),
            "detected_at": _jittered_timestamp(rng, second),
            "priority": rng.choice(
                ["URGENT"] * 5 + ["WARNING", "urgent", "URGENT ", None]
            ),
            "rule": rng.choice(
                _INCIDENT_RULES * 3 + ["HEART_RATE_TREND_10S", "PATIENT_RECOVERED"]
            ),
            "severity": rng.choice(_SEVERITIES),
            "message": rng.choice(
                ["", 'said "help"\nback\\slash\r ', "émoji \U0001f691", f"note {index}"]
            ),
            "heart_rate": rng.choice(_HEART_RATES),
            "oxygen_level": rng.choice(_OXYGEN_LEVELS),
            "location_zone": rng.choice(_ZONES),
            "movement_status": "Seated",
            "dementia_flag": rng.random() < 0.5,
            "telemetry_timestamp": "clock unset",
        }
        if row["rule"] in _INCIDENT_RULES:
            row["incident_event_type"] = rng.choice(_EVENTS)
            row["incident_id"] = rng.choice(
                [f"a{second // 60}"] * 4 + [f"b{second // 700}"] * 3 + [None]
            )
            row["active_incident_count"] = rng.choice([0, 0, 1, 2, -1, None])
        elif row["rule"] == "HEART_RATE_TREND_10S":
            row |= {
                "avg_heart_rate": rng.uniform(30, 49),
                "window_start": at(second - 10),
                "window_end": at(second),
            }
        rows.append(row)
    long_incident_alerts = [
        {
            **rows[0],
            "alert_id": f"span-{hour}",
            "incident_id": incident_id,
            "detected_at": at(hour * 3600),
        }
        for incident_id, hours in {"hours long": (2, 9), "days long": (-60, 50)}.items()
        for hour in hours
    ]
    return rows + long_incident_alerts + rng.sample(rows, count // 10)


def _generate_payload(rng: random.Random, record: dict) -> str | None:
    """Serialize `record` as JSON with random missing, mistyped or duplicate fields, or return a malformed payload."""
    if rng.random() < 0.12:
        return rng.choice(_MALFORMED_PAYLOADS)
    fields = [
        (key, json.dumps(value, default=lambda ts: ts.isoformat()))
        for key, value in record.items()
    ]
    if rng.random() < 0.2:
        fields.pop(rng.randrange(len(fields)))
    while rng.random() < 0.4:
        fields.append((rng.choice(list(record)), rng.choice(_EDGE_CASE_VALUES)))
    return (
        rng.choice(["", "", "\n "])
        + "{"
        + ", ".join(f'"{key}": {value}' for key, value in fields)
        + "}"
    )


def _generate_raw_messages(rng: random.Random) -> list[dict]:
    messages = []
    for row in _generate_readings(rng, 16):
        record = {
            name: value
            for name, value in row.items()
            if name not in ("ingest_ts", "event_time")
        }
        payload = _generate_payload(rng, {**record, "timestamp": row["event_time"]})
        messages.append({"ingest_ts": row["ingest_ts"], "payload": payload})
    return _with_shuffled_seq(rng, messages)


def _generate_deliveries(rng: random.Random, alerts: list[dict]) -> list[dict]:
    deliveries = [
        {
            "raw_payload": _generate_payload(rng, alert),
            "source_queue": rng.choice(
                ["ward-urgent", "ward-warnings", "Night-WARNING-Desk", "", None]
            ),
            "ingest_ts": alert["detected_at"]
            + timedelta(microseconds=rng.randrange(-(10**6), 10**8)),
        }
        for alert in rng.choices(alerts, k=len(alerts))
    ]
    return _with_shuffled_seq(rng, deliveries)


def _generate_history(rng: random.Random, alerts: list[dict]) -> list[dict]:
    copied_columns = (
        "alert_id",
        "patient_id",
        "rule",
        "severity",
        "location_zone",
        "movement_status",
        "message",
    )
    return [
        {
            **{name: alert[name] for name in copied_columns},
            "telemetry_timestamp": "Unknown",
            "detected_at": rng.choice(
                [alert["detected_at"].isoformat()] * 5
                + ["soon", "2025-03-01T10:00:00+05:30"]
            ),
            "source_queue": "ward-archive",
            "archived_at": at(rng.randrange(0, 600, 60)),
            "raw_payload": _generate_payload(rng, alert) or "{",
            "parse_error": rng.random() < 0.1,
        }
        for alert in alerts
    ]


def _generate_status_records(rng: random.Random) -> list[dict]:
    raw_ids = [
        "1",
        "02",
        "002",
        "0",
        "11",
        "12",
        "13",
        "14",
        "-3",
        "4.0",
        "unknown",
        "٣",
        str(2**63),
        "0" * 30 + "15",
    ]
    keys = [f"patient_{raw_id}_status" for raw_id in raw_ids] + [
        "Patient_5_Status",
        "patient_6_status\n",
        "patient__status",
    ]
    field_names = [
        "status",
        "status",
        "last_rule",
        "last_message",
        "location_zone",
        "updated_at",
        "Status",
        None,
    ]
    field_values = [
        "CRITICAL",
        "WARNING",
        "not urgent",
        "warning, critical",
        "fine",
        "",
        None,
    ]
    return [
        {
            "status_key": key,
            "entries": [
                {"name": rng.choice(field_names), "content": rng.choice(field_values)}
                for _ in range(index % 5 * 3)
            ]
            + [None] * (index % 2),
        }
        for index, key in enumerate(keys)
    ]


def _generate_pin_commands(rng: random.Random, alerts: list[dict]) -> list[dict]:
    commands = [
        {
            "patient_id": rng.choice([alert["patient_id"]] * 5 + [13, 21, 77]),
            "pin_action": rng.choice(
                ["pin", "pin", "unpin", "unpin", "unpin", "PIN", "hold"]
            ),
            "ingest_ts": alert["detected_at"]
            + timedelta(seconds=rng.choice([0, 0, 5, 3600, 3600.000001, -20000])),
        }
        for alert in rng.sample(alerts, 120)
    ]
    commands = _with_shuffled_seq(rng, commands)
    return commands + rng.sample(commands, 10)


@cache
def generate_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    alerts = _generate_alerts(rng, 900)
    members = [
        "5",
        "+5",
        "007",
        "-3",
        " 4",
        "6\n",
        "2.0",
        "bed-8",
        "",
        "21",
        "22",
        str(2**63),
        str(-(2**63)),
    ]
    return {
        "telemetry": _with_shuffled_seq(
            rng, _generate_readings(rng, 45) + _generate_long_incident()
        ),
        "raw_telemetry": _generate_raw_messages(rng),
        "alerts": alerts,
        "station_messages": _generate_deliveries(rng, alerts[:600]),
        "archive_messages": _generate_deliveries(rng, alerts[:600]),
        "alert_history": _generate_history(rng, alerts[400:800]),
        "registry": [
            {
                "patient_id": patient_id,
                "patient_name": rng.choice(["Ida Example", " Zoë ", "", None]),
                "home_zone": rng.choice(_ZONES[:4] + _MISSING_ZONES[:2]),
                "dementia_flag": patient_id % 2 == 0,
                "baseline_heart_rate": rng.choice([50, 70]),
                "baseline_oxygen_level": rng.choice([93, 96]),
            }
            for patient_id in (1, 2, 3, 5, 8, 11, 30, 31, -3, 2**63 - 1)
        ],
        "status_records": _generate_status_records(rng),
        "pin_members": [{"member_text": member} for member in members],
        "pin_commands": _generate_pin_commands(rng, alerts),
    }
