"""Test incident detection, trend alerts, JSON payloads and backfill against hand-computed results."""

import json
from datetime import date, datetime

import pytest

from tests import awkward
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    with_seq,
    make_reading,
    collect_rows,
)
from wardlight.alerting import detection
from wardlight.alerting.incidents import IncidentTracker
from wardlight.alerting.records import event_order
from wardlight.plans.detection import alert_payload_export

DRIFT, RECOVERY, RULE_ORDER = 1, 2, 3
HEART_RATES_BY_PATIENT = {
    10: [50],
    11: [120],
    12: [40, 140],
    13: [49, 50],
    14: [45],
    15: [130],
    16: [130, 131],
    17: [44, 44, 44, 45],
}
DAY = 86400


@pytest.fixture(scope="module")
def alerts(spark):
    oxygen = {0: 90, 1: 89, 30: 85, 61: 84, 120: 88, 130: 88, 181: 88, 400: 88, 401: 90}
    geofence_fields = {"location_zone": "Exit Gate", "dementia_flag": True}
    readings = [
        *(
            make_reading(
                t,
                DRIFT,
                oxygen_level=oxygen[t],
                location_zone="Garden" if t > 60 else "\troom 1 ",
            )
            for t in oxygen
        ),
        make_reading(
            0,
            RECOVERY,
            oxygen_level=86,
            movement_status="Fall Detected",
            **geofence_fields
        ),
        make_reading(
            1, RECOVERY, oxygen_level=80, movement_status="recovered", **geofence_fields
        ),
        make_reading(2, RECOVERY, movement_status="Recovered"),
        make_reading(3, RECOVERY, oxygen_level=80, location_zone=None),
        make_reading(0, RULE_ORDER, oxygen_level=88),
        make_reading(1, RULE_ORDER, location_zone="EXIT GATE", dementia_flag=None),
        make_reading(2, RULE_ORDER, **geofence_fields),
        make_reading(3, RULE_ORDER, oxygen_level=88, location_zone=" Exit Gate"),
        *(
            make_reading(t, patient, heart_rate=bpm)
            for patient in HEART_RATES_BY_PATIENT
            for t, bpm in enumerate(HEART_RATES_BY_PATIENT[patient])
        ),
        make_reading(9.999999, 18, heart_rate=40),
        make_reading(10, 18, heart_rate=140),
    ]
    alerts_df = detection.all_alerts(make_df(spark, "telemetry", with_seq(readings)))
    return alerts_df.orderBy("seq", event_order()).toArrow().to_pylist()


def get_patient_events(alerts, patient_id):
    return [
        (
            (alert["detected_at"] - at(0)).seconds,
            alert["rule"].split("_")[0],
            alert["incident_event_type"].removeprefix("INCIDENT_"),
            alert["severity"],
            alert["active_incident_count"],
        )
        for alert in alerts
        if alert["patient_id"] == patient_id
    ]


def get_patient_values(alerts, patient_id, column):
    return [alert[column] for alert in alerts if alert["patient_id"] == patient_id]


def test_heartbeats_are_timed_from_last_heartbeat_without_catch_up(alerts):
    assert get_patient_events(alerts, DRIFT) == [
        (1, "VITALS", "OPEN", "CRITICAL", 1),
        (61, "VITALS", "ESCALATED", "SEVERE_CRITICAL", 1),
        (61, "VITALS", "HEARTBEAT", "SEVERE_CRITICAL", 1),
        (130, "VITALS", "HEARTBEAT", "SEVERE_CRITICAL", 1),
        (400, "VITALS", "HEARTBEAT", "SEVERE_CRITICAL", 1),
        (401, "VITALS", "RESOLVED", "NORMAL", 0),
    ]


def test_incident_keys_are_fixed_at_open_and_messages_use_current_reading(alerts):
    assert set(get_patient_values(alerts, DRIFT, "incident_key")) == {
        "1|VITALS_OXYGEN_LOW|ROOM_1"
    }
    assert len(set(get_patient_values(alerts, DRIFT, "dedup_key"))) == 1
    assert len(set(get_patient_values(alerts, RECOVERY, "incident_id"))) == 4
    assert len({alert["alert_id"] for alert in alerts}) == len(alerts)
    assert get_patient_values(alerts, DRIFT, "message")[1:3] == [
        "Severity escalated from CRITICAL to SEVERE_CRITICAL. Oxygen alert: patient 1 in Garden has SpO2=84%",
        "Incident still active. Oxygen alert: patient 1 in Garden has SpO2=84%",
    ]


def test_recovered_status_overrides_vitals(alerts):
    assert get_patient_events(alerts, RECOVERY) == [
        (0, "VITALS", "OPEN", "CRITICAL", 1),
        (0, "GEOFENCE", "OPEN", "HIGH_RISK", 2),
        (0, "FALL", "OPEN", "CRITICAL", 3),
        (1, "VITALS", "RESOLVED", "NORMAL", 2),
        (1, "GEOFENCE", "RESOLVED", "NORMAL", 1),
        (1, "FALL", "RESOLVED", "NORMAL", 0),
        (3, "VITALS", "OPEN", "SEVERE_CRITICAL", 1),
    ]
    assert get_patient_values(alerts, RECOVERY, "message")[-2:] == [
        "Patient recovered. Fall incident resolved.",
        "Oxygen alert: patient 2 in Unknown has SpO2=80%",
    ]


def test_active_incident_counts_follow_rule_order(alerts):
    assert get_patient_events(alerts, RULE_ORDER) == [
        (0, "VITALS", "OPEN", "CRITICAL", 1),
        (1, "VITALS", "RESOLVED", "NORMAL", 0),
        (1, "GEOFENCE", "OPEN", "ELEVATED_RISK", 1),
        (2, "GEOFENCE", "ESCALATED", "HIGH_RISK", 1),
        (3, "VITALS", "OPEN", "CRITICAL", 2),
        (3, "GEOFENCE", "RESOLVED", "NORMAL", 1),
    ]


def test_trend_thresholds_are_exclusive(alerts):
    assert {
        patient: get_patient_values(alerts, patient, "priority")
        for patient in [*HEART_RATES_BY_PATIENT, 18]
    } == {
        **dict.fromkeys([10, 11, 12], []),
        **dict.fromkeys([13, 14, 15], ["WARNING"]),
        **dict.fromkeys([16, 17], ["URGENT"]),
        18: ["URGENT", "URGENT"],
    }
    assert get_patient_values(alerts, 17, "message") == [
        "Heart-rate trend alert for patient 17: avg bpm 44.3 over 10s window"
    ]
    assert get_patient_values(alerts, 17, "heart_rate") == [45]


def test_heartbeat_interval_is_at_least_a_second(spark):
    readings_df = make_df(
        spark,
        "telemetry",
        with_seq(make_reading(t, oxygen_level=88) for t in (0, 0.5, 1, 1, 1.5, 2.5)),
    )
    alerts_df = detection.all_alerts(readings_df, IncidentTracker(heartbeat_seconds=0))
    assert sorted(collect_rows(alerts_df, "seq")) == [(0,), (2,), (5,)]


def test_backfill_overwrites_only_requested_dates(spark, tmp_path):
    def run_backfill(readings, *date_bounds):
        alerts_df = detection.backfill(
            make_df(spark, "telemetry", readings), str(tmp_path), *date_bounds
        )
        return collect_rows(
            alerts_df, "seq", "incident_event_type", "incident_id", "alert_date"
        )

    previous_day_readings = [
        make_reading(-DAY),
        make_reading(-100, oxygen_level=88),
        make_reading(-5, oxygen_level=88, heart_rate=30),
    ]
    readings = with_seq(
        [
            *previous_day_readings,
            make_reading(70, oxygen_level=88),
            make_reading(DAY + 5),
            make_reading(DAY + 9, oxygen_level=80),
        ]
    )
    middle_day = date(2025, 3, 1)
    all_rows = run_backfill(readings)
    carryover_events = {
        (seq, event) for seq, event, _, day in all_rows if day == middle_day
    }
    assert carryover_events == {(2, None), (3, "INCIDENT_HEARTBEAT")}

    assert_same_rows(run_backfill(readings, middle_day, middle_day), all_rows)
    assert_same_rows(
        run_backfill([], middle_day, middle_day),
        [row for row in all_rows if row[3] != middle_day],
    )
    assert_same_rows(run_backfill(readings, middle_day), all_rows)


def test_json_payloads_round_trip(spark, awkward_dir):
    alerts_by_id = {
        alert["alert_id"]: alert for alert in awkward.generate_tables()["alerts"]
    }
    exported = alert_payload_export(spark, awkward_dir).toArrow().to_pylist()
    assert sorted(row["alert_id"] for row in exported) == sorted(alerts_by_id)
    for row in exported:
        expected = {
            name: value
            for name, value in alerts_by_id[row["alert_id"]].items()
            if value is not None
        }
        expected.pop("priority", None)
        document = json.loads(row.pop("payload"))
        timestamps = {
            name: document[name]
            for name, value in expected.items()
            if isinstance(value, datetime)
        }
        assert all(text.endswith("Z") for text in timestamps.values())
        assert (
            document
            | {name: datetime.fromisoformat(text) for name, text in timestamps.items()}
            == expected
        )
        assert row.pop("field_names") == ",".join(sorted(expected))
        assert row == {name: expected.get(name) for name in row}
