"""Test statuses, archive rows and the board against hand-computed results. All payloads are synthetic."""

import json

import pytest

from tests.support import make_alert, at, make_df, with_seq, collect_rows
from wardlight.alerting import archive, board, station, status
from wardlight.sources.stores import Snapshot

TREND = {"rule": "HEART_RATE_TREND_10S", "priority": "WARNING"}


def make_station_messages(spark, *payloads, queue="ward-urgent"):
    rows = (
        {"raw_payload": payload, "source_queue": queue, "ingest_ts": at(0.2509)}
        for payload in payloads
    )
    return make_df(spark, "station_messages", with_seq(rows))


@pytest.mark.parametrize(
    ("alerts", "expected"),
    [
        (
            [make_alert(0, "OPEN"), make_alert(1, "RESOLVED", active_incident_count=0)],
            [],
        ),
        ([make_alert(0, "OPEN"), make_alert(1, "RESOLVED")], []),
        ([make_alert(0, "OPEN"), make_alert(1, rule="PATIENT_RECOVERED")], []),
        ([make_alert(0, "OPEN"), make_alert(1, **TREND)], [("WARNING", TREND["rule"])]),
        (
            [make_alert(0, "OPEN"), make_alert(1, "RESOLVED", active_incident_count=1)],
            [("CRITICAL", "VITALS_OXYGEN_LOW")],
        ),
        (
            [make_alert(0, "OPEN", severity="ELEVATED_RISK")],
            [("CRITICAL", "VITALS_OXYGEN_LOW")],
        ),
    ],
    ids=[
        "resolved",
        "no count",
        "recovered",
        "warning replaces critical",
        "partly resolved",
        "channel decides",
    ],
)
def test_latest_alert_determines_status(spark, alerts, expected):
    assert (
        collect_rows(
            status.get_latest_statuses(make_df(spark, "alerts", alerts)),
            "status",
            "last_rule",
        )
        == expected
    )


def test_resolution_deletes_status_unless_other_incidents_are_open(spark):
    expected_by_count = {
        "1": False,
        '"2"': False,
        "1.5": False,
        "true": False,
        "1e30": False,
    }
    expected_by_count |= dict.fromkeys(
        ["0", "0.5", "-1", '"1.5"', '"true"', '"many"', "null", "[1]"], True
    )
    payloads = (
        f'{{"incident_event_type": "INCIDENT_RESOLVED", "active_incident_count": {count}}}'
        for count in expected_by_count
    )
    deletes = collect_rows(
        station.build_changelog(
            station.parse_deliveries(make_station_messages(spark, *payloads))
        ),
        "seq",
    )
    assert {
        count: (seq,) in deletes for seq, count in enumerate(expected_by_count)
    } == expected_by_count


def test_feed_preserves_raw_values_and_defaults_missing_fields(spark):
    messages_df = make_station_messages(
        spark,
        '{"patient_id": 7.0, "severity": {"z": 1, "a": [true]}, "message": " "}',
        "[1]",
    )
    assert collect_rows(station.build_feed(station.parse_deliveries(messages_df))) == [
        (
            0,
            "urgent",
            "7.0",
            "UNKNOWN_RULE",
            "ALERT",
            '{"z":1,"a":[true]}',
            "Unknown",
            " ",
            "2025-03-01T00:00:00.250Z",
        )
    ]


def test_numeric_literal_formatting_is_preserved(spark):
    payload = '{"patient_id": 10000001.0, "rule": 1.50, "message": {"b": [1e2, -0, "1.50"], "a": 0.10}}'
    parsed_df = station.parse_deliveries(make_station_messages(spark, payload))
    assert collect_rows(station.build_feed(parsed_df), "rule", "message") == [
        ("1.50", '{"b":[1e2,-0,"1.50"],"a":0.10}')
    ]
    assert collect_rows(station.build_changelog(parsed_df), "status_key") == [
        ("patient_10000001.0_status",)
    ]
    assert collect_rows(
        archive.normalize_messages(make_station_messages(spark, payload)),
        "patient_id",
        "rule",
    ) == [(10000001, "1.50")]


def test_explicit_mode_overrides_queue_name(spark):
    messages_df = make_station_messages(spark, "{}", queue="Night-WARNING-Desk")
    assert collect_rows(
        station.build_changelog(station.parse_deliveries(messages_df)), "status"
    ) == [("WARNING",)]
    assert collect_rows(
        station.build_changelog(station.parse_deliveries(messages_df, "urgent")),
        "status",
    ) == [("CRITICAL",)]
    with pytest.raises(ValueError, match="station mode"):
        station.parse_deliveries(messages_df, "calm")


def test_archive_retains_malformed_payloads_and_deduplicates_by_alert_id(spark):
    messages_df = make_station_messages(
        spark,
        " \n",
        "probe",
        "probe",
        "[1]",
        '{"alert_id": "a", "rule": " ", "avg_heart_rate": "43.5", "window_start": null, "patient_id": "7.9"}',
        '{"alert_id": "a", "rule": "changed"}',
    )
    deduplicated_df = archive.deduplicate_deliveries(
        archive.normalize_messages(messages_df)
    ).orderBy("seq")
    columns = (
        "seq",
        "parse_error",
        "patient_id",
        "rule",
        "avg_heart_rate",
        "window_start",
        "window_end",
    )
    assert collect_rows(deduplicated_df, *columns) == [
        (1, True, -1, "UNKNOWN_RULE", None, None, None),
        (2, True, -1, "UNKNOWN_RULE", None, None, None),
        (3, False, -1, "UNKNOWN_RULE", None, None, None),
        (4, False, 7, "UNKNOWN_RULE", None, "", None),
    ]


@pytest.fixture
def ward(spark):
    profile = {
        "dementia_flag": False,
        "baseline_heart_rate": 66,
        "baseline_oxygen_level": 95,
    }
    statuses = {
        "2": "CRITICAL",
        "5": "WARNING",
        "42": "CRITICAL",
        "unknown": "CRITICAL",
        "-1": "CRITICAL",
    }
    records = [
        {
            "status_key": f"patient_{patient_id}_status",
            "entries": [{"name": "status", "content": status_value}],
        }
        for patient_id, status_value in statuses.items()
    ]
    return board.build_board(
        make_df(spark, "registry", [{"patient_id": n, **profile} for n in range(1, 9)]),
        status.scan(status.flatten_records(make_df(spark, "status_records", records))),
        make_df(
            spark,
            "pin_members",
            [{"member_text": member} for member in ("5", "7", "99", "abc")],
        ),
    )


def test_published_files_preserve_board_order(spark, ward, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    board.publish(
        ward, Snapshot(spark, str(tmp_path), board.PUBLISHED_BOARD_SCHEMA, "json")
    )
    records = [
        json.loads(line)
        for file in sorted(tmp_path.glob("*/*.json"))
        for line in file.read_text().splitlines()
    ]
    assert [record["patient_id"] for record in records] == [
        5,
        7,
        99,
        2,
        42,
        1,
        3,
        4,
        6,
        8,
    ]
    assert [record["board_position"] for record in records] == list(range(1, 11))
    assert (records[0]["patient_name"], records[2]["patient_name"]) == (
        None,
        "Patient 99",
    )


def test_warnings_are_listed_and_counted_as_normal(ward):
    cards = collect_rows(
        board.build_cards(ward).orderBy("section", "section_position"), "patient_id"
    )
    assert [patient_id for (patient_id,) in cards] == [2, 42, 5, 7, 99, 1, 3, 4, 6, 8]
    assert collect_rows(board.build_summary(ward)) == [(10, 3, 2, 8)]
