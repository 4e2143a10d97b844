"""Tests for taking over a previous detector's incidents, with hand-computed expected results."""

from tests.support import (
    make_alert,
    assert_same_rows,
    at,
    with_seq,
    make_raw_message,
    collect_rows,
)
from wardlight.alerting.records import parse_channel_messages
from wardlight.streaming.channels import Channels


def make_prior_incident(incident_id, patient_id, *events, **overrides):
    """Build the published alerts for one incident from (second, event type) pairs."""
    id_fields = {
        "incident_id": incident_id,
        "incident_key": f"key of {incident_id}",
        "incident_started_at": at(-999),
    }
    return [
        make_alert(
            second,
            event,
            alert_id=f"{incident_id} {second}",
            patient_id=patient_id,
            **id_fields,
            **overrides,
        )
        for second, event in events
    ]


def test_open_incidents_keep_original_ids_across_restart(spark, replay):
    alerts = [
        *make_prior_incident(
            "closed", 1, (-90, "OPEN"), (-80, "RESOLVED"), (-70, "HEARTBEAT")
        ),
        *make_prior_incident("overtaken by a closed one", 1, (-100, "OPEN")),
        *make_prior_incident("silent", 2, (-50, "OPEN"), (-50, "OPEN")),
        *make_prior_incident("overtaken", 3, (-200, "OPEN")),
        *make_prior_incident(
            "continued", 3, (-110, "OPEN"), (-50, "HEARTBEAT"), (-5, "ESCALATED")
        ),
        *make_prior_incident(
            "already severe", 4, (-1, "ESCALATED"), severity="severe_critical"
        ),
        *make_prior_incident("rated too low", 5, (-1, "OPEN"), severity="TREND_ALERT"),
        *make_prior_incident(
            "of another rule", 6, (-1, "OPEN"), rule="HEART_RATE_TREND_10S"
        ),
    ]
    oxygen = [
        (0, 1, 88),
        (1, 4, 80),
        (2, 5, 88),
        (9, 3, 88),
        (10, 3, 88),
        (11, 5, 80),
        (12, 3, 80),
        (13, 3, 97),
    ]
    messages = with_seq(
        make_raw_message(second, patient, oxygen_level=level)
        for second, patient, level in [*oxygen, (14, 3, 88)]
    )
    replay.run(
        "incident_takeover_job",
        more_to_come=True,
        alerts=alerts,
        raw_telemetry=messages[:4],
    )
    replay.run("incident_takeover_job", more_to_come=True, raw_telemetry=messages[4:8])
    replay.forget_last_batch()
    outcomes = replay.run("incident_takeover_job", raw_telemetry=messages[8:]).drop(
        "patient_id", "rule"
    )
    assert_same_rows(
        collect_rows(outcomes),
        [
            ("closed", "closed", "CRITICAL", 0, None, None),
            ("overtaken by a closed one", "superseded", "CRITICAL", 0, None, None),
            ("silent", "open", "CRITICAL", 0, None, None),
            ("overtaken", "superseded", "CRITICAL", 0, None, None),
            ("continued", "resolved", "SEVERE_CRITICAL", 3, 7, at(13)),
            ("already severe", "open", "severe_critical", 0, None, None),
            ("rated too low", "open", "SEVERE_CRITICAL", 2, None, None),
        ],
    )

    published = parse_channel_messages(
        Channels.under(spark, str(replay.work)).read("urgent")
    ).orderBy("seq")
    continued = published.filter("incident_id = 'continued'")
    assert collect_rows(continued, "seq", "incident_event_type") == [
        (4, "INCIDENT_HEARTBEAT"),
        (6, "INCIDENT_ESCALATED"),
        (7, "INCIDENT_RESOLVED"),
    ]
    assert set(collect_rows(continued, "incident_key", "incident_started_at")) == {
        ("key of continued", at(-999))
    }
    assert [
        message.partition(".")[0]
        for (message,) in collect_rows(published.filter("patient_id = 5"), "message")
    ] == [
        "Severity escalated from TREND_ALERT to CRITICAL",
        "Severity escalated from CRITICAL to SEVERE_CRITICAL",
    ]
    assert collect_rows(
        published.filter("incident_event_type = 'INCIDENT_OPEN'"), "seq"
    ) == [(0,), (8,)]
