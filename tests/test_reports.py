"""Test reports against hand-computed results on small inputs, mostly boundary cases."""

from datetime import date

import pytest

from tests.support import (
    make_alert,
    assert_same_rows,
    at,
    with_seq,
    make_reading,
    collect_rows,
    write_tables,
)
from wardlight.plans.catalog import QUERIES

HOUR = 3600
OXYGEN = "VITALS_OXYGEN_LOW"
FALL = "FALL_DETECTED"
TREND = "HEART_RATE_TREND_10S"


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, *columns, **tables):
        return collect_rows(
            QUERIES[name](spark, write_tables(tmp_path / name, **tables)), *columns
        )

    return run_report


def make_incident_event(second, kind, incident_id, patient_id=1, **overrides):
    alert_id = f"{patient_id} {incident_id} {second} {kind}"
    return make_alert(
        second,
        kind,
        incident_id=incident_id,
        patient_id=patient_id,
        alert_id=alert_id,
        **overrides,
    )


def make_incident(incident_id, start, end, patient_id=1, **overrides):
    return [
        make_incident_event(*event, incident_id, patient_id, **overrides)
        for event in [(start, "OPEN"), (end, "RESOLVED")]
    ]


def warning(second, patient_id=1):
    return make_incident_event(
        second, None, None, patient_id, rule=TREND, priority="WARNING"
    )


def commands(*requests):
    return with_seq(
        {"ingest_ts": at(second), "patient_id": patient_id, "pin_action": action}
        for second, patient_id, action in requests
    )


def test_stale_statuses_are_classified_by_cause(report):
    alerts = [
        warning(0, 1),
        make_incident_event(0, None, None, 2),
        *make_incident("a", 0, 5, 3),
        make_incident_event(6, "HEARTBEAT", "a", 3),
        make_incident_event(0, "OPEN", "a", 4),
        *make_incident("a", 0, 5, 5, active_incident_count=1),
        *make_incident("a", 0, 5, 6),
        make_incident_event(HOUR, "OPEN", "exactly an hour old", 7),
        warning(2 * HOUR, 8),
    ]
    assert_same_rows(
        report(
            "stale_statuses",
            "patient_id",
            "status",
            "age_seconds",
            "cause",
            alerts=alerts * 2,
        ),
        [
            (1, "WARNING", 7200.0, "trend_ended"),
            (2, "CRITICAL", 7200.0, "no_incident"),
            (3, "CRITICAL", 7194.0, "set_after_resolution"),
            (4, "CRITICAL", 7200.0, "never_resolved"),
            (5, "CRITICAL", 7200.0, "others_never_resolved"),
        ],
    )


def test_lost_contact_is_counted_only_when_it_changes_incident_outcome(report):
    levels = {1: [0, 0, 97, 85, 0, 97, 84, 0, 97, 88], 2: [88, 97, 80, 0]}
    readings = with_seq(
        make_reading(t, patient, oxygen_level=level)
        for patient in levels
        for t, level in enumerate(levels[patient])
    )
    assert report("lost_contact_incidents", telemetry=readings) == [(1, 4, 1, 1)]


def test_arrival_distortion_distinguishes_resent_from_late_opening_readings(report):
    low_oxygen = {"oxygen_level": 80}
    resent = [
        make_reading(0, 1, **low_oxygen),
        make_reading(1, 1),
        make_reading(2, 1, event_time=at(0), **low_oxygen),
    ]
    out_of_order = [
        make_reading(5, 2, **low_oxygen),
        make_reading(6, 2, event_time=at(4), **low_oxygen),
    ]
    actual = report("arrival_distortion", telemetry=with_seq([*resent, *out_of_order]))
    assert actual == [(date(2025, 3, 1), OXYGEN, 1, 2, 1)]


def test_only_alerts_strictly_inside_an_incident_mask_it(report):
    alerts = [
        *make_incident("long", 10, 100),
        *make_incident("inner", 20, 30, rule=FALL, active_incident_count=1),
        *make_incident("clearing", 40, 50, rule=FALL, active_incident_count=0),
        *(warning(second) for second in (10, 25, 100)),
        warning(45, 2),
    ]
    assert_same_rows(
        report("masked_incidents", alerts=alerts * 2),
        [(1, OXYGEN, "long", 1, 1, at(25)), (1, FALL, "inner", 1, 0, at(25))],
    )


def test_peak_load_carries_across_hours_and_treats_adjacent_incidents_as_disjoint(
    report,
):
    alerts = [
        *make_incident("through a quiet hour", 100, 2 * HOUR),
        *make_incident("first", 200, 300, 2),
        *make_incident("touching", 300, 400, 3),
        *make_incident("instant", 250, 250, 4),
        *make_incident("later", 3 * HOUR + 5, 3 * HOUR + 6, 2),
    ]
    assert_same_rows(
        report("incident_peak_load", alerts=alerts),
        [
            (at(0), 3, 2, at(200)),
            (at(HOUR), 1, 1, at(HOUR)),
            (at(3 * HOUR), 1, 1, at(3 * HOUR + 5)),
        ],
    )


def test_census_includes_events_on_hour_boundary(report):
    alerts = [*make_incident("a", 1, 3 * HOUR), warning(HOUR, 2), warning(HOUR + 1, 3)]
    pins = commands(
        (HOUR, 1, "pin"), (10, 9, "pin"), (2 * HOUR, 9, "unpin"), (20, 8, "PIN")
    )
    assert_same_rows(
        report("status_census_hourly", alerts=alerts, pin_commands=pins),
        [
            (at(HOUR), 1, 1, 2, 1),
            (at(2 * HOUR), 1, 2, 1, 1),
            (at(3 * HOUR), 0, 2, 1, 0),
        ],
    )


def test_pin_counts_as_response_up_to_one_hour_after_alert(report):
    alerts = [
        make_incident_event(100, "OPEN", "a", patient_id) for patient_id in range(1, 6)
    ]
    pins = commands(
        (100, 1, "pin"),
        (100 + HOUR, 2, "pin"),
        (100.001 + HOUR, 3, "pin"),
        *((second, 4, "pin") for second in (99, 101)),
        *(
            (second, 5, action)
            for second, action in [
                (1, "pin"),
                (1, "unpin"),
                (102.5, "pin"),
                (103, "pin"),
            ]
        ),
    )
    columns = ("patient_id", "already_pinned", "response_seconds")
    assert_same_rows(
        report("pin_response_times", *columns, alerts=alerts * 2, pin_commands=pins),
        [
            (1, False, 0.0),
            (2, False, 3600.0),
            (3, False, None),
            (4, True, None),
            (5, False, 2.5),
        ],
    )


def test_flapping_gap_is_measured_from_latest_end_time(report):
    intervals = {
        "a": (0, 100),
        "b": (10, 20),
        "c": (130, 140),
        "d": (170.001, 180),
        "e": (190, 200),
    }
    alerts = [
        row
        for incident_id, interval in intervals.items()
        for row in make_incident(incident_id, *interval)
    ]
    assert report("incident_flapping", alerts=alerts) == [
        (1, OXYGEN, "a", at(0), at(140), 3, 6)
    ]


def test_concurrent_incidents_must_overlap_and_differ_in_rule(report):
    alerts = [
        *make_incident("low", 0, 50),
        *make_incident("also low", 5, 10),
        *make_incident("fall", 40, 60, rule=FALL),
        *make_incident("touching", -10, 0, rule=FALL),
    ]
    assert report("concurrent_incidents", alerts=alerts) == [
        (1, FALL, "fall", OXYGEN, "low", at(40), at(50))
    ]


def test_alert_storm_requires_ten_alerts_within_five_minutes(report):
    alerts = [
        warning(second, patient)
        for patient, last in [(1, 300), (2, 300.001)]
        for second in [*range(9), last]
    ]
    columns = ("patient_id", "started_at", "alerts", "peak_load")
    assert report("alert_storms", *columns, alerts=alerts * 2) == [(1, at(300), 1, 10)]


def test_duration_percentiles_use_nearest_rank_without_interpolation(report):
    alerts = [
        row
        for seconds in (1, 2, 3, 10)
        for row in make_incident(str(seconds), 0, seconds)
    ]
    alerts += [
        *make_incident("resolved before it opened", 5, 4),
        make_incident_event(0, "RESOLVED", "never opened"),
    ]
    assert report("incident_duration_stats", alerts=alerts) == [
        (OXYGEN, 3, 5, 1, 4.0, 2.0, 10.0, 10.0)
    ]


def test_sequence_audit_reports_every_problem_per_incident(report):
    alerts = [
        *make_incident("sound", 0, 1),
        make_incident_event(0, "HEARTBEAT", "orphan", severity="SEVERE_CRITICAL"),
        make_incident_event(1, "HEARTBEAT", "orphan"),
        *make_incident("reopened", 0, 1),
        make_incident_event(2, "OPEN", "reopened"),
    ]
    assert sorted(
        report("incident_sequence_audit", "incident_id", "problem", alerts=alerts * 2)
    ) == [
        ("orphan", "no_open"),
        ("orphan", "severity_drop"),
        ("orphan", "unresolved"),
        ("reopened", "event_after_resolve"),
        ("reopened", "repeated_open"),
    ]


def test_status_history_ignores_partial_resolutions(report):
    alerts = [
        *make_incident("a", 0, 5, active_incident_count=1),
        *make_incident("b", 6, 9),
        warning(8),
        warning(20),
    ]
    assert_same_rows(
        report(
            "status_history",
            "status",
            "valid_from",
            "valid_to",
            "alerts",
            alerts=alerts,
        ),
        [
            ("CRITICAL", at(0), at(8), 2),
            ("WARNING", at(8), at(9), 1),
            ("WARNING", at(20), None, 1),
        ],
    )


def test_low_oxygen_burden_is_capped_at_ten_seconds_per_reading_and_grouped_by_date(
    report,
):
    levels = {-4: 84, 1: 85, 3: 0, 30: 90, 40: 70}
    readings = with_seq(
        make_reading(second, oxygen_level=level) for second, level in levels.items()
    )
    assert_same_rows(
        report("low_oxygen_burden", telemetry=readings),
        [
            (1, date(2025, 2, 28), 5.0, 5.0, 5.0, 1.0),
            (1, date(2025, 3, 1), 20.0, 10.0, 0.0, 0.5),
        ],
    )


def test_flatline_requires_ten_readings_spanning_thirty_seconds(report):
    seconds = {
        1: [*range(9), 30],
        2: [*range(9), 29.9],
        3: [*range(8), 30],
        4: [*range(9), 38.1],
    }
    readings = with_seq(
        make_reading(second, patient)
        for patient in seconds
        for second in seconds[patient]
    )
    assert report("sensor_flatlines", telemetry=readings) == [
        (0, 1, at(0), at(30), 10, 70, 97)
    ]


def test_zone_visits_ignore_unknown_zones_and_split_on_long_gaps(report):
    zones = {0: "café 3", 10: "Unknown", 60: " CAFÉ 3\t", 121: "Café 3", 122: "Hall"}
    readings = with_seq(
        make_reading(second, location_zone=zone) for second, zone in zones.items()
    )
    tables = {
        "telemetry": readings,
        "registry": [{"patient_id": 1, "home_zone": "hall "}],
    }
    assert sorted(
        report("zone_visits", "first_seq", "zone_name", "readings", "at_home", **tables)
    ) == [
        (0, "CAFÉ 3", 2, False),
        (3, "CAFÉ 3", 1, False),
        (4, "HALL", 1, True),
    ]


def test_trend_episode_ends_on_empty_window_or_direction_change(report):
    heart_rates = {0: 49, 19: 44, 20: 130, 40: 131}
    readings = with_seq(
        make_reading(second, heart_rate=heart_rate)
        for second, heart_rate in heart_rates.items()
    )
    assert_same_rows(
        report("trend_episodes", telemetry=readings),
        [
            (1, at(0), at(20), "low", 2, 1, 44.0),
            (1, at(20), at(30), "high", 1, 0, 130.0),
            (1, at(40), at(50), "high", 1, 1, 131.0),
        ],
    )


def test_trailing_windows_use_report_specific_bounds(report):
    heart_rates = {-0.5: 200, 0: 60, 60: 80, 70: 0}
    readings = [
        make_reading(second, heart_rate=heart_rate, movement_status="Walking")
        for second, heart_rate in heart_rates.items()
    ]
    readings = with_seq(
        [*readings, make_reading(120, heart_rate=100, movement_status="fall detected")]
    )
    assert report("vitals_before_fall", telemetry=readings) == [
        (4, 1, at(120), 2, 70.0, 97, "Walking")
    ]
    rolling_averages = sorted(
        report("rolling_vitals", "seq", "avg_heart_rate", telemetry=readings)
    )
    assert rolling_averages == [(0, 200.0), (1, 130.0), (2, 80.0), (4, 100.0)]
