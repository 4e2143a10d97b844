"""Tests for detection and the end-to-end system running on wall-clock time."""

from pathlib import Path

import pytest

from tests import awkward
from tests.statements import STATEMENTS
from tests.support import (
    assert_matches_sql,
    append_stream_file,
    connect_duckdb,
    wait_until,
    make_df,
    with_seq,
    make_raw_message,
    collect_rows,
)
from wardlight.streaming.channels import Channels
from wardlight.streaming.consumers import get_or_create_pin_store
from wardlight.streaming.detection import DetectionJob
from wardlight.streaming.rehearsal import ReplayHarness
from wardlight.streaming.runner import running
from wardlight.streaming.system import MonitoringSystem


@pytest.fixture
def recording(replay):
    for table in ("raw_telemetry", "registry", "pin_members"):
        append_stream_file(replay.data, table, awkward.generate_tables()[table])
    return replay


def with_recorded_arrival_times(data_dir: Path, receipts):
    """Return a DuckDB connection where accepted messages have the arrival times recorded by the live job."""
    conn = connect_duckdb(str(data_dir))
    conn.register("receipts", receipts.toArrow())
    [(accepted_count,)] = conn.sql(
        f"SELECT count(*) FROM ({STATEMENTS['telemetry_parse']})"
    ).fetchall()
    assert conn.sql(
        "SELECT count(*), count(DISTINCT processed_at) FROM receipts"
    ).fetchall() == [(accepted_count, 6)]
    conn.execute(
        "CREATE TABLE stamped AS "
        "SELECT seq, payload, processed_at AS ingest_ts FROM raw_telemetry JOIN receipts USING (seq)"
    )
    conn.execute("CREATE OR REPLACE VIEW raw_telemetry AS FROM stamped")
    return conn


def test_live_detection_matches_sql_with_recorded_arrival_times(spark, recording):
    alerts = recording.run("live_broker_detection")
    receipts = DetectionJob(
        spark, Channels.under(spark, str(recording.work)), str(recording.work)
    ).receipts.read()
    conn = with_recorded_arrival_times(recording.data, receipts)
    assert assert_matches_sql(alerts, conn, STATEMENTS["alert_detection_job"]) > 0


def test_live_system_matches_sql_with_recorded_arrival_times(recording):
    result = recording.run("live_monitoring_job")
    expected_sql = f"""
        SELECT patient_id, status, last_rule, last_message, coalesce(pinned, false) AS pinned,
            coalesce(urgent, 0) AS urgent_shown, coalesce(warning, 0) AS warning_shown,
            coalesce(archive, 0) AS archived_alerts
        FROM ({STATEMENTS["telemetry_to_board_job"]})
        FULL JOIN (SELECT DISTINCT patient_id FROM receipts) USING (patient_id)
        LEFT JOIN (
            SELECT patient_id, count(*) FILTER (channel = 'urgent') AS urgent,
                count(*) FILTER (channel = 'warning') AS warning, count(*) FILTER (channel = 'archive') AS archive
            FROM ({STATEMENTS["alert_detection_job"]}) GROUP BY patient_id
        ) USING (patient_id)"""
    conn = with_recorded_arrival_times(
        recording.data, result.filter("seq IS NOT NULL").select(result.columns[:3])
    )
    assert (
        assert_matches_sql(
            result.filter("seq IS NULL").drop("seq", "processed_at"), conn, expected_sql
        )
        > 0
    )


def test_heartbeat_and_trend_alerts_reach_feeds_history_and_board_when_input_is_idle(
    spark, tmp_path
):
    # Message timestamps never advance, so only wall-clock time can trigger the heartbeat and close the window.
    messages = with_seq(
        [make_raw_message(0, 1, oxygen_level=88)] * 2
        + [make_raw_message(0, 2, heart_rate=125)]
    )
    pin_store = get_or_create_pin_store(spark, f"{tmp_path}/pins")
    system = MonitoringSystem(
        make_df(spark, "registry", []), pin_store, str(tmp_path), heartbeat_seconds=1
    )
    harness = ReplayHarness(spark, str(tmp_path))
    with running(system.start_live(harness.subscription, every_seconds=2)) as queries:
        harness.play(
            make_df(spark, "raw_telemetry", messages), system.detection, queries
        )
        system.await_delivery(queries)
        published_label = system.board.last_label()
        batch_count = len(queries[-1].recentProgress)
        wait_until(lambda: len(queries[-1].recentProgress) > batch_count + 1)
    assert (
        system.board.last_label() == published_label
    ), "an unchanged board should not be published again"

    feeds = system.stations.feeds
    events = {
        mode: collect_rows(feed.read().orderBy("seq"), "incident_event_type")
        for mode, feed in feeds.items()
    }
    assert events == {
        "urgent": [("INCIDENT_OPEN",), ("INCIDENT_HEARTBEAT",)],
        "warning": [("ALERT",)],
    }
    assert sorted(collect_rows(system.board.read(), "patient_id", "status")) == [
        (1, "CRITICAL"),
        (2, "WARNING"),
    ]
    assert system.history.read().count() == 3
