"""Streaming job plans. Each runs a job until its input is fully processed, then reads the result from its sinks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.alerting import pins, status, takeover
from wardlight.alerting.records import (
    ARCHIVE_CHANNEL,
    DETECTED_ALERT_SCHEMA,
    parse_channel_messages,
    event_type,
)
from wardlight.plans.detection import EVENT_COLUMNS
from wardlight.scratch import new_folder
from wardlight.sources.stores import AppendLog, KeyedTable
from wardlight.sources.tables import read_table, stream_table
from wardlight.streaming import consumers, windows
from wardlight.streaming.channels import Channels, route_alerts
from wardlight.streaming.detection import (
    DetectionJob,
    get_or_create_open_incident_table,
    track_incidents,
)
from wardlight.streaming.incidents import (
    IncidentUpsertJob,
    OverdueIncidentJob,
    detect_falls_after_low_oxygen,
)
from wardlight.streaming.live_board import LiveBoardJob
from wardlight.streaming.readings import (
    HourlyVitalsJob,
    LatestVitalsJob,
    ReadingDeduplicator,
)
from wardlight.streaming.rehearsal import ReplayHarness
from wardlight.streaming.runner import Runner, await_all, running
from wardlight.streaming.system import MonitoringSystem


def _create_workspace(spark: SparkSession, purpose: str) -> tuple[str, Runner]:
    folder = new_folder(spark, purpose)
    return folder, Runner(f"{folder}/checkpoint")


def _copy_status_store(spark: SparkSession, data_dir: str, folder: str) -> KeyedTable:
    store = consumers.status_store(spark, f"{folder}/status_store")
    store.seed(status.flatten_records(read_table(spark, data_dir, "status_records")))
    return store


def _copy_pin_store(spark: SparkSession, data_dir: str, folder: str) -> KeyedTable:
    store = consumers.get_or_create_pin_store(spark, f"{folder}/pin_store")
    store.seed(read_table(spark, data_dir, "pin_members"))
    return store


def alert_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run detection on all raw messages and return the alerts published to the three channels."""
    folder, runner = _create_workspace(spark, "detection")
    job = DetectionJob(spark, Channels.under(spark, folder), folder)
    job.start(stream_table(spark, data_dir, "raw_telemetry"), runner).awaitTermination()
    job.finish()
    return published_alerts(job.channels)


def incident_takeover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take over a previous detector's incidents, process all raw messages and return the incident outcomes."""
    folder, runner = _create_workspace(spark, "takeover")
    prior_alerts = read_table(spark, data_dir, "alerts")
    job = DetectionJob(spark, Channels.under(spark, folder), folder)
    job.take_over(prior_alerts)
    job.start(stream_table(spark, data_dir, "raw_telemetry"), runner).awaitTermination()
    job.finish()
    new_alerts = parse_channel_messages(job.channels.read(ARCHIVE_CHANNEL))
    return takeover.get_incident_outcomes(
        takeover.get_prior_incidents(prior_alerts), new_alerts
    )


def live_broker_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all raw messages through detection in wall-clock time and return the alerts on the three channels."""
    folder = new_folder(spark, "live-detection")
    harness = ReplayHarness(spark, folder)
    job = DetectionJob(spark, Channels.under(spark, folder), folder)
    runner = Runner(f"{folder}/checkpoint", every_seconds=1)
    with running([job.start_live(harness.subscription, runner)]) as queries:
        harness.play(read_table(spark, data_dir, "raw_telemetry"), job, queries)
    return published_alerts(job.channels)


def published_alerts(channels: Channels) -> DataFrame:
    """Parse the messages published by detection into one row per alert and channel."""
    return parse_channel_messages(channels.read()).select(
        "channel",
        "seq",
        "rule",
        event_type(),
        "patient_id",
        "severity",
        "message",
        "detected_at",
        "incident_key",
        "active_incident_count",
        "alert_id",
        "incident_id",
    )


def alert_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route all alerts and return the contents of the three channels."""
    folder, runner = _create_workspace(spark, "routing")
    channels = Channels.under(spark, folder)
    route_alerts(
        stream_table(spark, data_dir, "alerts"), channels, runner
    ).awaitTermination()
    routed_alerts = parse_channel_messages(channels.read())
    return routed_alerts.select(
        "channel", "alert_id", "patient_id", "rule", "severity", "detected_at"
    )


def alert_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the archive queue into a copy of the alert history and return the result."""
    folder, runner = _create_workspace(spark, "archive")
    history = consumers.get_or_create_alert_history(spark, f"{folder}/history")
    consumers.import_history(history, read_table(spark, data_dir, "alert_history"))
    consumers.archive_alerts(
        stream_table(spark, data_dir, "archive_messages"), history, runner
    ).awaitTermination()
    return history.read()


def nurse_station_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the nurse station queues into a copy of the status store and return the result."""
    folder, runner = _create_workspace(spark, "stations")
    consumer = consumers.NurseStationConsumer(
        spark, _copy_status_store(spark, data_dir, folder), folder
    )
    consumer.start(
        stream_table(spark, data_dir, "station_messages"), runner
    ).awaitTermination()
    return consumer.store.read()


def pin_update_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all pin commands to a copy of the pin store and return the result."""
    folder, runner = _create_workspace(spark, "pins")
    store = _copy_pin_store(spark, data_dir, folder)
    consumers.apply_pin_commands(
        stream_table(spark, data_dir, "pin_commands"), store, runner
    ).awaitTermination()
    return pins.with_patient_id(store.read())


def live_board_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live board after processing all station messages and pin commands."""
    folder, runner = _create_workspace(spark, "live-board")
    job = LiveBoardJob(
        read_table(spark, data_dir, "registry"),
        _copy_status_store(spark, data_dir, folder),
        _copy_pin_store(spark, data_dir, folder),
        f"{folder}/board",
    )
    messages = stream_table(spark, data_dir, "station_messages")
    commands = stream_table(spark, data_dir, "pin_commands")
    job.start(messages, commands, runner).awaitTermination()
    return job.table.read().select(
        "patient_id", "patient_name", *status.FIELD_DEFAULTS, "pinned", "active_alert"
    )


def telemetry_to_board_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all raw messages end to end and return the board with each patient's archived alert count."""
    folder = new_folder(spark, "system")
    system = MonitoringSystem(
        read_table(spark, data_dir, "registry"),
        _copy_pin_store(spark, data_dir, folder),
        folder,
    )
    system.catch_up(stream_table(spark, data_dir, "raw_telemetry"), input_ended=True)
    archived_counts = system.history.read().groupBy("patient_id").count()
    return (
        system.board.read()
        .join(archived_counts, "patient_id", "left")
        .select(
            "patient_id",
            "board_position",
            "patient_name",
            "status",
            "last_rule",
            "last_message",
            "location_zone",
            "status_at",
            "pinned",
            "active_alert",
            F.zeroifnull("count").alias("archived_alerts"),
        )
    )


def live_monitoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full system in wall-clock time and return ingest receipts plus per-patient status and alert counts."""
    folder = new_folder(spark, "live-system")
    harness = ReplayHarness(spark, folder)
    system = MonitoringSystem(
        read_table(spark, data_dir, "registry"),
        _copy_pin_store(spark, data_dir, folder),
        folder,
    )
    with running(system.start_live(harness.subscription)) as queries:
        harness.play(
            read_table(spark, data_dir, "raw_telemetry"), system.detection, queries
        )
        system.await_delivery(queries)

    receipts = system.detection.receipts.read()
    board = system.board.read().select(
        "patient_id", "status", "last_rule", "last_message", "pinned"
    )
    patients = board.join(
        receipts.select("patient_id").distinct(), "patient_id", "full"
    )
    logs = {f"{mode}_shown": feed for mode, feed in system.stations.feeds.items()} | {
        "archived_alerts": system.history
    }
    for name, log in logs.items():
        counts = (
            log.read()
            .groupBy(F.expr("bigint(patient_id) AS patient_id"))
            .agg(F.count("*").alias(name))
        )
        patients = patients.join(counts, "patient_id", "left")
    return receipts.unionByName(
        patients.fillna({"pinned": False, **dict.fromkeys(logs, 0)}),
        allowMissingColumns=True,
    )


def open_incidents_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incidents that remain open after processing all readings."""
    folder, runner = _create_workspace(spark, "open-incidents")
    table = get_or_create_open_incident_table(spark, f"{folder}/open_incidents")
    track_incidents(
        stream_table(spark, data_dir, "telemetry"), table, runner
    ).awaitTermination()
    return table.read().drop("open_seq", "inherited_id")


def incident_lifecycle_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track incidents over a stream of parsed readings and return the logged lifecycle events."""
    folder, runner = _create_workspace(spark, "incident-events")
    table = get_or_create_open_incident_table(spark, f"{folder}/open_incidents")
    event_log = AppendLog(spark, f"{folder}/events", DETECTED_ALERT_SCHEMA)
    track_incidents(
        stream_table(spark, data_dir, "telemetry"), table, runner, event_log
    ).awaitTermination()
    return event_log.read().select("seq", "rule", event_type(), *EVENT_COLUMNS)


def trend_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trend alerts based on device event time. Late readings are written to a side table."""
    folder, runner = _create_workspace(spark, "trends")
    readings = stream_table(spark, data_dir, "telemetry")
    job = windows.detect_device_time_trends(
        readings, f"{folder}/alerts", runner.stage("alerts")
    )
    await_all(
        [
            job.start(),
            runner.stage("late").append_to(
                windows.get_late_readings(readings), f"{folder}/late"
            ),
        ]
    )
    job.finish()
    return job.emitted.read()


def _run_and_read_output(job: windows.WindowJob) -> DataFrame:
    job.start().awaitTermination()
    job.finish()
    return job.emitted.read()


def combined_vitals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sliding windows with both low oxygen and an abnormal heart rate."""
    folder, runner = _create_workspace(spark, "collapses")
    return _run_and_read_output(
        windows.detect_collapse_signs(
            stream_table(spark, data_dir, "telemetry"), f"{folder}/alerts", runner
        )
    )


def monitoring_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each patient's readings into periods of continuous monitoring."""
    folder, runner = _create_workspace(spark, "sessions")
    readings = stream_table(spark, data_dir, "telemetry")
    return _run_and_read_output(
        windows.sessionize_readings(readings, f"{folder}/sessions", runner)
    )


def silent_incident_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each time a device stopped reporting during an open incident."""
    folder, runner = _create_workspace(spark, "silences")
    return _run_and_read_output(
        windows.detect_silent_incidents(
            stream_table(spark, data_dir, "telemetry"), f"{folder}/alerts", runner
        )
    )


def telemetry_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings after deduplicating retransmissions."""
    folder, runner = _create_workspace(spark, "resends")
    deduplicator = ReadingDeduplicator(spark, folder)
    deduplicator.start(
        stream_table(spark, data_dir, "telemetry"), runner
    ).awaitTermination()
    return deduplicator.kept.read()


def latest_vitals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's last known vitals and location."""
    folder, runner = _create_workspace(spark, "latest-vitals")
    job = LatestVitalsJob(spark, f"{folder}/vitals")
    job.start(stream_table(spark, data_dir, "telemetry"), runner).awaitTermination()
    return job.table.read()


def vitals_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each patient's vitals by hour."""
    folder, runner = _create_workspace(spark, "hourly-vitals")
    job = HourlyVitalsJob(spark, f"{folder}/vitals")
    job.start(stream_table(spark, data_dir, "telemetry"), runner).awaitTermination()
    return job.read()


def incident_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each published incident, enriched with the patient's home zone."""
    folder, runner = _create_workspace(spark, "incident-table")
    job = IncidentUpsertJob(
        read_table(spark, data_dir, "registry"), f"{folder}/incidents"
    )
    job.start(stream_table(spark, data_dir, "alerts"), runner).awaitTermination()
    return job.table.read()


def fall_after_low_oxygen_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join falls to the low-oxygen incidents that opened shortly before them."""
    folder, runner = _create_workspace(spark, "faints")
    pairs = detect_falls_after_low_oxygen(stream_table(spark, data_dir, "alerts"))
    runner.append_to(pairs, f"{folder}/pairs").awaitTermination()
    return spark.read.schema(pairs.schema).parquet(f"{folder}/pairs")


def overdue_incident_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supervisor escalations for incidents that were not resolved by their deadline."""
    folder, runner = _create_workspace(spark, "overdue")
    job = OverdueIncidentJob(spark, folder)
    job.start(stream_table(spark, data_dir, "alerts"), runner).awaitTermination()
    return job.calls.read()
