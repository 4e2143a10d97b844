"""Detection plans that generate alerts from raw messages and stored readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.alerting import detection, incidents, ingest, records, trends
from wardlight.alerting.incidents import IncidentTracker
from wardlight.functions.rules import UNKNOWN
from wardlight.scratch import new_folder
from wardlight.sources.tables import read_table

EVENT_COLUMNS = (
    "patient_id",
    "severity",
    "detected_at",
    "incident_started_at",
    "active_incident_count",
)


def telemetry_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid raw messages into the typed readings table and return it."""
    validated = ingest.validate(read_table(spark, data_dir, "raw_telemetry"))
    return ingest.load_readings(validated, new_folder(spark, "readings"))


def telemetry_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw messages and return them with their rejection reason."""
    validated = ingest.validate(read_table(spark, data_dir, "raw_telemetry"))
    return ingest.quarantine(validated, new_folder(spark, "quarantine"))


def incident_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open, escalation, heartbeat and resolution events for oxygen, geofence and fall incidents."""
    events = incidents.build_events(
        IncidentTracker().track(read_table(spark, data_dir, "telemetry"))
    )
    return events.select("seq", "rule", records.event_type(), *EVENT_COLUMNS)


def incident_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident event with its nurse-facing message and incident identifiers."""
    tracked = IncidentTracker().track(
        read_table(spark, data_dir, "telemetry"), *incidents.DESCRIBED_FROM
    )
    return incidents.with_event_details(incidents.build_events(tracked)).select(
        "seq",
        "rule",
        records.event_type(),
        "patient_id",
        "message",
        "incident_key",
        "incident_id",
        "dedup_key",
    )


def heart_rate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate heart rate per patient over 10-second ingestion-time windows, keeping each window's last reading."""
    windows = trends.heart_rate_windows(
        read_table(spark, data_dir, "telemetry"), "heart_rate", "oxygen_level"
    )
    last_columns = {
        f"last_{name}": F.col(f"last.{name}")
        for name in ("seq", "heart_rate", "oxygen_level")
    }
    return windows.withColumns(
        {"avg_heart_rate": trends.window_mean(), **last_columns}
    ).drop("last")


def trend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each 10-second ingestion-time window in which a patient's mean heart rate is abnormal."""
    readings = read_table(spark, data_dir, "telemetry").fillna(
        {"location_zone": UNKNOWN}
    )
    windows = trends.heart_rate_windows(
        readings, "heart_rate", "oxygen_level", "location_zone"
    )
    return trends.trend_alerts(windows).drop("ingest_ts", "detected_at")


def stateless_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one urgent alert per reading and matching rule, without incident tracking."""
    alerts = detection.stateless_alerts(read_table(spark, data_dir, "telemetry"))
    return alerts.select(
        "seq", "rule", "patient_id", "priority", "severity", "message", "detected_at"
    )


def all_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of incident events and trend alerts in the full published alert schema."""
    return detection.all_alerts(read_table(spark, data_dir, "telemetry"))


def alert_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all alerts from deduplicated readings using event time, partitioning the output by date."""
    alerts = detection.backfill(
        read_table(spark, data_dir, "telemetry"), new_folder(spark, "alerts")
    )
    return alerts.select(
        "seq",
        "rule",
        records.event_type(),
        "patient_id",
        "priority",
        "severity",
        "detected_at",
        "alert_date",
        "active_incident_count",
    )


def alert_payload_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each alert as a JSON document and read it back as a consumer would."""
    export_dir = new_folder(spark, "documents")
    records.export_documents(read_table(spark, data_dir, "alerts"), export_dir)
    return records.read_documents(spark, export_dir).selectExpr(
        "alert_id",
        "array_join(sort_array(json_object_keys(payload)), ',') AS field_names",
        "patient_id",
        "message",
        "detected_at",
        "avg_heart_rate",
        "active_incident_count",
        "payload",
    )
