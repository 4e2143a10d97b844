"""Explicit schemas for the input tables. Schemas are never inferred from files or payloads."""

from collections.abc import Mapping

RAW_TELEMETRY = {"seq": "bigint", "payload": "string", "ingest_ts": "timestamp"}

TELEMETRY = {
    "seq": "bigint",
    "patient_id": "bigint",
    "event_time": "timestamp",
    "ingest_ts": "timestamp",
    "heart_rate": "int",
    "oxygen_level": "int",
    "location_zone": "string",
    "movement_status": "string",
    "dementia_flag": "boolean",
}

ALERT = {
    "alert_id": "string",
    "patient_id": "bigint",
    "detected_at": "timestamp",
    "priority": "string",
    "rule": "string",
    "severity": "string",
    "message": "string",
    "heart_rate": "int",
    "oxygen_level": "int",
    "location_zone": "string",
    "movement_status": "string",
    "dementia_flag": "boolean",
    "telemetry_timestamp": "string",
    "avg_heart_rate": "double",
    "window_start": "timestamp",
    "window_end": "timestamp",
    "incident_event_type": "string",
    "incident_id": "string",
    "incident_key": "string",
    "incident_started_at": "timestamp",
    "active_incident_count": "int",
    "dedup_key": "string",
}

# Composite key that groups published alerts into an incident. Applies only to alerts with an incident_id.
PUBLISHED_INCIDENT = {
    name: ALERT[name] for name in ("patient_id", "rule", "incident_id")
}

QUEUE_MESSAGE = {
    "seq": "bigint",
    "raw_payload": "string",
    "source_queue": "string",
    "ingest_ts": "timestamp",
}

ALERT_HISTORY = {
    "alert_id": "string",
    "patient_id": "bigint",
    "rule": "string",
    "severity": "string",
    "location_zone": "string",
    "movement_status": "string",
    "message": "string",
    "telemetry_timestamp": "string",
    "detected_at": "string",
    "source_queue": "string",
    "archived_at": "timestamp",
    "raw_payload": "string",
    "parse_error": "boolean",
    "avg_heart_rate": "double",
    "window_start": "string",
    "window_end": "string",
}

REGISTRY = {
    "patient_id": "bigint",
    "patient_name": "string",
    "home_zone": "string",
    "dementia_flag": "boolean",
    "baseline_heart_rate": "int",
    "baseline_oxygen_level": "int",
}

STATUS_RECORD = {
    "status_key": "string",
    "entries": "array<struct<name: string, content: string>>",
}

PIN_MEMBER = {"member_text": "string"}

PIN_COMMAND = {
    "seq": "bigint",
    "patient_id": "bigint",
    "pin_action": "string",
    "ingest_ts": "timestamp",
}

TABLES = {
    "raw_telemetry": RAW_TELEMETRY,
    "telemetry": TELEMETRY,
    "alerts": ALERT,
    "station_messages": QUEUE_MESSAGE,
    "archive_messages": QUEUE_MESSAGE,
    "alert_history": ALERT_HISTORY,
    "registry": REGISTRY,
    "status_records": STATUS_RECORD,
    "pin_members": PIN_MEMBER,
    "pin_commands": PIN_COMMAND,
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
