"""Alert record schemas, JSON serialization and channel routing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.clock import JSON_TIME_OPTIONS, iso_millis
from wardlight.functions.rules import (
    HEARTBEAT,
    INCIDENT_RULES,
    PLAIN_ALERT,
    UNKNOWN,
    by_rule,
    is_urgent,
)
from wardlight.functions.text import stable_id
from wardlight.schemas import ALERT, to_ddl

URGENT_CHANNEL, WARNING_CHANNEL, ARCHIVE_CHANNEL = CHANNELS = (
    "urgent",
    "warning",
    "archive",
)

# Detector output: an alert plus the sequence number of the reading that triggered it.
DETECTED_ALERT_SCHEMA = {"seq": "bigint", **ALERT}

# Priority is only used for channel routing and is not exposed to consumers.
DOCUMENT_SCHEMA = {name: dtype for name, dtype in ALERT.items() if name != "priority"}

_CONTEXT_COLUMNS = (
    "heart_rate",
    "oxygen_level",
    "location_zone",
    "movement_status",
    "dementia_flag",
)


def get_context_columns(readings: DataFrame) -> list[str]:
    """Return the names of the reading columns that are copied into alerts."""
    return [
        *_CONTEXT_COLUMNS,
        (
            "telemetry_timestamp"
            if "telemetry_timestamp" in readings.columns
            else "event_time"
        ),
    ]


def event_type() -> Column:
    """Return the alert's incident event type, or `PLAIN_ALERT` if it is not part of an incident."""
    return F.coalesce("incident_event_type", F.lit(PLAIN_ALERT)).alias("event_type")


def event_order() -> Column:
    """Return the sort key for a reading's incident events: by rule, with escalations before heartbeats."""
    return 2 * by_rule(INCIDENT_RULES.index) + F.col("incident_event_type").eqNullSafe(
        HEARTBEAT
    ).cast("int")


def to_alerts(detections: DataFrame) -> DataFrame:
    """Conform detector output to `DETECTED_ALERT_SCHEMA`. Missing fields without a default are set to null."""
    input_cols = detections.columns
    missing_cols = {
        name: F.expr(f"CAST(NULL AS {dtype})")
        for name, dtype in ALERT.items()
        if name not in input_cols
    }
    if "telemetry_timestamp" in missing_cols:
        missing_cols["telemetry_timestamp"] = iso_millis("event_time")
    alerts_df = detections.withColumns(missing_cols).withColumns(
        {
            "alert_id": stable_id(
                "patient_id", "rule", event_type(), F.unix_micros("detected_at"), "seq"
            ),
            "location_zone": F.coalesce("location_zone", F.lit(UNKNOWN)),
            "movement_status": F.coalesce("movement_status", F.lit(UNKNOWN)),
            "dementia_flag": F.coalesce("dementia_flag", F.lit(False)),
        }
    )
    return alerts_df.selectExpr(*DETECTED_ALERT_SCHEMA)


def deduplicate_alerts(alerts: DataFrame, *columns: str) -> DataFrame:
    """Return one row per alert with ``alert_id`` and `columns`.

    Rows that share an id are exact duplicates, so only the selected columns need to be shuffled.
    """
    return alerts.select("alert_id", *columns).distinct()


def serialize_alert() -> Column:
    """Serialize an alert to a single line of JSON, omitting null fields."""
    return F.to_json(F.expr(f"struct({', '.join(DOCUMENT_SCHEMA)})"), JSON_TIME_OPTIONS)


def deserialize_alert(payload: Column | str) -> Column:
    """Parse a JSON payload produced by `serialize_alert` into a struct."""
    return F.from_json(payload, to_ddl(DOCUMENT_SCHEMA))


def export_documents(alerts: DataFrame, path: str) -> None:
    """Deduplicate alerts and write them to a new directory as JSON Lines."""
    alerts.distinct().select(serialize_alert()).write.text(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read exported documents into typed columns, keeping the raw JSON as ``payload``."""
    return (
        spark.read.text(path)
        .withColumn("_alert", deserialize_alert("value"))
        .selectExpr("_alert.*", "value AS payload")
    )


def build_channel_messages(alerts: DataFrame, channel: str) -> DataFrame:
    """Build the queue messages for one of `CHANNELS`. Each alert goes to the archive and either urgent or warning."""
    predicate = {
        URGENT_CHANNEL: is_urgent(),
        WARNING_CHANNEL: ~is_urgent(),
        ARCHIVE_CHANNEL: F.lit(True),
    }[channel]
    return alerts.filter(predicate).select(
        F.expr("seq" if "seq" in alerts.columns else "CAST(NULL AS bigint) AS seq"),
        serialize_alert().alias("raw_payload"),
        F.lit(channel).alias("source_queue"),
        F.col("detected_at").alias("ingest_ts"),
    )


def parse_channel_messages(messages: DataFrame) -> DataFrame:
    """Parse the output of `build_channel_messages` into ``channel``, ``seq`` and typed alert columns."""
    parsed_df = messages.withColumn("_alert", deserialize_alert("raw_payload"))
    return parsed_df.selectExpr("source_queue AS channel", "seq", "_alert.*")
