"""Alert history: an immutable record of all messages delivered to the archive queue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions import json_fields as fields
from wardlight.functions.clock import iso_millis, parse_instant
from wardlight.functions.rules import NO_MESSAGE, UNKNOWN, UNKNOWN_RULE
from wardlight.functions.text import has_content, stable_id
from wardlight.operators.ranking import top_n_per_group
from wardlight.schemas import ALERT_HISTORY, QUEUE_MESSAGE

# Stored alerts also include the delivery's sequence number and the id supplied in the payload.
HISTORY_SCHEMA = {"seq": "bigint", "given_id": "string", **ALERT_HISTORY}

RECOVERED_ALERT_SCHEMA = {
    "alert_id": "string",
    "patient_id": "bigint",
    "rule": "string",
    "detected_time": "timestamp",
    "heart_rate": "int",
    "oxygen_level": "int",
    "active_incident_count": "int",
    "dementia_flag": "boolean",
    "incident_id": "string",
    "incident_event_type": "string",
}

# Defaults for fields that are missing, null, blank or non-scalar.
_TEXT_DEFAULTS = {
    "alert_id": None,
    "rule": UNKNOWN_RULE,
    "severity": "UNKNOWN",
    "location_zone": UNKNOWN,
    "movement_status": UNKNOWN,
    "message": NO_MESSAGE,
    "telemetry_timestamp": UNKNOWN,
}
UNKNOWN_PATIENT = -1


def normalize_messages(messages: DataFrame) -> DataFrame:
    """Convert each non-blank delivery to a history row. Unparseable payloads are kept and flagged with ``parse_error``.

    ``given_id`` is the id in the payload, if any. ``alert_id`` falls back to a deterministic delivery id, so separate
    deliveries without an id are never treated as duplicates, while reprocessing a delivery yields the same id.
    """
    defaults = {name: F.lit(default) for name, default in _TEXT_DEFAULTS.items()}
    defaults["detected_at"] = iso_millis("ingest_ts")
    defaults |= {
        name: F.when(fields.has(name), "") for name in ("window_start", "window_end")
    }
    patient_id = fields.get_integer("patient_id", "bigint", booleans=True)
    delivery_id = F.concat(
        F.lit("delivery-"), stable_id("seq", F.unix_micros("ingest_ts"), "raw_payload")
    )
    non_blank_df = messages.select(*QUEUE_MESSAGE).filter(
        has_content(F.col("raw_payload"))
    )
    return (
        fields.with_parsed_json(
            non_blank_df, "raw_payload", [*defaults, "patient_id", "avg_heart_rate"]
        )
        .withColumns({name: fields.scalar_text(name) for name in defaults})
        .withColumns(
            {
                **{
                    name: _or_default(F.col(name), default)
                    for name, default in defaults.items()
                },
                "patient_id": F.coalesce(patient_id, F.lit(UNKNOWN_PATIENT)),
                "avg_heart_rate": fields.number("avg_heart_rate"),
                "source_queue": F.coalesce("source_queue", F.lit("unknown")),
                "archived_at": F.col("ingest_ts"),
                "parse_error": ~fields.is_valid(),
            }
        )
        .withColumns(
            {
                "given_id": F.col("alert_id"),
                "alert_id": F.coalesce("alert_id", delivery_id),
            }
        )
        .selectExpr(*HISTORY_SCHEMA)
    )


def _or_default(text: Column, default: Column) -> Column:
    return F.when(has_content(text), text).otherwise(default)


def deduplicate_deliveries(df: DataFrame) -> DataFrame:
    """Deduplicate by ``alert_id``, keeping the row with the lowest ``seq``."""
    return top_n_per_group(df, ["alert_id"], ["seq"], 1, "_nth").drop("_nth")


def detected_time() -> Column:
    """Return a history row's detection time, falling back to ``archived_at`` if ``detected_at`` cannot be parsed."""
    return F.coalesce(parse_instant(F.col("detected_at")), "archived_at")


def extract_payload_fields(history: DataFrame) -> DataFrame:
    """Extract the vitals and incident fields that history rows store only in their raw payload."""
    payload_cols = {
        **{
            key: fields.get_integer(key, "int")
            for key in ("heart_rate", "oxygen_level", "active_incident_count")
        },
        "dementia_flag": fields.get_boolean("dementia_flag"),
        **{
            key: fields.get_string(key)
            for key in ("incident_id", "incident_event_type")
        },
    }
    parsed_df = fields.with_parsed_json(history, "raw_payload", payload_cols)
    return parsed_df.withColumns(
        {**payload_cols, "detected_time": detected_time()}
    ).selectExpr(*RECOVERED_ALERT_SCHEMA)
