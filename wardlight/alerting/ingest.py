"""Parse inbound JSON messages into typed readings and record a rejection reason for invalid messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions import json_fields as fields
from wardlight.functions.clock import iso_millis, parse_instant
from wardlight.functions.rules import UNKNOWN
from wardlight.functions.text import trim_whitespace
from wardlight.schemas import TELEMETRY
from wardlight.sources.stores import AppendLog

REQUIRED_KEYS = ("patient_id", "heart_rate", "oxygen_level")
OPTIONAL_KEYS = ("location_zone", "movement_status", "dementia_flag", "timestamp")

EMPTY, MALFORMED, MISSING_FIELD, OUT_OF_RANGE = REASONS = (
    "empty",
    "malformed",
    "missing_field",
    "out_of_range",
)

REJECT_SCHEMA = {
    "seq": "bigint",
    "ingest_ts": "timestamp",
    "reason": "string",
    "payload": "string",
}

# Deduplication key: the columns that stay identical when a device resends a reading.
READING_CONTENT_COLUMNS = tuple(
    name for name in TELEMETRY if name not in ("seq", "ingest_ts")
)


def _dementia_flag() -> Column:
    """Parse ``dementia_flag``, treating true, "true" and non-zero integers as true."""
    key = "dementia_flag"
    is_non_zero_integer = fields.text(key).rlike(
        r"\A-?[1-9][0-9]*\z"
    ) & fields.has_type(key, "number")
    return fields.text(key).eqNullSafe("true") | is_non_zero_integer


def validate(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each message into typed fields. Invalid messages also get a ``reason`` and keep their ``payload``.

    Parsing is lenient, because a missed emergency costs more than a false alarm: a required key only has to be
    present, and invalid values default to 0. With `strict`, they are rejected as `OUT_OF_RANGE`, like overflows.
    """
    parse_options = {} if strict else {"otherwise": 0, "booleans": True}
    parsed_df = fields.with_parsed_json(
        messages, "payload", REQUIRED_KEYS + OPTIONAL_KEYS
    ).withColumns(
        {
            **{
                key: fields.get_integer(key, TELEMETRY[key], **parse_options)
                for key in REQUIRED_KEYS
            },
            "location_zone": F.coalesce(
                fields.scalar_text("location_zone"), F.lit(UNKNOWN)
            ),
            "movement_status": F.coalesce(
                fields.scalar_text("movement_status"), F.lit(UNKNOWN)
            ),
            "dementia_flag": _dementia_flag(),
            "device_time": parse_instant(fields.text("timestamp")),
            "telemetry_timestamp": F.coalesce(
                fields.scalar_text("timestamp"), iso_millis("ingest_ts")
            ),
        }
    )
    has_invalid_number = F.expr(" OR ".join(f"{key} IS NULL" for key in REQUIRED_KEYS))
    reason = (
        F.when(fields.has(*REQUIRED_KEYS), F.when(has_invalid_number, OUT_OF_RANGE))
        .when(fields.is_valid(), MISSING_FIELD)
        .when(trim_whitespace("payload") != "", MALFORMED)
        .otherwise(EMPTY)
    )
    validated_df = parsed_df.withColumns(
        {"reason": reason, "event_time": F.coalesce("device_time", "ingest_ts")}
    )
    rejected_payload = "if(reason IS NULL, NULL, payload) AS payload"
    return validated_df.selectExpr(
        *TELEMETRY, "telemetry_timestamp", "device_time", "reason", rejected_payload
    )


def readings(validated_df: DataFrame) -> DataFrame:
    """Return the accepted messages as readings. ``telemetry_timestamp`` preserves the device's raw timestamp."""
    return validated_df.filter("reason IS NULL").select(
        *TELEMETRY, "telemetry_timestamp"
    )


def rejects(validated_df: DataFrame) -> DataFrame:
    """Return the rejected messages with their original payload and rejection reason."""
    return validated_df.filter("reason IS NOT NULL").select(*REJECT_SCHEMA)


def load_readings(validated_df: DataFrame, path: str) -> DataFrame:
    """Append the `readings` to the table at `path`, skipping rows already loaded, and return the table."""
    return _insert_new_rows(
        readings(validated_df), AppendLog(validated_df.sparkSession, path, TELEMETRY)
    )


def quarantine(validated_df: DataFrame, path: str) -> DataFrame:
    """Append new `rejects` to the table at `path` and return the table.

    Each task has only a few rejects, so they are rebalanced to avoid small files.
    """
    return _insert_new_rows(
        rejects(validated_df).hint("rebalance"),
        AppendLog(validated_df.sparkSession, path, REJECT_SCHEMA),
    )


def _insert_new_rows(df: DataFrame, table: AppendLog) -> DataFrame:
    table.append(df.join(table.read().select("seq"), "seq", "anti"))
    return table.read()


def deduplicate_readings(telemetry: DataFrame) -> DataFrame:
    """Deduplicate readings by content, keeping the lowest ``seq``. Arrival times are dropped."""
    return telemetry.groupBy(*READING_CONTENT_COLUMNS).agg(F.min("seq").alias("seq"))
