"""Transform nurse station queue messages into a display feed and a status store changelog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.alerting import status
from wardlight.alerting.records import event_order
from wardlight.functions import json_fields as fields
from wardlight.functions import rules
from wardlight.functions.clock import iso_millis
from wardlight.operators.ranking import last_row_per_group
from wardlight.sources.stores import DELETED

URGENT_MODE, WARNING_MODE = MODES = ("urgent", "warning")

# Feed fields and their defaults for missing or null values.
_FEED_DEFAULTS = {
    "patient_id": "unknown",
    "rule": rules.UNKNOWN_RULE,
    "incident_event_type": rules.PLAIN_ALERT,
    "severity": "UNKNOWN",
    "location_zone": rules.UNKNOWN,
    "message": rules.NO_MESSAGE,
}
FEED_SCHEMA = {
    "seq": "bigint",
    **dict.fromkeys(("station_mode", *_FEED_DEFAULTS, "detected_at"), "string"),
}


def station_mode(mode: str | None = None) -> Column:
    """Return `mode` if set; otherwise warning if the queue name contains "warning", and urgent if not."""
    if mode is None:
        return F.when(
            F.lower("source_queue").contains(WARNING_MODE), WARNING_MODE
        ).otherwise(URGENT_MODE)
    if mode not in MODES:
        raise ValueError(f"station mode must be one of {MODES}, not {mode!r}")
    return F.lit(mode)


def _has_other_open_incidents() -> Column:
    """Check whether the payload reports at least one open incident, as a number, an integer string or true."""
    key = "active_incident_count"
    count = fields.text(key)
    is_numeric = count.rlike(r"\A[+-]?[0-9]+\z") | fields.has_type(key, "number")
    is_positive = F.coalesce(
        fields.get_integer(key, "bigint") > 0, ~count.startswith("-")
    )
    return F.when(count == "true", fields.has_type(key, "boolean")).when(
        is_numeric, is_positive
    )


def parse_deliveries(messages: DataFrame, mode: str | None = None) -> DataFrame:
    """Parse the station fields from each message. ``readable`` flags payloads that are valid JSON objects."""
    keys = [*_FEED_DEFAULTS, "detected_at", "active_incident_count"]
    return fields.with_parsed_json(messages, "raw_payload", keys).select(
        *messages.columns,
        fields.is_object().alias("readable"),
        station_mode(mode).alias("station_mode"),
        *(
            F.coalesce(fields.text(name), F.lit(default)).alias(name)
            for name, default in _FEED_DEFAULTS.items()
        ),
        F.coalesce(fields.text("detected_at"), iso_millis("ingest_ts")).alias(
            "detected_at"
        ),
        _has_other_open_incidents().alias("others_open"),
    )


def build_feed(deliveries: DataFrame) -> DataFrame:
    """Build the station feed from all readable deliveries, without deduplicating redeliveries."""
    return deliveries.filter("readable").select(*FEED_SCHEMA)


def build_changelog(deliveries: DataFrame) -> DataFrame:
    """Return an upsert or delete for each delivery that affects the status store."""
    new_status = status.status_update(
        F.col("station_mode") == URGENT_MODE, F.col("others_open")
    )
    is_upsert = F.col("status") != status.CLEARED
    column_map = {
        "status": "status",
        "last_rule": "rule",
        "last_message": "message",
        "location_zone": "location_zone",
    }
    return (
        deliveries.withColumn("status", new_status)
        .filter("readable AND status IS NOT NULL")
        .select(
            "seq",
            status.status_key("patient_id").alias("status_key"),
            F.when(is_upsert, "upsert").otherwise("delete").alias("change_type"),
            *(
                F.when(is_upsert, F.col(source)).alias(name)
                for name, source in column_map.items()
            ),
            F.col("ingest_ts").alias("changed_at"),
            event_order().alias("event_order"),
        )
    )


def net_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per key from `build_changelog`, ready to merge into the status store.

    On channels written by the detection job, alerts from the same reading share its ``seq``. The tie-breakers
    preserve their order.
    """
    return last_row_per_group(
        changes, ["status_key"], ["seq", "changed_at", "event_order"]
    ).withColumns(
        {
            "updated_at": iso_millis("changed_at"),
            DELETED: F.col("change_type") == "delete",
        }
    )
