"""Derive each patient's current status from alerts, and read the status store.

The status depends on the channel of the latest alert, not its severity. A later warning therefore overwrites a
critical status even while an incident is open. Resolving one of several incidents leaves the record unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions import rules
from wardlight.operators.ranking import last_row_per_group, top_n_per_group

CRITICAL = "CRITICAL"
WARNING = "WARNING"
CLEARED = "CLEARED"

# Status record fields and their defaults for missing values.
FIELD_DEFAULTS = {
    "status": "UNKNOWN",
    "last_rule": rules.UNKNOWN_RULE,
    "last_message": rules.NO_MESSAGE,
    "location_zone": rules.UNKNOWN,
    "updated_at": rules.UNKNOWN,
}
STORED_STATUS_SCHEMA = {
    "status_key": "string",
    **dict.fromkeys(FIELD_DEFAULTS, "string"),
}

PATIENT_STATUS_SCHEMA = {
    "patient_id": "bigint",
    "status": "string",
    "alert_id": "string",
    "last_rule": "string",
    "last_message": "string",
    "location_zone": "string",
    "updated_at": "timestamp",
}

_KEY_FORMAT = "patient_%s_status"
_KEY_PATTERN = r"\Apatient_([0-9]+)_status\z"


def status_key(patient_id: Column | str) -> Column:
    return F.format_string(_KEY_FORMAT, patient_id)


def parse_status_key(key: Column | str) -> Column:
    """Extract the patient ID from a status key; null if the key is malformed or the ID is negative or overflows."""
    return F.regexp_extract(key, _KEY_PATTERN, 1).try_cast("bigint")


def status_update(is_urgent: Column, has_other_incidents: Column) -> Column:
    """Return the status an alert sets, `CLEARED` if it clears the status, or null for no change."""
    return (
        F.when(
            F.col("incident_event_type") == rules.RESOLVED,
            F.when(has_other_incidents, None).otherwise(CLEARED),
        )
        .when(F.col("rule") == rules.RECOVERY_RULE, CLEARED)
        .when(is_urgent, CRITICAL)
        .otherwise(WARNING)
    )


def with_status_update(alerts: DataFrame) -> DataFrame:
    """Add `status_update` to typed alerts as column ``status``, dropping alerts that produce no update."""
    updates = alerts.withColumn(
        "status", status_update(rules.is_urgent(), F.col("active_incident_count") > 0)
    )
    return updates.filter("status IS NOT NULL")


def to_statuses(alerts: DataFrame) -> DataFrame:
    """Apply `with_status_update` and rename columns to match `PATIENT_STATUS_SCHEMA`."""
    column_map = {
        "rule": "last_rule",
        "message": "last_message",
        "detected_at": "updated_at",
    }
    return with_status_update(alerts).withColumnsRenamed(column_map)


def get_latest_statuses(alerts: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each patient's latest status, unless cleared, with `extra_cols` from the alert that set it."""
    latest = last_row_per_group(
        to_statuses(alerts).select(*PATIENT_STATUS_SCHEMA, *extra_cols),
        ["patient_id"],
        ["updated_at", "alert_id"],
    )
    return latest.filter(F.col("status") != CLEARED).select(
        *PATIENT_STATUS_SCHEMA, *extra_cols
    )


def flatten_records(records: DataFrame) -> DataFrame:
    """Flatten arrays of named entries into `STORED_STATUS_SCHEMA` rows, keeping the last entry for duplicate names."""
    return records.selectExpr(
        "status_key",
        *(
            f"try_element_at(filter(entries, entry -> entry.name = '{name}'), -1).content AS {name}"
            for name in FIELD_DEFAULTS
        ),
    )


def scan(store: DataFrame) -> DataFrame:
    """Return one row per patient from `STORED_STATUS_SCHEMA` rows with a valid key.

    If zero padding gives an ID several keys, the shortest key is used.
    """
    parsed = store.withColumn("patient_id", parse_status_key("status_key")).filter(
        "patient_id IS NOT NULL"
    )
    deduplicated = top_n_per_group(
        parsed, ["patient_id"], [F.length("status_key")], 1, "_nth"
    )
    return deduplicated.select("patient_id", *FIELD_DEFAULTS).fillna(FIELD_DEFAULTS)
