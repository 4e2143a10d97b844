"""DuckDB SQL reference queries for `wardlight.plans.boards`."""

from wardlight.plans.shared_sql import (
    STATUS_EFFECT,
    documents,
    parse_timestamp,
    is_number,
    format_iso_timestamp,
    pins,
    whole,
)

HAS_CONTENT = r"'[^\s\v]'"


def _text_or_default(key: str, default: str) -> str:
    is_nonblank_scalar = f"f['{key}'].kind NOT IN ('array', 'object') AND regexp_matches(f['{key}'].text, {HAS_CONTENT})"
    return f"if({is_nonblank_scalar}, f['{key}'].text, {default})"


ARCHIVE_NORMALIZE = f"""
SELECT seq, {_text_or_default("alert_id", "NULL")} AS given_id,
    coalesce(CASE WHEN {is_number("patient_id")} THEN {whole("patient_id", "BIGINT")}
        WHEN f['patient_id'].kind = 'boolean' THEN (f['patient_id'].text = 'true')::BIGINT END, -1) AS patient_id,
    {_text_or_default("rule", "'UNKNOWN_RULE'")} AS rule,
    {_text_or_default("severity", "'UNKNOWN'")} AS severity,
    {_text_or_default("location_zone", "'Unknown'")} AS location_zone,
    {_text_or_default("movement_status", "'Unknown'")} AS movement_status,
    {_text_or_default("message", "'No message'")} AS message,
    {_text_or_default("telemetry_timestamp", "'Unknown'")} AS telemetry_timestamp,
    {_text_or_default("detected_at", format_iso_timestamp("ingest_ts"))} AS detected_at,
    coalesce(source_queue, 'unknown') AS source_queue, ingest_ts AS archived_at, raw_payload, NOT valid AS parse_error,
    if(f['avg_heart_rate'].kind = 'number', TRY_CAST(f['avg_heart_rate'].text AS DOUBLE), NULL) AS avg_heart_rate,
    if(f['window_start'] IS NULL, NULL, {_text_or_default("window_start", "''")}) AS window_start,
    if(f['window_end'] IS NULL, NULL, {_text_or_default("window_end", "''")}) AS window_end
FROM {documents("archive_messages", "raw_payload")} WHERE regexp_matches(raw_payload, {HAS_CONTENT})
"""


def _count_field(key: str) -> str:
    return f"CASE WHEN {is_number(key)} THEN {whole(key, 'INT')} END AS {key}"


HISTORY_PAYLOAD_RECOVERY = f"""
SELECT alert_id, patient_id, rule, coalesce({parse_timestamp("detected_at")}, archived_at) AS detected_time,
    {_count_field("heart_rate")}, {_count_field("oxygen_level")}, {_count_field("active_incident_count")},
    if(f['dementia_flag'].kind = 'boolean', f['dementia_flag'].text = 'true', NULL) AS dementia_flag,
    if(f['incident_id'].kind = 'string', f['incident_id'].text, NULL) AS incident_id,
    if(f['incident_event_type'].kind = 'string', f['incident_event_type'].text, NULL) AS incident_event_type
FROM {documents("alert_history", "raw_payload")}
"""

STATION_MODE = "if(source_queue ILIKE '%warning%', 'warning', 'urgent')"

_RECEIVED = f"""(
    SELECT *, {STATION_MODE} AS station_mode,
        coalesce(f['patient_id'].text, 'unknown') AS patient_id,
        coalesce(f['rule'].text, 'UNKNOWN_RULE') AS rule,
        coalesce(f['incident_event_type'].text, 'ALERT') AS incident_event_type,
        coalesce(f['severity'].text, 'UNKNOWN') AS severity,
        coalesce(f['location_zone'].text, 'Unknown') AS location_zone,
        coalesce(f['message'].text, 'No message') AS message,
        coalesce(f['detected_at'].text, {format_iso_timestamp("ingest_ts")}) AS detected_at,
        f['active_incident_count'] AS still_open
    FROM {documents("station_messages", "raw_payload")} WHERE is_object
)"""

STATION_FEED = f"""
SELECT seq, station_mode, patient_id, rule, incident_event_type, severity, location_zone, message, detected_at
FROM {_RECEIVED}
"""

STATUS_CHANGELOG = rf"""
SELECT seq, 'patient_' || patient_id || '_status' AS status_key, if(deletes, 'delete', 'upsert') AS change_type,
    if(deletes, NULL, if(station_mode = 'warning', 'WARNING', 'CRITICAL')) AS status,
    if(deletes, NULL, rule) AS last_rule, if(deletes, NULL, message) AS last_message,
    if(deletes, NULL, location_zone) AS location_zone, ingest_ts AS changed_at
FROM (SELECT *, incident_event_type = 'INCIDENT_RESOLVED' OR rule = 'PATIENT_RECOVERED' AS deletes FROM {_RECEIVED})
WHERE incident_event_type != 'INCIDENT_RESOLVED' OR CASE
    WHEN still_open.kind = 'number' OR regexp_full_match(still_open.text, '[+-]?\d+')
        THEN TRY_CAST(still_open.text AS DOUBLE)
    WHEN still_open.kind = 'boolean' AND still_open.text = 'true' THEN 1 ELSE 0 END < 1
"""

STATUS_FIELDS = ("status", "last_rule", "last_message", "location_zone", "updated_at")

_ENTRIES = ", ".join(
    f"[e FOR e IN entries IF e.name = '{name}'][-1].content AS {name}"
    for name in STATUS_FIELDS
)
STATUS_STORE = f"SELECT status_key, {_ENTRIES} FROM status_records"


def status_scan_sql(store: str) -> str:
    return rf"""
    SELECT patient_id, coalesce(status, 'UNKNOWN') AS status, coalesce(last_rule, 'UNKNOWN_RULE') AS last_rule,
        coalesce(last_message, 'No message') AS last_message, coalesce(location_zone, 'Unknown') AS location_zone,
        coalesce(updated_at, 'Unknown') AS updated_at
    FROM (
        SELECT *, TRY_CAST(regexp_extract(status_key, '^patient_(\d+)_status$', 1) AS BIGINT) AS patient_id
        FROM ({store})
    )
    WHERE patient_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY length(status_key)) = 1
    """


STATUS_SCAN = status_scan_sql(STATUS_STORE)

PINNED_SCAN = f"SELECT DISTINCT patient_id FROM {pins()} WHERE patient_id IS NOT NULL"


def latest_statuses_sql(alerts: str, order_by: str) -> str:
    return f"""
    SELECT patient_id, status, alert_id, rule AS last_rule, message AS last_message, location_zone,
        detected_at AS updated_at
    FROM (SELECT *, {STATUS_EFFECT} AS status FROM {alerts}) WHERE status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY {order_by}) = 1 AND status != 'CLEARED'
    """


LATEST_STATUS = latest_statuses_sql("alerts", "detected_at DESC, alert_id DESC")

_CRITICAL = "(status ILIKE '%critical%' OR status ILIKE '%urgent%')"


def status_board_sql(statuses: str, pin_table: str = "pin_members") -> str:
    return f"""
    SELECT patient_id, row_number() OVER (ORDER BY pinned DESC, {_CRITICAL} DESC, patient_id) AS board_position,
        * EXCLUDE (patient_id)
    FROM (
        SELECT patient_id,
            if(registered, patient_name, 'Patient ' || patient_id) AS patient_name,
            if(registered, home_zone, 'Unknown') AS home_zone,
            coalesce(dementia_flag, false) AS dementia_flag,
            coalesce(baseline_heart_rate, 70) AS baseline_heart_rate,
            coalesce(baseline_oxygen_level, 96) AS baseline_oxygen_level,
            coalesce(s.status, 'NORMAL') AS status,
            coalesce(last_rule, 'NO_ACTIVE_ALERT') AS last_rule,
            coalesce(last_message, 'Monitored patient, no active alerts') AS last_message,
            coalesce(location_zone, if(registered, home_zone, 'Unknown')) AS location_zone,
            coalesce(updated_at::VARCHAR, 'N/A') AS updated_at,
            is_pin IS NOT NULL AS pinned, s.status IS NOT NULL AS active_alert
        FROM (SELECT *, true AS registered FROM registry)
        FULL JOIN ({statuses}) s USING (patient_id)
        FULL JOIN (SELECT DISTINCT patient_id, true AS is_pin FROM {pins(pin_table)} WHERE patient_id IS NOT NULL)
            USING (patient_id)
    )"""


STATUS_BOARD_JOB = status_board_sql(STATUS_SCAN)

DASHBOARD_CARDS = f"""
SELECT patient_id, if({_CRITICAL}, 'critical', 'normal') AS section,
    row_number() OVER (PARTITION BY {_CRITICAL} ORDER BY pinned DESC, patient_id) AS section_position,
    CASE WHEN {_CRITICAL} THEN 'critical' WHEN status ILIKE '%warning%' THEN 'warning' ELSE 'neutral' END AS badge,
    format('{{}} (ID {{}})', if(patient_name != '', patient_name, 'Patient ' || patient_id), patient_id) AS title,
    if(home_zone != '', home_zone, 'Unknown') AS home_label,
    if(active_alert, 'Active alert', 'Monitoring') AS state_label, if(dementia_flag, 'Yes', 'No') AS dementia_label,
    format('{{}} bpm / SpO2 {{}}%', baseline_heart_rate, baseline_oxygen_level) AS baseline_label, pinned
FROM ({STATUS_BOARD_JOB})
"""

BOARD_SUMMARY = f"""
SELECT count(*) AS patients, count(*) FILTER (pinned) AS pinned, count(*) FILTER ({_CRITICAL}) AS critical,
    count(*) FILTER (NOT {_CRITICAL}) AS normal
FROM ({STATUS_BOARD_JOB})
"""

BASELINE_REFRESH = """
SELECT patient_id, coalesce(pulse, baseline_heart_rate) AS baseline_heart_rate,
    coalesce(oxygen, baseline_oxygen_level) AS baseline_oxygen_level, coalesce(n, 0) AS calm_readings,
    coalesce(pulse != r.baseline_heart_rate OR oxygen != r.baseline_oxygen_level, false) AS changed
FROM registry r LEFT JOIN (
    SELECT patient_id, count(*) AS n,
        if(n >= 100, list_sort(list(heart_rate))[(n + 1) // 2], NULL) AS pulse,
        if(n >= 100, list_sort(list(oxygen_level))[(n + 1) // 2], NULL) AS oxygen
    FROM telemetry WHERE heart_rate BETWEEN 50 AND 120 AND oxygen_level BETWEEN 90 AND 100 GROUP BY patient_id
) USING (patient_id)
"""
