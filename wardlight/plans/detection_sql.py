"""DuckDB reference queries for `wardlight.plans.detection`."""

from wardlight.plans.shared_sql import (
    utc_date,
    documents,
    parse_timestamp,
    is_number,
    format_iso_timestamp,
    floor_timestamp,
    rule_evaluations_sql,
    whole,
    zone,
)


def _required_number_field(key: str, sql_type: str) -> str:
    is_true = f"f['{key}'].kind = 'boolean' AND f['{key}'].text = 'true'"
    return f"CASE WHEN {is_number(key)} THEN {whole(key, sql_type)} WHEN {is_true} THEN 1 ELSE 0 END AS {key}"


def _label_field(key: str) -> str:
    return f"if(f['{key}'].kind IN ('array', 'object'), '', coalesce(f['{key}'].text, 'Unknown')) AS {key}"


VALIDATED = rf"""(
    SELECT seq, ingest_ts, payload,
        {_required_number_field("patient_id", "BIGINT")}, {_required_number_field("heart_rate", "INT")}, {_required_number_field("oxygen_level", "INT")},
        {_label_field("location_zone")}, {_label_field("movement_status")},
        coalesce(f['dementia_flag'].text = 'true' OR f['dementia_flag'].kind = 'number'
            AND regexp_full_match(f['dementia_flag'].text, '-?[1-9]\d*'), false) AS dementia_flag,
        {parse_timestamp("f['timestamp'].text")} AS device_time,
        CASE WHEN payload IS NULL OR regexp_full_match(payload, '[\s\v]*') THEN 'empty'
            WHEN NOT valid THEN 'malformed'
            WHEN f['patient_id'] IS NULL OR f['heart_rate'] IS NULL OR f['oxygen_level'] IS NULL THEN 'missing_field'
            WHEN patient_id IS NULL OR heart_rate IS NULL OR oxygen_level IS NULL THEN 'out_of_range' END AS reason
    FROM {documents("raw_telemetry", "payload")}
)"""

TELEMETRY_PARSE = f"""
SELECT seq, patient_id, coalesce(device_time, ingest_ts) AS event_time, ingest_ts, heart_rate, oxygen_level,
    location_zone, movement_status, dementia_flag
FROM {VALIDATED} WHERE reason IS NULL
"""

TELEMETRY_REJECTS = (
    f"SELECT seq, ingest_ts, reason, payload FROM {VALIDATED} WHERE reason IS NOT NULL"
)

_ZONE = "coalesce(location_zone, 'Unknown')"
_BREACH = """format('Geofence breach: patient {} entered Exit Gate (dementia={})',
    patient_id, coalesce(dementia_flag, false))"""
_FALL = f"format('Fall detected for patient {{}} in {{}}', patient_id, {_ZONE})"


def _severity_sql(rank: str) -> str:
    return f"""CASE WHEN {rank} = 4 THEN 'SEVERE_CRITICAL' WHEN {rank} = 2 THEN 'ELEVATED_RISK'
        WHEN rule_order = 2 THEN 'HIGH_RISK' ELSE 'CRITICAL' END"""


def incident_events(
    readings: str = "telemetry", clock: str = "ingest_ts", interval: int = 60
) -> str:
    """Build a subquery that returns each incident event with the columns of its source reading."""
    return f"""(
    WITH RECURSIVE steps AS MATERIALIZED (
        SELECT *,
            CAST(sum(holds::INT - held::INT) OVER (PARTITION BY patient_id ORDER BY clock, seq, rule_order) AS INT)
                AS active_incident_count,
            first(clock) OVER run AS incident_started_at,
            first(seq) OVER run AS open_seq,
            first({_ZONE}) OVER run AS open_zone,
            max(rank) OVER run AS peak,
            max(rank) OVER (run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS peak_before
        FROM {rule_evaluations_sql(readings, clock)} WHERE holds OR held
        WINDOW run AS (PARTITION BY patient_id, rule, incident ORDER BY clock, seq)
    ), beats AS (
        SELECT rule, open_seq, clock, seq FROM steps WHERE NOT held
        UNION ALL
        SELECT rule, open_seq, min(s.clock), min({{'clock': s.clock, 'seq': s.seq}}).seq
        FROM beats b JOIN steps s USING (rule, open_seq)
        WHERE s.holds AND epoch_us(s.clock) >= epoch_us(b.clock) + {interval}000000 GROUP BY rule, open_seq
    ), events AS (
        SELECT *, 'INCIDENT_OPEN' AS event_type FROM steps WHERE NOT held
        UNION ALL SELECT *, 'INCIDENT_ESCALATED' FROM steps WHERE holds AND rank > peak_before
        UNION ALL SELECT *, 'INCIDENT_HEARTBEAT' FROM steps SEMI JOIN beats USING (rule, seq) WHERE held
        UNION ALL SELECT *, 'INCIDENT_RESOLVED' FROM steps WHERE NOT holds
    )
    SELECT *, clock AS detected_at, 'URGENT' AS priority, event_type AS incident_event_type,
        if(holds, {_severity_sql("peak")}, 'NORMAL') AS severity,
        CASE rule_order WHEN 2 THEN {_BREACH} WHEN 3 THEN {_FALL}
            ELSE format('Oxygen alert: patient {{}} in {{}} has SpO2={{}}%', patient_id, {_ZONE}, oxygen_level)
        END AS finding,
        CASE WHEN event_type = 'INCIDENT_OPEN' THEN finding
            WHEN event_type = 'INCIDENT_HEARTBEAT' THEN 'Incident still active. ' || finding
            WHEN holds
                THEN format('Severity escalated from {{}} to {{}}. {{}}', {_severity_sql("peak_before")}, severity, finding)
            WHEN recovered
                THEN 'Patient recovered. ' || ['Oxygen', 'Geofence', 'Fall'][rule_order] || ' incident resolved.'
            ELSE 'Patient returned to normal for this rule' END AS message,
        concat_ws('|', patient_id, rule, replace({zone("open_zone")}, ' ', '_')) AS incident_key,
        md5(concat_ws('|', patient_id, rule, open_seq, epoch_us(incident_started_at))) AS incident_id,
        incident_key || '|' || incident_id AS dedup_key
    FROM events
)"""


def _window_totals_sql(readings: str = "telemetry", clock: str = "ingest_ts") -> str:
    """Build a subquery that returns the last reading per patient and window, with the window's aggregates."""
    return f"""(
    SELECT *, count(*) OVER w AS readings, CAST(sum(heart_rate) OVER w AS BIGINT) AS heart_rate_sum,
        avg(heart_rate) OVER w AS avg_heart_rate
    FROM (SELECT *, {floor_timestamp(clock, 10)} AS window_start FROM {readings})
    WINDOW w AS (PARTITION BY patient_id, window_start)
    QUALIFY row_number() OVER (w ORDER BY {clock} DESC, seq DESC) = 1
)"""


def trend_findings_sql(readings: str = "telemetry", clock: str = "ingest_ts") -> str:
    return f"""(
    SELECT *, window_start + INTERVAL 10 SECONDS AS window_end, window_end AS detected_at,
        if(avg_heart_rate < 45 OR avg_heart_rate > 130, 'URGENT', 'WARNING') AS priority,
        'HEART_RATE_TREND_10S' AS rule, 'TREND_ALERT' AS severity, 'ALERT' AS event_type,
        (20 * abs(heart_rate_sum) + readings) // (2 * readings) AS tenths,
        format('Heart-rate trend alert for patient {{}}: avg bpm {{}}{{}}.{{}} over 10s window',
            patient_id, if(heart_rate_sum < 0, '-', ''), tenths // 10, tenths % 10) AS message
    FROM {_window_totals_sql(readings, clock)} WHERE avg_heart_rate < 50 OR avg_heart_rate > 120
)"""


def alerts_sql(readings: str, clock: str = "ingest_ts") -> str:
    return f"""(
    WITH source AS MATERIALIZED ({readings})
    SELECT * FROM {incident_events("source", clock)} UNION ALL BY NAME SELECT * FROM {trend_findings_sql("source", clock)}
)"""


INCIDENT_LIFECYCLE = f"""
SELECT seq, rule, event_type, patient_id, severity, detected_at, incident_started_at, active_incident_count
FROM {incident_events()}
"""

INCIDENT_MESSAGES = f"""
SELECT seq, rule, event_type, patient_id, message, incident_key, incident_id, dedup_key FROM {incident_events()}
"""

HEART_RATE_WINDOWS = f"""
SELECT patient_id, window_start, readings, heart_rate_sum, avg_heart_rate,
    seq AS last_seq, heart_rate AS last_heart_rate, oxygen_level AS last_oxygen_level
FROM {_window_totals_sql()}
"""

TREND_ALERTS = f"""
SELECT patient_id, window_start, window_end, avg_heart_rate, priority, rule, severity, message,
    seq, heart_rate, oxygen_level, {_ZONE} AS location_zone
FROM {trend_findings_sql()}
"""

STATELESS_ALERTS = f"""
SELECT seq, rule, patient_id, 'URGENT' AS priority, severity, message, ingest_ts AS detected_at FROM (
    SELECT *, 'VITALS_OXYGEN_LOW' AS rule, 'CRITICAL' AS severity,
        format('Critical oxygen event for patient {{}} in {{}}: SpO2={{}}%', patient_id, {_ZONE}, oxygen_level)
            AS message
    FROM telemetry WHERE oxygen_level < 90
    UNION ALL SELECT *, 'GEOFENCE_EXIT_GATE', if(dementia_flag, 'HIGH_RISK', 'ELEVATED_RISK'), {_BREACH}
    FROM telemetry WHERE lower(location_zone) = 'exit gate'
    UNION ALL SELECT *, 'FALL_DETECTED', 'CRITICAL', {_FALL}
    FROM telemetry WHERE lower(movement_status) = 'fall detected'
    UNION ALL SELECT *, 'PATIENT_RECOVERED', 'NORMAL',
        format('Patient {{}} recovered and returned to baseline telemetry', patient_id)
    FROM telemetry WHERE lower(movement_status) = 'recovered'
)
"""

ALL_ALERTS = f"""
SELECT seq, md5(concat_ws('|', patient_id, rule, event_type, epoch_us(detected_at), seq)) AS alert_id,
    patient_id, detected_at, priority, rule, severity, message, heart_rate, oxygen_level, {_ZONE} AS location_zone,
    coalesce(movement_status, 'Unknown') AS movement_status, coalesce(dementia_flag, false) AS dementia_flag,
    {format_iso_timestamp("event_time")} AS telemetry_timestamp, avg_heart_rate, window_start, window_end,
    incident_event_type, incident_id, incident_key, incident_started_at, active_incident_count, dedup_key
FROM {alerts_sql("SELECT * FROM telemetry")}
"""

WITHOUT_RESENDS = (
    "SELECT * EXCLUDE (seq, ingest_ts), min(seq) AS seq FROM telemetry GROUP BY ALL"
)

ALERT_BACKFILL = f"""
SELECT seq, rule, event_type, patient_id, priority, severity, detected_at, {utc_date("detected_at")} AS alert_date,
    active_incident_count
FROM {alerts_sql(WITHOUT_RESENDS, "event_time")}
"""
