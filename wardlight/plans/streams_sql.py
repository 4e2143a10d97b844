"""DuckDB SQL queries that reproduce the final results of `wardlight.plans.streams`."""

from wardlight.plans import boards_sql, detection_sql
from wardlight.plans.shared_sql import (
    SENSOR_CONTACT_READINGS,
    format_iso_timestamp,
    floor_timestamp,
    pins,
    rule_evaluations_sql,
    seconds,
)

_DETECTED = f"""(
    SELECT *, md5(concat_ws('|', patient_id, rule, event_type, epoch_us(detected_at), seq)) AS alert_id
    FROM {detection_sql.alerts_sql(detection_sql.TELEMETRY_PARSE)}
)"""

_CHANNEL = "unnest([if(upper(priority) = 'URGENT', 'urgent', 'warning'), 'archive']) AS channel"

ALERT_DETECTION_JOB = f"""
SELECT {_CHANNEL}, seq, rule, event_type, patient_id, severity, message, detected_at, incident_key,
    active_incident_count, alert_id, incident_id
FROM {_DETECTED}
"""

ALERT_ROUTING = (
    f"SELECT {_CHANNEL}, alert_id, patient_id, rule, severity, detected_at FROM alerts"
)

ALERT_ARCHIVE_JOB = f"""
SELECT NULL::BIGINT AS seq, alert_id AS given_id, * FROM alert_history
UNION ALL BY NAME
SELECT * FROM (
    SELECT *, coalesce(given_id, 'delivery-' || md5(concat_ws('|', seq, epoch_us(archived_at), raw_payload)))
        AS alert_id
    FROM ({boards_sql.ARCHIVE_NORMALIZE})
) ANTI JOIN alert_history USING (alert_id)
QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY seq) = 1
"""

NURSE_STATION_JOB = f"""
WITH changes AS (
    SELECT * FROM ({boards_sql.STATUS_CHANGELOG})
    QUALIFY row_number() OVER (PARTITION BY status_key ORDER BY seq DESC) = 1
)
SELECT * FROM ({boards_sql.STATUS_STORE}) ANTI JOIN changes USING (status_key)
UNION ALL
SELECT status_key, status, last_rule, last_message, location_zone, {format_iso_timestamp("changed_at")}
FROM changes WHERE change_type = 'upsert'
"""

_FINAL_MEMBERS = """(
    SELECT member_text FROM (
        SELECT member_text, NULL AS seq, 'pin' AS pin_action FROM pin_members
        UNION ALL SELECT patient_id::VARCHAR, seq, pin_action FROM pin_commands WHERE pin_action IN ('pin', 'unpin')
    )
    QUALIFY row_number() OVER (PARTITION BY member_text ORDER BY seq DESC NULLS LAST) = 1 AND pin_action = 'pin'
)"""

PIN_UPDATE_JOB = f"SELECT * FROM {pins(_FINAL_MEMBERS)}"

LIVE_BOARD_STREAM = f"""
SELECT patient_id, patient_name, status, last_rule, last_message, location_zone, updated_at, pinned, active_alert
FROM ({boards_sql.status_board_sql(boards_sql.status_scan_sql(NURSE_STATION_JOB), _FINAL_MEMBERS)})
"""

_NEWEST_FIRST = "detected_at DESC, event_type = 'ALERT', seq DESC, rule_order DESC, event_type = 'INCIDENT_ESCALATED'"

TELEMETRY_TO_BOARD_JOB = f"""
WITH detected AS MATERIALIZED {_DETECTED},
statuses AS (SELECT * FROM ({boards_sql.latest_statuses_sql("detected", _NEWEST_FIRST)}) WHERE patient_id >= 0)
SELECT patient_id, board_position, patient_name, b.status, b.last_rule, b.last_message, b.location_zone,
    statuses.updated_at AS status_at, pinned, active_alert,
    (SELECT count(*) FROM detected WHERE detected.patient_id = b.patient_id) AS archived_alerts
FROM ({boards_sql.status_board_sql("SELECT * FROM statuses")}) b LEFT JOIN statuses USING (patient_id)
"""

OPEN_INCIDENTS_STREAM = f"""
SELECT patient_id, rule, incident_key, arg_max(severity, peak) AS severity, incident_started_at AS started_at,
    count(*) FILTER (event_type = 'INCIDENT_HEARTBEAT') AS heartbeats,
    max(detected_at) FILTER (event_type != 'INCIDENT_ESCALATED') AS last_heartbeat_at,
    (SELECT max(t.ingest_ts) FROM telemetry t WHERE t.patient_id = e.patient_id) AS last_seen_at
FROM {detection_sql.incident_events()} e
GROUP BY patient_id, rule, open_seq, incident_key, incident_started_at HAVING bool_and(holds)
"""

INCIDENT_LIFECYCLE_STREAM = detection_sql.INCIDENT_LIFECYCLE

TREND_ALERTS_STREAM = f"""
SELECT patient_id, window_start, count(*) AS readings, avg(heart_rate) AS avg_heart_rate,
    if(avg_heart_rate < 45 OR avg_heart_rate > 130, 'URGENT', 'WARNING') AS priority,
    last(seq ORDER BY event_time, seq) AS last_seq
FROM (SELECT *, {floor_timestamp("event_time", 10)} AS window_start FROM telemetry)
WHERE {seconds("window_start", "ingest_ts")} <= 20
GROUP BY patient_id, window_start HAVING avg_heart_rate < 50 OR avg_heart_rate > 120
"""

COMBINED_VITALS_STREAM = f"""
SELECT patient_id, {floor_timestamp("ingest_ts", 10)} - to_seconds(back) AS window_start, count(*) AS readings,
    avg(heart_rate) AS avg_heart_rate, avg(oxygen_level) AS avg_oxygen
FROM {SENSOR_CONTACT_READINGS}, unnest([0, 10, 20]) slides(back)
GROUP BY ALL HAVING avg_oxygen < 90 AND (avg_heart_rate < 50 OR avg_heart_rate > 120)
"""

MONITORING_SESSIONS_STREAM = f"""
SELECT patient_id, min(ingest_ts) AS started_at, max(ingest_ts) AS ended_at, count(*) AS readings,
    count(*) FILTER (heart_rate <= 0 OR oxygen_level <= 0) AS lost_contact
FROM (
    SELECT *, count(*) FILTER (pause > 30) OVER (PARTITION BY patient_id ORDER BY ingest_ts, seq) AS session
    FROM (
        SELECT *, {seconds("lag(ingest_ts) OVER (PARTITION BY patient_id ORDER BY ingest_ts, seq)", "ingest_ts")}
            AS pause
        FROM telemetry
    )
) GROUP BY patient_id, session
"""

SILENT_INCIDENT_STREAM = f"""
WITH followed AS (
    SELECT *, coalesce(lead(ingest_ts) OVER (PARTITION BY patient_id ORDER BY ingest_ts, seq), max(ingest_ts) OVER ())
        AS quiet_until
    FROM telemetry
)
SELECT seq, patient_id, ingest_ts + INTERVAL 60 SECONDS AS alert_at,
    string_agg(rule, ',' ORDER BY rule_order) AS open_rules, coalesce(location_zone, 'Unknown') AS location_zone
FROM {rule_evaluations_sql("followed")} WHERE holds AND {seconds("ingest_ts", "quiet_until")} > 60 GROUP BY ALL
"""

TELEMETRY_DEDUP_STREAM = f"""
SELECT * FROM telemetry
WINDOW copies AS (
    PARTITION BY patient_id, event_time, heart_rate, oxygen_level, location_zone, movement_status, dementia_flag
    ORDER BY ingest_ts, seq
)
QUALIFY coalesce({seconds("lag(ingest_ts) OVER copies", "ingest_ts")} > 600, true)
"""

LATEST_VITALS_STREAM = f"""
SELECT patient_id, heart_rate, oxygen_level, vitals_at, location_zone, zone_at, last_seen_at
FROM (SELECT patient_id, max(ingest_ts) AS last_seen_at FROM telemetry GROUP BY ALL)
LEFT JOIN (
    SELECT DISTINCT ON (patient_id) patient_id, heart_rate, oxygen_level, event_time AS vitals_at
    FROM {SENSOR_CONTACT_READINGS} ORDER BY event_time DESC, seq DESC
) USING (patient_id)
LEFT JOIN (
    SELECT DISTINCT ON (patient_id) patient_id, location_zone, event_time AS zone_at
    FROM telemetry WHERE location_zone IS NOT NULL ORDER BY event_time DESC, seq DESC
) USING (patient_id)
"""

VITALS_HOURLY_STREAM = f"""
SELECT patient_id, {floor_timestamp("event_time", 3600)} AS hour_start, count(*) AS readings,
    avg(heart_rate) AS avg_heart_rate, stddev_samp(heart_rate) AS stddev_heart_rate,
    min(heart_rate) AS min_heart_rate, max(heart_rate) AS max_heart_rate,
    avg(oxygen_level) AS avg_oxygen, min(oxygen_level) AS min_oxygen
FROM {SENSOR_CONTACT_READINGS} GROUP BY ALL
"""

INCIDENT_TABLE_STREAM = """
SELECT a.patient_id, rule, incident_id,
    min(detected_at) FILTER (incident_event_type = 'INCIDENT_OPEN') AS opened_at,
    min(detected_at) FILTER (incident_event_type = 'INCIDENT_RESOLVED') AS resolved_at,
    count(DISTINCT alert_id) AS alerts,
    last(incident_event_type ORDER BY detected_at, alert_id) AS last_event_type,
    last(severity ORDER BY detected_at, alert_id) AS last_severity,
    if(r.patient_id IS NULL, 'Unknown', home_zone) AS home_zone
FROM alerts a LEFT JOIN registry r ON a.patient_id = r.patient_id WHERE incident_id IS NOT NULL GROUP BY ALL
"""

FALL_AFTER_LOW_OXYGEN_STREAM = f"""
WITH opens AS (SELECT DISTINCT * FROM alerts WHERE incident_event_type = 'INCIDENT_OPEN')
SELECT f.alert_id AS fall_alert_id, o.alert_id AS oxygen_alert_id, patient_id, f.detected_at AS fell_at,
    {seconds("o.detected_at", "f.detected_at")} AS gap_seconds, o.oxygen_level
FROM opens f JOIN opens o USING (patient_id)
WHERE f.rule = 'FALL_DETECTED' AND o.rule = 'VITALS_OXYGEN_LOW' AND gap_seconds BETWEEN 0 AND 300
"""

OVERDUE_INCIDENT_STREAM = """
SELECT * FROM (
    SELECT patient_id, rule, incident_id, min(detected_at) AS opened_at,
        min(detected_at) + INTERVAL 300 SECONDS AS due_at
    FROM alerts WHERE incident_id IS NOT NULL AND incident_event_type = 'INCIDENT_OPEN' GROUP BY ALL
) o
WHERE due_at < (SELECT max(detected_at) FROM alerts) AND NOT EXISTS (
    SELECT * FROM alerts r
    WHERE r.patient_id = o.patient_id AND r.rule = o.rule AND r.incident_id = o.incident_id
        AND r.incident_event_type = 'INCIDENT_RESOLVED' AND r.detected_at BETWEEN opened_at AND due_at
)
"""
