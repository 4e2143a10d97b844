"""DuckDB reference queries for `wardlight.plans.reading_reports`."""

from wardlight.plans import detection_sql
from wardlight.plans.shared_sql import (
    SENSOR_CONTACT_READINGS,
    utc_date,
    documents,
    floor_timestamp,
    rule_evaluations_sql,
    seconds,
    zone,
)

_BY_ARRIVAL = "(PARTITION BY patient_id ORDER BY ingest_ts, seq)"
_BY_DEVICE_TIME = "(PARTITION BY patient_id ORDER BY event_time, seq)"

INCIDENT_EPISODES = f"""
SELECT min(seq) FILTER (NOT held) AS open_seq, rule, patient_id, min(clock) AS started_at,
    min(clock) FILTER (NOT holds) AS ended_at, {seconds("started_at", "ended_at")} AS duration_seconds,
    CASE WHEN bool_and(holds) THEN 'open' WHEN bool_or(recovered) THEN 'recovered' ELSE 'cleared' END AS ended_by,
    count(*) FILTER (holds) AS readings, min(oxygen_level) FILTER (holds) AS min_oxygen,
    CASE rule WHEN 'VITALS_OXYGEN_LOW' THEN if(min_oxygen < 85, 'SEVERE_CRITICAL', 'CRITICAL')
        WHEN 'GEOFENCE_EXIT_GATE' THEN if(bool_or(holds AND dementia_flag), 'HIGH_RISK', 'ELEVATED_RISK')
        ELSE 'CRITICAL' END AS peak_severity
FROM {rule_evaluations_sql()} WHERE holds OR held GROUP BY patient_id, rule, incident
"""

HEARTBEAT_INTERVAL_SWEEP = " UNION ALL ".join(f"""
    SELECT {interval} AS interval_seconds, rule, count(*) FILTER (event_type = 'INCIDENT_OPEN') AS incidents,
        count(*) FILTER (event_type = 'INCIDENT_HEARTBEAT') AS heartbeats,
        count(DISTINCT open_seq) FILTER (event_type = 'INCIDENT_HEARTBEAT') AS reminded_incidents
    FROM unnest(['VITALS_OXYGEN_LOW', 'GEOFENCE_EXIT_GATE', 'FALL_DETECTED']) rules(rule)
    LEFT JOIN {detection_sql.incident_events(interval=interval)} USING (rule) GROUP BY rule
    """ for interval in (15, 30, 60, 120, 300))

OXYGEN_THRESHOLD_SWEEP = f"""
WITH runs AS (
    SELECT threshold, patient_id, {seconds("min(ingest_ts)", "max(ingest_ts)")} AS lasted FROM (
        SELECT *, oxygen_level < threshold AND lower(movement_status) IS DISTINCT FROM 'recovered' AS below,
            count(*) FILTER (NOT below) OVER (PARTITION BY patient_id, threshold ORDER BY ingest_ts, seq) AS run
        FROM telemetry, range(85, 93) thresholds(threshold)
    ) WHERE below GROUP BY threshold, patient_id, run
)
SELECT t.threshold::INT AS threshold, delay_seconds, count(patient_id) AS alarms, count(DISTINCT patient_id) AS patients
FROM range(85, 93) t(threshold) CROSS JOIN unnest([0, 10, 30]) d(delay_seconds)
LEFT JOIN runs ON runs.threshold = t.threshold AND lasted >= delay_seconds GROUP BY ALL
"""

ALERT_SUPPRESSION_REPORT = f"""
SELECT {utc_date("detected_at")} AS alert_date, rule, count(*) FILTER (event_type IS NULL) AS per_reading_alerts,
    count(*) FILTER (event_type = 'INCIDENT_OPEN') AS opens,
    count(*) FILTER (event_type = 'INCIDENT_ESCALATED') AS escalations,
    count(*) FILTER (event_type = 'INCIDENT_HEARTBEAT') AS heartbeats,
    count(*) FILTER (event_type = 'INCIDENT_RESOLVED') AS resolutions,
    count(event_type) / nullif(per_reading_alerts, 0) AS event_ratio
FROM ({detection_sql.STATELESS_ALERTS} UNION ALL BY NAME {detection_sql.INCIDENT_LIFECYCLE})
WHERE rule != 'PATIENT_RECOVERED' GROUP BY alert_date, rule
"""

INCIDENT_HOTSPOTS = f"""
WITH zoned AS (
    SELECT *, coalesce(nullif({zone("location_zone")}, ''), 'UNKNOWN') AS zone_name,
        count(*) OVER (PARTITION BY zone_name) AS zone_readings
    FROM telemetry
)
SELECT zone_name, rule, count(*) AS incidents, count(DISTINCT patient_id) AS patients, zone_readings,
    1000 * count(*) / zone_readings AS per_1000_readings
FROM {rule_evaluations_sql("zoned")} WHERE holds AND NOT held GROUP BY zone_name, rule, zone_readings
"""

VITALS_BEFORE_FALL = f"""
SELECT f.seq, f.patient_id, f.event_time AS fell_at, count(r.seq) AS readings, avg(r.heart_rate) AS avg_heart_rate,
    min(r.oxygen_level) AS min_oxygen, last(r.movement_status ORDER BY r.event_time, r.seq) AS last_movement
FROM (SELECT * FROM {rule_evaluations_sql()} WHERE rule = 'FALL_DETECTED' AND holds AND NOT held) f
LEFT JOIN {SENSOR_CONTACT_READINGS} r ON r.patient_id = f.patient_id
    AND r.event_time >= f.event_time - INTERVAL 120 SECONDS AND r.event_time < f.event_time
GROUP BY ALL
"""

TREND_EPISODES = f"""
SELECT patient_id, min(window_start) AS started_at, max(window_end) AS ended_at, direction, count(*) AS windows,
    count(*) FILTER (priority = 'URGENT') AS urgent_windows,
    if(direction = 'low', min(avg_heart_rate), max(avg_heart_rate)) AS extreme_mean
FROM (
    SELECT *, if(avg_heart_rate < 50, 'low', 'high') AS direction,
        epoch(window_start) - 10 * row_number() OVER (PARTITION BY patient_id, direction ORDER BY window_start) AS run
    FROM {detection_sql.trend_findings_sql()}
) GROUP BY patient_id, direction, run
"""

PATIENT_DAILY_SUMMARY = f"""
SELECT patient_id, report_date, readings, avg_heart_rate, min_oxygen, oxygen_incidents, geofence_incidents,
    fall_incidents, coalesce(trend_alerts, 0) AS trend_alerts,
    coalesce(baseline_heart_rate, 70) AS baseline_heart_rate,
    coalesce(baseline_oxygen_level, 96) AS baseline_oxygen_level
FROM (
    SELECT patient_id, {utc_date("ingest_ts")} AS report_date, count(DISTINCT seq) AS readings,
        avg(heart_rate) FILTER (heart_rate > 0 AND oxygen_level > 0) AS avg_heart_rate,
        min(oxygen_level) FILTER (heart_rate > 0 AND oxygen_level > 0) AS min_oxygen,
        count(*) FILTER (holds AND NOT held AND rule_order = 1) AS oxygen_incidents,
        count(*) FILTER (holds AND NOT held AND rule_order = 2) AS geofence_incidents,
        count(*) FILTER (holds AND NOT held AND rule_order = 3) AS fall_incidents
    FROM {rule_evaluations_sql()} GROUP BY ALL
)
LEFT JOIN (
    SELECT patient_id, {utc_date("window_start")} AS report_date, count(*) AS trend_alerts
    FROM {detection_sql.trend_findings_sql()} GROUP BY ALL
) USING (patient_id, report_date)
LEFT JOIN registry USING (patient_id)
"""

BASELINE_DEVIATION = f"""
SELECT patient_id, {floor_timestamp("event_time", 60)} AS minute_start, count(*) AS readings,
    avg(heart_rate - coalesce(baseline_heart_rate, 70)) AS heart_rate_delta,
    avg(oxygen_level - coalesce(baseline_oxygen_level, 96)) AS oxygen_delta
FROM {SENSOR_CONTACT_READINGS} LEFT JOIN registry USING (patient_id)
GROUP BY ALL HAVING abs(heart_rate_delta) >= 20 OR oxygen_delta <= -4
"""

ROLLING_VITALS = f"""
SELECT seq, patient_id, event_time, count(*) OVER w AS readings, avg(heart_rate) OVER w AS avg_heart_rate,
    avg(oxygen_level) OVER w AS avg_oxygen, min(oxygen_level) OVER w AS min_oxygen
FROM {SENSOR_CONTACT_READINGS} WINDOW w AS (PARTITION BY patient_id ORDER BY epoch_us(event_time) RANGE 59999999 PRECEDING)
"""

VITALS_RESAMPLE = f"""
WITH slots AS (
    SELECT patient_id, {floor_timestamp("event_time", 10)} AS slot_start, count(*) AS readings,
        avg(heart_rate) AS heart_rate, avg(oxygen_level) AS oxygen_level
    FROM {SENSOR_CONTACT_READINGS} GROUP BY ALL
), gaps AS (
    SELECT *, {seconds("slot_start", "lead(slot_start) OVER w")} / 10 AS steps,
        lead(heart_rate) OVER w - heart_rate AS pulse_change, lead(oxygen_level) OVER w - oxygen_level AS oxygen_change
    FROM slots WINDOW w AS (PARTITION BY patient_id ORDER BY slot_start)
)
SELECT * FROM slots
UNION ALL
SELECT patient_id, slot_start + to_seconds(10 * step), 0, heart_rate + pulse_change * step / steps,
    oxygen_level + oxygen_change * step / steps
FROM gaps, range(1, 7) r(step) WHERE step < steps AND steps <= 7
"""

LOW_OXYGEN_BURDEN = f"""
SELECT patient_id, {utc_date("event_time")} AS report_date, sum(lasts) AS monitored_seconds,
    sum(if(oxygen_level < 90, lasts, 0)) AS low_seconds, sum(if(oxygen_level < 85, lasts, 0)) AS severe_seconds,
    low_seconds / nullif(monitored_seconds, 0) AS low_share
FROM (
    SELECT *, least(coalesce({seconds("event_time", f"lead(event_time) OVER {_BY_DEVICE_TIME}")}, 0), 10) AS lasts
    FROM telemetry WHERE oxygen_level > 0
) GROUP BY patient_id, report_date
"""

INGEST_QUALITY_REPORT = f"""
SELECT {floor_timestamp("ingest_ts", 3600)} AS hour_start, count(*) AS messages, count(*) FILTER (reason IS NULL) AS accepted,
    count(*) FILTER (reason = 'empty') AS empty, count(*) FILTER (reason = 'malformed') AS malformed,
    count(*) FILTER (reason = 'missing_field') AS missing_field,
    count(*) FILTER (reason = 'out_of_range') AS out_of_range,
    count(*) FILTER (reason IS NULL AND 0 IN (heart_rate, oxygen_level)) AS zero_vitals,
    count(*) FILTER (reason IS NULL AND device_time IS NULL) AS no_device_time
FROM {detection_sql.VALIDATED} GROUP BY ALL
"""

PAYLOAD_FIELD_PROFILE = f"""
SELECT {utc_date("ingest_ts")} AS ingest_date, field.key AS field_name, field.value.kind AS json_type,
    count(*) AS messages, min(seq) AS first_seq,
    field.key IN ('patient_id', 'heart_rate', 'oxygen_level', 'location_zone', 'movement_status', 'dementia_flag',
        'timestamp') AS expected
FROM (SELECT seq, ingest_ts, unnest(map_entries(f)) AS field FROM {documents("raw_telemetry", "payload")}) GROUP BY ALL
"""

LATE_READING_REPORT = f"""
SELECT patient_id, count(*) AS readings, count(*) FILTER (delay < 0) AS ahead, count(*) FILTER (delay > 10) AS delayed,
    count(*) FILTER (event_time < newest) AS out_of_order,
    list_sort(list(delay))[(count(*) + 1) // 2] AS median_delay_seconds, max(delay) AS max_delay_seconds
FROM (
    SELECT *, {seconds("event_time", "ingest_ts")} AS delay, max(event_time) OVER {_BY_ARRIVAL} AS newest
    FROM telemetry
) GROUP BY patient_id
"""

SENSOR_FLATLINES = f"""
SELECT first(seq ORDER BY event_time, seq) AS first_seq, patient_id, min(event_time) AS started_at,
    max(event_time) AS ended_at, count(*) AS readings, heart_rate, oxygen_level
FROM (
    SELECT *, count(*) FILTER (same IS NOT TRUE) OVER {_BY_DEVICE_TIME} AS run FROM (
        SELECT *, heart_rate = lag(heart_rate) OVER w AND oxygen_level = lag(oxygen_level) OVER w
            AND {seconds("lag(event_time) OVER w", "event_time")} <= 30 AS same
        FROM telemetry WINDOW w AS {_BY_DEVICE_TIME}
    )
) GROUP BY patient_id, run, heart_rate, oxygen_level HAVING readings >= 10 AND {seconds("started_at", "ended_at")} >= 30
"""

LOST_CONTACT_INCIDENTS = f"""
SELECT patient_id, count(*) AS oxygen_incidents, count(*) FILTER (list_max(levels) <= 0) AS false_incidents,
    count(*) FILTER (list_min(levels) <= 0 AND list_min([level FOR level IN levels IF level > 0]) >= 85) AS false_severe
FROM (
    SELECT patient_id, list(oxygen_level) AS levels FROM {rule_evaluations_sql()}
    WHERE holds AND rule = 'VITALS_OXYGEN_LOW' GROUP BY patient_id, incident
) GROUP BY patient_id HAVING false_incidents + false_severe > 0
"""

ARRIVAL_DISTORTION = f"""
SELECT {utc_date("event_time")} AS report_date, rule, count(*) FILTER (live.holds AND backfill.holds) AS agreed,
    count(*) FILTER (backfill.holds IS NULL) AS live_only, count(*) FILTER (live.holds IS NULL) AS backfill_only
FROM (SELECT * FROM {rule_evaluations_sql()} WHERE holds AND NOT held) live
FULL JOIN (
    SELECT * FROM {rule_evaluations_sql(f"({detection_sql.WITHOUT_RESENDS})", "event_time")} WHERE holds AND NOT held
) backfill USING (seq, rule, event_time) GROUP BY ALL
"""

REGISTRY_MISMATCHES = """
SELECT t.patient_id, if(r.patient_id IS NULL, 'unregistered', 'dementia_mismatch') AS problem,
    count(*) AS affected_readings, min(ingest_ts) AS first_at, max(ingest_ts) AS last_at
FROM telemetry t LEFT JOIN registry r ON t.patient_id = r.patient_id
WHERE r.patient_id IS NULL OR t.dementia_flag != r.dementia_flag GROUP BY ALL
UNION ALL SELECT patient_id, 'no_readings', 0, NULL, NULL FROM registry ANTI JOIN telemetry USING (patient_id)
"""

APPROX_NOISY_PATIENTS = f"""
SELECT hour_start, patient_id, hour_readings, count(*) AS estimated_readings
FROM (
    SELECT *, {floor_timestamp("ingest_ts", 3600)} AS hour_start, count(*) OVER (PARTITION BY hour_start) AS hour_readings
    FROM telemetry
) GROUP BY ALL HAVING 50 * count(*) >= hour_readings
"""

_LOCATED = f"(SELECT *, {zone('location_zone')} AS zone_name FROM telemetry WHERE zone_name NOT IN ('', 'UNKNOWN'))"

_FOLLOWED = f"""(
    SELECT *, if({seconds("lag(event_time) OVER w", "event_time")} <= 60, lag(zone_name) OVER w, NULL) AS from_zone
    FROM {_LOCATED} WINDOW w AS {_BY_DEVICE_TIME}
)"""

ZONE_VISITS = f"""
SELECT first(seq ORDER BY event_time, seq) AS first_seq, patient_id, zone_name, min(event_time) AS entered_at,
    max(event_time) AS last_seen_at, count(*) AS readings, coalesce(zone_name = {zone("home_zone")}, false) AS at_home
FROM (SELECT *, count(*) FILTER (from_zone IS DISTINCT FROM zone_name) OVER {_BY_DEVICE_TIME} AS visit FROM {_FOLLOWED})
LEFT JOIN registry USING (patient_id) GROUP BY patient_id, visit, zone_name, home_zone
"""

ZONE_TRANSITIONS = f"""
SELECT from_zone, zone_name AS to_zone, count(*) AS moves, count(DISTINCT patient_id) AS patients,
    count(*) / sum(count(*)) OVER (PARTITION BY from_zone) AS move_share
FROM {_FOLLOWED} WHERE from_zone != zone_name GROUP BY from_zone, zone_name
"""

EXIT_PROBABILITY = f"""
WITH RECURSIVE routes AS MATERIALIZED ({ZONE_TRANSITIONS}),
arrivals AS (
    SELECT 'EXIT GATE' AS zone_name, 0 AS step, 1::DOUBLE AS chance
    UNION ALL
    SELECT from_zone, step + 1, sum(move_share * chance) FROM arrivals JOIN routes ON to_zone = zone_name
    WHERE from_zone != 'EXIT GATE' AND step < 20 GROUP BY ALL
), rings AS (
    SELECT 0 AS min_moves, ['EXIT GATE'] AS ring, ['EXIT GATE'] AS seen
    UNION ALL
    SELECT min_moves + 1, list(DISTINCT from_zone), seen || list(DISTINCT from_zone)
    FROM rings JOIN routes ON list_contains(ring, to_zone) AND NOT list_contains(seen, from_zone)
    GROUP BY min_moves, seen
)
SELECT zone_name, coalesce(chance, 0) AS exit_probability, min_moves
FROM (SELECT DISTINCT unnest([from_zone, to_zone]) AS zone_name FROM routes)
LEFT JOIN (SELECT zone_name, sum(chance) AS chance FROM arrivals GROUP BY ALL) USING (zone_name)
LEFT JOIN (SELECT unnest(ring) AS zone_name, min_moves FROM rings) USING (zone_name)
"""

MEETINGS = f"""(
    WITH present AS (
        SELECT DISTINCT patient_id, zone_name, {floor_timestamp("event_time", 60)} AS met_at
        FROM {_LOCATED} WHERE zone_name NOT LIKE 'EXIT%'
    )
    SELECT DISTINCT a.patient_id AS patient_a, b.patient_id AS patient_b, met_at
    FROM present a JOIN present b USING (zone_name, met_at) WHERE a.patient_id != b.patient_id
)"""

ZONE_CONTACTS = f"""
SELECT patient_a, patient_b, count(*) AS shared_minutes, min(met_at) AS first_minute, max(met_at) AS last_minute
FROM {MEETINGS} WHERE patient_a < patient_b GROUP BY ALL
"""

CONTACT_CLUSTERS = f"""
WITH RECURSIVE links AS MATERIALIZED (SELECT DISTINCT patient_a, patient_b FROM {MEETINGS}),
reached AS (
    SELECT patient_id, patient_id AS other FROM telemetry
    UNION SELECT patient_id, patient_b FROM reached JOIN links ON other = patient_a
)
SELECT patient_id, min(other) AS cluster_id, count(*) AS cluster_size,
    (SELECT count(*) FROM links WHERE patient_a = patient_id) AS direct_contacts
FROM reached GROUP BY patient_id
"""
