"""DuckDB reference queries for the `wardlight.plans.models` results that can be computed exactly."""

from wardlight.plans.shared_sql import SENSOR_CONTACT_READINGS, floor_timestamp

_STANDARDISED = ", ".join(
    f"coalesce(({feature} - avg({feature}) OVER ()) / nullif(stddev_pop({feature}) OVER (), 0), 0)"
    for feature in ("avg_heart_rate", "stddev_heart_rate", "avg_oxygen")
)

PATIENT_PROFILES = f"""
SELECT *, [{_STANDARDISED}] AS point FROM (
    SELECT patient_id, avg(heart_rate) AS avg_heart_rate, stddev_pop(heart_rate) AS stddev_heart_rate,
        avg(oxygen_level) AS avg_oxygen
    FROM {SENSOR_CONTACT_READINGS} GROUP BY ALL HAVING count(*) >= 30
)
"""

SIMILAR_PATIENTS = f"""
WITH profiles AS ({PATIENT_PROFILES})
SELECT patient_id, row_number() OVER (PARTITION BY patient_id ORDER BY distance, neighbour_id)::INT AS place,
    neighbour_id, distance
FROM (
    SELECT a.patient_id, b.patient_id AS neighbour_id, list_distance(a.point, b.point) AS distance
    FROM profiles a JOIN profiles b ON a.patient_id != b.patient_id
) QUALIFY place <= 5
"""

VITALS_ANOMALY_SCORES = f"""
SELECT seq, patient_id, heart_rate, oxygen_level,
    (vy * x * x - 2 * c * x * y + vx * y * y) / (vx * vy - c * c) AS score,
    heart_rate BETWEEN 50 AND 120 AND oxygen_level >= 90 AS within_limits
FROM (
    SELECT *, count(*) OVER p AS n, heart_rate - avg(heart_rate) OVER p AS x,
        oxygen_level - avg(oxygen_level) OVER p AS y, var_pop(heart_rate) OVER p AS vx,
        var_pop(oxygen_level) OVER p AS vy, covar_pop(heart_rate, oxygen_level) OVER p AS c
    FROM {SENSOR_CONTACT_READINGS} WINDOW p AS (PARTITION BY patient_id)
) WHERE n >= 30 AND vx * vy - c * c >= 0.000001 AND score > 13.82
"""

# Labelled examples for each supervised model. The `naive` column is the baseline that the model must match.

_WINDOWS = f"""(
    SELECT patient_id, {floor_timestamp("event_time", 10)} AS window_start,
        window_start >= (SELECT {floor_timestamp("max(ingest_ts)", 86400)} FROM telemetry) AS is_test,
        avg(heart_rate) AS pulse, avg(oxygen_level) AS oxygen, min(oxygen_level) AS lowest
    FROM {SENSOR_CONTACT_READINGS} GROUP BY ALL
)"""

LOW_OXYGEN_EXAMPLES = f"""
SELECT w.patient_id, w.window_start, bool_or(later.lowest < 90) AS label, w.is_test, -w.oxygen AS naive
FROM {_WINDOWS} w CROSS JOIN range(1, 7) steps(step) JOIN {_WINDOWS} later
    ON later.patient_id = w.patient_id AND later.window_start = w.window_start + to_seconds(10 * step)
WHERE w.lowest >= 90 GROUP BY ALL
"""

HEART_RATE_EXAMPLES = f"""
SELECT w.patient_id, w.window_start, w.is_test, later.pulse AS actual, w.pulse AS naive
FROM {_WINDOWS} w JOIN {_WINDOWS} later
    ON later.patient_id = w.patient_id AND later.window_start = w.window_start + INTERVAL 10 SECONDS
"""

_WEEK_AGO = "(SELECT max(detected_at) - INTERVAL 168 HOURS FROM alerts)"

ESCALATION_EXAMPLES = f"""
SELECT DISTINCT alert_id, patient_id, EXISTS (
    SELECT * FROM alerts e WHERE e.incident_event_type = 'INCIDENT_ESCALATED'
        AND e.patient_id = o.patient_id AND e.rule = o.rule AND e.incident_id = o.incident_id
) AS label, detected_at > {_WEEK_AGO} AS is_test, -oxygen_level AS naive
FROM alerts o
WHERE rule = 'VITALS_OXYGEN_LOW' AND incident_event_type = 'INCIDENT_OPEN' AND severity = 'CRITICAL'
    AND incident_id IS NOT NULL
"""

FALL_EXAMPLES = f"""
SELECT patient_id, count(DISTINCT alert_id) FILTER (NOT recent AND NOT old) AS recent_falls,
    coalesce(bool_or(recent), false) AS label, recent_falls AS naive
FROM registry LEFT JOIN (
    SELECT *, detected_at > {_WEEK_AGO} AS recent, detected_at <= {_WEEK_AGO} - INTERVAL 336 HOURS AS old
    FROM alerts WHERE rule = 'FALL_DETECTED' AND incident_event_type = 'INCIDENT_OPEN'
) USING (patient_id) GROUP BY patient_id
"""
