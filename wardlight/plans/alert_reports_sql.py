"""DuckDB SQL reference queries for `wardlight.plans.alert_reports`."""

from wardlight.plans.boards_sql import HAS_CONTENT, LATEST_STATUS
from wardlight.plans.shared_sql import (
    STATUS_EFFECT,
    utc_date,
    documents,
    parse_timestamp,
    floor_timestamp,
    seconds,
)

_ALERTS = f"""(
    SELECT *, {STATUS_EFFECT} AS status, coalesce(upper(priority) = 'URGENT', false) AS urgent,
        incident_event_type IS NOT DISTINCT FROM 'INCIDENT_OPEN' AS opens,
        incident_event_type IS NOT DISTINCT FROM 'INCIDENT_RESOLVED' AS resolves,
        CASE WHEN upper(severity) = 'SEVERE_CRITICAL' THEN 4 WHEN upper(severity) IN ('CRITICAL', 'HIGH_RISK') THEN 3
            WHEN upper(severity) IN ('ELEVATED_RISK', 'WARNING', 'TREND_ALERT') THEN 2 ELSE 1 END AS rank
    FROM (SELECT DISTINCT * FROM alerts)
)"""

_SPANS = f"""(
    SELECT patient_id, rule, incident_id, min(detected_at) AS started_at, max(detected_at) AS ended_at,
        count(*) AS alerts
    FROM {_ALERTS} WHERE incident_id IS NOT NULL GROUP BY ALL
)"""

_REQUESTS = "(SELECT * FROM pin_commands WHERE pin_action IN ('pin', 'unpin'))"

_HOURS = f"""(
    SELECT unnest(generate_series({floor_timestamp("min(detected_at)", 3600)}, max(detected_at), INTERVAL 1 HOUR)) AS hour_start
    FROM alerts
)"""

INCIDENT_DURATION_STATS = f"""
SELECT rule, peak_rank, count(*) AS incidents, count(*) - count(lasted) AS unresolved, avg(lasted) AS mean_seconds,
    list_sort(list(lasted), 'ASC', 'NULLS LAST')[(count(lasted) + 1) // 2] AS median_seconds,
    list_sort(list(lasted), 'ASC', 'NULLS LAST')[(9 * count(lasted) + 9) // 10] AS p90_seconds,
    max(lasted) AS max_seconds
FROM (
    SELECT rule, max(rank) AS peak_rank,
        min({seconds("opened_at", "detected_at")}) FILTER (resolves AND detected_at >= opened_at) AS lasted
    FROM (
        SELECT *, min(detected_at) FILTER (opens) OVER (PARTITION BY patient_id, rule, incident_id) AS opened_at
        FROM {_ALERTS} WHERE incident_id IS NOT NULL
    ) WHERE opened_at IS NOT NULL GROUP BY patient_id, rule, incident_id
) GROUP BY rule, peak_rank
"""

INCIDENT_FLAPPING = f"""
SELECT patient_id, rule, first(incident_id ORDER BY started_at, incident_id) AS first_incident_id,
    min(started_at) AS started_at, max(ended_at) AS ended_at, count(*) AS incidents, sum(alerts)::BIGINT AS alerts
FROM (
    SELECT *, count(*) FILTER ({seconds("latest_end", "started_at")} > 30)
        OVER (PARTITION BY patient_id, rule ORDER BY started_at, incident_id) AS chain
    FROM (
        SELECT *, max(ended_at) OVER (
            PARTITION BY patient_id, rule ORDER BY started_at, incident_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS latest_end FROM {_SPANS}
    )
) GROUP BY patient_id, rule, chain HAVING count(*) >= 3
"""

CONCURRENT_INCIDENTS = f"""
SELECT patient_id, a.rule AS rule_a, a.incident_id AS incident_a, b.rule AS rule_b, b.incident_id AS incident_b,
    greatest(a.started_at, b.started_at) AS overlap_start, least(a.ended_at, b.ended_at) AS overlap_end
FROM {_SPANS} a JOIN {_SPANS} b USING (patient_id) WHERE a.rule < b.rule AND overlap_start < overlap_end
"""

INCIDENT_PEAK_LOAD = f"""
WITH clipped AS (
    SELECT hour_start, greatest(started_at, hour_start) AS started_at, ended_at,
        count(*) OVER (PARTITION BY hour_start) AS incidents
    FROM {_HOURS} JOIN {_SPANS} ON started_at < hour_start + INTERVAL 1 HOUR AND ended_at > hour_start
    WHERE started_at < ended_at
)
SELECT hour_start, incidents, count(*) AS peak_open, peak_at
FROM (SELECT DISTINCT hour_start, started_at AS peak_at FROM clipped) JOIN clipped USING (hour_start)
WHERE started_at <= peak_at AND peak_at < ended_at GROUP BY hour_start, incidents, peak_at
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY peak_open DESC, peak_at) = 1
"""

INCIDENT_SEQUENCE_AUDIT = f"""
SELECT * FROM (
    SELECT patient_id, rule, incident_id, unnest([
        if(NOT bool_or(opens), 'no_open', NULL), if(count(*) FILTER (opens) > 1, 'repeated_open', NULL),
        if(NOT bool_or(resolves), 'unresolved', NULL), if(bool_or(was_resolved), 'event_after_resolve', NULL),
        if(bool_or(NOT resolves AND rank < highest), 'severity_drop', NULL)
    ]) AS problem, count(*) AS alerts, max(detected_at) AS last_at
    FROM (
        SELECT *, bool_or(resolves) OVER earlier AS was_resolved,
            max(rank) FILTER (NOT resolves) OVER earlier AS highest
        FROM {_ALERTS} WHERE incident_id IS NOT NULL
        WINDOW earlier AS (
            PARTITION BY patient_id, rule, incident_id ORDER BY detected_at, alert_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
    ) GROUP BY patient_id, rule, incident_id
) WHERE problem IS NOT NULL
"""

ALERT_VOLUME_ROLLUP = f"""
SELECT (3 - grouping(alert_date) - grouping(rule) - grouping(severity))::INT AS depth, alert_date, rule, severity,
    count(*) AS alerts, count(*) FILTER (urgent) AS urgent_alerts, count(DISTINCT patient_id) AS patients
FROM (SELECT *, {utc_date("detected_at")} AS alert_date FROM {_ALERTS})
GROUP BY ROLLUP (alert_date, rule, severity) HAVING count(*) > 0
"""

_NAME = "if(registered, patient_name, 'Patient ' || patient_id) AS patient_name"
_REGISTRY = "(SELECT *, true AS registered FROM registry)"

TOP_ALERTING_PATIENTS = f"""
SELECT alert_date, row_number() OVER (PARTITION BY alert_date ORDER BY urgent_alerts DESC, patient_id)::INT AS place,
    patient_id, {_NAME}, if(registered, home_zone, 'Unknown') AS home_zone, urgent_alerts,
    urgent_alerts / sum(urgent_alerts) OVER (PARTITION BY alert_date) AS day_share
FROM (
    SELECT {utc_date("detected_at")} AS alert_date, patient_id, count(*) AS urgent_alerts
    FROM {_ALERTS} WHERE urgent GROUP BY ALL
) LEFT JOIN {_REGISTRY} USING (patient_id) QUALIFY place <= 10
"""

DEMENTIA_COHORT_RATES = f"""
SELECT r.dementia_flag, rule, hour(make_timestamp(epoch_us(detected_at)))::INT AS hour_of_day, count(*) AS opens,
    count(DISTINCT patient_id) AS patients, cohort_size, 100 * count(*) / cohort_size AS opens_per_100
FROM {_ALERTS} a
JOIN (SELECT *, count(*) OVER (PARTITION BY dementia_flag) AS cohort_size FROM registry) r USING (patient_id)
WHERE a.opens GROUP BY r.dementia_flag, rule, hour_of_day, cohort_size
"""

ALERT_STORMS = f"""
SELECT first(alert_id ORDER BY detected_at, alert_id) AS first_alert_id, patient_id, min(detected_at) AS started_at,
    max(detected_at) AS ended_at, count(*) AS alerts, max(recent) AS peak_load
FROM (
    SELECT *, count(*) FILTER (recent < 10) OVER (PARTITION BY patient_id ORDER BY detected_at, alert_id) AS storm
    FROM (
        SELECT *, count(*) OVER (PARTITION BY patient_id ORDER BY epoch_us(detected_at) RANGE 300000000 PRECEDING)
            AS recent
        FROM {_ALERTS}
    )
) WHERE recent >= 10 GROUP BY patient_id, storm
"""

STATUS_HISTORY = f"""
SELECT first(alert_id ORDER BY detected_at, alert_id) AS first_alert_id, patient_id, status,
    min(detected_at) AS valid_from, lead(valid_from) OVER (PARTITION BY patient_id ORDER BY run) AS valid_to,
    count(*) AS alerts
FROM (
    SELECT *, count(*) FILTER (changes) OVER (PARTITION BY patient_id ORDER BY detected_at, alert_id) AS run FROM (
        SELECT *, status != lag(status) OVER (PARTITION BY patient_id ORDER BY detected_at, alert_id) AS changes
        FROM {_ALERTS} WHERE status IS NOT NULL
    )
) GROUP BY patient_id, run, status QUALIFY status != 'CLEARED'
"""

_ITS_RESOLUTIONS = """
    FROM alerts WHERE incident_event_type = 'INCIDENT_RESOLVED'
        AND patient_id = setter.patient_id AND rule = setter.rule AND incident_id = setter.incident_id
"""

STALE_STATUSES = f"""
SELECT * FROM (
    SELECT patient_id, status, last_rule, updated_at,
        {seconds("updated_at", "(SELECT max(detected_at) FROM alerts)")} AS age_seconds,
        CASE
            WHEN last_rule = 'HEART_RATE_TREND_10S' THEN 'trend_ended'
            WHEN setter.incident_id IS NULL THEN 'no_incident'
            WHEN EXISTS ({_ITS_RESOLUTIONS} AND (detected_at, alert_id) > (setter.detected_at, setter.alert_id))
                THEN 'others_never_resolved'
            WHEN EXISTS ({_ITS_RESOLUTIONS}) THEN 'set_after_resolution'
            ELSE 'never_resolved'
        END AS cause
    FROM ({LATEST_STATUS}) JOIN (SELECT DISTINCT * FROM alerts) AS setter USING (patient_id, alert_id)
) WHERE age_seconds > 3600
"""

STATUS_CENSUS_HOURLY = f"""
WITH censuses AS (
    SELECT hour_start AS census_at FROM {_HOURS} WHERE hour_start >= (SELECT min(detected_at) FROM alerts)
)
SELECT census_at, count(*) FILTER (status = 'CRITICAL') AS critical, count(*) FILTER (status = 'WARNING') AS warning,
    count(*) FILTER (is_pinned) AS pinned, count(*) FILTER (is_pinned AND status = 'CRITICAL') AS pinned_critical
FROM (
    SELECT census_at, patient_id, arg_max(status, (detected_at, alert_id)) AS status
    FROM censuses JOIN {_ALERTS} ON detected_at <= census_at WHERE status IS NOT NULL GROUP BY ALL
) FULL JOIN (
    SELECT census_at, patient_id, arg_max(pin_action = 'pin', seq) AS is_pinned
    FROM censuses JOIN {_REQUESTS} ON ingest_ts <= census_at GROUP BY ALL
) USING (census_at, patient_id) RIGHT JOIN censuses USING (census_at) GROUP BY census_at
"""

MASKED_INCIDENTS = f"""
SELECT patient_id, s.rule, s.incident_id, count(*) FILTER (status = 'WARNING') AS warnings,
    count(*) FILTER (status = 'CLEARED') AS clears, min(detected_at) AS first_masked_at
FROM {_SPANS} s JOIN {_ALERTS} USING (patient_id)
WHERE status != 'CRITICAL' AND detected_at > started_at AND detected_at < ended_at GROUP BY ALL
"""

PIN_RESPONSE_TIMES = f"""
SELECT alert_id, patient_id, rule,
    coalesce(arg_max(pin_action = 'pin', (ingest_ts, seq)) FILTER (ingest_ts < detected_at), false) AS already_pinned,
    if(already_pinned, NULL, min(ingest_ts) FILTER (
        pin_action = 'pin' AND {seconds("detected_at", "ingest_ts")} BETWEEN 0 AND 3600
    )) AS pinned_at,
    {seconds("detected_at", "pinned_at")} AS response_seconds
FROM {_ALERTS} LEFT JOIN {_REQUESTS} USING (patient_id) WHERE opens GROUP BY alert_id, patient_id, rule, detected_at
"""

PATIENT_ALERT_TIMELINE = f"""
SELECT patient_id, row_number() OVER newest_first::INT AS recency, {_NAME}, alert_id, rule, severity, detected_time,
    {seconds("lead(detected_time) OVER newest_first", "detected_time")} AS seconds_since_previous
FROM (SELECT *, coalesce({parse_timestamp("detected_at")}, archived_at) AS detected_time FROM alert_history)
LEFT JOIN {_REGISTRY} USING (patient_id) WHERE NOT parse_error AND patient_id >= 0
WINDOW newest_first AS (PARTITION BY patient_id ORDER BY detected_time DESC, alert_id DESC) QUALIFY recency <= 10
"""

_DELIVERIES = "(SELECT *, false AS to_archive FROM station_messages UNION ALL SELECT *, true FROM archive_messages)"

ARCHIVE_RECONCILIATION = f"""
SELECT alert_id,
    CASE WHEN archive_deliveries = 0 AND NOT in_history THEN 'not_archived'
        WHEN station_deliveries = 0 THEN 'not_delivered'
        WHEN payload_versions > 1 THEN 'conflict' END AS problem,
    station_deliveries, archive_deliveries, payload_versions, in_history
FROM (
    SELECT *, alert_id IN (SELECT alert_id FROM alert_history) AS in_history FROM (
        SELECT f['alert_id'].text AS alert_id, count(*) FILTER (NOT to_archive) AS station_deliveries,
            count(*) FILTER (to_archive) AS archive_deliveries,
            count(DISTINCT raw_payload) FILTER (to_archive) AS payload_versions
        FROM {documents(_DELIVERIES, "raw_payload")}
        WHERE f['alert_id'].kind = 'string' AND regexp_matches(f['alert_id'].text, {HAS_CONTENT}) GROUP BY ALL
    )
) WHERE problem IS NOT NULL
"""
