"""DuckDB SQL fragments shared by the reference queries.

The queries define each result as simply as possible, using per-patient window functions and inequality joins. They
share no code with the Spark plans, so the tests compare two independent implementations.
"""


def floor_timestamp(timestamp: str, interval_seconds: int) -> str:
    return f"to_timestamp(floor(epoch_us({timestamp}) / {interval_seconds}000000) * {interval_seconds})"


def utc_date(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def seconds(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def format_iso_timestamp(timestamp: str) -> str:
    return f"strftime(make_timestamp(epoch_us({timestamp})), '%Y-%m-%dT%H:%M:%S.%gZ')"


def parse_timestamp(text: str) -> str:
    iso_pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
    return f"CASE WHEN regexp_full_match({text}, '{iso_pattern}') THEN TRY_CAST({text} AS TIMESTAMPTZ) END"


def zone(text: str) -> str:
    return rf"upper(regexp_replace({text}, '^[\s\v]+|[\s\v]+$', '', 'g'))"


def documents(table: str, payload: str) -> str:
    """Build a subquery that parses the table's JSON payload column.

    Adds ``valid``, ``is_object`` and ``f``, a map from each top-level key to its JSON type (``kind``) and ``text``.
    """
    masked_json = rf"""regexp_replace({payload}, '"(\\.|[^"\\])*"', '0', 'g')"""
    # DuckDB would reformat numbers, so pass them as tagged strings to preserve their original text.
    tokens = rf"""regexp_extract_all({payload}, '"(\\.|[^"\\])*"|[-\d][-+.\deE]*|[^-"\d]+')"""
    tagged_tokens = rf"""[if(regexp_matches(token, '^[-\d]'), '"~number~' || token || '"', token) FOR token IN {tokens}]"""
    return rf"""(
        SELECT *, (
            SELECT map(list(key), list(field)) FROM (
                SELECT key, arg_max({{
                    'kind': CASE WHEN starts_with(value ->> '$', '~number~') THEN 'number'
                        WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END,
                    'text': regexp_replace(value ->> '$', '"?~number~([^"]*)"?', '\1', 'g')
                }}, id) AS field
                FROM json_each(CASE WHEN is_object THEN array_to_string({tagged_tokens}, '') ELSE '{{}}' END) GROUP BY key
            )
        ) AS f
        FROM (
            SELECT *,
                coalesce(json_valid({payload}) AND NOT regexp_matches({masked_json}, '(?i)nan|inf|,\s*[]}}]'), false) AS valid,
                valid AND regexp_matches({payload}, '^\s*[{{]') AS is_object
            FROM {table}
        )
    )"""


def is_number(key: str) -> str:
    return rf"(f['{key}'].kind = 'number' OR regexp_full_match(f['{key}'].text, '[+-]?\d+(\.\d+)?'))"


def whole(key: str, sql_type: str) -> str:
    """Build an expression that truncates a numeric field (see `is_number`) to an integer, or null on overflow."""
    text = f"f['{key}'].text"
    return f"""CASE WHEN {text} ILIKE '%e%' THEN TRY_CAST(trunc(TRY_CAST({text} AS DOUBLE)) AS {sql_type})
        ELSE TRY_CAST(split_part({text}, '.', 1) AS {sql_type}) END"""


def rule_evaluations_sql(readings: str = "telemetry", clock: str = "ingest_ts") -> str:
    """Build a subquery that evaluates every rule against every reading.

    ``holds`` flags a match on the current reading and ``held`` a match on the patient's previous one. ``incident``
    is the running incident number per patient and rule.
    """
    return f"""(
        SELECT *, count(*) FILTER (holds AND NOT held)
            OVER (PARTITION BY patient_id, rule ORDER BY clock, seq) AS incident
        FROM (
            SELECT *, lag(holds, 1, false) OVER (PARTITION BY patient_id, rule ORDER BY clock, seq) AS held
            FROM (
                SELECT *, {clock} AS clock,
                    coalesce(lower(movement_status) = 'recovered', false) AS recovered,
                    NOT recovered AND coalesce(CASE rule_order
                        WHEN 1 THEN oxygen_level < 90
                        WHEN 2 THEN lower(location_zone) = 'exit gate'
                        ELSE lower(movement_status) = 'fall detected' END, false) AS holds,
                    CASE rule_order WHEN 1 THEN if(oxygen_level < 85, 4, 3) WHEN 2 THEN if(dementia_flag, 3, 2)
                        ELSE 3 END AS rank
                FROM {readings},
                    (VALUES (1, 'VITALS_OXYGEN_LOW'), (2, 'GEOFENCE_EXIT_GATE'), (3, 'FALL_DETECTED'))
                        r(rule_order, rule)
            )
        )
    )"""


def pins(members: str = "pin_members") -> str:
    parsed_id = r"CASE WHEN regexp_full_match(member_text, '[+-]?\d+') THEN TRY_CAST(member_text AS BIGINT) END"
    return f"(SELECT member_text, {parsed_id} AS patient_id FROM {members})"


SENSOR_CONTACT_READINGS = (
    "(SELECT * FROM telemetry WHERE heart_rate > 0 AND oxygen_level > 0)"
)

STATUS_EFFECT = """CASE
    WHEN incident_event_type = 'INCIDENT_RESOLVED' THEN if(active_incident_count > 0, NULL, 'CLEARED')
    WHEN rule = 'PATIENT_RECOVERED' THEN 'CLEARED'
    WHEN upper(priority) = 'URGENT' THEN 'CRITICAL'
    ELSE 'WARNING' END"""
