"""Reference SQL statements keyed by query name, for the queries that define one."""

from wardlight.plans import (
    alert_reports_sql,
    boards_sql,
    detection_sql,
    models_sql,
    reading_reports_sql,
    streams_sql,
)
from wardlight.plans.catalog import QUERIES

STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (
        detection_sql,
        boards_sql,
        streams_sql,
        reading_reports_sql,
        alert_reports_sql,
        models_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}
