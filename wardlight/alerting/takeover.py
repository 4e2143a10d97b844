"""Bootstrap incident state from a previous detector, using only its published alerts.

Starting with empty state would orphan its open incidents and reopen them under new IDs. Instead, they are rebuilt
from their alerts and keep their original IDs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.rules import (
    ESCALATED,
    HEARTBEAT,
    INCIDENT_RULES,
    OPEN,
    RESOLVED,
)
from wardlight.operators.ranking import last_row_per_group
from wardlight.schemas import PUBLISHED_INCIDENT

# Sentinel open_seq for inherited incidents, which were not opened by any reading this detector processed.
_NO_SEQ = -(2**63)


def get_prior_incidents(alerts: DataFrame) -> DataFrame:
    """Rebuild each published incident from its alerts, with an ``outcome`` of closed, superseded or open.

    An unresolved incident is superseded if another incident for the same patient and rule has a more recent alert.
    """
    sort_key = "struct(detected_at, alert_id)"
    last_heartbeat_sql = (
        f"max(if(incident_event_type IN ('{OPEN}', '{HEARTBEAT}'), detected_at, NULL))"
    )
    incidents = (
        alerts.filter(
            F.isnotnull("incident_id")
            & F.col("rule").isin([rule.name for rule in INCIDENT_RULES])
        )
        .groupBy(*PUBLISHED_INCIDENT)
        .agg(
            F.expr("max(struct(detected_at, alert_id, severity)) AS last"),
            F.expr(f"bool_or(incident_event_type <=> '{RESOLVED}') AS closed"),
            F.expr(
                f"max_by(incident_key, if(incident_key IS NULL, NULL, {sort_key})) AS incident_key"
            ),
            F.expr(
                "coalesce(min(incident_started_at), min(detected_at)) AS started_at"
            ),
            F.expr(
                f"count(DISTINCT if(incident_event_type = '{HEARTBEAT}', alert_id, NULL)) AS heartbeats"
            ),
            F.expr(
                f"coalesce({last_heartbeat_sql}, min(detected_at)) AS last_heartbeat_at"
            ),
        )
    )
    current = last_row_per_group(
        incidents.select(*PUBLISHED_INCIDENT, "last"), ["patient_id", "rule"], ["last"]
    )
    outcome = F.expr(
        "CASE WHEN closed THEN 'closed' WHEN is_current THEN 'open' ELSE 'superseded' END"
    )
    return (
        incidents.join(
            current.selectExpr(*PUBLISHED_INCIDENT, "true AS is_current"),
            list(PUBLISHED_INCIDENT),
            "left",
        )
        .withColumn("outcome", outcome)
        .withColumns(
            {
                "severity": F.col("last.severity"),
                "last_seen_at": F.col("last.detected_at"),
            }
        )
        .drop("last", "closed", "is_current")
    )


def select_open_incidents(incidents: DataFrame) -> DataFrame:
    """Select the open incidents from `get_prior_incidents` as rows for the open incidents table."""
    return incidents.filter("outcome = 'open'").selectExpr(
        "*", "incident_id AS inherited_id", f"{_NO_SEQ}L AS open_seq"
    )


def get_incident_outcomes(
    prior_incidents: DataFrame, new_alerts: DataFrame
) -> DataFrame:
    """Update the outcomes from `get_prior_incidents` using `new_alerts`, which must include ``seq``."""

    def latest_event_sql(event_type: str, field: str) -> str:
        return f"max(if(incident_event_type = '{event_type}', struct(detected_at, seq, severity), NULL)).{field}"

    updates = new_alerts.groupBy(*PUBLISHED_INCIDENT).agg(
        F.count("*").alias("new_alerts"),
        F.expr(f"{latest_event_sql(ESCALATED, 'severity')} AS escalated_to"),
        F.expr(f"{latest_event_sql(RESOLVED, 'seq')} AS resolved_seq"),
        F.expr(f"{latest_event_sql(RESOLVED, 'detected_at')} AS resolved_at"),
    )
    return prior_incidents.join(updates, list(PUBLISHED_INCIDENT), "left").selectExpr(
        *PUBLISHED_INCIDENT,
        "if(resolved_seq IS NULL, outcome, 'resolved') AS outcome",
        "coalesce(escalated_to, severity) AS severity",
        "coalesce(new_alerts, 0) AS new_alerts",
        "resolved_seq",
        "resolved_at",
    )
