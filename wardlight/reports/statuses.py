"""Reports on status board history, masked incidents and staff response times."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.alerting import pins
from wardlight.alerting.records import deduplicate_alerts
from wardlight.alerting.status import (
    CLEARED,
    CRITICAL,
    WARNING,
    get_latest_statuses,
    with_status_update,
)
from wardlight.functions.clock import HOUR, period_number, plus_seconds, seconds_between
from wardlight.functions.rules import OPEN, RESOLVED, TREND_RULE
from wardlight.operators.timeline import BY_DETECTION, Timeline
from wardlight.reports.incidents import nonzero_incident_spans
from wardlight.schemas import PUBLISHED_INCIDENT
from wardlight.scratch import checkpointed


def status_periods(alerts: DataFrame) -> DataFrame:
    """Return each patient's status history as validity intervals. ``valid_to`` is null for the current status."""
    runs = BY_DETECTION.runs(
        deduplicate_alerts(
            with_status_update(alerts), "patient_id", "detected_at", "status"
        ),
        ["status"],
        lambda prev, alert: prev.status == alert.status,
        keep=F.col("first.status") != CLEARED,
    )
    return runs.selectExpr(
        "first.alert_id AS first_alert_id",
        "patient_id",
        "first.status",
        "first.detected_at AS valid_from",
        "next.detected_at AS valid_to",
        "length AS alerts",
    )


def stale_statuses(alerts: DataFrame, max_age_seconds: int = HOUR) -> DataFrame:
    """Return current statuses that have not been updated for more than `max_age_seconds`, as of the latest alert.

    Only a resolution or a recovery clears a status. ``cause`` explains why it was not cleared:

    - ``trend_ended``: it was set by a trend alert, and no alert is emitted when a trend ends.
    - ``no_incident``: it was set by an alert without an incident, so there is nothing to resolve.
    - ``set_after_resolution``: it was set by an event that followed its incident's resolution.
    - ``others_never_resolved``: its incident was resolved while others were open, and those were never resolved.
    - ``never_resolved``: its incident is still open, or the resolution event was lost.
    """
    age = seconds_between("updated_at", alerts.agg(F.max("detected_at")).scalar())
    stale = (
        get_latest_statuses(alerts, "incident_id")
        .withColumns({"age_seconds": age, "rule": F.col("last_rule")})
        .filter(F.col("age_seconds") > max_age_seconds)
    )
    resolutions = (
        alerts.filter(F.col("incident_event_type") == RESOLVED)
        .groupBy(*PUBLISHED_INCIDENT)
        .agg(F.expr("max(struct(detected_at AS updated_at, alert_id)) AS resolution"))
    )
    cause = f"""CASE
        WHEN last_rule = '{TREND_RULE}' THEN 'trend_ended'
        WHEN incident_id IS NULL THEN 'no_incident'
        WHEN resolution IS NULL THEN 'never_resolved'
        WHEN resolution < struct(updated_at, alert_id) THEN 'set_after_resolution'
        ELSE 'others_never_resolved'
    END AS cause"""
    return stale.join(resolutions, list(PUBLISHED_INCIDENT), "left").selectExpr(
        "patient_id", "status", "last_rule", "updated_at", "age_seconds", cause
    )


def hourly_census(alerts: DataFrame, commands: DataFrame) -> DataFrame:
    """Return a snapshot of the board's counters at each hour boundary between the first and last alert.

    Events are aggregated to one row per patient and hour, then to one row of counter deltas per hour. Each window
    partition therefore holds at most one row per hour, and no cross join of patients and hours is needed.
    """

    def ceil_to_hour(time_col: str) -> Column:
        return period_number(F.timestamp_micros(F.unix_micros(time_col) - 1), HOUR) + 1

    status_updates = with_status_update(alerts).select(
        "patient_id",
        ceil_to_hour("detected_at").alias("hour"),
        F.struct("detected_at", "alert_id", "status").alias("effect"),
    )
    pin_commands = pins.parse_commands(commands).select(
        "patient_id",
        ceil_to_hour("ingest_ts").alias("hour"),
        F.struct("seq", "pins").alias("request"),
    )
    counters = {
        "critical": f"effect.status <=> '{CRITICAL}'",
        "warning": f"effect.status <=> '{WARNING}'",
        "pinned": "request.pins <=> true",
        "pinned_critical": f"request.pins <=> true AND effect.status <=> '{CRITICAL}'",
    }
    patient_window = Window.partitionBy("patient_id").orderBy("hour")
    deltas = (
        status_updates.unionByName(pin_commands, allowMissingColumns=True)
        .groupBy("patient_id", "hour")
        .agg(F.max("effect").alias("effect"), F.max("request").alias("request"))
        .withColumns(
            {name: F.max(name).over(patient_window) for name in ("effect", "request")}
        )
        .withColumns(
            {name: F.expr(f"int({condition})") for name, condition in counters.items()}
        )
        .select(
            "hour",
            *(
                (F.col(name) - F.lag(name, 1, 0).over(patient_window)).alias(name)
                for name in counters
            ),
        )
    )
    first_hour = F.min(ceil_to_hour("detected_at"))
    last_hour = F.max(period_number("detected_at", HOUR))
    hour_spine = (
        alerts.agg(first_hour.alias("first"), last_hour.alias("last"))
        .filter("first <= last")
        .selectExpr("explode(sequence(first, last)) AS hour", "true AS reported")
    )
    return (
        deltas.unionByName(hour_spine, allowMissingColumns=True)
        .groupBy("hour")
        .agg(
            F.max("reported").alias("reported"),
            *(F.sum(name).alias(name) for name in counters),
        )
        .withColumns(
            {
                name: F.zeroifnull(F.sum(name).over(Window.orderBy("hour")))
                for name in counters
            }
        )
        .filter("reported")
        .selectExpr(f"timestamp_seconds(hour * {HOUR}) AS census_at", *counters)
    )


def masked_incidents(alerts: DataFrame) -> DataFrame:
    """Return incidents during which an alert downgraded or cleared the patient's status.

    To avoid a range join, both endpoints of each span are unioned into the patient's timeline of masking alerts.
    The number of alerts inside a span is the reverse cumulative count at its start minus the count at its end.
    """
    # On timestamp ties, ends sort before masking alerts and starts sort after them, so both bounds are exclusive.
    endpoints = nonzero_incident_spans(alerts).selectExpr(
        *PUBLISHED_INCIDENT, "stack(2, started_at, 1, ended_at, -1) AS (at, side)"
    )
    non_critical_updates = with_status_update(alerts).filter(
        F.col("status") != CRITICAL
    )
    masking_alerts = deduplicate_alerts(
        non_critical_updates, "patient_id", "detected_at", "status"
    ).selectExpr("patient_id", "detected_at AS at", "0 AS side", "status")
    running_counts = Timeline(("patient_id",), "at", ("side",)).running(
        checkpointed(endpoints.unionByName(masking_alerts, allowMissingColumns=True)),
        to_come={
            "warnings": (F.sum, F.expr(f"int(status <=> '{WARNING}')")),
            "clears": (F.sum, F.expr(f"int(status <=> '{CLEARED}')")),
            "next_mask": (F.min, F.expr("if(side = 0, at, NULL)")),
        },
    )
    return (
        running_counts.filter("side != 0")
        .groupBy(*PUBLISHED_INCIDENT)
        .agg(
            F.expr("sum(side * warnings) AS warnings"),
            F.expr("sum(side * clears) AS clears"),
            F.min("next_mask").alias("first_masked_at"),
        )
        .filter("warnings + clears > 0")
    )


def pin_response_times(
    alerts: DataFrame, commands: DataFrame, within_seconds: int = HOUR
) -> DataFrame:
    """For each open event, report whether the patient was already pinned and, if not, the time to the next pin.

    Implements a backward and forward as-of join as running aggregates over the union of open events and commands.
    """
    open_events = deduplicate_alerts(
        alerts.filter(F.col("incident_event_type") == OPEN),
        "patient_id",
        "rule",
        "detected_at",
    )
    pin_commands = (
        pins.parse_commands(commands)
        .selectExpr("patient_id", "ingest_ts AS detected_at", "seq", "pins")
        .distinct()
    )
    # An open event sorts before commands with the same timestamp.
    events = open_events.unionByName(pin_commands, allowMissingColumns=True).withColumn(
        "is_request", F.isnotnull("seq")
    )
    events_with_pins = Timeline(
        ("patient_id",), "detected_at", ("is_request",)
    ).running(
        checkpointed(events),
        so_far={
            "last_request": (
                F.max,
                F.expr("if(is_request, struct(detected_at, seq, pins), NULL)"),
            )
        },
        to_come={"next_pin": (F.min, F.expr("if(pins, detected_at, NULL)"))},
    )
    already_pinned = F.expr("last_request.pins <=> true")
    next_pin = F.col("next_pin")
    pinned_at = F.when(
        ~already_pinned & (next_pin <= plus_seconds("detected_at", within_seconds)),
        next_pin,
    )
    return events_with_pins.filter("NOT is_request").select(
        "alert_id",
        "patient_id",
        "rule",
        already_pinned.alias("already_pinned"),
        pinned_at.alias("pinned_at"),
        seconds_between("detected_at", pinned_at).alias("response_seconds"),
    )
