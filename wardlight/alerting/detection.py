"""Build complete alert records from stored readings."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.alerting import incidents, trends
from wardlight.alerting.incidents import IncidentTracker
from wardlight.alerting.ingest import deduplicate_readings
from wardlight.alerting.records import (
    DETECTED_ALERT_SCHEMA,
    to_alerts,
    get_context_columns,
)
from wardlight.functions import rules
from wardlight.functions.clock import period_number, plus_seconds, utc_date
from wardlight.functions.rules import INCIDENT_RULES, STATELESS_RULES, by_rule
from wardlight.operators.timeline import BY_DEVICE_TIME, SLICE, Timeline
from wardlight.scratch import Scratch, stored
from wardlight.sources.stores import DailyTable

DATED_ALERT = {**DETECTED_ALERT_SCHEMA, "alert_date": "date"}

_ALARMING = " OR ".join(rule.holds for rule in INCIDENT_RULES)
_READINGS_PER_SLICE = 250_000
_READINGS_PER_DRAW = 100


def all_alerts(
    readings: DataFrame, tracker: IncidentTracker = IncidentTracker()
) -> DataFrame:
    """Return all incident events and trend alerts, using the tracker's time column."""
    context_cols = get_context_columns(readings)
    events_df = incidents.with_event_details(
        incidents.build_events(tracker.track(readings, *context_cols))
    )
    windows_df = trends.heart_rate_windows(
        readings, *context_cols, clock=tracker.timeline.time
    )
    return to_alerts(events_df).union(to_alerts(trends.trend_alerts(windows_df)))


def stateless_alerts(readings: DataFrame) -> DataFrame:
    """Return an urgent alert per matching reading and rule. Needs no state or shuffle, and supports streaming."""
    matched_rules_sql = ", ".join(
        f"if({rule.matches}, '{rule.name}', NULL)" for rule in STATELESS_RULES
    )
    detections_df = (
        readings.filter(" OR ".join(rule.matches for rule in STATELESS_RULES))
        .selectExpr(
            "*",
            f"explode(array({matched_rules_sql})) AS rule",
            "ingest_ts AS detected_at",
        )
        .filter("rule IS NOT NULL")
        .withColumns(
            {
                "priority": F.lit(rules.URGENT),
                "severity": by_rule(
                    lambda rule: rule.severity_when(F.expr(rule.aggravated)),
                    STATELESS_RULES,
                ),
                "message": by_rule(lambda rule: F.expr(rule.message), STATELESS_RULES),
            }
        )
    )
    return to_alerts(detections_df)


def _midnight(day: date) -> Column:
    return F.lit(datetime.combine(day, time(), UTC))


def select_backfill_readings(
    readings: DataFrame, first_day: date | None, last_day: date | None
) -> DataFrame:
    """Select readings in the date range, plus earlier readings for incidents still open at the start of the range.

    One column-pruned pass over the history finds where those incidents start. The earliest start then bounds the scan.
    """
    if last_day is not None:
        readings = readings.filter(
            F.col("event_time") < _midnight(last_day + timedelta(days=1))
        )
    if first_day is None:
        return readings
    # Include the trend window ending at midnight, because its alert falls on the first day.
    first_window_start = plus_seconds(_midnight(first_day), -rules.TREND_WINDOW_SECONDS)
    open_incidents_df = stored(
        readings.filter(F.col("event_time") < first_window_start)
        .groupBy("patient_id")
        .agg(
            F.expr(
                f"coalesce(max(if({_ALARMING}, NULL, event_time)), min(event_time)) AS since"
            ),
            F.expr(f"max(if({_ALARMING}, event_time, NULL)) AS alarmed_at"),
        )
        .filter("alarmed_at >= since")
    )
    scan_start_micros = open_incidents_df.agg(
        F.unix_micros(F.least(F.min("since"), first_window_start))
    ).first()[0]
    return (
        readings.filter(
            F.col("event_time") >= F.timestamp_micros(F.lit(scan_start_micros))
        )
        .join(open_incidents_df, "patient_id", "left")
        .filter(F.col("event_time") >= F.coalesce("since", first_window_start))
    )


def _build_device_timeline(readings: DataFrame, scratch: Scratch) -> Timeline:
    """Build an evenly sliced device-time timeline. One column-pruned scan gives the slice count and boundaries."""
    sort_keys_df = readings.select(*BY_DEVICE_TIME.keys, *BY_DEVICE_TIME.order)
    sample_df = scratch.stored(sort_keys_df.sample(1 / _READINGS_PER_DRAW, seed=1))
    sample_count = sample_df.count()
    return BY_DEVICE_TIME.cut_for(
        sample_df,
        sample_count,
        sample_count * _READINGS_PER_DRAW // _READINGS_PER_SLICE + 1,
    )


def prune_normal_windows(readings: DataFrame, timeline: Timeline) -> DataFrame:
    """Drop trend windows that cannot affect any alert on `timeline`, with or without deduplication.

    A window is dropped if every reading has a normal pulse and neither keeps an incident open nor resolves one. Only
    whole windows are dropped, so averages are unaffected. Windows at slice boundaries are kept, since they may
    extend into the adjacent slice.
    """
    slice_window = Window.partitionBy(*timeline.keys, SLICE).orderBy(
        "_window", *timeline.order
    )
    trend_window = Window.partitionBy(*timeline.keys, SLICE, "_window")
    is_normal = ~F.col("_alarming") & ~rules.is_abnormal_pulse(F.col("heart_rate"))
    # A normal reading that shares its timestamp with another may be a duplicate, which cannot resolve an incident.
    follows_original = F.lag(timeline.time, 2).over(slice_window) < F.lag(
        timeline.time
    ).over(slice_window)
    is_prunable = (
        is_normal
        & ~F.lag("_alarming").over(slice_window)
        & follows_original
        & F.lead(F.lit(True)).over(slice_window)
    )
    return (
        timeline.sliced(readings)
        .withColumn("_window", period_number(timeline.time, rules.TREND_WINDOW_SECONDS))
        .withColumn("_alarming", F.expr(_ALARMING))
        .withColumn("_quiet", is_prunable.eqNullSafe(True))
        .withColumn("_quiet", F.bool_and("_quiet").over(trend_window))
        .filter("NOT _quiet")
        .select(*readings.columns)
    )


def backfill(
    readings: DataFrame,
    table_path: str,
    first_day: date | None = None,
    last_day: date | None = None,
    heartbeat_seconds: int = rules.HEARTBEAT_SECONDS,
) -> DataFrame:
    """Recompute and overwrite the alerts for a date range (all dates by default), and return the full table.

    Live detection uses arrival time, so late and duplicate readings distort its results. The backfill uses device time
    and deduplicates readings. Incidents that began before `first_day` are tracked from their start.
    """
    table = DailyTable(readings.sparkSession, table_path, DATED_ALERT, "alert_date")
    with Scratch(readings.sparkSession) as scratch:
        readings = select_backfill_readings(readings, first_day, last_day)
        timeline = _build_device_timeline(readings, scratch)
        deduplicated_df = scratch.stored(
            deduplicate_readings(prune_normal_windows(readings, timeline))
        )
        alerts_df = all_alerts(
            deduplicated_df, IncidentTracker(timeline, heartbeat_seconds)
        )
        table.replace_days(
            alerts_df.withColumn("alert_date", utc_date("detected_at")),
            first_day,
            last_day,
        )
    return table.read()
