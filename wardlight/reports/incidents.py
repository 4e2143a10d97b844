"""Reports on published incident events, which may be missing, duplicated or out of order."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.alerting.records import deduplicate_alerts
from wardlight.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_number,
    period_start,
    plus_seconds,
    seconds_between,
)
from wardlight.functions.rules import OPEN, RESOLVED, SEVERITY_RANKS, severity_rank
from wardlight.operators.ranking import exact_percentiles
from wardlight.operators.timeline import SLICE, Timeline
from wardlight.schemas import PUBLISHED_INCIDENT
from wardlight.scratch import checkpointed

_INCIDENT_KEYS = list(PUBLISHED_INCIDENT)
_PERIOD_SECONDS = [5 * MINUTE, 3 * HOUR, 4 * DAY]


def _distinct_incident_events(alerts: DataFrame, *columns: str) -> DataFrame:
    return deduplicate_alerts(
        alerts.filter("incident_id IS NOT NULL"),
        *_INCIDENT_KEYS,
        "detected_at",
        *columns,
    )


def _span_aggregates() -> list[Column]:
    return [
        F.min("detected_at").alias("started_at"),
        F.max("detected_at").alias("ended_at"),
    ]


def nonzero_incident_spans(alerts: DataFrame) -> DataFrame:
    """Return ``started_at`` and ``ended_at`` for each incident whose alerts span a nonzero duration."""
    return (
        alerts.filter("incident_id IS NOT NULL")
        .groupBy(*_INCIDENT_KEYS)
        .agg(*_span_aggregates())
        .filter("started_at < ended_at")
    )


def duration_stats(alerts: DataFrame) -> DataFrame:
    """Summarize incident durations, from first open event to next resolution, by rule and peak severity."""
    events = alerts.filter("incident_id IS NOT NULL")
    opened_incidents = checkpointed(
        events.groupBy(*_INCIDENT_KEYS)
        .agg(
            F.expr(
                f"min(detected_at) FILTER (WHERE incident_event_type = '{OPEN}') AS opened_at"
            ),
            F.max(severity_rank("severity")).alias("peak_rank"),
        )
        .filter("opened_at IS NOT NULL")
    )
    group_keys = ["rule", "peak_rank"]
    durations = checkpointed(
        events.filter(F.col("incident_event_type") == RESOLVED)
        .select(*_INCIDENT_KEYS, "detected_at")
        .distinct()
        .join(opened_incidents, _INCIDENT_KEYS)
        .filter("detected_at >= opened_at")
        .groupBy(*_INCIDENT_KEYS, "peak_rank")
        .agg(F.min(micros_between("opened_at", "detected_at")).alias("micros"))
        .select(*group_keys, "micros")
    )
    totals = (
        opened_incidents.unionByName(durations, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.count("opened_at").alias("incidents"),
            (F.count("opened_at") - F.count("micros")).alias("unresolved"),
            F.avg("micros").alias("mean"),
            F.max("micros").alias("max"),
        )
    )
    percentiles = exact_percentiles(
        durations,
        group_keys,
        "micros",
        {"median": Fraction(1, 2), "p90": Fraction(9, 10)},
    )
    seconds_exprs = (
        f"{name} / {MICROS_PER_SECOND} AS {name}_seconds"
        for name in ("mean", "median", "p90", "max")
    )
    return totals.join(percentiles, group_keys, "left").selectExpr(
        *group_keys, "incidents", "unresolved", *seconds_exprs
    )


def flapping_incidents(
    alerts: DataFrame, gap_seconds: int = 30, min_incidents: int = 3
) -> DataFrame:
    """Sessionize incidents by patient and rule, grouping those that start within `gap_seconds` of the latest prior end."""
    spans = (
        _distinct_incident_events(alerts)
        .groupBy(*_INCIDENT_KEYS)
        .agg(*_span_aggregates(), F.count("*").alias("alerts"))
    )
    timeline = Timeline(("patient_id", "rule"), "started_at", ("incident_id",))
    sessions = timeline.runs(
        timeline.running(
            checkpointed(spans), {"latest_end": (F.max, F.col("ended_at"))}
        ),
        ["latest_end"],
        lambda prev, incident: incident.started_at
        <= plus_seconds(prev.latest_end, gap_seconds),
        {"alerts": (F.sum, F.col("alerts"))},
        keep=F.col("length") >= min_incidents,
    )
    return sessions.selectExpr(
        "patient_id",
        "rule",
        "first.incident_id AS first_incident_id",
        "first.started_at",
        "last.latest_end AS ended_at",
        "length AS incidents",
        "alerts",
    )


def concurrent(alerts: DataFrame) -> DataFrame:
    """Return each patient's overlapping pairs of incidents from different rules, with the overlap interval.

    This is a bucketed range join. In any overlapping pair, one incident starts while the other is open, so each start
    is joined only to incidents open in the same time bucket. Each incident uses the largest bucket size that fits its
    duration, so it explodes into few rows even if it lasts for weeks. The later incident's rule is part of the join
    key, so incidents of the same rule are never compared, however much that rule flaps.
    """
    spans = checkpointed(nonzero_incident_spans(alerts))
    span = F.struct("rule", "incident_id", "started_at", "ended_at")
    duration = seconds_between("started_at", "ended_at")
    min_size, *larger_sizes = _PERIOD_SECONDS
    bucket_size = F.greatest(
        F.lit(min_size), *(F.when(duration >= size, size) for size in larger_sizes)
    )
    first_bucket, last_bucket = (
        period_number(endpoint, F.col("seconds"))
        for endpoint in ("started_at", "ended_at")
    )
    starts = spans.withColumn("seconds", F.explode(F.lit(_PERIOD_SECONDS))).select(
        "patient_id",
        "seconds",
        first_bucket.alias("period"),
        "rule",
        span.alias("later"),
    )
    bucketed_spans = spans.withColumn("seconds", bucket_size).select(
        "patient_id",
        "seconds",
        F.explode(F.sequence(first_bucket, last_bucket)).alias("period"),
        span.alias("earlier"),
    )
    join_keys = ["patient_id", "seconds", "period"]
    return (
        bucketed_spans.join(starts.drop("later").distinct(), join_keys)
        .filter("rule != earlier.rule")
        .join(starts, [*join_keys, "rule"])
        .filter("(earlier.started_at, earlier.rule) < (later.started_at, later.rule)")
        .filter("later.started_at < earlier.ended_at")
        .selectExpr("*", "least(earlier, later) AS a", "greatest(earlier, later) AS b")
        .selectExpr(
            "patient_id",
            "a.rule AS rule_a",
            "a.incident_id AS incident_a",
            "b.rule AS rule_b",
            "b.incident_id AS incident_b",
            "later.started_at AS overlap_start",
            "least(a.ended_at, b.ended_at) AS overlap_end",
        )
    )


def peak_load(alerts: DataFrame) -> DataFrame:
    """Return the peak number of concurrently open incidents per hour and when it was first reached.

    Uses a sweep line with +1 for starts, -1 for ends and 0 at the start of every hour that an incident touches. Each
    slice of an hour computes its local peak, which is then offset by the prefix sum of the net change in all earlier
    slices. That global window only processes a few rows per hour.
    """
    spans = checkpointed(
        nonzero_incident_spans(alerts).select("started_at", "ended_at")
    )
    hour_boundaries = (
        spans.select(
            period_number("started_at", HOUR).alias("first"),
            period_number("ended_at", HOUR).alias("last"),
        )
        .distinct()
        .selectExpr("explode(sequence(first, last)) AS hour")
        .selectExpr(f"timestamp_seconds(hour * {HOUR}) AS at", "0 AS change")
    )
    deltas = (
        spans.selectExpr("stack(2, started_at, 1, ended_at, -1) AS (at, change)")
        .union(hour_boundaries)
        .withColumn("hour_start", period_start("at", HOUR))
        .groupBy("hour_start", "at")
        # An incident that ends exactly on the hour is carried over, but does not count as open in that hour.
        .agg(
            F.sum("change").alias("change"),
            F.expr("sum(if(change > 0 OR at = hour_start, change, 0)) AS joined"),
        )
    )
    timeline = Timeline(("hour_start",), "at")
    earliest_peak = F.expr("min(struct(-level AS rank, at, level)) AS peak")
    slice_stats = (
        timeline.sliced(deltas)
        .withColumn("level", F.sum("change").over(timeline.within_slice()))
        .groupBy("hour_start", SLICE)
        .agg(
            earliest_peak,
            F.sum("change").alias("change"),
            F.sum("joined").alias("joined"),
        )
    )
    return (
        slice_stats.withColumn(
            "carried_in",
            F.sum("change").over(Window.orderBy("hour_start", SLICE)) - F.col("change"),
        )
        .selectExpr("*", "peak.at", "carried_in + peak.level AS level")
        .groupBy("hour_start")
        .agg(
            earliest_peak,
            (F.min_by("carried_in", SLICE) + F.sum("joined")).alias("incidents"),
        )
        .filter("incidents > 0")
        .selectExpr(
            "hour_start", "incidents", "peak.level AS peak_open", "peak.at AS peak_at"
        )
    )


def audit_event_sequences(alerts: DataFrame) -> DataFrame:
    """Validate each incident's event sequence and return one row per incident and problem.

    Each check compares counts or min and max positions, which avoids sorting an incident's events.
    """

    def precedes(earlier: str, later: str) -> str:
        return f"min(if({earlier}, position, NULL)) < max(if({later}, position, NULL))"

    checks = {
        "no_open": "count_if(opens) = 0",
        "repeated_open": "count_if(opens) > 1",
        "unresolved": "count_if(resolves) = 0",
        "event_after_resolve": precedes("resolves", "true"),
        "severity_drop": " OR ".join(
            precedes(
                f"NOT resolves AND rank >= {rank}", f"NOT resolves AND rank < {rank}"
            )
            for rank in SEVERITY_RANKS
        ),
    }
    checks_sql = ", ".join(
        f"if({condition}, '{problem}', NULL)" for problem, condition in checks.items()
    )
    event_type = F.col("incident_event_type")
    return (
        _distinct_incident_events(alerts, "incident_event_type", "severity")
        .withColumns(
            {
                "position": F.struct("detected_at", "alert_id"),
                "opens": event_type.eqNullSafe(OPEN),
                "resolves": event_type.eqNullSafe(RESOLVED),
                "rank": severity_rank("severity"),
            }
        )
        .groupBy(*_INCIDENT_KEYS)
        .agg(
            F.expr(f"array({checks_sql}) AS problems"),
            F.count("*").alias("alerts"),
            F.max("detected_at").alias("last_at"),
        )
        .select(
            *_INCIDENT_KEYS, F.explode("problems").alias("problem"), "alerts", "last_at"
        )
        .filter("problem IS NOT NULL")
    )
