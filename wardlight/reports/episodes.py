"""Incident and trend reports computed from readings, and parameter sweeps over alert settings."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.alerting import incidents, trends
from wardlight.alerting.detection import stateless_alerts
from wardlight.alerting.incidents import INCIDENT, IncidentTracker
from wardlight.alerting.registry import with_profile
from wardlight.functions import rules
from wardlight.functions.clock import (
    MICROS_PER_SECOND,
    period_number,
    period_start,
    seconds_between,
    utc_date,
)
from wardlight.functions.rules import (
    FALL,
    HAS_SENSOR_CONTACT,
    INCIDENT_RULES,
    TREND_WINDOW_SECONDS,
)
from wardlight.functions.text import zone_name
from wardlight.operators.pacing import throttle_timestamps
from wardlight.operators.timeline import BY_ARRIVAL, Timeline
from wardlight.operators.trailing import with_trailing_aggregates
from wardlight.scratch import stored


def _explode_values(values: Sequence) -> Column:
    return F.explode(F.lit(list(values)))


def _build_parameter_grid(spark: SparkSession, **param_values: Sequence) -> DataFrame:
    """Build the Cartesian product of sweep parameters, so combinations with zero counts are still reported."""
    grid = spark.range(0, 1, numPartitions=1)
    for name, values in param_values.items():
        grid = grid.withColumn(name, _explode_values(values))
    return grid.drop("id")


def incident_episodes(readings: DataFrame) -> DataFrame:
    """Return one row per incident with its duration, end reason, minimum oxygen and peak severity."""
    tracker = IncidentTracker()
    runs = tracker.per_rule.runs(
        tracker.steps(
            readings.withColumn("recovered", F.expr(rules.RECOVERED)),
            "oxygen_level",
            "recovered",
        ),
        ["holds", "held", "recovered"],
        lambda _, step: step.held,
        {
            "readings": (F.sum, F.expr("int(holds)")),
            "min_oxygen": (F.min, F.expr("if(holds, oxygen_level, NULL)")),
            "ever_aggravated": (F.max, F.col("aggravated")),
        },
    )
    ended_at = F.expr("if(last.holds, NULL, last.ingest_ts)")
    return runs.select(
        F.col("first.seq").alias("open_seq"),
        "rule",
        "patient_id",
        F.col("first.ingest_ts").alias("started_at"),
        ended_at.alias("ended_at"),
        seconds_between("first.ingest_ts", ended_at).alias("duration_seconds"),
        F.expr(
            "CASE WHEN last.holds THEN 'open' WHEN last.recovered THEN 'recovered' ELSE 'cleared' END AS ended_by"
        ),
        "readings",
        "min_oxygen",
        rules.by_rule(lambda rule: rule.severity_when(F.col("ever_aggravated"))).alias(
            "peak_severity"
        ),
    )


def heartbeat_interval_sweep(
    readings: DataFrame, intervals: Sequence[int] = (15, 30, 60, 120, 300)
) -> DataFrame:
    """Count the heartbeats that would be sent per rule for each candidate interval, given in seconds."""
    steps = (
        IncidentTracker()
        .identified_steps(readings)
        .filter("holds")
        .withColumn("interval_seconds", _explode_values(intervals))
    )
    group_keys = ["interval_seconds", *INCIDENT]
    heartbeats = throttle_timestamps(
        steps,
        group_keys,
        "ingest_ts",
        "started_at",
        f"interval_seconds * {MICROS_PER_SECOND}L",
    )
    param_grid = _build_parameter_grid(
        readings.sparkSession,
        interval_seconds=intervals,
        rule=[r.name for r in INCIDENT_RULES],
    )
    return (
        steps.filter("NOT held")
        .selectExpr(*group_keys, "true AS opens")
        .unionByName(
            heartbeats.groupBy(*group_keys).agg(F.count("*").alias("reminders")),
            allowMissingColumns=True,
        )
        .unionByName(param_grid, allowMissingColumns=True)
        .groupBy("interval_seconds", "rule")
        .agg(
            F.count("opens").alias("incidents"),
            F.zeroifnull(F.sum("reminders")).alias("heartbeats"),
            F.count("reminders").alias("reminded_incidents"),
        )
    )


def oxygen_threshold_sweep(
    readings: DataFrame,
    thresholds: Sequence[int] = range(85, 93),
    delays: Sequence[int] = (0, 10, 30),
) -> DataFrame:
    """Count alarms and affected patients for each oxygen threshold and delay (minimum seconds below it)."""
    max_threshold = max(thresholds)
    levels = readings.selectExpr(
        "patient_id",
        "ingest_ts",
        "seq",
        f"if({rules.RECOVERED}, {max_threshold}, oxygen_level) AS level",
    )
    below_threshold = (
        BY_ARRIVAL.with_previous(levels, ["level"], F.col("level") < max_threshold)
        .withColumn("threshold", _explode_values(thresholds))
        .filter("level < threshold")
        .withColumn("was_below", F.expr("previous.level < threshold"))
    )
    threshold_timeline = replace(BY_ARRIVAL, keys=("patient_id", "threshold"))
    param_grid = _build_parameter_grid(
        readings.sparkSession, threshold=thresholds, delay_seconds=delays
    )
    return (
        threshold_timeline.runs(
            below_threshold, ["was_below"], lambda _, reading: reading.was_below
        )
        .withColumn("delay_seconds", _explode_values(delays))
        .filter(
            seconds_between("first.ingest_ts", "last.ingest_ts")
            >= F.col("delay_seconds")
        )
        .select("threshold", "delay_seconds", "patient_id")
        .unionByName(param_grid, allowMissingColumns=True)
        .groupBy("threshold", "delay_seconds")
        .agg(
            F.count("patient_id").alias("alarms"),
            F.count_distinct("patient_id").alias("patients"),
        )
    )


def alert_suppression(readings: DataFrame) -> DataFrame:
    """Compare stateless per-reading alert counts with incident event counts, by day and rule."""
    event_types = {
        "opens": rules.OPEN,
        "escalations": rules.ESCALATED,
        "heartbeats": rules.HEARTBEAT,
        "resolutions": rules.RESOLVED,
    }
    columns = ["detected_at", "rule", "incident_event_type"]
    event_type = F.col("incident_event_type")
    per_reading_alerts = (
        stateless_alerts(readings)
        .filter(F.col("rule") != rules.RECOVERY_RULE)
        .select(*columns)
    )
    return (
        per_reading_alerts.union(
            incidents.build_events(IncidentTracker().track(readings)).select(*columns)
        )
        .groupBy(utc_date("detected_at").alias("alert_date"), "rule")
        .agg(
            F.count_if(event_type.isNull()).alias("per_reading_alerts"),
            *(
                F.count_if(event_type == value).alias(name)
                for name, value in event_types.items()
            ),
            F.try_divide(F.count(event_type), F.count_if(event_type.isNull())).alias(
                "event_ratio"
            ),
        )
    )


def incident_hotspots(readings: DataFrame) -> DataFrame:
    """Count incidents by starting zone and rule, with the rate per 1,000 readings from that zone."""
    zone = F.coalesce(
        F.nullif(zone_name("location_zone"), F.lit("")), F.lit("UNKNOWN")
    ).alias("zone_name")
    readings_per_zone = (
        readings.groupBy("location_zone")
        .count()
        .groupBy(zone)
        .agg(F.sum("count").alias("zone_readings"))
    )
    return (
        IncidentTracker()
        .steps(readings, "location_zone")
        .filter("NOT held")
        .groupBy(zone, "rule")
        .agg(
            F.count("*").alias("incidents"),
            F.count_distinct("patient_id").alias("patients"),
        )
        .join(readings_per_zone, "zone_name")
        .withColumn("per_1000_readings", F.expr("1000 * incidents / zone_readings"))
    )


def vitals_before_falls(readings: DataFrame, lookback_seconds: int = 120) -> DataFrame:
    """Return each fall with the vitals and last movement from the preceding `lookback_seconds` of device time."""
    flagged = readings.selectExpr(
        "patient_id", "ingest_ts", "seq", "event_time", f"{FALL.matches} AS down"
    )
    is_fall_start = F.expr("down AND previous.down IS NOT TRUE")
    falls = stored(
        BY_ARRIVAL.with_previous(flagged, ["down"], is_fall_start).select(
            "seq", "patient_id", "event_time"
        )
    )

    period = period_number("event_time", lookback_seconds)
    lookback_periods = falls.select(
        "patient_id", F.explode(F.array(period, period - 1)).alias("period")
    ).distinct()
    candidates = (
        readings.filter(HAS_SENSOR_CONTACT)
        .withColumn("period", period)
        .join(lookback_periods, ["patient_id", "period"], "semi")
    )
    per_timestamp = (
        candidates.unionByName(falls.drop("seq"), allowMissingColumns=True)
        .groupBy("patient_id", "event_time")
        .agg(
            F.count("seq").alias("readings"),
            F.sum("heart_rate").alias("heart_rate_sum"),
            F.min("oxygen_level").alias("min_oxygen"),
            F.expr(
                "max(if(seq IS NOT NULL, struct(event_time, seq, movement_status), NULL)) AS last"
            ),
        )
    )
    agg_funcs = {
        "readings": F.sum,
        "heart_rate_sum": F.sum,
        "min_oxygen": F.min,
        "last": F.max,
    }
    measures = {name: (agg_func, F.col(name)) for name, agg_func in agg_funcs.items()}
    trailing_stats = with_trailing_aggregates(
        per_timestamp,
        ["patient_id"],
        "event_time",
        lookback_seconds,
        measures,
        include_start=True,
        include_end=False,
    )
    return falls.join(trailing_stats, ["patient_id", "event_time"]).selectExpr(
        "seq",
        "patient_id",
        "event_time AS fell_at",
        "readings",
        "try_divide(heart_rate_sum, readings) AS avg_heart_rate",
        "min_oxygen",
        "last.movement_status AS last_movement",
    )


def trend_episodes(readings: DataFrame) -> DataFrame:
    """Merge contiguous trend alerts with the same direction into episodes of low or high heart rate."""
    mean = F.col("avg_heart_rate")
    alerts = trends.trend_alerts(trends.heart_rate_windows(readings)).withColumn(
        "slow", mean < rules.SLOW_PULSE
    )
    runs = Timeline(("patient_id",), "window_start").runs(
        alerts,
        ["window_end", "slow"],
        lambda prev, alert: (alert.window_start == prev.window_end)
        & (alert.slow == prev.slow),
        {
            "urgent_windows": (F.sum, rules.is_urgent().cast("int")),
            "lowest": (F.min, mean),
            "highest": (F.max, mean),
        },
    )
    return runs.selectExpr(
        "patient_id",
        "first.window_start AS started_at",
        "last.window_end AS ended_at",
        "if(first.slow, 'low', 'high') AS direction",
        "length AS windows",
        "urgent_windows",
        "if(first.slow, lowest, highest) AS extreme_mean",
    )


def daily_summaries(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Summarize vitals, opened incidents and trend alerts per patient and ingestion date, joined with baselines."""
    windows = readings.groupBy(
        "patient_id", period_start("ingest_ts", TREND_WINDOW_SECONDS).alias("ingest_ts")
    ).agg(
        F.count("*").alias("readings"),
        F.sum("heart_rate").alias("heart_rate_sum"),
        F.expr(f"count_if({HAS_SENSOR_CONTACT}) AS in_contact"),
        F.expr(
            f"sum(heart_rate) FILTER (WHERE {HAS_SENSOR_CONTACT}) AS in_contact_sum"
        ),
        F.expr(f"min(oxygen_level) FILTER (WHERE {HAS_SENSOR_CONTACT}) AS min_oxygen"),
    )
    open_events = (
        IncidentTracker()
        .steps(readings)
        .filter("NOT held")
        .select("patient_id", "ingest_ts", "rule")
    )
    daily_stats = (
        windows.unionByName(open_events, allowMissingColumns=True)
        .groupBy("patient_id", utc_date("ingest_ts").alias("report_date"))
        .agg(
            F.sum("readings").alias("readings"),
            F.expr(
                "try_divide(sum(in_contact_sum), sum(in_contact)) AS avg_heart_rate"
            ),
            F.min("min_oxygen").alias("min_oxygen"),
            *(
                F.expr(
                    f"count_if(rule = '{rule.name}') AS {rule.subject.lower()}_incidents"
                )
                for rule in INCIDENT_RULES
            ),
            F.count_if(rules.is_abnormal_pulse(trends.window_mean())).alias(
                "trend_alerts"
            ),
        )
    )
    return with_profile(
        daily_stats, registry, "baseline_heart_rate", "baseline_oxygen_level"
    )
