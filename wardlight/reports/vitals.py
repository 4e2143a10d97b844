"""Reports on vitals by device time. Values of 0 or less indicate lost sensor contact and are excluded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.alerting.registry import with_profile
from wardlight.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_start,
    utc_date,
)
from wardlight.functions.rules import HAS_SENSOR_CONTACT, LOW_OXYGEN, SEVERE_OXYGEN
from wardlight.operators.grid import with_bounded_window
from wardlight.operators.salting import SALT, with_arrival_salt
from wardlight.operators.timeline import BY_DEVICE_TIME, SLICE
from wardlight.operators.trailing import with_trailing_aggregates

SLOT_SECONDS = 10


def aggregate_slots(
    readings: DataFrame, *extra_aggs: Column, seconds: int = SLOT_SECONDS
) -> DataFrame:
    """Compute the reading count, mean ``heart_rate`` and ``oxygen_level``, and `extra_aggs` per patient and ``slot_start``."""
    return (
        readings.filter(HAS_SENSOR_CONTACT)
        .groupBy("patient_id", period_start("event_time", seconds).alias("slot_start"))
        .agg(
            F.count("*").alias("readings"),
            F.avg("heart_rate").alias("heart_rate"),
            F.avg("oxygen_level").alias("oxygen_level"),
            *extra_aggs,
        )
    )


def baseline_deviations(
    readings: DataFrame,
    registry: DataFrame,
    heart_rate_margin: float = 20,
    oxygen_margin: float = 4,
) -> DataFrame:
    """Return minutes where mean heart rate deviates from, or oxygen falls below, the patient's baseline by at least the margin."""
    minute_stats = with_profile(
        aggregate_slots(readings, seconds=MINUTE),
        registry,
        "baseline_heart_rate",
        "baseline_oxygen_level",
    )
    return minute_stats.selectExpr(
        "patient_id",
        "slot_start AS minute_start",
        "readings",
        "heart_rate - baseline_heart_rate AS heart_rate_delta",
        "oxygen_level - baseline_oxygen_level AS oxygen_delta",
    ).filter(
        (F.abs("heart_rate_delta") >= heart_rate_margin)
        | (F.col("oxygen_delta") <= -oxygen_margin)
    )


def rolling(readings: DataFrame, seconds: int = MINUTE) -> DataFrame:
    """Return each reading with the patient's vitals over a trailing window of `seconds`, including timestamp ties.

    Readings are pre-aggregated per timestamp and the window results are joined back. The key is salted to
    avoid skew when a stuck device clock produces many readings with the same timestamp.
    """
    salted_readings = with_arrival_salt(readings.filter(HAS_SENSOR_CONTACT))
    salted_keys = ["patient_id", "event_time", SALT]
    per_timestamp = salted_readings.groupBy(*salted_keys).agg(
        F.count("*").alias("readings"),
        F.sum("heart_rate").alias("heart_rate_sum"),
        F.sum("oxygen_level").alias("oxygen_sum"),
        F.min("oxygen_level").alias("min_oxygen"),
    )
    agg_funcs = {
        "readings": F.sum,
        "heart_rate_sum": F.sum,
        "oxygen_sum": F.sum,
        "min_oxygen": F.min,
    }
    measures = {name: (agg_func, F.col(name)) for name, agg_func in agg_funcs.items()}
    trailing_stats = with_trailing_aggregates(
        per_timestamp,
        ["patient_id"],
        "event_time",
        seconds,
        measures,
        include_start=False,
        include_end=True,
    )
    return (
        salted_readings.select("seq", *salted_keys)
        .join(trailing_stats, salted_keys)
        .selectExpr(
            "seq",
            "patient_id",
            "event_time",
            "readings",
            "heart_rate_sum / readings AS avg_heart_rate",
            "oxygen_sum / readings AS avg_oxygen",
            "min_oxygen",
        )
    )


def resample(readings: DataFrame, max_empty_slots: int = 6) -> DataFrame:
    """Resample vitals to a regular grid, linearly interpolating gaps of up to `max_empty_slots`."""
    lookahead_seconds = (max_empty_slots + 1) * SLOT_SECONDS
    slots_with_next = with_bounded_window(
        aggregate_slots(readings),
        ["patient_id"],
        "slot_start",
        lambda window: {
            "next": F.lead(F.struct("slot_start", "heart_rate", "oxygen_level")).over(
                window
            )
        },
        seconds_after=lookahead_seconds,
    )
    interpolation_exprs = (
        f"if(offset = 0, {vital}, {vital} + (next.{vital} - {vital}) * offset / gap) AS {vital}"
        for vital in ("heart_rate", "oxygen_level")
    )
    return (
        slots_with_next.selectExpr(
            "*", "unix_seconds(next.slot_start) - unix_seconds(slot_start) AS gap"
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, if(gap <= {lookahead_seconds}, gap - 1, 0), {SLOT_SECONDS})) AS offset",
        )
        .selectExpr(
            "patient_id",
            "timestamp_seconds(unix_seconds(slot_start) + offset) AS slot_start",
            "if(offset = 0, readings, 0) AS readings",
            *interpolation_exprs,
        )
    )


def low_oxygen_burden(readings: DataFrame, max_hold_seconds: int = 10) -> DataFrame:
    """Sum low-oxygen time per patient and day, carrying each reading forward until the next, up to `max_hold_seconds`."""
    timeline = BY_DEVICE_TIME
    conditions = {
        "monitored": "true",
        "low": f"oxygen_level < {LOW_OXYGEN}",
        "severe": f"oxygen_level < {SEVERE_OXYGEN}",
    }

    def compute_hold_micros(end_col: str, condition: str) -> Column:
        capped_micros = F.least(
            micros_between("event_time", end_col),
            F.lit(max_hold_seconds * MICROS_PER_SECOND),
        )
        return F.when(
            F.expr(f"{end_col} IS NOT NULL AND {condition}"), capped_micros
        ).otherwise(0)

    # Pre-aggregate each slice except its last reading, whose duration depends on the start of the next slice.
    partial_sums = (
        timeline.sliced(
            readings.filter("oxygen_level > 0").select(
                "patient_id", *timeline.order, "oxygen_level"
            )
        )
        .withColumn("next_time", F.lead("event_time").over(timeline.within_slice()))
        .groupBy("patient_id", SLICE, utc_date("event_time").alias("report_date"))
        .agg(
            *(
                F.sum(compute_hold_micros("next_time", condition)).alias(name)
                for name, condition in conditions.items()
            ),
            F.min("event_time").alias("starts_at"),
            F.expr("max(if(next_time IS NULL, event_time, NULL)) AS event_time"),
            F.expr("max(if(next_time IS NULL, oxygen_level, NULL)) AS oxygen_level"),
        )
    )
    next_start = F.lead("starts_at").over(
        timeline.across_slices().orderBy(SLICE, "report_date")
    )
    return (
        partial_sums.withColumn(
            "next_time", F.when(F.isnotnull("event_time"), next_start)
        )
        .groupBy("patient_id", "report_date")
        .agg(
            *(
                (
                    F.sum(F.col(name) + compute_hold_micros("next_time", condition))
                    / MICROS_PER_SECOND
                ).alias(f"{name}_seconds")
                for name, condition in conditions.items()
            )
        )
        .withColumn("low_share", F.try_divide("low_seconds", "monitored_seconds"))
    )


def daily_quantiles(readings: DataFrame) -> DataFrame:
    """Compute daily heart rate and oxygen percentiles per patient, with at most 0.1% rank error."""
    daily_stats = (
        readings.filter(HAS_SENSOR_CONTACT)
        .groupBy("patient_id", utc_date("event_time").alias("report_date"))
        .agg(
            F.count("*").alias("readings"),
            F.percentile_approx("heart_rate", [0.05, 0.5, 0.95], accuracy=1000).alias(
                "heart_rate"
            ),
            F.percentile_approx("oxygen_level", [0.05, 0.5], accuracy=1000).alias(
                "oxygen"
            ),
        )
    )
    return daily_stats.selectExpr(
        "patient_id",
        "report_date",
        "readings",
        "heart_rate[0] AS heart_rate_p05",
        "heart_rate[1] AS heart_rate_p50",
        "heart_rate[2] AS heart_rate_p95",
        "oxygen[0] AS oxygen_p05",
        "oxygen[1] AS oxygen_p50",
    )
