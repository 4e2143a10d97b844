"""Heart-rate trend detection. Individual readings are noisy, so alerts use the mean over a short tumbling window."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions import rules
from wardlight.functions.clock import period_start, plus_seconds
from wardlight.functions.rules import TREND_WINDOW_SECONDS

_MESSAGE_TEMPLATE = (
    "Heart-rate trend alert for patient %d: avg bpm %.1f over 10s window"
)


def heart_rate_windows(
    readings: DataFrame, *extra_cols: str, clock: str = "ingest_ts"
) -> DataFrame:
    """Aggregate readings by patient and tumbling window over the `clock` timestamp column.

    Returns the ``readings`` count, ``heart_rate_sum`` and a ``last`` struct with the latest reading's `extra_cols`.
    """
    return readings.groupBy(
        "patient_id", period_start(clock, TREND_WINDOW_SECONDS).alias("window_start")
    ).agg(
        F.count("*").alias("readings"),
        F.sum("heart_rate").alias("heart_rate_sum"),
        F.max(F.struct(*dict.fromkeys((clock, "seq", *extra_cols)))).alias("last"),
    )


def merge_windows(windows: DataFrame) -> DataFrame:
    """Merge partial aggregates from `heart_rate_windows` into one row per patient and window."""
    return windows.groupBy("patient_id", "window_start").agg(
        F.sum("readings").alias("readings"),
        F.sum("heart_rate_sum").alias("heart_rate_sum"),
        F.max("last").alias("last"),
    )


def window_mean() -> Column:
    return F.expr("heart_rate_sum / readings")


def window_end() -> Column:
    return plus_seconds("window_start", TREND_WINDOW_SECONDS)


def trend_alerts(windows: DataFrame) -> DataFrame:
    """Return one alert per window with an abnormal mean, timestamped at the window end, with its latest reading."""
    mean, end = window_mean(), window_end()
    return windows.filter(rules.is_abnormal_pulse(mean)).select(
        "patient_id",
        "window_start",
        end.alias("window_end"),
        mean.alias("avg_heart_rate"),
        rules.pulse_priority(mean).alias("priority"),
        F.lit(rules.TREND_RULE).alias("rule"),
        F.lit("TREND_ALERT").alias("severity"),
        F.format_string(_MESSAGE_TEMPLATE, "patient_id", mean).alias("message"),
        "last.*",
        end.alias("detected_at"),
    )
