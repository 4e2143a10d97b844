"""Time and session window aggregations over a stream of readings in arrival order.

These use Spark's built-in windowed aggregates, which partially aggregate before the shuffle and keep one state row
per open window, so state size does not depend on a device's event rate.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlight.alerting.trends import window_mean
from wardlight.functions import rules
from wardlight.functions.clock import period_start, plus_seconds
from wardlight.functions.rules import TREND_WINDOW_SECONDS
from wardlight.sources.stores import AppendLog
from wardlight.streaming.runner import Runner

GRACE_SECONDS = 10

# Keep the watermark behind the latest timestamp, since the next micro-batch may have more readings with that timestamp.
_ARRIVAL_WATERMARK_DELAY = "1 millisecond"


@dataclass(frozen=True)
class WindowJob:
    """Streaming job that appends each patient window's `findings` to the log at `path` once, when the window closes.

    `at_end` selects which of the remaining open windows to treat as closed at the end of the input.
    """

    windows: DataFrame
    findings: Callable[[DataFrame], DataFrame]
    path: str
    runner: Runner
    at_end: Callable[[DataFrame], DataFrame] = lambda windows: windows

    @cached_property
    def emitted(self) -> AppendLog:
        return AppendLog(
            self.windows.sparkSession,
            self.path,
            dict(self.findings(self.windows).dtypes),
        )

    def start(self) -> StreamingQuery:
        return self.runner.each_closing(
            self.findings(self.windows), self.emitted.append
        )

    def finish(self) -> None:
        """Flush the remaining windows. Call after the query has stopped and no more input will arrive. Idempotent."""
        open_windows = self.runner.open_groups(self.windows, self.windows.columns[:2])
        self.emitted.append(self.findings(self.at_end(open_windows)), "end")


def _with_arrival_watermark(readings: DataFrame) -> DataFrame:
    return readings.withWatermark("ingest_ts", _ARRIVAL_WATERMARK_DELAY)


def _is_late(grace_seconds: int) -> Column:
    window_start = period_start("event_time", TREND_WINDOW_SECONDS)
    return F.col("ingest_ts") > plus_seconds(
        window_start, TREND_WINDOW_SECONDS + grace_seconds
    )


def get_late_readings(
    readings: DataFrame, grace_seconds: int = GRACE_SECONDS
) -> DataFrame:
    """Return the late-arriving readings that `detect_device_time_trends` drops."""
    return readings.filter(_is_late(grace_seconds))


def detect_device_time_trends(
    readings: DataFrame, path: str, runner: Runner, grace_seconds: int = GRACE_SECONDS
) -> WindowJob:
    """Detect heart-rate trends in device time, dropping readings that arrive over `grace_seconds` after their window ends.

    With only a device-time watermark, one clock running ahead could close every patient's windows. Spark uses the
    minimum watermark in a query, so arrival times are unioned in as rows with a null `patient_id` to hold it back.
    """
    on_time = readings.filter(~_is_late(grace_seconds)).select(
        "event_time", "patient_id", "seq", "heart_rate"
    )
    arrival_times = readings.select(F.col("ingest_ts").alias("event_time"))
    windows = (
        on_time.withWatermark("event_time", "0 seconds")
        .unionByName(
            arrival_times.withWatermark(
                "event_time", f"{grace_seconds} seconds {_ARRIVAL_WATERMARK_DELAY}"
            ),
            allowMissingColumns=True,
        )
        .groupBy(
            "patient_id", F.window("event_time", f"{TREND_WINDOW_SECONDS} seconds")
        )
        .agg(
            F.count("*").alias("readings"),
            F.sum("heart_rate").alias("heart_rate_sum"),
            F.max(F.struct("event_time", "seq")).alias("last"),
        )
    )

    def build_findings(closed_windows: DataFrame) -> DataFrame:
        avg_heart_rate = window_mean()
        return closed_windows.filter(rules.is_abnormal_pulse(avg_heart_rate)).select(
            "patient_id",
            F.col("window.start").alias("window_start"),
            "readings",
            avg_heart_rate.alias("avg_heart_rate"),
            rules.pulse_priority(avg_heart_rate).alias("priority"),
            F.col("last.seq").alias("last_seq"),
        )

    return WindowJob(windows, build_findings, path, runner)


def detect_collapse_signs(readings: DataFrame, path: str, runner: Runner) -> WindowJob:
    """Detect low mean oxygen combined with an abnormal mean heart rate in 30-second windows sliding every 10 seconds."""
    windows = (
        _with_arrival_watermark(
            readings.filter(rules.HAS_SENSOR_CONTACT).select(
                "patient_id", "ingest_ts", "heart_rate", "oxygen_level"
            )
        )
        .groupBy("patient_id", F.window("ingest_ts", "30 seconds", "10 seconds"))
        .agg(
            F.count("*").alias("readings"),
            F.sum("heart_rate").alias("heart_rate_sum"),
            F.sum("oxygen_level").alias("oxygen_sum"),
        )
    )

    def build_findings(closed_windows: DataFrame) -> DataFrame:
        avg_heart_rate = window_mean()
        avg_oxygen = F.expr("oxygen_sum / readings")
        return closed_windows.filter(
            (avg_oxygen < rules.LOW_OXYGEN) & rules.is_abnormal_pulse(avg_heart_rate)
        ).select(
            "patient_id",
            F.col("window.start").alias("window_start"),
            "readings",
            avg_heart_rate.alias("avg_heart_rate"),
            avg_oxygen.alias("avg_oxygen"),
        )

    return WindowJob(windows, build_findings, path, runner)


def sessionize_readings(
    readings: DataFrame, path: str, runner: Runner, gap_seconds: int = 30
) -> WindowJob:
    """Group each patient's readings into sessions in which consecutive readings are at most `gap_seconds` apart."""
    sessions = (
        _with_arrival_watermark(
            readings.selectExpr(
                "patient_id", "ingest_ts", f"NOT {rules.HAS_SENSOR_CONTACT} AS lost"
            )
        )
        .groupBy("patient_id", F.session_window("ingest_ts", f"{gap_seconds} seconds"))
        .agg(F.count("*").alias("readings"), F.count_if("lost").alias("lost_contact"))
    )

    def build_findings(closed_sessions: DataFrame) -> DataFrame:
        return closed_sessions.select(
            "patient_id",
            F.col("session_window.start").alias("started_at"),
            plus_seconds("session_window.end", -gap_seconds).alias("ended_at"),
            "readings",
            "lost_contact",
        )

    return WindowJob(sessions, build_findings, path, runner)


def detect_silent_incidents(
    readings: DataFrame, path: str, runner: Runner, silence_seconds: int = 60
) -> WindowJob:
    """Alert when a device sends nothing for more than `silence_seconds` after a reading that matches an incident rule.

    That reading is the last in its session, which closes when other patients' readings advance the watermark.
    """
    open_rules_sql = ", ".join(
        f"if({rule.holds}, '{rule.name}', NULL)" for rule in rules.INCIDENT_RULES
    )
    flagged = readings.selectExpr(
        "patient_id",
        "ingest_ts",
        "seq",
        "location_zone",
        f"concat_ws(',', {open_rules_sql}) AS open_rules",
    )
    sessions = (
        _with_arrival_watermark(flagged)
        .groupBy(
            "patient_id", F.session_window("ingest_ts", f"{silence_seconds} seconds")
        )
        .agg(
            F.max(F.struct("ingest_ts", "seq", "open_rules", "location_zone")).alias(
                "last"
            )
        )
    )

    def build_findings(closed_sessions: DataFrame) -> DataFrame:
        return closed_sessions.filter("last.open_rules != ''").selectExpr(
            "last.seq",
            "patient_id",
            "session_window.end AS alert_at",
            "last.open_rules",
            f"coalesce(last.location_zone, '{rules.UNKNOWN}') AS location_zone",
        )

    def get_expired_sessions(open_sessions: DataFrame) -> DataFrame:
        return open_sessions.filter(
            F.col("session_window.end")
            < open_sessions.agg(F.max("last.ingest_ts")).scalar()
        )

    return WindowJob(sessions, build_findings, path, runner, get_expired_sessions)
