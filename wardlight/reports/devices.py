"""Device health reports covering payload contents, ingestion latency and data quality."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.alerting import ingest
from wardlight.functions import json_fields as fields
from wardlight.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    period_start,
    seconds_between,
    utc_date,
)
from wardlight.operators.ranking import exact_percentiles
from wardlight.operators.timeline import BY_ARRIVAL, BY_DEVICE_TIME


def ingest_quality(messages: DataFrame) -> DataFrame:
    """Return hourly counts of messages accepted, rejected (by reason), and accepted with suspect values."""
    return (
        ingest.validate(messages)
        .groupBy(period_start("ingest_ts", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("messages"),
            F.expr("count_if(reason IS NULL) AS accepted"),
            *(
                F.expr(f"count_if(reason = '{reason}') AS {reason}")
                for reason in ingest.REASONS
            ),
            F.expr(
                "count_if(reason IS NULL AND (heart_rate = 0 OR oxygen_level = 0)) AS zero_vitals"
            ),
            F.expr(
                "count_if(reason IS NULL AND device_time IS NULL) AS no_device_time"
            ),
        )
    )


def field_profile(messages: DataFrame) -> DataFrame:
    """Profile payload keys and value types by day to reveal schema drift that lenient parsing hides."""
    parsed = fields.with_parsed_json(messages, "payload")
    return (
        fields.explode_fields(parsed, "seq", utc_date("ingest_ts").alias("ingest_date"))
        .groupBy("ingest_date", "field_name", "json_type")
        .agg(F.count("*").alias("messages"), F.min("seq").alias("first_seq"))
        .withColumn(
            "expected",
            F.col("field_name").isin(*ingest.REQUIRED_KEYS, *ingest.OPTIONAL_KEYS),
        )
    )


def device_lateness(
    readings: DataFrame, allowed_lateness_seconds: int = 10
) -> DataFrame:
    """Summarize each device's delay, out-of-order readings and clock skew to help choose a watermark delay."""
    delays = readings.select(
        "patient_id",
        "ingest_ts",
        "seq",
        "event_time",
        micros_between("event_time", "ingest_ts").alias("delay"),
    )
    totals = (
        BY_ARRIVAL.running(delays, {"newest": (F.max, F.col("event_time"))})
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("readings"),
            F.expr("count_if(delay < 0) AS ahead"),
            F.expr(
                f"count_if(delay > {allowed_lateness_seconds * MICROS_PER_SECOND}) AS delayed"
            ),
            F.expr("count_if(event_time < newest) AS out_of_order"),
            F.max("delay").alias("longest"),
        )
    )
    medians = exact_percentiles(
        delays, ["patient_id"], "delay", {"median": Fraction(1, 2)}
    )
    return totals.join(medians, "patient_id").selectExpr(
        "* EXCEPT (median, longest)",
        f"median / {MICROS_PER_SECOND} AS median_delay_seconds",
        f"longest / {MICROS_PER_SECOND} AS max_delay_seconds",
    )


def detect_flatlines(
    readings: DataFrame,
    min_readings: int = 10,
    min_seconds: int = 30,
    max_gap_seconds: int = 30,
) -> DataFrame:
    """Find runs of readings with constant heart rate and oxygen level, as a stuck sensor could mask an emergency."""
    duration_seconds = seconds_between("first.event_time", "last.event_time")
    runs = BY_DEVICE_TIME.runs(
        readings.select(
            "patient_id", "event_time", "seq", "heart_rate", "oxygen_level"
        ),
        ["heart_rate", "oxygen_level"],
        lambda previous, current: (
            (current.heart_rate == previous.heart_rate)
            & (current.oxygen_level == previous.oxygen_level)
            & (
                seconds_between(previous.event_time, current.event_time)
                <= max_gap_seconds
            )
        ),
        keep=(F.col("length") >= min_readings) & (duration_seconds >= min_seconds),
    )
    return runs.selectExpr(
        "first.seq AS first_seq",
        "patient_id",
        "first.event_time AS started_at",
        "last.event_time AS ended_at",
        "length AS readings",
        "first.heart_rate",
        "first.oxygen_level",
    )


def registry_mismatches(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Find unregistered patients, patients without readings, and devices with a mismatched dementia flag."""
    flag_stats = readings.groupBy(
        "patient_id", F.col("dementia_flag").alias("device_flag")
    ).agg(
        F.count("*").alias("readings"),
        F.min("ingest_ts").alias("first_at"),
        F.max("ingest_ts").alias("last_at"),
    )
    mismatch_type = (
        F.when(F.isnull("registered"), "unregistered")
        .when(F.isnull("readings"), "no_readings")
        .when(F.expr("device_flag != dementia_flag"), "dementia_mismatch")
    )
    return (
        flag_stats.join(
            registry.selectExpr("patient_id", "dementia_flag", "true AS registered"),
            "patient_id",
            "full",
        )
        .withColumn("problem", mismatch_type)
        .filter("problem IS NOT NULL")
        .groupBy("patient_id", "problem")
        .agg(
            F.zeroifnull(F.sum("readings")).alias("affected_readings"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )


def noisy_senders(readings: DataFrame, min_percent: int = 2) -> DataFrame:
    """Return, for each hour, the patients whose device sent at least `min_percent` of all readings.

    Partial aggregation already reduces a noisy device to one row per task, so a sketch would add error for little
    gain. Despite its name, ``estimated_readings`` is exact.
    """
    hour_start = period_start("ingest_ts", HOUR).alias("hour_start")
    patient_counts = readings.groupBy(hour_start, "patient_id").agg(
        F.count("*").alias("estimated_readings")
    )
    hourly_totals = patient_counts.groupBy("hour_start").agg(
        F.sum("estimated_readings").alias("hour_readings")
    )
    return (
        patient_counts.join(hourly_totals, "hour_start")
        .filter(f"estimated_readings * 100 >= hour_readings * {min_percent}")
        .select("hour_start", "patient_id", "hour_readings", "estimated_readings")
    )
