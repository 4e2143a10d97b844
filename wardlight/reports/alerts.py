"""Reports on alert volume, alerted patients and alert storms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.alerting.records import deduplicate_alerts
from wardlight.alerting.registry import with_profile
from wardlight.functions.clock import utc_date, utc_hour
from wardlight.functions.rules import OPEN, is_urgent
from wardlight.operators.ranking import top_n_per_group
from wardlight.operators.timeline import Timeline
from wardlight.operators.trailing import with_trailing_aggregates

PATIENT_SKETCH = {"rule": "string", "sketch": "binary", "alert_date": "date"}

# 2^14 registers: about 8 KB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14


def volume_rollup(alerts: DataFrame) -> DataFrame:
    """Roll up alert and patient counts by day, rule and severity. ``depth`` is a row's number of grouping columns."""
    rollup_cols = ["alert_date", "rule", "severity"]
    patient_counts = (
        deduplicate_alerts(
            alerts, "patient_id", "detected_at", "rule", "severity", "priority"
        )
        .groupBy(
            utc_date("detected_at").alias("alert_date"),
            "rule",
            "severity",
            "patient_id",
        )
        .agg(
            F.count("*").alias("alerts"), F.count_if(is_urgent()).alias("urgent_alerts")
        )
    )
    totals = patient_counts.rollup(*rollup_cols).agg(
        (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("alerts").alias("alerts"),
        F.sum("urgent_alerts").alias("urgent_alerts"),
        F.count_distinct("patient_id").alias("patients"),
    )
    return totals.select("depth", *rollup_cols, "alerts", "urgent_alerts", "patients")


def top_patients_by_urgent_alerts(
    alerts: DataFrame, registry: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each day's `top_n` patients by urgent alert count, with their share of that day's urgent alerts."""
    patient_counts = (
        deduplicate_alerts(alerts.filter(is_urgent()), "patient_id", "detected_at")
        .groupBy(utc_date("detected_at").alias("alert_date"), "patient_id")
        .agg(F.count("*").alias("urgent_alerts"))
    )
    daily_totals = patient_counts.groupBy("alert_date").agg(
        F.sum("urgent_alerts").alias("day_alerts")
    )
    ranked = top_n_per_group(
        patient_counts,
        ["alert_date"],
        [F.desc("urgent_alerts"), "patient_id"],
        top_n,
        "place",
    )
    return with_profile(
        ranked.join(daily_totals, "alert_date"), registry, "patient_name", "home_zone"
    ).selectExpr(
        "alert_date",
        "place",
        "patient_id",
        "patient_name",
        "home_zone",
        "urgent_alerts",
        "urgent_alerts / day_alerts AS day_share",
    )


def dementia_cohort_rates(alerts: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute incidents opened per 100 registered patients, by dementia flag, rule and hour of day."""
    cohort_sizes = registry.groupBy("dementia_flag").agg(
        F.count("*").alias("cohort_size")
    )
    return (
        deduplicate_alerts(
            alerts.filter(F.col("incident_event_type") == OPEN),
            "patient_id",
            "rule",
            "detected_at",
        )
        .groupBy("patient_id", "rule", utc_hour("detected_at").alias("hour_of_day"))
        .count()
        .join(registry.select("patient_id", "dementia_flag"), "patient_id")
        .groupBy("dementia_flag", "rule", "hour_of_day")
        .agg(F.sum("count").alias("opens"), F.count("*").alias("patients"))
        .join(cohort_sizes, "dementia_flag")
        .withColumn("opens_per_100", F.expr("100 * opens / cohort_size"))
    )


def detect_alert_storms(
    alerts: DataFrame, window_seconds: int = 300, min_alerts: int = 10
) -> DataFrame:
    """Find runs of a patient's alerts where the count over the trailing `window_seconds` is at least `min_alerts`.

    Alerts with the same timestamp have the same trailing count, so runs are computed over distinct timestamps.
    """
    timestamp_counts = (
        deduplicate_alerts(alerts, "patient_id", "detected_at")
        .groupBy("patient_id", "detected_at")
        .agg(F.count("*").alias("alerts"), F.min("alert_id").alias("alert_id"))
    )
    trailing_counts = with_trailing_aggregates(
        timestamp_counts,
        ["patient_id"],
        "detected_at",
        window_seconds,
        {"load": (F.sum, F.col("alerts"))},
        include_start=True,
        include_end=True,
    )
    runs = Timeline(("patient_id",), "detected_at").runs(
        trailing_counts.withColumn("stormy", F.col("load") >= min_alerts),
        ["alert_id", "stormy"],
        lambda previous, current: previous.stormy == current.stormy,
        {"alerts": (F.sum, F.col("alerts")), "peak_load": (F.max, F.col("load"))},
        keep=F.col("first.stormy"),
    )
    return runs.selectExpr(
        "first.alert_id AS first_alert_id",
        "patient_id",
        "first.detected_at AS started_at",
        "last.detected_at AS ended_at",
        "alerts",
        "peak_load",
    )


def build_patient_sketches(alerts: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the alerted patients per rule and day. Sketches can be merged across days."""
    return alerts.groupBy("rule", utc_date("detected_at").alias("alert_date")).agg(
        F.hll_sketch_agg("patient_id", _SKETCH_BITS).alias("sketch")
    )


def estimate_alerted_patients(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct patient counts per rule from `build_patient_sketches` output."""
    is_same_day = F.col("days_later") == 0
    return (
        sketches.withColumn("days_later", F.expr("explode(sequence(0, 6))"))
        .groupBy("rule", F.date_add("alert_date", "days_later").alias("alert_date"))
        .agg(
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "day_patients"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_patients"),
        )
        .filter("day_patients IS NOT NULL")
    )
