"""Reports on the alert history and its upstream queues."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlight.alerting.archive import detected_time
from wardlight.alerting.registry import with_profile
from wardlight.alerting.station import station_mode
from wardlight.functions import json_fields as fields
from wardlight.functions.clock import (
    micros_between,
    parse_instant,
    seconds_between,
    utc_date,
)
from wardlight.functions.text import has_content
from wardlight.operators.ranking import top_n_per_group


def reconcile_archive(
    station_messages: DataFrame, archive_messages: DataFrame, history: DataFrame
) -> DataFrame:
    """Return alerts that were never archived, never delivered to a station, or sent to the archive with conflicting payloads.

    Payloads are compared by SHA-256 hash to avoid shuffling them.
    """
    deliveries = station_messages.selectExpr(
        "raw_payload", "false AS to_archive"
    ).union(archive_messages.selectExpr("raw_payload", "true"))
    delivery_counts = (
        fields.with_parsed_json(deliveries, "raw_payload", ["alert_id"])
        .withColumn("alert_id", fields.get_string("alert_id"))
        .filter(has_content(F.col("alert_id")))
        .groupBy("alert_id")
        .agg(
            F.expr("count_if(NOT to_archive) AS station_deliveries"),
            F.expr("count_if(to_archive) AS archive_deliveries"),
            F.expr(
                "count(DISTINCT if(to_archive, sha2(raw_payload, 256), NULL)) AS payload_versions"
            ),
        )
    )
    problem = (
        F.when(F.expr("archive_deliveries = 0 AND NOT in_history"), "not_archived")
        .when(F.expr("station_deliveries = 0"), "not_delivered")
        .when(F.expr("payload_versions > 1"), "conflict")
    )
    return (
        delivery_counts.join(
            history.selectExpr("alert_id", "true AS in_history"), "alert_id", "left"
        )
        .fillna({"in_history": False})
        .select(
            "alert_id",
            problem.alias("problem"),
            *delivery_counts.columns[1:],
            "in_history",
        )
        .filter("problem IS NOT NULL")
    )


def patient_timelines(
    history: DataFrame, registry: DataFrame, max_alerts: int = 10
) -> DataFrame:
    """Return each patient's latest `max_alerts` archived alerts, with the time since the previous alert."""
    valid_alerts = history.filter("NOT parse_error AND patient_id >= 0").withColumn(
        "detected_time", detected_time()
    )
    # Fetch one extra row to compute the time gap for the oldest alert returned.
    recent_alerts = top_n_per_group(
        valid_alerts,
        ["patient_id"],
        [F.desc("detected_time"), F.desc("alert_id")],
        max_alerts + 1,
        "recency",
    )
    previous_time = F.lead("detected_time").over(
        Window.partitionBy("patient_id").orderBy("recency")
    )
    alerts_with_gaps = recent_alerts.withColumn(
        "seconds_since_previous", seconds_between(previous_time, "detected_time")
    )
    return with_profile(
        alerts_with_gaps.filter(F.col("recency") <= max_alerts),
        registry,
        "patient_name",
    ).select(
        "patient_id",
        "recency",
        "patient_name",
        "alert_id",
        "rule",
        "severity",
        "detected_time",
        "seconds_since_previous",
    )


def stratified_review_sample(
    history: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a simple random sample per rule and severity, with weights that sum to the stratum size.

    Rows are ranked by a hash of the alert ID, so the sample depends on `seed` but not on row order or partitioning.
    """
    stratum_keys = ["rule", "severity"]
    valid_alerts = history.filter("NOT parse_error")
    stratum_sizes = valid_alerts.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    sample = top_n_per_group(
        valid_alerts,
        stratum_keys,
        [F.xxhash64("alert_id", F.lit(seed)), "alert_id"],
        per_stratum,
        "pick",
    )
    weight = f"stratum_size / least(stratum_size, {per_stratum}) AS weight"
    return sample.join(stratum_sizes, stratum_keys).selectExpr(
        *stratum_keys, "pick", "stratum_size", weight, "alert_id", "patient_id"
    )


def delivery_latency(station_messages: DataFrame) -> DataFrame:
    """Compute detection-to-delivery latency percentiles per station and day, with at most 0.01% rank error."""
    latency = micros_between(parse_instant(fields.text("detected_at")), "ingest_ts")
    return (
        fields.with_parsed_json(station_messages, "raw_payload", ["detected_at"])
        .withColumn("latency", latency)
        .groupBy(
            station_mode().alias("station_mode"),
            utc_date("ingest_ts").alias("delivery_date"),
        )
        .agg(
            F.count("latency").alias("deliveries"),
            F.max("latency").alias("max_micros"),
            F.percentile_approx("latency", [0.5, 0.95, 0.99], accuracy=10_000).alias(
                "p"
            ),
        )
        .filter("deliveries > 0")
        .selectExpr(
            "* EXCEPT (p)",
            "p[0] AS p50_micros",
            "p[1] AS p95_micros",
            "p[2] AS p99_micros",
        )
    )
