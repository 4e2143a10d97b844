"""Reports on published, delivered and archived alerts."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.reports import alerts, history, incidents, statuses
from wardlight.scratch import new_folder
from wardlight.sources.stores import Snapshot
from wardlight.sources.tables import read_table


def incident_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incident resolution time statistics by rule and peak severity."""
    return incidents.duration_stats(read_table(spark, data_dir, "alerts"))


def incident_flapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences of incidents that repeatedly close and reopen."""
    return incidents.flapping_incidents(read_table(spark, data_dir, "alerts"))


def concurrent_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a patient had overlapping incidents from two different rules."""
    return incidents.concurrent(read_table(spark, data_dir, "alerts"))


def incident_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrently open incidents per hour, for staffing."""
    return incidents.peak_load(read_table(spark, data_dir, "alerts"))


def incident_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents with missing, duplicate or out-of-order events."""
    return incidents.audit_event_sequences(read_table(spark, data_dir, "alerts"))


def alert_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts and distinct alerted patients by day, rule and severity, with subtotals."""
    return alerts.volume_rollup(read_table(spark, data_dir, "alerts"))


def top_alerting_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten patients by urgent alert count, for shift handover."""
    return alerts.top_patients_by_urgent_alerts(
        read_table(spark, data_dir, "alerts"), read_table(spark, data_dir, "registry")
    )


def dementia_cohort_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incident rates for patients with and without dementia, by rule and hour of day."""
    return alerts.dementia_cohort_rates(
        read_table(spark, data_dir, "alerts"), read_table(spark, data_dir, "registry")
    )


def alert_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which the stations receive a burst of alerts for a single patient."""
    return alerts.detect_alert_storms(read_table(spark, data_dir, "alerts"))


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods that each patient spent in CRITICAL or WARNING status."""
    return statuses.status_periods(read_table(spark, data_dir, "alerts"))


def stale_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statuses that have stayed on the board for over an hour without a new alert."""
    return statuses.stale_statuses(read_table(spark, data_dir, "alerts"))


def status_census_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the status board's counts as of the start of each hour."""
    return statuses.hourly_census(
        read_table(spark, data_dir, "alerts"),
        read_table(spark, data_dir, "pin_commands"),
    )


def masked_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents that another alert hid from the board's critical section."""
    return statuses.masked_incidents(read_table(spark, data_dir, "alerts"))


def pin_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from an incident opening to staff pinning the patient."""
    return statuses.pin_response_times(
        read_table(spark, data_dir, "alerts"),
        read_table(spark, data_dir, "pin_commands"),
    )


def patient_alert_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's ten most recent archived alerts."""
    return history.patient_timelines(
        read_table(spark, data_dir, "alert_history"),
        read_table(spark, data_dir, "registry"),
    )


def alert_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample, stratified by rule and severity, for clinical review."""
    return history.stratified_review_sample(
        read_table(spark, data_dir, "alert_history")
    )


def approx_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of detection-to-delivery latency."""
    return history.delivery_latency(read_table(spark, data_dir, "station_messages"))


def archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile station deliveries with the archive and return the mismatched alerts."""
    tables = ("station_messages", "archive_messages", "alert_history")
    return history.reconcile_archive(
        *(read_table(spark, data_dir, name) for name in tables)
    )


def approx_alerted_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per rule, by day and trailing week, from stored daily sketches."""
    sketches = Snapshot(
        spark, new_folder(spark, "patient-sketches"), alerts.PATIENT_SKETCH
    )
    sketches.replace(
        alerts.build_patient_sketches(read_table(spark, data_dir, "alerts"))
    )
    return alerts.estimate_alerted_patients(sketches.read())
