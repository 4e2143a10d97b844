"""Telemetry report plans: episodes, false alarms, vitals, devices, movement and contacts."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.alerting.pins import get_pinned_patients
from wardlight.reports import contacts, devices, episodes, false_alarms, vitals, zones
from wardlight.sources.tables import read_table


def incident_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per incident with its duration, peak severity, minimum oxygen level and outcome."""
    return episodes.incident_episodes(read_table(spark, data_dir, "telemetry"))


def heartbeat_interval_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reminders that each candidate heartbeat interval would send."""
    return episodes.heartbeat_interval_sweep(read_table(spark, data_dir, "telemetry"))


def oxygen_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the oxygen alarms that each combination of threshold and delay would raise."""
    return episodes.oxygen_threshold_sweep(read_table(spark, data_dir, "telemetry"))


def alert_suppression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many alerts incident tracking suppresses per day and rule."""
    return episodes.alert_suppression(read_table(spark, data_dir, "telemetry"))


def incident_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the incidents opened in each zone, normalized by the zone's reading count."""
    return episodes.incident_hotspots(read_table(spark, data_dir, "telemetry"))


def vitals_before_fall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize vitals in the two minutes before each fall for incident review."""
    return episodes.vitals_before_falls(read_table(spark, data_dir, "telemetry"))


def trend_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return episodes of low or high heart rate."""
    return episodes.trend_episodes(read_table(spark, data_dir, "telemetry"))


def patient_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily summary for each monitored patient."""
    return episodes.daily_summaries(
        read_table(spark, data_dir, "telemetry"),
        read_table(spark, data_dir, "registry"),
    )


def baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-minute windows in which vitals deviate from the patient's baseline."""
    return vitals.baseline_deviations(
        read_table(spark, data_dir, "telemetry"),
        read_table(spark, data_dir, "registry"),
    )


def rolling_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate vitals over a trailing one-minute window for each reading."""
    return vitals.rolling(read_table(spark, data_dir, "telemetry"))


def vitals_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample vitals to 10-second intervals, interpolating short gaps."""
    return vitals.resample(read_table(spark, data_dir, "telemetry"))


def low_oxygen_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration of low and severely low oxygen per patient and day."""
    return vitals.low_oxygen_burden(read_table(spark, data_dir, "telemetry"))


def approx_vitals_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily percentiles of each patient's vitals."""
    return vitals.daily_quantiles(read_table(spark, data_dir, "telemetry"))


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, rejected and suspect messages per hour."""
    return devices.ingest_quality(read_table(spark, data_dir, "raw_telemetry"))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and value types in device payloads per day."""
    return devices.field_profile(read_table(spark, data_dir, "raw_telemetry"))


def late_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion delay, out-of-order readings and clock skew per device."""
    return devices.device_lateness(read_table(spark, data_dir, "telemetry"))


def sensor_flatlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which a stuck sensor reported constant values."""
    return devices.detect_flatlines(read_table(spark, data_dir, "telemetry"))


def lost_contact_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients with oxygen incidents caused by loss of sensor contact."""
    return false_alarms.lost_contact_incidents(read_table(spark, data_dir, "telemetry"))


def arrival_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily discrepancies in opened incidents caused by late or duplicate readings."""
    return false_alarms.arrival_distortion(read_table(spark, data_dir, "telemetry"))


def registry_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients whose device telemetry does not match the registry."""
    return devices.registry_mismatches(
        read_table(spark, data_dir, "telemetry"),
        read_table(spark, data_dir, "registry"),
    )


def approx_noisy_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices that send a disproportionate share of an hour's readings."""
    return devices.noisy_senders(read_table(spark, data_dir, "telemetry"))


def zone_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each patient's readings into zone visits."""
    return zones.visits(
        read_table(spark, data_dir, "telemetry"),
        read_table(spark, data_dir, "registry"),
    )


def zone_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patient transitions between zones."""
    return zones.transitions(read_table(spark, data_dir, "telemetry"))


def exit_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of a patient reaching the exit gate from each zone, and the minimum moves needed."""
    return zones.exit_probabilities(read_table(spark, data_dir, "telemetry"))


def zone_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of patients who were in the same zone in the same minute."""
    return contacts.contact_pairs(read_table(spark, data_dir, "telemetry"))


def contact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patients into isolation cohorts, the connected components of the contact graph."""
    return contacts.find_contact_clusters(read_table(spark, data_dir, "telemetry"))


def exposure_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace which patients could have been exposed to an infection originating from the pinned patients."""
    source_patients = get_pinned_patients(read_table(spark, data_dir, "pin_members"))
    return contacts.exposure_chains(
        read_table(spark, data_dir, "telemetry"), source_patients
    )
