"""Model plans that fit each model on the source tables and apply it to them."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.models import forecasts, profiles, regimes, risks
from wardlight.scratch import new_folder
from wardlight.sources.tables import read_table


def low_oxygen_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk of low oxygen in the next minute while readings are still normal."""
    return forecasts.predict_low_oxygen(
        read_table(spark, data_dir, "telemetry"), new_folder(spark, "model")
    )


def heart_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each patient's mean heart rate for the next 10-second window."""
    return forecasts.forecast_heart_rate(
        read_table(spark, data_dir, "telemetry"), new_folder(spark, "model")
    )


def escalation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the escalation risk of newly opened oxygen incidents."""
    return risks.predict_escalation_risk(
        read_table(spark, data_dir, "alerts"), new_folder(spark, "model")
    )


def fall_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each registered patient's risk of a fall within a week."""
    return risks.predict_fall_risk(
        read_table(spark, data_dir, "alerts"),
        read_table(spark, data_dir, "registry"),
        new_folder(spark, "model"),
    )


def similar_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each patient's five nearest neighbours by vitals."""
    return profiles.find_similar_patients(read_table(spark, data_dir, "telemetry"))


def patient_vital_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into four groups by their vitals."""
    return profiles.cluster_by_vitals(read_table(spark, data_dir, "telemetry"))


def vitals_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect readings that are outliers relative to the patient's own vitals."""
    return profiles.detect_anomalies(read_table(spark, data_dir, "telemetry"))


def vitals_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each patient's timeline into rest, activity, deterioration, and low or high heart rate regimes."""
    patient_hours = regimes.group_by_patient_hour(
        read_table(spark, data_dir, "telemetry")
    )
    return regimes.segment_timelines(patient_hours, regimes.fit_hmm(patient_hours))
