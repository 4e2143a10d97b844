"""Spark-based alerting and analytics for care-home wearable telemetry."""
