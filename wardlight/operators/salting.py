"""Key salting to mitigate skew when joining readings back to their own aggregates."""

from pyspark.sql import DataFrame

from wardlight.functions.clock import MINUTE, period_number

SALT = "_salt"


def with_arrival_salt(readings: DataFrame) -> DataFrame:
    """Add a `SALT` column holding the 10-minute bucket of the ingestion time.

    Unlike a random salt, it has many distinct values for a high-volume device and few for all others.
    """
    return readings.withColumn(SALT, period_number("ingest_ts", 10 * MINUTE))
