"""Patients pinned to the top of the board by nurses. The pin store holds patient ids as strings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.text import parse_strict_integer
from wardlight.sources.stores import DELETED


def parse_commands(commands: DataFrame) -> DataFrame:
    """Filter to valid commands and add ``pins``, which is true for a pin and false for an unpin."""
    return commands.filter("pin_action IN ('pin', 'unpin')").withColumn(
        "pins", F.expr("pin_action = 'pin'")
    )


def get_net_changes(commands: DataFrame) -> DataFrame:
    """Return each patient's latest command as an upsert or delete to merge into the pin store."""
    latest_df = (
        parse_commands(commands)
        .groupBy("patient_id")
        .agg(F.max_by("pins", "seq").alias("pins"))
    )
    return latest_df.selectExpr(
        "patient_id",
        "CAST(patient_id AS string) AS member_text",
        f"NOT pins AS {DELETED}",
    )


def with_patient_id(members: DataFrame) -> DataFrame:
    """Add ``patient_id`` parsed from ``member_text``, or null if the text is malformed."""
    return members.withColumn("patient_id", parse_strict_integer(F.col("member_text")))


def get_pinned_patients(members: DataFrame) -> DataFrame:
    """Return the distinct patient ids in the pin store, regardless of how they are formatted."""
    return with_patient_id(members).select("patient_id").dropna().distinct()
