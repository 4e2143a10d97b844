"""Reports on false alarms caused by device and network issues."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.alerting.incidents import IncidentTracker
from wardlight.alerting.ingest import deduplicate_readings
from wardlight.functions.clock import utc_date
from wardlight.functions.rules import OXYGEN, SEVERE_OXYGEN
from wardlight.operators.timeline import BY_ARRIVAL, BY_DEVICE_TIME, Timeline


def lost_contact_incidents(readings: DataFrame) -> DataFrame:
    """Return the patients with oxygen incidents caused, or made severe, by loss of sensor contact.

    A sensor without contact reports 0, which the oxygen rule treats as maximum severity. ``false_incidents`` counts
    incidents with no valid readings. ``false_severe`` counts those that have valid readings, but none that is severe.
    """
    tracker = IncidentTracker()
    incidents = tracker.per_rule.runs(
        tracker.steps(readings, "oxygen_level").filter(
            f"holds AND rule = '{OXYGEN.name}'"
        ),
        ["held"],
        lambda _, step: step.held,
        {
            "lost_contact": (F.max, F.expr("oxygen_level <= 0")),
            "lowest_true": (F.min, F.expr("if(oxygen_level > 0, oxygen_level, NULL)")),
        },
    )
    return (
        incidents.groupBy("patient_id")
        .agg(
            F.count("*").alias("oxygen_incidents"),
            F.expr("count_if(lowest_true IS NULL) AS false_incidents"),
            F.expr(
                f"count_if(lost_contact AND lowest_true >= {SEVERE_OXYGEN}) AS false_severe"
            ),
        )
        .filter("false_incidents + false_severe > 0")
    )


def arrival_distortion(readings: DataFrame) -> DataFrame:
    """Measure how late and duplicate readings change which readings open incidents, by device date and rule.

    Live detection uses arrival order, while the backfill deduplicates and orders by device time. Each reading that opens
    an incident is ``agreed``, ``live_only`` or ``backfill_only``; a day with many of the last two is worth backfilling.
    """

    def get_open_events(
        source: DataFrame, timeline: Timeline, is_live: bool
    ) -> DataFrame:
        steps = IncidentTracker(timeline).steps(source, "event_time").filter("NOT held")
        return steps.select(
            utc_date("event_time").alias("report_date"),
            "rule",
            "seq",
            F.lit(is_live).alias("live"),
        )

    return (
        get_open_events(readings, BY_ARRIVAL, True)
        .union(get_open_events(deduplicate_readings(readings), BY_DEVICE_TIME, False))
        .groupBy("report_date", "rule", "seq")
        .agg(F.expr("bool_or(live) AS live"), F.expr("bool_or(NOT live) AS backfill"))
        .groupBy("report_date", "rule")
        .agg(
            F.expr("count_if(live AND backfill) AS agreed"),
            F.expr("count_if(NOT backfill) AS live_only"),
            F.expr("count_if(NOT live) AS backfill_only"),
        )
    )
