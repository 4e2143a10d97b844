"""Reports on patient zone visits, zone transitions and exit reachability."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.clock import seconds_between
from wardlight.functions.text import zone_name
from wardlight.operators.graphs import compute_reachability
from wardlight.operators.timeline import BY_DEVICE_TIME
from wardlight.scratch import checkpointed, stored

EXIT_GATE = "EXIT GATE"

# The patient's location is treated as unknown during any longer gap between readings.
MAX_GAP_SECONDS = 60


def filter_known_zones(readings: DataFrame) -> DataFrame:
    """Return readings that have a known zone, with the normalized name in ``zone``."""
    return readings.select(
        "patient_id", "event_time", "seq", zone_name("location_zone").alias("zone")
    ).filter("zone NOT IN ('', 'UNKNOWN')")


def visits(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Sessionize readings into continuous zone visits and flag visits to the patient's home zone."""
    sessions = BY_DEVICE_TIME.runs(
        filter_known_zones(readings),
        ["zone"],
        lambda prev, reading: (
            (reading.zone == prev.zone)
            & (seconds_between(prev.event_time, reading.event_time) <= MAX_GAP_SECONDS)
        ),
    )
    home_zones = registry.select("patient_id", zone_name("home_zone").alias("home"))
    return sessions.join(home_zones, "patient_id", "left").selectExpr(
        "first.seq AS first_seq",
        "patient_id",
        "first.zone AS zone_name",
        "first.event_time AS entered_at",
        "last.event_time AS last_seen_at",
        "length AS readings",
        "first.zone <=> home AS at_home",
    )


def _aggregate_transitions(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the ``moves`` count, `extra_aggs` and share of the source zone's outgoing moves for each zone pair."""
    is_transition = F.expr("zone != previous.zone") & (
        seconds_between("previous.event_time", "event_time") <= MAX_GAP_SECONDS
    )
    transition_counts = checkpointed(
        BY_DEVICE_TIME.with_previous(
            filter_known_zones(readings), ["zone"], is_transition
        )
        .groupBy(
            F.col("previous.zone").alias("from_zone"), F.col("zone").alias("to_zone")
        )
        .agg(F.count("*").alias("moves"), *extra_aggs)
    )
    departures = transition_counts.groupBy("from_zone").agg(
        F.sum("moves").alias("departures")
    )
    return transition_counts.join(departures, "from_zone").selectExpr(
        *transition_counts.columns, "moves / departures AS move_share"
    )


def transitions(readings: DataFrame) -> DataFrame:
    """Count transitions and distinct patients for each pair of source and destination zones."""
    return _aggregate_transitions(
        readings, F.count_distinct("patient_id").alias("patients")
    )


def exit_probabilities(readings: DataFrame, max_moves: int = 20) -> DataFrame:
    """Return each zone's random-walk probability of reaching the exit gate within `max_moves`, and its shortest path length."""
    edges = stored(
        _aggregate_transitions(readings).selectExpr(
            "from_zone AS node", "to_zone AS successor", "move_share AS share"
        )
    )
    zones = edges.selectExpr("explode(array(node, successor)) AS node").distinct()
    return zones.join(
        compute_reachability(edges, EXIT_GATE, max_moves), "node", "left"
    ).selectExpr(
        "node AS zone_name",
        "zeroifnull(chance) AS exit_probability",
        "moves AS min_moves",
    )
