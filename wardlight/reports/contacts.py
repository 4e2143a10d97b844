"""Contact tracing. Patients are in contact if they have a reading in the same zone in the same minute.

Each such zone and minute defines a co-location group. Clusters and exposure are computed from group membership, so
even a large group needs only one row per member. Only `contact_pairs` generates pairs, since they are its output.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.clock import MINUTE, period_number
from wardlight.operators.graphs import connected_components, compute_tree_depths
from wardlight.operators.ranking import with_row_number
from wardlight.reports.zones import filter_known_zones
from wardlight.scratch import Scratch, checkpointed, stored

_COLOCATION_KEYS = ["zone", "minute"]
_MIN_MINUTE_SENTINEL = -(2**62)

# Members of a large group are hashed into tiles (salt buckets) to spread the work across tasks and avoid skew.
_MEMBERS_PER_TILE = 256
_EXPLODE_TILES_SQL = "explode(sequence(0, tiles - 1))"


def colocation_members(readings: DataFrame) -> DataFrame:
    """Return one row per member of each co-location group of two or more patients.

    Each row has the group's ``size``, its lowest patient ID as ``host``, and the member's ``tile``.
    Zones starting with EXIT are excluded: every site has one, so the name does not identify a location.
    """
    patient_locations = checkpointed(
        filter_known_zones(readings)
        .filter(~F.col("zone").startswith("EXIT"))
        .select(
            "patient_id", "zone", period_number("event_time", MINUTE).alias("minute")
        )
        .distinct()
    )
    groups = checkpointed(
        patient_locations.groupBy(*_COLOCATION_KEYS)
        .agg(F.count("*").alias("size"), F.min("patient_id").alias("host"))
        .filter("size > 1")
        .selectExpr("*", f"ceil(size / {_MEMBERS_PER_TILE}) AS tiles")
    )
    return stored(
        patient_locations.join(groups, _COLOCATION_KEYS).withColumn(
            "tile", F.expr("pmod(xxhash64(patient_id), tiles)")
        )
    )


def contact_pairs(readings: DataFrame) -> DataFrame:
    """Return each pair of patients in contact, with their shared minute count and first and last shared minute.

    A pair is generated only when either patient arrives, rather than for every shared minute: each member has a
    bitmask of their minutes in the zone that hour. The join is salted by tile on both sides, which limits the output
    per join key to the tile size squared.
    """
    members = (
        colocation_members(readings)
        .selectExpr(
            "*", "floor(minute / 60) AS hour", "1L << int(pmod(minute, 60)) AS bit"
        )
        .withColumn(
            "stay",
            F.bit_or("bit").over(Window.partitionBy("patient_id", "zone", "hour")),
        )
        .selectExpr(
            "*",
            "struct(patient_id AS id, stay, (stay & shiftright(bit, 1)) = 0 AS arrives) AS member",
        )
    )
    arrivals = members.filter("member.arrives").selectExpr(
        *_COLOCATION_KEYS,
        "hour",
        "member AS one",
        "tile AS one_tile",
        f"{_EXPLODE_TILES_SQL} AS other_tile",
    )
    occupants = members.selectExpr(
        *_COLOCATION_KEYS,
        "member AS other",
        f"{_EXPLODE_TILES_SQL} AS one_tile",
        "tile AS other_tile",
    )
    return (
        arrivals.join(
            occupants.hint("merge"), [*_COLOCATION_KEYS, "one_tile", "other_tile"]
        )
        .filter("NOT other.arrives OR one.id < other.id")
        .selectExpr(
            "*",
            "least(one.id, other.id) AS patient_a",
            "greatest(one.id, other.id) AS patient_b",
        )
        .groupBy("patient_a", "patient_b", "hour")
        .agg(
            F.expr("bit_or(one.stay & other.stay) AS shared"),
            F.min("minute").alias("first"),
        )
        .withColumn("last", F.expr("hour * 60 + length(bin(shared)) - 1"))
        .groupBy("patient_a", "patient_b")
        .agg(
            F.sum(F.bit_count("shared")).alias("shared_minutes"),
            F.timestamp_seconds(F.min("first") * MINUTE).alias("first_minute"),
            F.timestamp_seconds(F.max("last") * MINUTE).alias("last_minute"),
        )
    )


def _union_member_bitmaps(
    members: DataFrame, bitmaps: DataFrame, *key_cols: str
) -> DataFrame:
    """Union the bitmaps of the members' co-location groups per `key_cols`, using a bitwise OR on each word."""
    salted_bitmaps = stored(
        bitmaps.join(
            members.select(*_COLOCATION_KEYS, "tile").distinct(), _COLOCATION_KEYS
        )
    )
    contact_bitmaps = members.select(*key_cols, *_COLOCATION_KEYS, "tile").join(
        salted_bitmaps, [*_COLOCATION_KEYS, "tile"]
    )
    return contact_bitmaps.groupBy(*key_cols, "word").agg(
        F.bit_or("bits").alias("bits")
    )


def _count_direct_contacts(members: DataFrame) -> DataFrame:
    """Count each patient's distinct contacts using membership bitmaps, with 64 densely indexed patients per word.

    Patients in the same set of large (multi-tile) groups share those contacts, so the union is computed once per
    set, or ``pattern``. A patient's small groups then add any remaining contacts, at most one tile per group.
    """
    # A 128-bit hash identifies each set of large groups. Indexing in hash order packs a group's members into few words.
    hashes = ", ".join(
        f"bit_xor(if(tiles > 1, xxhash64({salt}, zone, minute), 0))"
        for salt in range(2)
    )
    patients = members.groupBy("patient_id").agg(
        F.expr(f"struct({hashes}) AS pattern"), F.min("host").alias("near")
    )
    indexed_patients = with_row_number(
        patients, "number", ["pattern", "near", "patient_id"]
    )
    indexed_members = stored(members.join(indexed_patients, "patient_id"))
    bitmaps = stored(
        indexed_members.groupBy(*_COLOCATION_KEYS, F.expr("number >> 6 AS word")).agg(
            F.expr("bit_or(1L << int(number & 63)) AS bits")
        )
    )

    representatives = indexed_patients.groupBy("pattern").agg(
        F.min("patient_id").alias("patient_id")
    )
    large_group_members = indexed_members.filter("tiles > 1").join(
        representatives.select("patient_id"), "patient_id", "semi"
    )
    pattern_bitmaps = stored(
        _union_member_bitmaps(
            large_group_members, bitmaps, "pattern"
        ).withColumnRenamed("bits", "known")
    )
    large_group_contacts = stored(
        pattern_bitmaps.groupBy("pattern").agg(
            F.expr("sum(bit_count(known)) AS in_crowds")
        )
    )
    small_group_contacts = (
        _union_member_bitmaps(
            indexed_members.filter("tiles = 1"), bitmaps, "patient_id", "pattern"
        )
        .join(pattern_bitmaps, ["pattern", "word"], "left")
        .groupBy("patient_id")
        .agg(F.expr("sum(bit_count(bits & ~zeroifnull(known))) AS elsewhere"))
    )
    return (
        indexed_patients.join(large_group_contacts, "pattern", "left")
        .join(small_group_contacts, "patient_id", "left")
        .selectExpr(
            "patient_id",
            "zeroifnull(in_crowds) + zeroifnull(elsewhere) - 1 AS direct_contacts",
        )
    )


def find_contact_clusters(readings: DataFrame) -> DataFrame:
    """Assign each patient to a connected component of the contact graph, identified by its lowest patient ID."""
    members = colocation_members(readings)
    edges = (
        members.filter("patient_id != host")
        .selectExpr("host AS a", "patient_id AS b")
        .distinct()
    )
    components = connected_components(edges)
    clusters = checkpointed(
        components.groupBy("component").agg(
            F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
        )
    )
    return (
        readings.select("patient_id")
        .distinct()
        .join(
            components.join(clusters, "component").withColumnRenamed(
                "node", "patient_id"
            ),
            "patient_id",
            "left",
        )
        .join(_count_direct_contacts(members), "patient_id", "left")
        .selectExpr(
            "patient_id",
            "coalesce(cluster_id, patient_id) AS cluster_id",
            "coalesce(cluster_size, 1) AS cluster_size",
            "coalesce(direct_contacts, 0) AS direct_contacts",
        )
    )


def _find_exposed_tiles(members: DataFrame, carriers: DataFrame) -> DataFrame:
    """Return all tiles of groups with a carrier present after their ``since``. ``via`` is the lowest carrier ID."""
    return (
        members.join(carriers.select("patient_id", "since"), "patient_id")
        .filter("minute > since")
        .groupBy(*_COLOCATION_KEYS, "tiles")
        .agg(F.min("patient_id").alias("via"))
        .selectExpr(*_COLOCATION_KEYS, "via", f"{_EXPLODE_TILES_SQL} AS tile")
    )


def _find_first_exposures(
    members: DataFrame, index_cases: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each reachable patient's earliest exposure minute as ``since``.

    Iterates until convergence, propagating only from patients whose exposure moved earlier in the previous iteration.
    Each iteration also prunes the membership rows: an already exposed group cannot expose anyone new, and a group
    at or before the earliest newly found exposure can no longer become exposed.
    """
    exposures = scratch.stored(
        index_cases.selectExpr(
            "patient_id", f"{_MIN_MINUTE_SENTINEL} AS since", "true AS moved"
        )
    )
    pending, flagged = members, None
    while (
        earliest_minute := exposures.filter("moved").agg(F.min("since")).first()[0]
    ) is not None:
        pending = pending.filter(F.col("minute") > earliest_minute)
        exposed_tiles = _find_exposed_tiles(pending, exposures.filter("moved"))
        flagged = scratch.stored(
            pending.join(exposed_tiles, [*_COLOCATION_KEYS, "tile"], "left"),
            replacing=flagged,
        )
        pending = flagged.filter("via IS NULL").drop("via")
        updated_exposures = (
            exposures.selectExpr("patient_id", "since", "since AS was_since")
            .union(
                flagged.filter("via IS NOT NULL").selectExpr(
                    "patient_id", "minute", "NULL"
                )
            )
            .groupBy("patient_id")
            .agg(
                F.min("since").alias("since"),
                F.expr("NOT min(since) <=> min(was_since) AS moved"),
            )
        )
        exposures = scratch.stored(updated_exposures, replacing=exposures)
    return exposures.drop("moved")


def exposure_chains(readings: DataFrame, index_cases: DataFrame) -> DataFrame:
    """Trace possible exposures from `index_cases`, returning each patient's exposure time, carrier and hop count."""
    members = colocation_members(readings)
    with Scratch(readings.sparkSession) as scratch:
        exposures = _find_first_exposures(members, index_cases, scratch)
        carriers = (
            members.join(
                exposures.withColumnRenamed("since", "minute"), ["patient_id", "minute"]
            )
            .join(_find_exposed_tiles(members, exposures), [*_COLOCATION_KEYS, "tile"])
            .groupBy("patient_id")
            .agg(F.min("via").alias("via"))
        )
        exposure_tree = stored(exposures.join(carriers, "patient_id", "left"))
    depths = compute_tree_depths(
        exposure_tree.filter("via IS NOT NULL").selectExpr(
            "patient_id AS node", "via AS parent"
        )
    )
    return exposure_tree.join(
        depths.withColumnRenamed("node", "patient_id"), "patient_id", "left"
    ).selectExpr(
        "patient_id",
        f"timestamp_seconds(nullif(since, {_MIN_MINUTE_SENTINEL}) * {MINUTE}) AS exposed_at",
        "via AS via_patient_id",
        "coalesce(depth, 0) AS hops",
    )
