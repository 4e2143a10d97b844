"""Test contact tracing against a minute-by-minute reference implementation and on large groups."""

import random
from itertools import groupby

import pytest

from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_df,
    with_seq,
    make_reading,
    collect_rows,
)
from wardlight.plans import boards_sql, reading_reports, reading_reports_sql
from wardlight.reports import contacts


def test_exposure_chains_match_reference(spark, data_dir):
    conn = connect_duckdb(data_dir)
    exposed = {
        patient_id: (None, None, 0)
        for (patient_id,) in conn.sql(boards_sql.PINNED_SCAN).fetchall()
    }
    contact_events = conn.sql(
        f"SELECT met_at, patient_a, patient_b FROM {reading_reports_sql.MEETINGS} ORDER BY ALL"
    )
    for minute, pairs in groupby(contact_events.fetchall(), lambda event: event[0]):
        carriers = dict(exposed)
        for _, carrier_id, contact_id in pairs:
            if carrier_id in carriers:
                exposed.setdefault(
                    contact_id, (minute, carrier_id, carriers[carrier_id][2] + 1)
                )
    assert any(hops > 1 for _, _, hops in exposed.values())
    expected = [(patient_id, *exposure) for patient_id, exposure in exposed.items()]
    assert_same_rows(
        collect_rows(reading_reports.exposure_chains(spark, data_dir)), expected
    )


@pytest.mark.parametrize("minutes", [1, 5])
def test_clusters_large_group_without_materializing_pairs(spark, minutes):
    size = 200_000
    readings_df = spark.range(size * minutes).selectExpr(
        "id AS seq",
        f"id % {size} * 1000 AS patient_id",
        f"timestamp_seconds(id div {size} * 60) AS event_time",
        "'Hall' AS location_zone",
    )
    clusters_df = (
        contacts.find_contact_clusters(readings_df)
        .groupBy("cluster_id", "cluster_size", "direct_contacts")
        .count()
    )
    assert collect_rows(clusters_df) == [(0, size, size - 1, size)]


def test_deduplicates_contacts_across_overlapping_large_and_small_groups(spark):
    rng = random.Random(0)
    patients = [rng.randrange(-(2**62), 2**62) for _ in range(900)]
    groups = [
        set(rng.sample(patients, size)) for size in [300, 400, 257, 256, *[3] * 200]
    ]
    readings = with_seq(
        make_reading(60 * minute, patient)
        for minute, group in enumerate(groups)
        for patient in group
    )
    expected = [
        (
            patient,
            len(set().union(*(group for group in groups if patient in group))) - 1,
        )
        for patient in set().union(*groups)
    ]
    clusters_df = contacts.find_contact_clusters(make_df(spark, "telemetry", readings))
    assert_same_rows(
        collect_rows(clusters_df, "patient_id", "direct_contacts"), expected
    )


def test_counts_all_contacts_in_large_group(spark):
    size = 600
    readings = with_seq(
        make_reading(second, i * 3 - 900) for i in range(size) for second in (0, 300)
    )
    readings_df = make_df(spark, "telemetry", readings)
    pairs_df = contacts.contact_pairs(readings_df).groupBy("shared_minutes").count()
    assert collect_rows(pairs_df) == [(2, size * (size - 1) // 2)]
    clusters_df = (
        contacts.find_contact_clusters(readings_df)
        .groupBy("cluster_id", "cluster_size", "direct_contacts")
        .count()
    )
    assert collect_rows(clusters_df) == [(-900, size, size - 1, size)]
