"""Test that backfill filters out normal readings early without changing any alerts. All readings are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    make_df,
    with_seq,
    make_reading,
    collect_rows,
)
from wardlight.alerting import detection
from wardlight.alerting.incidents import IncidentTracker
from wardlight.alerting.ingest import deduplicate_readings
from wardlight.operators.timeline import BY_DEVICE_TIME, SLICE


def test_normal_readings_are_pruned_before_detection(spark, tmp_path, monkeypatch):
    counts, all_alerts = [], detection.all_alerts
    monkeypatch.setattr(
        detection,
        "all_alerts",
        lambda df, *args: counts.append(df.count()) or all_alerts(df, *args),
    )
    anomalies = {
        1000: {"oxygen_level": 80},
        2009: {"oxygen_level": 88},
        3000: {"heart_rate": 900},
    }
    readings = with_seq(
        make_reading(second, **anomalies.get(second, {})) for second in range(5000)
    )
    alerts = detection.backfill(make_df(spark, "telemetry", readings), str(tmp_path))
    assert sorted(collect_rows(alerts, "seq")) == [
        (1000,),
        (1001,),
        (2009,),
        (2010,),
        (3009,),
    ]
    assert counts[0] < len(readings) / 10


def test_duplicate_normal_reading_does_not_suppress_incident_resolution(
    spark, tmp_path
):
    resent = [
        make_reading(100),
        make_reading(100, oxygen_level=88),
        make_reading(100, ingest_ts=at(101)),
    ]
    readings = with_seq(
        [
            *map(make_reading, range(0, 100, 20)),
            *resent,
            *map(make_reading, range(120, 300, 20)),
        ]
    )
    alerts = detection.backfill(make_df(spark, "telemetry", readings), str(tmp_path))
    assert sorted(collect_rows(alerts, "seq", "incident_event_type")) == [
        (6, "INCIDENT_OPEN"),
        (8, "INCIDENT_RESOLVED"),
    ]


def test_identical_timestamps_are_split_into_bounded_slices(
    spark, tmp_path, monkeypatch
):
    trackers, all_alerts = [], detection.all_alerts
    monkeypatch.setattr(
        detection,
        "all_alerts",
        lambda df, tracker: trackers.append(tracker) or all_alerts(df, tracker),
    )
    monkeypatch.setattr(detection, "_READINGS_PER_SLICE", 5000)
    skewed_df = (
        spark.range(150_000)
        .toDF("seq")
        .crossJoin(make_df(spark, "telemetry", [make_reading(0)]).drop("seq"))
    )
    assert detection.backfill(skewed_df, str(tmp_path)).isEmpty()
    assert (
        trackers[0]
        .timeline.sliced(skewed_df)
        .groupBy(SLICE)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 10_000
    )


@pytest.mark.parametrize("count", [0, 6000])
def test_backfill_matches_unpruned_detection_with_nulls_and_duplicates(
    spark, tmp_path, settings, count
):
    settings({"spark.sql.shuffle.partitions": "23"})
    rng = random.Random(0)
    anomalies = [
        {"oxygen_level": 88},
        {"oxygen_level": 80},
        {"location_zone": "Exit Gate"},
        {"heart_rate": 250},
    ]
    movements = [
        {"movement_status": "Fall Detected"},
        {"movement_status": "Recovered", "oxygen_level": 80},
    ]
    nulls = [{name: None} for name in make_reading(0)]
    overrides = [*anomalies * 3, *movements, *nulls, *[{}] * 100]
    rows = [
        make_reading(rng.randrange(1500) * 4, rng.choice([1, 1, 2, 3]))
        | rng.choice(overrides)
        for _ in range(count)
    ]
    rows = with_seq(rows + rng.sample(rows, count // 4))
    readings = make_df(spark, "telemetry", rows + rows[::10])

    expected = detection.all_alerts(
        deduplicate_readings(readings), IncidentTracker(BY_DEVICE_TIME, 5)
    )
    actual = detection.backfill(readings, str(tmp_path), heartbeat_seconds=5)
    assert_same_rows(
        collect_rows(actual, *expected.columns),
        collect_rows(expected.filter("detected_at IS NOT NULL")),
    )
    assert actual.select("incident_event_type").distinct().count() == (
        5 if count else 0
    )
