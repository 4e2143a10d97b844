"""Test the physical plans of queries on the largest tables: scans, shuffle counts and partitioning keys."""

import re

import pytest

from tests.support import (
    START,
    with_seq,
    physical_plan,
    make_reading,
    collect_rows,
    write_tables,
)
from wardlight.alerting import ingest
from wardlight.alerting.detection import select_backfill_readings
from wardlight.alerting.incidents import IncidentTracker
from wardlight.operators.timeline import SLICE
from wardlight.plans.catalog import QUERIES
from wardlight.sources.tables import read_table


def find_plan_nodes(plan: str, name: str) -> list[str]:
    """Return the details section of each plan node with the given name."""
    return re.findall(rf"^\(\d+\) {name} *\n(.*?)\n\n", plan, re.MULTILINE | re.DOTALL)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("stateless_alerts", 0),
        ("heart_rate_windows", 1),
        ("trend_alerts", 1),
        ("vitals_resample", 2),
    ],
)
def test_number_of_shuffles(spark, awkward_dir, name, shuffles):
    assert (
        len(
            find_plan_nodes(
                physical_plan(QUERIES[name](spark, awkward_dir)), "Exchange"
            )
        )
        == shuffles
    )


def test_incident_steps_scan_once_and_shuffle_flags_by_slice(spark, awkward_dir):
    plan = physical_plan(
        IncidentTracker().steps(read_table(spark, awkward_dir, "telemetry"))
    )
    (scan,) = find_plan_nodes(plan, "Scan parquet")
    assert "heart_rate" not in scan
    shuffles = find_plan_nodes(plan, "Exchange")
    assert len(shuffles) == 2
    assert all(
        SLICE in shuffle and "location_zone" not in shuffle for shuffle in shuffles
    )


def test_heartbeats_reuse_timestamp_exchange(spark, awkward_dir):
    events_df = QUERIES["incident_lifecycle"](spark, awkward_dir)
    events_df.collect()
    assert "ReusedExchange" in physical_plan(events_df)


@pytest.mark.parametrize(
    "name", ["incident_episodes", "sensor_flatlines", "zone_visits", "status_history"]
)
def test_windows_are_partitioned_by_slice(spark, awkward_dir, name):
    plan = physical_plan(QUERIES[name](spark, awkward_dir))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all(SLICE in window for window in windows)


@pytest.mark.parametrize(
    "name", ["top_alerting_patients", "patient_alert_timeline", "alert_review_sample"]
)
def test_top_n_applies_partial_limit_before_shuffle(spark, awkward_dir, name):
    limits = find_plan_nodes(
        physical_plan(QUERIES[name](spark, awkward_dir)), "WindowGroupLimit"
    )
    assert any("Partial" in limit for limit in limits)


def test_lost_contact_filter_is_pushed_down(spark, awkward_dir):
    (scan,) = find_plan_nodes(
        physical_plan(QUERIES["vitals_resample"](spark, awkward_dir)), "Scan parquet"
    )
    assert "GreaterThan(heart_rate,0)" in scan and "location_zone" not in scan


def test_filter_does_not_reparse_payloads(spark, awkward_dir):
    readings_df = ingest.readings(
        ingest.validate(read_table(spark, awkward_dir, "raw_telemetry"))
    )
    plan = physical_plan(readings_df)
    assert not any(
        "from_json(" in condition for condition in find_plan_nodes(plan, "Filter")
    )
    # The second parse only runs for payloads with numeric literals that Spark would reformat.
    assert (
        plan.count("from_json(") == 2
        and len(re.findall(r"if \(.*RLIKE.*\) from_json\(", plan)) == 1
    )


def test_backfill_reads_history_only_from_earliest_open_incident(spark, tmp_path):
    day = 86400
    resolved_earlier = [
        make_reading(-9 * day, 2, oxygen_level=80),
        make_reading(-8 * day, 2),
    ]
    open_overnight = [
        make_reading(-5 * day),
        make_reading(-7200),
        make_reading(-60, oxygen_level=80),
        make_reading(5),
    ]
    data_dir = write_tables(
        tmp_path,
        telemetry=with_seq([*resolved_earlier, *open_overnight, make_reading(day)]),
    )
    backfill_df = select_backfill_readings(
        read_table(spark, data_dir, "telemetry"), START.date(), START.date()
    )
    assert sorted(collect_rows(backfill_df, "seq")) == [(3,), (4,), (5,)]
    (scan,) = (
        scan
        for scan in find_plan_nodes(physical_plan(backfill_df), "Scan parquet")
        if "oxygen_level" in scan
    )
    assert "GreaterThanOrEqual(event_time," in scan and "LessThan(event_time," in scan
