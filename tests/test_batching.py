"""Test that streaming results are unaffected by micro-batch boundaries, restarts and batch reprocessing."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import awkward
from tests.replay import Replay
from tests.statements import STATEMENTS
from tests.support import make_alert, at, append_stream_file, with_seq, make_reading
from wardlight.sources.tables import FILES_PER_BATCH_SETTING

ARRIVAL, ANY_ORDER = ("ingest_ts", "seq"), ()

# Each job's streaming input tables and their required sort columns.
STREAMING_INPUTS = {
    "alert_detection_job": {"raw_telemetry": ARRIVAL},
    "telemetry_to_board_job": {"raw_telemetry": ARRIVAL},
    "alert_routing": {"alerts": ANY_ORDER},
    "alert_archive_job": {"archive_messages": ("seq",)},
    "nurse_station_job": {"station_messages": ("seq",)},
    "pin_update_job": {"pin_commands": ("seq",)},
    "live_board_stream": {"station_messages": ("seq",), "pin_commands": ("seq",)},
    "open_incidents_stream": {"telemetry": ARRIVAL},
    "incident_lifecycle_stream": {"telemetry": ARRIVAL},
    "trend_alerts_stream": {"telemetry": ARRIVAL},
    "combined_vitals_stream": {"telemetry": ARRIVAL},
    "monitoring_sessions_stream": {"telemetry": ARRIVAL},
    "silent_incident_stream": {"telemetry": ARRIVAL},
    "telemetry_dedup_stream": {"telemetry": ARRIVAL},
    "latest_vitals_stream": {"telemetry": ANY_ORDER},
    "vitals_hourly_stream": {"telemetry": ANY_ORDER},
    "incident_table_stream": {"alerts": ANY_ORDER},
    "fall_after_low_oxygen_stream": {"alerts": ("detected_at",)},
    "overdue_incident_stream": {"alerts": ("detected_at",)},
}

ABNORMAL_VITALS = {"oxygen_level": 88, "heart_rate": 40}

# Rows that fall exactly on a window, session or timeout boundary, and the jobs that have such boundaries.
BOUNDARY_TABLES = {
    "telemetry": with_seq(
        [
            make_reading(0, **ABNORMAL_VITALS),
            make_reading(1, 2, event_time=at(9000), heart_rate=140),
            make_reading(20, 2),
            make_reading(20, event_time=at(0), **ABNORMAL_VITALS),
            make_reading(50, 2),
            make_reading(50, oxygen_level=80),
            make_reading(110, 2),
            make_reading(110, **ABNORMAL_VITALS),
            make_reading(620, event_time=at(0), **ABNORMAL_VITALS),
            make_reading(680.000001, 2, **ABNORMAL_VITALS),
        ]
    ),
    "alerts": [
        make_alert(0, "RESOLVED", incident_id="instant"),
        make_alert(0, "OPEN", incident_id="instant", alert_id="a"),
        make_alert(0, "OPEN", incident_id="just in time", alert_id="b"),
        make_alert(0, "OPEN", incident_id="late"),
        make_alert(300, "OPEN", rule="FALL_DETECTED"),
        make_alert(300, "OPEN", rule="FALL_DETECTED"),
        make_alert(300, "RESOLVED", incident_id="just in time"),
        make_alert(301, "OPEN", incident_id="late"),
        make_alert(900),
    ],
}
BOUNDARY_QUERIES = [
    "open_incidents_stream",
    "trend_alerts_stream",
    "combined_vitals_stream",
    "monitoring_sessions_stream",
    "silent_incident_stream",
    "telemetry_dedup_stream",
    "overdue_incident_stream",
    "fall_after_low_oxygen_stream",
]


def run_in_thirds_with_crash(replay, name):
    batches = [{}, {}, {}]
    for table, rows in awkward.generate_tables().items():
        if table not in STREAMING_INPUTS[name]:
            append_stream_file(replay.data, table, rows)
            continue
        shuffled = random.Random(0).sample(rows, len(rows))
        ordered = sorted(
            shuffled,
            key=lambda row: [row[column] for column in STREAMING_INPUTS[name][table]],
        )
        for i, batch in enumerate(batches):
            batch[table] = ordered[i * len(rows) // 3 : (i + 1) * len(rows) // 3]

    replay.run(name, more_to_come=True, **batches[0])
    replay.run(name, more_to_come=True, **batches[1])
    replay.forget_last_batch()
    return replay.run(name, **batches[2])


def run_one_row_per_batch(replay, name):
    replay.spark.conf.set(FILES_PER_BATCH_SETTING, "1")
    (table,) = STREAMING_INPUTS[name]
    for row in BOUNDARY_TABLES[table]:
        append_stream_file(replay.data, table, [row])
        time.sleep(0.02)
    return replay.run(name)


CASES = [(run_in_thirds_with_crash, name) for name in STREAMING_INPUTS] + [
    (run_one_row_per_batch, name) for name in BOUNDARY_QUERIES
]


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory, selected):
    """Run the selected cases concurrently, since each spends most of its time waiting on small Spark jobs."""

    def run_and_verify_case(feed, name, work_dir):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", "2")
        replay = Replay(session, work_dir)
        return replay.assert_matches(feed(replay, name), STATEMENTS[name])

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        Replay.install(patch)
        cases = selected(test_result_is_that_of_a_single_batch)
        yield {
            case: pool.submit(
                run_and_verify_case, *case, tmp_path_factory.mktemp("replay")
            )
            for case in cases
        }


@pytest.mark.parametrize(("feed", "name"), CASES)
def test_result_is_that_of_a_single_batch(outcomes, feed, name):
    assert outcomes[feed, name].result() > 0
