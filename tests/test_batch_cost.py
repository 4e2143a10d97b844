"""Test that micro-batch cost scales with the batch, not with state accumulated by earlier batches."""

import pytest

from tests import awkward
from tests.statements import STATEMENTS
from tests.support import (
    at,
    append_stream_file,
    with_seq,
    physical_plan,
    make_raw_message,
    make_reading,
    collect_rows,
)
from wardlight.alerting import incidents
from wardlight.operators.timeline import SLICE
from wardlight.sources.stores import KeyedTable
from wardlight.streaming import detection, runner
from wardlight.streaming.consumers import AlertHistory


def get_job_count(spark):
    return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()


def test_detection_splits_hot_key_and_skips_idle_patients(spark, replay, monkeypatch):
    idle_messages = [
        make_raw_message(0, patient_id, oxygen_level=80) for patient_id in range(200)
    ]
    hot_key_messages = [
        make_raw_message(1 + i / 1000, 7, oxygen_level=80) for i in range(3000)
    ]
    messages = with_seq(
        [*idle_messages, *hot_key_messages, {"payload": "", "ingest_ts": at(4)}]
    )
    replay.run("alert_detection_job", more_to_come=True, raw_telemetry=messages[:200])

    checkpoints = []
    checkpointed = incidents.checkpointed
    monkeypatch.setattr(
        incidents,
        "checkpointed",
        lambda df: checkpoints.append(checkpointed(df)) or checkpoints[-1],
    )
    initial_job_count = get_job_count(spark)
    replay.run("alert_detection_job", raw_telemetry=messages[200:])
    assert get_job_count(spark) - initial_job_count <= 21

    slice_counts = collect_rows(checkpoints[0].groupBy("patient_id", SLICE).count())
    assert {patient_id for patient_id, _, _ in slice_counts} == {7}
    assert max(count for _, _, count in slice_counts) < len(hot_key_messages) / 3


@pytest.mark.parametrize(
    ("name", "table", "row"),
    [
        ("incident_lifecycle_stream", "telemetry", make_reading),
        ("alert_detection_job", "raw_telemetry", make_raw_message),
    ],
)
def test_sort_parallelism_scales_with_single_file_backlog(
    replay, monkeypatch, name, table, row
):
    monkeypatch.setattr(runner, "_ROWS_PER_TASK", 100, raising=False)
    checkpoints = []
    checkpointed = incidents.checkpointed
    monkeypatch.setattr(
        incidents,
        "checkpointed",
        lambda df: checkpoints.append(checkpointed(df)) or checkpoints[-1],
    )
    result = replay.run(
        name, **{table: with_seq(row(i / 10, 7, oxygen_level=80) for i in range(2400))}
    )
    assert replay.assert_matches(result, STATEMENTS[name]) > 0
    assert (
        max(count for _, count in collect_rows(checkpoints[0].groupBy(SLICE).count()))
        < 200
    )


def test_batch_shuffles_readings_once_for_incidents_and_once_for_trends(
    replay, monkeypatch
):
    plans, checkpointed = [], incidents.checkpointed
    for module in (incidents, detection):
        monkeypatch.setattr(
            module,
            "checkpointed",
            lambda df: plans.append(physical_plan(df)) or checkpointed(df),
        )
    # The malformed payloads are synthetic. Batch boundaries fall inside trend windows and open incidents.
    malformed = [
        {"payload": payload, "ingest_ts": at(0)}
        for payload in (None, "", "{", '{"patient_id": 1}')
    ]
    vitals = [
        make_raw_message(
            second, patient_id, heart_rate=20 + second, oxygen_level=80 + second % 15
        )
        for second in range(40)
        for patient_id in (None, 1, 1, *range(2, 12))
    ]
    messages = with_seq([*malformed, *vitals])
    replay.run("alert_detection_job", more_to_come=True, raw_telemetry=messages[:230])
    result = replay.run("alert_detection_job", raw_telemetry=messages[230:])
    assert replay.assert_matches(result, STATEMENTS["alert_detection_job"]) > 0

    assert not any("rangepartitioning" in plan for plan in plans)
    assert [
        plan.count("ENSURE_REQUIREMENTS")
        for plan in plans
        if "partial_sum(heart_rate#" in plan
    ] == [1, 1]


def test_archive_deduplicates_late_redelivery_without_reading_history(
    replay, monkeypatch
):
    def make_message(seq, alert_id):
        return {
            "seq": seq,
            "raw_payload": f'{{"alert_id": "{alert_id}"}}',
            "ingest_ts": at(seq * 86400),
        }

    monkeypatch.setattr(KeyedTable, "COMPACT_AFTER", 2)
    monkeypatch.setattr(KeyedTable, "BUCKET_BYTES", 300)
    read_calls, read = [], AlertHistory.read
    monkeypatch.setattr(
        AlertHistory,
        "read",
        lambda history: read_calls.append(history) or read(history),
    )
    for start in range(0, 40, 10):
        replay.run(
            "alert_archive_job",
            archive_messages=[
                make_message(seq, seq) for seq in range(start, start + 10)
            ],
        )
    history = replay.run(
        "alert_archive_job",
        archive_messages=[make_message(900, 0), make_message(901, 901)],
    )
    assert len(read_calls) == 5, "only the results should have read the history"
    assert sorted(collect_rows(history, "seq")) == [(seq,) for seq in [*range(40), 901]]


def test_dedup_stream_writes_state_only_for_current_batch(spark, replay):
    readings = with_seq(
        [
            *(make_reading(second) for second in range(100)),
            make_reading(100, event_time=at(3)),
        ]
    )
    append_stream_file(replay.data, "telemetry", readings[:100])
    replay.run("telemetry_dedup_stream")
    assert replay.run("telemetry_dedup_stream", telemetry=readings[100:]).count() == 100
    assert (
        spark.read.parquet(str(max((replay.work / "recent").glob("0*")))).count() == 1
    )


def test_live_board_looks_up_patients_in_bucketed_stores(replay, monkeypatch):
    monkeypatch.setattr(KeyedTable, "BUCKET_BYTES", 200)
    for table, rows in awkward.generate_tables().items():
        append_stream_file(
            replay.data,
            table,
            rows[:3] if table in ("station_messages", "pin_commands") else rows,
        )
    assert (
        replay.assert_matches(
            replay.run("live_board_stream"), STATEMENTS["live_board_stream"]
        )
        > 0
    )
    assert all(
        any(replay.work.glob(f"{store}/*/_bucket=*"))
        for store in ("status_store", "board/_registry")
    )
