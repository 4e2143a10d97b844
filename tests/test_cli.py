"""End-to-end CLI tests that run jobs in sequence, each reading the output of earlier jobs."""

import pytest

from tests.support import at, with_seq, make_raw_message, collect_rows, write_tables
from wardlight import cli
from wardlight.alerting.board import PUBLISHED_BOARD_SCHEMA
from wardlight.alerting.detection import DATED_ALERT
from wardlight.sources.stores import DailyTable, Snapshot
from wardlight.streaming.consumers import get_or_create_alert_history


@pytest.fixture
def run(spark, tmp_path):
    messages = [
        make_raw_message(0, 1, oxygen_level=88, movement_status="Fall Detected"),
        make_raw_message(1, 2, oxygen_level=88),
        make_raw_message(2, 2),
        make_raw_message(3, 3, heart_rate=125),
        # Synthetic malformed payload.
        {"payload": "radio reset", "ingest_ts": at(4)},
    ]
    pin_command = {"patient_id": 4, "pin_action": "pin", "ingest_ts": at(5)}
    write_tables(
        tmp_path, raw_telemetry=with_seq(messages), pin_commands=with_seq([pin_command])
    )
    return lambda command: cli.main(command.replace("~", str(tmp_path)).split(), spark)


@pytest.mark.parametrize(
    "commands",
    [
        [
            "detect --source ~/raw_telemetry.parquet --urgent ~/u --warning ~/w --archive ~/a --work ~/d --input-ended",
            "archive --queue ~/a --history ~/out/history --work ~/archiver",
            "stations --queues ~/u ~/w --statuses ~/statuses --work ~/stations",
            "board --registry ~/registry.parquet --statuses ~/statuses --pins ~/pins --board ~/out/board",
        ],
        [
            "system --source ~/raw_telemetry.parquet --registry ~/registry.parquet --pins ~/pins --work ~/out"
            " --input-ended"
        ],
    ],
    ids=["separate jobs", "one system"],
)
def test_pipeline_publishes_board_from_raw_messages(spark, tmp_path, run, commands):
    for command in [
        "pins --commands ~/pin_commands.parquet --pins ~/pins --work ~/pinning",
        *commands,
    ]:
        run(command)
    board_df = (
        Snapshot(spark, f"{tmp_path}/out/board", PUBLISHED_BOARD_SCHEMA, "json")
        .read()
        .orderBy("board_position")
    )
    assert collect_rows(board_df, "patient_id", "status", "last_rule") == [
        (4, "NORMAL", "NO_ACTIVE_ALERT"),
        (1, "CRITICAL", "FALL_DETECTED"),
        (3, "WARNING", "HEART_RATE_TREND_10S"),
    ]
    assert (
        get_or_create_alert_history(spark, f"{tmp_path}/out/history").read().count()
        == 5
    )


def test_ingest_then_backfill(spark, tmp_path, run):
    run(
        "ingest --source ~/raw_telemetry.parquet --readings ~/readings --quarantine ~/quarantine"
    )
    run(
        "backfill --readings ~/readings --alerts ~/by_day --first-day 2025-03-01 --last-day 2025-03-01"
    )
    assert (
        DailyTable(spark, f"{tmp_path}/by_day", DATED_ALERT, "alert_date")
        .read()
        .count()
        == 5
    )


def test_query_writes_its_result(spark, tmp_path, run):
    run("query telemetry_rejects ~ --output ~/result")
    assert collect_rows(spark.read.parquet(f"{tmp_path}/result"), "reason") == [
        ("malformed",)
    ]
