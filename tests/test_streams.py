"""Test streaming jobs beyond their main output: side outputs, failure recovery and processing-time execution."""

from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from tests import awkward
from tests.statements import STATEMENTS
from tests.support import (
    make_alert,
    at,
    append_stream_file,
    wait_until,
    make_df,
    with_seq,
    make_raw_message,
    make_reading,
    collect_rows,
)
from wardlight.alerting import ingest
from wardlight.alerting.detection import stateless_alerts
from wardlight.plans import boards_sql, detection_sql, streams
from wardlight.sources import broker, tables
from wardlight.sources.folders import Folder
from wardlight.sources.stores import AppendLog
from wardlight.sources.tables import LOG_MARK, stream_table
from wardlight.streaming.channels import Channels
from wardlight.streaming.consumers import (
    NurseStationConsumer,
    archive_alerts,
    get_or_create_alert_history,
    get_or_create_pin_store,
    status_store,
)
from wardlight.streaming.detection import DetectionJob
from wardlight.streaming.incidents import detect_falls_after_low_oxygen
from wardlight.streaming.runner import Runner
from wardlight.streaming.system import MonitoringSystem


def test_detection_recovers_from_partially_published_batch(spark, replay, monkeypatch):
    original_publish = Folder.publish

    def fail_archive_publish(folder, *args, **kwargs):
        if folder.path.endswith("archive"):
            raise OSError("archive unreachable")
        original_publish(folder, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="archive unreachable"
    ):
        patch.setattr(Folder, "publish", fail_archive_publish)
        replay.run(
            "alert_detection_job",
            raw_telemetry=awkward.generate_tables()["raw_telemetry"],
        )
    replay.run("alert_detection_job")
    replay.assert_matches(
        replay.run("alert_detection_job"), STATEMENTS["alert_detection_job"]
    )

    detection = DetectionJob(
        spark, Channels.under(spark, str(replay.work)), str(replay.work)
    )
    assert (
        replay.assert_matches(detection.rejects.read(), detection_sql.TELEMETRY_REJECTS)
        > 0
    )


def test_reprocessing_archive_queue_is_idempotent(spark, replay):
    replay.run(
        "alert_archive_job",
        archive_messages=awkward.generate_tables()["archive_messages"],
    )
    history = get_or_create_alert_history(spark, f"{replay.work}/history")
    messages_df = stream_table(spark, str(replay.data), "archive_messages")
    archive_alerts(
        messages_df, history, Runner(f"{replay.work}/another_checkpoint")
    ).awaitTermination()
    replay.assert_matches(history.read(), STATEMENTS["alert_archive_job"])


def test_stations_route_every_delivery_to_feed_or_malformed_table(spark, replay):
    deliveries = awkward.generate_tables()["station_messages"]
    replay.run("nurse_station_job", station_messages=deliveries)
    consumer = NurseStationConsumer(
        spark, status_store(spark, f"{replay.work}/status_store"), str(replay.work)
    )
    feed_row_count = sum(
        replay.assert_matches(
            feed.read(),
            f"SELECT * FROM ({boards_sql.STATION_FEED}) WHERE station_mode = '{mode}'",
        )
        for mode, feed in consumer.feeds.items()
    )
    assert feed_row_count + consumer.malformed.read().count() == len(deliveries)


def test_late_readings_are_routed_to_side_output(spark, replay):
    readings = with_seq(
        make_reading(second, event_time=at(0), heart_rate=40)
        for second in (20, 20.000001)
    )
    assert collect_rows(
        replay.run("trend_alerts_stream", telemetry=readings), "last_seq"
    ) == [(0,)]
    assert collect_rows(spark.read.parquet(f"{replay.work}/late"), "seq") == [(1,)]


def test_inactivity_alert_is_emitted_before_device_resumes(replay):
    readings = with_seq([make_reading(0, oxygen_level=80), make_reading(61, 2)])
    alerts_df = replay.run(
        "silent_incident_stream", more_to_come=True, telemetry=readings
    )
    assert collect_rows(alerts_df, "patient_id", "alert_at") == [(1, at(60))]


@pytest.mark.parametrize(
    ("name", "count"),
    [
        ("trend_alerts_stream", 1),
        ("combined_vitals_stream", 3),
        ("monitoring_sessions_stream", 1),
    ],
)
def test_final_windows_are_flushed_to_sink_exactly_once(spark, replay, name, count):
    readings = with_seq(
        make_reading(second, heart_rate=35, oxygen_level=80) for second in range(3)
    )
    assert replay.run(name, more_to_come=True, telemetry=readings).isEmpty()
    for _ in range(2):
        replay.run(name)
        (sink_dir,) = (marker.parent for marker in replay.work.glob(f"*/{LOG_MARK}"))
        assert (
            spark.read.parquet(str(sink_dir), recursiveFileLookup=True).count() == count
        )


def test_backlog_is_sessionized_from_small_input_splits(
    spark, replay, monkeypatch, settings
):
    monkeypatch.setattr(tables, "_READING_SPLIT_BYTES", 1000, raising=False)
    settings(
        {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.files.maxPartitionBytes": "1g",
        }
    )
    readings = with_seq(
        make_reading(second + 40 * (second // 50)) for second in range(200)
    )
    for file_index in range(10):
        append_stream_file(replay.data, "telemetry", readings[file_index::10])

    tasks_df = stream_table(spark, str(replay.data), "telemetry").selectExpr(
        "spark_partition_id() AS task"
    )
    assert (
        tasks_df.sparkSession is spark
        and SparkSession.active().conf.get("spark.sql.files.maxPartitionBytes") == "1g"
    )
    Runner(f"{replay.work}/probe").append_to(
        tasks_df, f"{replay.work}/tasks"
    ).awaitTermination()
    assert (
        collect_rows(
            spark.read.parquet(f"{replay.work}/tasks").groupBy("task").count(), "count"
        )
        == [(20,)] * 10
    )
    name = "monitoring_sessions_stream"
    assert replay.assert_matches(replay.run(name), STATEMENTS[name]) == 4


def test_unrelated_alert_advances_watermark_of_fall_oxygen_join(spark, replay):
    append_stream_file(
        replay.data,
        "alerts",
        [make_alert(0, "OPEN"), make_alert(4000, rule="HEART_RATE_TREND_10S")],
    )
    joined_df = detect_falls_after_low_oxygen(
        stream_table(spark, str(replay.data), "alerts")
    )
    query = Runner(f"{replay.work}/checkpoint").append_to(
        joined_df, f"{replay.work}/pairs"
    )
    query.awaitTermination()
    assert datetime.fromisoformat(query.lastProgress.eventTime["watermark"]) == at(3999)


def test_live_detection_skips_backlog_and_closes_windows_on_processing_time(
    spark, tmp_path
):
    backlog_message, live_message = with_seq(
        [
            make_raw_message(0, 1, oxygen_level=80),
            make_raw_message(1, 2, oxygen_level=80, heart_rate=30),
        ]
    )
    topic = AppendLog(spark, f"{tmp_path}/topic", broker.TOPIC_MESSAGE)
    topic.append(make_df(spark, "raw_telemetry", [backlog_message]))
    detection = DetectionJob(spark, Channels.under(spark, str(tmp_path)), str(tmp_path))
    started_at = datetime.now(UTC)
    subscription = broker.read_spooled_topic(topic, f"{tmp_path}/position")
    query = detection.start_live(subscription, Runner(f"{tmp_path}/checkpoint", 1))
    try:
        wait_until(lambda: len(query.recentProgress) >= 2)
        assert (
            detection.open_incidents.last_label() is None
        ), "ticks on a quiet topic should write nothing"
        topic.append(make_df(spark, "raw_telemetry", [live_message]))
        wait_until(
            lambda: query.exception() or detection.channels.read("archive").count() == 2
        )
    finally:
        query.stop()
    alerts = collect_rows(
        streams.published_alerts(detection.channels),
        "patient_id",
        "rule",
        "detected_at",
    )
    assert {row[:2] for row in alerts} == {
        (2, "VITALS_OXYGEN_LOW"),
        (2, "HEART_RATE_TREND_10S"),
    }
    assert all(started_at <= row[2] <= datetime.now(UTC) for row in alerts)
    assert detection.rejects.read().isEmpty()


def test_validation_and_stateless_alerts_run_directly_on_a_stream(spark, replay):
    append_stream_file(
        replay.data,
        "raw_telemetry",
        with_seq([make_raw_message(0), make_raw_message(1, oxygen_level="80.5")]),
    )
    readings_df = ingest.readings(
        ingest.validate(stream_table(spark, str(replay.data), "raw_telemetry"))
    )
    runner = Runner(f"{replay.work}/checkpoint")
    runner.append_to(
        stateless_alerts(readings_df), f"{replay.work}/alerts"
    ).awaitTermination()
    assert collect_rows(
        spark.read.parquet(f"{replay.work}/alerts"), "seq", "oxygen_level"
    ) == [(1, 80)]


def test_converts_kafka_records_to_messages(spark):
    # The second value is a synthetic payload that is not valid UTF-8.
    records = [(0, 7, b"{}"), (2, 7, b"\xff"), (0, 8, None)]
    messages_df = broker.from_kafka_records(
        spark.createDataFrame(records, "partition int, offset long, value binary")
    )
    assert collect_rows(messages_df) == [
        (700_000, "{}"),
        (700_002, "\N{REPLACEMENT CHARACTER}"),
        (800_000, None),
    ]


def test_fall_alert_updates_board_end_to_end(spark, replay):
    system = MonitoringSystem(
        make_df(spark, "registry", []),
        get_or_create_pin_store(spark, f"{replay.work}/pins"),
        str(replay.work),
    )
    queries = system.start(stream_table(spark, str(replay.data), "raw_telemetry"))
    try:
        append_stream_file(
            replay.data,
            "raw_telemetry",
            with_seq([make_raw_message(0, 5, movement_status="Fall Detected")]),
        )
        wait_until(
            lambda: collect_rows(system.board.read(), "patient_id", "status")
            == [(5, "CRITICAL")]
        )
        wait_until(lambda: system.history.read().count() == 1)
    finally:
        for query in queries:
            query.stop()
