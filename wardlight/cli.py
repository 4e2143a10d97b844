"""Run a job or a query: ``python -m wardlight <command>``, or the same arguments through ``spark-submit``."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wardlight import schemas
from wardlight.alerting import board, detection, ingest, station, status
from wardlight.functions.rules import HEARTBEAT_SECONDS
from wardlight.plans.catalog import QUERIES
from wardlight.scratch import stored
from wardlight.session import build_session
from wardlight.sources.broker import read_kafka_topic
from wardlight.sources.folders import resolve_hadoop_path
from wardlight.sources.stores import AppendLog, Snapshot
from wardlight.sources.tables import read_parquet, repartition_if_needed, stream_parquet
from wardlight.streaming import consumers
from wardlight.streaming.channels import Channels
from wardlight.streaming.detection import DetectionJob
from wardlight.streaming.runner import Runner, await_all
from wardlight.streaming.system import MonitoringSystem


def _build_runner(options: Namespace) -> Runner:
    return Runner(f"{options.work}/checkpoint", options.every)


def _build_detection(spark: SparkSession, options: Namespace) -> DetectionJob:
    channels = Channels(spark, options.urgent, options.warning, options.archive)
    return _apply_takeover(
        DetectionJob(spark, channels, options.work, options.heartbeat_seconds),
        spark,
        options,
    )


def _build_system(spark: SparkSession, options: Namespace) -> MonitoringSystem:
    registry = read_parquet(spark, options.registry, schemas.REGISTRY)
    pins = consumers.get_or_create_pin_store(spark, options.pins)
    system = MonitoringSystem(registry, pins, options.work, options.heartbeat_seconds)
    _apply_takeover(system.detection, spark, options)
    return system


def _apply_takeover(
    job: DetectionJob, spark: SparkSession, options: Namespace
) -> DetectionJob:
    if options.take_over is not None:
        job.take_over(read_parquet(spark, options.take_over, schemas.ALERT))
    return job


def _read_queue_stream(spark: SparkSession, path: str) -> DataFrame:
    """Read a queue as a stream. If it does not exist, create an empty channel for the detection job to write to."""
    fs, hadoop_path = resolve_hadoop_path(spark.sparkContext, path)
    if not fs.exists(hadoop_path):
        AppendLog(spark, path, schemas.QUEUE_MESSAGE)
    return stream_parquet(spark, path, schemas.QUEUE_MESSAGE)


def run_ingest(spark: SparkSession, options: Namespace) -> None:
    """Load raw messages into the reading table, and quarantine the rest."""
    messages = repartition_if_needed(
        read_parquet(spark, options.source, schemas.RAW_TELEMETRY)
    )
    validated = stored(ingest.validate(messages, options.strict))
    ingest.load_readings(validated, options.readings)
    ingest.quarantine(validated, options.quarantine)


def run_detect(spark: SparkSession, options: Namespace) -> None:
    """Detect alerts in files of raw messages and publish them to the channels."""
    job = _build_detection(spark, options)
    job.start(
        stream_parquet(spark, options.source, schemas.RAW_TELEMETRY),
        _build_runner(options),
    ).awaitTermination()
    if options.input_ended:
        job.finish()


def run_detect_live(spark: SparkSession, options: Namespace) -> None:
    """Detect alerts on a Kafka topic using wall-clock time."""
    messages = read_kafka_topic(spark, options.servers, options.topic)
    _build_detection(spark, options).start_live(
        messages, _build_runner(options)
    ).awaitTermination()


def run_archive(spark: SparkSession, options: Namespace) -> None:
    """Consume the archive queue into the alert history."""
    queue = _read_queue_stream(spark, options.queue)
    history = consumers.get_or_create_alert_history(spark, options.history)
    consumers.archive_alerts(queue, history, _build_runner(options)).awaitTermination()


def run_stations(spark: SparkSession, options: Namespace) -> None:
    """Consume the nurse queues into the station feeds and the status store."""
    queues = (_read_queue_stream(spark, path) for path in options.queues)
    store = consumers.status_store(spark, options.statuses)
    consumer = consumers.NurseStationConsumer(spark, store, options.work, options.mode)
    consumer.start(
        reduce(lambda acc, queue: acc.union(queue), queues), _build_runner(options)
    ).awaitTermination()


def run_pins(spark: SparkSession, options: Namespace) -> None:
    """Apply pin and unpin requests to the pin store."""
    commands = stream_parquet(spark, options.commands, schemas.PIN_COMMAND)
    store = consumers.get_or_create_pin_store(spark, options.pins)
    consumers.apply_pin_commands(
        commands, store, _build_runner(options)
    ).awaitTermination()


def run_board(spark: SparkSession, options: Namespace) -> None:
    """Publish the status board as JSON."""
    board_df = board.build_board(
        read_parquet(spark, options.registry, schemas.REGISTRY),
        status.scan(consumers.status_store(spark, options.statuses).read()),
        consumers.get_or_create_pin_store(spark, options.pins).read(),
    )
    board.publish(
        board_df, Snapshot(spark, options.board, board.PUBLISHED_BOARD_SCHEMA, "json")
    )


def run_system(spark: SparkSession, options: Namespace) -> None:
    """Run all stages, from raw messages to the board."""
    system = _build_system(spark, options)
    messages = stream_parquet(spark, options.source, schemas.RAW_TELEMETRY)
    if options.every is None:
        system.catch_up(messages, input_ended=options.input_ended)
    else:
        await_all(system.start(messages, options.every))


def run_system_live(spark: SparkSession, options: Namespace) -> None:
    """Run all stages on a Kafka topic using wall-clock time."""
    await_all(
        _build_system(spark, options).start_live(
            read_kafka_topic(spark, options.servers, options.topic), options.every
        )
    )


def run_backfill(spark: SparkSession, options: Namespace) -> None:
    """Recompute alerts for a date range using device time."""
    readings = read_parquet(spark, options.readings, schemas.TELEMETRY)
    detection.backfill(
        readings,
        options.alerts,
        options.first_day,
        options.last_day,
        options.heartbeat_seconds,
    )


def run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a query on a data folder."""
    result = QUERIES[options.name](spark, options.data_dir)
    if options.output is None:
        result.show(truncate=60)
    else:
        result.write.parquet(options.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="wardlight", description="Alerting and analytics for wearable telemetry."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable,
        *required_options: str,
        streaming: bool = False,
        alerting: bool = False,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required_options:
            subparser.add_argument(f"--{option}", required=True)
        if streaming:
            subparser.add_argument(
                "--work",
                required=True,
                help="the job's own folder; use it again to resume",
            )
            subparser.add_argument(
                "--every",
                type=int,
                help="keep running with a batch every so many seconds",
            )
        if alerting:
            subparser.add_argument(
                "--heartbeat-seconds", type=int, default=HEARTBEAT_SECONDS
            )
            subparser.add_argument(
                "--take-over",
                metavar="ALERTS",
                help="go on with the incidents these alerts left open",
            )
        return subparser

    channels = ("urgent", "warning", "archive")
    ingest_parser = add_command(
        "ingest", run_ingest, "source", "readings", "quarantine"
    )
    ingest_parser.add_argument(
        "--strict",
        action="store_true",
        help="reject junk in a required field instead of taking 0",
    )
    for replay_parser in (
        add_command(
            "detect", run_detect, "source", *channels, streaming=True, alerting=True
        ),
        add_command(
            "system",
            run_system,
            "source",
            "registry",
            "pins",
            streaming=True,
            alerting=True,
        ),
    ):
        replay_parser.add_argument(
            "--input-ended",
            action="store_true",
            help="close the last trend windows at the end",
        )
    for live_parser in (
        add_command(
            "detect-live",
            run_detect_live,
            "servers",
            "topic",
            *channels,
            streaming=True,
            alerting=True,
        ),
        add_command(
            "system-live",
            run_system_live,
            "servers",
            "topic",
            "registry",
            "pins",
            streaming=True,
            alerting=True,
        ),
    ):
        live_parser.set_defaults(every=1)
    add_command("archive", run_archive, "queue", "history", streaming=True)
    stations_parser = add_command("stations", run_stations, "statuses", streaming=True)
    stations_parser.add_argument("--queues", nargs="+", required=True)
    stations_parser.add_argument(
        "--mode", choices=station.MODES, help="by default each queue's name decides"
    )
    add_command("pins", run_pins, "commands", "pins", streaming=True)
    add_command("board", run_board, "registry", "statuses", "pins", "board")
    backfill_parser = add_command(
        "backfill", run_backfill, "readings", "alerts", alerting=True
    )
    backfill_parser.add_argument("--first-day", type=date.fromisoformat)
    backfill_parser.add_argument("--last-day", type=date.fromisoformat)

    query_subparsers = add_command("query", run_query).add_subparsers(
        dest="name", required=True, metavar="name"
    )
    for name, query_func in QUERIES.items():
        query_parser = query_subparsers.add_parser(
            name, help=inspect.getdoc(query_func)
        )
        query_parser.add_argument(
            "data_dir", help="the folder that holds <table>.parquet"
        )
        query_parser.add_argument(
            "--output",
            help="a new Parquet folder for the result; by default its first rows are shown",
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.run(spark or build_session(), options)
