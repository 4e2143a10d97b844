"""The end-to-end pipeline: raw readings to alert channels, then to the alert history, stations and status board."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlight.alerting import board, station, status
from wardlight.alerting.records import (
    ARCHIVE_CHANNEL,
    URGENT_CHANNEL,
    WARNING_CHANNEL,
    parse_channel_messages,
    event_order,
)
from wardlight.functions import rules
from wardlight.functions.clock import iso_millis
from wardlight.operators.ranking import last_row_per_group
from wardlight.sources.stores import KeyedTable, Snapshot
from wardlight.streaming.channels import Channels
from wardlight.streaming.consumers import (
    archive_alerts,
    get_or_create_alert_history,
    get_or_create_station_feeds,
)
from wardlight.streaming.detection import DetectionJob
from wardlight.streaming.runner import (
    Runner,
    await_all,
    ticks,
    run_concurrently,
    wait_until,
)

_DETECTION_ORDER = {
    "updated_at": "timestamp",
    "is_incident": "boolean",
    "seq": "bigint",
    "event_order": "int",
}


class StationChannelConsumer:
    """Appends each urgent or warning alert to its station's feed, then upserts the patient's status.

    There is no ordering guarantee across the two channels, and a trend is published only once its window has closed.
    Each patient's status therefore comes from their latest alert in detection order, regardless of delivery order.
    A cleared status is retained as a tombstone, so an older alert cannot restore it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = {**status.PATIENT_STATUS_SCHEMA, **_DETECTION_ORDER}
        self.feeds = get_or_create_station_feeds(spark, folder)
        self.changes = KeyedTable(
            spark,
            f"{folder}/statuses",
            schema,
            ["patient_id"],
            owner=F.col("patient_id"),
        )

    def start(self, channels: Channels, runner: Runner) -> StreamingQuery:
        return runner.each_batch(
            channels.stream(URGENT_CHANNEL, WARNING_CHANNEL), self._deliver
        )

    def statuses(self) -> DataFrame:
        return (
            self.changes.read()
            .filter(F.col("status") != status.CLEARED)
            .select(*status.PATIENT_STATUS_SCHEMA)
        )

    def _deliver(self, batch: DataFrame, label: str) -> None:
        def append_to_feed(mode: str) -> None:
            self.feeds[mode].append(
                station.build_feed(
                    station.parse_deliveries(
                        batch.filter(station.station_mode() == mode)
                    )
                ),
                label,
            )

        run_concurrently(
            batch.sparkSession, *(partial(append_to_feed, mode) for mode in self.feeds)
        )

        priority = F.when(F.col("channel") == URGENT_CHANNEL, rules.URGENT).otherwise(
            rules.WARNING
        )
        alerts = parse_channel_messages(batch).withColumns(
            {
                "priority": priority,
                "is_incident": F.isnotnull("incident_event_type"),
                "event_order": event_order(),
            }
        )
        changes = status.to_statuses(alerts).select(*self.changes.columns)
        existing = self.changes.read(
            before=label, of=alerts.select("patient_id").distinct()
        )
        self.changes.merge(
            last_row_per_group(
                changes.union(existing), ["patient_id"], list(_DETECTION_ORDER)
            ),
            label,
        )


class MonitoringSystem:
    """Runs all pipeline stages with their stores under one folder. Each stage resumes from its own checkpoint."""

    def __init__(
        self,
        registry: DataFrame,
        pin_members: KeyedTable,
        folder: str,
        heartbeat_seconds: int = rules.HEARTBEAT_SECONDS,
    ):
        spark = registry.sparkSession
        self.channels = Channels.under(spark, f"{folder}/channels")
        self.detection = DetectionJob(
            spark, self.channels, f"{folder}/detection", heartbeat_seconds
        )
        self.history = get_or_create_alert_history(spark, f"{folder}/history")
        self.stations = StationChannelConsumer(spark, folder)
        self.board = Snapshot(
            spark,
            f"{folder}/board",
            {**board.PUBLISHED_BOARD_SCHEMA, "status_at": "timestamp"},
            "json",
        )
        self._registry = registry
        self._pins = pin_members
        self._checkpoints = f"{folder}/checkpoints"
        self._consumers: list[StreamingQuery] = []
        self._published_from: tuple | None = None

    def start(
        self, messages: DataFrame, every_seconds: int = 3
    ) -> list[StreamingQuery]:
        """Start all stages in the background using message timestamps. Windows close only when later messages arrive."""
        return self._start(partial(self.detection.start, messages), every_seconds)

    def start_live(
        self, topic: DataFrame, every_seconds: int = 1
    ) -> list[StreamingQuery]:
        """Start all stages in the background using processing time. Windows close even when the topic is idle."""
        return self._start(partial(self.detection.start_live, topic), every_seconds)

    def await_delivery(self, queries: list[StreamingQuery]) -> None:
        """Wait until the running `queries` deliver all alerts published so far to the feeds, history and board."""
        for consumer in self._consumers:
            consumer.processAllAvailable()
        wait_until(lambda: self._published_from == self._board_inputs(), queries)

    def catch_up(self, messages: DataFrame, *, input_ended: bool = False) -> None:
        """Process the available messages through all stages and return. With `input_ended`, also flush open windows."""
        runner = Runner(self._checkpoints)
        self.detection.start(messages, runner.stage("detection")).awaitTermination()
        if input_ended:
            self.detection.finish()
        await_all(self._start_consumers(runner))
        self._refresh_board()

    def _start(
        self, start_detection: Callable[[Runner], StreamingQuery], every_seconds: int
    ) -> list[StreamingQuery]:
        runner = Runner(self._checkpoints, every_seconds)
        return [
            start_detection(runner.stage("detection")),
            *self._start_consumers(runner),
            runner.stage("board").each_batch(
                ticks(self._registry.sparkSession), lambda *_: self._refresh_board()
            ),
        ]

    def _start_consumers(self, runner: Runner) -> list[StreamingQuery]:
        self._consumers = [
            archive_alerts(
                self.channels.stream(ARCHIVE_CHANNEL),
                self.history,
                runner.stage("archive"),
            ),
            self.stations.start(self.channels, runner.stage("stations")),
        ]
        return self._consumers

    def _board_inputs(self) -> tuple:
        return self.stations.changes.last_label(), self._pins.last_label()

    def _refresh_board(self) -> None:
        """Publish the board, unless statuses and pins are unchanged since the last refresh."""
        if (input_labels := self._board_inputs()) == self._published_from:
            return
        statuses = (
            self.stations.statuses()
            .filter("patient_id >= 0")
            .withColumns(
                {
                    "status_at": F.col("updated_at"),
                    "updated_at": iso_millis("updated_at"),
                }
            )
        )
        board.publish(
            board.build_board(self._registry, statuses, self._pins.read()), self.board
        )
        self._published_from = input_labels
