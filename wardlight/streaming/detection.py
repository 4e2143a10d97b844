"""Streaming alert detection.

A keyed state function would pass all of a patient's readings in a micro-batch to a single Python call. Instead,
each micro-batch runs the same sliced query plans as batch processing, and the remaining state (open incidents and
open trend windows) is persisted in two tables. A batch loads only the incidents of the patients it contains, and a
retry reads the state as it was before that batch.

Readings must be ordered by ``ingest_ts`` and ``seq`` across batches; order within a batch does not matter.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlight.alerting import incidents, ingest, takeover, trends
from wardlight.alerting.incidents import (
    OPEN_INCIDENT,
    OPEN_INCIDENT_KEY,
    IncidentTracker,
)
from wardlight.alerting.records import to_alerts, get_context_columns
from wardlight.functions.rules import HEARTBEAT_SECONDS
from wardlight.operators.timeline import BY_ARRIVAL
from wardlight.scratch import checkpointed
from wardlight.sources.stores import AppendLog, KeyedTable, Snapshot
from wardlight.sources.tables import repartition_if_needed
from wardlight.streaming.channels import Channels
from wardlight.streaming.runner import (
    Runner,
    scale_shuffle_partitions,
    ticks,
    run_concurrently,
)

_OPEN_WINDOW = {
    "patient_id": "bigint",
    "window_start": "timestamp",
    "readings": "bigint",
    "heart_rate_sum": "bigint",
    "last": (
        "struct<ingest_ts: timestamp, seq: bigint, heart_rate: int, oxygen_level: int, location_zone: string,"
        " movement_status: string, dementia_flag: boolean, telemetry_timestamp: string>"
    ),
}
_RECEIPT = {"patient_id": "bigint", "seq": "bigint", "processed_at": "timestamp"}

# A micro-batch spans seconds, so only slicing by row count distributes a high-volume device across tasks. That
# leaves no skew for AQE to handle, and with AQE disabled a plan runs as one job instead of one per shuffle.
_FIXED_PLANS = {"spark.sql.adaptive.enabled": "false"}
# For batches of up to this many readings, broadcast the patient IDs to avoid shuffling the open incidents.
_SMALL_BATCH = 1_000_000


def get_or_create_open_incident_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the open incident table at `path`, creating it if it does not exist."""
    return KeyedTable(
        spark, path, OPEN_INCIDENT, OPEN_INCIDENT_KEY, owner=F.col("patient_id")
    )


def _track_incident_batch(
    readings: DataFrame,
    count: int,
    table: KeyedTable,
    label: str,
    heartbeat_seconds: int,
    *context_cols: str,
) -> DataFrame:
    """Run `IncidentTracker.track` on a batch of `count` readings, resuming from its patients' open incidents."""
    patient_ids = readings.select("patient_id").distinct()
    open_incidents = table.read(
        before=label,
        of=F.broadcast(patient_ids) if count <= _SMALL_BATCH else patient_ids,
    )
    tracker = IncidentTracker(BY_ARRIVAL.cut_for(readings, count), heartbeat_seconds)
    return tracker.track(readings, *context_cols, still_open=open_incidents)


def track_incidents(
    readings: DataFrame,
    table: KeyedTable,
    runner: Runner,
    event_log: AppendLog | None = None,
    heartbeat_seconds: int = HEARTBEAT_SECONDS,
) -> StreamingQuery:
    """Maintain the open incidents in `table`, optionally appending their events to `event_log` as alert records."""

    def process_batch(batch: DataFrame, label: str) -> None:
        context_cols = [] if event_log is None else get_context_columns(batch)
        count = batch.count()
        with scale_shuffle_partitions(batch.sparkSession, count):
            tracked = _track_incident_batch(
                batch, count, table, label, heartbeat_seconds, *context_cols
            )
            if event_log is not None:
                tracked = checkpointed(tracked)
                event_log.append(
                    to_alerts(
                        incidents.with_event_details(incidents.build_events(tracked))
                    ),
                    label,
                )
            table.merge(incidents.get_net_changes(tracked), label)

    return runner.each_batch(readings, process_batch, _FIXED_PLANS)


class DetectionJob:
    """Validates raw messages, tracks incidents and heart-rate trends, and publishes the alerts to `channels`.

    Rejected messages and job state are stored under `folder`. `position` is the highest ``seq`` of the last batch
    that had one. `idle` is true if the last live batch had no messages and no open windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        channels: Channels,
        folder: str,
        heartbeat_seconds: int = HEARTBEAT_SECONDS,
    ):
        self.channels = channels
        self.rejects = AppendLog(spark, f"{folder}/rejects", ingest.REJECT_SCHEMA)
        self.receipts = AppendLog(spark, f"{folder}/receipts", _RECEIPT)
        self.open_incidents = get_or_create_open_incident_table(
            spark, f"{folder}/open_incidents"
        )
        self.position: int | None = None
        self.idle = False
        self._open_windows = Snapshot(spark, f"{folder}/open_windows", _OPEN_WINDOW)
        self._heartbeat_seconds = heartbeat_seconds

    def take_over(self, prior_alerts: DataFrame) -> None:
        """Seed the state with the incidents another detector left open. No-op if this job already has state."""
        self.open_incidents.seed(
            takeover.select_open_incidents(takeover.get_prior_incidents(prior_alerts))
        )

    def start(self, messages: DataFrame, runner: Runner) -> StreamingQuery:
        """Start detection using the messages' ``ingest_ts`` as the clock, so a replay produces the same alerts."""
        return runner.each_batch(messages, self._advance, _FIXED_PLANS)

    def start_live(self, topic: DataFrame, runner: Runner) -> StreamingQuery:
        """Start detection on a broker topic, using processing time for windows, reminders and alert timestamps.

        Messages get their micro-batch's timestamp, which Spark restores on a retry, and `receipts` records it for
        every reading. When the job runs continuously, tick rows with a null ``seq`` advance the clock so that
        windows close even when the topic is idle.
        """
        if runner.every_seconds is not None:
            topic = topic.unionByName(
                ticks(topic.sparkSession), allowMissingColumns=True
            )

        def process_batch_unless_idle(batch: DataFrame, label: str) -> None:
            self.idle = (
                batch.filter("seq IS NOT NULL").isEmpty()
                and self._open_windows.read(before=label).isEmpty()
            )
            if not self.idle:
                self._advance(batch, label, with_receipts=True)

        timestamped = topic.withColumn("ingest_ts", F.current_timestamp())
        return runner.each_batch(timestamped, process_batch_unless_idle, _FIXED_PLANS)

    def finish(self) -> None:
        """Flush the open windows and publish their alerts. Call only at end of input, after the query has stopped."""
        last_label = self._open_windows.last_label()
        if last_label is not None and not last_label.endswith("-end"):
            windows = self._open_windows.read()
            self.channels.publish(
                to_alerts(trends.trend_alerts(windows)), f"{last_label}-end"
            )
            self._open_windows.replace(windows.limit(0), f"{last_label}-end")

    def _advance(
        self, batch: DataFrame, label: str, with_receipts: bool = False
    ) -> None:
        spark = batch.sparkSession
        validated = checkpointed(ingest.validate(repartition_if_needed(batch)))
        message_count, valid_count, max_seq, max_ingest_micros = validated.selectExpr(
            "count(seq)",
            "count_if(reason IS NULL)",
            "max(seq)",
            "unix_micros(max(ingest_ts))",
        ).first()
        readings = ingest.readings(validated)
        context_cols = get_context_columns(readings)

        def track_batch_incidents() -> DataFrame | None:
            if not valid_count:
                return None
            return checkpointed(
                _track_incident_batch(
                    readings,
                    valid_count,
                    self.open_incidents,
                    label,
                    self._heartbeat_seconds,
                    *context_cols,
                )
            )

        def aggregate_windows() -> DataFrame:
            partial_aggs = trends.heart_rate_windows(readings, *context_cols)
            prior_windows = self._open_windows.read(before=label)
            if prior_windows.inputFiles():
                # A union of co-partitioned inputs preserves partitioning, so the batch's windows are not reshuffled.
                partial_aggs = partial_aggs.unionByName(
                    prior_windows.repartition("patient_id", "window_start")
                )
            is_closed = F.unix_micros(trends.window_end()) <= F.lit(max_ingest_micros)
            return checkpointed(
                trends.merge_windows(partial_aggs).withColumn("closed", is_closed)
            )

        def write_rejects_and_receipts() -> None:
            if message_count > valid_count:
                self.rejects.append(
                    ingest.rejects(validated).filter("seq IS NOT NULL"), label
                )
            if valid_count and with_receipts:
                self.receipts.append(
                    readings.withColumnRenamed("ingest_ts", "processed_at"), label
                )

        with scale_shuffle_partitions(spark, valid_count):
            tracked, windows, _ = run_concurrently(
                spark,
                track_batch_incidents,
                aggregate_windows,
                write_rejects_and_receipts,
            )

        def publish_alerts() -> None:
            alerts = to_alerts(trends.trend_alerts(windows.filter("closed")))
            if tracked is not None:
                alerts = alerts.union(
                    to_alerts(
                        incidents.with_event_details(incidents.build_events(tracked))
                    )
                )
            self.channels.publish(checkpointed(alerts), label)

        def save_open_incidents() -> None:
            if tracked is not None:
                self.open_incidents.merge(incidents.get_net_changes(tracked), label)

        save_open_windows = partial(
            self._open_windows.replace, windows.filter("closed IS NOT TRUE"), label
        )
        with scale_shuffle_partitions(spark, valid_count):
            run_concurrently(
                spark, publish_alerts, save_open_incidents, save_open_windows
            )
        if message_count:
            self.position = max_seq
