"""Queue consumers for alert archiving, nurse stations and pin commands."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlight.alerting import archive, pins, station
from wardlight.alerting.status import STORED_STATUS_SCHEMA, parse_status_key
from wardlight.functions.text import parse_strict_integer
from wardlight.schemas import PIN_MEMBER, QUEUE_MESSAGE
from wardlight.scratch import checkpointed
from wardlight.sources.stores import AppendLog, KeyedTable
from wardlight.sources.tables import repartition_if_needed
from wardlight.streaming.runner import Runner, run_concurrently


class AlertHistory(AppendLog):
    """An append log of archived alerts, with an alert id index so deduplication does not scan the log."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, archive.HISTORY_SCHEMA)
        self.ids = KeyedTable(
            spark,
            f"{path}/_ids",
            {"alert_id": "string"},
            ["alert_id"],
            owner=F.col("alert_id"),
        )

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows whose ``alert_id`` is not yet stored. `df` is evaluated repeatedly and must have unique ids."""
        if self.ids.last_label() is None and not self.is_empty():
            self.ids.seed(self.read())
        existing_ids = self.ids.read(before=label, of=df.select("alert_id"))
        super().append(df.join(existing_ids, "alert_id", "anti"), label)
        self.ids.merge(df.select("alert_id"), label)


def get_or_create_alert_history(spark: SparkSession, path: str) -> AlertHistory:
    """Return the alert history at `path`, creating it if missing."""
    return AlertHistory(spark, path)


def status_store(spark: SparkSession, path: str) -> KeyedTable:
    """Return the status store at `path`, creating it if missing. Supports lookups by patient."""
    return KeyedTable(
        spark,
        path,
        STORED_STATUS_SCHEMA,
        ["status_key"],
        owner=parse_status_key("status_key"),
    )


def get_or_create_pin_store(spark: SparkSession, path: str) -> KeyedTable:
    """Return the store of pinned ids at `path`, creating it if missing. Supports lookups by patient."""
    return KeyedTable(
        spark,
        path,
        PIN_MEMBER,
        ["member_text"],
        owner=parse_strict_integer(F.col("member_text")),
    )


def get_or_create_station_feeds(
    spark: SparkSession, base_dir: str
) -> dict[str, AppendLog]:
    """Return a feed under `base_dir` for each of `station.MODES`, creating any that are missing."""
    return {
        mode: AppendLog(spark, f"{base_dir}/{mode}_feed", station.FEED_SCHEMA)
        for mode in station.MODES
    }


def import_history(history: AlertHistory, archived_alerts: DataFrame) -> None:
    """Backfill `history` with alerts archived elsewhere. Repeated calls are no-ops."""
    history.append(
        archived_alerts.selectExpr("NULL AS seq", "alert_id AS given_id", "*"),
        "imported",
    )


def archive_alerts(
    queue: DataFrame, history: AlertHistory, runner: Runner
) -> StreamingQuery:
    """Archive the first delivery of each alert id, dropping duplicates however late they arrive. Rows are immutable.

    If a write fails, the query stops before Spark commits the batch, and a restart reprocesses those messages.
    """

    def archive_batch(batch: DataFrame, label: str) -> None:
        history.append(
            checkpointed(
                archive.deduplicate_deliveries(
                    archive.normalize_messages(repartition_if_needed(batch))
                )
            ),
            label,
        )

    return runner.each_batch(queue, archive_batch)


class NurseStationConsumer:
    """Consumes the nurse queues, appending to each station's feed and updating the status store.

    `mode` forces all queues to be treated as urgent or warning; by default it is derived from each queue's name.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: KeyedTable,
        base_dir: str,
        mode: str | None = None,
    ):
        self.store = store
        self.feeds = get_or_create_station_feeds(spark, base_dir)
        self.malformed = AppendLog(spark, f"{base_dir}/malformed", QUEUE_MESSAGE)
        self._mode = mode

    def start(self, messages: DataFrame, runner: Runner) -> StreamingQuery:
        """Start consuming `messages`, a single stream of all deliveries ordered by ``seq`` across batches."""
        return runner.each_batch(messages, self._deliver)

    def _deliver(self, batch: DataFrame, label: str) -> None:
        deliveries = checkpointed(
            station.parse_deliveries(repartition_if_needed(batch), self._mode)
        )
        feed = station.build_feed(deliveries)
        run_concurrently(
            batch.sparkSession,
            partial(
                self.store.merge,
                station.net_changes(station.build_changelog(deliveries)),
                label,
            ),
            partial(self.malformed.append, deliveries.filter("NOT readable"), label),
            *(
                partial(log.append, feed.filter(feed.station_mode == mode), label)
                for mode, log in self.feeds.items()
            ),
        )


def apply_pin_commands(
    commands: DataFrame, store: KeyedTable, runner: Runner
) -> StreamingQuery:
    """Apply pin and unpin commands idempotently. `commands` must be ordered by ``seq`` across batches."""
    return runner.each_batch(
        commands, lambda batch, label: store.merge(pins.get_net_changes(batch), label)
    )
