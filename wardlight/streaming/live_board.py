"""A materialized status board, updated incrementally from the alert and pin command streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlight.alerting import board, pins, station, status
from wardlight.schemas import PIN_COMMAND, QUEUE_MESSAGE, REGISTRY
from wardlight.scratch import checkpointed
from wardlight.sources.stores import DELETED, KeyedTable
from wardlight.sources.tables import repartition_if_needed
from wardlight.streaming.runner import Runner, run_concurrently


class LiveBoardJob:
    """Applies alerts and pin commands to their stores, reading and rewriting only the affected patients' rows.

    Each micro-batch is written to `table` in a single merge, so readers always see a complete board. On every
    start, the registry is copied into a keyed table for patient lookups.
    """

    def __init__(
        self,
        registry: DataFrame,
        statuses: KeyedTable,
        pin_members: KeyedTable,
        path: str,
    ):
        spark = registry.sparkSession
        self.table = KeyedTable(spark, path, board.BOARD_SCHEMA, ["patient_id"])
        self._registry = registry
        self._profiles = KeyedTable(
            spark,
            f"{path}/_registry",
            REGISTRY,
            ["patient_id"],
            owner=F.col("patient_id"),
        )
        self._statuses = statuses
        self._pins = pin_members

    def start(
        self, queue_messages: DataFrame, commands: DataFrame, runner: Runner
    ) -> StreamingQuery:
        """Start a single query over both streams, so they resume from the same checkpoint."""
        self._profiles.replace(self._registry)
        self.table.seed(
            board.build_board(
                self._registry, status.scan(self._statuses.read()), self._pins.read()
            )
        )
        combined = queue_messages.select(
            F.struct(*QUEUE_MESSAGE).alias("delivery")
        ).unionByName(
            commands.select(F.struct(*PIN_COMMAND).alias("command")),
            allowMissingColumns=True,
        )
        return runner.each_batch(combined, self._update)

    def _update(self, batch: DataFrame, label: str) -> None:
        def apply_deliveries() -> DataFrame:
            deliveries = repartition_if_needed(
                batch.filter("delivery IS NOT NULL").select("delivery.*")
            )
            changes = checkpointed(
                station.net_changes(
                    station.build_changelog(station.parse_deliveries(deliveries))
                )
            )
            self._statuses.merge(changes, label)
            return changes.select(
                status.parse_status_key("status_key").alias("patient_id")
            )

        def apply_commands() -> DataFrame:
            changes = checkpointed(pins.get_net_changes(batch.select("command.*")))
            self._pins.merge(changes, label)
            return changes.select("patient_id")

        status_patient_ids, pin_patient_ids = run_concurrently(
            batch.sparkSession, apply_deliveries, apply_commands
        )
        affected_ids = checkpointed(
            status_patient_ids.union(pin_patient_ids).dropna().distinct()
        )
        board_rows = board.build_board(
            self._profiles.read(of=affected_ids),
            status.scan(self._statuses.read(of=affected_ids)),
            self._pins.read(of=affected_ids),
        )
        self.table.merge(
            affected_ids.join(board_rows, "patient_id", "left").withColumn(
                DELETED, F.isnull("pinned")
            ),
            label,
        )
