"""Utilities for running streaming queries and reading their checkpointed state."""

import threading
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructField, StructType

from wardlight.scratch import checkpointed
from wardlight.sources.folders import Folder

# Takes a micro-batch and its label. Labels are stable across retries and unique across batches and checkpoints.
BatchHandler = Callable[[DataFrame, str], None]

# Unless the session overrides them: store state on disk in RocksDB, skip the read-before-write needed to track row
# counts, and merge session windows before the shuffle.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# A task needs about 150 MB to sort this many readings.
_ROWS_PER_TASK = 500_000
_ONE_START_AT_A_TIME = threading.Lock()


@dataclass(frozen=True)
class Runner:
    """A checkpoint location and trigger interval. Without `every_seconds`, a job processes available data and stops."""

    checkpoint: str
    every_seconds: int | None = None

    def stage(self, name: str) -> "Runner":
        """Return a runner with its own checkpoint subdirectory for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def each_batch(
        self,
        stream: DataFrame,
        handler: BatchHandler,
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Call `handler` on every micro-batch of a stateless stream, with the given Spark `settings` applied.

        Shuffles use at least as many partitions as the batch has, so a backlog is not concentrated in a few tasks.
        """

        def on_batch(batch: DataFrame, label: str) -> None:
            spark = batch.sparkSession
            num_partitions = max(
                int(spark.conf.get(_SHUFFLE_PARTITIONS)), batch.rdd.getNumPartitions()
            )
            with _override_spark_conf(
                spark, {_SHUFFLE_PARTITIONS: str(num_partitions), **(settings or {})}
            ):
                handler(batch, label)

        return self._start(
            stream.sparkSession,
            stream.writeStream.foreachBatch(_with_batch_label(on_batch)),
        )

    def each_update(
        self, aggregate: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Call `handler` with the rows of a streaming aggregate that each micro-batch changed (update mode)."""
        return self._each_output(aggregate, "update", handler)

    def each_closing(
        self, aggregate: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Call `handler` with the windows of a streaming aggregate that each micro-batch finalized (append mode)."""
        return self._each_output(aggregate, "append", handler)

    def append_to(self, stream: DataFrame, path: str) -> StreamingQuery:
        """Write each row exactly once to a Parquet table."""
        return self._start(
            stream.sparkSession,
            stream.writeStream.format("parquet").option("path", path),
        )

    def open_groups(self, aggregate: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of a streaming aggregate that remain in the stopped query's state store.

        `aggregate` may use only count, sum, min and max, whose aggregation buffers equal their results.
        """
        spark = aggregate.sparkSession
        if not Folder(spark, f"{self.checkpoint}/commits").parts():
            return spark.createDataFrame([], aggregate.schema)
        state = spark.read.format("statestore").load(self.checkpoint)
        # Aggregates come last in the value struct and are named after their function, so select them by position.
        fields = state.schema["value"].dataType
        positional_schema = StructType(
            [StructField(f"_{i}", field.dataType) for i, field in enumerate(fields)]
        )
        value_cols = [
            state["value"].cast(positional_schema)[name]
            for name in positional_schema.names
        ]
        key_cols = [
            (
                value_cols[fields.names.index(key)]
                if key in fields.names
                else state["key"][key]
            )
            for key in keys
        ]
        state_rows = state.select(
            *key_cols, *value_cols[len(keys) - len(aggregate.columns) :]
        ).toDF(*aggregate.columns)
        if state_rows.dtypes != aggregate.dtypes:
            raise ValueError(
                f"the state in {self.checkpoint} holds {state_rows.dtypes}, not {aggregate.dtypes}"
            )
        return state_rows

    def _each_output(
        self, aggregate: DataFrame, mode: str, handler: BatchHandler
    ) -> StreamingQuery:
        def on_output(rows: DataFrame, label: str) -> None:
            # Computing the batch updates the state, so materialize it exactly once, however many actions `handler`
            # runs. Downstream operations form a regular batch plan and can use AQE to handle skew.
            rows = checkpointed(rows)
            with _override_spark_conf(
                rows.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                handler(rows, label)

        writer = aggregate.writeStream.outputMode(mode).foreachBatch(
            _with_batch_label(on_output)
        )
        return self._start(aggregate.sparkSession, writer)

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        if self.every_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.every_seconds} seconds")
        # State partitions are fixed at the first start and never coalesced, so default to one per core.
        defaults = {
            **_STATE_DEFAULTS,
            _SHUFFLE_PARTITIONS: str(spark.sparkContext.defaultParallelism),
        }
        with _ONE_START_AT_A_TIME:
            missing_settings = {
                name: value
                for name, value in defaults.items()
                if spark.conf.get(name, None) is None
            }
            with _override_spark_conf(spark, missing_settings):
                return writer.option("checkpointLocation", self.checkpoint).start()


def _with_batch_label(handler: BatchHandler) -> Callable[[DataFrame, int], None]:
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch, f"{query_id}-{batch_id:010d}")

    return on_batch


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query started in the meantime keeps its own copy of them."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def scale_shuffle_partitions(
    spark: SparkSession, rows: int
) -> AbstractContextManager[None]:
    """Temporarily scale up shuffle partitions to fit the row count, regardless of the input's files or partitions."""
    num_partitions = max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS)), -(-rows // _ROWS_PER_TASK)
    )
    return _override_spark_conf(spark, {_SHUFFLE_PARTITIONS: str(num_partitions)})


def ticks(spark: SparkSession) -> DataFrame:
    """Return a zero-column stream of one row per second, used to trigger micro-batches when no other data arrives."""
    return spark.readStream.format("rate").option("numPartitions", 1).load().select()


@contextmanager
def running(queries: Sequence[StreamingQuery]) -> Iterator[Sequence[StreamingQuery]]:
    """Stop the queries when the block exits."""
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    with running(queries) as active_queries:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]


def wait_until(
    condition: Callable[[], bool], queries: Sequence[StreamingQuery]
) -> None:
    """Poll until `condition` is true. Raise an error if any of the `queries` fails or stops first."""
    while not condition():
        for query in queries:
            if not query.isActive:
                raise query.exception() or RuntimeError(f"query {query.id} was stopped")
        time.sleep(0.1)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so a micro-batch waits only as long as the slowest one."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
