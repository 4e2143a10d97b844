"""Alert routing to the three durable channels: urgent, warning and archive."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardlight.alerting.records import CHANNELS, build_channel_messages
from wardlight.schemas import QUEUE_MESSAGE
from wardlight.sources.stores import AppendLog
from wardlight.streaming.runner import Runner, run_concurrently


class Channels:
    """The urgent, warning and archive queues. Each is an append log of JSON messages, created if missing."""

    def __init__(self, spark: SparkSession, urgent: str, warning: str, archive: str):
        paths = zip(CHANNELS, (urgent, warning, archive))
        self._logs = {
            channel: AppendLog(spark, path, QUEUE_MESSAGE) for channel, path in paths
        }

    @classmethod
    def under(cls, spark: SparkSession, base_dir: str) -> "Channels":
        """Open the three channels as subdirectories of `base_dir`."""
        return cls(spark, *(f"{base_dir}/{channel}" for channel in CHANNELS))

    def publish(self, alerts: DataFrame, label: str) -> None:
        """Append alerts to their channels. A retry with the same label skips channels that already committed."""
        appends = (
            partial(log.append, build_channel_messages(alerts, name), label)
            for name, log in self._logs.items()
        )
        run_concurrently(alerts.sparkSession, *appends)

    def read(self, *channels: str) -> DataFrame:
        """Read messages from the given channels, or from all channels by default."""
        return _union_all(self._logs[name].read() for name in channels or CHANNELS)

    def stream(self, *channels: str) -> DataFrame:
        """Stream the same messages as `read`. A consumer's checkpoint serves as its acknowledgement."""
        return _union_all(self._logs[name].stream() for name in channels or CHANNELS)


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.union(df), dfs)


def route_alerts(
    alerts: DataFrame, channels: Channels, runner: Runner
) -> StreamingQuery:
    """Route a stream of alerts to the urgent or warning channel by priority, and every alert to the archive."""
    return runner.each_batch(alerts, channels.publish)
