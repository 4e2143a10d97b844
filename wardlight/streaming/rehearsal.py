"""Replay recorded messages through a processing-time job to test it before it goes live."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlight.sources.broker import TOPIC_MESSAGE, read_spooled_topic
from wardlight.sources.stores import AppendLog
from wardlight.streaming.detection import DetectionJob
from wardlight.streaming.runner import wait_until


class ReplayHarness:
    """A file-backed topic under `folder`. Start the job on `subscription`, then call `play` to replay messages."""

    def __init__(self, spark: SparkSession, folder: str):
        self._topic = AppendLog(spark, f"{folder}/topic", TOPIC_MESSAGE)
        self.subscription = read_spooled_topic(self._topic, f"{folder}/subscription")

    def play(
        self,
        messages: DataFrame,
        detection: DetectionJob,
        queries: Sequence[StreamingQuery],
        num_batches: int = 6,
    ) -> None:
        """Publish all messages in ``seq`` order and block until the last processing-time window has closed.

        Each batch is published as soon as `detection` has processed the previous one, so it gets its own micro-batch
        and timestamp. The replay runs much faster than real time, so reminders and trends differ from the original.
        """
        quantiles = [i / num_batches for i in range(1, num_batches + 1)]
        boundaries, max_seq = messages.agg(
            F.percentile_approx("seq", quantiles), F.max("seq")
        ).first()
        for end_seq in sorted({*boundaries, max_seq}) if boundaries else []:
            self._topic.append(messages.filter(F.col("seq") <= end_seq))
            messages = messages.filter(F.col("seq") > end_seq)
            wait_until(lambda end_seq=end_seq: detection.position == end_seq, queries)
        wait_until(lambda: detection.idle, queries)
