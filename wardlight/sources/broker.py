"""Streaming sources of raw telemetry. Both start at the latest offset and return ``seq`` and ``payload``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.sources.stores import AppendLog, Snapshot

TOPIC_MESSAGE = {"seq": "bigint", "payload": "string"}
_MAX_PARTITIONS = 100_000


def read_kafka_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a Kafka topic. Requires ``spark-sql-kafka-0-10``. Restarts resume from the checkpointed offsets."""
    settings = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "latest",
        **(options or {}),
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**settings).load()
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to topic messages. ``seq`` combines offset and partition, so it is unique in the topic.

    Devices key their messages by patient, so ``seq`` also orders each patient's readings.
    """
    seq_expr = f"`offset` * {_MAX_PARTITIONS} + `partition` AS seq"
    return records.selectExpr(
        seq_expr, "make_valid_utf8(CAST(value AS string)) AS payload"
    )


def read_spooled_topic(topic: AppendLog, subscription_path: str) -> DataFrame:
    """Stream a log of `TOPIC_MESSAGE` rows with increasing ``seq``, for sites whose gateway writes files.

    The first call saves the latest offset under `subscription_path`; only later messages are ever delivered.
    """
    backlog = topic.read()
    subscription = Snapshot(
        backlog.sparkSession, subscription_path, {"newest": "bigint"}
    )
    subscription.seed(backlog.agg(F.max("seq").alias("newest")))
    start_offset = subscription.read().first().newest
    return (
        topic.stream()
        if start_offset is None
        else topic.stream().filter(F.col("seq") > start_offset)
    )
