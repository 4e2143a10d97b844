"""Streaming jobs over readings: deduplication, latest vitals per patient and hourly aggregates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlight.alerting.ingest import READING_CONTENT_COLUMNS
from wardlight.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    period_number,
    period_start,
    plus_seconds,
)
from wardlight.functions.moments import exact_square, population_variance
from wardlight.functions.rules import HAS_SENSOR_CONTACT
from wardlight.schemas import TELEMETRY
from wardlight.scratch import checkpointed
from wardlight.sources.stores import AppendLog, KeyedTable
from wardlight.streaming.runner import Runner, run_concurrently


class ReadingDeduplicator:
    """Appends each reading to `kept` unless a duplicate, kept or dropped, arrived up to `within_seconds` before it.

    Spark's streaming deduplication keeps an arbitrary row and does not let a dropped duplicate extend the window, so
    a state table tracks when each reading was last seen. A batch looks up and writes only its own readings, and
    expired entries are removed during compaction. Readings must be supplied in arrival order.
    """

    def __init__(self, spark: SparkSession, folder: str, within_seconds: int = 600):
        state_schema = {
            **{name: TELEMETRY[name] for name in READING_CONTENT_COLUMNS},
            "last_at": "timestamp",
        }
        self.kept = AppendLog(spark, f"{folder}/readings", TELEMETRY)
        self._digest = F.xxhash64(*READING_CONTENT_COLUMNS)
        self._recent = KeyedTable(
            spark,
            f"{folder}/recent",
            state_schema,
            READING_CONTENT_COLUMNS,
            owner=self._digest,
        )
        self._seconds = within_seconds

    def start(self, readings: DataFrame, runner: Runner) -> StreamingQuery:
        return runner.each_batch(readings, self._filter)

    def _filter(self, batch: DataFrame, label: str) -> None:
        # Only the first occurrence in a time bucket can be kept, so pre-aggregate duplicates to one row per bucket.
        buckets = checkpointed(
            batch.groupBy(
                *READING_CONTENT_COLUMNS,
                period_number("ingest_ts", self._seconds).alias("period"),
            ).agg(
                F.min(F.struct("ingest_ts", "seq")).alias("first"),
                F.max("ingest_ts").alias("last_at"),
            )
        )
        max_ingest_micros = buckets.agg(F.unix_micros(F.max("last_at"))).first()[0]
        if max_ingest_micros is None:
            return
        is_expired = (
            F.unix_micros("last_at")
            < max_ingest_micros - self._seconds * MICROS_PER_SECOND
        )

        prior_state = self._recent.read(before=label, of=buckets.select(self._digest))
        last_seen_at = F.lag("last_at").over(
            Window.partitionBy(*READING_CONTENT_COLUMNS).orderBy(
                F.asc_nulls_first("period")
            )
        )
        deduplicated = (
            buckets.unionByName(prior_state, allowMissingColumns=True)
            .withColumn(
                "resent",
                F.col("first.ingest_ts") <= plus_seconds(last_seen_at, self._seconds),
            )
            .filter("first IS NOT NULL AND resent IS NOT TRUE")
            .select(*READING_CONTENT_COLUMNS, "first.*")
        )
        state_updates = (
            buckets.filter(~is_expired)
            .groupBy(*READING_CONTENT_COLUMNS)
            .agg(F.max("last_at").alias("last_at"))
        )
        run_concurrently(
            batch.sparkSession,
            lambda: self.kept.append(deduplicated, label),
            lambda: self._recent.merge(state_updates, label, is_expired),
        )


class LatestVitalsJob:
    """Maintains each patient's latest vitals and location in `table`. A late reading never overwrites a newer one."""

    COLUMNS = {
        "patient_id": "bigint",
        "heart_rate": "int",
        "oxygen_level": "int",
        "vitals_at": "timestamp",
        "location_zone": "string",
        "zone_at": "timestamp",
        "last_seen_at": "timestamp",
    }

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, self.COLUMNS, ["patient_id"])

    def start(self, readings: DataFrame, runner: Runner) -> StreamingQuery:
        latest = readings.groupBy("patient_id").agg(
            F.expr(
                f"max(if({HAS_SENSOR_CONTACT}, struct(event_time, seq, heart_rate, oxygen_level), NULL)) AS vitals"
            ),
            F.expr(
                "max(if(location_zone IS NOT NULL, struct(event_time, seq, location_zone), NULL)) AS place"
            ),
            F.max("ingest_ts").alias("last_seen_at"),
        )
        flattened = latest.selectExpr(
            "patient_id",
            "vitals.heart_rate",
            "vitals.oxygen_level",
            "vitals.event_time AS vitals_at",
            "place.location_zone",
            "place.event_time AS zone_at",
            "last_seen_at",
        )
        return runner.each_update(flattened, self.table.merge)


class HourlyVitalsJob:
    """Aggregates vitals by patient and event-time hour, updating the results when late readings arrive.

    Hourly windows never close, so the output table is the only state. It stores exact sums, so the result does not
    depend on how the readings are batched.
    """

    KEY = ["patient_id", "hour_start"]
    COLUMNS = {
        "patient_id": "bigint",
        "hour_start": "timestamp",
        "readings": "bigint",
        "heart_rate_sum": "bigint",
        "heart_rate_squares": "decimal(38, 0)",
        "oxygen_sum": "bigint",
        "min_heart_rate": "int",
        "min_oxygen": "int",
        "max_heart_rate": "int",
    }

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, self.COLUMNS, self.KEY)

    def start(self, readings: DataFrame, runner: Runner) -> StreamingQuery:
        partial_aggs = readings.filter(HAS_SENSOR_CONTACT).select(
            "patient_id",
            period_start("event_time", HOUR).alias("hour_start"),
            F.lit(1).alias("readings"),
            F.col("heart_rate").alias("heart_rate_sum"),
            exact_square("heart_rate").alias("heart_rate_squares"),
            F.col("oxygen_level").alias("oxygen_sum"),
            F.col("heart_rate").alias("min_heart_rate"),
            F.col("oxygen_level").alias("min_oxygen"),
            F.col("heart_rate").alias("max_heart_rate"),
        )
        return runner.each_batch(partial_aggs, self._add)

    def read(self) -> DataFrame:
        """Return the hourly aggregates with their means and the sample standard deviation of the heart rate."""
        variance = population_variance(
            "readings", "heart_rate_sum", "heart_rate_squares"
        )
        return self.table.read().select(
            *self.KEY,
            "readings",
            F.expr("heart_rate_sum / readings AS avg_heart_rate"),
            F.sqrt(variance * F.expr("try_divide(readings, readings - 1)")).alias(
                "stddev_heart_rate"
            ),
            "min_heart_rate",
            "max_heart_rate",
            F.expr("oxygen_sum / readings AS avg_oxygen"),
            "min_oxygen",
        )

    def _merged(self, partial_aggs: DataFrame) -> DataFrame:
        return partial_aggs.groupBy(*self.KEY).agg(
            *(
                F.sum(name).alias(name)
                for name in (
                    "readings",
                    "heart_rate_sum",
                    "heart_rate_squares",
                    "oxygen_sum",
                )
            ),
            *(F.min(name).alias(name) for name in ("min_heart_rate", "min_oxygen")),
            F.max("max_heart_rate").alias("max_heart_rate"),
        )

    def _add(self, batch: DataFrame, label: str) -> None:
        batch_aggs = checkpointed(self._merged(batch))
        min_hour = batch_aggs.agg(F.unix_seconds(F.min("hour_start"))).first()[0]
        if min_hour is None:
            return
        # A literal bound enables predicate pushdown, so the scan skips most older hours.
        stored_aggs = self.table.read(before=label).filter(
            F.col("hour_start") >= F.timestamp_seconds(F.lit(min_hour))
        )
        self.table.merge(
            self._merged(
                batch_aggs.unionByName(stored_aggs.join(batch_aggs, self.KEY, "semi"))
            ),
            label,
        )
