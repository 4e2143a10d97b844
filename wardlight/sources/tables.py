"""Parquet readers with explicit schemas. Each table is a ``<name>.parquet`` file or directory in the data directory."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from wardlight.schemas import TABLES, to_ddl
from wardlight.sources.folders import resolve_hadoop_path

FILES_PER_BATCH_SETTING = "spark.wardlight.stream.filesPerBatch"

# Marker that identifies an append log, whose subdirectories are appended parts rather than column partitions.
LOG_MARK = "_log"

_MESSAGE_TABLES = ("raw_telemetry", "station_messages", "archive_messages")

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
# A reading takes about 20 bytes on disk, but over 200 in the task that groups its split into windows or sessions.
_READING_SPLIT_BYTES = 16 << 20


def _is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark.sparkContext, path)
    return fs.isDirectory(hadoop_path)


def _is_append_log(spark: SparkSession, path: str) -> bool:
    return _is_folder(spark, path) and _is_folder(spark, f"{path}/{LOG_MARK}")


def read_parquet(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read `columns` from a Parquet file, append log or directory. Partition columns need not be in `columns`."""
    reader = spark.read.schema(to_ddl(columns))
    return reader.parquet(
        path, recursiveFileLookup=_is_append_log(spark, path)
    ).selectExpr(*columns)


def stream_parquet(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Stream the same inputs as `read_parquet`, in place. A partitioned directory must contain a file at startup.

    Each micro-batch reads all unprocessed files, so row order across those files does not matter. Setting
    ``spark.wardlight.stream.filesPerBatch`` caps the file count, except for logs; files are then read oldest first.
    """
    reader = spark.readStream.schema(to_ddl(columns))
    if _is_append_log(spark, path):
        reader = reader.option("recursiveFileLookup", True)
    elif (files_per_batch := spark.conf.get(FILES_PER_BATCH_SETTING, None)) is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not _is_folder(spark, path):
        # The file source rejects a single-file path, but accepts a glob pattern that matches it.
        parent, slash, name = path.rstrip("/").rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return reader.parquet(path).selectExpr(*columns)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of `TABLES`, applying `repartition_if_needed` to tables of JSON messages."""
    df = read_parquet(spark, f"{data_dir}/{name}.parquet", TABLES[name])
    return repartition_if_needed(df) if name in _MESSAGE_TABLES else df


def _with_max_partition_bytes(
    spark: SparkSession, most_bytes: int, source: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Build a file `source` whose tasks each read at most `most_bytes`, or one row group if that is larger.

    Each micro-batch takes the split size from the session that created the source, so a cloned session creates it
    and shares it through a global temp view. The query still runs in `spark`, whose other scans are unaffected.
    """
    if (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        <= most_bytes
    ):
        return source(spark)
    source_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - source_session.conf.getAll.items():
        source_session.conf.set(name, value)
    source_session.conf.set(_SPLIT_SETTING, most_bytes)
    view_name = f"source_{uuid.uuid4().hex}"
    source(source_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).select("*")
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream one of `TABLES`. Telemetry uses small splits, so a backlog produces more tasks rather than larger ones."""

    def build_source(session: SparkSession) -> DataFrame:
        return stream_parquet(session, f"{data_dir}/{name}.parquet", TABLES[name])

    return (
        _with_max_partition_bytes(spark, _READING_SPLIT_BYTES, build_source)
        if name == "telemetry"
        else build_source(spark)
    )


def repartition_if_needed(source: DataFrame, key: str = "seq") -> DataFrame:
    """Repartition across all cores if `source` has at most half as many partitions, as a topic or compressed file may.

    The shuffle pays off before JSON parsing, which costs far more per row. Large tables are returned unchanged.
    """
    parallelism = source.sparkSession.sparkContext.defaultParallelism
    return (
        source.repartition(parallelism, key)
        if source.rdd.getNumPartitions() * 2 <= parallelism
        else source
    )
