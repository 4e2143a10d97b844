"""Temporary storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import Self

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from wardlight.sources.folders import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _create_temp_folder(context: SparkContext, path: str) -> str:
    """Create a directory that is deleted when the application exits."""
    fs, hadoop_path = resolve_hadoop_path(context, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@cache
def _application_folder(context: SparkContext, shared: str) -> str:
    return _create_temp_folder(context, f"{shared}/wardlight-{uuid.uuid4().hex}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, with the scheme and authority Spark would resolve."""
    fs, hadoop_path = resolve_hadoop_path(spark.sparkContext, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory configured by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = _create_temp_folder(
            context, tempfile.mkdtemp(prefix="wardlight-")
        )
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory. Its contents are deleted when the application exits."""
    return f"{_application_folder(spark.sparkContext, get_checkpoint_dir(spark))}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to avoid recomputing it when several branches of a plan read it."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _materialise(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` as a temporary Parquet table that is deleted when the application exits.

    Unlike a checkpoint, the table supports column pruning and has accurate size statistics. Iterative jobs need
    those: the planner picks join strategies by size, and estimates become meaningless over many iterations.

    Materializing or checkpointing an aggregate also enables skew join optimization on joins to it, which Spark
    does not apply while the aggregate shares the join's shuffle.
    """
    return _materialise(df, new_folder(df.sparkSession, "table"))


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


class Scratch:
    """Context manager that holds a computation's intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._context = spark.sparkContext
        self._folder = new_folder(spark, "scratch")
        self._tables: dict[str, DataFrame] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._remove(self._folder)

    def stored(self, df: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Materialize `df`, then delete `replacing` (the previous iteration's table) if this instance wrote it."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        self._tables[path] = _materialise(df, path)
        for stale_path in [
            table_path
            for table_path, table in self._tables.items()
            if table is replacing
        ]:
            self._remove(stale_path)
            del self._tables[stale_path]
        return self._tables[path]

    def _remove(self, path: str) -> None:
        fs, hadoop_path = resolve_hadoop_path(self._context, path)
        fs.delete(hadoop_path, True)
