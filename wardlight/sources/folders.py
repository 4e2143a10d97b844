"""Atomic writes to a directory on the cluster's file system."""

import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark import SparkContext
from pyspark.sql import SparkSession

_PENDING = "_pending"


def resolve_hadoop_path(context: SparkContext, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for `path`."""
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path


class Folder:
    """A directory of atomically committed parts. Created if missing; supports one writer at a time.

    Like Spark's streaming checkpoints, this requires a file system with atomic renames.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._files, self._root = resolve_hadoop_path(spark.sparkContext, self.path)
        self._files.mkdirs(self._root)
        self._published: set[str] = set()

    def parts(self) -> list[str]:
        """Return the names of the committed parts in ascending order."""
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def size(self, part: str) -> int:
        """Return the size of a part in bytes."""
        return self._files.getContentSummary(self._child(part)).getLength()

    def publish(
        self, part: str, write_fn: Callable[[str], None], only_with_rows: bool = False
    ) -> None:
        """Call `write_fn` on a staging path hidden from Spark readers, then commit it as `part`. No-op if it exists.

        With `only_with_rows`, Parquet output that contains no rows is discarded instead of committed.
        """
        if self.has(part):
            return
        staging = f"{_PENDING}/{uuid.uuid4().hex}"
        write_fn(f"{self.path}/{staging}")
        if only_with_rows and not any(
            map(
                self._row_count,
                self._files.globStatus(self._child(f"{staging}/part-*")),
            )
        ):
            self._files.delete(self._child(staging), True)
        elif self._files.rename(self._child(staging), self._child(part)):
            self._published.add(part)
        else:
            raise OSError(f"could not publish {part} in {self.path}")

    def retire(self, name: str) -> None:
        """Delete a part, or a path inside one, if this instance published it. Pre-existing parts are never deleted."""
        if name.partition("/")[0] in self._published:
            self._files.delete(self._child(name), True)
            self._published.discard(name)

    def _child(self, name: str):
        return self._root.suffix(f"/{name}")

    def _row_count(self, file_status) -> int:
        """Read the row count from the Parquet footer to avoid running a Spark job."""
        parquet = self._jvm.org.apache.parquet.hadoop
        input_file = parquet.util.HadoopInputFile.fromStatus(
            file_status, self._files.getConf()
        )
        with closing(parquet.ParquetFileReader.open(input_file)) as reader:
            return reader.getRecordCount()
