"""Process Arrow batches within tasks, in chunks that keep temporary NumPy arrays small."""

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


@cache
def _distribute_package(context: SparkContext) -> None:
    """Make the package importable by local-mode workers from any working directory. Clusters use --py-files."""
    if context.master.partition("[")[0] == "local":
        paths = [context.environment.get("PYTHONPATH"), str(Path(__file__).parents[2])]
        context.environment["PYTHONPATH"] = os.pathsep.join(filter(None, paths))


def _limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to about `SLICE_BYTES`, unless the session already sets a limit.

    Spark's default is 64 MB, and a task holds several off-heap copies of each batch across the JVM and Python. The
    limit is left set because Spark reads it at execution time, not when the plan is built.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable], schema: str | StructType
) -> DataFrame:
    """Apply `func` with ``mapInArrow``. It must yield dicts of columns or lists of rows that match `schema`."""
    _distribute_package(df.sparkSession.sparkContext)
    _limit_batch_bytes(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for result in func(batch for batch in batches if batch.num_rows):
            if columns := (
                result
                if isinstance(result, dict)
                else dict(zip(arrow_schema.names, zip(*result)))
            ):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # Python workers are reused, so avoid holding this task's peak memory while waiting for the next task.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Batches:
    """Split batches on row boundaries into slices with about `SLICE_BYTES` of text in `column`."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        # As with Spark's batches, a slice includes the row that reaches the size limit.
        boundaries = (
            np.flatnonzero(
                np.diff((np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES)
            )
            + 1
        )
        for start, stop in pairwise([0, *boundaries, batch.num_rows]):
            yield batch.slice(start, stop - start)


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, for consecutive runs of the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers that mixes all bits."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


@dataclass(frozen=True)
class Lookup:
    """A compact, vectorized lookup table from integer keys to numeric scalars or vectors."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> Self:
        """Build a lookup table, summing the values of duplicate keys."""
        unique_keys, inverse_indices = np.unique(keys, return_inverse=True)
        sums = np.zeros((len(unique_keys), *values.shape[1:]))
        np.add.at(sums, inverse_indices, values)
        return cls(unique_keys, sums)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or zero for missing keys."""
        result = np.zeros((len(keys), *self.values.shape[1:]))
        if len(self.keys):
            indices = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
            matched = np.flatnonzero(self.keys[indices] == keys)
            result[matched] = self.values[indices[matched]]
        return result
