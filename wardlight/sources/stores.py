"""Durable output tables stored as plain Parquet directories.

Each write has a label, such as a micro-batch id, that acts as an idempotency key. This makes Spark's
at-least-once ``foreachBatch`` exactly-once. Files are immutable, so readers never see a partial write.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight.functions.clock import JSON_TIME_OPTIONS
from wardlight.schemas import to_ddl
from wardlight.sources.folders import Folder
from wardlight.sources.tables import LOG_MARK, read_parquet, stream_parquet

DELETED = "_deleted"
_WHOLE = "whole"
_CHANGES = "changes"
_SINCE = "since"
_BUCKET = "_bucket"
_JSON_OPTIONS = {**JSON_TIME_OPTIONS, "ignoreNullFields": "false"}


def _cast_expressions(columns: Mapping[str, str]) -> list[str]:
    return [f"CAST({name} AS {dtype}) AS {name}" for name, dtype in columns.items()]


def _empty_dataframe(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    return (
        spark.range(0)
        .selectExpr(
            *(f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items())
        )
        .limit(0)
    )


class AppendLog:
    """An append-only table that other jobs can read as a stream."""

    def __init__(self, spark: SparkSession, path: str, columns: Mapping[str, str]):
        self._spark = spark
        self._folder = Folder(spark, path)
        self.columns = columns
        Folder(spark, f"{path}/{LOG_MARK}")

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append `df` as one part. Empty batches are skipped, so an idle stream does not accumulate empty files."""
        writer = df.selectExpr(*_cast_expressions(self.columns)).write
        self._folder.publish(
            f"batch-{label or uuid.uuid4().hex}", writer.parquet, only_with_rows=True
        )

    def is_empty(self) -> bool:
        return not self._folder.parts()

    def read(self) -> DataFrame:
        return read_parquet(self._spark, self._folder.path, self.columns)

    def stream(self) -> DataFrame:
        """Read the log as a stream. Micro-batches read whole parts, so an append is never split across batches."""
        return stream_parquet(self._spark, self._folder.path, self.columns)


class _Version(NamedTuple):
    """A table version. `scope` encodes what the write covers, optionally followed by ``+<bucket count>``."""

    number: int
    scope: str
    label: str

    @property
    def part(self) -> str:
        return f"{self.number:010d}.{self.scope}.{self.label}"

    @property
    def first(self) -> int:
        """The earliest version number this version covers. It supersedes prior versions from that number on."""
        kind = self.scope.partition("+")[0]
        return (
            0
            if kind == _WHOLE
            else self.number if kind == _CHANGES else int(kind.removeprefix(_SINCE))
        )

    @property
    def buckets(self) -> int:
        return int(self.scope.partition("+")[2] or 1)


def _list_versions(folder: Folder) -> list[_Version]:
    parsed_names = (part.split(".", 2) for part in folder.parts())
    return [
        _Version(int(number), scope, label) for number, scope, label in parsed_names
    ]


def _next_version(
    versions: Sequence[_Version], scope: str, label: str | None
) -> _Version:
    """Return the next version to publish, or the existing version if `label` was already committed."""
    for version in versions:
        if version.label == label:
            return version
    return _Version(
        versions[-1].number + 1 if versions else 0, scope, label or uuid.uuid4().hex
    )


def _active_versions(
    versions: Sequence[_Version], before: str | None = None
) -> list[_Version]:
    """Return the versions needed to read the table's latest state, or its state before the write labelled `before`."""
    active: list[_Version] = []
    for version in takewhile(lambda version: version.label != before, versions):
        active = [*(older for older in active if older.number < version.first), version]
    return active


class Snapshot:
    """A versioned table in which each write is a full snapshot.

    Recent versions are retained for in-flight readers; older ones written by this instance are deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        file_format: str = "parquet",
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._format = file_format
        self._options = _JSON_OPTIONS if file_format == "json" else {}
        self._kept_versions = 6
        self.columns = columns

    def last_label(self) -> str | None:
        """Return the label of the latest write, or None if the table has never been written."""
        versions = _list_versions(self._folder)
        return versions[-1].label if versions else None

    def seed(self, df: DataFrame) -> None:
        """Initialize the table with `df`. No-op if the table has already been written."""
        if self.last_label() is None:
            self.replace(df)

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Replace the table's contents with `df`, unless `label` was already committed."""
        writer = (
            df.selectExpr(*_cast_expressions(self.columns))
            .write.format(self._format)
            .options(**self._options)
        )
        self._folder.publish(
            _next_version(_list_versions(self._folder), _WHOLE, label).part, writer.save
        )
        self._retire_outdated()

    def read(self, before: str | None = None) -> DataFrame:
        """Read the latest snapshot or, for a retry, the snapshot preceding the write labelled `before`."""
        return self._load(
            [
                version.part
                for version in _active_versions(_list_versions(self._folder), before)
            ],
            self.columns,
        )

    def outdated(self) -> list[str]:
        """List the parts that no reader or retry needs. Parts from earlier runs are left for a retention job."""
        versions = _list_versions(self._folder)
        candidates = versions[: max(len(versions) - self._kept_versions + 1, 0)]
        active = _active_versions(candidates)
        return [version.part for version in candidates if version not in active]

    def _retire_outdated(self) -> None:
        for part in self.outdated():
            self._folder.retire(part)

    def _load(self, parts: Sequence[str], columns: Mapping[str, str]) -> DataFrame:
        if not parts:
            return _empty_dataframe(self._spark, columns)
        paths = [f"{self._folder.path}/{part}" for part in parts]
        return self._spark.read.load(
            paths,
            self._format,
            to_ddl(columns),
            recursiveFileLookup=True,
            **self._options,
        )


class KeyedTable(Snapshot):
    """A merge-on-read table with one row per key that supports upserts and deletes.

    A merge writes only its changes, and readers select the latest row per key. Beyond `COMPACT_AFTER` versions, the
    latest versions are compacted into one, along with older ones that are not much larger. This size-tiered
    compaction rewrites each row only a logarithmic number of times.

    `owner` is the lookup key: an expression over the key columns, such as the patient id. Large versions are hashed
    by it into buckets of about `BUCKET_BYTES`, so the data scanned per lookup does not grow with the table.
    """

    COMPACT_AFTER = 16
    BUCKET_BYTES = 8 << 20

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        keys: Sequence[str],
        owner: Column | None = None,
    ):
        super().__init__(spark, path, columns)
        self.keys = list(keys)
        self._owner = owner
        self._kept_versions = self.COMPACT_AFTER + 2

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        super().replace(df, label)
        self._compact()

    def merge(
        self,
        changes: DataFrame,
        label: str | None = None,
        expired: Column | None = None,
    ) -> None:
        """Upsert `changes` (at most one row per key). A row whose optional `DELETED` column is true deletes its key.

        Compaction may drop rows matching `expired` from now on, either with or before older rows for the same key.
        """
        version = _next_version(_list_versions(self._folder), _CHANGES, label)
        deleted_expr = DELETED if DELETED in changes.columns else f"false AS {DELETED}"
        df = changes.selectExpr(
            *_cast_expressions(self.columns),
            deleted_expr,
            f"{version.number}L AS _version",
        )
        self._folder.publish(version.part, df.write.parquet)
        self._compact(expired)
        self._retire_outdated()

    def read(self, before: str | None = None, of: DataFrame | None = None) -> DataFrame:
        """Read like `Snapshot.read`, optionally filtered to the lookup keys in `of` (one column of `owner`'s type)."""
        versions = _active_versions(_list_versions(self._folder), before)
        return (
            self._newest(versions, of)
            .filter(f"{DELETED} IS NOT TRUE")
            .selectExpr(*self.columns)
        )

    def _newest(
        self, versions: Sequence[_Version], of: DataFrame | None = None
    ) -> DataFrame:
        df = self._load(
            list(self._parts(versions, of)),
            {**self.columns, DELETED: "boolean", "_version": "bigint"},
        )
        if of is not None:
            df = df.join(of.toDF("_owner"), self._owner == F.col("_owner"), "semi")
        if len(versions) > 1:
            key_window = Window.partitionBy(*self.keys).orderBy(
                F.desc_nulls_last("_version")
            )
            df = (
                df.withColumn("_age", F.row_number().over(key_window))
                .filter("_age = 1")
                .drop("_age")
            )
        return df

    def _parts(
        self, versions: Sequence[_Version], of: DataFrame | None
    ) -> Iterator[str]:
        """Yield bucket-pruned paths. Counts are powers of two, so a key's bucket at the largest determines the rest."""
        max_buckets = max((version.buckets for version in versions), default=1)
        bucket_ids = range(max_buckets)
        if of is not None and max_buckets > 1:
            bucket_ids = [
                b
                for (b,) in of.select(F.pmod(F.hash(of[0]), F.lit(max_buckets)))
                .distinct()
                .collect()
            ]
        for version in versions:
            buckets = {bucket % version.buckets for bucket in bucket_ids}
            if len(buckets) == version.buckets:
                yield version.part
            else:
                yield from filter(
                    self._folder.has,
                    (f"{version.part}/{_BUCKET}={bucket}" for bucket in buckets),
                )

    def _buckets_for(self, size_bytes: int) -> int:
        return (
            1
            if self._owner is None
            else 1 << (size_bytes // (2 * self.BUCKET_BYTES)).bit_length()
        )

    def _compact(self, expired: Column | None = None) -> None:
        *older, latest = _active_versions(versions := _list_versions(self._folder))
        to_compact = [latest]
        total_bytes = self._folder.size(latest.part)
        if len(older) < self.COMPACT_AFTER and (
            latest.buckets > 1 or self._buckets_for(total_bytes) == 1
        ):
            return
        while older and (part_bytes := self._folder.size(older[-1].part)) <= max(
            2 * total_bytes, self.BUCKET_BYTES
        ):
            to_compact = [older.pop(), *to_compact]
            total_bytes = total_bytes + part_bytes

        num_buckets = self._buckets_for(total_bytes)
        version = _next_version(
            versions,
            f"{f'{_SINCE}{to_compact[0].first}' if older else _WHOLE}+{num_buckets}",
            None,
        )
        df = self._newest(to_compact).withColumn(
            "_version", F.expr(f"{version.number}L")
        )
        if not older:
            df = df.filter(f"{DELETED} IS NOT TRUE")
        if expired is not None:
            df = df.filter(~expired.eqNullSafe(True))
        if num_buckets > 1:
            bucketed = df.withColumn(
                _BUCKET, F.pmod(F.hash(self._owner), F.lit(num_buckets))
            )
            self._folder.publish(
                version.part,
                bucketed.hint("rebalance", _BUCKET).write.partitionBy(_BUCKET).parquet,
            )
        else:
            self._folder.publish(version.part, df.write.parquet)


class DailyTable:
    """A date-partitioned table in which each write replaces only the partitions in a date range.

    The range is recorded with the write, so days in it that have no new rows are cleared too. Superseded partitions
    are retained for in-flight readers until the next write, which deletes them if this instance wrote them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        day_column: str,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self.columns = columns
        self.day_column = day_column

    def replace_days(
        self,
        df: DataFrame,
        start_date: date | None = None,
        end_date: date | None = None,
    ) -> None:
        """Overwrite the partitions from `start_date` to `end_date`, inclusive. An omitted bound is open-ended."""
        start_date = start_date or date.min
        end_date = end_date or date.max
        for partition in self.outdated():
            self._folder.retire(partition)
        version = _next_version(
            _list_versions(self._folder), f"{start_date}_{end_date}", None
        )
        in_range = df.filter(
            f"{self.day_column} BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
        )
        rebalanced = in_range.selectExpr(*_cast_expressions(self.columns)).hint(
            "rebalance", self.day_column
        )
        self._folder.publish(
            version.part, rebalanced.write.partitionBy(self.day_column).parquet
        )

    def read(self) -> DataFrame:
        """Read each date partition from the latest write whose range covers it."""
        df = _empty_dataframe(self._spark, self.columns)
        for part, current_days, _ in self._days():
            if current_days:
                reader = self._spark.read.schema(to_ddl(self.columns)).option(
                    "basePath", f"{self._folder.path}/{part}"
                )
                df = df.unionByName(
                    reader.parquet(
                        *(f"{self._folder.path}/{part}/{day}" for day in current_days)
                    )
                )
        return df

    def outdated(self) -> list[str]:
        """List the superseded partition directories. Those from earlier runs are left for a retention job."""
        return [
            f"{part}/{day}"
            for part, _, superseded in self._days()
            for day in superseded
        ]

    def _days(self) -> Iterator[tuple[str, list[str], list[str]]]:
        """Yield ``(part, current partitions, superseded partitions)`` for each write, latest first."""
        ranges: list[list[str]] = []
        for version in reversed(_list_versions(self._folder)):
            days = Folder(self._spark, f"{self._folder.path}/{version.part}").parts()
            superseded = [
                day
                for day in days
                if any(start <= day.partition("=")[2] <= end for start, end in ranges)
            ]
            yield version.part, sorted(set(days) - set(superseded)), superseded
            ranges.append(version.scope.split("_"))
