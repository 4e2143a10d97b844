"""Test harness that reruns a streaming job in the same working directory as new input is appended."""

from contextvars import ContextVar
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_matches_sql, append_stream_file, connect_duckdb
from wardlight.plans import streams
from wardlight.schemas import TABLES
from wardlight.streaming.detection import DetectionJob
from wardlight.streaming.windows import WindowJob

_current_replay: ContextVar["Replay"] = ContextVar("replay")


class Replay:
    def __init__(self, spark: SparkSession, base_dir: Path):
        self.spark = spark
        self.data = base_dir / "data"
        self.work = base_dir / "work"
        self.more_to_come = False
        for table in TABLES:
            append_stream_file(self.data, table, [])

    @staticmethod
    def install(monkeypatch: pytest.MonkeyPatch) -> None:
        """Patch queries to use the active replay's working directory and skip `finish` while `more_to_come` is set."""

        def wrap_finish(finish):
            return lambda job: (
                None if _current_replay.get().more_to_come else finish(job)
            )

        monkeypatch.setattr(
            streams, "new_folder", lambda *_: str(_current_replay.get().work)
        )
        for job in (DetectionJob, WindowJob):
            monkeypatch.setattr(job, "finish", wrap_finish(job.finish))

    def run(
        self, name: str, *, more_to_come: bool = False, **rows_by_table: list[dict]
    ) -> DataFrame:
        for table, rows in rows_by_table.items():
            append_stream_file(self.data, table, rows)
        self.more_to_come = more_to_come
        _current_replay.set(self)
        return getattr(streams, name)(self.spark, str(self.data))

    def forget_last_batch(self) -> None:
        """Delete each checkpoint's latest commit to simulate a crash between a batch's last write and its commit."""
        for commits_dir in self.work.rglob("commits"):
            last_batch_id = max(
                int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
            )
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    def assert_matches(self, result: DataFrame, sql: str) -> int:
        return assert_matches_sql(result, connect_duckdb(str(self.data)), sql)
