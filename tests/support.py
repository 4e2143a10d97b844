"""Assertion helpers and test data builders. All patients, readings and payloads in the tests are synthetic."""

import json
import math
import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from wardlight.schemas import TABLES, to_ddl

START = datetime(2025, 3, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    TABLES["status_records"]["entries"]: pa.list_(
        pa.struct([("name", pa.string()), ("content", pa.string())])
    ),
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[data_type])
            for column, data_type in TABLES[name].items()
        ]
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all tables to `data_dir` as Parquet and return its path. Tables not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), to_ddl(TABLES[name]))


def with_seq(rows: Iterable[Mapping]) -> list[dict]:
    """Return the rows with their index added as ``seq``."""
    return [{"seq": seq, **row} for seq, row in enumerate(rows)]


def make_reading(second: float, patient_id: int = 1, **values) -> dict:
    """Build a normal reading with no ingestion delay. `values` overrides the defaults."""
    return {
        "patient_id": patient_id,
        "event_time": at(second),
        "ingest_ts": at(second),
        "heart_rate": 70,
        "oxygen_level": 97,
        "location_zone": "Room 1",
        "movement_status": "Seated",
        "dementia_flag": False,
        **values,
    }


def make_raw_message(second: float, patient_id: int = 1, **values) -> dict:
    """Build a raw message whose JSON payload is a reading from `make_reading`."""
    fields = make_reading(second, patient_id, **values)
    ingest_ts = fields.pop("ingest_ts")
    event_time = fields.pop("event_time")
    return {
        "ingest_ts": ingest_ts,
        "payload": json.dumps({**fields, "timestamp": event_time.isoformat()}),
    }


def make_alert(second: float, event: str | None = None, **values) -> dict:
    """Build an urgent oxygen alert for patient 1. `values` overrides the defaults; `event` links it to an incident."""
    return {
        **make_reading(second),
        "alert_id": f"alert-{second:09.3f}-{event}",
        "detected_at": at(second),
        "priority": "URGENT",
        "rule": "VITALS_OXYGEN_LOW",
        "severity": "CRITICAL",
        "message": "Low oxygen",
        "telemetry_timestamp": "Unknown",
        "incident_event_type": event and f"INCIDENT_{event}",
        "incident_id": event and "incident",
        **values,
    }


def append_stream_file(data_dir: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Atomically add a Parquet file to a streaming source table."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"{len(list(table_dir.iterdir())):05d}.parquet"
    )


def wait_until(condition: Callable[[], object], timeout_seconds: float = 120) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "timed out"
        time.sleep(0.5)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def physical_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output directly, since capturing stdout is not thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect rows as tuples, preserving order. Unlike with ``collect``, timestamps stay timezone-aware."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by their non-float values first, so that rounding errors do not affect the order."""

    def sort_key(row: Sequence) -> tuple:
        exact = tuple(
            (value is None, 0 if value is None or isinstance(value, float) else value)
            for value in row
        )
        return exact, tuple(value for value in row if isinstance(value, float))

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> int:
    """Assert that `df` has the same columns and rows as the result of `sql`, and return the row count."""
    expected = connection.sql(sql).to_arrow_table()
    assert df.columns == expected.column_names
    assert_same_rows(collect_rows(df), _to_tuples(expected))
    return expected.num_rows
