"""Test the storage guarantees that jobs rely on: labelled writes are idempotent and atomic."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import collect_rows
from wardlight import scratch
from wardlight.sources.stores import (
    DELETED,
    AppendLog,
    DailyTable,
    KeyedTable,
    Snapshot,
)

COLUMNS = {"key": "bigint", "value": "string"}


def make_changes_df(spark, **values):
    """Build one change row per ``k<key>=value`` argument; a value of None marks the key as deleted."""
    rows = ", ".join(
        f"({name[1:]}, {'NULL' if value is None else repr(value)})"
        for name, value in values.items()
    )
    return spark.sql(
        f"SELECT *, value IS NULL AS {DELETED} FROM VALUES {rows} AS t(key, value)"
    )


def read_as_dict(table, **options):
    return dict(collect_rows(table.read(**options)))


def parts(table_dir):
    return [path.name for path in table_dir.iterdir() if not path.name.startswith("_")]


def test_append_log_skips_duplicate_labels_and_empty_batches(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path), COLUMNS)
    assert read_as_dict(log) == {}
    log.append(make_changes_df(spark, k1="a"), "first")
    AppendLog(spark, str(tmp_path), COLUMNS).append(
        make_changes_df(spark, k2="retry"), "first"
    )
    log.append(make_changes_df(spark, k3="b").limit(0), "second")
    assert read_as_dict(log) == {1: "a"}
    assert parts(tmp_path) == ["batch-first"]


def test_failed_write_commits_no_rows_and_can_be_retried(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path), COLUMNS)
    df = spark.range(8).selectExpr("id AS key", "'fine' AS value")
    with pytest.raises(PySparkException, match="disk full"):
        log.append(
            df.withColumn(
                "value", F.expr("if(key = 7, raise_error('disk full'), value)")
            ),
            "batch",
        )
    assert read_as_dict(log) == {}
    log.append(df, "batch")
    assert log.read().count() == 8


def test_retry_reads_previous_snapshot_version(spark, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path), COLUMNS)
    snapshot.seed(make_changes_df(spark, k1="seed"))
    snapshot.replace(make_changes_df(spark, k2="new"), "batch")
    snapshot.seed(make_changes_df(spark, k3="too late"))
    assert read_as_dict(snapshot) == read_as_dict(snapshot, before="next") == {2: "new"}
    assert read_as_dict(snapshot, before="batch") == {1: "seed"}


def test_compaction_preserves_merges_and_removes_only_own_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "COMPACT_AFTER", 2)
    KeyedTable(spark, str(tmp_path), COLUMNS, ["key"]).seed(
        make_changes_df(spark, k0="seed", k9="kept")
    )
    (seed_version,) = parts(tmp_path)
    table = KeyedTable(spark, str(tmp_path), COLUMNS, ["key"])
    expected = {0: "seed", 9: "kept"}
    for batch_id in range(8):
        previous_state = dict(expected)
        for _ in range(2):
            table.merge(
                make_changes_df(
                    spark,
                    **{
                        f"k{batch_id % 3}": None,
                        f"k{(batch_id + 1) % 3}": str(batch_id),
                    },
                ),
                f"batch-{batch_id}",
            )
        del expected[batch_id % 3]
        expected[(batch_id + 1) % 3] = str(batch_id)
        assert (
            read_as_dict(table),
            read_as_dict(table, before=f"batch-{batch_id}"),
        ) == (expected, previous_state)
    assert seed_version in parts(tmp_path)
    assert len(parts(tmp_path)) < 10


def test_lookup_scan_size_stays_bounded_as_table_grows(
    spark, tmp_path, monkeypatch, settings
):
    monkeypatch.setattr(KeyedTable, "COMPACT_AFTER", 8)
    monkeypatch.setattr(KeyedTable, "BUCKET_BYTES", 8_000)
    settings({"spark.sql.shuffle.partitions": "1"})
    rows_per_batch = 200
    file_counts = []
    scan_bytes = []
    for batch_id in range(100):
        if batch_id % 50 == 0:
            table = KeyedTable(
                spark, str(tmp_path), COLUMNS, ["key"], owner=F.col("key")
            )
        new_keys_df = spark.range(
            batch_id * rows_per_batch, (batch_id + 1) * rows_per_batch, numPartitions=1
        )
        # Each batch replaces one insert with a delete of a key from the first batch.
        changes_df = new_keys_df.selectExpr(
            f"if(id % {rows_per_batch} = 0, {batch_id}, id) AS key",
            "md5(string(id)) AS value",
            f"id % {rows_per_batch} = 0 AS {DELETED}",
        )
        table.merge(changes_df, f"batch-{batch_id}")
        if batch_id % 3 == 0:
            paths = [
                Path(urlparse(uri).path)
                for uri in table.read(of=spark.range(150, 151, 1, 1)).inputFiles()
            ]
            file_counts.append(len(paths))
            scan_bytes.append(sum(path.stat().st_size for path in paths))
    assert max(file_counts) <= KeyedTable.COMPACT_AFTER
    assert max(scan_bytes[-12:]) < 1.5 * max(scan_bytes[:12])
    assert set(read_as_dict(table, of=spark.range(90, 110))) == set(range(100, 110))
    assert table.read().count() == 100 * (rows_per_batch - 1) - 99


def test_compaction_drops_expired_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "COMPACT_AFTER", 1)
    table = KeyedTable(spark, str(tmp_path), COLUMNS, ["key"])
    table.merge(make_changes_df(spark, k1="old", k2="old"))
    table.merge(make_changes_df(spark, k2="new"), expired=F.col("value") == "old")
    assert read_as_dict(table) == {2: "new"}


def test_outdated_versions_from_earlier_runs_are_listed_but_not_removed(
    spark, tmp_path
):
    for run_index in range(8):
        snapshot = Snapshot(spark, str(tmp_path), COLUMNS)
        snapshot.replace(make_changes_df(spark, k1=str(run_index)))
    assert snapshot.outdated() == sorted(parts(tmp_path))[:2]


def test_overwritten_date_partitions_are_removed_on_next_write(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path), {"key": "bigint", "day": "date"}, "day")
    for key in range(3):
        table.replace_days(spark.sql(f"SELECT {key} AS key, DATE '2025-03-01' AS day"))
    assert collect_rows(table.read(), "key") == [(2,)]
    assert len(list(tmp_path.glob("*/day=*"))) == 2 and len(table.outdated()) == 1


def test_scratch_removes_only_its_own_tables(spark):
    def exists(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    external_df = scratch.stored(spark.range(1))
    with scratch.Scratch(spark) as scratch_space:
        first_df = scratch_space.stored(external_df, replacing=external_df)
        second_df = scratch_space.stored(first_df, replacing=first_df)
        assert (exists(external_df), exists(first_df), exists(second_df)) == (
            True,
            False,
            True,
        )
    assert (exists(external_df), exists(second_df)) == (True, False)


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
