"""Sketches and samples stay within their documented error bounds."""

from collections import defaultdict
from datetime import timedelta
from itertools import groupby

from pyspark.sql import functions as F

from tests.support import assert_same_rows, connect_duckdb, collect_rows
from wardlight.plans import alert_reports, boards_sql, reading_reports
from wardlight.plans.shared_sql import (
    SENSOR_CONTACT_READINGS,
    utc_date,
    documents,
    parse_timestamp,
)
from wardlight.reports import history
from wardlight.sources.tables import read_table


def assert_near_rank(estimate, sorted_values, quantile, relative_error):
    ranks = [rank for rank, value in enumerate(sorted_values, 1) if value == estimate]
    assert any(
        abs(rank - quantile * len(sorted_values))
        <= relative_error * len(sorted_values) + 1
        for rank in ranks
    )


def test_vitals_quantiles_within_error_bound(spark, data_dir):
    sql = f"SELECT patient_id, {utc_date('event_time')}, list(heart_rate), list(oxygen_level) FROM {SENSOR_CONTACT_READINGS} GROUP BY ALL"
    groups = sorted(connect_duckdb(data_dir).sql(sql).fetchall())
    estimates = sorted(
        collect_rows(reading_reports.approx_vitals_quantiles(spark, data_dir))
    )
    for row, (*key, heart_rates, oxygen_levels) in zip(estimates, groups, strict=True):
        assert row[:3] == (*key, len(heart_rates))
        for estimate, values, quantile in zip(
            row[3:],
            [heart_rates] * 3 + [oxygen_levels] * 2,
            [0.05, 0.5, 0.95, 0.05, 0.5],
        ):
            assert_near_rank(estimate, sorted(values), quantile, 0.01)


def test_delivery_latency_quantiles_within_error_bound(spark, data_dir):
    sql = f"""
        SELECT {boards_sql.STATION_MODE}, {utc_date("ingest_ts")}, list(latency ORDER BY latency) FROM (
            SELECT *, epoch_us(ingest_ts) - epoch_us({parse_timestamp("f['detected_at'].text")}) AS latency
            FROM {documents("station_messages", "raw_payload")}
        ) WHERE latency IS NOT NULL GROUP BY ALL"""
    groups = sorted(connect_duckdb(data_dir).sql(sql).fetchall())
    estimates = sorted(
        collect_rows(alert_reports.approx_delivery_latency(spark, data_dir))
    )
    for row, (*key, latencies) in zip(estimates, groups, strict=True):
        assert row[:4] == (*key, len(latencies), latencies[-1])
        for estimate, quantile in zip(row[4:], [0.5, 0.95, 0.99]):
            assert_near_rank(estimate, latencies, quantile, 0.005)


def test_alerted_patient_counts_within_error_bound(spark, data_dir):
    patients = defaultdict(set)
    sql = f"SELECT rule, {utc_date('detected_at')}, patient_id FROM alerts"
    for rule, date, patient_id in connect_duckdb(data_dir).sql(sql).fetchall():
        patients[rule, date].add(patient_id)
    estimates = collect_rows(alert_reports.approx_alerted_patients(spark, data_dir))
    assert sorted(row[:2] for row in estimates) == sorted(patients)
    for rule, date, *counts in estimates:
        for estimate, days in zip(counts, (1, 7)):
            exact_count = len(
                set().union(
                    *(
                        patients[rule, date - timedelta(offset)]
                        for offset in range(days)
                    )
                )
            )
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_review_sample_fills_each_stratum_and_ignores_row_order(spark, data_dir):
    sql = "SELECT rule, severity, list((alert_id, patient_id)) FROM alert_history WHERE NOT parse_error GROUP BY ALL"
    strata = {
        (rule, severity): set(members)
        for rule, severity, members in connect_duckdb(data_dir).sql(sql).fetchall()
    }
    sample = sorted(collect_rows(alert_reports.alert_review_sample(spark, data_dir)))
    sample_by_stratum = {
        stratum: list(rows) for stratum, rows in groupby(sample, lambda row: row[:2])
    }
    assert sample_by_stratum.keys() == strata.keys()
    for stratum, rows in sample_by_stratum.items():
        stratum_size, sample_size = len(strata[stratum]), min(len(strata[stratum]), 20)
        assert [row[2:5] for row in rows] == [
            (rank, stratum_size, stratum_size / sample_size)
            for rank in range(1, sample_size + 1)
        ]
        assert len({row[5:] for row in rows} & strata[stratum]) == sample_size

    reordered_df = (
        read_table(spark, data_dir, "alert_history")
        .repartition(5)
        .sortWithinPartitions(F.desc("message"))
    )
    assert_same_rows(
        collect_rows(history.stratified_review_sample(reordered_df)), sample
    )


def test_review_sample_is_uniform_within_strata(spark):
    history_df = spark.range(50_000).selectExpr(
        "concat('alert-', id) AS alert_id",
        "id % 100 AS patient_id",
        "id div 100 AS rule",
        "'' AS severity",
        "false AS parse_error",
    )
    decile_counts_df = (
        history.stratified_review_sample(history_df)
        .groupBy(F.expr("patient_id div 10"))
        .count()
    )
    assert all(
        880 < count < 1120 for (count,) in collect_rows(decile_counts_df, "count")
    )
