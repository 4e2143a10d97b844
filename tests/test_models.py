"""Evaluate the models on held-out data against naive baselines."""

import random
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    connect_duckdb,
    make_df,
    with_seq,
    make_reading,
    collect_rows,
)
from wardlight.models import forecasts, regimes, risks
from wardlight.plans import models, models_sql
from wardlight.sources.tables import read_table


@pytest.fixture(scope="module")
def data_dir(data_root):
    """Use the largest dataset, the only one with enough falls and escalations to evaluate a model."""
    return str(data_root / "sf0.1")


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def check_and_attach_baseline(result_df, data_dir, sql, output_col):
    """Check all columns except `output_col` against `sql` and return the result joined to its ``naive`` baseline."""
    conn = connect_duckdb(data_dir)
    assert_matches_sql(
        result_df.drop(output_col), conn, f"SELECT * EXCLUDE (naive) FROM ({sql})"
    )
    conn.register("result", result_df.toArrow())
    join_keys = ", ".join(
        name
        for name in ("alert_id", "patient_id", "window_start")
        if name in result_df.columns
    )
    predictions = conn.sql(
        f"SELECT result.*, naive FROM result JOIN ({sql}) USING ({join_keys})"
    ).df()
    assert np.isfinite(predictions[output_col]).all()
    return predictions


@pytest.mark.parametrize(
    ("query", "sql", "output"),
    [
        (models.low_oxygen_early_warning, models_sql.LOW_OXYGEN_EXAMPLES, "score"),
        (models.escalation_model, models_sql.ESCALATION_EXAMPLES, "score"),
        (models.fall_risk_model, models_sql.FALL_EXAMPLES, "score"),
        (models.heart_rate_forecast, models_sql.HEART_RATE_EXAMPLES, "forecast"),
    ],
    ids=["low oxygen", "escalation", "fall", "heart rate"],
)
def test_examples_match_reference_sql_on_edge_cases(
    spark, awkward_dir, query, sql, output
):
    assert (
        len(
            check_and_attach_baseline(
                query(spark, awkward_dir), awkward_dir, sql, output
            )
        )
        > 0
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (models.low_oxygen_early_warning, models_sql.LOW_OXYGEN_EXAMPLES),
        (models.escalation_model, models_sql.ESCALATION_EXAMPLES),
    ],
    ids=["low oxygen", "escalation"],
)
def test_risk_model_beats_oxygen_only_baseline(spark, data_dir, query, sql):
    predictions = check_and_attach_baseline(
        query(spark, data_dir), data_dir, sql, "score"
    )
    holdout = predictions[predictions.is_test]
    train_base_rate = predictions[~predictions.is_test].label.mean()
    assert area_under_roc(holdout.label, holdout.score) > area_under_roc(
        holdout.label, holdout.naive
    )
    assert ((holdout.score - holdout.label) ** 2).mean() < (
        (train_base_rate - holdout.label) ** 2
    ).mean()


def test_fall_risk_is_calibrated_and_comparable_to_recent_falls_baseline(
    spark, data_dir
):
    predictions = check_and_attach_baseline(
        models.fall_risk_model(spark, data_dir),
        data_dir,
        models_sql.FALL_EXAMPLES,
        "score",
    )
    assert (
        area_under_roc(predictions.label, predictions.score)
        > area_under_roc(predictions.label, predictions.naive) - 0.02
    )
    assert 0.5 < predictions.score.mean() / predictions.label.mean() < 2


def test_forecast_beats_persistence_baseline(spark, data_dir):
    result_df = models.heart_rate_forecast(spark, data_dir)
    holdout = check_and_attach_baseline(
        result_df, data_dir, models_sql.HEART_RATE_EXAMPLES, "forecast"
    ).query("is_test")
    assert ((holdout.forecast - holdout.actual) ** 2).mean() < (
        (holdout.naive - holdout.actual) ** 2
    ).mean()


@pytest.mark.parametrize(
    "model", [forecasts.predict_low_oxygen, forecasts.forecast_heart_rate]
)
def test_future_readings_do_not_leak_into_predictions(
    spark, data_root, tmp_path, model
):
    readings_df = read_table(spark, str(data_root / "sf0.01"), "telemetry")
    cutoff = "TIMESTAMP '2025-02-26 12:00:00Z'"
    perturbed_df = readings_df
    for vital in ("heart_rate", "oxygen_level"):
        perturbed_df = perturbed_df.withColumn(
            vital, F.expr(f"if(event_time >= {cutoff} AND {vital} > 0, 80, {vital})")
        )
    before, after = (
        model(df, f"{tmp_path}/{i}")
        .where(f"window_start < {cutoff}")
        .orderBy("patient_id", "window_start")
        .toArrow()
        for i, df in enumerate([readings_df, perturbed_df])
    )
    np.testing.assert_allclose(before.columns[-1], after.columns[-1], atol=1e-6)


def test_fall_risk_has_no_leakage_from_target_week(spark, data_root, tmp_path):
    alerts_df, registry_df = (
        read_table(spark, str(data_root / "sf0.01"), name)
        for name in ("alerts", "registry")
    )
    in_target_week = "detected_at >= TIMESTAMP '2025-01-27 00:00:00Z'"
    perturbed_df = alerts_df.withColumn(
        "rule", F.expr(f"if({in_target_week}, 'FALL_DETECTED', rule)")
    )
    before, after = (
        collect_rows(
            risks.predict_fall_risk(df, registry_df, f"{tmp_path}/{i}"),
            "patient_id",
            F.round("score", 6),
        )
        for i, df in enumerate([alerts_df, perturbed_df])
    )
    assert_same_rows(before, after)


def test_patient_clusters_are_compact_and_deterministic(spark, data_dir):
    result_df = models.patient_vital_groups(spark, data_dir)
    conn = connect_duckdb(data_dir)
    features_sql = f"SELECT * EXCLUDE (point) FROM ({models_sql.PATIENT_PROFILES})"
    assert_matches_sql(result_df.drop("group_id"), conn, features_sql)
    assert_same_rows(
        collect_rows(result_df),
        collect_rows(models.patient_vital_groups(spark, data_dir)),
    )

    profiles = (
        conn.sql(models_sql.PATIENT_PROFILES)
        .df()
        .merge(result_df.select("patient_id", "group_id").toPandas())
    )
    features = np.stack(profiles.point)
    cluster_labels = profiles.group_id.to_numpy()

    def squared_distances(labels):
        centroids = np.stack(
            [features[labels == cluster].mean(0) for cluster in range(4)]
        )
        return ((features[:, None] - centroids) ** 2).sum(2)

    quartile_labels = pd.qcut(profiles.avg_heart_rate, 4, labels=False).to_numpy()
    assert set(cluster_labels) == {0, 1, 2, 3}
    assert (squared_distances(cluster_labels).argmin(1) == cluster_labels).mean() > 0.95
    assert (
        cluster_labels.choose(squared_distances(cluster_labels).T).sum()
        < quartile_labels.choose(squared_distances(quartile_labels).T).sum()
    )


def test_forward_backward_matches_brute_force_enumeration():
    model = regimes.PRIOR
    vitals = np.random.default_rng(0).normal(0, [10, 3], (7, 2))
    emissions = np.exp(
        -((vitals[:, None] - model.means) ** 2) / (2 * model.variances)
    ).prod(2)
    emissions /= np.sqrt(2 * np.pi * model.variances).prod()
    posteriors = np.zeros_like(emissions)
    transition_counts = np.zeros_like(model.moves)
    log_likelihood = 0.0
    for indices in ([0, 1, 2, 3], [4], [5, 6]):
        paths = [
            np.array(path)
            for path in product(range(len(regimes.REGIMES)), repeat=len(indices))
        ]
        weights = [
            model.start[path[0]]
            * model.moves[path[:-1], path[1:]].prod()
            * emissions[indices, path].prod()
            for path in paths
        ]
        log_likelihood += np.log(sum(weights))
        for path, weight in zip(paths, weights):
            posteriors[indices, path] += weight / sum(weights)
            np.add.at(transition_counts, (path[:-1], path[1:]), weight / sum(weights))
    smoothed = regimes.forward_backward(model, vitals, np.isin(np.arange(7), [0, 4, 5]))
    for actual, expected in zip(
        smoothed, (posteriors, transition_counts, log_likelihood)
    ):
        np.testing.assert_allclose(actual, expected)


def test_regimes_from_hourly_chunks_match_single_pass(spark):
    # Noisy vitals between two states make each window's posterior depend on its neighbours. One gap is within an
    # hour, one spans an hour boundary, and one spans another boundary but is just too short to split the sequence.
    gaps = [(4000, 4100), (7150, 7230), (10770, 10830)]
    seconds = np.array(
        [
            second
            for second in range(0, 5 * 3600, 10)
            if not any(start < second < end for start, end in gaps)
        ]
    )
    vitals = (
        np.random.default_rng(0)
        .normal([75, 95], [7, 2], (len(seconds), 2))
        .round()
        .clip(max=[220, 100])
    )
    readings = with_seq(
        make_reading(int(second), heart_rate=int(heart_rate), oxygen_level=int(oxygen))
        for second, (heart_rate, oxygen) in zip(seconds, vitals)
    )
    is_sequence_start = np.diff(seconds, prepend=-100) > regimes.MAX_GAP_SECONDS
    posteriors, transition_counts, log_likelihood = regimes.forward_backward(
        regimes.PRIOR, vitals - vitals.mean(0), is_sequence_start
    )

    patient_hours = regimes.group_by_patient_hour(make_df(spark, "telemetry", readings))
    stats = regimes.expectation_step(regimes.PRIOR, patient_hours)
    np.testing.assert_allclose(stats["moves"], transition_counts, atol=1e-9)
    np.testing.assert_allclose(
        stats["starts"], posteriors[is_sequence_start].sum(0), atol=1e-9
    )
    np.testing.assert_allclose(stats["likelihood"], log_likelihood)
    segments = collect_rows(
        regimes.segment_timelines(patient_hours, regimes.PRIOR).orderBy("started_at"),
        "regime",
        "windows",
    )
    assert [
        regime for regime, window_count in segments for _ in range(window_count)
    ] == [regimes.REGIMES[i] for i in posteriors.argmax(1)]


def test_hmm_recovers_regimes_from_synthetic_data(spark):
    rng = random.Random(0)
    mean_offsets = {"rest": (0, 0), "activity": (25, 0), "deterioration": (12, -9)}
    ground_truth, readings = {}, []
    for patient_id in range(12):
        resting_heart_rate = rng.randint(58, 85)
        regime_sequence = rng.sample(
            ["rest"] * 5 + ["activity"] * 2 + ["deterioration"], 8
        )
        for window in range(-80, 80):
            regime = ground_truth[patient_id, window] = regime_sequence[
                (window + 80) // 20
            ]
            vitals = {
                "heart_rate": round(
                    rng.gauss(resting_heart_rate + mean_offsets[regime][0], 4)
                ),
                "oxygen_level": round(rng.gauss(96 + mean_offsets[regime][1], 1)),
            }
            readings.append(make_reading(window * 10, patient_id, **vitals))
    patient_hours = regimes.group_by_patient_hour(
        make_df(
            spark,
            "telemetry",
            with_seq([*readings, make_reading(0, 0, heart_rate=255)]),
        )
    )
    segments = collect_rows(
        regimes.segment_timelines(patient_hours, regimes.fit_hmm(patient_hours)),
        "patient_id",
        "started_at",
        "ended_at",
        "regime",
    )
    predictions = [
        ((patient_id, window), regime)
        for patient_id, *bounds, regime in segments
        for window in range(
            *(int((bound - at(0)).total_seconds()) // 10 for bound in bounds)
        )
    ]
    assert sorted(key for key, _ in predictions) == sorted(ground_truth)
    assert np.mean([ground_truth[key] == regime for key, regime in predictions]) > 0.97


def test_regimes_agree_with_movement_status_and_vital_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    conn = connect_duckdb(data_dir)
    conn.register("segments", models.vitals_regimes(spark, data_dir).toArrow())
    sql = """
        SELECT regime, avg((movement_status = 'Walking')::INT) AS walking, median(heart_rate) AS pulse,
            median(oxygen_level) AS oxygen
        FROM segments JOIN telemetry USING (patient_id) WHERE event_time >= started_at AND event_time < ended_at
        GROUP BY regime"""
    regime_stats = conn.sql(sql).df().set_index("regime")
    assert regime_stats.walking["activity"] > 2 * regime_stats.walking["rest"]
    assert (
        regime_stats.pulse["slow_pulse"] < 50 and regime_stats.pulse["fast_pulse"] > 120
    )
    assert regime_stats.oxygen["deterioration"] < 90 < regime_stats.oxygen["rest"]
