"""Infer hidden regimes from vitals: rest, activity, deterioration, and abnormally slow or fast pulse.

Uses a hidden Markov model with Gaussian emissions over ten-second slots, fitted to all patients with Baum-Welch.
Vitals are centred on each patient's mean, so states reflect a patient's condition rather than their baseline.
Variances are tied across states; with per-state variances, the model learns to separate sensors by noise instead.

A sequence is a patient's slots up to the next long gap, and can span weeks. It is processed in one-hour chunks of at
most 360 slots, regardless of the device's data rate. Each hour is first reduced to a transfer matrix. Chaining these
gives each hour its boundary messages, so a per-hour forward-backward pass matches a pass over the full sequence.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.clock import HOUR, period_number, plus_seconds, seconds_between
from wardlight.functions.rules import MAX_OXYGEN, MAX_PULSE
from wardlight.operators.timeline import Timeline
from wardlight.reports.vitals import SLOT_SECONDS, aggregate_slots
from wardlight.scratch import checkpointed

# Pickle this module's functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REGIMES = ("slow_pulse", "rest", "activity", "fast_pulse", "deterioration")
MAX_GAP_SECONDS = 60

_NUM_STATES = len(REGIMES)
_MIN_VARIANCE = 0.25

# Shapes of the Baum-Welch sufficient statistics for two vitals.
_STATISTIC_SHAPES = {
    "starts": (_NUM_STATES,),
    "moves": (_NUM_STATES, _NUM_STATES),
    "visits": (_NUM_STATES, 1),
    "totals": (_NUM_STATES, 2),
    "squares": (_NUM_STATES, 2),
    "likelihood": (),
}


class HiddenMarkovModel(NamedTuple):
    """Initial and transition probabilities, per-state means of (heart rate, oxygen), and tied variances."""

    start: np.ndarray
    moves: np.ndarray
    means: np.ndarray
    variances: np.ndarray


# Initial parameters for training, and the fallback for states that never occur in the data.
PRIOR = HiddenMarkovModel(
    start=np.array([0.02, 0.6, 0.3, 0.02, 0.06]),
    moves=np.full((_NUM_STATES, _NUM_STATES), 0.02) + 0.9 * np.eye(_NUM_STATES),
    means=np.array([[-35.0, 0.0], [-4.0, 0.5], [8.0, 0.5], [50.0, 0.0], [10.0, -7.0]]),
    variances=np.array([50.0, 3.0]),
)


def _emission_likelihoods(
    model: HiddenMarkovModel, vitals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return emission likelihoods scaled by each slot's maximum, and the log of that maximum."""
    squared_z_scores = (vitals[:, None] - model.means) ** 2 / model.variances
    log_emissions = -0.5 * (squared_z_scores + np.log(2 * np.pi * model.variances)).sum(
        2
    )
    log_max = log_emissions.max(1, keepdims=True)
    return np.exp(log_emissions - log_max), log_max


def _indices_by_time_step(start_mask: np.ndarray) -> list[np.ndarray]:
    """Group the row indices of concatenated sequences by time step: all first rows, all second rows, and so on."""
    is_continuation = np.append(~start_mask, False)
    steps = [np.flatnonzero(start_mask)]
    while len(next_indices := steps[-1][is_continuation[steps[-1] + 1]] + 1):
        steps.append(next_indices)
    return steps


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(tuple(range(1, weights.ndim)), keepdims=True)


def _predict_state_probabilities(
    model: HiddenMarkovModel, prev_probs: np.ndarray
) -> np.ndarray:
    """Predict a slot's state probabilities from the previous slot's. All zeros means there is no previous slot."""
    return np.where(
        prev_probs.any(1, keepdims=True), prev_probs @ model.moves, model.start
    )


def forward_backward(
    model: HiddenMarkovModel,
    vitals: np.ndarray,
    start_mask: np.ndarray,
    forward_msgs: np.ndarray | None = None,
    backward_msgs: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run forward-backward over concatenated sequences, vectorised across sequences at each time step.

    For chunks of longer sequences, `forward_msgs` holds the state probabilities of the slot preceding each chunk,
    and `backward_msgs` the relative likelihood of the later observations given each final state.

    Returns each slot's state posteriors, the expected transition counts into these slots, and their log-likelihood.
    """
    emissions, log_max = _emission_likelihoods(model, vitals)
    steps = _indices_by_time_step(start_mask)
    forward_msgs = (
        np.zeros((len(steps[0]), _NUM_STATES)) if forward_msgs is None else forward_msgs
    )

    forward = np.empty_like(emissions)
    backward = np.ones_like(emissions)
    scale = np.empty_like(log_max)
    for step, rows in enumerate(steps):
        joint = (
            forward[rows - 1] @ model.moves
            if step
            else _predict_state_probabilities(model, forward_msgs)
        ) * emissions[rows]
        scale[rows] = joint.sum(1, keepdims=True)
        forward[rows] = joint / scale[rows]
    if backward_msgs is not None:
        end_mask = np.append(start_mask[1:], True)
        backward[end_mask] = backward_msgs / (forward[end_mask] * backward_msgs).sum(
            1, keepdims=True
        )
    transition_counts = np.zeros_like(model.moves)
    for step, rows in reversed(list(enumerate(steps))):
        weighted_backward = emissions[rows] * backward[rows] / scale[rows]
        transition_counts += model.moves * (
            (forward[rows - 1] if step else forward_msgs).T @ weighted_backward
        )
        if step:
            backward[rows - 1] = weighted_backward @ model.moves.T
    return forward * backward, transition_counts, float((np.log(scale) + log_max).sum())


def _unpack_slots(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each slot's row index in `batch`, mean-centred vitals, and whether it starts an hour or follows a gap."""
    hour_idx = batch["slots"].value_parent_indices().to_numpy()
    slots = batch["slots"].flatten()
    seconds = slots.field("second").to_numpy()
    vitals = np.column_stack(
        [
            slots.field(vital).to_numpy() - batch[vital].to_numpy()[hour_idx]
            for vital in ("heart_rate", "oxygen_level")
        ]
    )
    start_mask = np.append(
        True, (np.diff(hour_idx) != 0) | (np.diff(seconds) > MAX_GAP_SECONDS)
    )
    return hour_idx, vitals, start_mask


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix[0].size, matrix.ravel()
    )


def _compute_transfer_matrices(
    model: HiddenMarkovModel, batch: pa.RecordBatch
) -> np.ndarray:
    """Compute the relative joint likelihood of each hour's vitals and final state, given its initial state."""
    hour_idx, vitals, start_mask = _unpack_slots(batch)
    emissions = _emission_likelihoods(model, vitals)[0]
    first_slots, *later_steps = _indices_by_time_step(
        np.diff(hour_idx, prepend=-1) != 0
    )
    transfers = np.eye(_NUM_STATES) * emissions[first_slots, None]
    for slot_idx in later_steps:
        transitions = np.where(
            start_mask[slot_idx, None, None], model.start, model.moves
        )
        transfers[hour_idx[slot_idx]] = _normalise(
            transfers[hour_idx[slot_idx]] @ transitions * emissions[slot_idx, None]
        )
    return transfers


def _compute_boundary_messages(
    model: HiddenMarkovModel, transfers: np.ndarray, start_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the boundary messages that `forward_backward` takes, for concatenated sequences of hours."""
    forward_msgs = np.zeros(transfers.shape[:2])
    backward_msgs = np.ones(transfers.shape[:2])
    steps = _indices_by_time_step(start_mask)[1:]
    for rows in steps:
        forward_msgs[rows] = _normalise(
            np.einsum(
                "hi,hij->hj",
                _predict_state_probabilities(model, forward_msgs[rows - 1]),
                transfers[rows - 1],
            )
        )
    for rows in reversed(steps):
        backward_msgs[rows - 1] = _normalise(
            np.einsum("hij,hj->hi", transfers[rows], backward_msgs[rows])
            @ model.moves.T
        )
    return forward_msgs, backward_msgs


def _with_boundary_messages(
    model: HiddenMarkovModel, hourly_df: DataFrame
) -> DataFrame:
    """Add the forward (``before``) and backward (``after``) messages to each hour.

    Only the transfer matrices are collected per patient, not the slots.
    """

    def compute_transfers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = batch.select(["patient_id", "first", "last"])
            yield bounds.append_column(
                "transfer", _to_list_array(_compute_transfer_matrices(model, batch))
            )

    def propagate_messages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            patient_idx = batch["hours"].value_parent_indices().to_numpy()
            first, last, transfers = batch["hours"].flatten().flatten()
            follows_gap = first.to_numpy()[1:] - last.to_numpy()[:-1] > MAX_GAP_SECONDS
            matrices = (
                transfers.flatten().to_numpy().reshape(-1, _NUM_STATES, _NUM_STATES)
            )
            messages = _compute_boundary_messages(
                model,
                matrices,
                np.append(True, (np.diff(patient_idx) != 0) | follows_gap),
            )
            columns = [
                batch["patient_id"].take(patient_idx),
                first,
                *map(_to_list_array, messages),
            ]
            yield pa.record_batch(columns, ["patient_id", "first", "before", "after"])

    hourly_df = hourly_df.selectExpr(
        "*", "slots[0].second AS first", "element_at(slots, -1).second AS last"
    )
    messages_df = (
        hourly_df.filter(
            f"pmod(first, {HOUR}) < {MAX_GAP_SECONDS} OR pmod(last, {HOUR}) >= {HOUR - MAX_GAP_SECONDS}"
        )
        .mapInArrow(
            compute_transfers,
            "patient_id bigint, first bigint, last bigint, transfer array<double>",
        )
        .groupBy("patient_id")
        .agg(F.expr("sort_array(collect_list(struct(first, last, transfer))) AS hours"))
        .mapInArrow(
            propagate_messages,
            "patient_id bigint, first bigint, before array<double>, after array<double>",
        )
    )
    return hourly_df.join(messages_df, ["patient_id", "first"], "left").withColumns(
        {
            "before": F.coalesce("before", F.lit([0.0] * _NUM_STATES)),
            "after": F.coalesce("after", F.lit([1.0] * _NUM_STATES)),
        }
    )


class _SmoothingResult(NamedTuple):
    """Per-slot hour index, vitals, sequence-start flag and posteriors; total transition counts and log-likelihood."""

    rows: np.ndarray
    vitals: np.ndarray
    starts: np.ndarray
    states: np.ndarray
    moves: np.ndarray
    likelihood: float


def _smooth_hours(model: HiddenMarkovModel, batch: pa.RecordBatch) -> _SmoothingResult:
    hour_idx, vitals, start_mask = _unpack_slots(batch)
    forward_msgs = np.zeros((start_mask.sum(), _NUM_STATES))
    backward_msgs = np.ones((start_mask.sum(), _NUM_STATES))
    forward_msgs[np.diff(hour_idx[start_mask], prepend=-1) != 0] = (
        batch["before"].flatten().to_numpy().reshape(-1, _NUM_STATES)
    )
    backward_msgs[np.diff(hour_idx[start_mask], append=-1) != 0] = (
        batch["after"].flatten().to_numpy().reshape(-1, _NUM_STATES)
    )
    is_sequence_start = start_mask.copy()
    is_sequence_start[start_mask] = ~forward_msgs.any(1)
    return _SmoothingResult(
        hour_idx,
        vitals,
        is_sequence_start,
        *forward_backward(model, vitals, start_mask, forward_msgs, backward_msgs),
    )


def group_by_patient_hour(readings: DataFrame) -> DataFrame:
    """Collect ``slots`` per patient and hour, with the patient's overall mean vitals. Excludes sensor error codes."""
    slot = F.struct(
        F.unix_seconds("slot_start").alias("second"), "heart_rate", "oxygen_level"
    )
    hourly_df = checkpointed(
        aggregate_slots(
            readings.filter(
                f"heart_rate <= {MAX_PULSE} AND oxygen_level <= {MAX_OXYGEN}"
            )
        )
        .groupBy("patient_id", period_number("slot_start", HOUR).alias("hour"))
        .agg(
            F.sort_array(F.collect_list(slot)).alias("slots"),
            F.sum("heart_rate").alias("heart_rate"),
            F.sum("oxygen_level").alias("oxygen_level"),
        )
    )
    patient_means = hourly_df.groupBy("patient_id").agg(
        *(
            F.expr(f"sum({vital}) / sum(size(slots)) AS {vital}")
            for vital in ("heart_rate", "oxygen_level")
        )
    )
    return checkpointed(
        hourly_df.select("patient_id", "slots").join(patient_means, "patient_id")
    )


def expectation_step(
    model: HiddenMarkovModel, hourly_df: DataFrame
) -> dict[str, np.ndarray]:
    """Compute the expected sufficient statistics (`_STATISTIC_SHAPES`) under `model`, summed over all sequences."""

    def compute_batch_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (
                _,
                vitals,
                is_sequence_start,
                posteriors,
                transition_counts,
                log_likelihood,
            ) = _smooth_hours(model, batch)
            statistics = {
                "starts": posteriors[is_sequence_start].sum(0),
                "moves": transition_counts,
                "visits": posteriors.sum(0),
                "totals": posteriors.T @ vitals,
                "squares": posteriors.T @ vitals**2,
                "likelihood": log_likelihood,
            }
            yield pa.record_batch(
                {
                    "name": list(statistics),
                    "cells": list(map(np.ravel, statistics.values())),
                }
            )

    partial_sums = _with_boundary_messages(model, hourly_df).mapInArrow(
        compute_batch_statistics, "name string, cells array<double>"
    )
    cells = partial_sums.select("name", F.posexplode("cells"))
    sums = {name: np.zeros(shape) for name, shape in _STATISTIC_SHAPES.items()}
    for name, position, value in cells.groupBy("name", "pos").sum("col").collect():
        sums[name].flat[position] = value
    return sums


def _maximisation_step(stats: dict[str, np.ndarray]) -> HiddenMarkovModel:
    """Re-estimate the model from sufficient statistics. The prior adds one pseudo-observation to each estimate."""
    start_counts = stats["starts"] + PRIOR.start
    transition_counts = stats["moves"] + PRIOR.moves
    state_counts = stats["visits"] + 1
    means = (stats["totals"] + PRIOR.means) / state_counts
    variances = (
        stats["squares"] + PRIOR.variances + PRIOR.means**2 - state_counts * means**2
    ).sum(0) / state_counts.sum()
    return HiddenMarkovModel(
        start_counts / start_counts.sum(),
        transition_counts / transition_counts.sum(1, keepdims=True),
        means,
        variances.clip(_MIN_VARIANCE),
    )


def fit_hmm(hourly_df: DataFrame, tolerance: float = 2e-3) -> HiddenMarkovModel:
    """Fit the model to the output of `group_by_patient_hour`.

    States are ordered to match `REGIMES`: by ascending heart rate, with the lowest-oxygen state last. Iterates until
    the log-likelihood per slot improves by no more than `tolerance`; there is no iteration limit.
    """
    model, log_likelihood, improvement = PRIOR, -np.inf, np.inf
    while improvement > tolerance:
        stats = expectation_step(model, hourly_df)
        model = _maximisation_step(stats)
        prev_log_likelihood = log_likelihood
        log_likelihood = stats["likelihood"] / max(stats["visits"].sum(), 1)
        improvement = log_likelihood - prev_log_likelihood
    lowest_oxygen_state = model.means[:, 1].argmin()
    order = [
        *(
            state
            for state in model.means[:, 0].argsort()
            if state != lowest_oxygen_state
        ),
        lowest_oxygen_state,
    ]
    return HiddenMarkovModel(
        model.start[order],
        model.moves[order][:, order],
        model.means[order],
        model.variances,
    )


def segment_timelines(hourly_df: DataFrame, model: HiddenMarkovModel) -> DataFrame:
    """Split each patient's timeline into segments with the same most likely regime, and compute their mean vitals."""

    def label_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hour_idx, _, _, posteriors, _, _ = _smooth_hours(model, batch)
            columns = [
                batch["patient_id"].take(hour_idx),
                batch["slots"].flatten(),
                posteriors.argmax(1),
                posteriors.max(1),
            ]
            yield pa.record_batch(
                columns, ["patient_id", "slot", "state", "confidence"]
            )

    slot_type = "struct<second: bigint, heart_rate: double, oxygen_level: double>"
    schema = f"patient_id bigint, slot {slot_type}, state bigint, confidence double"
    labelled_df = _with_boundary_messages(model, hourly_df).mapInArrow(
        label_slots, schema
    )
    segments = Timeline(("patient_id",), "at").runs(
        labelled_df.selectExpr(
            "patient_id",
            "timestamp_seconds(slot.second) AS at",
            "slot.*",
            "state",
            "confidence",
        ),
        ["state"],
        lambda prev, curr: (curr.state == prev.state)
        & (seconds_between(prev.at, curr.at) <= MAX_GAP_SECONDS),
        {
            name: (F.sum, F.col(name))
            for name in ("heart_rate", "oxygen_level", "confidence")
        },
    )
    return segments.select(
        "patient_id",
        F.col("first.at").alias("started_at"),
        plus_seconds("last.at", SLOT_SECONDS).alias("ended_at"),
        F.lit(list(REGIMES))[F.col("first.state")].alias("regime"),
        F.col("length").alias("windows"),
        F.expr("heart_rate / length AS avg_heart_rate"),
        F.expr("oxygen_level / length AS avg_oxygen"),
        F.expr("confidence / length AS confidence"),
    )
