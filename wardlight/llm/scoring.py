"""Score a DataFrame with a fitted text model and calibrate the raw scores into probabilities."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple, Protocol, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from wardlight.llm.batches import Batches, Lookup, map_batches, slice_text_batches
from wardlight.llm.corpus import MAX_BROADCAST_ROWS, sanitize_text
from wardlight.scratch import stored

# Lookup for a model pair with no entries.
EMPTY_LOOKUP = Lookup(np.zeros(0, np.int64), np.zeros((0, 2)))

# Bin width is about 1/64 of the score magnitude or of this scale, whichever is larger. Scores within +/-1e6
# need fewer than 3,000 bins.
_SCORE_BIN_SCALE = 1e-3
_BINS_PER_LOG_UNIT = 64
_TOLERANCE = 1e-10


def _apply_scorer(
    df: DataFrame,
    output_col: str,
    input_col: str,
    keep_text: bool,
    scorer: Callable[[DataFrame, str, StructType], DataFrame],
) -> DataFrame:
    """Call `scorer` with the sanitized input, the text column name and the output schema."""
    df = df.drop(output_col).withColumn(
        input_col, F.when(F.isnotnull(input_col), sanitize_text(input_col))
    )
    # Positional aliases let columns with arbitrary names pass through the Python worker.
    aliases = {name: f"column_{index}" for index, name in enumerate(df.columns)}
    aliased_df = df.toDF(*aliases.values())
    text_alias = aliases[input_col] if keep_text else aliases.pop(input_col)
    schema = StructType(
        [
            *aliased_df.select(*aliases.values()).schema,
            StructField("score", DoubleType()),
        ]
    )
    return scorer(aliased_df, text_alias, schema).toDF(*aliases, output_col)


def _score_by_broadcast(
    model: Callable[[pa.Array], np.ndarray],
    rows: DataFrame,
    text: str,
    schema: StructType,
) -> DataFrame:
    broadcast_model = rows.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Batches) -> Iterator[dict]:
        for batch in slice_text_batches(batches, text):
            yield dict(
                zip(batch.column_names, batch.columns),
                score=broadcast_model.value(batch[text].fill_null("")),
            )

    return map_batches(rows, score_batches, schema)


def with_score(
    df: DataFrame,
    output_col: str,
    input_col: str,
    model: Callable[[pa.Array], np.ndarray],
    keep_text: bool = True,
) -> DataFrame:
    """Set `output_col` to the model's score for each text in `input_col`. Broadcasts the model to avoid a shuffle.

    Null text is scored as an empty string and stays null. Invalid UTF-8 becomes replacement characters.
    """
    return _apply_scorer(
        df, output_col, input_col, keep_text, partial(_score_by_broadcast, model)
    )


class ModelPair(Protocol):
    """Language models for two classes, as a dataclass with all state that grows with the corpus in `Lookup` fields."""

    def keys(self, texts: pa.Array) -> np.ndarray:
        """Return every key that `log_ratios` looks up for these texts, across all fields."""

    def log_ratios(self, texts: pa.Array) -> np.ndarray:
        """Return each text's log-likelihood ratio of the positive class to the negative class."""


def make_entry(field: str, key: Column, negative: Column, positive: Column) -> Column:
    """Build a `ModelTable.entries` row as a struct holding both classes' values for one key of a lookup field."""
    values = negative.cast("double").alias("negative"), positive.cast("double").alias(
        "positive"
    )
    return F.struct(
        F.lit(field).alias("field"), key.cast("bigint").alias("key"), *values
    )


def _populate_model(blank: ModelPair, entries: pa.Table) -> ModelPair:
    def build_lookup(field: str) -> Lookup:
        field_entries = entries.filter(pc.equal(entries["field"], field))
        keys, *values = (
            field_entries[name].to_numpy() for name in ("key", "negative", "positive")
        )
        return Lookup.of(keys, np.column_stack(values))

    return replace(
        blank,
        **{
            field: build_lookup(field)
            for field in entries["field"].unique().to_pylist()
        },
    )


def _score_by_join(
    blank: ModelPair, entries: DataFrame, rows: DataFrame, text: str, schema: StructType
) -> DataFrame:
    def assign_chunk_ids(batches: Batches) -> Iterator[dict]:
        for chunk_id, batch in enumerate(
            slice_text_batches(batches, text), TaskContext.get().partitionId() << 32
        ):
            yield dict(
                zip(batch.column_names, batch.columns),
                chunk=np.full(batch.num_rows, chunk_id),
            )

    def extract_keys(batches: Batches) -> Iterator[dict]:
        for batch in slice_text_batches(batches, text):
            for chunk_id in batch["chunk"].unique():
                keys = np.unique(
                    blank.keys(
                        batch[text]
                        .filter(pc.equal(batch["chunk"], chunk_id))
                        .fill_null("")
                    )
                )
                yield {"chunk": pa.repeat(chunk_id, len(keys)), "key": keys}

    def score_chunk(chunk: pa.Table, chunk_entries: pa.Table) -> pa.Table:
        # Deduplicate the entries, since a chunk read in several batches can emit the same key more than once.
        model = _populate_model(
            blank,
            chunk_entries.group_by(
                chunk_entries.column_names, use_threads=False
            ).aggregate([]),
        )
        scores = model.log_ratios(chunk[text].combine_chunks().fill_null(""))
        return chunk.append_column("score", pa.array(scores)).select(schema.names)

    # Materialize the chunk ids so that a retried task finds each row in the chunk its keys were extracted for.
    chunks = stored(
        map_batches(
            rows,
            assign_chunk_ids,
            StructType([*rows.schema, StructField("chunk", LongType())]),
        )
    )
    chunk_keys = map_batches(
        chunks.select("chunk", text), extract_keys, "chunk bigint, key bigint"
    )
    # Force a sort-merge join: Spark sizes the keys by the compressed text and would collect them to broadcast.
    matched_entries = chunk_keys.join(entries.hint("merge"), "key")
    return (
        chunks.groupBy("chunk")
        .cogroup(matched_entries.groupBy("chunk"))
        .applyInArrow(score_chunk, schema.toNullable())
    )


@dataclass(frozen=True)
class ModelTable:
    """A `ModelPair` of any size: the unpopulated `blank` pair and a materialized table with a `make_entry` row per key.

    A model with at most `broadcast_entries` entries (24 bytes each) is broadcast, avoiding a shuffle. A larger one is
    neither pruned nor collected. Instead, the texts are split into chunks of about 2 MB, and each chunk is joined to
    the entries it needs, so task memory scales with chunk size. Both strategies produce the same scores.
    """

    blank: ModelPair
    entries: DataFrame | None = None
    broadcast_entries: int = MAX_BROADCAST_ROWS

    @cached_property
    def whole(self) -> ModelPair | None:
        """The full in-memory model, or None if it is too large to broadcast."""
        if self.entries is None:
            return self.blank
        return (
            _populate_model(self.blank, self.entries.toArrow())
            if self.entries.count() <= self.broadcast_entries
            else None
        )

    def with_log_ratio(
        self, df: DataFrame, output_col: str, input_col: str, keep_text: bool = True
    ) -> DataFrame:
        """Score each text with the pair's ``log_ratios``, with the same column handling as `with_score`."""
        if self.whole is not None:
            return with_score(
                df, output_col, input_col, self.whole.log_ratios, keep_text
            )
        return _apply_scorer(
            df,
            output_col,
            input_col,
            keep_text,
            partial(_score_by_join, self.blank, self.entries),
        )


def _score_bin(score_col: str) -> Column:
    return F.floor(F.asinh(F.col(score_col) / _SCORE_BIN_SCALE) * _BINS_PER_LOG_UNIT)


def logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


class ScoreHistogram(NamedTuple):
    """Positive and negative example counts per fine-grained score bin, in ascending score order."""

    lower_edges: np.ndarray
    positives: np.ndarray
    negatives: np.ndarray

    @classmethod
    def of(
        cls,
        examples: DataFrame,
        score_col: str,
        label_col: str,
        weight: Column | int = 1,
    ) -> Self:
        """Build a histogram of all `examples`, weighted by `weight`. Only bin totals are collected to the driver."""
        counts = (
            F.sum(F.when(in_class, weight).otherwise(0))
            for in_class in (F.col(label_col), ~F.col(label_col))
        )
        bins = examples.groupBy(_score_bin(score_col)).agg(*counts).collect()
        bin_indices, positives, negatives = (
            np.array(sorted(bins), float).reshape(-1, 3).T
        )
        return cls(
            np.sinh(bin_indices / _BINS_PER_LOG_UNIT) * _SCORE_BIN_SCALE,
            positives,
            negatives,
        )

    def cut_for_recall(self, recall: float) -> float:
        """Return the highest bin edge that achieves `recall` as a threshold, or infinity if there are no positives."""
        if not self.positives.any():
            return np.inf
        true_positives = np.cumsum(self.positives[::-1])[::-1]
        return float(self.lower_edges[true_positives >= recall * true_positives[0]][-1])


@dataclass(frozen=True)
class Calibration:
    """Platt scaling (Platt, 1999): a non-decreasing logistic map from score to probability. The default always gives 0."""

    slope: float = 0.0
    intercept: float = -np.inf

    @classmethod
    def fit(cls, histogram: ScoreHistogram) -> Self:
        """Fit by maximum likelihood, or return the default calibration if either class has no examples.

        The 0/1 targets are smoothed with a pseudocount of one, so the slope stays finite for separable classes.
        """
        scores, positives, negatives = histogram
        if not (positives.any() and negatives.any()):
            return cls()
        counts = positives + negatives
        targets = positives * (positives.sum() + 1) / (
            positives.sum() + 2
        ) + negatives / (negatives.sum() + 2)
        design = np.column_stack([scores, np.ones_like(scores)])

        def log_loss(params: np.ndarray) -> float:
            return (
                counts @ np.logaddexp(0, design @ params) - targets @ design @ params
            ) / counts.sum()

        params = intercept_only = np.array(
            [0.0, np.log(targets.sum() / (counts - targets).sum())]
        )
        improvement = np.inf
        while improvement > _TOLERANCE:
            probs = logistic(design @ params)
            hessian = design.T * (counts * probs * (1 - probs)) @ design
            step = np.linalg.pinv(hessian) @ design.T @ (targets - counts * probs)
            while (improvement := log_loss(params) - log_loss(params + step)) < 0:
                step /= 2
            params = params + step
        return cls(*map(float, params if params[0] > 0 else intercept_only))

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        return logistic(self.slope * scores + self.intercept)

    def probability(self, score: Column) -> Column:
        return 1 / (1 + F.exp(-(score * self.slope + self.intercept)))
