"""Skew-resistant ordered operations per key that never send all of a key's rows to one task.

A window partitioned by patient sends a bedside monitor's entire history to a single task. Here each key's rows
are split into consecutive slices. Windows run within a slice, and only one or two rows per slice are shuffled
by key alone, to propagate results across slice boundaries. Results do not depend on where the boundaries fall.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardlight.functions.clock import period_number
from wardlight.operators.ranges import RangePartitioner
from wardlight.scratch import checkpointed

SLICE = "_slice"
SLICE_SECONDS_SETTING = "spark.wardlight.timeline.sliceSeconds"
DEFAULT_SLICE_SECONDS = 600

# An aggregate function that can merge its own partial results (F.sum, F.min or F.max), and its input column.
Measure = tuple[Callable[[Column | str], Column], Column]


def _slice_unless_boundary(is_boundary: Column) -> Column:
    """Return the slice ID for a second pass. Boundary rows get null, which makes them adjacent across slices."""
    return F.when(~is_boundary, F.col(SLICE))


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class Timeline:
    """Window operations over each key's rows, ordered by `time`, then `ties`. Remaining ties are unordered.

    By default, slices are time buckets of ``spark.wardlight.timeline.sliceSeconds``, which adds no cost and suits
    timestamps that keep advancing. A stuck clock could put any number of rows in one bucket; for that case,
    `balanced` slices by row count instead, at the cost of an extra shuffle. Setting the duration to 0 does so
    for all timelines. `cut_for` precomputes these boundaries as `cuts`, which avoids the extra shuffle.
    """

    keys: tuple[str, ...]
    time: str
    ties: tuple[str, ...] = ()
    balanced: bool = False
    cuts: RangePartitioner | None = None

    @property
    def order(self) -> tuple[str, ...]:
        return (self.time, *self.ties)

    def _slice_seconds(self, df: DataFrame) -> int:
        """Return the slice duration in seconds, or 0 when slicing by row count."""
        return (
            0
            if self.balanced
            else int(
                df.sparkSession.conf.get(
                    SLICE_SECONDS_SETTING, str(DEFAULT_SLICE_SECONDS)
                )
            )
        )

    def cut_for(self, df: DataFrame, row_count: int, min_slices: int = 1) -> Self:
        """Return a copy with precomputed slice boundaries that split the `row_count` rows of `df` evenly.

        Reads the key and sort columns. Creates one slice per shuffle partition, and at least `min_slices`.
        """
        sort_key = F.struct(
            *self.keys, F.unix_micros(self.time).alias(self.time), *self.ties
        )
        return replace(
            self,
            cuts=RangePartitioner.of(
                df, row_count, sort_key, max(_shuffle_partitions(df), min_slices)
            ),
        )

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add a `SLICE` column that is non-decreasing in each key's sort order.

        Unless precomputed, row-count boundaries are consistent across branches of a plan only after a checkpoint.
        """
        if self.cuts is not None:
            return self.cuts.partitioned(df, SLICE)
        if seconds := self._slice_seconds(df):
            return df.withColumn(SLICE, period_number(self.time, seconds))
        num_partitions = _shuffle_partitions(df)
        partitioned = df.repartitionByRange(
            num_partitions, *self.keys, *self.order
        ).withColumn(SLICE, F.spark_partition_id())
        # Keep one range per task; hash partitioning would co-locate several slices of a hot key.
        return partitioned.repartitionById(num_partitions, SLICE)

    def within_slice(self) -> WindowSpec:
        """Return an ordered window partitioned by key and slice, for the output of `sliced`."""
        return Window.partitionBy(*self.keys, SLICE).orderBy(*self.order)

    def across_slices(self) -> WindowSpec:
        """Return a per-key window ordered by slice, for a table with one row per key and slice."""
        return Window.partitionBy(*self.keys).orderBy(SLICE)

    def with_previous(
        self,
        df: DataFrame,
        columns: Sequence[str],
        keep: Column,
        include_slice: bool = False,
    ) -> DataFrame:
        """Return rows matching `keep`, with the preceding row's sort columns and `columns` in struct ``previous``.

        ``previous`` is null on a key's first row, and `keep` may reference it. Rows that fail `keep` are dropped
        before the second shuffle, except the first and last of each slice. `include_slice` retains `SLICE`.
        """
        window = self.within_slice()
        previous_row = F.lag(F.struct(*self.order, *columns)).over(window)
        is_boundary = previous_row.isNull() | F.lead(F.lit(True)).over(window).isNull()
        boundary_flag = F.col("_edge")
        result = (
            self.sliced(df)
            .withColumns(
                {
                    "previous": previous_row,
                    "_edge": is_boundary,
                    "_own_slice": F.col(SLICE),
                }
            )
            .filter(boundary_flag | keep)
            .withColumn(SLICE, _slice_unless_boundary(boundary_flag))
            .withColumn("previous", F.coalesce("previous", previous_row))
            .filter(keep)
            .drop(SLICE, "_edge")
        )
        return (
            result.withColumnRenamed("_own_slice", SLICE)
            if include_slice
            else result.drop("_own_slice")
        )

    def running(
        self,
        df: DataFrame,
        so_far: Mapping[str, Measure] | None = None,
        to_come: Mapping[str, Measure] | None = None,
    ) -> DataFrame:
        """Add cumulative aggregates per key over preceding rows (`so_far`) and following rows (`to_come`).

        Both include the current row. Reads `df` twice: the totals of the other slices are added to each slice as
        one extra row, which has a null timestamp and sorts first. An existing `SLICE` column is reused.
        """
        so_far, to_come = so_far or {}, to_come or {}
        measures = {**so_far, **to_come}

        def build_cumulative_columns(
            window: WindowSpec, order_by: Sequence[str], frame_end: int
        ) -> dict[str, Column]:
            columns = {}
            for frame_measures, direction in (
                (so_far, F.asc_nulls_first),
                (to_come, F.desc_nulls_first),
            ):
                frame = window.orderBy(*map(direction, order_by)).rowsBetween(
                    Window.unboundedPreceding, frame_end
                )
                columns |= {
                    name: agg_func(name).over(frame)
                    for name, (agg_func, _) in frame_measures.items()
                }
            return columns

        if SLICE not in df.columns:
            df = (
                self.sliced(df)
                if self._slice_seconds(df)
                else checkpointed(self.sliced(df))
            )
        measure_inputs = df.withColumns(
            {name: value for name, (_, value) in measures.items()}
        )
        other_slice_totals = (
            measure_inputs.groupBy(*self.keys, SLICE)
            .agg(
                *(
                    agg_func(name).alias(name)
                    for name, (agg_func, _) in measures.items()
                )
            )
            .withColumns(
                build_cumulative_columns(Window.partitionBy(*self.keys), [SLICE], -1)
            )
        )
        return (
            measure_inputs.unionByName(other_slice_totals, allowMissingColumns=True)
            .withColumns(
                build_cumulative_columns(
                    Window.partitionBy(*self.keys, SLICE), self.order, Window.currentRow
                )
            )
            .filter(F.col(self.time).isNotNull())
            .drop(SLICE)
        )

    def runs(
        self,
        df: DataFrame,
        columns: Sequence[str],
        is_same_run: Callable[[Column, Column], Column],
        measures: Mapping[str, Measure] | None = None,
        keep: Column | None = None,
    ) -> DataFrame:
        """Return one row per maximal run of consecutive rows where ``is_same_run(previous, current)`` is true.

        This is a gaps-and-islands aggregation. The result has the keys, ``length``, the `measures`, and three
        structs of the sort columns and `columns`: ``first``, ``last`` and ``next`` (the row after the run, or
        null). `keep` filters the result, and is applied before the second shuffle to runs not on a slice boundary.
        """
        measures = {"length": (F.sum, F.lit(1)), **(measures or {})}
        keep = F.lit(True) if keep is None else keep
        window = self.within_slice()
        neighbours = {
            "_before": F.lag("last").over(window),
            "next": F.coalesce("next", F.lead("first").over(window)),
        }
        continues_previous = is_same_run(F.col("_before"), F.col("first"))
        agg_exprs = [
            F.expr("min(first) AS first"),
            F.expr("max(last) AS last"),
            F.expr("max_by(next, last) AS next"),
            F.expr("bool_or(_before IS NULL) AS _leads_slice"),
            *(agg_func(name).alias(name) for name, (agg_func, _) in measures.items()),
        ]

        def merge_runs(runs_df: DataFrame, merge_condition: Column) -> DataFrame:
            run_id = F.count_if(~merge_condition.eqNullSafe(True)).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            )
            return (
                runs_df.withColumn("_run", run_id)
                .groupBy(*self.keys, SLICE, "_run")
                .agg(*agg_exprs)
            )

        # First pass: treat each row as a partial run. Complete single-row runs can be filtered by `keep` early.
        row = F.struct(*self.order, *columns)
        may_extend = (
            continues_previous
            | is_same_run(F.col("last"), F.col("next"))
            | F.expr("_before IS NULL OR next IS NULL")
        )
        single_row_runs = (
            self.sliced(df)
            .withColumns({"first": row, "last": row, "next": F.lit(None)})
            .withColumns(
                {**neighbours, **{name: value for name, (_, value) in measures.items()}}
            )
            .filter(may_extend | keep)
        )

        # Second pass: the first run of a slice may continue the last run of the previous slice.
        is_boundary = F.expr("_leads_slice OR next IS NULL")
        slice_runs = (
            merge_runs(single_row_runs, continues_previous)
            .filter(is_boundary | keep)
            .withColumn(SLICE, _slice_unless_boundary(is_boundary))
            .withColumns({name: F.col(f"first.{name}") for name in self.order})
            .withColumns(neighbours)
        )
        return (
            merge_runs(slice_runs, F.col("_leads_slice") & continues_previous)
            .filter(keep)
            .drop(SLICE, "_run", "_leads_slice")
        )


BY_ARRIVAL = Timeline(("patient_id",), "ingest_ts", ("seq",))
BY_DEVICE_TIME = Timeline(("patient_id",), "event_time", ("seq",), balanced=True)
BY_DETECTION = Timeline(("patient_id",), "detected_at", ("alert_id",))
