"""Compare the generic operators with plain Python, using slices so small that nearly every run crosses a boundary."""

import math
import random
from fractions import Fraction
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, physical_plan, collect_rows
from wardlight.operators.graphs import (
    connected_components,
    compute_reachability,
    compute_tree_depths,
)
from wardlight.operators.grid import with_bounded_window
from wardlight.operators.neighbours import find_nearest_neighbours
from wardlight.operators.pacing import throttle_timestamps
from wardlight.operators.ranking import exact_percentiles, with_row_number
from wardlight.operators.timeline import SLICE, SLICE_SECONDS_SETTING, Timeline
from wardlight.operators.trailing import with_trailing_aggregates

pytestmark = pytest.mark.usefixtures("many_cuts")

parametrize_timelines = pytest.mark.parametrize(
    "timeline",
    [Timeline(("key",), "time", ("id",), balanced) for balanced in (False, True)],
    ids=["periods", "balanced"],
)


@pytest.fixture
def many_cuts(settings):
    settings(
        {
            SLICE_SECONDS_SETTING: "20",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="module")
def rows():
    """Return sorted (key, time, id, value) rows with many tied timestamps, before and after the Unix epoch."""
    rng = random.Random(1)
    to_epoch = -at(0).timestamp()
    return sorted(
        (
            rng.choice([1, 1, 1, 2, n]),
            at(to_epoch + rng.randrange(-150, 150)),
            n,
            rng.choice([0, 0, 0, 1, 2]),
        )
        for n in range(400)
    )


@pytest.fixture
def table(spark, rows):
    return spark.createDataFrame(
        random.Random(2).sample(rows, len(rows)),
        "key int, time timestamp, id int, value int",
    )


def group_by_key(rows):
    return [list(group) for _, group in groupby(rows, lambda row: row[0])]


@parametrize_timelines
def test_finds_previous_row_across_slice_boundaries(timeline, table, rows):
    changes_df = timeline.with_previous(
        table, ["value"], F.expr("NOT value <=> previous.value")
    )
    expected = [
        (row[2], previous and previous[2])
        for group in group_by_key(rows)
        for previous, row in zip([None, *group], group)
        if previous is None or previous[3] != row[3]
    ]
    assert_same_rows(
        collect_rows(changes_df, "id", F.col("previous.id").alias("before")), expected
    )


@parametrize_timelines
def test_running_aggregates_in_both_directions(timeline, table, rows):
    result_df = timeline.running(
        table, {"total": (F.sum, F.col("value"))}, {"lowest": (F.min, F.col("id"))}
    )
    expected = [
        (row[2], total, min(following[2] for following in group[n:]))
        for group in group_by_key(rows)
        for n, (row, total) in enumerate(
            zip(group, accumulate(row[3] for row in group))
        )
    ]
    assert_same_rows(collect_rows(result_df, "id", "total", "lowest"), expected)


@parametrize_timelines
@pytest.mark.parametrize("min_length", [1, 3])
def test_runs_are_merged_across_slice_boundaries(timeline, table, rows, min_length):
    result_df = timeline.runs(
        table,
        ["value"],
        lambda previous, row: previous.value == row.value,
        {"ids": (F.sum, F.col("id"))},
        keep=F.col("length") >= min_length,
    )
    expected = []
    for group in group_by_key(rows):
        runs = [
            [row[2] for row in run] for _, run in groupby(group, lambda row: row[3])
        ]
        expected += [
            (run[0], run[-1], next_run[0], len(run), sum(run))
            for run, next_run in zip(runs, [*runs[1:], [None]])
            if len(run) >= min_length
        ]
    assert_same_rows(
        collect_rows(
            result_df.selectExpr(
                "first.id a", "last.id b", "next.id c", "length", "ids"
            )
        ),
        expected,
    )


@pytest.mark.parametrize(("balanced", "slice_seconds"), [(True, "600"), (False, "0")])
def test_slicing_by_row_count_splits_identical_timestamps(
    spark, settings, balanced, slice_seconds
):
    settings({SLICE_SECONDS_SETTING: slice_seconds})
    skewed_df = spark.range(8000).select(
        F.lit(1).alias("key"), F.lit(at(0)).alias("time"), "id"
    )
    sizes_df = (
        Timeline(("key",), "time", ("id",), balanced)
        .sliced(skewed_df)
        .groupBy(SLICE)
        .count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] < 2000


@pytest.mark.parametrize("slices", [8, 9, 13, 500])
def test_fixed_slice_boundaries_preserve_order_with_one_shuffle(spark, table, slices):
    rows_with_nulls = [
        (None, at(0), -1, 0),
        (None, None, -2, 0),
        (1, None, -3, 0),
        (1, at(0), None, 0),
    ]
    table = table.union(spark.createDataFrame(rows_with_nulls, table.schema))
    sliced_df = (
        Timeline(("key",), "time", ("id",))
        .cut_for(table, table.count(), slices)
        .sliced(table)
    )
    assert physical_plan(sliced_df).count(") Exchange") == 1
    slice_ids = [
        slice_id
        for (slice_id,) in collect_rows(sliced_df.orderBy("key", "time", "id"), SLICE)
    ]
    assert slice_ids == sorted(slice_ids) and slice_ids[-1] < slices
    assert max(map(slice_ids.count, slice_ids)) == math.ceil(len(slice_ids) / slices)


@pytest.mark.parametrize(
    ("include_start", "include_end"), [(True, True), (True, False), (False, True)]
)
def test_trailing_aggregates_respect_window_bounds(
    table, rows, include_start, include_end
):
    aggregates = {"total": (F.sum, F.col("value")), "highest": (F.max, F.col("id"))}
    result_df = with_trailing_aggregates(
        table,
        ["key"],
        "time",
        7,
        aggregates,
        include_start=include_start,
        include_end=include_end,
    )
    lookback_seconds = range(0 if include_end else 1, 8 if include_start else 7)
    expected = []
    for group in group_by_key(rows):
        for _, time, row_id, _ in group:
            window = [
                other
                for other in group
                if (time - other[1]).total_seconds() in lookback_seconds
            ]
            expected.append(
                (
                    row_id,
                    sum(row[3] for row in window),
                    max((row[2] for row in window), default=None),
                )
            )
    assert_same_rows(collect_rows(result_df, "id", "total", "highest"), expected)


def test_bounded_window_includes_rows_across_midnight(spark):
    slots_df = spark.createDataFrame(
        [(1, at(second)) for second in range(-50, 50, 10)], "key int, time timestamp"
    )
    result_df = with_bounded_window(
        slots_df,
        ["key"],
        "time",
        lambda window: {"near": F.count("*").over(window.rangeBetween(-20, 10))},
        seconds_before=20,
        seconds_after=10,
    )
    assert [count for (count,) in collect_rows(result_df.orderBy("time"), "near")] == [
        2,
        3,
        4,
        4,
        4,
        4,
        4,
        4,
        4,
        3,
    ]


def test_throttling_matches_sequential_reference(spark):
    rng = random.Random(3)
    rows, expected = [], []
    for key in range(80):
        interval, gaps = rng.choice([1, 3, 7, 20]), rng.choice(
            [[1], [0, 1, 2], [2, 5, 19], [1] * 60 + [500, 3000]]
        )
        timestamps = list(
            accumulate(rng.choice(gaps) for _ in range(rng.choice([1, 5, 900])))
        )
        rows += [(key, timestamp, interval) for timestamp in timestamps]
        last_emitted = 0
        for timestamp in timestamps:
            if timestamp >= last_emitted + interval:
                last_emitted = timestamp
                expected.append((key, timestamp))
    df = spark.createDataFrame(rows, "key int, time long, gap int").withColumn(
        "time", F.timestamp_micros("time")
    )
    throttled_df = throttle_timestamps(
        df, ["key"], "time", "timestamp_micros(0)", "gap"
    )
    assert_same_rows(collect_rows(throttled_df, "key", F.unix_micros("time")), expected)


def test_row_numbers_are_consecutive(table, rows):
    result_df = with_row_number(
        table, "position", [F.desc("time"), "id"], within=["value"]
    )
    ordered = sorted(rows, key=lambda row: (row[3], -row[1].timestamp(), row[2]))
    expected = [
        (row[2], n)
        for _, group in groupby(ordered, lambda row: row[3])
        for n, row in enumerate(group, 1)
    ]
    assert_same_rows(collect_rows(result_df, "id", "position"), expected)


def test_percentiles_are_exact(spark):
    rng = random.Random(4)
    groups = {
        0: [5],
        1: [-(2**63), 0, 2**63 - 1, 2**63 - 2],
        2: [rng.randrange(-3, 4) for _ in range(100)],
        3: [10**15 + rng.randrange(1000) for _ in range(70)],
        4: [int(rng.gauss(0, 10) ** 9) for _ in range(333)],
    }
    quantiles = {"median": Fraction(1, 2), "p90": Fraction(9, 10)}
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]], "key int, value long"
    )
    expected = [
        (
            key,
            *(
                sorted(values)[math.ceil(quantile * len(values)) - 1]
                for quantile in quantiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(
        collect_rows(exact_percentiles(df, ["key"], "value", quantiles)), expected
    )


def test_connected_components_of_long_chain_star_and_pair(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1100)]
        + [(-1, -2), (-2, -1)]
    )
    random.Random(6).shuffle(edges)
    labels_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    components_df = (
        labels_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert_same_rows(
        collect_rows(components_df), [(0, 300, 301), (1000, 1099, 100), (-2, -1, 2)]
    )


def test_computes_node_depths_in_deep_tree(spark):
    edges_df = spark.createDataFrame(
        [(n, n - 1) for n in range(1, 40)] + [(100, 7)], "node long, parent long"
    )
    assert_same_rows(
        collect_rows(compute_tree_depths(edges_df)),
        [(n, n) for n in range(1, 40)] + [(100, 8)],
    )


def test_reachability_computes_distance_beyond_step_limit(spark):
    edges = [
        (str(n), dst, 0.5) for n in range(1, 7) for dst in (str(n - 1), "dead end")
    ] + [("0", "1", 1.0)]
    result_df = compute_reachability(
        spark.createDataFrame(edges, "node string, successor string, share double"),
        "0",
        3,
    )
    assert_same_rows(
        collect_rows(result_df),
        [(str(n), 0.5**n if n <= 3 else 0.0, n) for n in range(7)],
    )


@pytest.mark.parametrize("shape", ["uneven", "few", "identical"])
def test_nearest_neighbours_are_exact(spark, shape):
    rng = random.Random(5)

    def make_cluster(count, centre, stddev):
        return [
            tuple(rng.gauss(centre, stddev) for _ in range(3)) for _ in range(count)
        ]

    points = {
        "uneven": make_cluster(150, 0, 1)
        + make_cluster(100, 2, 1e-5)
        + make_cluster(1, 1, 1) * 120
        + make_cluster(4, 0, 500),
        "few": make_cluster(3, 0, 1),
        "identical": [(0.0, 0.0, 0.0)] * 9,
    }[shape]
    df = spark.createDataFrame(
        [(n, *point) for n, point in enumerate(points)], ["id", "x", "y", "z"]
    )
    expected = []
    for n, point in enumerate(points):
        nearest = sorted(
            (math.dist(point, other), m) for m, other in enumerate(points) if m != n
        )[:5]
        expected += [
            (n, rank, m, distance) for rank, (distance, m) in enumerate(nearest, 1)
        ]
    assert_same_rows(
        collect_rows(find_nearest_neighbours(df, "id", ["x", "y", "z"], 5)), expected
    )
