"""Trailing time-window aggregates whose cost is independent of the number of rows in the window.

Spark recomputes a sliding frame for every row, which is quadratic for a high-frequency device. With time split
into blocks of the window's duration, each trailing window is a suffix of one block plus a prefix of the next.
Both are cumulative aggregates, and a window partition holds only two blocks of one key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.clock import MICROS_PER_SECOND, period_number
from wardlight.operators.timeline import Measure

_MERGE_FUNCTIONS = {
    F.sum: lambda left, right: F.zeroifnull(left) + F.zeroifnull(right),
    F.min: F.least,
    F.max: F.greatest,
}


def with_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    window_seconds: int,
    measures: Mapping[str, Measure],
    *,
    include_start: bool,
    include_end: bool,
) -> DataFrame:
    """Add `measures` aggregated per key over the `window_seconds` ending at each row's `time_col`.

    Null inputs are ignored. An empty window gives 0 for sums and null for min and max. Pre-aggregate by key and
    timestamp so that timestamp resolution bounds the block size, even with a stuck clock or a burst of resends.
    """
    # Replicate each row into its own block and the next one, at the same offset.
    is_replica = F.col("_carried")
    replicated = df.withColumn(
        "_carried", F.expr("explode(array(false, true))")
    ).withColumns(
        {
            "_block": period_number(time_col, window_seconds) + is_replica.cast("int"),
            "_offset": F.pmod(
                F.unix_micros(time_col), F.lit(window_seconds * MICROS_PER_SECOND)
            ),
        }
    )
    block_window = Window.partitionBy(*keys, "_block")
    prefix = block_window.orderBy("_offset").rangeBetween(
        Window.unboundedPreceding, 0 if include_end else -1
    )
    suffix = block_window.orderBy(F.desc("_offset")).rangeBetween(
        Window.unboundedPreceding, 0 if include_start else -1
    )

    def build_trailing_aggregate(measure: Measure) -> Column:
        agg_func, value = measure
        return _MERGE_FUNCTIONS[agg_func](
            agg_func(F.when(~is_replica, value)).over(prefix),
            agg_func(F.when(is_replica, value)).over(suffix),
        )

    aggregates = {
        name: build_trailing_aggregate(measure) for name, measure in measures.items()
    }
    return (
        replicated.withColumns(aggregates)
        .filter(~is_replica)
        .drop("_carried", "_block", "_offset")
    )
