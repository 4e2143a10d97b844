"""Window functions with short, bounded frames over rows on a regular time grid."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardlight.functions.clock import DAY


def with_bounded_window(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    seconds_before: int = 0,
    seconds_after: int = 0,
) -> DataFrame:
    """Add the columns that `build_columns` defines over a window ordered by epoch seconds.

    Their frames must stay within `seconds_before` and `seconds_after` of the current row. Each window partition
    holds one day for one key plus overlap copied from adjacent days, so the time grid bounds its size.
    """
    days_sql = f"sequence(floor((_second - {seconds_after}) / {DAY}), floor((_second + {seconds_before}) / {DAY}))"
    return (
        df.withColumn("_second", F.unix_seconds(time_col))
        .withColumn("_day", F.explode(F.expr(days_sql)))
        .withColumns(
            dict(build_columns(Window.partitionBy(*keys, "_day").orderBy("_second")))
        )
        .filter(f"_day = floor(_second / {DAY})")
        .drop("_second", "_day")
    )
