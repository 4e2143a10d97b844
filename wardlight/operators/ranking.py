"""Row numbering, top-N and exact percentiles that avoid sorting an entire group in a single task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.scratch import checkpointed

# Values that differ by more than about 3% fall into different bins; the full bigint range needs under 3,000 bins.
_BINS_PER_LOG_UNIT = 32


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`, a 1-based row number ordered by `order_by`, per low-cardinality `within` group.

    Rows are numbered within their range partition, then offset by the row count of earlier partitions. The
    offset table has one row per partition and group, regardless of input size.
    """
    numbered = checkpointed(
        df.repartitionByRange(*within, *order_by)
        .sortWithinPartitions(*within, *order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    cumulative_window = Window.partitionBy(*within).orderBy("_range")
    offsets = (
        numbered.groupBy(*within, "_range")
        .agg(F.count("*").alias("_rows"), F.max("_row").alias("_last_row"))
        .select(
            *within,
            "_range",
            (F.sum("_rows").over(cumulative_window) - F.col("_last_row")).alias(
                "_shift"
            ),
        )
    )
    return numbered.join(F.broadcast(offsets), [*within, "_range"]).selectExpr(
        *df.columns, f"_row + _shift AS {output_col}"
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, with their row number in `rank_col`.

    Spark also applies the row number limit before the shuffle, so each task emits at most `n` rows per group.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= n)


def last_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group, ordered by `order_by`.

    Uses an aggregate, so it benefits from partial aggregation before the shuffle and works on streams.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order_by, *value_cols)).alias("_last"))
        .select(*keys, "_last.*")
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's integer `value_col` at ascending rank ``ceil(quantile * n)``, one column per quantile.

    A log-scale histogram locates the narrow bin containing each rank, so only the distinct values in that bin
    are sorted. Reads `df` twice; keys and values must not be null.
    """
    binned = df.select(*keys, value_col).withColumn(
        "_band",
        F.expr(
            f"floor(signum({value_col}) * log1p(abs(double({value_col}))) * {_BINS_PER_LOG_UNIT})"
        ),
    )
    group_window = Window.partitionBy(*keys)
    rank_exprs = ", ".join(
        f"'{name}', (_total * {quantile.numerator} + {quantile.denominator - 1}) div {quantile.denominator}"
        for name, quantile in quantiles.items()
    )
    target_bins = (
        binned.groupBy(*keys, "_band")
        .count()
        .withColumns(
            {
                "_total": F.sum("count").over(group_window),
                "_up_to": F.sum("count").over(group_window.orderBy("_band")),
            }
        )
        .selectExpr("*", f"stack({len(quantiles)}, {rank_exprs}) AS (_name, _position)")
        .filter("_position > _up_to - count AND _position <= _up_to")
        .selectExpr(
            *keys, "_band", "_name", "_position - (_up_to - count) AS _position"
        )
    )
    bin_window = Window.partitionBy(*keys, "_band", "_name").orderBy(value_col)
    return (
        binned.groupBy(*keys, "_band", value_col)
        .count()
        .join(target_bins, [*keys, "_band"])
        .withColumn("_up_to", F.sum("count").over(bin_window))
        .filter("_up_to >= _position")
        .groupBy(*keys)
        .agg(
            *(
                F.expr(f"min({value_col}) FILTER (WHERE _name = '{name}') AS {name}")
                for name in quantiles
            )
        )
    )
