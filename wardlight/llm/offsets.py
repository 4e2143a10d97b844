"""Distributed prefix sums that avoid moving the whole table into a single partition."""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.llm.batches import Batches, map_batches
from wardlight.scratch import Scratch


def with_offsets(
    df: DataFrame,
    output_col: str,
    size_col: str,
    order_by: Sequence[Column | str],
    scratch: Scratch,
) -> DataFrame:
    """Add `output_col`, the exclusive prefix sum of `size_col` over rows sorted by `order_by`.

    Each range partition computes a local prefix sum and then adds the total of all preceding partitions. These base
    offsets take one row per partition regardless of data size. Reads `df` twice, so pass a materialized table.
    """

    def add_local_offsets(batches: Batches) -> Iterator[dict]:
        total = 0
        for batch in batches:
            sizes = batch[size_col].to_numpy().astype(np.int64)
            yield {
                **dict(zip(batch.column_names, batch.columns)),
                output_col: total + np.cumsum(sizes) - sizes,
            }
            total += sizes.sum()

    sorted_df = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    local_offsets = scratch.stored(
        map_batches(
            sorted_df,
            add_local_offsets,
            sorted_df.withColumn(output_col, F.lit(None).cast("bigint")).schema,
        )
    )
    base_offsets = (
        local_offsets.groupBy("_range")
        .agg(F.sum(size_col).alias("_total"))
        .select(
            "_range",
            (F.sum("_total").over(Window.orderBy("_range")) - F.col("_total")).alias(
                "_shift"
            ),
        )
    )
    return local_offsets.join(F.broadcast(base_offsets), "_range").select(
        *df.columns, (F.col(output_col) + F.col("_shift")).alias(output_col)
    )
