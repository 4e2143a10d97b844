"""Range partitioning into roughly equal row counts, with boundaries computed before the shuffle.

After ``repartitionByRange``, a window over each range needs a second shuffle, because Spark does not know that the
rows are already grouped by partition ID. It also rescans its input to sample new boundaries on every use.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# Matches the sample size Spark uses for its own range partitioning.
_SAMPLES_PER_RANGE = 300


@dataclass(frozen=True, eq=False)
class RangePartitioner:
    """Partitions rows by the sort key `position`, a struct of integers or strings.

    `starts` holds the ascending boundaries, each the inclusive lower bound of a new range.
    """

    position: Column
    starts: Sequence[Row]

    @classmethod
    def of(
        cls, df: DataFrame, row_count: int, position: Column, num_ranges: int
    ) -> Self:
        """Sample `df` to find boundaries for `num_ranges` ranges. The driver collects a few hundred keys per range."""
        fraction = min(num_ranges * _SAMPLES_PER_RANGE / max(row_count, 1), 1.0)
        samples = [
            row[0] for row in df.select(position).sample(fraction, seed=0).collect()
        ]
        samples.sort(
            key=lambda fields: [(value is not None, value) for value in fields]
        )
        return cls(
            position,
            [
                samples[len(samples) * i // num_ranges]
                for i in range(1, num_ranges)
                if samples
            ],
        )

    def partitioned(self, df: DataFrame, range_col: str) -> DataFrame:
        """Add each row's range index as `range_col`, and repartition to one partition per range."""
        boundaries_type = ArrayType(df.select(self.position).schema[0].dataType)
        df = df.withColumn(range_col, F.lit(0))
        # Binary search: each step compares a row with the middle boundary of its remaining candidate ranges.
        for level in reversed(range(len(self.starts).bit_length())):
            step = 2**level
            pivots_json = json.dumps(
                [start.asDict() for start in self.starts[step - 1 :: 2 * step]]
            )
            pivot = F.get(F.from_json(F.lit(pivots_json), boundaries_type), range_col)
            df = df.withColumn(
                range_col,
                2 * F.col(range_col) + F.when(self.position >= pivot, 1).otherwise(0),
            )
        return df.repartitionById(len(self.starts) + 1, range_col)
