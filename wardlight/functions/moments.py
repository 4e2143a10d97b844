"""Compute variance from exact integer sums, so results do not depend on row order or batching."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_square(int_col: str) -> Column:
    """Square a 32-bit integer column, returning a decimal so that sums do not overflow."""
    return F.expr(f"CAST(bigint({int_col}) * {int_col} AS decimal(19, 0))")


def population_variance(count_col: str, sum_col: str, sum_sq_col: str) -> Column:
    """Compute the population variance from count, sum and sum-of-squares columns (see `exact_square`)."""
    return F.expr(
        f"double({count_col} * {sum_sq_col} - CAST({sum_col} AS decimal(19, 0)) * {sum_col}) / pow({count_col}, 2)"
    )
