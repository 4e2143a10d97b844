"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Edges point from a ``high`` node to a ``low`` node. Both steps preserve connectivity without increasing the edge count.
At convergence, every node links directly to its component's minimum. Adjacency lists are never collected: the minimum
neighbour is computed by aggregation and materialized, so that Spark can split skewed partitions when joining to it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.scratch import Scratch


def _aggregate_lower_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("least"), F.max("low").alias("greatest")
    )


def _large_star(edges: DataFrame, lower_neighbours: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    return edges.join(
        lower_neighbours, F.col("low") == F.col("node"), "left"
    ).selectExpr("high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved")


def _small_star(edges: DataFrame, lower_neighbours: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    return (
        edges.join(lower_neighbours, F.col("high") == F.col("node"))
        .selectExpr("if(low = least, high, low) AS high", "least AS low")
        .distinct()
    )


def star_components(input_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``node`` to its ``component``, the minimum reachable node, given edges as two bigint columns.

    Each component's minimum node is omitted. Edges are undirected and may contain duplicates. The iteration count is
    logarithmic in the length of the longest path and is not capped.
    """
    src, dst = input_edges.columns
    edges = input_edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    ).filter("high > low")
    lower_neighbours = None
    while True:
        lower_neighbours = scratch.stored(
            _aggregate_lower_neighbours(edges), replacing=lower_neighbours
        )
        edges = scratch.stored(_large_star(edges, lower_neighbours), replacing=edges)
        if not edges.filter("moved").isEmpty():
            lower_neighbours = scratch.stored(
                _aggregate_lower_neighbours(edges), replacing=lower_neighbours
            )
        elif lower_neighbours.filter("least < greatest").isEmpty():
            return lower_neighbours.selectExpr("node", "least AS component")
        edges = scratch.stored(_small_star(edges, lower_neighbours), replacing=edges)
