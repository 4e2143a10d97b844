"""Exact k-nearest-neighbour search in low dimensions, using equi-joins on a density-adaptive grid.

1. Deduplicate points with identical coordinates into one site, keeping only its k + 1 lowest ids as candidates.
2. Use adjacent sites along a Z-order curve to give each site a radius guaranteed to contain enough neighbours.
3. Search the finest grid whose cells span that ball's diameter, so each site covers at most two cells per axis.
   Dense regions use fine grids and outliers coarse ones, which keeps the number of candidate pairs near-linear.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlight.operators.ranking import top_n_per_group
from wardlight.scratch import checkpointed, stored


def _distance_sql(axes: Sequence[str], left: str, right: str) -> str:
    return (
        "sqrt("
        + " + ".join(f"pow({left}.{axis} - {right}.{axis}, 2)" for axis in axes)
        + ")"
    )


def _compute_z_order(sites: DataFrame, axes: Sequence[str], extent: float) -> DataFrame:
    """Return each ``site`` with its Z-order (Morton) code as ``_curve``. Coordinates must be within `extent` of 0."""
    bits_per_axis = 62 // len(axes)
    quantised_coords = [
        f"bigint((site.{axis} / {extent}D + 1) * {2 ** (bits_per_axis - 1) - 1}) AS _{axis}"
        for axis in axes
    ]
    interleaved_bits = " + ".join(
        f"(getbit(_{axis}, bit) << {i})" for i, axis in enumerate(axes)
    )
    z_order_sql = f"aggregate(sequence({bits_per_axis - 1}, 0), 0L, (code, bit) -> (code << {len(axes)}) + {interleaved_bits})"
    return sites.selectExpr("site", *quantised_coords).selectExpr(
        "site", f"{z_order_sql} AS _curve"
    )


def _search_radii(
    sites: DataFrame, axes: Sequence[str], k: int, extent: float
) -> DataFrame:
    """Return each ``site``, a ``radius`` covering `k` other sites (all, if fewer), and the grid ``level`` to search."""
    window = (
        Window.partitionBy("_range")
        .orderBy("_curve", "site")
        .rowsBetween(-2 * k, 2 * k)
    )
    distances_sql = (
        f"sort_array(transform(_near, other -> {_distance_sql(axes, 'site', 'other')}))"
    )
    diameter = 2 * extent * len(axes)
    epsilon = extent * 1e-12
    return (
        _compute_z_order(sites, axes, extent)
        .repartitionByRange("_curve", "site")
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_near", F.collect_list("site").over(window))
        .selectExpr(
            "site",
            f"coalesce(get({distances_sql}, {k}), {diameter}D) + {epsilon}D AS radius",
        )
        .withColumn("level", F.expr("int(ceil(log2(2 * radius)))"))
    )


def find_nearest_neighbours(
    points: DataFrame, id_col: str, axes: Sequence[str], k: int
) -> DataFrame:
    """Return each point's `k` nearest neighbours as `id_col`, ``place`` (rank), ``neighbour_id`` and ``distance``.

    Distances are Euclidean, with ties broken by lowest id. Coordinates must be finite.
    """
    point_sites = stored(points.select(id_col, F.struct(*axes).alias("site")))
    candidate_points = top_n_per_group(point_sites, ["site"], [id_col], k + 1, "_nth")
    extent = point_sites.agg(
        F.max(F.array_max(F.array(*(F.abs(f"site.{axis}") for axis in axes))))
    ).first()[0]
    queries = stored(
        _search_radii(point_sites.select("site").distinct(), axes, k, extent or 1.0)
    )

    # A radius lies between 1e-12 of the extent and the diameter, so there are fewer than 50 levels.
    levels = queries.agg(F.collect_set("level")).first()[0]
    cell_cols = [f"_cell_{axis}" for axis in axes]
    for cell_col, axis in zip(cell_cols, axes):
        low, high = (
            f"floor((site.{axis} {sign} radius) / pow(2, level))" for sign in "-+"
        )
        queries = queries.withColumn(
            cell_col, F.expr(f"explode(sequence({low}, {high}))")
        )
    grid_index = candidate_points.withColumn(
        "level", F.explode(F.lit(levels).cast("array<int>"))
    ).selectExpr(
        f"{id_col} AS neighbour_id",
        "site AS other",
        "level",
        *(
            f"floor(site.{axis} / pow(2, level)) AS {cell_col}"
            for cell_col, axis in zip(cell_cols, axes)
        ),
    )
    candidate_pairs = (
        queries.join(grid_index, ["level", *cell_cols])
        .withColumn("distance", F.expr(_distance_sql(axes, "site", "other")))
        .filter("distance <= radius")
        .select("site", "neighbour_id", "distance")
    )
    order_cols = ["distance", "neighbour_id"]
    site_neighbours = checkpointed(
        top_n_per_group(candidate_pairs, ["site"], order_cols, k + 1, "_nth")
    )
    neighbours = point_sites.join(site_neighbours, "site").filter(
        f"{id_col} != neighbour_id"
    )
    return top_n_per_group(neighbours, [id_col], order_cols, k, "place").select(
        id_col, "place", "neighbour_id", "distance"
    )
