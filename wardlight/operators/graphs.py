"""Graph algorithms implemented as iterative joins. They materialise intermediate results and run to convergence."""

from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.scratch import Scratch, stored

_STEPS_PER_PLAN = 5
# Number of Arrow batches merged in memory at once: a million edges at the default batch size.
_BATCHES_PER_CHUNK = 100


def _contract_to_stars(edges: DataFrame, salt: int) -> DataFrame:
    """Rewrite each component within a chunk as a star centred on its lowest-hash node, preserving connectivity."""

    def contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_CHUNK):
            endpoints, hashes = np.array(pa.Table.from_batches(chunk).columns).reshape(
                2, -1
            )
            nodes, first_idx, inverse_idx = np.unique(
                endpoints, return_index=True, return_inverse=True
            )
            hash_order = hashes[first_idx].argsort()
            a, b = hash_order.argsort()[inverse_idx].reshape(2, -1)
            root = np.arange(len(nodes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            yield pa.record_batch(
                {"a": nodes[hash_order][root], "b": nodes[hash_order]}
            )

    hashed_edges = edges.selectExpr(
        "a", "b", f"xxhash64(a, {salt})", f"xxhash64(b, {salt})"
    )
    return hashed_edges.mapInArrow(contract_chunks, "a bigint, b bigint")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected ``component``, given edges with bigint endpoints ``a`` and ``b``.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each node is assigned to its lowest-hash
    neighbour, and edges are rewritten between these representatives. The graph never grows and the node count drops
    by a constant fraction per iteration, so even a long chain needs only a logarithmic number of iterations. Each
    task first contracts its edges locally, chunk by chunk, which avoids many late iterations on a tiny graph.
    """
    with Scratch(edges.sparkSession) as scratch:
        contractions = []
        edges = scratch.stored(edges.select("a", "b"))
        for salt in count():
            assignments = scratch.stored(
                _contract_to_stars(edges, salt)
                .selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)")
                .groupBy("node")
                .agg(
                    F.expr(
                        f"min_by(neighbour, xxhash64(neighbour, {salt})) AS component"
                    )
                )
            )
            contractions.append(assignments)
            contracted_edges = (
                edges.join(assignments.toDF("a", "group_a"), "a")
                .join(assignments.toDF("b", "group_b"), "b")
                .filter("group_a != group_b")
                .selectExpr(
                    "least(group_a, group_b) AS a", "greatest(group_a, group_b) AS b"
                )
            )
            edges = scratch.stored(contracted_edges.distinct(), replacing=edges)
            if edges.isEmpty():
                break

        labels = contractions.pop()
        for assignments in reversed(contractions):
            labels = assignments.join(
                labels.toDF("component", "merged"), "component", "left"
            ).selectExpr("node", "coalesce(merged, component) AS component")
        return stored(labels)


def compute_tree_depths(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``depth`` for a forest of ``node`` to ``parent`` edges, in which roots have no row.

    Uses pointer jumping: each iteration doubles the distance from a node to its tracked ancestor.
    """
    paths = edges.selectExpr(
        "node", "parent AS ancestor", "1 AS depth", "true AS climbing"
    )
    with Scratch(edges.sparkSession) as scratch:
        while not paths.filter("climbing").isEmpty():
            ancestor_paths = paths.toDF(
                "ancestor", "further", "height", "still_climbing"
            )
            extended_paths = paths.join(ancestor_paths, "ancestor", "left").selectExpr(
                "node",
                "coalesce(further, ancestor) AS ancestor",
                "depth + coalesce(height, 0) AS depth",
                "coalesce(still_climbing, false) AS climbing",
            )
            paths = scratch.stored(extended_paths, replacing=paths)
        return stored(paths.select("node", "depth"))


def compute_reachability(
    transitions: DataFrame, target: str, max_steps: int
) -> DataFrame:
    """Return the shortest distance and hitting probability for each ``node`` with a path to `target`.

    ``moves`` is the minimum hop count, and ``chance`` the probability of reaching the target within `max_steps`.
    `transitions` holds ``node`` to ``successor`` edges with probability ``share``. It is read at every step, so pass
    a materialised DataFrame. The target is an absorbing state.
    """
    target_df = transitions.sparkSession.range(0, 1, numPartitions=1).select(
        F.lit(target).alias("node")
    )
    non_target_edges = transitions.filter(F.col("node") != target)
    edges = non_target_edges.selectExpr(
        "node", "successor", "share", "1 AS cost"
    ).union(target_df.selectExpr("node", "node", "1.0D", "0"))

    with Scratch(transitions.sparkSession) as scratch:
        visited = current = target_df.selectExpr("node", "1.0D AS chance", "0 AS moves")
        for step in range(1, max_steps + 1):
            current = (
                edges.join(current.withColumnRenamed("node", "successor"), "successor")
                .groupBy("node")
                .agg(
                    F.expr("sum(share * chance) AS chance"),
                    F.expr("min(moves + cost) AS moves"),
                )
            )
            if step % _STEPS_PER_PLAN == 0 or step == max_steps:
                visited = current = scratch.stored(current, replacing=visited)

        # Nodes beyond `max_steps` have zero probability, but still need a distance: continue breadth-first.
        for distance in count(max_steps):
            frontier = visited.filter(F.col("moves") == distance).selectExpr(
                "node AS successor"
            )
            if frontier.isEmpty():
                return stored(visited)
            new_nodes = (
                non_target_edges.join(frontier, "successor", "semi")
                .select("node")
                .distinct()
                .join(visited, "node", "anti")
            )
            visited = scratch.stored(
                visited.union(new_nodes.selectExpr("node", "0.0D", str(distance + 1))),
                visited,
            )
