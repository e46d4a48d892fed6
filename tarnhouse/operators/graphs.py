"""Reachability and longest paths in directed graphs, computed with iterative joins.

A node is a single column of any type; use a struct for composite keys. Edges have ``source`` and
``target`` columns. Each iteration is materialized to shared storage, so query plans stay small and
losing an executor costs at most the current iteration. No operator limits path length.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.operators.joins import as_lookup
from tarnhouse.workspace import materialize, new_scratch_path, temporary_folder

# Cap on path lengths, which double each iteration on a cycle. Those lengths are never returned,
# but must not overflow.
_ENDLESS = 2**61

_HOPS_PER_PASS = 4

# Number of bounds an iteration may generate per cluster core to save later iterations.
BOUNDS_PER_CORE = 1_000_000


def shortest_hops(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``source`` to every other reachable ``target``.

    A shortest path of n + 1 to 2n hops is a path of exactly n hops followed by one of at most n.
    Each iteration therefore doubles the search depth and extends only the pairs at that depth.
    """
    scratch_path = new_scratch_path(edges.sparkSession, "hops")
    distinct_edges = (
        edges.select("source", "target").filter("source != target").distinct()
    )
    all_paths = new_paths = materialize(
        distinct_edges.withColumn("hops", F.lit(1)), f"{scratch_path}/1"
    )
    depth = 1
    while not (frontier := new_paths.filter(F.col("hops") == depth)).isEmpty():
        suffix_paths = all_paths.select(F.col("source").alias("via"), "target", "hops")
        extended_paths = (
            frontier.select("source", F.col("target").alias("via"))
            .join(suffix_paths, "via")
            .filter("source != target")
            .groupBy("source", "target")
            .agg((F.min("hops") + depth).alias("hops"))
            .join(all_paths, ["source", "target"], "left_anti")
        )
        depth *= 2
        new_paths = materialize(extended_paths, f"{scratch_path}/{depth}")
        all_paths = all_paths.unionByName(new_paths)
    return all_paths


def find_reachable_nodes(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return an ``(origin, node)`` pair for every node reachable from each ``node`` in ``origins``.

    Each origin is also paired with itself. The breadth-first search extends only the frontier and
    builds only pairs that start at an origin.
    """
    scratch_path = new_scratch_path(edges.sparkSession, "reach")
    seeds = origins.selectExpr("node AS origin", "node").distinct()
    visited = frontier = materialize(seeds, f"{scratch_path}/0")
    for iteration in count(1):
        if frontier.isEmpty():
            return visited
        paths = frontier.withColumn("hops", F.lit(0))
        for hop in range(_HOPS_PER_PASS):
            join_condition = (F.col("node") == F.col("source")) & (F.col("hops") == hop)
            paths = (
                paths.join(edges, join_condition, "left")
                .selectExpr(
                    "origin", "stack(2, node, hops, target, hops + 1) AS (node, hops)"
                )
                .filter("node IS NOT NULL")
                .groupBy("origin", "node")
                .agg(F.min("hops").alias("hops"))
            )
        new_paths = materialize(
            paths.join(visited, ["origin", "node"], "anti"),
            f"{scratch_path}/{iteration}",
        )
        visited = visited.union(new_paths.drop("hops"))
        frontier = new_paths.filter(F.col("hops") == _HOPS_PER_PASS).drop("hops")


def longest_paths(
    nodes: DataFrame, edges: DataFrame, weights: Sequence[str]
) -> DataFrame:
    """Compute the maximum sum of each weight over all paths ending at each ``node``.

    ``nodes`` must have one row per ``node``, with non-negative integer ``weights``, and include
    both endpoints of every edge. Nodes on or downstream of a cycle have no longest path and get
    nulls.

    The state is a set of lower bounds, ``node >= source + length``, where a null source means zero.
    A node is resolved once it has no sources left. Each iteration substitutes sources with their
    own bounds, which resolves the most upstream nodes and halves the remaining paths. Substitution
    multiplies the number of bounds, so sources whose fan-in exceeds the iteration's budget are
    deferred. Linear chains are halved regardless of graph size.
    """
    spark = nodes.sparkSession
    node_weights = nodes.select(
        "node", *(F.col(name).cast("bigint") for name in weights)
    )
    edge_bounds = edges.select("source", F.col("target").alias("node")).join(
        node_weights, "node"
    )
    bounds = edge_bounds.unionByName(node_weights, allowMissingColumns=True)
    num_cores = spark.sparkContext.defaultParallelism
    with temporary_folder(spark, "bounds") as scratch_path:
        prev_unresolved = None
        for iteration in count():
            bounds = materialize(bounds, f"{scratch_path}/{iteration}")
            pending_bounds = bounds.filter("source IS NOT NULL")
            num_unresolved, num_pending = pending_bounds.agg(
                F.count_distinct("node"), F.count("*")
            ).first()
            # Each iteration resolves at least one node, until all remaining ones depend on a cycle.
            if num_unresolved in (0, prev_unresolved):
                break
            prev_unresolved = num_unresolved
            bounds = _substitute(
                bounds, weights, max(num_cores * BOUNDS_PER_CORE // num_pending, 1)
            )
        lengths = (
            F.when(F.count("source") == 0, F.max(name)).alias(name) for name in weights
        )
        return materialize(bounds.groupBy("node").agg(*lengths))


def _substitute(
    bounds: DataFrame, weights: Sequence[str], most_sources: int
) -> DataFrame:
    """Replace each source whose fan-in is at most ``most_sources`` with all of its own bounds."""
    pending_bounds = bounds.filter("source IS NOT NULL")
    high_fan_in_nodes = (
        pending_bounds.groupBy("node").count().filter(F.col("count") > most_sources)
    )
    upstream_bounds = bounds.join(
        as_lookup(high_fan_in_nodes), "node", "left_anti"
    ).select(
        F.struct("source", *weights).alias("earlier"), F.col("node").alias("source")
    )
    extended_bounds = pending_bounds.join(
        as_lookup(upstream_bounds), "source", "left"
    ).select(
        "node",
        F.nvl2("earlier", "earlier.source", "source").alias("source"),
        *(
            (F.col(name) + F.zeroifnull(f"earlier.{name}")).alias(name)
            for name in weights
        ),
    )
    return (
        extended_bounds.unionByName(bounds.filter("source IS NULL"))
        .groupBy("node", "source")
        .agg(*(F.least(F.max(name), F.lit(_ENDLESS)).alias(name) for name in weights))
    )
