"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprelay.operators.joins import lookup_join
from shoprelay.storage.folders import Scratch


def connected_components(edge_list: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Roots have no row of their own. This alternates the large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014). Neither step increases the edge
    count or collects a node's adjacency list.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges = scratch.table(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = scratch.table(_small_star(_large_star(edges)))
    return edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, min_roots, "root").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to the node's minimum neighbour."""
    src = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup_join(edges, _min_root_per_node(edges), "node", how="inner")
    return joined.select(src.alias("node"), F.col("lowest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "id")
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("n_edges"),
        F.bool_or(F.col("role") == "node").alias("has_root"),
    )
    return degrees.filter("has_root AND n_edges > 1").isEmpty()


def transitive_closure(parent_child: DataFrame, scratch: Scratch) -> DataFrame:
    """Return every (ancestor, descendant) pair with its shortest path length in `steps`.

    Multiple parents and cycles are allowed; a node is never its own descendant. Each iteration
    doubles the maximum path length by extending only the pairs at exactly the current maximum.
    """
    edges = (
        parent_child.toDF("ancestor", "descendant")
        .filter("ancestor != descendant")
        .distinct()
    )
    paths = scratch.table(edges.withColumn("steps", F.lit(1).cast("long")))
    max_steps = 1
    while not (frontier := paths.filter(F.col("steps") == max_steps)).isEmpty():
        extended = (
            frontier.selectExpr("ancestor", "descendant AS via")
            .join(paths.withColumnRenamed("ancestor", "via"), "via")
            .select(
                "ancestor", "descendant", (F.col("steps") + max_steps).alias("steps")
            )
            .filter("ancestor != descendant")
        )
        grouped = paths.unionByName(extended).groupBy("ancestor", "descendant")
        paths = scratch.table(grouped.agg(F.min("steps").alias("steps")))
        max_steps = 2 * max_steps
    return paths


def compute_min_depths(
    start_nodes: DataFrame, successors: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the minimum `depth` of each `id` reachable from the distinct (`id`, `depth`) start nodes.

    `successors` maps each id to at most one next id; cycles are allowed. This uses pointer jumping:
    the jump length doubles on each iteration, until no new id is reached and no depth decreases.
    """
    visited = scratch.table(start_nodes)
    jumps = successors.toDF("id", "next")
    jump_length = 1
    convergence_aggs = [F.count("*"), F.sum("depth")]
    prev_stats = None
    stats = visited.agg(*convergence_aggs).first()
    while stats != prev_stats and not jumps.isEmpty():
        candidates = visited.join(jumps, "id").select(
            "next", F.col("depth") + jump_length
        )
        min_depths = (
            visited.union(candidates).groupBy("id").agg(F.min("depth").alias("depth"))
        )
        doubled = lookup_join(
            jumps, jumps.toDF("next", "after_next"), "next", how="inner"
        )
        visited = scratch.table(min_depths)
        jumps = scratch.table(doubled.selectExpr("id", "after_next AS next"))
        jump_length = 2 * jump_length
        prev_stats = stats
        stats = visited.agg(*convergence_aggs).first()
    return visited
