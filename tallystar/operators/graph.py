"""Iterative graph algorithms over edge tables.

Both algorithms run to convergence regardless of path length, shortening paths geometrically.
Each iteration is materialized in the shared checkpoint directory, which keeps query plans
small and limits the cost of a lost executor to one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, greatest, least

from tallystar.sources.storage import materialize_and_count


def find_ancestors(edges_df: DataFrame) -> DataFrame:
    """Return every ``ancestor`` of each ``node``, with the shortest path length as ``distance``.

    ``edges_df`` has one ``(node, parent)`` row for each node that has a parent. Cycles are allowed: a
    node in a cycle is its own ancestor, at a distance equal to the cycle length.

    Pointer jumping doubles the depth each iteration: a node inherits the known ancestors of its
    farthest ancestor. A node drops out once its path reaches a root or completes a cycle.
    """
    new_df, num_active = materialize_and_count(
        edges_df.selectExpr("node", "parent AS ancestor", "1 AS distance"), "walk"
    )
    ancestors_df, depth = new_df, 1
    while num_active:
        frontier_df = new_df.filter(col("distance") == depth).selectExpr(
            "node", "ancestor AS via"
        )
        jumps_df = ancestors_df.selectExpr(
            "node AS via", "ancestor", f"distance + {depth} AS distance"
        )
        unseen_df = (
            frontier_df.join(jumps_df, "via")
            .drop("via")
            .join(ancestors_df, ["node", "ancestor"], "left_anti")
        )
        depth *= 2
        new_df, num_active = materialize_and_count(
            unseen_df, "walk", f"distance = {depth}"
        )
        ancestors_df = ancestors_df.unionByName(new_df)
    return ancestors_df


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    """Return each node's ``lowest`` smaller neighbour, dropping the grouping column so AQE can split skewed joins."""
    return (
        edges_df.groupBy("high")
        .agg(F.min("high").alias("node"), F.min("low").alias("lowest"))
        .drop("high")
    )


def components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``pairs_df`` has two columns of nodes. This is the alternating algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). Neighbourhoods are only ever reduced to
    their minimum, so the edges of a high-degree node are never collected in one task.
    """
    edges_df = pairs_df.select(
        greatest(*pairs_df.columns).alias("high"), least(*pairs_df.columns).alias("low")
    )
    edges_df, num_changed = materialize_and_count(
        edges_df.filter("high <> low"), "components"
    )
    while num_changed:
        large_star_df = edges_df.join(
            _find_min_neighbours(edges_df), expr("low = node"), "left"
        ).selectExpr("high", "nvl(lowest, low) AS low", "lowest IS NOT NULL AS moved")
        small_star_df = large_star_df.join(
            _find_min_neighbours(large_star_df), expr("high = node")
        ).selectExpr(
            "if(low = lowest, high, low) AS high",
            "lowest AS low",
            "moved OR low <> lowest AS moved",
        )
        deduplicated_df = small_star_df.groupBy("high", "low").agg(
            bool_or("moved").alias("moved")
        )
        edges_df, num_changed = materialize_and_count(
            deduplicated_df, "components", "moved"
        )
    return edges_df.selectExpr("high AS node", "low AS root")
