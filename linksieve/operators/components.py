"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linksieve.operators.joins import hot_keys, join_lookup
from linksieve.scratch import Workspace


def find_connected_components(edge_list: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots get no row of their own.

    ``edge_list`` holds undirected edges as two columns of the same orderable type and should be cheap to rescan.
    The large-star and small-star steps of Kiveris et al. (2014) alternate until the graph is a star forest, which
    takes a number of iterations roughly logarithmic in component size. Joins on high-degree nodes are salted.
    """
    endpoint_columns = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoint_columns).alias("high"),
        F.least(*endpoint_columns).alias("low"),
    ).filter("high != low")
    while not _is_star_forest(edges):
        edges = workspace.step(
            _contract_stars(edges, hot_keys(edges, ["high"], ["low"]))
        )
    return edges.toDF("node", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees.filter("is_high = 1 AND edges > 1").isEmpty()


def _contract_stars(edges: DataFrame, skewed_keys: Sequence[int]) -> DataFrame:
    """Repoint each edge at the smallest neighbour of its low endpoint (large-star), then of its high one (small-star)."""
    high = F.col("high")
    low = F.col("low")
    min_neighbour = F.col("least")

    def find_min_neighbours(current_edges: DataFrame, join_key: str) -> DataFrame:
        return current_edges.groupBy(high.alias(join_key)).agg(
            F.min(low).alias("least")
        )

    large_star = join_lookup(
        edges, find_min_neighbours(edges, "low"), ["low"], hot=skewed_keys
    )
    large_star = large_star.select(high, F.coalesce(min_neighbour, low).alias("low"))
    small_star = join_lookup(
        large_star, find_min_neighbours(large_star, "high"), ["high"], hot=skewed_keys
    )
    return small_star.select(
        F.when(low == min_neighbour, high).otherwise(low).alias("high"),
        min_neighbour.alias("low"),
    ).distinct()
