"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows logarithmically with path length, and the edge count never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfoot.operators.joins import lookup_join
from crossfoot.storage import stage


def connected_components(memberships: DataFrame) -> DataFrame:
    """Group members that are transitively connected through shared links.

    ``memberships`` has a ``member`` of any orderable type and a nullable ``link``. Returns one row
    per ``member``, with its component's minimum member (``root``) and ``group_size``.

    Members sharing a link are connected to its minimum member rather than pairwise, so a widely
    shared link produces only one edge per member.
    """
    memberships = stage(memberships.select("member", "link").distinct())
    link_stats = memberships.groupBy("link").agg(
        F.min("member").alias("low"), F.count("*").alias("size")
    )
    shared_links = link_stats.filter(F.col("size") > 1)
    initial_edges = lookup_join(
        memberships, shared_links, ["link"], "inner"
    ).selectExpr("member AS high", "low")
    edges = stage(initial_edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)))
    member_roots = lookup_join(
        memberships.select("member").distinct(), edges, {"high": "member"}
    ).select("member", F.coalesce("low", "member").alias("root"))
    component_sizes = edges.groupBy("low").agg((F.count("*") + 1).alias("group_size"))
    return lookup_join(member_roots, component_sizes, {"low": "root"}).fillna(
        {"group_size": 1}
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum lower neighbour, if any."""
    joined = lookup_join(edges, _lowest_neighbours(edges), {"high": "low"})
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup_join(edges, _lowest_neighbours(edges), ["high"], nulls_match=True)
    return joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("leaf")
    )
    return degrees.filter("leaf AND degree > 1").isEmpty()
