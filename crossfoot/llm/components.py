"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfoot.llm.scratch import StoredTable, store
from crossfoot.operators.joins import lookup_join


def find_connected_components(edges_df: DataFrame) -> StoredTable:
    """Map each connected ``node`` to its ``root``, the smallest node in its component.

    ``edges_df`` has two integer columns. Roots have no output row of their own. Self-loops,
    duplicate edges and edges with a null endpoint are ignored. High-degree nodes are handled with
    partial aggregation and a join that Spark can split on skew, so no single task collects all of
    a node's neighbours.
    """
    valid_df = edges_df.toDF("one", "other").filter("one != other")
    edges = store(
        valid_df.select(
            F.greatest(*valid_df.columns).alias("node"),
            F.least(*valid_df.columns).alias("root"),
        )
    )
    steps = cycle([_large_star, _small_star])
    unchanged_steps = 0
    while edges.rows and unchanged_steps < 2:
        star_step = next(steps)
        updated_df = (
            star_step(edges.frame)
            .groupBy("node", "root")
            .agg(F.max("moved").alias("moved"))
        )
        previous_edges = edges
        edges = store(updated_df, moved=F.count_if("moved"))
        previous_edges.discard()
        unchanged_steps = 0 if edges.figures["moved"] else unchanged_steps + 1
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return lookup_join(edges, _smallest_neighbours(edges), {"centre": "root"}).select(
        "node",
        F.coalesce("smallest", "root").alias("root"),
        F.isnotnull("smallest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    is_changed = F.col("root") != F.col("smallest")
    return lookup_join(edges, _smallest_neighbours(edges), {"centre": "node"}).select(
        F.when(is_changed, F.col("root")).otherwise(F.col("node")).alias("node"),
        F.col("smallest").alias("root"),
        is_changed.alias("moved"),
    )


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("node").alias("centre")).agg(
        F.min("root").alias("smallest")
    )
