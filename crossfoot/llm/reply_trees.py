"""Find root-to-leaf paths in reply trees using pointer-doubling self-joins (binary lifting)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfoot.frames import union_all
from crossfoot.llm.scratch import StoredTable, store
from crossfoot.operators.joins import lookup_join
from crossfoot.operators.ordering import top_n_per_group

# Materialize the paths after this many joins to keep query plans and shuffle files small.
_JOINS_PER_PLAN = 3


def best_paths(messages: DataFrame, max_branches: int) -> DataFrame:
    """Return the messages on each conversation's top-ranked root-to-leaf paths.

    ``messages`` has one row per ``conv_id`` and ``message_id``, with ``parent_id`` and ``score``.
    The result has ``conv_id``, ``branch`` (1-based), ``branch_score``, ``message_id`` and ``height``
    above the leaf. Paths are ranked by highest mean score, then longest path, then leaf id.
    """
    ancestor_tables = _build_ancestor_tables(messages)
    order = [F.desc("branch_score"), F.desc("span"), "message_id"]
    scored_leaves = _find_leaves(ancestor_tables).withColumn(
        "branch_score", F.col("total") / F.col("span")
    )
    branch_cols = ["conv_id", "branch", "branch_score"]
    paths = top_n_per_group(scored_leaves, ["conv_id"], order, max_branches).selectExpr(
        "conv_id", "int(place) AS branch", "branch_score", "message_id", "0L AS height"
    )
    # Each height is a unique sum of power-of-two jumps, so every ancestor is reached exactly once.
    for level, table in reversed(list(enumerate(ancestor_tables[:-1]))):
        jumps = table.frame.filter("ancestor IS NOT NULL").drop("span", "total")
        stack_expr = f"stack(2, message_id, height, ancestor, height + {1 << level})"
        paths = (
            _join_on_message(paths, jumps, "message_id", "left")
            .selectExpr(*branch_cols, f"{stack_expr} AS (message_id, height)")
            .filter("message_id IS NOT NULL")
        )
        if level and level % _JOINS_PER_PLAN == 0:
            paths = store(paths).frame
    return paths


def _find_leaves(ancestor_tables: list[StoredTable]) -> DataFrame:
    """Return the leaf messages connected to a root, with each path's ``span`` and ``total``."""
    rooted = (table.frame.filter("ancestor IS NULL") for table in ancestor_tables)
    parents = ancestor_tables[0].frame.selectExpr(
        "conv_id", "ancestor AS message_id", "true AS answered"
    )
    return (
        union_all([*rooted, parents])
        .groupBy("conv_id", "message_id")
        .agg(*(F.max(name).alias(name) for name in ("span", "total", "answered")))
        .filter("answered IS NULL")
    )


def _build_ancestor_tables(messages: DataFrame) -> list[StoredTable]:
    """Build one table per level k that maps each message to its ``ancestor`` 2**k steps up.

    ``span`` and ``total`` are the message count and score sum along the path, excluding that
    ancestor. Once a message's jump goes past its root, it is omitted from later levels.
    """
    unresolved_count = F.count("ancestor")
    base_level = messages.selectExpr(
        "conv_id", "message_id", "parent_id AS ancestor", "1L AS span", "score AS total"
    )
    ancestor_tables = [store(base_level, climbing=unresolved_count)]
    # If no message reaches a root at some level, the rest are in a cycle or descend from one.
    while 0 < ancestor_tables[-1].figures["climbing"]:
        unresolved = ancestor_tables[-1].frame.filter("ancestor IS NOT NULL")
        lookup_dfs = [
            unresolved,
            *(table.frame.filter("ancestor IS NULL") for table in ancestor_tables),
        ]
        ancestor_lookup = union_all(lookup_dfs).select(
            "conv_id",
            "message_id",
            F.struct("ancestor", "span", "total").alias("above"),
        )
        next_level = _join_on_message(
            unresolved, ancestor_lookup, "ancestor", "left"
        ).selectExpr(
            "conv_id",
            "message_id",
            "above.ancestor",
            "span + coalesce(above.span, 0) AS span",
            "total + coalesce(above.total, 0) AS total",
        )
        ancestor_tables.append(store(next_level, climbing=unresolved_count))
        if ancestor_tables[-1].figures["climbing"] == ancestor_tables[-1].rows:
            break
    return ancestor_tables


def _join_on_message(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str
) -> DataFrame:
    return lookup_join(
        df,
        lookup_df,
        {"conv_id": "conv_id", "message_id": join_key},
        how,
        nulls_match=True,
    )
