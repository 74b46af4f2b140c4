"""Ranking and running aggregates over groups of any size.

A window function processes each group in a single task, and one group (a metric, a month, a large
shop) can hold much of the data. These operators return the same results while distributing each
group across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossfoot.frames import union_all
from crossfoot.operators.joins import lookup_join
from crossfoot.storage import materialize

# Positions per block in a running aggregate. Each group has one carry-over row per block.
BLOCK_ROWS = 2_048
MAX_BROADCAST_OFFSETS = 100_000
# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_BITS_PER_PARTITION = 33


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``place``.

    Up to ``windowGroupLimitThreshold``, Spark limits each input partition to ``n`` rows per group
    before the shuffle. Larger values of ``n`` fall back to ranking every row.
    """
    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if n <= int(threshold):
        window = Window.partitionBy(*group_cols).orderBy(*order_by)
        ranked_df = df.withColumn("place", F.row_number().over(window))
    else:
        ranked_df = with_row_number(df, group_cols, order_by).drop("group_size")
    return ranked_df.filter(F.col("place") <= n).withColumn(
        "place", F.col("place").cast("int")
    )


def with_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    name: str = "position",
) -> DataFrame:
    """Add an ID that increases in each group's sort order but is not necessarily consecutive.

    A global sort splits the rows into balanced partitions. IDs are assigned within each partition
    and checkpointed so that they are stable across task retries.
    """
    sorted_df = df.orderBy(*group_cols, *order_by)
    return materialize(sorted_df.withColumn(name, F.monotonically_increasing_id()))


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    max_broadcast: int = MAX_BROADCAST_OFFSETS,
) -> DataFrame:
    """Add a 1-based row number per group (``place``) and ``group_size``; return rows in that order.

    The row number is the row's position in its partition plus its group's row count in preceding
    partitions. These offsets are broadcast only if there are at most ``max_broadcast`` of them.
    """
    indexed_df = with_position(df, group_cols, order_by, "_row")
    indexed_df = indexed_df.withColumn(
        "_slice", F.shiftright("_row", _BITS_PER_PARTITION)
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative_rows = F.sum("_rows").over(group_window.orderBy("_slice"))
    offsets_df = materialize(
        indexed_df.groupBy(*group_cols, "_slice")
        .agg(F.count("*").alias("_rows"), F.max("_row").alias("_last_row"))
        .select(
            *group_cols,
            "_slice",
            (cumulative_rows - F.col("_last_row")).alias("_offset"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    can_broadcast = offsets_df.count() <= max_broadcast
    ranked_df = (
        lookup_join(
            indexed_df,
            F.broadcast(offsets_df) if can_broadcast else offsets_df,
            [*group_cols, "_slice"],
            nulls_match=True,
        )
        .withColumn("place", F.col("_row") + F.col("_offset"))
        .drop("_slice", "_row", "_offset")
    )
    return ranked_df if can_broadcast else ranked_df.orderBy(*group_cols, "place")


def running_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    columns: Mapping[str, str],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each ``output: input`` in ``columns``."""
    return _running_aggregate(
        df,
        group_cols,
        position_col,
        columns,
        block_rows,
        combine=F.sum,
        block_value=F.sum,
        last_row=0,
    )


def forward_fill(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    columns: Sequence[str],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Fill nulls in ``columns`` with the last preceding non-null value in the group."""
    return _with_last_non_null(
        df, group_cols, position_col, {name: name for name in columns}, block_rows, 0
    )


def with_previous(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    columns: Mapping[str, str],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add the last preceding non-null value for each ``output: input`` in ``columns``."""
    return _with_last_non_null(df, group_cols, position_col, columns, block_rows, -1)


def _with_last_non_null(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    columns: Mapping[str, str],
    block_rows: int,
    last_row: int,
) -> DataFrame:
    return _running_aggregate(
        df,
        group_cols,
        position_col,
        columns,
        block_rows,
        combine=lambda name: F.last(name, ignorenulls=True),
        block_value=lambda name: F.max_by(
            name, F.when(F.isnotnull(name), F.col(position_col))
        ),
        last_row=last_row,
    )


def _running_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    columns: Mapping[str, str],
    block_rows: int,
    *,
    combine: Callable[[str], Column],
    block_value: Callable[[str], Column],
    last_row: int,
) -> DataFrame:
    """Compute a running aggregate ordered by ``position_col``, an integer unique within its group.

    Positions are split into blocks of bounded size. Each block starts with an extra carry-over row
    holding the aggregate of all preceding blocks, so the window only has to span one block.
    """
    input_cols = list(dict.fromkeys(columns.values()))
    blocks_df = df.withColumn("_block", F.floor(F.col(position_col) / block_rows))
    carry_window = Window.partitionBy(*group_cols).orderBy("_block")
    carry_window = carry_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_df = (
        blocks_df.groupBy(*group_cols, "_block")
        .agg(*(block_value(name).alias(name) for name in input_cols))
        .select(
            *group_cols,
            "_block",
            *(combine(name).over(carry_window).alias(name) for name in input_cols),
        )
    )
    block_window = Window.partitionBy(*group_cols, "_block").orderBy(
        F.asc_nulls_first(position_col)
    )
    block_window = block_window.rowsBetween(Window.unboundedPreceding, last_row)
    return (
        union_all([blocks_df, carry_df])
        .withColumns(
            {
                output: combine(name).over(block_window)
                for output, name in columns.items()
            }
        )
        .filter(F.isnotnull(position_col))
        .drop("_block")
    )
