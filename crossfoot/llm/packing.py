"""Best-fit bin packing of an entire corpus, in bulk-synchronous steps.

Each step range-sorts the unassigned pieces together with the gaps in open sequences, largest first.
A sweep in that order pushes each gap onto a stack and pops one for each piece. A piece therefore
gets the smallest free gap it fits, and the higher-ranked piece wins when two compete for a gap. The
sweep is distributed: the stack height at each row is derived from counts per size, and a piece's
gap is the preceding row at the same height. Long unmatched pieces open new sequences, unless a
sequence just opened has room for them. The gaps are then updated and the remaining pieces retried.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from crossfoot.frames import column, union_all
from crossfoot.llm.scratch import StoredTable, store
from crossfoot.operators.joins import lookup_join

# The length threshold for opening a new sequence decays by this factor at every step, so the
# number of steps is bounded by the capacity, regardless of the corpus.
OPENING_SHARE = 0.5
# ``monotonically_increasing_id`` stores the row number within a partition in the lower 33 bits.
_BITS_PER_SLICE = 33


def pack_best_fit(pieces: DataFrame, capacity: int, keys: Sequence[str]) -> DataFrame:
    """Pack pieces into sequences by best fit, adding ``sequence_id`` (from 0) and ``offset``.

    The pieces in a sequence are contiguous from offset 0, with a total ``length`` of at most
    ``capacity``. Ties are broken by ``keys``, so the result does not depend on the partitioning.

    Every row is assigned, including duplicates and rows with null keys. A length that is null,
    below 1 or above the capacity raises an error. Other columns are preserved, but ``sequence_id``
    and ``offset`` are replaced. Empty input produces empty output.
    """
    size = F.col("length").cast("long")
    length_error = F.raise_error(
        F.lit(f"A piece's length must be from 1 to {capacity}")
    )
    state = _store_state(
        pieces.drop("sequence_id", "offset").select(
            F.when(size.between(1, capacity), size)
            .otherwise(length_error)
            .alias("size"),
            F.lit(True).alias("is_piece"),
            F.xxhash64(*map(column, keys)).alias("rank"),
            F.monotonically_increasing_id().alias("serial"),
            F.lit(None).cast("long").alias("sequence_id"),
            F.struct("*").alias("piece"),
        )
    )
    states = [state]
    sweep = _SweepState(capacity, opening_size=capacity, opened=0)
    while state.figures["waiting"]:
        entries = union_all(
            [
                state.frame.filter("sequence_id IS NULL"),
                _remaining_capacity(state, capacity),
            ]
        )
        sorted_entries = store(
            entries.orderBy(F.desc("size"), "is_piece", "rank", "serial").withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        opening_size = OPENING_SHARE * min(sweep.opening_size, state.figures["longest"])
        sweep = _SweepState(capacity, opening_size, sweep.opened)
        state = _store_state(_assign_sequences(sorted_entries.frame, sweep))
        sorted_entries.discard()
        states.append(state)

    packed = union_all(
        step.frame.filter("is_piece AND sequence_id IS NOT NULL") for step in states
    )
    window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank", "serial")
    offset = F.sum("size").over(window) - F.col("size")
    return packed.withColumn("offset", offset).select(
        "piece.*", "sequence_id", "offset"
    )


def fill_sequences(pieces: DataFrame, capacity: int, keys: Sequence[str]) -> DataFrame:
    """Pack pieces and concatenate their binary ``ids`` into one row per sequence.

    The result has ``sequence_id``, its unpadded ``ids``, and its ``pieces`` in order, each with
    ``offset``, ``length`` and the ``keys``. The ids are excluded from the packing steps and are
    shuffled only once. Edge cases are handled as in ``pack_best_fit``; other columns are ignored.
    """
    row_id = F.monotonically_increasing_id().alias("_number")
    indexed = store(pieces.select(*map(column, keys), "length", "ids", row_id)).frame
    packed = pack_best_fit(indexed.drop("ids"), capacity, keys)
    joined = lookup_join(
        indexed, packed.select("_number", "sequence_id", "offset"), ["_number"]
    )
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", *map(column, keys), "ids"))
    )
    token_ids = F.aggregate(
        parts["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    metadata = F.transform(parts, lambda part: part.dropFields("ids"))
    return joined.groupBy("sequence_id").agg(
        token_ids.alias("ids"), metadata.alias("pieces")
    )


def _store_state(entries: DataFrame) -> StoredTable:
    pending = F.when(F.isnull("sequence_id"), F.col("size"))
    return store(
        entries,
        waiting=F.count(pending),
        longest=F.max(pending),
        shortest=F.min(pending),
    )


def _remaining_capacity(state: StoredTable, capacity: int) -> DataFrame:
    """Return the gaps in open sequences that can still fit an unassigned piece.

    A gap that fits the longest piece several times is split, so its parts are filled in one step.
    """
    max_size = state.figures["longest"]
    num_pending = state.figures["waiting"]
    available = F.coalesce(
        F.sum(F.when(~F.col("is_piece"), F.col("size"))), F.lit(capacity)
    )
    used = F.sum(F.when(F.col("is_piece"), F.col("size")).otherwise(0))
    return (
        state.frame.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg((available - used).alias("room"))
        .filter(F.col("room") >= state.figures["shortest"])
        .withColumn(
            "parts", F.expr(f"greatest(1, least(room div {max_size}, {num_pending}))")
        )
        .withColumn("serial", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .selectExpr(
            "(room + serial) div parts AS size",
            "false AS is_piece",
            "sequence_id AS rank",
            "serial",
            "sequence_id",
        )
    )


@dataclass
class _SweepState:
    """Running state of a sweep over runs of same-size pieces or gaps.

    ``room`` is the remaining capacity of the most recently opened sequence. ``fresh`` is a heap of
    the gaps in the other sequences this sweep opened, and ``spare`` counts those large enough for
    any remaining piece.
    """

    capacity: int
    opening_size: float
    opened: int
    height: int = 0
    lowest: int = 0
    room: int = 0
    fresh: list[tuple[int, int]] = field(default_factory=list)
    spare: int = 0

    def advance(self, run: Row) -> dict:
        """Advance past a run and return the starting state needed to assign its rows.

        The stack is empty for pieces at or below height ``lowest``. The first ``openers`` of them
        get consecutive slots starting at ``place``, with ``capacity // size`` slots per sequence.
        """
        start_state = {**run.asDict(), "height": self.height, "lowest": self.lowest}
        first_slot = self.opened * (self.capacity // run.size) - self.room // run.size
        self.height += -run.rows if run.is_piece else run.rows
        num_unmatched = max(0, self.lowest - self.height)
        self.lowest -= num_unmatched
        while self.fresh and -self.fresh[0][0] >= run.size:
            self.spare += heapq.heappop(self.fresh)[1]
        num_deferred = min(num_unmatched, self.spare)
        self.spare -= num_deferred
        num_to_assign = (
            num_unmatched - num_deferred if run.size > self.opening_size else 0
        )
        self._open(num_to_assign, run.size)
        return {**start_state, "place": first_slot, "openers": num_to_assign}

    def _open(self, num_pieces: int, size: int) -> None:
        overflow = num_pieces - self.room // size
        if overflow <= 0:
            self.room -= num_pieces * size
            return
        num_full, remainder = divmod(overflow - 1, self.capacity // size)
        heapq.heappush(self.fresh, (-(self.room % size), 1))
        heapq.heappush(self.fresh, (-(self.capacity % size), num_full))
        self.opened += num_full + 1
        self.room = self.capacity - (remainder + 1) * size


def _assign_sequences(entries: DataFrame, sweep: _SweepState) -> DataFrame:
    """Set ``sequence_id`` on each piece in the sorted ``entries`` that this step assigns.

    There are at most two runs per size plus one per partition, regardless of the row count.
    """
    run_keys = ["slice", "size", "is_piece"]
    with_partition = entries.withColumn("slice", F.shiftright("row", _BITS_PER_SLICE))
    runs = with_partition.groupBy(*run_keys).agg(
        F.min("row").alias("first"), F.count("*").alias("rows")
    )
    sorted_runs = sorted(runs.collect(), key=lambda run: run.first)
    run_states = pa.Table.from_pylist([sweep.advance(run) for run in sorted_runs])
    gap_sequence_id = F.lag("sequence_id").over(
        Window.partitionBy("level").orderBy("row")
    )
    new_sequence_id = F.when(
        F.expr("lowest - level < openers"),
        F.expr(f"(place + lowest - level) div ({sweep.capacity} div size)"),
    )
    return (
        with_partition.join(
            F.broadcast(entries.sparkSession.createDataFrame(run_states)), run_keys
        )
        .withColumn(
            "level", F.expr("height + if(is_piece, first - row, row - first + 1)")
        )
        .withColumn(
            "sequence_id", F.coalesce("sequence_id", gap_sequence_id, new_sequence_id)
        )
        .select(*entries.drop("row").columns)
    )
