"""Find the faults in conversations, and repair their structure with the cheapest edits.

Faults are found with built-in functions, and the decoder in ``turn_edits`` gets one character per
row. It works on *segments* of a bounded number of rows. Nearly every conversation is one segment
and takes a single shuffle. A longer one is spread over tasks: each of its segments is summed up as
a step, the same decoder picks the states between the segments, and then each is decoded by itself.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from crossfoot.llm import turn_edits
from crossfoot.llm.batches import Batches, map_batches
from crossfoot.llm.expressions import coalesce_to_empty
from crossfoot.llm.scratch import store
from crossfoot.llm.turn_edits import CLOSED, DELETE, INSERT, OPENING, EditCosts
from crossfoot.llm.viterbi import Transition, Step, min_cost_path
from crossfoot.operators.joins import lookup_join
from crossfoot.operators.ordering import with_row_number, with_previous
from crossfoot.session import ship_package

SEGMENT_ROWS = 2_048
FAULTS = ("blank", "duplicate", "truncated")
# The initials of the roles that may follow one another.
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_ORDER_COLUMNS = ("turn", "role", "text")
_ROWS_PER_BATCH = 4_096


@dataclass(frozen=True)
class RepairedSegments:
    """Decoded segments: those that are ``whole`` conversations, and those of ``divided`` ones."""

    whole: DataFrame
    divided: DataFrame

    def edits(self) -> DataFrame:
        """One row per edit, in the order of ``conv_id``, ``segment`` and ``step``.

        ``edit`` is the initial of Keep, Rerole, Delete or Insert. ``role`` and ``text`` are those
        after it, while ``turn``, ``old_role`` and ``fault`` describe the given row, if any.
        """
        segments = self.whole.unionByName(self.divided)
        steps = segments.select(
            "conv_id", "segment", F.posexplode("edits").alias("step", "one")
        )
        return steps.select("conv_id", "segment", "step", "one.*")

    def repaired(self) -> DataFrame:
        """The repaired ``conv_id``, ``turn``, ``role`` and ``text``. Turns ascend, with gaps."""
        turn = (F.shiftleft("segment", 32) + F.col("step")).alias("turn")
        return (
            self.edits()
            .where(F.col("edit") != DELETE)
            .select("conv_id", turn, "role", "text")
        )

    def report(self) -> DataFrame:
        """Per conversation: its faults, the edits' ``cost`` and initials, and the result's digest.

        ``gaps`` counts the turn numbers that are skipped and ``illegal`` the neighbours whose roles
        cannot follow one another. ``repaired_sha256`` covers the lines ``role:text``. Such a digest
        cannot be made in parts, so the segments of a long conversation stream through one task.
        """

        def summed(segments: DataFrame) -> DataFrame:
            kept = F.filter("edits", lambda one: one.edit != DELETE)
            lines = F.transform(
                kept, lambda one: F.concat(one.role, F.lit(":"), one.text)
            )
            return segments.select(
                "conv_id",
                "segment",
                *_COUNT_COLUMNS,
                F.array_join("edits.edit", "").alias("audit"),
                F.array_join(lines, "\n").cast("binary").alias("lines"),
            )

        in_order = summed(self.whole).unionByName(
            _partition_and_sort_segments(summed(self.divided))
        )
        counts = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
        return _map_conversations(
            in_order,
            _summarize_segments,
            f"{counts}, audit string, repaired_sha256 string",
        )


def repair_conversations(
    conversations: DataFrame,
    costs: EditCosts = EditCosts(),
    segment_rows: int = SEGMENT_ROWS,
) -> RepairedSegments:
    """Repair the rows ``conv_id``, ``turn``, ``role`` and ``text``, taken in the order of turns.

    A row's fault is the first of: ``blank`` (only ASCII white space), ``duplicate`` (the same role
    and text came earlier) and ``truncated`` (it does not end in ``.``, ``!`` or ``?``). Blank and
    duplicate rows are always deleted. A role is known by its first letter. Of equally cheap repairs
    the one whose initials sort first is taken. ``segment_rows`` has no effect on the result.

    A null role or text is empty, and a null turn comes first. Rows of one turn are ordered by role
    and text, so a repeated row is a duplicate. Rows without ``conv_id`` form one conversation. Long
    texts and conversations are used whole. Other columns are ignored, and no rows give no rows.
    """
    if segment_rows < 1:
        raise ValueError("A segment holds at least one row")
    ship_package(conversations.sparkSession)
    texts = (coalesce_to_empty(name).alias(name) for name in ("role", "text"))
    rows = conversations.select("conv_id", F.col("turn").cast("long"), *texts)
    long = store(
        rows.groupBy("conv_id")
        .count()
        .where(F.col("count") > segment_rows)
        .drop("count")
    )

    def of_long(how: str) -> DataFrame:
        return lookup_join(rows, long.side, ["conv_id"], how, nulls_match=True)

    short = _rank_rows_with_window(of_long("left_anti") if long.rows else rows)
    ends = {"entry": F.lit(OPENING), "exit": F.lit(CLOSED)}
    whole = _decode_segments(
        _build_segments(short, segment_rows).withColumns(ends), costs
    )
    if not long.rows:
        return RepairedSegments(whole, whole.limit(0))
    segments = store(
        _build_segments(_rank_rows_distributed(of_long("left_semi")), segment_rows)
    ).frame
    return RepairedSegments(
        whole, _decode_segments(_with_boundary_states(segments, costs), costs)
    )


def _rank_rows_with_window(rows: DataFrame) -> DataFrame:
    """Add each row's ``place`` of ``group_size``, its first copy's, and its ``previous`` row."""
    conversation = Window.partitionBy("conv_id")
    in_order = conversation.orderBy(*_ORDER_COLUMNS)
    placed = rows.withColumns(
        {
            "place": F.row_number().over(in_order),
            "previous": F.lag(F.struct("turn", "role")).over(in_order),
            "group_size": F.count("*").over(conversation),
        }
    )
    copies = Window.partitionBy("conv_id", "role", "text")
    return placed.withColumn("first_place", F.min("place").over(copies))


def _rank_rows_distributed(rows: DataFrame) -> DataFrame:
    """``_in_windows`` for conversations that are too long for one task."""
    placed = with_row_number(rows, ["conv_id"], _ORDER_COLUMNS).withColumn(
        "own", F.struct("turn", "role")
    )
    placed = store(placed.withColumn("digest", F.sha2("text", 256))).frame
    copies = ["conv_id", "role", "digest"]
    firsts = placed.groupBy(*copies).agg(F.min("place").alias("first_place"))
    # Joined by place, which is unique, so that a much repeated turn is no hot key.
    firsts = firsts.select(
        "conv_id", F.col("first_place").alias("place"), "first_place"
    )
    linked = with_previous(placed, ["conv_id"], "place", {"previous": "own"})
    return lookup_join(linked, firsts, ["conv_id", "place"], nulls_match=True)


def _build_segments(placed: DataFrame, segment_rows: int) -> DataFrame:
    """Each segment's ``rows``, their ``symbols`` and the counts of their faults."""
    text = F.col("text")
    fault = F.col("fault")
    initial = F.left("role", F.lit(1))
    first_fault = (
        F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(~F.col("place").eqNullSafe(F.col("first_place")), "duplicate")
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*+\z"), "truncated")
    )
    known = F.when(initial.isin(*"sua"), initial).otherwise(turn_edits.OTHER_ROLE)
    symbol = (
        F.when(fault.isNull(), known)
        .when(fault == "truncated", F.upper(known))
        .otherwise(turn_edits.MUST_GO)
    )
    row = F.struct("place", "turn", "role", "text", "fault", symbol.alias("symbol"))
    pair = F.concat(F.left("previous.role", F.lit(1)), initial)
    skipped = F.greatest(F.col("turn") - F.col("previous.turn") - 1, F.lit(0))
    end = F.when(F.col("is_last"), turn_edits.END)
    return (
        placed.withColumn("fault", first_fault)
        .groupBy("conv_id", F.expr(f"(place - 1) div {segment_rows}").alias("segment"))
        .agg(
            F.sort_array(F.collect_list(row)).alias("rows"),
            F.bool_or(F.col("place") == F.col("group_size")).alias("is_last"),
            F.sum(skipped).alias("gaps"),
            *(F.count_if(fault == name).alias(name) for name in FAULTS),
            F.count_if(~pair.isin(*VALID_ROLE_TRANSITIONS)).alias("illegal"),
        )
        .withColumn("symbols", F.concat_ws("", "rows.symbol", end))
    )


def _with_boundary_states(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Add the states in which the best repair of the whole conversation enters and exits each."""
    moves = "array<struct<origin:int,target:int,cost:long,label:int>>"
    passages = _make_row_udf(partial(turn_edits.passages, costs=costs), moves)
    steps = segments.select("conv_id", "segment", passages("symbols").alias("moves"))
    choose = partial(_choose_boundary_states, margin=costs.margin)
    states = _map_conversations(
        _partition_and_sort_segments(steps), choose, "segment long, entry int, exit int"
    )
    return lookup_join(
        segments, store(states).side, ["conv_id", "segment"], nulls_match=True
    )


def _choose_boundary_states(segments: Iterable[dict], margin: int) -> Iterator[dict]:
    def as_step(segment: dict) -> Step:
        step = defaultdict(list)
        for move in segment["moves"]:
            step[move["origin"]].append(Transition(**move))
        return step

    for number, move in enumerate(
        min_cost_path(map(as_step, segments), OPENING, CLOSED, margin)
    ):
        yield {"segment": number, "entry": move.origin, "exit": move.target}


def _decode_segments(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Replace each segment's rows by its ``edits``, and add their ``cost``."""

    def applied(edit: Column) -> Column:
        row = F.get("rows", edit.row)
        return F.struct(
            edit.kind.alias("edit"),
            F.coalesce(edit.role, row.role).alias("role"),
            F.coalesce(row.text, F.lit("")).alias("text"),
            edit.cost.alias("cost"),
            row.turn.alias("turn"),
            row.role.alias("old_role"),
            row.fault.alias("fault"),
        )

    script = "array<struct<kind:string,role:string,cost:long,row:int>>"
    decode = _make_row_udf(partial(_build_edit_script, costs=costs), script)
    cost = F.aggregate(
        "script.cost", F.lit(0).cast("long"), lambda total, one: total + one
    )
    return (
        segments.withColumn("script", decode("symbols", "entry", "exit"))
        .withColumns({"edits": F.transform("script", applied), "cost": cost})
        .select("conv_id", "segment", *_COUNT_COLUMNS, "edits")
    )


def _build_edit_script(
    symbols: str, entry: int, exit_: int, costs: EditCosts
) -> list[tuple]:
    """A segment's edits, each with the number of the row that it applies to."""
    rows = count()
    edits = turn_edits.cheapest_edits(symbols, entry, exit_, costs)
    return [(*edit, None if edit.kind == INSERT else next(rows)) for edit in edits]


def _summarize_segments(segments: Iterable[dict]) -> Iterator[dict]:
    counts = Counter()
    audits = []
    digest = hashlib.sha256()
    separator = b""
    for segment in segments:
        counts.update({name: segment[name] for name in _COUNT_COLUMNS})
        audits.append(segment["audit"])
        if segment["lines"]:
            digest.update(separator + segment["lines"])
            separator = b"\n"
    yield {**counts, "audit": "".join(audits), "repaired_sha256": digest.hexdigest()}


def _make_row_udf(function: Callable, result: str) -> Callable[..., Column]:
    """A function of a row's values as a column function, fed in Arrow batches."""
    result_type = DataType.fromDDL(result)
    arrow_type = to_arrow_type(result_type)

    def over_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(function, *(column.to_pylist() for column in columns)), arrow_type
        )

    return F.arrow_udf(over_batch, result_type)


def _partition_and_sort_segments(segments: DataFrame) -> DataFrame:
    return segments.repartition("conv_id").sortWithinPartitions("conv_id", "segment")


def _map_conversations(
    segments: DataFrame,
    function: Callable[[Iterable[dict]], Iterator[dict]],
    columns: str,
) -> DataFrame:
    """Stream the consecutive segments of each conversation through a function that yields rows."""
    schema = f"conv_id {segments.schema['conv_id'].dataType.simpleString()}, {columns}"
    arrow_schema = pa.schema(to_arrow_type(DataType.fromDDL(schema)))

    def task(batches: Batches) -> Iterator[pa.RecordBatch]:
        given = (row for batch in batches for row in batch.to_pylist())
        conversations = groupby(given, itemgetter("conv_id"))
        results = (
            {"conv_id": key, **row}
            for key, own in conversations
            for row in function(own)
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return map_batches(segments, task, schema)
