"""Format conversations as training text with a loss mask, and parse them back into turns.

The chat template is::

    <s>[SYS] rules [/SYS][INST] question [/INST][OUT] answer</s>[ROLE] tool [TEXT] result [/ROLE]

Within message text, the first character of a control token is escaped as an HTML entity, as is any
ampersand that would be parsed as one of these entities. All other text is unchanged.

Paths are computed from ids only. Message text is then shuffled once, to the task that formats its
conversation. Only text in large trees is shuffled twice, so no single task processes all of one.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossfoot.frames import union_all
from crossfoot.llm.expressions import coalesce_to_empty, exclusive_scan, substrings
from crossfoot.llm.reply_trees import best_paths
from crossfoot.llm.scratch import deduplicate_by_id, store, store_with_cleanup
from crossfoot.operators.joins import lookup_join
from crossfoot.operators.ordering import with_previous

LARGE_TREE_ROWS = 4_096
BOS_TOKEN = "<s>"
LOSS_ROLE = "assistant"
# Opening and closing delimiters per role. Other roles are named inside FALLBACK_ROLE_DELIMITERS.
ROLE_DELIMITERS = {
    "system": ("[SYS] ", " [/SYS]"),
    "user": ("[INST] ", " [/INST]"),
    "assistant": ("[OUT] ", "</s>"),
}
FALLBACK_ROLE_DELIMITERS = ("[ROLE] ", " [TEXT] ", " [/ROLE]")
_CONTROL_TOKENS = [
    BOS_TOKEN,
    *(
        token.strip()
        for delimiters in (*ROLE_DELIMITERS.values(), FALLBACK_ROLE_DELIMITERS)
        for token in delimiters
    ),
]
_ESCAPE_ENTITIES = {"&": "&amp;", "<": "&lt;", "[": "&#91;"}


def format_reply_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each conversation.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
    The result has ``conv_id``, ``branch`` (1-based), ``branch_score``, ``text`` and ``loss_spans``
    (code point offsets of the assistant's text). Paths are ranked by mean score, then by length
    descending, then by leaf id. Trees can be any size, but each path becomes one row and must fit
    in a single task.

    A null role or text is treated as empty, a null score as 0, and a null ``conv_id`` as a regular
    id. A message with a null or missing parent is a root. Messages with a null id, and those in or
    descended from a cycle, are dropped. Rows are deduplicated by id, keeping the highest score.
    Extra columns are ignored, and empty input returns an empty result.
    """
    keyed_df = messages.filter("message_id IS NOT NULL").select(
        F.struct("conv_id", "message_id").alias("key"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
        "parent_id",
        *_role_and_text_columns(),
    )
    deduped_df = deduplicate_by_id(keyed_df, "key").select(
        "key.*", *keyed_df.columns[1:]
    )
    paths_df = store_with_cleanup(lambda: best_paths(deduped_df, branches)).frame
    return _format_paths(deduped_df.drop("score", "parent_id"), paths_df, "message_id")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` like ``format_reply_trees``.

    Each turn replies to the previous one, so a conversation is a single-path tree. All rows are
    kept, including duplicates. Null turns sort last, and ties are broken by role, then text.
    """
    rows = conversations.select("conv_id", "turn", *_role_and_text_columns())

    def build_paths() -> DataFrame:
        turns_df = rows.select("conv_id", "turn").distinct()
        sorted_df = turns_df.orderBy("conv_id", F.asc_nulls_last("turn"))
        turn_ids_df = store(
            sorted_df.withColumn("message_id", F.monotonically_increasing_id())
        ).frame
        messages_df = turn_ids_df.selectExpr(
            "*", "message_id AS position", "0D AS score"
        )
        linked_df = with_previous(
            messages_df, ["conv_id"], "position", {"parent_id": "message_id"}
        )
        return lookup_join(
            best_paths(linked_df, 1),
            turn_ids_df.drop("conv_id"),
            ["message_id"],
            "inner",
        )

    return _format_paths(rows, store_with_cleanup(build_paths).frame, "turn")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of ``role`` and unescaped ``text`` structs."""
    closers = [
        delimiters[-1]
        for delimiters in (*ROLE_DELIMITERS.values(), FALLBACK_ROLE_DELIMITERS)
    ]
    parts = F.split(
        _strip_prefix(formatted, BOS_TOKEN), "|".join(map(re.escape, closers))
    )

    def parse_turn(part: Column) -> Column:
        def build_turn(role: Column, text: Column) -> Column:
            return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

        fallback_fields = F.split(
            _strip_prefix(part, FALLBACK_ROLE_DELIMITERS[0]),
            re.escape(FALLBACK_ROLE_DELIMITERS[1]),
        )
        role_cases = (
            F.when(
                part.startswith(opener),
                build_turn(F.lit(role), _strip_prefix(part, opener)),
            )
            for role, (opener, _) in ROLE_DELIMITERS.items()
        )
        return F.coalesce(
            *role_cases, build_turn(fallback_fields[0], F.get(fallback_fields, 1))
        )

    return F.transform(F.array_remove(parts, ""), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by ``loss_spans``, concatenated without a separator."""
    return F.array_join(F.transform(substrings(formatted, loss_spans), unescape), "")


def escape(text: Column) -> Column:
    """Escape ``text`` so that it contains no control tokens."""
    for char, entity in _ESCAPE_ENTITIES.items():
        suffixes = [
            token[1:]
            for token in (*_ESCAPE_ENTITIES.values(), *_CONTROL_TOKENS)
            if token[0] == char
        ]
        pattern = f"{re.escape(char)}(?={'|'.join(map(re.escape, suffixes))})"
        text = F.regexp_replace(text, pattern, entity)
    return text


def unescape(text: Column) -> Column:
    """Restore the original text from the output of ``escape``."""
    for char, entity in reversed(_ESCAPE_ENTITIES.items()):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def _role_and_text_columns() -> list[Column]:
    return [coalesce_to_empty(name).alias(name) for name in ("role", "text")]


def _format_paths(rows: DataFrame, paths_df: DataFrame, message: str) -> DataFrame:
    """Format each path using the text in ``rows``. ``message`` names the shared message id column."""
    path_position = F.struct("branch", "branch_score", "height").alias("place")
    combined_df = union_all([rows, paths_df.select("conv_id", message, path_position)])
    tree_hash = F.xxhash64("conv_id")
    tree_sizes_df = rows.groupBy(tree_hash.alias("tree")).count()
    large_trees = store(
        tree_sizes_df.filter(F.col("count") > LARGE_TREE_ROWS).select("tree")
    )
    if large_trees.rows:
        small_trees_df = large_trees.joined_to(
            combined_df, {"tree": tree_hash}, "left_anti"
        )
        subsets = [
            small_trees_df.repartition("conv_id"),
            large_trees.joined_to(combined_df, {"tree": tree_hash}, "left_semi"),
        ]
    else:
        subsets = [combined_df.repartition("conv_id")]
    return _written(union_all(_collect_path_turns(df, message) for df in subsets))


def _collect_path_turns(both: DataFrame, message: str) -> DataFrame:
    """Collect each path's delimited ``turns`` in root-to-leaf order.

    ``both`` is the union of message rows and path rows. It is not shuffled again if it is already
    partitioned by ``conv_id``.
    """
    path_positions = F.collect_list("place").over(
        Window.partitionBy("conv_id", message)
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(-F.col("height"), "role", "text"))
    )
    return (
        both.withColumn("places", path_positions)
        .filter("place IS NULL")
        .select("conv_id", "role", "text", F.inline("places"))
        .groupBy("conv_id", "branch", "branch_score")
        .agg(F.transform(sorted_turns, _marked).alias("turns"))
    )


def _marked(turn: Column) -> Column:
    def get_delimiter(index: int, fallback: Column) -> Column:
        role_cases = (
            F.when(turn.role == role, delimiters[index])
            for role, delimiters in ROLE_DELIMITERS.items()
        )
        return F.coalesce(*role_cases, fallback)

    fallback_opener = F.concat(
        F.lit(FALLBACK_ROLE_DELIMITERS[0]),
        escape(turn.role),
        F.lit(FALLBACK_ROLE_DELIMITERS[1]),
    )
    return F.struct(
        get_delimiter(0, fallback_opener).alias("opener"),
        escape(turn.text).alias("text"),
        get_delimiter(1, F.lit(FALLBACK_ROLE_DELIMITERS[2])).alias("closer"),
        (turn.role == LOSS_ROLE).alias("learned"),
    )


def _written(paths_df: DataFrame) -> DataFrame:
    def build_loss_span(turn: Column, offset: Column) -> Column:
        start = len(BOS_TOKEN) + offset + F.length(turn.opener)
        end = start + F.length(turn.text)
        return F.when(turn.learned, F.struct(start.alias("start"), end.alias("end")))

    parts = F.transform(
        "turns", lambda turn: F.concat(turn.opener, turn.text, turn.closer)
    )
    lengths = F.transform("parts", lambda part: F.length(part))
    offsets = exclusive_scan(lengths, lambda acc, length: acc + length)
    return paths_df.withColumn("parts", parts).select(
        "conv_id",
        "branch",
        "branch_score",
        F.concat(F.lit(BOS_TOKEN), F.array_join("parts", "")).alias("text"),
        F.array_compact(F.zip_with("turns", offsets, build_loss_span)).alias(
            "loss_spans"
        ),
    )


def _strip_prefix(text: Column, prefix: str) -> Column:
    return F.substr(text, F.lit(len(prefix) + 1))
