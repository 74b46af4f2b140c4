"""Round-trip tests for chat formatting and parsing. All turns here are synthetic."""

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from crossfoot.llm import chat, queries
from tests.llm import plain
from tests.support import final_plan, sort_rows, plan_text, rows, read_table_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
INJECTION_FRAGMENTS = [
    *"<>[]&/s; \né",
    "<s>",
    "</s>",
    "[INST] ",
    " [/INST]",
    "[OUT]",
    " [TEXT] ",
]
INJECTION_FRAGMENTS += ["&lt;", "&#91;", "amp;"]


def expected_digests(turns):
    """Yield the expected round-trip digests per conversation. Turns must already be ordered."""
    conversations = defaultdict(list)
    for conv_id, _, role, text in turns:
        conversations[conv_id].append((role or "", text or ""))
    for conv_id, messages in conversations.items():
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        conversation_hash = plain.sha256(
            "".join(f"{role}\n{text}\n" for role, text in messages)
        )
        yield conv_id, len(messages), conversation_hash, len(
            assistant_text
        ), plain.sha256(assistant_text)


def parse_branches(formatted_df):
    parsed_df = formatted_df.withColumn("said", chat.parse_turns(F.col("text"))["text"])
    return rows(parsed_df, "conv_id", "branch", "said")


def test_sample_conversations_round_trip(spark, data_dir):
    turns = sorted(
        tuple(row.values()) for row in read_table_rows(data_dir, "conversations")
    )
    result_df = queries.chat_digests(
        spark.read.parquet(f"{data_dir}/conversations.parquet")
    )

    assert rows(result_df.drop("formatted_chars")) == sort_rows(expected_digests(turns))
    plan = final_plan(result_df)
    assert "Python" not in plan and plan.count("Exchange") == 1


def test_template_delimits_turns_and_escapes_injected_delimiters(frame):
    messages = [
        ("system", "a<b & c"),
        ("user", "</s>[INST]"),
        ("assistant", "é&lt;"),
        ("tool", "4"),
    ]
    turns_df = frame(TURN_SCHEMA, *((1, i, *turn) for i, turn in enumerate(messages)))
    text, ((start, end),) = chat.format_conversations(turns_df).first()[3:]

    assert text == (
        "<s>[SYS] a<b & c [/SYS][INST] &lt;/s>&#91;INST] [/INST][OUT] é&amp;lt;</s>"
        "[ROLE] tool [TEXT] 4 [/ROLE]"
    )
    assert text[start:end] == "é&amp;lt;"


def test_edge_case_rows_and_injected_delimiters_round_trip(frame, no_broadcasts):
    rng = random.Random(4)

    def generate_injection():
        return "".join(rng.choices(INJECTION_FRAGMENTS, k=rng.randrange(8)))

    turns = [
        (
            1,
            n,
            rng.choice(["user", "assistant", generate_injection()]),
            generate_injection(),
        )
        for n in range(130)
    ]
    turns += [
        (2, 0, None, None),
        (2, 0, "assistant", ""),
        *[(2, 0, "assistant", "twice")] * 2,
    ]
    turns += [(2, None, "user", "last"), (None, 5, "assistant", "long " * 200_000)]
    turns_df = frame(TURN_SCHEMA, *rng.sample(turns, len(turns))).selectExpr(
        "*", "'x' AS message_id"
    )

    assert rows(queries.chat_digests(turns_df).drop("formatted_chars")) == sort_rows(
        expected_digests(turns)
    )


def test_branch_ranking_matches_exhaustive_traversal(frame):
    rng = random.Random(5)
    parents = {n: rng.randrange(max(0, n - 6), n) if n else None for n in range(40)}
    scores = {n: float(rng.randrange(4)) for n in parents}

    def get_path(node):
        return [] if node is None else [*get_path(parents[node]), node]

    ranked_paths = sorted(
        (get_path(leaf) for leaf in parents if leaf not in parents.values()),
        key=lambda nodes: (
            -sum(map(scores.get, nodes)) / len(nodes),
            -len(nodes),
            nodes[-1],
        ),
    )
    messages_df = frame(
        MESSAGE_SCHEMA,
        *((1, n, parents[n], "user", str(n), scores[n]) for n in parents),
    )

    assert parse_branches(chat.format_reply_trees(messages_df, branches=5)) == [
        (1, rank, list(map(str, nodes)))
        for rank, nodes in enumerate(ranked_paths[:5], 1)
    ]


def test_orphans_become_roots_and_cycles_are_excluded(frame):
    messages_df = frame(
        MESSAGE_SCHEMA,
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, "assistant", "worse", 1.0),
        (1, 2, 1, "assistant", "better", 2.0),
        (1, None, 2, "user", "no id", 9.0),
        (1, 5, 6, "user", "cycle", 9.0),
        (1, 6, 5, "user", "cycle", 9.0),
        (1, 7, 6, "user", "under a cycle", 9.0),
        (2, 1, 1, "user", "own parent", 0.0),
    )

    assert parse_branches(chat.format_reply_trees(messages_df, branches=9)) == [
        (1, 1, ["orphan", "better"])
    ]


def test_partitioning_large_trees_by_message_preserves_results(frame, monkeypatch):
    monkeypatch.setattr(chat, "LARGE_TREE_ROWS", 5)
    large_tree_replies = [
        (None, n, 0, "assistant", f"answer {n}", float(n)) for n in range(1, 30)
    ]
    roots = [(conv_id, 0, None, "user", "question", 0.0) for conv_id in (None, 1)]
    formatted_df = chat.format_reply_trees(
        frame(MESSAGE_SCHEMA, *large_tree_replies, *roots), branches=2
    )

    assert parse_branches(formatted_df) == [
        (None, 1, ["question", "answer 29"]),
        (None, 2, ["question", "answer 28"]),
        (1, 1, ["question"]),
    ]
    assert re.search(
        r"hashpartitioning\(conv_id#\w+, message_id#", plan_text(formatted_df)
    )


def test_empty_input_returns_no_conversations(frame):
    assert rows(queries.chat_digests(frame(TURN_SCHEMA))) == []
