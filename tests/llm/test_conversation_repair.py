"""Test Viterbi conversation repair against an exhaustive search over edit scripts."""

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from crossfoot.llm import turn_edits
from crossfoot.llm.conversation_repair import repair_conversations
from crossfoot.llm.turn_edits import CLOSED, END, OPENING, EditCosts, cheapest_edits
from crossfoot.llm.viterbi import Decoder
from tests.support import final_plan, sort_rows, rows

# All chat turns below are synthetic test data.
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def searched(turns, costs=EditCosts()):
    """Find the minimum-cost repair of ``(role, text, fault)`` turns by uniform-cost search.

    Return the cost, the edit script as one-letter codes, and the repaired turns.
    """
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, script, consumed, repaired = heapq.heappop(heap)
        role_codes = "".join(role[:1] or "?" for role, _ in repaired)
        if (consumed, role_codes) in visited or not re.fullmatch(
            "s?(ua)*u?", role_codes
        ):
            continue
        visited.add((consumed, role_codes))
        if consumed == len(turns) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, script, repaired
        candidates = [
            (costs.insert, "I", [(role, "")]) for role in ("user", "assistant")
        ]
        for role, text, fault in turns[consumed : consumed + 1]:
            candidates.append((costs.delete, "D", []))
            if fault in (None, "truncated"):
                penalty = costs.truncated if fault else 0
                candidates.append((penalty, "K", [(role, text)]))
                candidates += [
                    (penalty + costs.rerole, "R", [(r, text)])
                    for r in ("user", "assistant")
                ]
        for edit_cost, edit_code, added_turns in candidates:
            entry = (
                cost + edit_cost,
                script + edit_code,
                consumed + (edit_code != "I"),
                (*repaired, *added_turns),
            )
            heapq.heappush(heap, entry)


def reference_report(input_rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in input_rows:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    return sort_rows(
        (conv_id, *reference_metrics(sorted(turns)))
        for conv_id, turns in conversations.items()
    )


def reference_metrics(sorted_turns):
    turn_numbers = {turn for has_number, turn, _, _ in sorted_turns if has_number}
    turns = []
    for _, _, role, text in sorted_turns:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        faults = {
            "blank": not last_char,
            "duplicate": (role, text) in [turn[:2] for turn in turns],
            "truncated": last_char not in ".!?",
        }
        turns.append((role, text, next(filter(faults.get, faults), None)))
    cost, script, repaired = searched(turns)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *(
            sum(turn[2] == fault for turn in turns)
            for fault in ("blank", "duplicate", "truncated")
        ),
        sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)),
        cost,
        script,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )


def random_turns(seed, num_conversations, max_rows):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 3 + ["system", "tool", "agent", "User", "", None]
    endings = [".", "!", "? \n", ".", ".", "", ". "]
    return [
        (
            conv_id,
            None if rng.random() < 0.05 else rng.randrange(2 * max_rows),
            rng.choice(roles),
            rng.choice(
                [None, " \t", *(f"t{rng.randrange(max_rows)}{end}" for end in endings)]
            ),
        )
        for conv_id in [None, *range(num_conversations)]
        for _ in range(rng.randrange(1, max_rows))
    ]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(3, 7, 1, 2), EditCosts(2, 2, 2, 0)]
)
def test_short_sequences_get_min_cost_script_with_lexicographic_tiebreak(costs):
    for symbols in (
        sequence for size in range(5) for sequence in product("suaxUS-", repeat=size)
    ):
        faults = (
            "blank" if s == "-" else "truncated" if s.isupper() else None
            for s in symbols
        )
        turns = [(symbol.lower(), "", fault) for symbol, fault in zip(symbols, faults)]
        edits = cheapest_edits("".join(symbols) + END, OPENING, CLOSED, costs)
        actual = sum(edit.cost for edit in edits), "".join(edit.kind for edit in edits)

        assert actual == searched(turns, costs)[:2], symbols


def test_decoder_emits_edits_incrementally_with_bounded_backpointer_tree():
    rng, costs = random.Random(1), EditCosts()
    symbols = [
        rng.choice("suaU-") if rng.random() < 0.2 else expected
        for expected in "ua" * 10_000
    ]
    decoder = Decoder(OPENING, costs.margin)
    emitted_count = 0
    max_nodes = 0
    for symbol in symbols:
        emitted_count += len(
            decoder.advance(turn_edits._build_transitions(costs)[symbol])
        )
        max_nodes = max(max_nodes, decoder.nodes)

    assert emitted_count > len(symbols) - 50
    assert max_nodes < 100


@pytest.mark.parametrize(("length", "start"), [(20_000, ""), (20_001, "D")])
def test_first_edit_can_depend_on_last_row(length, start):
    edits = cheapest_edits("u" * length + END, OPENING, CLOSED, EditCosts())

    assert "".join(edit.kind for edit in edits) == start + "KR" * 10_000


@pytest.mark.parametrize("segment_rows", [1, 7, 1_000])
def test_report_matches_reference_for_any_segment_size(frame, segment_rows):
    input_rows = random_turns(segment_rows, 120, 30) + [
        (-1, n, "user", f"{n}.") for n in range(41)
    ]
    repairs = repair_conversations(
        frame(TURN_SCHEMA, *input_rows), segment_rows=segment_rows
    )

    assert rows(repairs.report()) == reference_report(input_rows)


def test_repair_lists_each_edit_and_uses_one_shuffle(frame):
    long_text = "word " * 400_000 + "end."
    turns_df = frame(
        TURN_SCHEMA,
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Why?"),
        (1, 1, "user", "Why?"),
        (1, 4, "user", long_text),
        (2, 0, "assistant", "Hello."),
    )
    conflicting_columns = dict.fromkeys(
        ["place", "fault", "segment", "count", "rows"], F.lit(1)
    )
    repairs = repair_conversations(
        turns_df.withColumns(conflicting_columns), EditCosts(delete=6)
    )

    assert rows(
        repairs.edits(), "conv_id", "step", "edit", "old_role", "role", "fault"
    ) == [
        (1, 0, "K", "system", "system", None),
        (1, 1, "K", "user", "user", None),
        (1, 2, "D", "user", "user", "duplicate"),
        (1, 3, "R", "user", "assistant", None),
        (2, 0, "I", None, "user", None),
        (2, 1, "K", "assistant", "assistant", None),
    ]
    texts = [row[-1] for row in rows(repairs.repaired())]
    assert texts == ["Be brief.", "Why?", long_text, "", "Hello."]
    assert final_plan(repairs.report()).count("Exchange") == 1


def test_empty_input_returns_no_rows(frame):
    repairs = repair_conversations(frame(TURN_SCHEMA))

    assert not rows(repairs.report()) and not rows(repairs.repaired())
