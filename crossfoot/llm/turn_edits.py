"""Edits that repair a conversation's role order, expressed as steps for the Viterbi decoder.

A valid conversation is either empty or an optional system turn followed by user/assistant pairs.
Each row is encoded as one *symbol*: the first letter of its role (uppercase if its text is
truncated), or ``MUST_GO`` if the row must be deleted. ``END`` follows the last row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache
from typing import NamedTuple

from crossfoot.llm.viterbi import Decoder, Transition, Step, min_cost_path

KEEP, REROLE, DELETE, INSERT = "KRDI"
OTHER_ROLE, MUST_GO, END = "x-$"
SYMBOLS = "suaxSUAX-$"

OPENING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, CLOSED = range(5)
OPEN_STATES = (OPENING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT)
# Maps each state to the expected role and the resulting state.
_EXPECTED_TURN = dict.fromkeys(OPEN_STATES, ("user", AFTER_USER)) | {
    AFTER_USER: ("assistant", AFTER_ASSISTANT)
}
# A third consecutive insertion would only return to the state reached after the first.
_MAX_INSERTS = 2


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit type. ``truncated`` is an extra penalty for retaining a truncated turn."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.truncated) < 0 or self.insert < 1:
            raise ValueError(
                "No edit can cost less than 0, and an insertion must cost something"
            )

    @property
    def margin(self) -> int:
        """Upper bound on the cost one state can save over another.

        At most, it avoids inserting a user/assistant pair and deleting a system turn.
        """
        return 2 * self.insert + self.delete


class Edit(NamedTuple):
    """An edit's one-letter code, the ``role`` it assigns (if any), and its cost."""

    kind: str
    role: str | None
    cost: int


@lru_cache(maxsize=1 << 12)
def cheapest_edits(
    symbols: str, entry: int, exit_: int, costs: EditCosts
) -> tuple[Edit, ...]:
    """Return the minimum-cost edits between two states, breaking ties by edit code order."""
    steps = map(_build_transitions(costs).get, symbols)
    path = min_cost_path(steps, entry, exit_, costs.margin)
    return tuple(edit for transition in path for edit in transition.label)


def passages(symbols: str, costs: EditCosts) -> list[Transition]:
    """Collapse consecutive rows into one step: the best paths through them from each state.

    Each label is the rank of the path's edits, so decoding the collapsed steps breaks ties the same
    way as decoding row by row.
    """
    transitions = []
    for entry in OPEN_STATES:
        decoder = Decoder(entry, costs.margin)
        for step in map(_build_transitions(costs).get, symbols):
            decoder.advance(step)
        ranked = enumerate(decoder.survivors)
        transitions += [
            Transition(entry, survivor.state, survivor.cost, rank)
            for rank, survivor in ranked
        ]
    return transitions


@cache
def _build_transitions(costs: EditCosts) -> dict[str, Step]:
    """Build the best transition per symbol and state pair: any insertions, then the row's edit."""

    def find_best_transitions(symbol: str, origin: int) -> list[Transition]:
        candidates, state, insertions = [], origin, ()
        for _ in range(_MAX_INSERTS + 1):
            for target, row_edits in _row_edits(symbol, state, costs):
                edits = (*insertions, *row_edits)
                candidates.append(
                    Transition(origin, target, sum(edit.cost for edit in edits), edits)
                )
            role, state = _EXPECTED_TURN[state]
            insertions += (Edit(INSERT, role, costs.insert),)
        by_cost_desc = sorted(candidates, key=lambda t: (t.cost, t.label), reverse=True)
        return list(
            {transition.target: transition for transition in by_cost_desc}.values()
        )

    return {
        symbol: {state: find_best_transitions(symbol, state) for state in OPEN_STATES}
        for symbol in SYMBOLS
    }


def _row_edits(
    symbol: str, state: int, costs: EditCosts
) -> Iterator[tuple[int, list[Edit]]]:
    if symbol == END:
        if state in (OPENING, AFTER_ASSISTANT):
            yield CLOSED, []
        return
    yield state, [Edit(DELETE, None, costs.delete)]
    if symbol == MUST_GO:
        return
    penalty = costs.truncated if symbol.isupper() else 0
    role, target = _EXPECTED_TURN[state]
    if symbol.lower() == role[0]:
        yield target, [Edit(KEEP, None, penalty)]
    else:
        yield target, [Edit(REROLE, role, costs.rerole + penalty)]
    if symbol.lower() == "s" and state == OPENING:
        yield AFTER_SYSTEM, [Edit(KEEP, None, penalty)]
