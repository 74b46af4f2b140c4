"""An online Viterbi decoder that emits the minimum-cost path as soon as its survivors coalesce.

The best path into each state is a *survivor*. Survivor backpointers form a tree of
reference-counted nodes. A branch is freed when its count drops to zero. Once the root has a single
branch left, all survivors share that step, so it is emitted and discarded (based on Šrámek, Brejová
and Vinař, 2007). Memory therefore scales with the unresolved suffix rather than the input length.
No decision is ever forced, so the result matches the full dynamic programming solution.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple


class Transition(NamedTuple):
    """A state transition in one step. Cost ties go to the path whose labels sort first."""

    origin: Hashable
    target: Hashable
    cost: int
    label: object


# The transitions available from each state in one step.
Step = Mapping[Hashable, Sequence[Transition]]


@dataclass(slots=True, eq=False)
class _Node:
    """A backpointer, referenced by each of its ``branches`` and by any survivor ending here."""

    move: Transition | None
    parent: _Node | None
    references: int = 1
    branches: list[_Node] = field(default_factory=list)


class Survivor(NamedTuple):
    """The best path so far into a state."""

    state: Hashable
    cost: int
    node: _Node


class Decoder:
    """Tracks all paths from a start state that could still be optimal.

    ``survivors`` is kept in label order, so comparing two indices in that list is equivalent to
    comparing the full unresolved suffixes, regardless of their length.

    ``margin`` is an upper bound on the future cost one state can save over another. A path whose
    cost exceeds the best by more than that can neither win nor tie. It is pruned, as it would
    otherwise prevent the remaining paths from coalescing.
    """

    def __init__(self, start: Hashable, margin: float = float("inf")) -> None:
        self._margin = margin
        self._root = _Node(None, None)
        self.survivors = [Survivor(start, 0, self._root)]
        self.nodes = 1

    def advance(self, step: Step) -> list[Transition]:
        """Process one step and return the newly resolved transitions."""
        candidates = sorted(
            (survivor.cost + transition.cost, rank, transition.label, transition)
            for rank, survivor in enumerate(self.survivors)
            for transition in step.get(survivor.state, ())
        )
        best_by_state: dict[Hashable, tuple] = {}
        for cost, rank, label, transition in candidates:
            if cost <= candidates[0][0] + self._margin:
                best_by_state.setdefault(
                    transition.target, (rank, label, cost, transition)
                )
        previous = self.survivors
        self.survivors = [
            Survivor(
                transition.target, cost, self._branch(previous[rank].node, transition)
            )
            for rank, _, cost, transition in sorted(best_by_state.values())
        ]
        for survivor in previous:
            self._release(survivor.node)
        return self._coalesced()

    def unresolved(self, state: Hashable) -> list[Transition]:
        """Return the transitions of a state's survivor that ``advance`` has not emitted yet."""
        node = next(
            survivor.node for survivor in self.survivors if survivor.state == state
        )
        transitions = []
        while node is not self._root:
            transitions.append(node.move)
            node = node.parent
        return transitions[::-1]

    def _branch(self, parent: _Node, transition: Transition) -> _Node:
        node = _Node(transition, parent)
        parent.branches.append(node)
        parent.references += 1
        self.nodes += 1
        return node

    def _release(self, node: _Node) -> None:
        node.references -= 1
        while not node.references and node.parent:
            node.parent.branches.remove(node)
            node = node.parent
            node.references -= 1
            self.nodes -= 1

    def _coalesced(self) -> list[Transition]:
        common_prefix = []
        while self._root.references == 1 and self._root.branches:
            self._root = self._root.branches.pop()
            self._root.parent = None
            self.nodes -= 1
            common_prefix.append(self._root.move)
        return common_prefix


def min_cost_path(
    steps: Iterable[Step], start: Hashable, end: Hashable, margin: float = float("inf")
) -> Iterator[Transition]:
    """Yield the minimum-cost path, one transition per step, as soon as each is resolved."""
    decoder = Decoder(start, margin)
    for step in steps:
        yield from decoder.advance(step)
    yield from decoder.unresolved(end)
