"""A generalized suffix automaton over word IDs for matching a text against item n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

# A window (n-gram) is identified by its automaton state and its width in words.
Window = tuple[int, int]


class SuffixAutomaton:
    """Accepts every contiguous word sequence in the items, using space linear in their length.

    An item's *windows* are its n-grams, where n is its entry in ``widths``. The ``items`` attribute
    maps each window to the indices of the items that contain it.
    """

    def __init__(self, items: Sequence[Sequence[int]], widths: Sequence[int]) -> None:
        self._edges: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        for words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)

        self.items: dict[Window, list[int]] = {}
        self._widths: dict[int, list[int]] = {}
        for item_index, (words, width) in enumerate(zip(items, widths, strict=True)):
            for state in set(self._window_states(words, width)):
                self.items.setdefault((state, width), []).append(item_index)
        for state, width in self.items:
            self._widths.setdefault(state, []).append(width)
        # Output links: the nearest state with a window along the suffix links, or 0 if none.
        self._marked = [0] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._longest.__getitem__):
            output_link = self._marked[self._link[state]]
            self._marked[state] = state if state in self._widths else output_link

    def windows_in(self, words: Iterable[int]) -> Iterator[tuple[int, Window]]:
        """Yield ``(end, window)`` for every match, where ``end`` is an exclusive word offset.

        Scans the words in one pass, tracking the longest suffix that occurs in any item.
        """
        edges = self._edges
        suffix_links = self._link
        state = 0
        match_length = 0
        for end, word in enumerate(words, 1):
            while state and word not in edges[state]:
                state = suffix_links[state]
                match_length = self._longest[state]
            if word in edges[state]:
                state = edges[state][word]
                match_length = match_length + 1
            output_state = self._marked[state]
            while output_state:
                for width in self._widths[output_state]:
                    if width <= match_length:
                        yield end, (output_state, width)
                output_state = self._marked[suffix_links[output_state]]

    def _window_states(self, words: Sequence[int], width: int) -> Iterator[int]:
        state = 0
        for end, word in enumerate(words, 1):
            state = self._edges[state][word]
            while self._longest[self._link[state]] >= width:
                state = self._link[state]
            if end >= width:
                yield state

    def _extend(self, last: int, word: int) -> int:
        if word in self._edges[last]:
            return self._solid_target(last, word)
        state = self._add_state({}, 0, self._longest[last] + 1)
        while last >= 0 and word not in self._edges[last]:
            self._edges[last][word] = state
            last = self._link[last]
        if last >= 0:
            self._link[state] = self._solid_target(last, word)
        return state

    def _solid_target(self, state: int, word: int) -> int:
        """Return the edge's target state, or a clone if it also represents longer sequences."""
        target = self._edges[state][word]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(dict(self._edges[target]), self._link[target], length)
        self._link[target] = clone
        while state >= 0 and self._edges[state].get(word) == target:
            self._edges[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, edges: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._edges.append(edges)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._link) - 1
