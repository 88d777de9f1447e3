"""A generalised suffix automaton that recognises every word n-gram in a collection of items."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """An automaton whose states group n-grams with the same end positions. State 0 is the empty sequence.

    ``longest`` is the length of each state's longest n-gram, and ``link`` is its suffix link: the state of the
    longest suffix it does not contain. ``windows`` maps a state and length to the items that have that n-gram
    as a window. ``marked`` is the nearest state with windows along the suffix links, or 0 if there is none.
    """

    edges: list[dict[int, int]]
    link: list[int]
    longest: list[int]
    windows: dict[int, dict[int, set[int]]]
    marked: list[int]

    @classmethod
    def of(cls, items: Sequence[Sequence[int]], window_size: int) -> "SuffixAutomaton":
        """Build the automaton. An item with fewer than ``window_size`` words is indexed as a single window."""
        automaton = cls([{}], [-1], [0], {}, [])
        for item in items:
            state = 0
            for word in item:
                state = automaton._extend(state, word)

        for item_index, item in enumerate(items):
            width = min(window_size, len(item))
            for state in automaton._window_states(item, width):
                automaton.windows.setdefault(state, defaultdict(set))[width].add(
                    item_index
                )
        marked = automaton.marked
        marked.extend([0] * len(automaton.edges))
        for state in sorted(range(1, len(marked)), key=automaton.longest.__getitem__):
            marked[state] = (
                state if state in automaton.windows else marked[automaton.link[state]]
            )
        return automaton

    def stream(self, words: Iterable[int]) -> Iterator[tuple[int, int, int, int]]:
        """Yield (end position, longest match length, state, width) for each indexed window found in ``words``."""
        edges, link, longest, windows, marked = self
        state = match_length = 0
        for position, word in enumerate(words):
            while state and word not in edges[state]:
                state = link[state]
                match_length = longest[state]
            state = edges[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            suffix = marked[state]
            while suffix:
                yield from (
                    (position, match_length, suffix, width)
                    for width in windows[suffix]
                    if width <= match_length
                )
                suffix = marked[link[suffix]]

    def _window_states(self, item: Sequence[int], width: int) -> Iterator[int]:
        state = 0
        for prefix_length, word in enumerate(item, 1):
            state = self.edges[state][word]
            while self.longest[self.link[state]] >= width:
                state = self.link[state]
            if prefix_length >= width:
                yield state

    def _extend(self, last_state: int, word: int) -> int:
        """Extend the automaton from ``last_state`` with ``word`` and return the resulting state."""
        if word in self.edges[last_state]:
            return self._exact_successor(last_state, word)
        new_state = self._add_state({}, 0, self.longest[last_state] + 1)
        state = last_state
        while state >= 0 and word not in self.edges[state]:
            self.edges[state][word] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the state whose longest n-gram is that of ``state`` plus ``word``, cloning the target if needed."""
        target = self.edges[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self.edges[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.edges[state].get(word) == target:
            self.edges[state][word] = clone
            state = self.link[state]
        return clone

    def _add_state(
        self, edges: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.edges.append(edges)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.edges) - 1
