"""A generalized suffix automaton over the words of benchmark items.

Each state represents the substrings that share a set of end positions (an endpos class). Its
suffix link points to the state of their longest suffix outside that class. Scanning a document
tracks the longest match ending at each word, in amortized constant time per word.
"""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple

_INFINITY = 1 << 62


class BenchmarkItem(NamedTuple):
    """A benchmark item, matched by any ``window`` consecutive entries of its ``words``."""

    item_id: Hashable
    words: Sequence[bytes]
    window: int


class SuffixAutomaton:
    """Finds all occurrences of the items' word windows, using fewer than two states per word."""

    def __init__(self, items: Sequence[BenchmarkItem]):
        self._moves: list[dict[bytes, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        for item in items:
            state = 0
            for word in item.words:
                state = self._extend(state, word)

        # Windows accepted by each state: state -> window length -> item ids.
        self._windows: dict[int, dict[int, set]] = {}
        for item in items:
            for state in self._window_states(item):
                self._windows.setdefault(state, {}).setdefault(item.window, set()).add(
                    item.item_id
                )

        # Precompute the next accepting state and the shortest window on each suffix link chain.
        self._next_marked = [0] * len(self._link)
        self._shortest = [_INFINITY] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._longest.__getitem__):
            link = self._link[state]
            self._next_marked[state] = (
                link if link in self._windows else self._next_marked[link]
            )
            self._shortest[state] = min(
                [self._shortest[link], *self._windows.get(state, ())]
            )

    def scan(self, words: Iterable[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Return the word span of the longest window ending at each word, and all matched item ids."""
        transitions = self._moves
        link = self._link
        longest = self._longest
        shortest = self._shortest
        spans, matches = [], set()
        state = match_length = 0
        for end, word in enumerate(words, 1):
            while (next_state := transitions[state].get(word)) is None and state:
                state = link[state]
                match_length = longest[state]
            if next_state:
                state = next_state
                match_length += 1
                if match_length >= shortest[state]:
                    windows = list(self._windows_ending(state, match_length))
                    spans.append((end - max(length for _, length in windows), end))
                    matches.update(windows)
        return spans, set().union(
            *(self._windows[match_state][length] for match_state, length in matches)
        )

    def _windows_ending(
        self, state: int, match_length: int
    ) -> Iterator[tuple[int, int]]:
        while state:
            yield from (
                (state, length)
                for length in self._windows.get(state, ())
                if length <= match_length
            )
            state = self._next_marked[state]

    def _window_states(self, item: BenchmarkItem) -> Iterator[int]:
        state = 0
        for count, word in enumerate(item.words, 1):
            state = self._moves[state][word]
            while self._longest[self._link[state]] >= item.window:
                state = self._link[state]
            if count >= item.window:
                yield state

    def _extend(self, last_state: int, word: bytes) -> int:
        """Return the state for the current prefix plus ``word``, creating it if needed."""
        if word in self._moves[last_state]:
            return self._solid_target(last_state, word)
        new_state = self._add_state({}, 0, self._longest[last_state] + 1)
        state = last_state
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._solid_target(state, word)
        return new_state

    def _solid_target(self, state: int, word: bytes) -> int:
        """Return a transition's target, cloning it if it also represents longer substrings."""
        target = self._moves[state][word]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), self._link[target], length)
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(self, transitions: dict[bytes, int], link: int, longest: int) -> int:
        self._moves.append(transitions)
        self._link.append(link)
        self._longest.append(longest)
        return len(self._link) - 1
