"""Histogram-based bin packing of pieces into fixed-capacity sequences.

Each step applies a packing pattern as many times as the counts allow, so runtime and plan size
depend on the sequence capacity rather than the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A sequence layout with ``pieces[length]`` pieces per length, repeated ``sequences`` times."""

    pieces: Counter
    sequences: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that cover the histogram exactly, using few sequences.

    Lengths are processed in descending order, looking for one, two or three other pieces that
    exactly fill the remaining capacity. Pieces without an exact fit are deferred to a final
    best-fit pass, along with the pieces that fit beside them. Otherwise the short pieces would
    be packed with each other, leaving the long ones in underfilled sequences.
    """
    remaining = _RemainingPieces(histogram, capacity)
    patterns, residuals = [], Counter()
    for longest in sorted(histogram, reverse=True):
        while remaining.counts[longest]:
            pieces = remaining.fill(longest)
            repeats = remaining.consume(pieces)
            if sum(pieces.elements()) == capacity:
                patterns.append(PackingPattern(pieces, repeats))
            else:
                residuals.update(
                    {length: copies * repeats for length, copies in pieces.items()}
                )
    return patterns + _best_fit_decreasing(residuals, capacity)


class _RemainingPieces:
    """Counts of unassigned pieces, with lookup tables of reachable length sums.

    The tables are indexed by sum and count the ordered singles, pairs and triples of available
    lengths with that sum. A single lookup rules out most gaps. Candidates are then validated
    against the counts, since a combination may use the same length more than once.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        self._singles = (self.counts > 0).astype(np.int64)
        self._pairs = np.convolve(self._singles, self._singles)[: capacity + 1]
        self._triples = np.convolve(self._pairs, self._singles)[: capacity + 1]

    def fill(self, length: int) -> Counter:
        """Select available pieces for one sequence, starting with a piece of ``length``.

        Greedily adds the longest piece that fits until the gap can be filled exactly or nothing
        else fits.
        """
        available = self.counts.copy()
        selected = Counter()
        gap = self.capacity
        while length:
            copies = int(min(available[length], max(1, gap // length - 3)))
            selected[length] += copies
            available[length] -= copies
            gap -= copies * length
            if exact_fit := (
                (gap,)
                if available[gap]
                else self._pair(gap, available) or self._triple(gap, available)
            ):
                return selected + Counter(exact_fit)
            length = int(np.flatnonzero(available[: gap + 1]).max(initial=0))
        return selected

    def consume(self, pieces: Counter) -> int:
        """Subtract a combination as many times as possible and return the repeat count."""
        repeats = int(
            min(self.counts[length] // copies for length, copies in pieces.items())
        )
        for length, copies in pieces.items():
            self.counts[length] -= repeats * copies
            if not self.counts[length]:
                self._withdraw(length)
        return repeats

    def _pair(self, gap: int, available: np.ndarray) -> tuple[int, ...]:
        """Return the most balanced pair of lengths summing to ``gap``, or an empty tuple.

        Preferring balanced pairs saves short pieces, which are the easiest to place, for last.
        """
        if not self._pairs[gap]:
            return ()
        longer = np.arange((gap + 1) // 2, gap)
        matches = longer[
            (available[longer] > (2 * longer == gap)) & (available[gap - longer] > 0)
        ]
        return (int(matches[0]), gap - int(matches[0])) if len(matches) else ()

    def _triple(self, gap: int, available: np.ndarray) -> tuple[int, ...]:
        if not self._triples[gap]:
            return ()
        longest = np.arange((gap + 2) // 3, gap)
        for first in longest[
            (available[longest] > 0) & (self._pairs[gap - longest] > 0)
        ].tolist():
            available[first] -= 1
            pair = self._pair(gap - first, available)
            available[first] += 1
            if pair:
                return (first, *pair)
        return ()

    def _withdraw(self, length: int) -> None:
        """Remove a length from the tables using the binomial expansion of (singles - one_hot)^n."""

        def shift(table: np.ndarray, multiple: int) -> np.ndarray:
            return np.append(np.zeros(multiple * length, np.int64), table)[: len(table)]

        one_hot = (np.arange(self.capacity + 1) == length).astype(np.int64)
        self._triples += 3 * (shift(self._singles, 2) - shift(self._pairs, 1)) - shift(
            one_hot, 2
        )
        self._pairs += shift(one_hot, 1) - 2 * shift(self._singles, 1)
        self._singles -= one_hot


def _best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign pieces, longest first, to the fullest sequences with enough remaining capacity."""
    bins: list[tuple[int, PackingPattern]] = []

    def get_gap(entry: tuple[int, PackingPattern]) -> int:
        return entry[0]

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            idx = bisect_left(bins, length, key=get_gap)
            gap, current = (
                bins.pop(idx)
                if idx < len(bins)
                else (capacity, PackingPattern(Counter(), remaining))
            )
            copies = min(gap // length, remaining)
            repeats = min(current.sequences, remaining // copies)
            updated = PackingPattern(
                current.pieces + Counter({length: copies}), repeats
            )
            insort(bins, (gap - copies * length, updated), key=get_gap)
            if current.pieces and repeats < current.sequences:
                insort(
                    bins,
                    (gap, PackingPattern(current.pieces, current.sequences - repeats)),
                    key=get_gap,
                )
            remaining -= copies * repeats
    return [pattern for _, pattern in bins]
