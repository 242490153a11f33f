"""Sort keys for the difference cover (DC3) algorithm.

A string is an array of integer symbols in which 0 separates passages. Keys are only built for
prefixes without a 0, so comparisons never cross a passage boundary.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from fleetlens.llm.suffixes.records import dense_ranks, concat_fields, to_records

# The sample is the positions 1 and 2 modulo 3. For each shift, these are the two residues that it
# maps into the sample. Every pair of residues occurs, which makes {1, 2} a difference cover.
_RESIDUES_BY_SHIFT = ((1, 2), (0, 1), (2, 0))
# For each residue, the two shifts that map it into the sample.
_SHIFTS_BY_RESIDUE = np.array([(1, 2), (0, 1), (0, 2)])


@dataclass(frozen=True)
class SymbolAccessor:
    """A function that reads a block's symbols from its row, and the symbol width in bytes."""

    of: Callable[[dict], np.ndarray]
    width: int


def take_sample_positions(values: np.ndarray) -> np.ndarray:
    """Return the values at positions 1 modulo 3, followed by those at positions 2 modulo 3."""
    return np.concatenate([values[1::3], values[2::3]])


def find_full_prefix_positions(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the positions that start a run of ``depth`` symbols without a separator."""
    separator_counts = np.cumsum(np.append(False, symbols == 0), dtype=np.int32)
    return np.flatnonzero(separator_counts[depth:] == separator_counts[:-depth])


@dataclass(frozen=True)
class TupleKeys:
    """Sort keys that store short prefixes verbatim, at all positions or only at sampled ones."""

    letters: SymbolAccessor
    depth: int
    sampled: bool = False

    def extract(self, row: dict, select_positions: Callable = np.asarray) -> tuple:
        """Return the block length, the positions chosen by ``select_positions``, and their keys."""
        symbols = self.letters.of(row)
        positions = find_full_prefix_positions(symbols, self.depth)
        positions = select_positions(
            positions[positions % 3 != 0] if self.sampled else positions
        )
        buffer = _SymbolBuffer(symbols, self.letters.width)
        return len(symbols), positions, buffer.at(positions, self.depth)

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        """Return ranks below ``len(keys)`` that preserve the order and equality of the prefixes."""
        return dense_ranks(keys)


@dataclass(frozen=True)
class MergeKeys:
    """Sort keys for long prefixes, built from sampled suffixes ranked by ``ranked`` leading symbols.

    For any two positions, a common shift of 0, 1 or 2 symbols maps both into the sample. They are
    compared by the skipped symbols, then by the sample ranks, then by the remaining symbols up to
    ``depth``. A key holds its residue, two leading symbols, two ranks and those trailing symbols.
    """

    letters: SymbolAccessor
    sample_ranks: SymbolAccessor
    ranked: int
    depth: int

    def extract(self, row: dict, select_positions: Callable = np.asarray) -> tuple:
        """Return the block length, the positions chosen by ``select_positions``, and their keys."""
        symbols = self.letters.of(row)
        ranks = np.zeros(len(symbols), np.int64)
        ranks[1::3], ranks[2::3] = np.split(
            self.sample_ranks.of(row), [len(ranks[1::3])]
        )
        positions = select_positions(find_full_prefix_positions(symbols, self.depth))
        residues = positions % 3
        buffer = _SymbolBuffer(symbols, self.letters.width)
        shifted_ranks = (
            ranks[positions + shifts[residues]] for shifts in _SHIFTS_BY_RESIDUE.T
        )
        fields = [
            residues.astype(np.uint8)[:, None],
            buffer.at(positions, 2),
            *(to_records(rank, self.sample_ranks.width) for rank in shifted_ranks),
            buffer.at(positions + self.ranked, self.depth - self.ranked),
        ]
        return len(symbols), positions, concat_fields(*fields)

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        """Merge the three residue classes, ranking each key by the total number of smaller keys."""
        class_indexes = [np.flatnonzero(keys[:, 0] == residue) for residue in range(3)]
        class_keys = [keys.take(indexes, axis=0) for indexes in class_indexes]
        smaller_counts = [np.zeros(len(indexes), np.int64) for indexes in class_indexes]
        for shift, (left, right) in enumerate(_RESIDUES_BY_SHIFT):
            pair_keys = np.vstack(
                [self._shifted(class_keys[r], r, shift) for r in (left, right)]
            )
            left_ranks, right_ranks = np.split(
                dense_ranks(pair_keys), [len(class_indexes[left])]
            )
            left_counts, right_counts = (
                _count_smaller_ranks(side, len(pair_keys))
                for side in (left_ranks, right_ranks)
            )
            smaller_counts[left] += (left_counts + right_counts).take(left_ranks)
            smaller_counts[right] += left_counts.take(right_ranks)
        merged_ranks = np.empty(len(keys), np.int64)
        for indexes, counts in zip(class_indexes, smaller_counts):
            merged_ranks[indexes] = counts
        return merged_ranks

    def _shifted(self, keys: np.ndarray, residue: int, shift: int) -> np.ndarray:
        """Return the comparison fields for keys of one residue class under the given shift."""
        skipped_bytes = shift * self.letters.width
        rank_width = self.sample_ranks.width
        ranks_start = 1 + 2 * self.letters.width
        rank_offset = ranks_start + rank_width * list(
            _SHIFTS_BY_RESIDUE[residue]
        ).index(shift)
        tail_offset = ranks_start + 2 * rank_width + skipped_bytes
        rank = keys[:, rank_offset : rank_offset + rank_width]
        return concat_fields(
            keys[:, 1 : 1 + skipped_bytes], rank, keys[:, tail_offset:]
        )


def _count_smaller_ranks(ranks: np.ndarray, max_rank: int) -> np.ndarray:
    """For each rank up to ``max_rank``, count the values in ``ranks`` that are smaller."""
    return np.cumsum(np.bincount(ranks + 1, minlength=max_rank + 1))


class _SymbolBuffer:
    """A byte buffer of symbols for slicing fixed-length substrings as records."""

    def __init__(self, symbols: np.ndarray, width: int):
        self._bytes = concat_fields(to_records(symbols, width)).ravel()
        self._width = width

    def at(self, positions: np.ndarray, count: int) -> np.ndarray:
        record_width = count * self._width
        window_count = max(0, len(self._bytes) // self._width - count + 1)
        windows = np.ndarray(
            window_count, f"V{record_width}", self._bytes, strides=(self._width,)
        )
        return windows[positions].view(np.uint8).reshape(-1, record_width)
