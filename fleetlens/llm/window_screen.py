"""A Bloom filter over benchmark word windows (n-grams) that cheaply rules out most texts."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from fleetlens.llm.suffix_automaton import BenchmarkItem

# Odd multipliers: _FOLD is the base of the polynomial window hash, and each probe selects one bit.
_FOLD, *_PROBES = np.array(
    [xxh3_64_intdigest(bytes([n])) | 1 for n in range(13)], np.uint64
)


class WindowPrefilter:
    """Flags every text that shares a window with a benchmark item, with few false positives.

    The filter has ``2 ** address_bits`` bits (32 MB by default) regardless of the number of items.
    At the default size with ten million windows, the false positive rate is about 1 in 150,000
    windows. That rate rises as the filter fills, but there are never false negatives.
    """

    def __init__(self, items: Iterable[BenchmarkItem], address_bits: int = 28):
        self._shift = np.uint64(64 - address_bits)
        self._bits = np.zeros(max(1, (1 << address_bits) // 8), np.uint8)
        self._lengths: set[int] = set()
        for item in items:
            self._lengths.add(item.window)
            *_, hashes = _iter_window_hashes(item.words, item.window)
            np.bitwise_or.at(self._bits, *self._places(np.outer(hashes, _PROBES)))

    def suspects(self, words: Sequence[bytes]) -> bool:
        """Return whether ``words`` may contain a window from a benchmark item."""
        hashes_by_length = enumerate(
            _iter_window_hashes(words, max(self._lengths, default=0)), 1
        )
        return any(
            self._has_any(hashes)
            for n, hashes in hashes_by_length
            if n in self._lengths
        )

    def _has_any(self, hashes: np.ndarray) -> bool:
        for probe in _PROBES:
            byte_indices, bit_masks = self._places(hashes * probe)
            hashes = hashes[self._bits[byte_indices] & bit_masks != 0]
            if not len(hashes):
                return False
        return True

    def _places(self, probe_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bit_indices = (probe_hashes >> self._shift).astype(np.int64)
        return bit_indices >> 3, (1 << (bit_indices & 7)).astype(np.uint8)


def _iter_window_hashes(
    words: Sequence[bytes], max_length: int
) -> Iterator[np.ndarray]:
    """Yield an array of window hashes for each window length from 1 to ``max_length`` words."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    hashes = np.zeros(len(words) + 1, np.uint64)
    for offset in range(max_length):
        hashes = hashes[:-1] * _FOLD + word_hashes[offset:]
        yield hashes
