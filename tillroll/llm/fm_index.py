"""An FM-index built within a task over one shard of passages (Ferragina and Manzini, 2000).

Symbols are word ids starting at 1, and 0 terminates a passage. The index stores neither the text
nor its suffix array, only the Burrows-Wheeler transform as a wavelet tree and the longest common
prefix (LCP) array, which lets backward search shorten a match from the right (Ohlebusch, Gog and
Kügel, 2010). All passages are searched in lockstep, so every operation is vectorized.
"""

import numpy as np


class WaveletTree:
    """A sequence stored as one bit vector per level, in the pointerless wavelet matrix layout."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for shift in range(int(symbols.max()).bit_length()):
            bits = (symbols >> shift & 1).astype(bool)
            padded = np.pad(bits, (0, 32 - len(bits) % 32))
            blocks = np.packbits(padded, bitorder="little").view("<u4")
            popcounts = np.bitwise_count(blocks).astype(np.int64)
            # Each cell packs a block in its low 32 bits and the count of earlier 1s in its high bits.
            cells = (np.cumsum(popcounts) - popcounts) << 32 | blocks
            self._levels.append((cells, len(bits) - popcounts.sum()))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the entries smaller than each symbol, plus equal entries before its position."""
        for shift, (cells, n_zeros) in enumerate(self._levels):
            cell = cells[positions >> 5]
            n_ones = (cell >> 32) + np.bitwise_count(
                cell & ((1 << (positions & 31)) - 1)
            )
            positions = np.where(
                symbols >> shift & 1, n_zeros + n_ones, positions - n_ones
            )
        return positions


class FMIndex:
    """An FM-index of ``text`` in which passages flagged in ``doubled`` count as occurring twice."""

    def __init__(self, text: np.ndarray, doubled: np.ndarray):
        suffix_array, lcp = _build_suffix_array(text)
        passage_ids = np.cumsum(text == 0) - (text == 0)
        self._size = len(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._doubled = np.append(doubled[passage_ids[suffix_array]], False)
        self._shared = np.concatenate([[-1], lcp, [-1]]).astype(np.int32)
        self._previous_smaller = _previous_smaller(self._shared)
        self._next_smaller = self._size - _previous_smaller(self._shared[::-1])[::-1]

    def matching_statistics(self, query: np.ndarray) -> np.ndarray:
        """Return, per query position, the length of the longest match indexed at least twice.

        For a passage that is itself indexed, this is the longest match that also occurs elsewhere.
        All symbols in ``query`` must be within the range of the indexed symbols.
        """
        longest = np.zeros(len(query), np.int64)
        pos = np.flatnonzero(query == 0) - 1
        intervals = np.repeat([[0], [self._size]], len(pos), axis=1)
        length = np.zeros(len(pos), np.int64)
        while (active := query[pos] != 0).any():
            pos = pos[active]
            intervals = intervals[:, active]
            length = length[active]
            extended = self._preceding.sorted_rank(query[pos], intervals)
            n_matches = extended[1] - extended[0]
            is_repeat = (n_matches > 1) | (n_matches == 1) & self._doubled[extended[0]]
            longest[pos[is_repeat]] = length[is_repeat] + 1
            pos = pos - (is_repeat | (length == 0))
            parent_intervals, parent_length = self._enclosing(intervals)
            intervals = np.where(is_repeat, extended, parent_intervals)
            length = np.where(is_repeat, length + 1, parent_length)
        return longest

    def _enclosing(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval and length of each match's longest prefix that occurs more often."""
        boundary = np.where(
            self._shared[intervals[0]] > self._shared[intervals[1]],
            intervals[0],
            intervals[1],
        )
        length = np.maximum(self._shared[boundary], 0)
        parent_intervals = np.stack(
            [self._previous_smaller[boundary], self._next_smaller[boundary]]
        )
        return np.where(length > 0, parent_intervals, [[0], [self._size]]), length


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling and return it with its LCP array."""
    size = len(text)
    # Give each passage a unique terminator so that comparisons never cross passage boundaries.
    keys = np.where(text == 0, np.arange(size), text.astype(np.int64) + size)
    ranks = []
    while True:
        order = np.argsort(keys)
        rank = np.empty(size, np.int32)
        rank[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
        if rank[order[-1]] == size:
            break
        keys = rank.astype(np.int64) << 32 | np.roll(rank, -(1 << len(ranks)))
        ranks.append(rank)

    lcp = np.zeros(size - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[order[:-1] + lcp] == rank[order[1:] + lcp]) * (1 << level)
    return order, lcp


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value for each positive value."""
    previous = np.arange(-1, len(values) - 1, dtype=np.int32)
    pending = np.flatnonzero(values > 0)
    while len(pending := pending[values[previous[pending]] >= values[pending]]):
        previous[pending] = previous[previous[pending]]
    return previous
