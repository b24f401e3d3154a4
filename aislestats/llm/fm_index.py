"""An FM-index over the word ids of one shard (Ferragina and Manzini, JACM 2005).

The index stores the Burrows-Wheeler transform in a wavelet tree, plus a sampled suffix array. It
stores neither the text nor the full suffix array. All query methods are vectorized. Matches are
represented as half-open suffix array intervals: ``intervals[0]`` holds the start rows and
``intervals[1]`` the end rows.
"""

from __future__ import annotations

import numpy as np

from aislestats.llm.batches import is_run_start

_END_OF_TEXT = 0
_ONE = np.uint64(1)


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        mask = (_ONE << (positions & 63).view(np.uint64)) - _ONE
        return self._before.take(word_idx) + np.bitwise_count(
            self._words.take(word_idx) & mask
        )

    def is_set(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the bit at each position is set."""
        return (
            self._words.take(positions >> 6) >> (positions & 63).view(np.uint64)
        ) & _ONE == _ONE


class WaveletTree:
    """An integer sequence stored as one bit vector per level (pointerless wavelet matrix layout).

    Levels start at the least significant bit, so the leaves are sorted. A traversal therefore ends
    at the number of smaller symbols plus the symbol's rank, as required by backward search.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for bit in range(int(symbols.max(initial=1)).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the elements smaller than each symbol, plus equal elements before its position."""
        for bit, level in enumerate(self._levels):
            ranks = level.rank(positions)
            positions = positions - ranks
            positions += ((symbols >> bit) & 1) * (level.zeros + ranks - positions)
        return positions

    def sorted_place(self, positions: np.ndarray) -> np.ndarray:
        """Map each position to the index of its element after a stable sort."""
        for level in self._levels:
            ranks = level.rank(positions)
            positions = np.where(
                level.is_set(positions), level.zeros + ranks, positions - ranks
            )
        return positions


class PhraseIndex:
    """An index for finding and locating phrases of word ids. Matches never cross text boundaries.

    One in every ``sample_every`` suffix positions is stored. Locating any other position takes up
    to that many LF-mapping steps.
    """

    def __init__(
        self, ids: np.ndarray, bounds: np.ndarray, sample_every: int = 16
    ) -> None:
        symbols = _insert_sentinels(ids, bounds)
        suffix_array = build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]
        is_sampled = (suffix_array % sample_every == 0) | (bwt == _END_OF_TEXT)
        samples = suffix_array[is_sampled]
        self._size = len(symbols)
        self._transform = WaveletTree(bwt)
        self._sampled = BitVector(is_sampled)
        self._samples = samples - np.searchsorted(
            np.flatnonzero(symbols == _END_OF_TEXT), samples
        )

    def search(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the suffix array interval of each phrase ``ids[start:start + length]``.

        Every word in the phrases must be present in the index.
        """
        intervals = np.tile([[0], [self._size]], len(starts))
        for step in range(1, lengths.max(initial=0) + 1):
            active = np.flatnonzero((lengths >= step) & (intervals[0] < intervals[1]))
            symbols = ids[starts[active] + lengths[active] - step] + 1
            intervals[:, active] = self._transform.sorted_rank(
                symbols, intervals.take(active, axis=1)
            )
        return intervals

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position in the indexed ids for each suffix array row."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._sampled.is_set(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_place(rows[~is_sampled])
            steps += 1
        return positions


class PrecedenceIndex:
    """An index that matches texts only against texts with a lower owner id, such as a document id.

    When backward search cannot extend a match, it uses the longest common prefix (LCP) array to
    fall back to the parent interval (Ohlebusch, Gog and Kuegel, SPIRE 2010). All texts advance one
    word per vectorized step, so many short texts are much faster than one long text.
    """

    def __init__(
        self, ids: np.ndarray, bounds: np.ndarray, owner_ids: np.ndarray
    ) -> None:
        symbols = _insert_sentinels(ids, bounds)
        suffix_array = build_suffix_array(symbols)
        self._all_rows = np.array([[0], [len(symbols)]])
        self._transform = WaveletTree(symbols[suffix_array - 1])
        self._shared = _build_lcp_array(symbols, suffix_array)
        self._shorter_before = _previous_smaller_indices(self._shared)
        self._shorter_after = (
            len(symbols) - _previous_smaller_indices(self._shared[::-1])[::-1]
        )
        self._owners = _RangeMinimumQuery(
            np.repeat(owner_ids, np.diff(bounds) + 1)[suffix_array]
        )

    def matching_statistics(
        self, ids: np.ndarray, bounds: np.ndarray, owner_ids: np.ndarray
    ) -> np.ndarray:
        """Return the length, in words, of the longest match starting at each word.

        Only indexed texts with a lower owner id can match. ``ids`` must not exceed the largest
        indexed word id.
        """
        statistics = np.zeros(len(ids), np.int64)
        starts, pos = bounds[:-1], bounds[1:] - 1
        intervals = np.tile(self._all_rows, len(starts))
        lengths = np.zeros(len(starts), np.int64)
        while len(active := np.flatnonzero(pos >= starts)):
            starts = starts[active]
            pos = pos[active]
            owner_ids = owner_ids[active]
            lengths = lengths[active]
            previous = intervals.take(active, axis=1)
            intervals = self._transform.sorted_rank(ids[pos] + 1, previous)
            unmatched = self._owners.minimum(*intervals) >= owner_ids
            retry = unmatched & (lengths > 0)
            lengths += 1
            intervals[:, unmatched], lengths[unmatched] = self._enclosing(
                *previous[:, unmatched]
            )
            statistics[pos] = lengths
            pos = pos - ~retry
        return statistics

    def _enclosing(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent LCP interval of each match and that interval's prefix length."""
        boundary = np.where(self._shared[low] >= self._shared[high], low, high)
        parents = np.stack(
            [self._shorter_before[boundary], self._shorter_after[boundary]]
        )
        return (
            np.where(self._shared[boundary] > 0, parents, self._all_rows),
            self._shared[boundary],
        )


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    End-of-text sentinels sort first, in order of position. The last symbol must be a sentinel.
    """
    is_sentinel = symbols == _END_OF_TEXT
    ranks = np.where(
        is_sentinel, np.cumsum(is_sentinel), symbols + np.count_nonzero(is_sentinel)
    )
    suffix_array = np.arange(len(symbols))
    tied_rows = np.arange(len(symbols))
    prefix_length = 1
    while len(tied_rows):
        starts = suffix_array[tied_rows]
        sort_keys = (ranks[starts] << 32) | ranks.take(
            starts + prefix_length, mode="clip"
        )
        order = sort_keys.argsort()
        starts = starts[order]
        is_group_start = is_run_start(sort_keys[order])
        suffix_array[tied_rows] = starts
        ranks[starts] = np.maximum.accumulate(tied_rows * is_group_start)
        tied_rows = tied_rows.compress(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        prefix_length *= 2
    return suffix_array


class _RangeMinimumQuery:
    """Range minimum queries backed by a bottom-up segment tree."""

    def __init__(self, values: np.ndarray) -> None:
        self._levels = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self._levels.append(values)

    def minimum(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        minima = np.full(len(low), np.iinfo(np.int64).max)
        pending = np.arange(len(low))
        for level in self._levels:
            active = np.flatnonzero(low < high)
            pending = pending[active]
            low = low[active]
            high = high[active]
            minima[pending] = np.minimum(
                minima[pending], np.minimum(level[low], level[high - 1])
            )
            low, high = (low + 1) >> 1, high >> 1
        return minima


def _insert_sentinels(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.insert(ids.astype(np.int32) + 1, bounds[1:], _END_OF_TEXT)


def _build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor, plus a trailing zero."""
    lcp = np.zeros(len(suffix_array) + 1, np.int32)
    rows = np.arange(1, len(suffix_array))
    left = suffix_array[:-1]
    right = suffix_array[1:]
    while len(rows):
        matches = np.flatnonzero(
            (symbols[left] == symbols[right]) & (symbols[left] != _END_OF_TEXT)
        )
        rows = rows[matches]
        left = left[matches] + 1
        right = right[matches] + 1
        lcp[rows] += 1
    return lcp.astype(np.min_scalar_type(lcp.max()))


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest preceding smaller value for each positive value."""
    previous = np.arange(-1, len(values) - 1, dtype=np.int32)
    pending = np.flatnonzero(values)
    while len(
        pending := pending.compress(values[previous[pending]] >= values[pending])
    ):
        previous[pending] = previous[previous[pending]]
    return previous
