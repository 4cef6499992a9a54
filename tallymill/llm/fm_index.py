"""An FM-index (Ferragina and Manzini, 2000) over one shard's word sequences, with batched queries.

The Burrows-Wheeler transform is stored in a wavelet tree shaped by a Shannon code, which uses less than the entropy
plus one bit per word. Matching statistics are computed by backward search with fallback to parent intervals
(Ohlebusch, Gog and Kügel, 2010).
"""

from typing import NamedTuple

import numpy as np

from tallymill.llm.arrays import change_mask, counts_to_offsets


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        self.words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self.ones_before = counts_to_offsets(np.bitwise_count(self.words)).astype(
            np.int32
        )

    def rank(self, bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each bit value before the corresponding position."""
        word_idx = positions >> 6
        mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        ones = self.ones_before[word_idx] + np.bitwise_count(
            self.words[word_idx] & mask
        )
        return np.where(bits, ones, positions - ones)


class _Level(NamedTuple):
    """The concatenated nodes at one tree depth. ``children`` and ``shifts`` are indexed by ``2 * node + bit``."""

    start: int
    bits: BitVector
    children: np.ndarray
    shifts: np.ndarray


class WaveletTree:
    """A wavelet tree over symbols numbered by descending frequency. Frequent symbols have shorter codes."""

    def __init__(self, symbols: np.ndarray):
        counts = np.bincount(symbols)
        offsets = counts_to_offsets(counts)
        self.depths = np.ceil(np.log2(len(symbols) / counts)).astype(np.int64).clip(1)
        height = self.depths[-1]
        self.codes = (offsets[:-1] << self.depths) // len(symbols) << (
            height - self.depths
        )
        self.levels = []
        for depth in range(height):
            first = np.searchsorted(self.depths, depth, side="right")
            paths = self.codes[first:] >> (height - 1 - depth)
            starts = offsets[first:-1] - offsets[first]
            is_node_start = change_mask(paths >> 1)
            nodes = np.cumsum(is_node_start) - 1
            bits = paths & 1
            # Symbols whose codes have ended sort to the front, so the remaining ones are the tail of the sequence.
            remaining = symbols[len(symbols) - (offsets[-1] - offsets[first]) :] - first
            bitvector = BitVector(bits[remaining].astype(bool))
            shifts = np.maximum.accumulate(
                starts * change_mask(paths)
            ) - bitvector.rank(bits, starts[is_node_start][nodes])
            tables = np.zeros((2, 2 * nodes[-1] + 2), np.int32)
            tables[:, 2 * nodes + bits] = (
                np.cumsum(change_mask(paths) & (self.depths[first:] > depth + 1)) - 1,
                shifts,
            )
            self.levels.append(_Level(offsets[first], bitvector, *tables))
            symbols = np.empty_like(remaining)
            symbols[
                bitvector.rank(bits[remaining], np.arange(len(remaining)))
                + shifts[remaining]
            ] = (remaining + first)

    def sorted_positions(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Compute the LF mapping: the total count of smaller symbols plus the symbol's rank at each position.

        ``positions`` has one column per entry in ``symbols``.
        """
        order = np.argsort(symbols)
        symbols = symbols[order]
        positions = positions[:, order]
        codes = self.codes[symbols]
        nodes = np.zeros(len(symbols), np.int64)
        first_active = np.searchsorted(
            self.depths[symbols], np.arange(len(self.levels)), side="right"
        )
        for depth, (level, first) in enumerate(
            zip(self.levels, first_active[first_active < len(symbols)])
        ):
            bits = codes[first:] >> (len(self.levels) - 1 - depth) & 1
            slots = 2 * nodes[first:] + bits
            ranks = level.bits.rank(
                bits.astype(bool), positions[:, first:] - level.start
            )
            positions[:, first:], nodes[first:] = (
                ranks + (level.shifts[slots] + level.start),
                level.children[slots],
            )
        mapped = np.empty_like(positions)
        mapped[:, order] = positions
        return mapped


def _build_suffix_array(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with its longest common prefix (LCP) array.

    ``ranks`` gives the sort order of the individual symbols. Its values must be less than its length, and its last
    value must be unique.
    """
    size, rank_history = len(ranks), []
    while True:
        shift = min(1 << len(rank_history), size)
        rank_history.append(ranks.astype(np.int32))
        keys = ranks * (size + 1)
        keys[: size - shift] += ranks[shift:] + 1
        suffixes = np.argsort(keys)
        ranks = np.empty_like(ranks)
        ranks[suffixes] = np.cumsum(change_mask(keys[suffixes])) - 1
        if ranks[suffixes[-1]] == size - 1:
            break
    lcp = np.zeros(size - 1, np.int32)
    for power, prefix_ranks in reversed(list(enumerate(rank_history))):
        lcp += (
            prefix_ranks[suffixes[:-1] + lcp] == prefix_ranks[suffixes[1:] + lcp]
        ).astype(np.int32) << power
    return suffixes, lcp


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value for all but the first and last values, which must be minima."""
    indices = np.arange(-1, len(values) - 1, dtype=np.int32)
    pending = np.arange(1, len(values) - 1)
    while len(pending := pending[values[indices[pending]] >= values[pending]]):
        indices[pending] = indices[indices[pending]]
    return indices


class FMIndex:
    """An FM-index over sequences of non-negative word ids, each with an owner. Matches never span two sequences.

    Suffix array intervals are stored as ``(start, end)`` columns.
    """

    def __init__(self, words: np.ndarray, lengths: np.ndarray, owners: np.ndarray):
        text = np.insert(words.astype(np.int64) + 1, counts_to_offsets(lengths)[1:], 0)
        counts = np.bincount(text)
        by_frequency = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        self.symbols = np.full(len(counts) + 1, -1)
        self.symbols[by_frequency] = np.arange(len(by_frequency))
        # Give each separator a unique rank for suffix sorting, so that comparisons stop at the end of a sequence.
        ranks = counts_to_offsets(counts[by_frequency])[self.symbols[text]]
        ranks[text == 0] += np.arange(len(lengths))
        suffixes, lcp = _build_suffix_array(ranks)
        self.size, self.transform = len(text), WaveletTree(
            self.symbols[text[suffixes - 1]]
        )
        self.common = np.pad(lcp, 1, constant_values=-1)
        next_smaller = self.size - _previous_smaller(self.common[::-1])[::-1]
        self.enclosing = np.stack([_previous_smaller(self.common), next_smaller])

        self.owners, owner_ranks = np.unique(owners, return_inverse=True)
        suffix_owners = np.append(
            np.repeat(owner_ranks, lengths + 1)[suffixes], 0
        ).astype(np.int32)
        packed = np.sort(
            self.enclosing[0, 1:-1].astype(np.int64) << 32 | self.enclosing[1, 1:-1]
        )
        lcp_intervals = np.stack(np.divmod(packed[change_mask(packed)], 1 << 32))
        self.earliest = np.tile(suffix_owners, 3)
        self.earliest[self._slots(lcp_intervals)] = np.minimum.reduceat(
            suffix_owners, lcp_intervals.T.ravel()
        )[::2]

    def _slots(self, intervals: np.ndarray) -> np.ndarray:
        """Map each interval to a unique slot: it is a single suffix, or the widest interval with its start or end."""
        start, end = intervals
        internal_slots = (
            np.where(self.common[start] > self.common[end], start, end + self.size + 1)
            + self.size
            + 1
        )
        return np.where(end - start == 1, start, internal_slots)

    def _parents(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent intervals and their LCP lengths."""
        start, end = intervals
        boundaries = np.where(self.common[start] > self.common[end], start, end)
        return self.enclosing[:, boundaries], self.common[boundaries]

    def _prepend(
        self, symbols: np.ndarray, intervals: np.ndarray, match_lengths: np.ndarray
    ) -> None:
        """Extend each match left by one symbol in place, first shortening any match that cannot be extended."""
        is_unknown = symbols < 0
        active = np.flatnonzero(symbols >= 0)
        intervals[:, is_unknown], match_lengths[is_unknown] = [[0], [self.size]], 0
        while len(active):
            extended = self.transform.sorted_positions(
                symbols[active], intervals[:, active]
            )
            found = extended[0] < extended[1]
            intervals[:, active[found]] = extended[:, found]
            match_lengths[active[found]] += 1
            active = active[~found]
            intervals[:, active], match_lengths[active] = self._parents(
                intervals[:, active]
            )

    def matching_statistics(
        self, words: np.ndarray, lengths: np.ndarray, before: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each query word, among owners less than ``before``."""
        symbols = self.symbols[np.minimum(words + 1, len(self.symbols) - 1)]
        order = np.argsort(-lengths)
        ends = counts_to_offsets(lengths)[1:][order]
        owner_limits = np.searchsorted(self.owners, before)[order]
        intervals = np.tile([[0], [self.size]], len(lengths))
        match_lengths = np.zeros(len(lengths), np.int64)
        statistics = np.zeros(len(words), np.int32)
        for step in range(1, lengths.max(initial=0) + 1):
            n_queries = np.count_nonzero(lengths >= step)
            pos = ends[:n_queries] - step
            intervals = intervals[:, :n_queries]
            match_lengths = match_lengths[:n_queries]
            self._prepend(symbols[pos], intervals, match_lengths)
            active = np.flatnonzero(match_lengths)
            while len(
                active := active[
                    self.earliest[self._slots(intervals[:, active])]
                    >= owner_limits[active]
                ]
            ):
                intervals[:, active], match_lengths[active] = self._parents(
                    intervals[:, active]
                )
                active = active[match_lengths[active] > 0]
            statistics[pos] = match_lengths
        return statistics
