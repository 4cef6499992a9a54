"""Check which pieces of a BPE vocabulary can be adjacent in an encoding.

A sequence of pieces is the BPE encoding of its text if and only if the same holds for every adjacent pair (Berglund
and van der Merwe, 2023). This lets BPE be expressed as a transition constraint in a left-to-right search.
"""

from collections.abc import Iterator, Mapping

import numpy as np

NO_PIECE = -1
NO_MERGE_RANK = np.iinfo(np.int32).max
MEMO_BITS = 20


class MergeHistory:
    """The merge sequence of each piece. Every step stores the next merge's rank and the first and last symbols."""

    def __init__(self, pieces: Mapping[str, int], scores: np.ndarray):
        rank_by_id = np.unique(-scores, return_inverse=True)[1].tolist()
        self.ranks = ranks = {piece: rank_by_id[i] for piece, i in pieces.items()}
        steps = []
        self.first_steps = np.full(len(scores), NO_PIECE, np.int32)
        for piece, i in pieces.items():
            first_step = len(steps)
            for rank, symbols in self._merge(piece):
                steps.append(
                    (
                        rank,
                        pieces.get(symbols[0], NO_PIECE),
                        pieces.get(symbols[-1], NO_PIECE),
                    )
                )
            if len(symbols) == 1:
                self.first_steps[i] = first_step
        self.next_ranks, self.heads, self.tails = np.array(steps, np.int32).T.copy()
        splits = (
            (piece[:pos], piece[pos:])
            for piece in pieces
            for pos in range(1, len(piece))
        )
        pairs = sorted(
            (pieces[a] << 32 | pieces[b], ranks[a + b])
            for a, b in splits
            if a in pieces and b in pieces
        )
        self.pairs, self.pair_ranks = np.array(
            [*pairs, (np.iinfo(np.int64).max, NO_MERGE_RANK)]
        ).T.copy()
        self._memo = None

    def _merge(self, text: str) -> Iterator[tuple[int, list[str]]]:
        """Yield ``(rank, symbols)`` before each merge of a short text, then the result with ``NO_MERGE_RANK``."""
        symbols, rank = list(text), 0
        while rank != NO_MERGE_RANK:
            pair_ranks = [
                self.ranks.get(left + right, NO_MERGE_RANK)
                for left, right in zip(symbols, symbols[1:])
            ]
            rank = min(pair_ranks, default=NO_MERGE_RANK)
            yield rank, symbols
            if rank != NO_MERGE_RANK:
                pos = pair_ranks.index(rank)
                symbols[pos] += symbols.pop(pos + 1)

    def keeps_apart(self, left: str, right: str) -> bool:
        """Scalar version of ``may_follow`` that takes one pair of piece strings."""
        *_, (_, symbols) = self._merge(left + right)
        return symbols == [left, right]

    def can_form(self, piece_id: int) -> bool:
        """Return whether the merges can produce the piece."""
        return self.first_steps[piece_id] != NO_PIECE

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes each pair's text as that same pair. Recent results go in a fixed-size cache."""
        if self._memo is None:
            self._memo = np.full(1 << MEMO_BITS, -1)
        keys = left.astype(np.int64) << 31 | right
        slots = (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - MEMO_BITS)
        ).view(np.int64)
        entries = self._memo[slots]
        misses = np.flatnonzero(entries >> 1 != keys)
        self._memo[slots[misses]] = entries[misses] = keys[
            misses
        ] << 1 | self._stay_apart(left[misses], right[misses])
        return entries & 1 > 0

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges by rank, leftmost first, and check that no cross-boundary merge preempts them."""
        is_valid = np.ones(len(left), bool)
        active = np.arange(len(left))
        i = self.first_steps[left]
        j = self.first_steps[right]
        while len(active):
            boundary_pairs = self.tails[i].astype(np.int64) << 32 | self.heads[j]
            pair_idx = np.searchsorted(self.pairs, boundary_pairs)
            boundary_rank = np.where(
                self.pairs[pair_idx] == boundary_pairs,
                self.pair_ranks[pair_idx],
                NO_MERGE_RANK,
            )
            left_rank = self.next_ranks[i]
            right_rank = self.next_ranks[j]
            is_valid[active] = (boundary_rank >= left_rank) | (
                boundary_rank > right_rank
            )
            pending = is_valid[active] & (
                np.minimum(left_rank, right_rank) != NO_MERGE_RANK
            )
            active = active[pending]
            i = (i + (left_rank <= right_rank))[pending]
            j = (j + (left_rank > right_rank))[pending]
        return is_valid
