"""Streaming Viterbi search for the best sequence of pieces, using windows whose size depends only on the longest piece.

A window commits its pieces up to the latest boundary where all surviving paths converge. Any suffix of a best path is
the best path from the boundary where it starts, so the overlapping windows of a long run can be decoded in parallel,
each from its own first character. Once the committed paths of two adjacent windows intersect, the second is correct
from that point on. Periodic text can keep two paths misaligned indefinitely. In that case the search falls back to a
single sliding window, which advances until it intersects the path of a later window.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

from tallymill.llm.arrays import (
    interval_mask,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
)
from tallymill.llm.merges import NO_PIECE
from tallymill.llm.vocabulary import CODE_POINT_BITS, Vocabulary

# Stride and overlap between consecutive windows of a run, in multiples of the longest piece length.
STRIDE_PIECES, OVERLAP_PIECES = 9, 3
# Size of the sliding-window decoder's LRU cache of whether one piece may follow another.
PAIR_CACHE_SIZE = 1 << 16


def _forward_pass(
    vocabulary: Vocabulary, chars: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple:
    """Run the Viterbi forward pass over all windows in lockstep, one character at a time.

    Returns the lattice cell of each window's first boundary and, for every boundary, the length and id of the last
    piece on the best path to it. Ties are broken in favour of the longer last piece.
    """
    cell_offsets = counts_to_offsets(sizes + 1)
    best_scores = np.zeros(cell_offsets[-1])
    lengths = np.ones(cell_offsets[-1], np.int32)
    ids = np.full(cell_offsets[-1], NO_PIECE, np.int32)
    unknown_score = vocabulary.unknown_score
    active_windows = np.arange(len(sizes))
    for position in range(1, sizes.max(initial=0) + 1):
        active_windows = active_windows[sizes[active_windows] >= position]
        cells = cell_offsets[active_windows] + position
        ends = starts[active_windows] + position
        nodes = np.zeros(len(active_windows), np.int64)
        best_scores[cells] = best_scores[cells - 1] + unknown_score
        for length in range(1, min(position, vocabulary.longest) + 1):
            edge_keys = nodes << CODE_POINT_BITS | chars[ends - length]
            nodes = np.searchsorted(vocabulary.edges, edge_keys)
            matched = np.flatnonzero(vocabulary.edges[nodes] == edge_keys)
            if not len(matched):
                break
            cells = cells[matched]
            ends = ends[matched]
            nodes = nodes[matched] + 1
            pieces = vocabulary.node_pieces[nodes]
            candidate_scores = best_scores[cells - length] + vocabulary.scores[pieces]
            improved = np.flatnonzero(
                (pieces != NO_PIECE) & (candidate_scores >= best_scores[cells])
            )
            if vocabulary.merges:
                prev_ids = ids[cells[improved] - length]
                allowed = prev_ids == NO_PIECE
                allowed[~allowed] = vocabulary.merges.may_follow(
                    prev_ids[~allowed], pieces[improved[~allowed]]
                )
                improved = improved[allowed]
            improved_cells = cells[improved]
            (
                best_scores[improved_cells],
                lengths[improved_cells],
                ids[improved_cells],
            ) = (candidate_scores[improved], length, pieces[improved])
    return cell_offsets[:-1], lengths, ids


def _find_convergence_points(
    lengths: np.ndarray, last_cells: np.ndarray, max_piece_length: int
) -> np.ndarray:
    """Return each window's latest boundary shared by all surviving paths, meaning those a piece could still extend."""
    paths = last_cells[:, None] - np.arange(max_piece_length)
    while (is_ahead := paths > paths.min(axis=1, keepdims=True)).any():
        paths[is_ahead] -= lengths[paths[is_ahead]]
    return paths[:, 0]


def _committed_path_mask(
    lengths: np.ndarray, first_cells: np.ndarray, last_cells: np.ndarray
) -> np.ndarray:
    """Return a mask of the cells on the path from each window's first cell to its last committed cell, inclusive."""
    on_path = np.zeros(len(lengths), bool)
    cells = last_cells
    while len(cells):
        on_path[cells], active = True, cells > first_cells
        cells = cells[active] - lengths[cells[active]]
        first_cells = first_cells[active]
    return on_path


class _SlidingWindowDecoder:
    """Sequential Viterbi decoder that processes a single run one character at a time."""

    def __init__(self, vocabulary: Vocabulary, chars: np.ndarray):
        self._vocabulary = vocabulary
        self._scores = vocabulary.scores.tolist()
        self._text = chars.tobytes().decode("utf-32-le")
        self._keeps_apart = vocabulary.merges and lru_cache(PAIR_CACHE_SIZE)(
            vocabulary.merges.keeps_apart
        )

    def commits(self, start: int, end: int) -> Iterator[tuple[int, int]]:
        """Yield the end offset and id of each piece after boundary ``start``. The window grows only until paths converge."""
        min_width = width = OVERLAP_PIECES * self._vocabulary.longest
        cells = [(0.0, 0, NO_PIECE)]
        unknown_score = self._vocabulary.unknown_score
        for position in range(start + 1, end + 1):
            cells.append(
                self._best_step(
                    cells, position, (cells[-1][0] + unknown_score, 1, NO_PIECE)
                )
            )
            if position == end or len(cells) > width:
                paths = set(
                    range(
                        len(cells)
                        - (1 if position == end else self._vocabulary.longest),
                        len(cells),
                    )
                )
                while len(paths) > 1:
                    paths.remove(last := max(paths))
                    paths.add(last - cells[last][1])
                convergence_cell = cell = paths.pop()
                pieces = []
                while cell:
                    pieces.append((start + cell, cells[cell][2]))
                    cell -= cells[cell][1]
                yield from reversed(pieces)
                cells = cells[convergence_cell:]
                start = start + convergence_cell
                width = max(min_width, 2 * len(cells))

    def _best_step(
        self, cells: list[tuple], position: int, best: tuple
    ) -> tuple[float, int, int]:
        """Return the score and last piece length and id of the best path to ``position``, or ``best`` if none beats it."""
        text = self._text
        ids = self._vocabulary.ids
        may_follow = self._keeps_apart
        for length in range(min(len(cells), self._vocabulary.longest), 0, -1):
            if (
                piece_id := ids.get(piece := text[position - length : position])
            ) is not None:
                prev_score, prev_length, prev_id = cells[-length]
                if (
                    candidate := (prev_score + self._scores[piece_id], length, piece_id)
                ) > best:
                    is_unconstrained = not may_follow or prev_id == NO_PIECE
                    if is_unconstrained or may_follow(
                        text[position - length - prev_length : position - length], piece
                    ):
                        best = candidate
        return best


def segment(
    vocabulary: Vocabulary, chars: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Segment runs of characters. Returns a mask of the characters that end a piece, and the piece id at each of them."""
    is_piece_end = np.zeros(len(chars), bool)
    piece_ids = np.zeros(len(chars), np.int32)
    stride = STRIDE_PIECES * vocabulary.longest
    overlap = OVERLAP_PIECES * vocabulary.longest
    n_windows = np.maximum(-((overlap - np.diff(offsets)) // stride), 1)
    run_ids = counts_to_group_ids(n_windows)
    last_windows = np.cumsum(n_windows) - 1
    starts = offsets[run_ids] + stride * concat_ranges(
        np.zeros_like(n_windows), n_windows
    )
    ends = offsets[run_ids + 1]
    sizes = np.minimum(ends - starts, stride + overlap)
    first_cells, lengths, ids = _forward_pass(vocabulary, chars, starts, sizes)

    # Find the cells where the run's best path enters and exits each window.
    entry_cells = first_cells.copy()
    exit_cells = first_cells + sizes
    non_final = np.flatnonzero(starts + sizes < ends)
    exit_cells[non_final] = _find_convergence_points(
        lengths, exit_cells[non_final], vocabulary.longest
    )
    on_path = _committed_path_mask(lengths, first_cells, exit_cells)
    overlap_offsets = np.arange(overlap + 1)
    on_both_paths = (
        on_path[first_cells[non_final, None] + stride + overlap_offsets]
        & on_path[first_cells[non_final + 1, None] + overlap_offsets]
    )
    intersects = on_both_paths.any(axis=1)
    exit_cells[non_final[intersects]] = (
        first_cells[non_final[intersects]]
        + stride
        + on_both_paths[intersects].argmax(axis=1)
    )
    entry_cells[non_final[intersects] + 1] += on_both_paths[intersects].argmax(axis=1)

    decoder = None if intersects.all() else _SlidingWindowDecoder(vocabulary, chars)
    resume_window = 0
    for window in non_final[~intersects].tolist():
        if window < resume_window:
            continue
        start = int(starts[window])
        last_window = int(last_windows[run_ids[window]])
        for boundary, piece_id in decoder.commits(
            start + int(exit_cells[window] - first_cells[window]), int(ends[window])
        ):
            is_piece_end[boundary - 1], piece_ids[boundary - 1] = True, piece_id
            resume_window = min(window + (boundary - start) // stride, last_window)
            if (
                resume_window > window
                and on_path[
                    cell := first_cells[resume_window]
                    + boundary
                    - starts[resume_window]
                ]
            ):
                entry_cells[resume_window], exit_cells[window + 1 : resume_window] = (
                    cell,
                    entry_cells[window + 1 : resume_window],
                )
                break

    cells = np.flatnonzero(
        on_path & interval_mask(entry_cells + 1, exit_cells + 1, len(on_path))
    )
    last_chars = cells + np.repeat(starts - first_cells - 1, sizes + 1)[cells]
    is_piece_end[last_chars], piece_ids[last_chars] = True, ids[cells]
    return is_piece_end, piece_ids
