"""Minimal finite-state acceptors for word lists, and their composition with a single-edit transducer.

Each step is vectorised over all states of the same depth or height. Arcs store the number of words they skip
(Lucchesi and Kowaltowski, 1993), so summing along a path gives the word's ID even though words share states.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallymill.llm.arrays import (
    binary_array,
    change_mask,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
)

LETTER_BITS = 21
# The transducer copies letters in state UNEDITED, substitutes or deletes one, then copies the rest in state EDITED.
# Right after a deletion it is in state DELETED + letter and cannot copy that letter, so "aab" -> "ab" has one path.
UNEDITED, EDITED, DELETED = range(3)


class Acceptor(NamedTuple):
    """A deterministic acyclic automaton. State ``s`` has arcs ``offsets[s]`` to ``offsets[s + 1]``, sorted by letter.

    Each word list has one state in ``initial``, and its word IDs start at the matching entry of ``first_words``.
    """

    initial: np.ndarray
    first_words: np.ndarray
    final: np.ndarray
    offsets: np.ndarray
    letters: np.ndarray
    targets: np.ndarray
    skips: np.ndarray

    @classmethod
    def of_words(
        cls, chars: np.ndarray, offsets: np.ndarray, list_ids: np.ndarray
    ) -> "Acceptor":
        """Build one trie per word list. Words must be distinct and sorted by ``list_ids``, then lexicographically."""
        is_list_start = change_mask(list_ids)
        lengths = np.diff(offsets)
        states = np.cumsum(is_list_start) - 1
        first_ids = [np.flatnonzero(is_list_start)]
        arcs = [np.empty((2, 0), np.int64)]
        word_ids = np.arange(len(list_ids))
        n_states = len(first_ids[0])
        for depth in range(lengths.max(initial=0)):
            word_ids = word_ids[lengths[word_ids] > depth]
            transitions = np.stack([states[word_ids], chars[offsets[word_ids] + depth]])
            is_new_arc = change_mask(*transitions)
            arcs.append(transitions[:, is_new_arc])
            first_ids.append(word_ids[is_new_arc])
            states[word_ids] = n_states + np.cumsum(is_new_arc) - 1
            n_states += len(first_ids[-1])
        (sources, letters), first_words = np.concatenate(arcs, axis=1), np.concatenate(
            first_ids
        )
        initial, targets = np.split(np.arange(n_states), [len(first_ids[0])])
        final = np.bincount(states, minlength=n_states) > 0
        degrees = np.bincount(sources, minlength=n_states)
        skips = first_words[targets] - first_words[sources]
        return cls(
            initial,
            first_ids[0],
            final,
            counts_to_offsets(degrees),
            letters,
            targets,
            skips,
        )

    def arcs_of(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated outgoing arc indices of ``states`` and the out-degree of each state."""
        degrees = self.offsets[states + 1] - self.offsets[states]
        return concat_ranges(self.offsets[states], degrees), degrees

    def minimised(self) -> "Acceptor":
        """Minimise the tries bottom-up by merging states that accept the same suffixes (Revuz, 1992)."""
        n_states = len(self.final)
        n_pending = np.diff(self.offsets)
        parents = np.full(n_states, -1)
        parents[self.targets] = counts_to_group_ids(n_pending)
        classes = np.empty(n_states, np.int64)
        representatives = np.empty(0, np.int64)
        ready = np.flatnonzero(n_pending == 0)
        while len(ready):
            arcs, degrees = self.arcs_of(ready)
            arc_keys = classes[self.targets[arcs]] << LETTER_BITS | self.letters[arcs]
            signatures = np.insert(
                arc_keys, counts_to_offsets(degrees)[:-1], self.final[ready]
            )
            signature_ids = (
                binary_array(signatures, 8 * counts_to_offsets(degrees + 1))
                .dictionary_encode()
                .indices.to_numpy()
            )
            classes[ready] = len(representatives) + signature_ids
            representatives = np.append(
                representatives, ready[np.unique(signature_ids, return_index=True)[1]]
            )
            parent_states, n_done = np.unique(
                parents[ready][parents[ready] >= 0], return_counts=True
            )
            n_pending[parent_states] -= n_done
            ready = parent_states[n_pending[parent_states] == 0]
        arcs, degrees = self.arcs_of(representatives)
        arc_fields = self.letters[arcs], classes[self.targets[arcs]], self.skips[arcs]
        return Acceptor(
            classes[self.initial],
            self.first_words,
            self.final[representatives],
            counts_to_offsets(degrees),
            *arc_fields
        )


class _Layer(NamedTuple):
    """The composed states at one depth and their arcs to the next. ``skips`` has one row for each word of the pair."""

    final: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    skips: np.ndarray


def _outgoing_arcs(
    acceptor: Acceptor,
    arc_keys: np.ndarray,
    left: np.ndarray,
    edit: np.ndarray,
    right: np.ndarray,
) -> list:
    """Return the arcs leaving the given composed states as ``(source, left, edit, right, left skip, right skip)``."""
    _, _, _, offsets, letters, targets, skips = acceptor
    left_arcs, degrees = acceptor.arcs_of(left)
    sources = counts_to_group_ids(degrees)
    edit, right = edit[sources], right[sources]

    lookup_keys = right << LETTER_BITS | letters[left_arcs]
    right_arcs = np.searchsorted(arc_keys, lookup_keys).clip(max=len(arc_keys) - 1)
    i = np.flatnonzero(
        (arc_keys[right_arcs] == lookup_keys) & (edit != DELETED + letters[left_arcs])
    )
    copies = i, edit[i].clip(max=EDITED), targets[right_arcs[i]], skips[right_arcs[i]]

    i = np.flatnonzero(edit == UNEDITED)
    deletions = i, DELETED + letters[left_arcs[i]], right[i], np.zeros_like(i)

    # Both sides are in the same state before the edit. Substituting only greater letters emits each word pair once.
    n_greater = offsets[right[i] + 1] - left_arcs[i] - 1
    greater_arcs = concat_ranges(left_arcs[i] + 1, n_greater)
    substitutions = (
        np.repeat(i, n_greater),
        np.full_like(greater_arcs, EDITED),
        targets[greater_arcs],
        skips[greater_arcs],
    )

    i, edit, right, right_skips = map(
        np.concatenate, zip(copies, deletions, substitutions)
    )
    return [
        sources[i],
        targets[left_arcs[i]],
        edit,
        right,
        skips[left_arcs[i]],
        right_skips,
    ]


def _compose(acceptor: Acceptor) -> Iterator[_Layer]:
    """Compose acceptor, edit transducer and acceptor layer by layer, from each initial state paired with itself."""
    arc_keys = (
        counts_to_group_ids(np.diff(acceptor.offsets)) << LETTER_BITS | acceptor.letters
    )
    left = acceptor.initial
    edit = np.full_like(acceptor.initial, UNEDITED)
    right = acceptor.initial
    while len(left):
        final = (edit != UNEDITED) & acceptor.final[left] & acceptor.final[right]
        sources, left, edit, right, *skips = _outgoing_arcs(
            acceptor, arc_keys, left, edit, right
        )
        state_pair_ids = np.unique(
            left * len(acceptor.final) + right, return_inverse=True
        )[1]
        _, unique_idx, targets = np.unique(
            state_pair_ids << LETTER_BITS | edit, return_index=True, return_inverse=True
        )
        yield _Layer(final, sources, targets, np.stack(skips))
        left = left[unique_idx]
        edit = edit[unique_idx]
        right = right[unique_idx]


def _trim_layers(layers: list[_Layer]) -> list[_Layer]:
    """Drop the arcs that cannot reach a final state and sort the rest by source state."""
    reaches_final, trimmed = np.empty(0, bool), []
    for final, sources, targets, skips in reversed(layers):
        arcs = np.flatnonzero(reaches_final[targets])
        arcs = arcs[np.argsort(sources[arcs], kind="stable")]
        trimmed.append(_Layer(final, sources[arcs], targets[arcs], skips[:, arcs]))
        reaches_final = final | (np.bincount(sources[arcs], minlength=len(final)) > 0)
    return trimmed[::-1]


def one_edit_pairs(acceptor: Acceptor) -> np.ndarray:
    """Return a ``(2, n)`` array with the IDs of all word pairs in the same list that are at edit distance 1.

    An insertion is a deletion from the other word, so each pair appears once. Every traversed path ends in a match,
    so the cost of enumeration scales with the number of matches rather than the number of possible pairs.
    """
    states = np.arange(len(acceptor.initial))
    word_ids = np.tile(acceptor.first_words, (2, 1))
    pairs = []
    for final, sources, targets, skips in _trim_layers(list(_compose(acceptor))):
        pairs.append(word_ids[:, final[states]])
        starts, ends = np.searchsorted(sources, [states, states + 1])
        arcs = concat_ranges(starts, ends - starts)
        states = targets[arcs]
        word_ids = np.repeat(word_ids, ends - starts, axis=1) + skips[:, arcs]
    return np.concatenate([*pairs, word_ids], axis=1)
