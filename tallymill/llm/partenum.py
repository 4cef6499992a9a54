"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): sufficiently similar sets always share a signature.

Sets are bucketed into size bands so that similar sets fall in the same or adjacent bands, and each set gets signatures
for its own band and the next. Within a band, the similarity threshold bounds the Hamming distance between two sets.
The feature domain is partitioned into groups of three parts, and each pair of parts in a group yields a signature: the
hash of the set's elements in those parts. One differing element changes two signatures of its group, and it takes a
second to change the third, so at least one signature matches if there are more than half as many groups as differences.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa

from tallymill.llm.arrays import (
    combine_hashes,
    group_sums,
    splitmix64,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
)
from tallymill.llm.shingles import ShingleSets

PARTS = 3
SUBSETS = np.array(list(combinations(range(PARTS), PARTS - 1)))


def band_limits(max_size: int, threshold_pct: int) -> np.ndarray:
    """Return the maximum set size of each band, up to one band past the one containing ``max_size``."""
    limits = [0, 100 // threshold_pct]
    while limits[-2] < max_size:
        limits.append((limits[-1] + 1) * 100 // threshold_pct)
    return np.array(limits)


def _max_hamming_distance(size_sums: np.ndarray, threshold_pct: int) -> np.ndarray:
    return size_sums * (100 - threshold_pct) // (100 + threshold_pct)


def _compute_band_signatures(
    sets: ShingleSets,
    bands: np.ndarray,
    limits: np.ndarray,
    threshold_pct: int,
    max_per_band: int | None,
) -> pa.RecordBatch:
    # Use 1.5x the required number of groups, so that a set can drop its most frequent signatures.
    n_groups = _max_hamming_distance(2 * limits[bands], threshold_pct) * 3 // 4 + 4
    max_distance = _max_hamming_distance(
        sets.sizes + np.minimum(limits[bands], sets.sizes * 100 // threshold_pct),
        threshold_pct,
    )
    n_required = np.minimum(2 * max_distance, n_groups + max_distance) + 1

    offsets = counts_to_offsets(n_groups * PARTS)
    set_ids = counts_to_group_ids(sets.sizes)
    part_ids = (
        offsets[set_ids]
        + (splitmix64(sets.shingles) >> np.uint64(1)).view(np.int64)
        % (n_groups * PARTS)[set_ids]
    )
    part_hashes = np.zeros(offsets[-1], np.uint64)
    np.add.at(part_hashes, part_ids, sets.shingles)
    subset_hashes = part_hashes.reshape(-1, PARTS)[:, SUBSETS].sum(axis=2).ravel()

    # Empty signatures are the most frequent, so a set keeps only the first few it needs to reach the required count.
    rows = counts_to_group_ids(n_groups * PARTS)
    is_empty = subset_hashes == 0
    n_empty = group_sums(is_empty, offsets, np.int64)
    n_spare = n_groups * PARTS - n_empty - n_required
    selected = ~is_empty | (
        np.cumsum(is_empty) - counts_to_offsets(n_empty)[rows] <= -n_spare[rows]
    )
    slot_ids = concat_ranges(bands << 40, n_groups * PARTS)
    if max_per_band:
        selected &= slot_ids % (1 << 40) < max_per_band
    rows = rows[selected]
    signatures = combine_hashes(
        splitmix64(slot_ids[selected]), subset_hashes[selected]
    ).view(np.int64)
    return pa.record_batch(
        {
            "row": rows,
            "band": bands[rows],
            "spare": n_spare[rows].clip(0),
            "signature": signatures,
        }
    )


def compute_signatures(
    sets: ShingleSets, threshold_pct: int, max_per_band: int | None = None
) -> pa.RecordBatch:
    """Return ``(row, band, spare, signature)`` for non-empty sets at a Jaccard threshold of ``threshold_pct`` percent.

    Two sets that meet the threshold share a signature even if each drops its last ``spare`` signatures of a band under
    any common ordering. ``max_per_band`` generates only the first signatures of each band, which voids that guarantee.
    """
    limits = band_limits(sets.sizes.max(initial=0), threshold_pct)
    bands = np.searchsorted(limits, sets.sizes)
    return pa.concat_batches(
        [
            _compute_band_signatures(
                sets, bands + offset, limits, threshold_pct, max_per_band
            )
            for offset in (0, 1)
        ]
    )
