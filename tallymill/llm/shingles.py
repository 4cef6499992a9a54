"""Build sets of word shingles as 64-bit hashes and count the shingles exclusive to each set."""

from collections.abc import Callable, Iterable, Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallymill.llm import arrays
from tallymill.llm.arrays import (
    Words,
    change_mask,
    group_sums,
    splitmix64,
    counts_to_offsets,
    counts_to_group_ids,
)

# Target number of entries that a task sorts at once, and that it buffers before partitioning them into buckets.
ENTRIES_PER_BUCKET = 1 << 20
BLOCKS_SCHEMA = "bucket int, owners binary, values binary"


class ShingleSets(NamedTuple):
    """A batch of shingle sets, stored as a flat array of hashes plus the size of each set."""

    shingles: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, n_words: int) -> "ShingleSets":
        """Hash each text's distinct ASCII-lowercased ``n_words``-grams. A text with fewer words is a single shingle."""
        words = Words.of(pc.ascii_lower(texts))
        word_hashes, (ngram_starts, doc_indices) = words.hashes(), words.windows(
            n_words
        )
        short_docs = np.flatnonzero((words.counts > 0) & (words.counts < n_words))
        short_hashes = np.zeros(len(short_docs), np.uint64)
        for position in range(n_words - 1):
            has_word = words.counts[short_docs] > position
            short_hashes[has_word] = arrays.combine_hashes(
                short_hashes[has_word],
                word_hashes[words.offsets[short_docs[has_word]] + position],
            )
        insert_indices = np.searchsorted(doc_indices, short_docs)
        shingles = np.insert(
            arrays.ngram_hashes(word_hashes, n_words)[ngram_starts],
            insert_indices,
            short_hashes,
        )
        doc_indices = np.insert(doc_indices, insert_indices, short_docs)
        for doc_shingles in np.split(
            shingles, np.flatnonzero(change_mask(doc_indices))
        ):
            doc_shingles.sort()
        distinct_mask = change_mask(doc_indices, shingles)
        return cls(
            shingles[distinct_mask],
            np.bincount(doc_indices[distinct_mask], minlength=len(texts)),
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "ShingleSets":
        """Build sets from an Arrow list array. This is the inverse of ``to_lists``."""
        return cls(lists.flatten().to_numpy().view(np.uint64), arrays.list_sizes(lists))

    def to_lists(self) -> pa.ListArray:
        """Convert the sets to an ``array<bigint>`` column."""
        return arrays.list_array(self.shingles.view(np.int64), self.sizes)

    def set_hashes(self) -> np.ndarray:
        """Return one order-independent hash per set."""
        return group_sums(
            splitmix64(self.shingles), counts_to_offsets(self.sizes)
        ).view(np.int64)


def _pack_buckets(
    buckets: np.ndarray, set_hashes: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack each bucket's entries into one row of binary columns to avoid Spark's per-row overhead."""
    order = np.argsort(buckets, kind="stable")
    starts = np.flatnonzero(change_mask(buckets[order]))
    offsets = np.append(starts, len(order))

    def pack_column(column: np.ndarray) -> pa.Array:
        return arrays.binary_array(column[order], offsets * column.itemsize).cast(
            pa.binary()
        )

    bucket_ids = buckets[order[starts]].astype(np.int32)
    return pa.record_batch(
        {
            "bucket": bucket_ids,
            "owners": pack_column(set_hashes),
            "values": pack_column(values.astype(np.uint32)),
        }
    )


def _unpack_bucket(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a bucket's binary blocks into arrays of set hashes and values."""
    set_hashes, values = (
        arrays.to_utf8_buffer(blocks[name].combine_chunks())[0]
        for name in ("owners", "values")
    )
    return set_hashes.view(np.int64), values.view(np.uint32)


def _min_max_owners(
    keys: np.ndarray, set_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys and, for each, the minimum and maximum hash of the sets that contain it."""
    order = np.argsort(keys)
    keys, set_hashes = keys[order], set_hashes[order]
    starts = np.flatnonzero(change_mask(keys))
    return (
        keys[starts],
        np.minimum.reduceat(set_hashes, starts),
        np.maximum.reduceat(set_hashes, starts),
    )


def _iter_shingle_batches(
    set_batches: Iterable[ShingleSets], sample_fraction: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded ``(shingles, set_hashes)`` batches from the lowest ``sample_fraction`` of the hash range."""
    shingles = []
    set_hashes = []
    max_shingle_hash = np.uint64(ceil(sample_fraction * 2**64) - 1)
    for sets in set_batches:
        is_sampled = sets.shingles <= max_shingle_hash
        shingles.append(sets.shingles[is_sampled])
        set_hashes.append(
            sets.set_hashes()[counts_to_group_ids(sets.sizes)[is_sampled]]
        )
        if sum(map(len, shingles)) >= ENTRIES_PER_BUCKET:
            yield np.concatenate(shingles), np.concatenate(set_hashes)
            shingles, set_hashes = [], []
    if shingles:
        yield np.concatenate(shingles), np.concatenate(set_hashes)


def count_exclusive_shingles(
    df: DataFrame,
    to_sets: Callable[[pa.Array], ShingleSets],
    n_shingles: int,
    sample_fraction: float = 1.0,
) -> DataFrame:
    """Return ``(set_hash, n_private)``, a lower bound on the number of shingles exclusive to each distinct set.

    Sets with a bound of 0 are omitted. ``to_sets`` builds the sets from the only column of ``df``, and ``n_shingles``
    estimates their total size. Sampling a ``sample_fraction`` of the hash range and comparing truncated fingerprints
    can lower the bound but never raise it. Each batch emits at most two set hashes per shingle, so frequent shingles
    do not skew the buckets.
    """
    n_buckets, column_name = (
        max(1, ceil(sample_fraction * n_shingles / ENTRIES_PER_BUCKET)),
        df.columns[0],
    )
    n_buckets = max(n_buckets, df.sparkSession.sparkContext.defaultParallelism)

    def partition_by_shingle(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        set_batches = (
            to_sets(batch[column_name])
            for batch in arrays.split_batches(batches, column_name)
        )
        for shingles, set_hashes in _iter_shingle_batches(set_batches, sample_fraction):
            shingles, min_hashes, max_hashes = _min_max_owners(shingles, set_hashes)
            is_shared = min_hashes != max_hashes
            shingles = np.append(shingles, shingles[is_shared])
            set_hashes = np.append(min_hashes, max_hashes[is_shared])
            # Sort by set hash so that runs of equal values compress well in the shuffle.
            order = np.argsort(set_hashes)
            yield _pack_buckets(
                (splitmix64(shingles) % np.uint64(n_buckets))[order],
                set_hashes[order],
                shingles[order],
            )

    def count_exclusive_per_set(blocks: pa.Table) -> pa.Table:
        set_hashes, fingerprints = _unpack_bucket(blocks)
        _, min_hashes, max_hashes = _min_max_owners(fingerprints, set_hashes)
        set_hashes, counts = np.unique(
            min_hashes[min_hashes == max_hashes], return_counts=True
        )
        return pa.Table.from_batches(
            [_pack_buckets(set_hashes % n_buckets, set_hashes, counts)]
        )

    def sum_partial_counts(blocks: pa.Table) -> pa.Table:
        set_hashes, counts = _unpack_bucket(blocks)
        set_hashes, group_ids = np.unique(set_hashes, return_inverse=True)
        return pa.table(
            {
                "set_hash": set_hashes,
                "n_private": np.bincount(group_ids, counts).astype(np.int64),
            }
        )

    partial_counts_df = (
        df.mapInArrow(partition_by_shingle, BLOCKS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(count_exclusive_per_set, BLOCKS_SCHEMA)
    )
    return partial_counts_df.groupBy("bucket").applyInArrow(
        sum_partial_counts, "set_hash bigint, n_private bigint"
    )
