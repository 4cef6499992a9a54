"""Vectorised NumPy helpers for Arrow text columns: tokenisation, 64-bit hashing and ragged arrays."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text processed per slice. Temporary arrays use tens of times as much memory.
SLICE_BYTES = 1 << 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed += HASH_MULTIPLIER
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to the group ID of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def group_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each group delimited by ``offsets``, which must cover all of ``values``. An empty group sums to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and wherever any column differs from the previous row."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one half-open interval."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find sets linked by each ``(left, right)`` edge and return each element's updated root."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list column from flat ``values`` and per-row ``counts``."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def list_sizes(lists: pa.Array) -> np.ndarray:
    """Return the length of each row of a list column, or 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def row_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a column of strings, or of lists of 64-bit numbers, into slices of about ``max_bytes`` of whole rows."""
    sizes = (
        8 * list_sizes(column)
        if hasattr(column, "values")
        else pc.binary_length(column).fill_null(0).to_numpy()
    )
    starts = np.flatnonzero(
        change_mask(counts_to_offsets(sizes)[:-1] // max_bytes)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(column)])


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split each batch into smaller batches using the ``row_slices`` of ``column``."""
    for batch in batches:
        release_memory()
        yield from (batch[row_slice] for row_slice in row_slices(batch[column]))


def release_memory() -> None:
    """Release unused Arrow pool memory to the OS. It would otherwise stay allocated on top of NumPy's own usage."""
    pa.default_memory_pool().release_unused()


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offset of each text. Nulls are treated as empty."""
    binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary_texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_texts.offset : binary_texts.offset + len(binary_texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary column from a buffer and its byte offsets. The inverse of ``to_utf8_buffer``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``to_utf8_buffer``, but return Unicode code points and character offsets."""
    data, _ = to_utf8_buffer(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.int32)
    return code_points, counts_to_offsets(
        pc.utf8_length(texts.cast(pa.large_string())).fill_null(0).to_numpy()
    )


def is_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 32) & (data - np.uint8(9) > 4)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    n_chunks = (lengths + 7) >> 3
    offsets = counts_to_offsets(n_chunks)
    chunk_idx = concat_ranges(np.zeros_like(n_chunks), n_chunks)
    chunks = uint64_view[np.repeat(starts, n_chunks) + 8 * chunk_idx]
    chunks[offsets[1:] - 1] <<= (8 * (-lengths & 7)).astype(np.uint64)
    chunks += chunk_idx.astype(np.uint64) * HASH_MULTIPLIER
    return splitmix64(
        group_sums(splitmix64(chunks), offsets) + lengths.astype(np.uint64)
    )


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine the hashes of two consecutive sequences into one order-sensitive hash."""
    return splitmix64(left * HASH_MULTIPLIER + right)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every window of ``n`` consecutive hashes, using recursive doubling."""
    if n == 1:
        return hashes
    if n % 2:
        return combine_hashes(ngram_hashes(hashes, n - 1)[:-1], hashes[n - 1 :])
    half_hashes = ngram_hashes(hashes, n // 2)
    return combine_hashes(half_hashes[: -(n // 2)], half_hashes[n // 2 :])


class Words(NamedTuple):
    """Texts tokenised on ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenise texts into byte spans. Text ``i`` has the words from ``offsets[i]`` to ``offsets[i + 1]``."""
        data, text_offsets = to_utf8_buffer(texts)
        in_word = is_non_whitespace(data)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        return cls(
            data,
            starts,
            np.flatnonzero(is_boundary[1:] & in_word) + 1,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the text index of every ``n``-word window within a single text."""
        counts = np.maximum(self.counts - n + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts_to_group_ids(counts)

    def join(self, selection: np.ndarray, counts: np.ndarray) -> pa.StringArray:
        """Join the selected words with single spaces into new texts, where text ``i`` takes the next ``counts[i]``."""
        starts = self.starts[selection]
        sizes = self.ends[selection] - starts + 1
        offsets = counts_to_offsets(counts)
        has_separator = np.ones(len(starts), bool)
        has_separator[offsets[1:][counts > 0] - 1] = False
        sizes -= ~has_separator
        data = self.data.take(concat_ranges(starts, sizes), mode="clip")
        word_offsets = counts_to_offsets(sizes)
        data[word_offsets[1:][has_separator] - 1] = 32
        return binary_array(data, word_offsets[offsets]).cast(pa.string())
