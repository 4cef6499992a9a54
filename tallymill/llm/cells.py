"""Voronoi partitioning for similarity joins: two vectors whose cosine reaches the threshold always share a cell.

A vector's home cell is that of its nearest pivot. Two unit vectors with different home cells lie on opposite sides of
the hyperplane between those pivots, so one of them is within half their distance of it. Each vector is therefore
replicated to every cell whose hyperplane is that close, and only needs to be compared with that cell's home vectors.
This holds for any choice of pivots: they affect performance, never the result.
"""

from collections.abc import Mapping
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import change_mask, list_array
from tallymill.llm.frames import uniform

# Maximum number of elements in one chunk of a matrix product.
MAX_CHUNK_ELEMENTS = 1 << 21
# Maximum number of elements across all pivots, which caps their broadcast at 64 MB.
MAX_PIVOT_ELEMENTS = 1 << 23
# If vectors are replicated to more than this fraction of cells, partitioning shuffles more data than a single cell.
MAX_VISITED_SHARE = 0.2
# Maximum number of sampled vectors held out per space to estimate that fraction.
PROBES = 256
# Tolerance for rounding error in a distance derived from a double-precision cosine.
ROUNDING_MARGIN = 1e-6


def as_matrix(embeddings: pa.Array) -> np.ndarray:
    """Stack same-dimension vectors as float64 rows, each scaled by a power of two so its squares stay in range."""
    vectors = (
        embeddings.flatten().to_numpy().reshape(len(embeddings), -1).astype(np.float64)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit length."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def assign_cells(
    unit_vectors: np.ndarray, pivots: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's home cell and a vector-by-pivot mask of the other cells it must be replicated to."""
    cosines = unit_vectors @ pivots.T
    rows = np.arange(len(unit_vectors))
    home_cells = cosines.argmax(axis=1)
    pivot_distances = np.sqrt((2 - 2 * pivots[home_cells] @ pivots.T).clip(0))
    max_distance = sqrt(max(2 - 2 * threshold, 0))
    replica_mask = (
        cosines[rows, home_cells, None] - cosines
        <= pivot_distances * (max_distance / 2) + ROUNDING_MARGIN
    )
    replica_mask[rows, home_cells] = False
    return home_cells, replica_mask


def _split_row_chunks(rows: np.ndarray, n_columns: int) -> list[np.ndarray]:
    return np.array_split(
        rows, min(len(rows), ceil(len(rows) * n_columns / MAX_CHUNK_ELEMENTS))
    )


def choose_pivots(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Choose pivots from randomly ordered unit vectors, or a single pivot if partitioning would not be worthwhile.

    Near-duplicates of earlier vectors are dropped: they would split a cluster whose members must all be compared anyway.
    """
    probes, pivots = np.split(sample, [min(len(sample) // 4, PROBES)])
    chunks = _split_row_chunks(np.arange(len(pivots)), len(pivots))
    duplicate_masks = [
        np.tril(pivots[rows] @ pivots[: rows[-1]].T >= threshold, rows[0] - 1).any(
            axis=1
        )
        for rows in chunks
    ]
    pivots = pivots[~np.concatenate(duplicate_masks)]
    return (
        pivots
        if len(probes)
        and assign_cells(probes, pivots, threshold)[1].mean() <= MAX_VISITED_SHARE
        else pivots[:1]
    )


def _sample_pivots(
    vectors_df: DataFrame, threshold: float, rows_per_cell: int
) -> dict[int, np.ndarray]:
    """Sample about one in ``rows_per_cell`` vectors and return the pivots of each multi-cell space, keyed by its hash."""
    n_vectors, max_dim = vectors_df.selectExpr(
        "greatest(count(*), 1)", "coalesce(max(size(embedding)), 1)"
    ).first()
    max_pivots = MAX_PIVOT_ELEMENTS // max_dim
    candidates_df = vectors_df.select(
        F.xxhash64("space").alias("key"),
        uniform("vec_id", "space").alias("draw"),
        "embedding",
    )
    sample = (
        candidates_df.filter(
            F.col("draw") < min(1 / rows_per_cell, max_pivots / n_vectors)
        )
        .orderBy("draw")
        .limit(max_pivots)
        .toArrow()
    )
    sample = sample.sort_by([("key", "ascending"), ("draw", "ascending")])
    keys = sample["key"].to_numpy()
    embeddings = sample["embedding"].combine_chunks()
    pivots_by_space = {
        int(keys[rows[0]]): choose_pivots(
            l2_normalise(as_matrix(embeddings.take(rows))), threshold
        )
        for rows in np.split(np.arange(len(keys)), np.flatnonzero(change_mask(keys)))
        if len(rows)
    }
    return {key: pivots for key, pivots in pivots_by_space.items() if len(pivots) > 1}


def _list_cells(
    keys: np.ndarray,
    embeddings: pa.Array,
    pivots: Mapping[int, np.ndarray],
    threshold: float,
) -> pa.Array:
    home_cells = np.zeros(len(keys), np.int64)
    replica_rows = []
    replica_cells = []
    for key in pivots.keys() & set(keys.tolist()):
        for rows in _split_row_chunks(np.flatnonzero(keys == key), len(pivots[key])):
            home_cells[rows], replica_mask = assign_cells(
                l2_normalise(as_matrix(embeddings.take(rows))), pivots[key], threshold
            )
            local_rows, cell_ids = np.nonzero(replica_mask)
            replica_rows.append(rows[local_rows])
            replica_cells.append(cell_ids)
    row_ids = np.concatenate([np.arange(len(keys)), *replica_rows])
    cell_ids = np.concatenate([home_cells, *replica_cells])
    return list_array(
        cell_ids[np.argsort(row_ids, kind="stable")].astype(np.int32),
        np.bincount(row_ids),
    )


def with_cells(
    vectors_df: DataFrame, threshold: float, rows_per_cell: int
) -> DataFrame:
    """Add ``cells`` to ``(space, vec_id, embedding)``: the home cell within the space, then the cells to replicate to.

    The vectors in a space must be finite, non-zero and of equal dimension. Each cell has about ``rows_per_cell`` home
    vectors, or more if the pivots would exceed ``MAX_PIVOT_ELEMENTS``.
    """
    pivots = _sample_pivots(vectors_df, threshold, rows_per_cell)

    def compute_cells(keys: pa.Array, embeddings: pa.Array) -> pa.Array:
        return _list_cells(keys.to_numpy(), embeddings, pivots, threshold)

    return vectors_df.withColumn(
        "cells",
        F.arrow_udf(compute_cells, "array<int>")(F.xxhash64("space"), "embedding"),
    )
