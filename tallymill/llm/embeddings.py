"""Near-duplicate embedding detection: filter candidate pairs with int8 products, then verify them at full precision.

Each label's vectors are partitioned into cells, which prunes most pairs without losing any match. Each cell is
hash-partitioned into blocks of bounded size, and each pair of blocks forms a tile processed by one task. Pairs are
never shuffled: a tile emits only each vector's link count and a spanning forest of the linked vectors.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.columns import unique_column_name
from tallymill.graph.components import link_components
from tallymill.llm.arrays import list_sizes, counts_to_group_ids, union_roots
from tallymill.llm.cells import MAX_CHUNK_ELEMENTS, as_matrix, l2_normalise, with_cells
from tallymill.operators.joins import salted_join
from tallymill.scratch import releasing_scratch, scratch_table

BLOCK_ROWS = 4_096
CELLS_PER_BLOCK = 4
# Allows for float32 rounding error in the candidate filter, which stays below 1e-6.
ROUNDING_MARGIN = 1e-5
# Join key that identifies a (label, embedding) pair.
CONTENT_KEY_SQL = (
    "struct(label, xxhash64(embedding) AS wide, hash(embedding) AS narrow)"
)


class Quantised(NamedTuple):
    """Unit vectors approximated as ``codes * scales``. ``errors`` is the L2 norm of each quantisation error."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        """L2-normalise the vectors and quantise each to the full int8 range."""
        unit_vectors = l2_normalise(vectors)
        scales = (np.abs(unit_vectors).max(axis=1) / 127).astype(np.float32)
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        errors = np.linalg.norm(
            unit_vectors - codes * scales[:, None].astype(np.float64), axis=1
        )
        return cls(codes, scales, errors.astype(np.float32))

    def upper_bounds(self, rows: slice, columns: slice) -> np.ndarray:
        """Return an upper bound on each pair's cosine similarity.

        By Cauchy-Schwarz, quantisation errors ``e`` and ``f`` change the dot product by at most ``e + f + e * f``.
        """
        # BLAS has no int8 matrix product, so use a float type that represents these integer sums exactly.
        dtype = np.float32 if self.codes.shape[1] * 127**2 < 1 << 24 else np.float64
        bounds = self.codes[rows].astype(dtype) @ self.codes[columns].astype(dtype).T
        bounds *= self.scales[rows, None]
        bounds *= self.scales[columns]
        bounds += np.outer(1 + self.errors[rows], 1 + self.errors[columns])
        return bounds + (ROUNDING_MARGIN - 1)


def _links(
    vectors: np.ndarray, n_left: int, self_join: bool, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs whose cosine similarity is at least ``threshold``.

    The first ``n_left`` vectors are compared with each other if ``self_join`` is true, and otherwise with the rest.
    """
    quantised = Quantised.of(vectors)
    norms = np.linalg.norm(vectors, axis=1)
    size = len(vectors)
    chunk_rows = max(1, MAX_CHUNK_ELEMENTS // size)
    batch_size = max(1, MAX_CHUNK_ELEMENTS // vectors.shape[1])
    for row in range(0, n_left, chunk_rows):
        col = row if self_join else n_left
        bounds = quantised.upper_bounds(
            slice(row, min(row + chunk_rows, n_left)), slice(col, size)
        )
        pairs = np.column_stack(
            np.divmod(np.flatnonzero(bounds >= threshold), size - col)
        ) + (row, col)
        pairs = pairs[pairs[:, 0] < pairs[:, 1]]
        for offset in range(0, len(pairs), batch_size):
            left, right = pairs[offset : offset + batch_size].T
            is_match = (
                np.einsum("ij,ij->i", vectors[left], vectors[right])
                / (norms[left] * norms[right])
                >= threshold
            )
            yield left[is_match], right[is_match]


def _search_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return ``(src, dst, n_links)`` for each linked vector in the tile: its id, local root and linked row count.

    Two vectors replicated to each other's home cells are compared twice, but counted only in the lower-numbered cell.
    """
    tile = tile.sort_by([("block", "ascending"), ("vec_id", "ascending")])
    ids, blocks, n_copies, home_cells = (
        tile[name].to_numpy() for name in ("vec_id", "block", "n_copies", "home")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    prior_cells = tile["earlier"].combine_chunks()
    replica_keys = (
        counts_to_group_ids(list_sizes(prior_cells)).astype(np.int64) << 32
        | prior_cells.flatten().to_numpy()
    )
    vectors = as_matrix(tile["embedding"].combine_chunks())
    roots = np.arange(len(ids))
    n_links = np.zeros(len(ids), np.int64)
    for left, right in _links(
        vectors, np.count_nonzero(blocks == low), low == high, threshold
    ):
        is_new = ~np.isin(left << 32 | home_cells[right], replica_keys)
        left, right = left[is_new], right[is_new]
        np.add.at(n_links, left, n_copies[right])
        np.add.at(n_links, right, n_copies[left])
        roots = union_roots(roots, left, right)
    return pa.table({"src": ids, "dst": ids[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def _search_tiles(
    distinct_df: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Replicate each cell's blocks to their tiles and search every tile for links.

    Blocks of vectors replicated from other cells (``visiting``) are numbered last and never compared with each other.
    """

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, threshold)

    vectors = distinct_df.selectExpr(
        "struct(label, size(embedding) AS size) AS space",
        "vec_id",
        "embedding",
        "n_copies",
    )
    # Materialise the cell assignments so that rounding differences in a retried task cannot make them inconsistent.
    assignments = scratch_table(
        with_cells(vectors, threshold, max(1, block_rows // CELLS_PER_BLOCK))
    )
    members = assignments.selectExpr(
        "*", "posexplode(cells) AS (turn, number)"
    ).selectExpr(
        "struct(space, number) AS cell",
        "vec_id",
        "embedding",
        "n_copies",
        "cells[0] AS home",
        "turn > 0 AS visiting",
        "if(turn > 0, array(), filter(cells, visited -> visited < cells[0])) AS earlier",
    )
    cell_sizes = members.groupBy("cell").agg(
        F.expr("count(*) AS n"), F.expr("count_if(visiting) AS n_visitors")
    )
    block_counts = cell_sizes.filter("n > n_visitors").selectExpr(
        "cell",
        f"int(ceil((n - n_visitors) / {block_rows})) AS n_early",
        f"int(ceil(n_visitors / {block_rows})) AS n_late",
    )
    replicated = salted_join(
        members, block_counts, "cell", sizes=cell_sizes.select("cell", "n")
    ).selectExpr(
        "*",
        "int(if(visiting, n_early + pmod(xxhash64(vec_id), n_late), pmod(xxhash64(vec_id), n_early))) AS block",
        "explode(sequence(0, n_early - 1 + if(visiting, 0, n_late))) AS other",
    )
    tiles = replicated.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )
    grouped = tiles.drop("visiting", "n_early", "n_late", "other").groupBy(
        "cell", "low", "high"
    )
    return grouped.applyInArrow(search, "src bigint, dst bigint, n_links bigint")


@releasing_scratch
def _link_distinct_vectors(
    vectors: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return ``(content, n_copies, n_links, component_id)`` for each distinct ``(label, embedding)`` pair."""
    aggregates = F.expr("bigint(min(vec_id)) AS vec_id"), F.expr("count(*) AS n_copies")
    distinct = scratch_table(vectors.groupBy("label", "embedding").agg(*aggregates))
    edges = scratch_table(_search_tiles(distinct, threshold, block_rows))
    totals = edges.groupBy(F.col("src").alias("vec_id")).agg(
        F.sum("n_links").alias("n_links")
    )
    components = link_components(edges.filter("src != dst")).withColumnRenamed(
        "page", "vec_id"
    )
    results = distinct.selectExpr(
        "vec_id", "n_copies", f"{CONTENT_KEY_SQL} AS content"
    ).join(totals, "vec_id", "left")
    return results.join(components, "vec_id", "left").selectExpr(
        "content",
        "n_copies",
        "coalesce(n_links, 0) + n_copies - 1 AS n_links",
        "coalesce(component, vec_id) AS component_id",
    )


def embedding_near_duplicates(
    vectors: DataFrame, threshold: float = 0.98, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Link ``(vec_id, embedding, label)`` rows with the same label and a cosine similarity of at least ``threshold``.

    The search is exact, so no link is missed. Adds ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the smallest id in the connected component) and ``kept`` (whether that is the row's own id).
    Identical vectors are searched once and link to each other, including duplicate rows.

    A row has no links and is kept if its id, label or vector is null, or if the vector is empty, all zeros or has a
    null or non-finite element. Vectors of different dimensions never link. Rows with the same id should have the same
    vector. Empty input returns no rows. Other columns pass through, unless an output column replaces them.
    """
    is_valid = F.expr(
        "vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0) "
        "AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    results = _link_distinct_vectors(vectors.filter(is_valid), threshold, block_rows)
    defaults = {
        "n_links": F.lit(0).cast("bigint"),
        "component_id": F.col("vec_id").cast("bigint"),
    }
    input_df = vectors.drop(*defaults)
    join_key = unique_column_name("_content", vectors)
    keyed_df = input_df.filter(is_valid).withColumn(join_key, F.expr(CONTENT_KEY_SQL))
    lookup_df = results.select(F.col("content").alias(join_key), *defaults)
    linked_df = salted_join(
        keyed_df, lookup_df, join_key, sizes=results.select("content", "n_copies")
    ).drop(join_key)
    output_df = (
        input_df.filter(~is_valid.eqNullSafe(True))
        .withColumns(defaults)
        .unionByName(linked_df)
    )
    return output_df.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )
