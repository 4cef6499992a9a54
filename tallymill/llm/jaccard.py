"""Cluster documents with an exact self-join on the Jaccard similarity of their word shingles.

Candidate pairs come from PartEnum signatures and are verified on the full sets. Three lossless optimizations keep the
cost proportional to the corpus size: identical sets are deduplicated before the join; sets with too many exclusive
shingles to match any other set get no signatures; and sets that are already connected are not compared. Each set is
first compared with a single candidate, which links clusters of any size into stars. All candidate pairs that span
different stars are then verified.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.columns import unique_column_name
from tallymill.graph.components import link_components
from tallymill.llm import partenum
from tallymill.llm.arrays import (
    group_sums,
    counts_to_offsets,
    split_batches,
    union_roots,
)
from tallymill.llm.frames import (
    Columns,
    prefiltered_join,
    to_valid_utf8,
    with_computed_columns,
)
from tallymill.llm.shingles import ShingleSets, count_exclusive_shingles
from tallymill.operators.joins import salted_join_if_large, salted_join
from tallymill.scratch import releasing_scratch, save_and_measure, scratch_table

# Target number of shingles per comparison block, and the fixed overhead added to each set's size when sizing blocks.
BLOCK_SHINGLES, SET_OVERHEAD = 200_000, 100
# Number of signatures per band used to choose each set's first candidate.
STAR_SIGNATURES = 48
# The first exclusive-shingle count samples this multiple of the fraction needed to rule a set out.
SCREEN_MARGIN = 1.6


def _filter_matchable_sets(
    sets: DataFrame, exclusive_counts: DataFrame, percent: int
) -> DataFrame:
    """Keep sets with enough shared shingles to have a match, and add ``reach``, the maximum size of a matching set."""
    n_shared = F.col("size") - F.coalesce("n_private", F.lit(0))
    max_match_size = F.floor(n_shared * (100 + percent) / percent) - F.col("size")
    matchable = sets.join(exclusive_counts, "set_hash", "left").filter(
        100 * n_shared >= percent * F.col("size")
    )
    return matchable.withColumn("reach", max_match_size).drop("n_private")


@releasing_scratch
def _find_candidate_sets(
    texts: DataFrame, classes: DataFrame, n_shingles: int, n_words: int, percent: int
) -> DataFrame:
    """Return ``(doc_id, size, reach, shingles)`` for each distinct set that may have a match."""
    to_shingle_sets = partial(ShingleSets.of_texts, n_words=n_words)

    def compute_shingle_columns(column: pa.Array) -> Columns:
        sets = to_shingle_sets(column)
        return {"own_hash": sets.set_hashes(), "shingles": sets.to_lists()}

    sample_fraction = min(1.0, SCREEN_MARGIN * max(100 - percent, 1) / 100)
    exclusive_counts = count_exclusive_shingles(
        texts.select(to_valid_utf8()), to_shingle_sets, n_shingles, sample_fraction
    )
    candidates = scratch_table(
        _filter_matchable_sets(classes, exclusive_counts, percent)
    )
    sets = with_computed_columns(
        prefiltered_join(texts, candidates, "doc_id"),
        "own_hash bigint, shingles array<bigint>",
        compute_shingle_columns,
    )
    sets = sets.filter("own_hash = set_hash").select(
        "doc_id", "set_hash", "size", "shingles"
    )
    sets, metrics = save_and_measure(
        sets, scratch_table, shingles="coalesce(sum(size), 0)"
    )
    exclusive_counts = count_exclusive_shingles(
        sets.select("shingles"), ShingleSets.of_lists, metrics["shingles"]
    )
    return _filter_matchable_sets(sets, exclusive_counts, percent).drop("set_hash")


def _compute_signatures(
    sets: DataFrame, percent: int, *columns: str, per_band: int | None = None
) -> DataFrame:
    """Return ``(doc_id, *columns, band, spare, signature)``, limited to ``per_band`` signatures per band if given."""

    def generate_signature_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "shingles"):
            signatures = partenum.compute_signatures(
                ShingleSets.of_lists(batch["shingles"]), percent, per_band
            )
            source_rows = batch.drop_columns("shingles").take(signatures["row"])
            yield pa.record_batch(
                source_rows.columns + signatures.columns[1:],
                source_rows.column_names + signatures.column_names[1:],
            )

    schema = ", ".join(
        f"{name} bigint" for name in ("doc_id", *columns, "band", "spare", "signature")
    )
    return sets.select("doc_id", *columns, "shingles").mapInArrow(
        generate_signature_batches, schema
    )


@releasing_scratch
def _star_links(sets: DataFrame, percent: int) -> DataFrame:
    """Find most ``(src, dst)`` links cheaply by comparing each set with a single candidate.

    The candidate is the set that is most often the most central one in the buckets of its first signatures.
    """
    signatures = _compute_signatures(sets, percent, per_band=STAR_SIGNATURES).drop(
        "spare"
    )
    bucket_sizes = signatures.groupBy("signature").count().filter("count > 1")
    bucket_sizes, metrics = save_and_measure(
        bucket_sizes, scratch_table, most="max(count)"
    )
    collision_count = F.sum("count").over(Window.partitionBy("doc_id", "band"))
    centrality = collision_count + F.pmod(F.xxhash64("doc_id"), F.lit(1024)) / 1024
    with_counts = salted_join_if_large(
        signatures, bucket_sizes, "signature", metrics["most"], sizes=bucket_sizes
    )
    postings = scratch_table(with_counts.withColumn("centrality", centrality))
    centres = postings.groupBy("signature").agg(
        F.max_by("doc_id", "centrality").alias("dst")
    )
    votes = salted_join_if_large(
        postings, centres, "signature", metrics["most"], sizes=bucket_sizes
    ).filter("doc_id != dst")
    pairs = votes.groupBy(F.col("doc_id").alias("src")).agg(F.mode("dst").alias("dst"))
    pairs, metrics = save_and_measure(pairs, scratch_table, n="count(*)")

    src_sets, dst_sets = (
        sets.selectExpr(f"doc_id AS {side}", f"shingles AS {side}_set")
        for side in ("src", "dst")
    )
    paired_sets = salted_join_if_large(
        pairs.join(src_sets, "src"),
        dst_sets,
        "dst",
        metrics["n"],
        sizes=pairs.groupBy("dst").count(),
    )
    intersection_size = "size(array_intersect(src_set, dst_set))"
    is_similar = f"{100 + percent}L * {intersection_size} >= {percent}L * (size(src_set) + size(dst_set))"
    return paired_sets.filter(is_similar).select("src", "dst")


@releasing_scratch
def _candidate_bucket_members(
    sets: DataFrame, stars: DataFrame, percent: int
) -> DataFrame:
    """Return ``(venue, doc_id, size, component)`` such that similar sets from different stars share a bucket.

    ``venue`` is the bucket id. Only signatures that span several stars are used, and each set drops its ``spare`` most
    frequent ones per band. Signatures with the same smallest ``doc_id`` are merged into one bucket, so that two sets
    are not compared once for every signature they share.
    """
    with_component = sets.join(
        stars.withColumnRenamed("page", "doc_id"), "doc_id", "left"
    )
    with_component = with_component.withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    bucket_expr = "if(min(component) < max(component), min(doc_id), NULL) AS venue"
    agg_exprs = ["count(*) AS n_sets", "min(size) AS smallest", bucket_expr]
    signature_stats = (
        _compute_signatures(with_component, percent, "size", "component")
        .groupBy("signature")
        .agg(*map(F.expr, agg_exprs))
    )
    signature_stats, metrics = save_and_measure(
        signature_stats.filter("venue IS NOT NULL"), scratch_table, most="max(n_sets)"
    )

    signatures = _compute_signatures(sets, percent, "reach")
    with_stats = salted_join_if_large(
        signatures,
        signature_stats,
        "signature",
        metrics["most"],
        sizes=signature_stats.select("signature", "n_sets"),
    )
    frequency_rank = F.dense_rank().over(
        Window.partitionBy("doc_id", "band").orderBy(F.desc("n_sets"), "signature")
    )
    required_signatures = with_stats.withColumn("commonness", frequency_rank).filter(
        "commonness > spare AND reach >= smallest"
    )
    return (
        required_signatures.select("venue", "doc_id")
        .distinct()
        .join(with_component.select("doc_id", "size", "component"), "doc_id")
    )


def _search_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Compare two blocks, or one with itself, and return a ``(src, dst)`` forest linking similar sets' components."""
    tile = tile.sort_by("block")
    sets = ShingleSets.of_lists(tile["shingles"].combine_chunks())
    blocks = tile["block"].to_numpy()
    component_ids, component_indices = np.unique(
        tile["component"].to_numpy(), return_inverse=True
    )
    shingles = pa.array(sets.shingles).dictionary_encode().indices.to_numpy()
    offsets = counts_to_offsets(sets.sizes)
    n_left = np.count_nonzero(blocks == blocks[0])
    roots = np.arange(len(component_ids))
    in_left_set = np.zeros(len(shingles), bool)
    for left in range(n_left):
        right_start = n_left if n_left < len(blocks) else left + 1
        left_shingles = shingles[offsets[left] : offsets[left + 1]]
        in_left_set[left_shingles] = True
        intersection_sizes = group_sums(
            in_left_set[shingles[offsets[right_start] :]],
            offsets[right_start:] - offsets[right_start],
            np.int64,
        )
        in_left_set[left_shingles] = False
        matches = component_indices[right_start:][
            (100 + percent) * intersection_sizes
            >= percent * (len(left_shingles) + sets.sizes[right_start:])
        ]
        roots = union_roots(
            roots, np.full(len(matches), component_indices[left]), matches
        )
    return pa.table({"src": component_ids, "dst": component_ids[roots]}).filter(
        component_ids != component_ids[roots]
    )


def _find_cross_component_links(
    members: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Find links between components, given ``(venue, doc_id, size, component)`` where similar sets share a bucket.

    Each bucket (``venue``) is hash-partitioned into blocks, and each pair of blocks forms a tile processed by one task,
    so candidate pairs are never shuffled. The blocks of the bucket's largest component are numbered last and are never
    compared with each other.
    """

    def find_tile_links(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, percent)

    component_loads = members.groupBy("venue", "component").agg(
        F.sum(F.col("size") + SET_OVERHEAD).alias("load")
    )
    bucket_stats = component_loads.groupBy("venue").agg(
        F.expr("max_by(component, load) AS largest"),
        F.expr(f"int(ceil(max(load) / {BLOCK_SHINGLES})) AS n_late"),
        F.expr(f"int(ceil((sum(load) - max(load)) / {BLOCK_SHINGLES})) AS n_early"),
    )
    block_assignments = salted_join(
        members, scratch_table(bucket_stats.filter("n_early > 0")), "venue"
    ).selectExpr(
        "venue",
        "doc_id",
        "component",
        "if(component = largest, n_early + pmod(hash(doc_id), n_late), pmod(hash(doc_id), n_early)) AS block",
        "explode(sequence(0, n_early - 1 + if(component = largest, 0, n_late))) AS other",
    )
    tiles = block_assignments.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )
    with_shingles = tiles.drop("other").join(
        sets.select("doc_id", "shingles"), "doc_id"
    )
    return scratch_table(
        with_shingles.groupBy("venue", "low", "high").applyInArrow(
            find_tile_links, "src bigint, dst bigint"
        )
    )


def _cluster_similar_sets(sets: DataFrame, percent: int) -> list[DataFrame]:
    """Return two ``link_components`` tables that, applied in order, map each set to its cluster's smallest id."""
    stars = link_components(_star_links(sets, percent))
    return [
        stars,
        link_components(
            _find_cross_component_links(
                _candidate_bucket_members(sets, stars, percent), sets, percent
            )
        ),
    ]


@releasing_scratch
def jaccard_components(
    docs: DataFrame, n_words: int = 5, percent: int = 75
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` for every row of ``(doc_id, text)``.

    Two documents are linked when their sets of ``n_words``-word shingles, compared by 64-bit hashes, have a Jaccard
    similarity of at least ``percent``. ``component_id`` is the smallest id in the connected component; no link is
    missed. A null, empty or blank text has no shingles and is never linked. A row with a null id is never linked
    either, and its component is null. Duplicate rows each get a result; rows with the same id should have the same
    text. Texts are never truncated, and empty input returns no rows. Other columns are ignored.
    """
    if not 0 < percent <= 100 or n_words < 1:
        raise ValueError("percent must be from 1 to 100 and n_words positive")

    def compute_size_and_hash(column: pa.Array) -> Columns:
        sets = ShingleSets.of_texts(column, n_words)
        return {"size": sets.sizes, "set_hash": sets.set_hashes()}

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    hashed_docs = with_computed_columns(
        texts, "size bigint, set_hash bigint", compute_size_and_hash
    ).drop("text")
    hashed_docs, metrics = save_and_measure(
        hashed_docs, scratch_table, shingles="coalesce(sum(size), 0)"
    )
    is_linkable = F.expr("size > 0 AND doc_id IS NOT NULL")
    agg_exprs = ["min(doc_id) AS doc_id", "min(size) AS size", "count(*) AS n"]
    distinct_sets = scratch_table(
        hashed_docs.filter(is_linkable).groupBy("set_hash").agg(*map(F.expr, agg_exprs))
    )

    set_labels = distinct_sets.selectExpr("set_hash", "doc_id AS page")
    for components in _cluster_similar_sets(
        _find_candidate_sets(
            texts, distinct_sets, metrics["shingles"], n_words, percent
        ),
        percent,
    ):
        set_labels = salted_join(set_labels, components, "page", "left")
        set_labels = set_labels.selectExpr(
            "set_hash", "coalesce(component, page) AS page"
        )
    clustered_docs = salted_join(
        hashed_docs.filter(is_linkable),
        set_labels,
        "set_hash",
        sizes=distinct_sets.select("set_hash", "n"),
    )
    all_docs = clustered_docs.unionByName(
        hashed_docs.filter(~is_linkable).withColumn("page", F.col("doc_id"))
    )
    return all_docs.selectExpr("doc_id", "size AS n_shingles", "page AS component_id")


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the rows with the smallest id in each ``jaccard_components`` cluster, preserving all columns.

    Exact duplicates of a retained row are kept, as are rows with no words or a null id. Empty input returns no rows.
    """
    duplicates = jaccard_components(docs, n_words, percent).filter(
        "doc_id != component_id"
    )
    flag_col = unique_column_name("_later", docs)
    flagged_docs = prefiltered_join(
        docs, duplicates.select("doc_id", F.lit(True).alias(flag_col)), "doc_id", "left"
    )
    return flagged_docs.filter(F.isnull(flag_col)).drop(flag_col)
