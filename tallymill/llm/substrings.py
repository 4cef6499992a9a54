"""Remove passages that also occur in an earlier document, using matching statistics against one FM-index per shard.

Searching every shard for every document would take quadratic time, so the data is sharded by content. The *anchor*
(minimizer) of a window of words is the minimum hash of its half-length n-grams, and adjacent windows with the same
anchor form a *segment*. Equal windows have equal anchors, so a segment only needs to be indexed and searched in its
anchor's shard, and can be skipped if no other document has that anchor. Identical segments are searched once, for the
first document that contains them; in every later document the whole segment is a duplicate.

The anchor of a common passage may cover more text than fits in a shard. Such an anchor is split into parts, each with
its own FM-index, which leaves every window unmatched at most once per part. The unmatched windows are then searched
recursively with longer anchors, which partition them further. An anchor as long as the window never needs splitting.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm import arrays
from tallymill.llm.arrays import (
    Words,
    combine_hashes,
    change_mask,
    ngram_hashes,
    list_sizes,
    counts_to_group_ids,
    concat_ranges,
    split_batches,
)
from tallymill.llm.fm_index import FMIndex
from tallymill.llm.frames import (
    Columns,
    prefiltered_join,
    to_valid_utf8,
    row_key,
    with_computed_columns,
    join_on_row_key,
)
from tallymill.operators.joins import salted_join
from tallymill.scratch import releasing_scratch, save_and_measure, scratch_table

SHARD_WORDS = 400_000
INTERVALS = "array<struct<start: int, end: int>>"
# The gap between the anchor length and the window length shrinks by this factor at each recursion level.
ANCHOR_GROWTH = 6


@dataclass(frozen=True)
class _Level:
    """Sizes, in words, for one recursion level of the search. An anchor is at least half as long as a window."""

    window: int
    anchor_words: int
    shard_words: int

    def finer(self) -> "_Level":
        """Return the next level, used for the windows that this level's split anchors leave unmatched."""
        return replace(
            self,
            anchor_words=self.window
            - (self.window - self.anchor_words) // ANCHOR_GROWTH,
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _segment_texts(texts: pa.Array, level: _Level) -> dict[str, np.ndarray]:
    """Return the ``row``, word range (``start`` to ``end``), ``anchor`` and ``content`` hash of every segment."""
    words = Words.of(texts)
    window = level.window
    max_shift = level.window - level.anchor_words
    hashes, (window_starts, rows) = ngram_hashes(
        words.hashes(), level.anchor_words
    ), words.windows(window)
    anchors = _sliding_minimum(hashes, max_shift + 1)[window_starts]
    run_sizes = np.diff(np.flatnonzero(change_mask(rows, anchors)), append=len(rows))
    # Periodic text keeps the same anchor indefinitely. Cap the length so a segment's first and last windows cover it.
    segment_starts = np.flatnonzero(
        concat_ranges(np.zeros_like(run_sizes), run_sizes) % window == 0
    )
    first = window_starts[segment_starts]
    last = window_starts[segment_starts + np.diff(segment_starts, append=len(rows)) - 1]
    content_hashes = (last - first).astype(np.uint64)
    for positions in (first, first + max_shift, last, last + max_shift):
        content_hashes = combine_hashes(content_hashes, hashes[positions])
    row_offsets = words.offsets[rows[segment_starts]]
    return {
        "row": rows[segment_starts],
        "start": (first - row_offsets).astype(np.int32),
        "end": (last + window - row_offsets).astype(np.int32),
        "anchor": anchors[segment_starts].view(np.int64),
        "content": content_hashes.view(np.int64),
    }


@releasing_scratch
def _find_shared_segments(texts: DataFrame, level: _Level) -> DataFrame:
    """Return ``(_row, start, end, segment)`` for the segments whose anchor occurs in more than one document."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            segments = _segment_texts(batch["text"], level)
            yield pa.record_batch(
                {"_row": batch["_row"].take(segments.pop("row")), **segments}
            )

    key_ddl = texts.select("_row").schema.toDDL()
    segments_df = scratch_table(
        texts.mapInArrow(
            segment_batches,
            f"{key_ddl}, start int, end int, anchor bigint, content bigint",
        )
    )
    anchors_df = segments_df.groupBy("anchor").agg(
        F.count("*"), F.expr("min(_row.doc_id) < max(_row.doc_id) AS shared")
    )
    anchors_df = scratch_table(
        anchors_df.filter("shared").drop("shared").toDF("anchor", "n_segments")
    )
    shared_df = salted_join(
        segments_df, anchors_df, "anchor", "left_semi", sizes=anchors_df
    )
    return shared_df.select(
        "_row", "start", "end", F.struct("anchor", "content").alias("segment")
    )


def _extract_segment_text(texts: DataFrame, segments_df: DataFrame) -> DataFrame:
    """Return ``(doc_id, segment, n_words, load, text)``, where ``text`` is each segment's words joined by spaces."""

    def extract_excerpts(text_column: pa.Array, spans: pa.Array) -> Columns:
        words = Words.of(text_column)
        counts = list_sizes(spans)
        flat_spans = spans.flatten()
        starts = flat_spans.field("start").to_numpy()
        ends = flat_spans.field("end").to_numpy()
        word_indices = concat_ranges(
            words.offsets[counts_to_group_ids(counts)] + starts, ends - starts
        )
        return {
            "excerpts": arrays.list_array(
                words.join(word_indices, ends - starts), counts
            )
        }

    spans_df = segments_df.groupBy("_row").agg(
        F.expr("collect_list(struct(start, end, segment, load)) AS places")
    )
    joined_df = prefiltered_join(texts, scratch_table(spans_df), "_row")
    excerpts_df = with_computed_columns(
        joined_df, "excerpts array<string>", extract_excerpts, others=["places"]
    )
    return excerpts_df.selectExpr(
        "_row.doc_id", "inline(arrays_zip(places, excerpts))"
    ).selectExpr(
        "doc_id",
        "places.segment",
        "places.end - places.start AS n_words",
        "places.load",
        "excerpts AS text",
    )


def _pack_shards(segments: pa.Table, shard_words: int) -> Iterator[pa.Table]:
    """Pack a task's segments into shards of at most ``shard_words``, splitting only anchors whose load exceeds that."""
    anchors = pc.struct_field(segments["segment"], "anchor").to_numpy()
    order = np.argsort(anchors, kind="stable")
    can_start_shard = change_mask(anchors[order]) | (
        segments["load"].to_numpy()[order] > shard_words
    )
    boundaries = np.append(np.flatnonzero(can_start_shard), len(order))
    word_offsets = arrays.counts_to_offsets(segments["n_words"].to_numpy()[order])[
        boundaries
    ]
    start = 0
    while start < len(boundaries) - 1:
        end = (
            np.searchsorted(
                word_offsets, word_offsets[start] + shard_words, side="right"
            )
            - 1
        )
        yield segments.take(order[boundaries[start] : boundaries[end]])
        start = end


def _search_shard(shard: pa.Table, level: _Level) -> pa.Table:
    """Return ``(doc_id, segment, start, end, text)`` with the word range of each run of windows found in an earlier document.

    Matched runs have a null ``text``. For split anchors, unmatched runs are also returned, with their text.
    """
    word_lists = pc.split_pattern(shard["text"].combine_chunks(), " ")
    word_ids = word_lists.flatten().dictionary_encode().indices.to_numpy()
    lengths = list_sizes(word_lists)
    doc_ids = shard["doc_id"].to_numpy()
    row_offsets = arrays.counts_to_offsets(lengths)[:-1]
    match_lengths = FMIndex(word_ids, lengths, doc_ids).matching_statistics(
        word_ids, lengths, before=doc_ids
    )

    starts = concat_ranges(row_offsets, lengths - level.window + 1)
    rows = counts_to_group_ids(lengths - level.window + 1)
    matched = match_lengths[starts] >= level.window
    run_starts = np.flatnonzero(change_mask(rows, matched))
    sizes = np.diff(run_starts, append=len(rows)) + level.window - 1
    starts = starts[run_starts]
    rows = rows[run_starts]
    matched = matched[run_starts]
    unresolved = ~matched & (shard["load"].to_numpy()[rows] > level.shard_words)
    unresolved_words = arrays.list_array(
        word_lists.flatten().take(concat_ranges(starts, sizes * unresolved)),
        sizes * unresolved,
    )
    runs = {
        "doc_id": shard["doc_id"].take(rows),
        "segment": shard["segment"].take(rows),
        "start": (starts - row_offsets[rows]).astype(np.int32),
        "end": (starts - row_offsets[rows] + sizes).astype(np.int32),
        "text": pc.if_else(unresolved, pc.binary_join(unresolved_words, " "), None),
    }
    return pa.table(runs).filter(matched | unresolved)


def _match_segments(
    texts: DataFrame, first_seen_df: DataFrame, level: _Level
) -> DataFrame:
    """Return ``(segment, matches)``: the intervals of each segment found in documents before the first that contains it."""

    def search_shards(segments: pa.Table) -> pa.Table:
        return pa.concat_tables(
            _search_shard(shard, level)
            for shard in _pack_shards(segments, level.shard_words)
        )

    keyed_df = first_seen_df.withColumn("anchor", F.col("segment.anchor"))
    anchors_df = keyed_df.groupBy("anchor").agg(
        F.count("*").alias("n"), F.expr("sum(end - start) AS load")
    )
    candidates_df = salted_join(
        keyed_df,
        anchors_df.filter("n > 1"),
        "anchor",
        sizes=anchors_df.select("anchor", "n"),
    )
    segments_df, metrics = save_and_measure(
        _extract_segment_text(texts, candidates_df),
        scratch_table,
        words="coalesce(sum(n_words), 0)",
    )

    n_groups = max(
        ceil(metrics["words"] / level.shard_words),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    salt_expr = f"pmod(segment.content, ceil(load / {level.shard_words}))"
    groups = segments_df.groupBy(
        F.expr(f"pmod(xxhash64(segment.anchor, {salt_expr}), {n_groups})")
    )
    schema = f"{segments_df.select('doc_id', 'segment').schema.toDDL()}, start int, end int, text string"
    runs_df, metrics = save_and_measure(
        groups.applyInArrow(search_shards, schema),
        scratch_table,
        undecided="count(text)",
    )
    matches_df = runs_df.filter("text IS NULL").select("segment", "start", "end")
    if metrics["undecided"]:
        unresolved_df = runs_df.filter("text IS NOT NULL").select(
            F.struct("doc_id", "segment", "start").alias("_row"), "text"
        )
        resolved_df = _find_repeated_intervals(unresolved_df, level.finer()).selectExpr(
            "_row", "inline(removed)"
        )
        matches_df = matches_df.union(
            resolved_df.selectExpr(
                "_row.segment", "_row.start + start", "_row.start + end"
            )
        )
    return matches_df.groupBy("segment").agg(
        F.collect_list(F.struct("start", "end")).alias("matches")
    )


@releasing_scratch
def _find_repeated_intervals(texts: DataFrame, level: _Level) -> DataFrame:
    """Return ``(_row, removed)`` with the possibly overlapping word intervals that each text shares with earlier texts.

    ``texts`` must have a ``text`` column and a ``_row`` key, a struct whose first field is ``doc_id``.
    """
    shared_df = _find_shared_segments(texts, level)
    first_occurrence = F.expr("min(struct(_row, start, end)) AS first")
    first_seen_df = shared_df.groupBy("segment").agg(
        first_occurrence, F.count("*").alias("copies")
    )
    first_seen_df = scratch_table(first_seen_df.select("segment", "first.*", "copies"))
    matches_df = first_seen_df.selectExpr("segment", "_row.doc_id AS first_id")
    matches_df = matches_df.join(
        _match_segments(texts, first_seen_df, level), "segment", "left"
    )
    joined_df = salted_join(
        shared_df,
        matches_df,
        "segment",
        sizes=first_seen_df.select("segment", "copies"),
    )
    shifted_expr = "transform(matches, m -> struct(start + m.start AS start, start + m.end AS end))"
    intervals_expr = (
        f"if(_row.doc_id > first_id, array(struct(start, end)), {shifted_expr})"
    )
    repeats_df = joined_df.selectExpr("_row", f"explode({intervals_expr}) AS one")
    return repeats_df.groupBy("_row").agg(F.collect_set("one").alias("removed"))


def _remove_intervals(texts: pa.Array, repeats: pa.Array) -> Columns:
    words = Words.of(texts)
    intervals = repeats.flatten()
    row_offsets = words.offsets[counts_to_group_ids(list_sizes(repeats))]
    starts, ends = (
        row_offsets + intervals.field(name).to_numpy() for name in ("start", "end")
    )
    is_removed = arrays.interval_mask(starts, ends, len(words.starts))
    rows = counts_to_group_ids(words.counts)
    n_removed = arrays.group_sums(is_removed, words.offsets, np.int64)

    boundaries = np.append(
        np.flatnonzero(change_mask(rows, is_removed)), len(is_removed)
    )
    starts = boundaries[:-1][is_removed[boundaries[:-1]]]
    ends = boundaries[1:][is_removed[boundaries[:-1]]]
    row_offsets = words.offsets[rows[starts]]
    merged = pa.StructArray.from_arrays(
        [np.int32(starts - row_offsets), np.int32(ends - row_offsets)], ["start", "end"]
    )
    return {
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed": arrays.list_array(
            merged, np.bincount(rows[starts], minlength=len(texts))
        ),
        "kept_text": words.join(np.flatnonzero(~is_removed), words.counts - n_removed),
    }


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Remove from ``(doc_id, text)`` every run of ``window`` words that also occurs in a document with a smaller id.

    Adds ``n_words``, ``n_removed``, ``removed`` (half-open intervals of word indices) and ``kept_text`` (the remaining
    words joined by single spaces). Windows are matched against the original input, not the deduplicated output. Null or
    empty texts have no words. Repeats within a document, or between rows with the same id, are not removed. Rows with a
    null id lose no words and cause no removals from other rows. Texts of any length are searched in full, and empty
    input returns no rows. Other columns pass through unless their names collide with the added columns.

    ``shard_words`` limits the size of each FM-index and does not affect the result.
    """
    if not 1 <= window <= shard_words // 2:
        raise ValueError("a window needs a word, and a shard must hold two windows")
    texts = docs.filter("doc_id IS NOT NULL").select(
        row_key().alias("_row"), to_valid_utf8()
    )
    joined_df = join_on_row_key(
        docs,
        _find_repeated_intervals(texts, _Level(window, ceil(window / 2), shard_words)),
    )
    schema = f"n_words bigint, n_removed bigint, removed {INTERVALS}, kept_text string"
    return with_computed_columns(
        joined_df, schema, _remove_intervals, others=["removed"]
    )
