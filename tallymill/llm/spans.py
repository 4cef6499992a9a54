"""Column expressions that find, summarize and redact text spans using only built-in functions.

A span is ``struct(start, rank, end, kind)``, with 0-based code point offsets and an exclusive end. ``rank`` is the
index of the kind in its operator's list of kinds, so spans sort by start and then by kind.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

SCAN_BLOCK_SIZE = 256


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Return the inclusive prefix scan of a non-empty array, which by default is its cumulative sum.

    ``combine`` must be associative, and the scan starts from 0. Each append copies the array, so the scan runs in
    small blocks.
    """

    def scan(values: Column, initial: Column) -> Column:
        def step(acc: Column, value: Column) -> Column:
            return F.array_append(acc, combine(F.element_at(acc, -1), value))

        return F.aggregate(values, F.array(initial), step)

    def scan_blocks(blocks: Column) -> Column:
        block_totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, F.lit(0), lambda acc, x: combine(acc, x)),
        )
        return F.zip_with(
            blocks,
            F.slice(scan(block_totals, F.lit(0)), 1, F.size(blocks)),
            lambda block, carry: F.slice(scan(block, carry), 2, SCAN_BLOCK_SIZE),
        )

    def split_into_blocks(values: Column) -> Column:
        block_starts = F.sequence(F.lit(1), F.size(values), F.lit(SCAN_BLOCK_SIZE))
        return F.transform(
            block_starts, lambda start: F.slice(values, start, SCAN_BLOCK_SIZE)
        )

    return F.flatten(bind_once(bind_once(numbers, split_into_blocks), scan_blocks))


def find_matches(
    text: Column, pattern: str, required_literal: str = "", context_chars: int = 0
) -> Column:
    """Return the leftmost non-overlapping matches as an array of ``struct(start, end, value, before, after)``.

    ``before`` and ``after`` hold up to ``context_chars`` characters of context, stopping at neighbouring matches.
    Text that is null or does not contain ``required_literal`` skips the regex search and gives an empty array.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value))
        )
        return F.transform(
            ends,
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(context_chars)).alias("before"),
                F.left(gaps[i + 1], F.lit(context_chars)).alias("after"),
            ),
        )

    matches = bind_once(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda values: F.when(
            F.size(values) > 0,
            bind_once(F.split(text, pattern), lambda gaps: build_matches(values, gaps)),
        ),
    )
    return F.coalesce(F.when(text.contains(required_literal), matches), F.array())


@dataclass(frozen=True)
class SpanRule:
    """Detection rule for one kind of span: a regex, an optional validator, and a literal that every match contains."""

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] | None = None
    needs: str = ""

    def find(self, text: Column, context_chars: int = 0) -> Column:
        """Return the matches that pass validation. Rejected matches are dropped, not retried as shorter matches."""
        matches = find_matches(text, self.pattern, self.needs, context_chars)
        return (
            F.filter(matches, lambda match: self.accepts(match["value"]))
            if self.accepts
            else matches
        )


def span(match: Column, rank: int, kind: Column) -> Column:
    """Build a span from any struct with ``start`` and ``end`` fields."""
    start = match["start"].alias("start")
    end = match["end"].alias("end")
    return F.struct(start, F.lit(rank).alias("rank"), end, kind.alias("kind"))


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset before each span and after the last. ``spans`` must be sorted and non-empty."""
    return F.concat(
        F.array(F.lit(0)),
        prefix_scan(F.transform(spans, lambda s: s["end"]), F.greatest),
    )


def exclude_contained_matches(matches: Column, spans: Column) -> Column:
    """Drop matches that are fully contained in a span, using a single sweep over both sorted by start offset."""

    def tag_intervals(intervals: Column, is_match: bool) -> Column:
        return F.transform(
            intervals, lambda interval: span(interval, int(is_match), F.lit(""))
        )

    def build_keep_mask(merged: Column) -> Column:
        def flag_uncontained(max_ends: Column) -> Column:
            return F.transform(
                merged, lambda s, i: F.when(s["rank"] == 1, s["end"] > max_ends[i])
            )

        return F.array_compact(bind_once(_running_max_end(merged), flag_uncontained))

    def filter_matches(candidates: Column) -> Column:
        keep_mask = bind_once(
            F.sort_array(
                F.concat(tag_intervals(spans, False), tag_intervals(candidates, True))
            ),
            build_keep_mask,
        )
        uncontained = bind_once(
            keep_mask, lambda mask: F.filter(candidates, lambda _, i: mask[i])
        )
        return F.when(
            (F.size(spans) > 0) & (F.size(candidates) > 0), uncontained
        ).otherwise(candidates)

    return bind_once(matches, filter_matches)


def redact(text: Column, spans: Column) -> Column:
    """Replace each of the sorted spans with ``[KIND]``. Overlapping spans are merged and use the first span's kind."""

    def replace_spans(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def render_segment(current_span: Column, i: Column) -> Column:
            marker = F.concat(F.lit("["), F.upper(current_span["kind"]), F.lit("]"))
            return F.when(
                current_span["start"] >= max_ends[i],
                F.concat(slice_text(max_ends[i], current_span["start"]), marker),
            )

        return F.concat(
            F.array_join(F.transform(spans, render_segment), ""),
            slice_text(F.element_at(max_ends, -1), F.size(chars)),
        )

    redacted = bind_once(
        F.split(text, ""),
        lambda chars: bind_once(
            _running_max_end(spans), lambda max_ends: replace_spans(chars, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def summary(spans: Column, rules: Sequence[SpanRule]) -> list[Column]:
    """Return ``n_<kind>`` per rule, ``base_sha256`` of the rule spans, and all ``spans`` as ``kind:start:end,...``."""

    def serialize_spans(selected_spans: Column) -> Column:
        return F.array_join(
            F.transform(
                selected_spans,
                lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]),
            ),
            ",",
        )

    def count_kind(kind: str) -> Column:
        return (
            F.size(F.filter(spans, lambda s: s["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    serialized_rule_spans = serialize_spans(
        F.filter(spans, lambda s: s["rank"] < len(rules))
    )
    digest = F.sha2(serialized_rule_spans, 256).alias("base_sha256")
    return [
        *(count_kind(rule.kind) for rule in rules),
        digest,
        serialize_spans(spans).alias("spans"),
    ]
