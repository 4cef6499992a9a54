"""Stateful streaming deduplication and sessionization of visits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.times import MINUTES_PER_DAY, epoch_minute
from tallymill.operators.visits import (
    parse_visit_times,
    visit_key_columns,
    visitor_name,
)
from tallymill.sinks.keyed_table import KeyedTable
from tallymill.sources.visits import VISIT_COLUMNS
from tallymill.streaming.runner import StreamTarget
from tallymill.streaming.state import update_state_by_key, preaggregate_by_key

# Session gap: appointments further apart than this belong to different episodes.
EPISODE_GAP_MINUTES = 7 * MINUTES_PER_DAY


def visit_dedup(log: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Append each distinct visit once, no matter how late its duplicates arrive.

    ``dropDuplicates`` would shuffle every duplicate of a visit to one task, whereas an aggregation combines them
    before the shuffle. A visit is new if its running count equals its count in the current micro-batch.
    """

    def filter_new_visits(df: DataFrame, table: KeyedTable) -> DataFrame:
        return (
            df.groupBy(*VISIT_COLUMNS)
            .agg(F.sum("count").alias("earlier"))
            .filter("earlier = 0")
            .drop("earlier")
        )

    visits_df = log.select(*visit_key_columns())
    totals_df = visits_df.groupBy(*VISIT_COLUMNS).count()
    negated_df = visits_df.selectExpr("*", "-1L AS count")
    return target.maintain(totals_df.union(negated_df), "update", [], filter_new_visits)


def _merge_episodes(
    before: list[tuple] | None, pieces: list[tuple]
) -> tuple[list[tuple], list[tuple]]:
    """Merge a visitor's ``(first, last, n)`` episodes with new ``(stretch, first, last, n)`` partial aggregates."""
    episodes = []
    for first, last, n in sorted([*(before or ()), *(piece[1:] for piece in pieces)]):
        if episodes and first - episodes[-1][1] <= EPISODE_GAP_MINUTES:
            first, prev_last, prev_n = episodes.pop()
            last, n = max(last, prev_last), n + prev_n
        episodes.append((first, last, n))
    return episodes, episodes


def visitor_episodes(log: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Sessionize appointments at most a week apart into ``(visitor, first_ts, last_ts, n)`` episodes and upsert them.

    The state holds each visitor's episodes. A micro-batch rewrites all episodes of the visitors it contains, so when a
    late row connects two episodes, the merged episode replaces both. Visits in the same gap-sized time bucket
    (``stretch``) always share an episode, so each task pre-aggregates them to one row per visitor and bucket.
    """
    visits_df = parse_visit_times(log, ["appt"], "skip").select(
        visitor_name(), epoch_minute("appt_ts").alias("first")
    )
    bucket_expr = f"floor(first / {EPISODE_GAP_MINUTES}) AS stretch"
    buckets_df = visits_df.selectExpr(
        "binary(visitor) AS visitor", bucket_expr, "first", "first AS last", "1L AS n"
    )
    buckets_df = preaggregate_by_key(
        buckets_df, ["visitor", "stretch"], {"first": "min", "last": "max", "n": "sum"}
    )
    schema = "visitor binary, first bigint, last bigint, n bigint"
    ts_exprs = (
        f"timestamp_seconds(60 * {bound}) AS {bound}_ts" for bound in ("first", "last")
    )
    episodes_df = update_state_by_key(
        buckets_df, _merge_episodes, schema, target.state_slots
    )
    return target.maintain(
        episodes_df.selectExpr("string(visitor) AS visitor", *ts_exprs, "n"),
        "append",
        ["visitor"],
    )
