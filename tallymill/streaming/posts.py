"""Tag statistics over a stream of posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.operators.posts import TAG_STATS_COLUMNS, to_thread_rows, with_tag_means
from tallymill.sinks.keyed_table import KeyedTable
from tallymill.streaming.runner import StreamTarget
from tallymill.streaming.state import update_state_by_key, preaggregate_by_key


def _update_thread_state(
    before: tuple | None, parts: list[tuple]
) -> tuple[tuple, list[tuple]]:
    """Merge ``(asked, tag, solved, n_replies)`` rows into a thread's state and return it with the per-tag deltas.

    The deltas retract the thread's previous contribution and add its new one.
    """
    rows = [*parts, before] if before else parts
    asked, tag, solved, _ = max(
        rows, key=lambda row: (row[0], row[1] is not None, row[1], row[2])
    )
    after = asked, tag, solved, sum(row[3] for row in rows)
    signed_states = [
        (state, sign)
        for state, sign in ((before, -1), (after, 1))
        if state and state[0]
    ]
    return after, [
        (tag, solved, sign, sign * n_replies)
        for (_, tag, solved, n_replies), sign in signed_states
    ]


def tag_stats(posts: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Upsert per-tag statistics from a stream of questions, revisions and replies, which may arrive out of order.

    The state has one entry per thread, which holds its reply count even before the question arrives, and one per tag,
    which sums the deltas of its threads. A micro-batch accesses only the entries it changes. A tag with no remaining
    questions keeps a row of zeros.
    """
    threads_df = (
        to_thread_rows(posts)
        .filter("question_id IS NOT NULL")
        .withColumn("tag", F.expr("binary(tag)"))
    )
    threads_df = preaggregate_by_key(
        threads_df, ["question_id", "asked", "tag", "solved"], {"n_replies": "sum"}
    )
    schema = "question_id bigint, tag binary, solved boolean, n bigint, answers bigint"
    deltas_df = update_state_by_key(
        threads_df, _update_thread_state, schema, target.state_slots
    )
    totals_df = deltas_df.groupBy(F.expr("string(tag) AS tag")).agg(
        F.expr("sum(if(solved, n, 0)) AS n_solved"),
        F.expr("sum(if(solved, answers, 0)) AS answers_solved"),
        F.expr("sum(if(solved, 0, n)) AS n_unsolved"),
        F.expr("sum(if(solved, 0, answers)) AS answers_unsolved"),
    )
    return target.maintain(with_tag_means(totals_df), "update", ["tag"])


def read_tag_stats(tags: KeyedTable) -> DataFrame:
    """Read the table written by ``tag_stats``, excluding tags with no remaining questions."""
    return tags.read().filter("n_solved + n_unsolved > 0").select(*TAG_STATS_COLUMNS)
