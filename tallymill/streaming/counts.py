"""Streaming aggregations that reuse the batch operators unchanged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.operators import links, punctuality, visits, words
from tallymill.operators.ranking import top_k
from tallymill.sinks.keyed_table import KeyedTable
from tallymill.sources.visits import parse_visits
from tallymill.streaming.runner import StreamTarget


def title_word_count(
    titles: DataFrame,
    target: StreamTarget,
    delimiters: str,
    stop_words: words.StopWords,
) -> StreamingQuery:
    """Upsert running ``(word, n)`` counts from a stream with a ``title`` column."""

    def filter_stop_words(batch_df: DataFrame, table: KeyedTable) -> DataFrame:
        return words.remove_stopwords(batch_df, stop_words)

    return target.maintain(
        words.word_count(titles, "title", delimiters),
        "update",
        ["word"],
        filter_stop_words,
    )


def top_linked_pages(
    edges: DataFrame, target: StreamTarget, n: int = 10
) -> StreamingQuery:
    """Write ``(page, n, position)`` for the ``n`` most linked pages after each micro-batch of edges.

    Counts never decrease, so the only candidates are the previous top ``n`` and the pages updated in this batch.
    """

    def update_top_pages(counts_df: DataFrame, table: KeyedTable) -> DataFrame:
        if table.exists:
            candidates_df = top_k(counts_df, "n", n, ["page"]).unionByName(table.read())
            counts_df = candidates_df.groupBy("page").agg(F.max("n").alias("n"))
        return top_k(counts_df, "n", n, ["page"])

    return target.maintain(
        links.in_degree(edges), "update", ["page"], update_top_pages, replace=True
    )


def visit_pair_counts(lines: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Upsert running ``(pair, n)`` counts from a stream of raw log lines."""
    return target.maintain(
        visits.visit_pair_counts(parse_visits(lines)), "update", ["pair"]
    )


def hourly_punctuality(log: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Overwrite the hourly punctuality report after each micro-batch of visits."""
    return target.maintain(
        punctuality.hourly_punctuality(log), "complete", ["hour"], replace=True
    )


def host_daily_visits(log: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Upsert daily booking counts per host. Late-arriving rows update the day they belong to."""
    return target.maintain(visits.host_daily_visits(log), "update", ["host", "day"])
