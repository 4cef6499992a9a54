"""Streaming jobs that monitor a directory for new files and incrementally update a table under a target directory.

Each run processes the files not yet seen by an earlier run with the same target, then stops. With ``every_seconds``
it keeps polling at that interval instead. The result is empty until the first file arrives. For ``state_slots`` see
``StreamTarget``.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill.jobs.result import JobResult
from tallymill.sinks.keyed_table import KeyedTable
from tallymill.sources.dataset import SCHEMAS
from tallymill.sources.lines import read_delimiters, read_stop_words
from tallymill.sources.visits import VISIT_COLUMNS
from tallymill.streaming import counts, posts, visits
from tallymill.streaming.runner import PER_KEY_NUM_SLOTS, StreamTarget

# Cap the micro-batch size so that a failure does not force the entire backlog to be reprocessed.
MAX_BATCH_BYTES = 1 << 38


def _read_text_stream(spark: SparkSession, folder: str, column: str) -> DataFrame:
    return (
        spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        .text(folder)
        .selectExpr(f"value AS {column}")
    )


def _read_parquet_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return (
        spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        .schema(SCHEMAS[name])
        .parquet(folder)
    )


def _run(
    start_query: Callable[[DataFrame, StreamTarget], StreamingQuery],
    rows: DataFrame,
    target_path: str,
    every_seconds: int | None,
    schema: str,
    read_result: Callable[[KeyedTable], DataFrame] = KeyedTable.read,
    state_slots: int | None = None,
) -> JobResult:
    trigger = (
        {"processingTime": f"{every_seconds} seconds"}
        if every_seconds
        else {"availableNow": True}
    )
    target = StreamTarget(target_path, trigger, state_slots or PER_KEY_NUM_SLOTS)
    start_query(rows, target).awaitTermination()
    table = target.table(rows.sparkSession)
    if not table.exists:
        return JobResult(rows.sparkSession.createDataFrame([], schema), {"batches": 0})
    return JobResult(read_result(table), {"batches": table.notes["batch"] + 1})


def stream_title_word_count(
    spark: SparkSession,
    input_path: str,
    target_path: str,
    stop_words_path: str,
    delimiters_path: str,
    *,
    every_seconds: int | None = None,
) -> JobResult:
    """Update word counts as text files of titles arrive."""
    delimiters = read_delimiters(spark, delimiters_path)
    stop_words = read_stop_words(spark, stop_words_path)
    start_query = partial(
        counts.title_word_count, delimiters=delimiters, stop_words=stop_words
    )
    return _run(
        start_query,
        _read_text_stream(spark, input_path, "title"),
        target_path,
        every_seconds,
        "word string, n bigint",
    )


def stream_top_linked_pages(
    spark: SparkSession,
    input_path: str,
    target_path: str,
    *,
    every_seconds: int | None = None,
) -> JobResult:
    """Update the ten most linked pages as Parquet files of links arrive."""
    stream_df = _read_parquet_stream(spark, input_path, "page_links")
    return _run(
        counts.top_linked_pages,
        stream_df,
        target_path,
        every_seconds,
        "page bigint, n bigint, position int",
    )


def stream_visit_pair_counts(
    spark: SparkSession,
    input_path: str,
    target_path: str,
    *,
    every_seconds: int | None = None,
) -> JobResult:
    """Update the counts of visitor-host pairs as raw log files arrive."""
    stream_df = _read_text_stream(spark, input_path, "line")
    return _run(
        counts.visit_pair_counts,
        stream_df,
        target_path,
        every_seconds,
        "pair string, n bigint",
    )


def stream_hourly_punctuality(
    spark: SparkSession,
    input_path: str,
    target_path: str,
    *,
    every_seconds: int | None = None,
) -> JobResult:
    """Update the hourly punctuality report as Parquet files of visits arrive."""
    stream_df = _read_parquet_stream(spark, input_path, "visitor_log")
    schema = (
        "hour int, n bigint, mean_abs_min double, n_late bigint, mean_late_min double, "
        "n_early bigint, mean_early_min double"
    )
    return _run(
        counts.hourly_punctuality, stream_df, target_path, every_seconds, schema
    )


def stream_host_daily_visits(
    spark: SparkSession,
    input_path: str,
    target_path: str,
    *,
    every_seconds: int | None = None,
) -> JobResult:
    """Update booking counts per host and day as Parquet files of visits arrive."""
    stream_df = _read_parquet_stream(spark, input_path, "visitor_log")
    schema = (
        "host string, day date, n bigint, n_no_show bigint, n_delivered_late bigint"
    )
    return _run(counts.host_daily_visits, stream_df, target_path, every_seconds, schema)


def stream_visit_dedup(
    spark: SparkSession,
    input_path: str,
    target_path: str,
    *,
    every_seconds: int | None = None,
) -> JobResult:
    """Deduplicate and append visits as Parquet files of visits arrive."""
    schema = ", ".join(f"{name} string" for name in VISIT_COLUMNS)
    return _run(
        visits.visit_dedup,
        _read_parquet_stream(spark, input_path, "visitor_log"),
        target_path,
        every_seconds,
        schema,
    )


def stream_visitor_episodes(
    spark: SparkSession,
    input_path: str,
    target_path: str,
    *,
    every_seconds: int | None = None,
    state_slots: int | None = None,
) -> JobResult:
    """Update each visitor's episodes (sessions) as Parquet files of visits arrive."""
    stream_df = _read_parquet_stream(spark, input_path, "visitor_log")
    schema = "visitor string, first_ts timestamp, last_ts timestamp, n bigint"
    return _run(
        visits.visitor_episodes,
        stream_df,
        target_path,
        every_seconds,
        schema,
        state_slots=state_slots,
    )


def stream_tag_stats(
    spark: SparkSession,
    input_path: str,
    target_path: str,
    *,
    every_seconds: int | None = None,
    state_slots: int | None = None,
) -> JobResult:
    """Update tag statistics as Parquet files of posts arrive."""
    stream_df = _read_parquet_stream(spark, input_path, "qa_posts")
    schema = "tag string, n_solved bigint, mean_answers_solved double, n_unsolved bigint, mean_answers_unsolved double"
    return _run(
        posts.tag_stats,
        stream_df,
        target_path,
        every_seconds,
        schema,
        posts.read_tag_stats,
        state_slots,
    )
