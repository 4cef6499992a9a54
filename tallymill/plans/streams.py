"""Queries that replay a table through a streaming job and return the job's output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill.plans.titles import load_tokenization_rules
from tallymill.plans.visits import LOG_VIEW, PUNCTUALITY_COLUMNS
from tallymill.scratch import scratch_path
from tallymill.sinks.keyed_table import KeyedTable
from tallymill.sources.dataset import SCHEMAS, read_table, table_path
from tallymill.streaming import counts, posts, visits
from tallymill.streaming.replay import replay_table
from tallymill.streaming.runner import StreamTarget

# Input rows per state slot. A replayed micro-batch updates most keys, so keys are bucketed into shared slots.
ROWS_PER_SLOT = 256


def _replay_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    job: Callable[..., StreamingQuery],
    *arguments,
) -> KeyedTable:
    n_slots = read_table(spark, data_dir, name).count() // ROWS_PER_SLOT + 1
    target = StreamTarget(scratch_path(spark, "stream"), state_slots=n_slots)
    replay_table(
        spark,
        table_path(data_dir, name),
        SCHEMAS[name],
        lambda stream_df: job(stream_df, target, *arguments),
    )
    return target.table(spark)


def stream_title_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words incrementally over a stream of page titles."""
    return _replay_stream(
        spark,
        data_dir,
        "page_titles",
        counts.title_word_count,
        *load_tokenization_rules(spark, data_dir),
    ).read()


def stream_top_linked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top 10 pages by in-degree over a stream of links."""
    return _replay_stream(spark, data_dir, "page_links", counts.top_linked_pages).read()


STORED_TOP_LINKED_PAGES_SQL = """
SELECT dst AS page, count(*) AS n, row_number() OVER (ORDER BY n DESC, dst)::INT AS position
FROM page_links WHERE dst IS NOT NULL GROUP BY dst QUALIFY position <= 10"""


def stream_visit_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per (visitor, host) pair incrementally over a stream of raw lines."""
    return _replay_stream(
        spark, data_dir, "visit_lines", counts.visit_pair_counts
    ).read()


def stream_hourly_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the hourly punctuality report incrementally as visitor log batches arrive."""
    return _replay_stream(
        spark, data_dir, "visitor_log", counts.hourly_punctuality
    ).read()


STORED_HOURLY_PUNCTUALITY_SQL = f"""
WITH {LOG_VIEW} SELECT hour, {PUNCTUALITY_COLUMNS} FROM log WHERE delay_min < 1440 GROUP BY hour"""


def stream_visit_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the visitor log stream, appending each distinct visit once."""
    return _replay_stream(spark, data_dir, "visitor_log", visits.visit_dedup).read()


DISTINCT_VISITS_SQL = "SELECT DISTINCT coalesce(COLUMNS(* EXCLUDE (row_id, delivered_on)), '') FROM visitor_log"


def stream_host_daily_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings and no-shows per host and day, updating the counts for late-arriving rows."""
    return _replay_stream(
        spark, data_dir, "visitor_log", counts.host_daily_visits
    ).read()


HOST_DAILY_VISITS_SQL = f"""
WITH {LOG_VIEW}
SELECT host, appt_ts::DATE AS day, count(*) AS n, count(*) FILTER (no_show) AS n_no_show,
       count(*) FILTER (delivered_on - appt_ts::DATE > 31) AS n_delivered_late
FROM log WHERE appt_ts IS NOT NULL GROUP BY host, day"""


def stream_visitor_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each visitor's appointments into episodes, merging episodes when late rows close the gap."""
    return _replay_stream(
        spark, data_dir, "visitor_log", visits.visitor_episodes
    ).read()


VISITOR_EPISODES_SQL = f"""
WITH {LOG_VIEW},
steps AS (
    SELECT visitor, appt_ts,
           appt_ts > lag(appt_ts) OVER (PARTITION BY visitor ORDER BY appt_ts) + INTERVAL 7 DAYS AS starts
    FROM log WHERE appt_ts IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY visitor ORDER BY appt_ts) AS episode FROM steps)
SELECT visitor, min(appt_ts) AS first_ts, max(appt_ts) AS last_ts, count(*) AS n
FROM numbered GROUP BY visitor, episode"""


def stream_tag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-tag question statistics over a stream of posts that may arrive out of order."""
    return posts.read_tag_stats(
        _replay_stream(spark, data_dir, "qa_posts", posts.tag_stats)
    )
