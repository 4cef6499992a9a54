"""Jobs that upsert a new delivery (a batch of input data) into a stored table.

Upserts are idempotent: each table records the deliveries already applied, by name or, if unnamed, by a fingerprint
of their lines. Only the rows affected by a delivery are written, and they are committed atomically.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill import files
from tallymill.errors import OutputExistsError
from tallymill.jobs.result import JobResult
from tallymill.operators import posts, visits
from tallymill.operators.integrity import fingerprint
from tallymill.operators.link_lists import compare_lists, build_link_lists
from tallymill.operators.links import explode_edges
from tallymill.sinks.keyed_table import KeyedTable
from tallymill.sinks.parquet import write_and_count
from tallymill.sources.adjacency import filter_valid_lines, parse_adjacency
from tallymill.sources.dataset import read_with_schema
from tallymill.sources.lines import read_lines
from tallymill.sources.posts import parse_posts
from tallymill.sources.visits import parse_visits


def _with_delivery(rows: DataFrame, delivery: str) -> DataFrame:
    return rows.withColumn("delivery", F.lit(delivery))


def _create_table(
    spark: SparkSession, table_path: str, key: str, rows: DataFrame
) -> JobResult:
    table = KeyedTable(spark, table_path, [key])
    if table.exists:
        raise OutputExistsError(f"{table_path} already holds a table")
    table.replace(
        _with_delivery(rows.withColumn("action", F.lit("inserted")), ""),
        {"deliveries": {}},
    )
    return JobResult(table.read().drop("delivery"))


def _upsert_delivery(
    table: KeyedTable,
    lines: DataFrame,
    delivery: str | None,
    compute_changes: Callable[[DataFrame, DataFrame], DataFrame],
    select_rejected: Callable[[DataFrame], DataFrame] | None = None,
) -> JobResult:
    """Idempotently upsert ``compute_changes(lines, stored)`` and return all rows with this delivery's action on each.

    Lines returned by ``select_rejected`` are written to a quarantine directory inside the table. Its path is
    reported in the metrics.
    """
    stored = table.read()
    delivery = delivery or fingerprint(lines)
    applied_deliveries = table.notes["deliveries"]
    already_applied = delivery in applied_deliveries
    if not already_applied:
        metrics = {}
        if select_rejected:
            path = files.join(table.path, f"quarantine/{uuid4().hex}")
            metrics = {
                "quarantine_path": path,
                "quarantine_rows": write_and_count(select_rejected(lines), path),
            }
        applied_deliveries = {**applied_deliveries, delivery: metrics}
        table.upsert(
            _with_delivery(compute_changes(lines, stored), delivery),
            {"deliveries": applied_deliveries},
        )
    action = F.when(F.col("delivery") == delivery, F.col("action")).otherwise("kept")
    result_df = table.read().withColumn("action", action).drop("delivery")
    return JobResult(
        result_df, {"repeated": already_applied, **applied_deliveries[delivery]}
    )


def link_graph_store(
    spark: SparkSession, page_links_path: str, table_path: str
) -> JobResult:
    """Create a table of adjacency lists, keyed by page, from a Parquet table with one row per link."""
    edges = read_with_schema(spark, page_links_path, "page_links")
    return _create_table(spark, table_path, "page", build_link_lists(edges))


def _changed_pages(lines: DataFrame, stored: DataFrame) -> DataFrame:
    edges = explode_edges(
        filter_valid_lines(parse_adjacency(lines)), keep_linkless=True
    )
    return compare_lists(build_link_lists(edges), stored)


def link_graph_upsert(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    *,
    delivery: str | None = None,
) -> JobResult:
    """Upsert the adjacency list of every page fetched by a new crawl, replacing its stored links."""
    return _upsert_delivery(
        KeyedTable(spark, table_path, ["page"]),
        read_lines(spark, input_path),
        delivery,
        _changed_pages,
    )


def posts_store(spark: SparkSession, qa_posts_path: str, table_path: str) -> JobResult:
    """Create a deduplicated table, keyed by post id, from a Parquet table of posts."""
    initial_posts = read_with_schema(spark, qa_posts_path, "qa_posts")
    return _create_table(
        spark, table_path, "post_id", posts.deduplicate_posts(initial_posts)
    )


def _changed_posts(lines: DataFrame, stored: DataFrame) -> DataFrame:
    incoming_posts = posts.deduplicate_posts(
        posts.classify_posts(parse_posts(lines)).filter("kind != 'rejected'")
    )
    existing_keys = stored.selectExpr("post_id", "'replaced' AS action")
    return incoming_posts.join(existing_keys, "post_id", "left").fillna(
        "inserted", "action"
    )


def _rejected_posts(lines: DataFrame) -> DataFrame:
    return (
        posts.classify_posts(parse_posts(lines))
        .filter("kind = 'rejected'")
        .select("line")
    )


def posts_upsert(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    *,
    delivery: str | None = None,
) -> JobResult:
    """Upsert the posts from a new export by post id. Lines without a type or an id are quarantined."""
    table = KeyedTable(spark, table_path, ["post_id"])
    return _upsert_delivery(
        table, read_lines(spark, input_path), delivery, _changed_posts, _rejected_posts
    )


def _compute_visitor_spans(visitor_log: DataFrame) -> DataFrame:
    return visits.visitor_span(visits.parse_visit_times(visitor_log, ["made"]))


def visitor_span_store(
    spark: SparkSession, visitor_log_path: str, table_path: str
) -> JobResult:
    """Create a table of each visitor's first and last booking times from a Parquet table of visits."""
    return _create_table(
        spark,
        table_path,
        "visitor",
        _compute_visitor_spans(
            read_with_schema(spark, visitor_log_path, "visitor_log")
        ),
    )


def _changed_spans(lines: DataFrame, stored: DataFrame) -> DataFrame:
    joined = (
        _compute_visitor_spans(parse_visits(lines))
        .alias("new")
        .join(stored.alias("old"), "visitor", "left")
    )
    return joined.selectExpr(
        "visitor",
        "least(new.first_ts, old.first_ts) AS first_ts",
        "greatest(new.last_ts, old.last_ts) AS last_ts",
        "new.n + coalesce(old.n, 0) AS n",
        "if(old.n IS NULL, 'inserted', 'updated') AS action",
    )


def visitor_span_upsert(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    *,
    delivery: str | None = None,
) -> JobResult:
    """Merge the bookings from a new log delivery into the stored visitor spans, without rereading earlier logs."""
    return _upsert_delivery(
        KeyedTable(spark, table_path, ["visitor"]),
        read_lines(spark, input_path),
        delivery,
        _changed_spans,
    )


def table_export(spark: SparkSession, table_path: str, output_path: str) -> JobResult:
    """Export the current snapshot of a table maintained by upsert or streaming jobs as plain Parquet for other tools."""
    snapshot = KeyedTable(spark, table_path).read()
    return JobResult(snapshot, {"rows": write_and_count(snapshot, output_path)})
