"""Streaming jobs must match a single batch run after stops, crashes and restarts."""

import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallymill.jobs import streams as jobs
from tallymill.session import sql_settings
from tallymill.sinks.keyed_table import KeyedTable
from tallymill.sources.dataset import SCHEMAS, table_path
from tallymill.streaming import counts, posts, visits
from tallymill.streaming.runner import StreamTarget
from tallymill.streaming.state import preaggregate_by_key
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.datasets import build_edge_case_tables, write_rows
from tests.test_queries import STREAM_SQL

# Maps each streaming job to its source table and whether the input is plain text.
STREAM_SOURCES = {
    "stream_title_word_count": ("page_titles", True),
    "stream_top_linked_pages": ("page_links", False),
    "stream_visit_pair_counts": ("visit_lines", True),
    "stream_hourly_punctuality": ("visitor_log", False),
    "stream_visit_dedup": ("visitor_log", False),
    "stream_host_daily_visits": ("visitor_log", False),
    "stream_visitor_episodes": ("visitor_log", False),
    "stream_tag_stats": ("qa_posts", False),
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with sql_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture
def feed(spark, tmp_path, odd_dir, text_file, out):
    """Return a function that writes rows, if any, to a new input file and runs the named streaming job."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_job(job_name: str, rows: list[tuple]):
        table, is_text = STREAM_SOURCES[job_name]
        file_name = f"delivery-{len(list(input_dir.iterdir()))}"
        if rows and is_text:
            text_file(f"inbox/{file_name}", *(text or "" for _, text in rows))
        elif rows:
            write_rows(input_dir / file_name, table, rows)
        lookup_tables = (
            ["stop_words", "delimiter_lines"] if table == "page_titles" else []
        )
        return getattr(jobs, job_name)(
            spark,
            str(input_dir),
            out,
            *(table_path(odd_dir, name) for name in lookup_tables),
        )

    return run_job


@pytest.mark.parametrize("name", STREAM_SOURCES)
def test_stream_starts_empty_and_counts_replayed_batch_exactly_once(
    feed, odd_dir, monkeypatch, name
):
    rows = build_edge_case_tables()[STREAM_SOURCES[name][0]]
    random.Random(5).shuffle(rows)
    empty_result = feed(name, [])
    assert (empty_result.metrics, empty_result.table.collect()) == ({"batches": 0}, [])
    assert feed(name, rows[0::3]).table.dtypes == empty_result.table.dtypes

    original_publish = KeyedTable._publish

    def publish_and_crash(*args):
        original_publish(*args)
        raise ConnectionError("stopped before Spark noted the batch as done")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patch.setattr(KeyedTable, "_publish", publish_and_crash)
        feed(name, rows[1::3])

    result = feed(name, rows[2::3])
    assert result.metrics == {"batches": 3}
    assert_matches_sql(result.table, STREAM_SQL[name], odd_dir)


def test_running_stream_publishes_after_each_micro_batch(
    spark, tmp_path, text_file, out
):
    (tmp_path / "titles").mkdir()
    titles_df = spark.readStream.text(str(tmp_path / "titles")).toDF("title")
    target = StreamTarget(out, {"processingTime": "100 milliseconds"})
    query = counts.title_word_count(titles_df, target, "_", ["the"])
    try:
        for n in (1, 2):
            Path(text_file("arriving", "The_Fox")).rename(tmp_path / f"titles/{n}")
            # The first call may return after a file listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_sorted_rows(target.table(spark).read()) == [("fox", n)]
    finally:
        query.stop()


def test_page_outside_top_n_keeps_its_count(feed):
    job_name = "stream_top_linked_pages"
    top_pages_df = feed(
        job_name, [(0, page) for page in range(1, 11)] * 3 + [(0, 99)] * 2
    ).table
    assert 99 not in dict(collect_sorted_rows(top_pages_df.drop("position")))
    assert collect_sorted_rows(
        feed(job_name, [(0, 99)] * 2).table.filter("position IN (1, 10)")
    ) == [(9, 3, 10), (99, 4, 1)]


def test_late_arriving_appointment_merges_two_episodes(feed):
    def make_appointments(*days):
        # The visitor is fictional.
        return [
            (
                day,
                "DOE",
                "JO",
                "",
                "",
                "",
                f"3/{day}/2023 9:00",
                "",
                "",
                date(2023, 4, 1),
            )
            for day in days
        ]

    assert collect_sorted_rows(
        feed("stream_visitor_episodes", make_appointments(1, 15, 23)).table.select("n")
    ) == [(1,), (1,), (1,)]
    assert collect_sorted_rows(
        feed("stream_visitor_episodes", make_appointments(8)).table.select("n")
    ) == [(1,), (3,)]


def test_answers_are_buffered_until_question_arrives_and_follow_its_tag_updates(feed):
    job_name = "stream_tag_stats"
    assert (
        collect_sorted_rows(feed(job_name, [(2, 8, None, 7, 0, None)] * 2).table) == []
    )
    assert collect_sorted_rows(
        feed(job_name, [(1, 7, None, None, 0, "Ash")]).table
    ) == [("Ash", 0, None, 1, 2.0)]
    assert collect_sorted_rows(feed(job_name, [(1, 7, 8, None, 0, "Yew")]).table) == [
        ("Yew", 1, 2.0, 0, None)
    ]


@pytest.mark.parametrize(
    ("job", "table", "row"),
    [
        (
            visits.visitor_episodes,
            "visitor_log",
            lambda i: (i, str(i), "", "", "", "", "3/1/2023 9:00", "", "", None),
        ),
        (posts.tag_stats, "qa_posts", lambda i: (1, i, None, None, 0, f"tag{i}")),
    ],
)
def test_state_bytes_read_per_batch_do_not_grow_with_state_size(
    spark, tmp_path, out, monkeypatch, job, table, row
):
    (input_dir := tmp_path / "inbox").mkdir()
    target = StreamTarget(out, {"processingTime": "100 milliseconds"})

    def measure_state_bytes_read(keys: range) -> int:
        batch_id = len(list(input_dir.iterdir()))
        write_rows(tmp_path / "arriving", table, list(map(row, keys)))
        (tmp_path / "arriving").rename(input_dir / str(batch_id))
        while not (
            batch_progress := [
                p
                for p in query.recentProgress
                if p.batchId == batch_id and p.numInputRows
            ]
        ):
            query.processAllAvailable()
        return sum(
            operator.customMetrics["rocksdbTotalBytesRead"]
            for operator in batch_progress[0].stateOperators
        )

    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "_scan", None)
        query = job(
            spark.readStream.schema(SCHEMAS[table]).parquet(str(input_dir)), target
        )
        try:
            _, small_state_bytes, _, large_state_bytes = map(
                measure_state_bytes_read,
                [range(100), range(50), range(100, 1000), range(50)],
            )
        finally:
            query.stop()
    assert (
        0 < large_state_bytes == small_state_bytes
        and target.table(spark).read().count() == 1000
    )


def test_rejects_changed_state_slot_count(spark, feed, tmp_path, out):
    feed("stream_tag_stats", [(1, 7, None, None, 0, "Ash")])
    write_rows(tmp_path / "inbox/later", "qa_posts", [(2, 8, None, 7, 0, None)])
    with pytest.raises(StreamingQueryException, match="state slots"):
        jobs.stream_tag_stats(spark, str(tmp_path / "inbox"), out, state_slots=64)


def test_hot_key_is_preaggregated_to_one_row_per_partition(spark):
    skewed_df = spark.range(0, 90_000, 1, 3).selectExpr(
        "7L AS key", "id AS first", "1L AS n"
    )
    aggregated_df = preaggregate_by_key(
        skewed_df, ["key"], {"first": "min", "n": "sum"}
    )
    assert collect_sorted_rows(aggregated_df) == [
        (7, first, 30_000) for first in (0, 30_000, 60_000)
    ]


def test_rejects_existing_table_with_missing_checkpoint(feed, tmp_path):
    job_name = "stream_visit_pair_counts"
    feed(job_name, [(1, "a")])
    feed(job_name, [(2, "b")])
    (tmp_path / "out/checkpoint").rename(tmp_path / "mislaid")
    with pytest.raises(StreamingQueryException, match="StateMismatchError"):
        feed(job_name, [])
