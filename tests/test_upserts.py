"""Tests that deliveries are upserted into stored tables exactly once, even after a crash."""

from itertools import product

import pytest

from tallymill import files
from tallymill.errors import JobError, OutputExistsError
from tallymill.jobs import upserts
from tallymill.operators import link_lists
from tallymill.plans import links, posts, visits
from tallymill.sinks.keyed_table import KeyedTable
from tallymill.sources.dataset import table_path
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.datasets import make_log_line, write_dataset

CASES = {
    "link_graph": ("page_links", "link_lines", links.LINK_GRAPH_UPSERT_SQL),
    "posts": ("qa_posts", "post_lines", posts.POSTS_UPSERT_SQL),
    "visitor_span": ("visitor_log", "visit_lines", visits.VISITOR_SPAN_UPSERT_SQL),
}


@pytest.mark.parametrize("subject", CASES)
def test_upsert_is_retryable_after_crash_and_idempotent(
    spark, odd_dir, out, monkeypatch, subject
):
    initial_table, delivery_table, expected_sql = CASES[subject]
    store = getattr(upserts, f"{subject}_store")
    upsert = getattr(upserts, f"{subject}_upsert")
    delivery_path = table_path(odd_dir, delivery_table)
    store(spark, table_path(odd_dir, initial_table), out)
    initial_rows = collect_sorted_rows(KeyedTable(spark, out).read())

    def crash(*args):
        raise ConnectionError("stopped after the rows were written")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "rename", crash)
        upsert(spark, delivery_path, out)
    assert collect_sorted_rows(KeyedTable(spark, out).read()) == initial_rows

    for is_replay in (False, True):
        result = upsert(spark, delivery_path, out)
        assert result.metrics["repeated"] == is_replay
        actual_df = (
            link_lists.concat_list_parts(result.table)
            if subject == "link_graph"
            else result.table
        )
        assert_matches_sql(actual_df, expected_sql, odd_dir)


def test_long_link_lists_are_stored_and_compared_in_parts(
    spark, tmp_path, monkeypatch, tiny_slices
):
    monkeypatch.setattr(link_lists, "LIST_LENGTH", 2)
    adjacency_lists = [
        [],
        [1],
        [1, 2],
        [1, 1, 1],
        [2, 2, 2],
        [1, 2, 3],
        [1, 1, 1, 2],
        [1, 1, 1, 3],
        [7] * 40,
        list(range(12)),
    ]
    pages = list(enumerate(product([None, *adjacency_lists], repeat=2)))
    stored_edges = [
        (page, dst)
        for page, (old, _) in pages
        if old is not None
        for dst in [None, *old]
    ]
    crawl_lines = [
        (page, f"{page}: {' '.join(map(str, reversed(new)))}")
        for page, (_, new) in pages
        if new is not None
    ]
    dataset_dir = write_dataset(
        tmp_path, {"page_links": stored_edges, "link_lines": crawl_lines}
    )

    assert_matches_sql(
        links.link_graph_upsert(spark, dataset_dir),
        links.LINK_GRAPH_UPSERT_SQL,
        dataset_dir,
    )

    table_dir = str(tmp_path / "table")
    export_dir = str(tmp_path / "exported")
    upserts.link_graph_store(spark, table_path(dataset_dir, "page_links"), table_dir)
    parts_df = upserts.link_graph_upsert(
        spark, table_path(dataset_dir, "link_lines"), table_dir
    ).table
    expected_actions = [
        (
            page,
            (
                "kept"
                if new is None
                else (
                    "inserted"
                    if old is None
                    else "unchanged" if old == new else "updated"
                )
            ),
        )
        for page, (old, new) in pages[1:]
    ]
    assert (
        collect_sorted_rows(parts_df.select("page", "action").distinct())
        == expected_actions
    )
    assert max(len(part.links) for part in parts_df.collect()) == 2
    upserts.table_export(spark, table_dir, export_dir)
    upserted_df = (
        spark.read.parquet(export_dir)
        .filter("delivery != ''")
        .select("page", "action")
        .distinct()
    )
    assert collect_sorted_rows(upserted_df) == [
        (page, action) for page, action in expected_actions if action != "kept"
    ]


def test_replayed_delivery_does_not_overwrite_newer_data(
    spark, empty_dir, text_file, out
):
    upserts.link_graph_store(spark, table_path(empty_dir, "page_links"), out)
    old_path = text_file("old", "1: 3 2", "2: 1")
    new_path = text_file("new", "1:")
    for delivery_path in (old_path, new_path, old_path):
        upserts.link_graph_upsert(spark, delivery_path, out)
    assert upserts.table_export(spark, out, f"{out}-plain").metrics == {"rows": 2}
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}-plain").select("page", "links")
    ) == [(1, []), (2, [1])]


def test_identical_deliveries_with_different_names_are_both_applied(
    spark, empty_dir, text_file, out
):
    upserts.visitor_span_store(spark, table_path(empty_dir, "visitor_log"), out)
    # The booking is fictional.
    log_path = text_file(
        "log", make_log_line("DOE", "JO", "", "", "3/1/2024 8:00", "", "", "")
    )
    for delivery_name in ("march", "april", "march"):
        result = upserts.visitor_span_upsert(
            spark, log_path, out, delivery=delivery_name
        )
    assert collect_sorted_rows(result.table.select("visitor", "n")) == [("DOE JO ", 2)]


def test_posts_without_an_id_are_quarantined(spark, empty_dir, text_file, out):
    upserts.posts_store(spark, table_path(empty_dir, "qa_posts"), out)
    metrics = upserts.posts_upsert(
        spark, text_file("posts", "1,7,,,0,Fox", "2,,,7,0,"), out
    ).metrics
    assert metrics["quarantine_rows"] == 1
    assert collect_sorted_rows(spark.read.parquet(metrics["quarantine_path"])) == [
        ("2,,,7,0,",)
    ]


def test_upsert_requires_existing_table_and_store_rejects_one(spark, empty_dir, out):
    with pytest.raises(JobError, match="no table"):
        upserts.posts_upsert(spark, table_path(empty_dir, "post_lines"), out)
    upserts.posts_store(spark, table_path(empty_dir, "qa_posts"), out)
    with pytest.raises(OutputExistsError):
        upserts.posts_store(spark, table_path(empty_dir, "qa_posts"), out)
