"""Compare each named query with its reference SQL on generated, edge-case and empty tables."""

import sys

import pytest

from tallymill.cli import QUERIES
from tallymill.plans import posts, streams, titles, visits
from tests.compare import assert_matches_sql

# The final result of a streaming query must match a batch query over the same rows.
STREAM_SQL = {
    "stream_title_word_count": titles.TITLE_WORD_COUNT_SQL,
    "stream_top_linked_pages": streams.STORED_TOP_LINKED_PAGES_SQL,
    "stream_visit_pair_counts": visits.VISIT_PAIR_COUNTS_SQL,
    "stream_hourly_punctuality": streams.STORED_HOURLY_PUNCTUALITY_SQL,
    "stream_visit_dedup": streams.DISTINCT_VISITS_SQL,
    "stream_host_daily_visits": streams.HOST_DAILY_VISITS_SQL,
    "stream_visitor_episodes": streams.VISITOR_EPISODES_SQL,
    "stream_tag_stats": posts.TAG_STATS_SQL,
}

SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            sys.modules[query.__module__], f"{name.upper()}_SQL", STREAM_SQL.get(name)
        )
    )
}


@pytest.mark.parametrize("name", SQL)
def test_generated_tables(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), SQL[name], data_dir)


@pytest.mark.parametrize("name", SQL)
def test_edge_case_tables_with_hot_keys_in_another_time_zone(
    spark, odd_dir, tiny_slices, other_time_zone, name
):
    assert_matches_sql(QUERIES[name](spark, odd_dir), SQL[name], odd_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    if name in SQL:
        assert_matches_sql(result, SQL[name], empty_dir)
    else:
        assert result.collect() == []
