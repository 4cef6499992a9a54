"""Compare sample- and sketch-based estimates with exact results."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallymill.jobs import summaries
from tallymill.operators.sampling import sample_visits
from tallymill.operators.sketches import estimate_frequent_words
from tallymill.plans import titles, visits
from tallymill.sources.dataset import table_path
from tests.compare import connect_duckdb, collect_sorted_rows


@pytest.fixture(params=["odd_dir", "data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_exact_query(dataset_dir: str, sql: str) -> list[tuple]:
    return (
        connect_duckdb(dataset_dir)
        .sql(f"WITH {visits.LOG_VIEW}, {visits.LINES_VIEW} {sql}")
        .fetchall()
    )


def assert_ten_percent_sample(n_sampled: int, n_rows: int) -> None:
    assert abs(n_sampled - n_rows / 10) <= 1.5 * math.sqrt(n_rows) + 3


def assert_frequent_words(estimates: list[tuple], exact_counts: dict) -> None:
    total = sum(exact_counts.values())
    assert {word for word, n in exact_counts.items() if n >= 0.001 * total} <= {
        word for word, _, _ in estimates
    }
    for word, n_estimate, reported_total in estimates:
        assert reported_total == total
        assert exact_counts[word] >= 0.0005 * total
        assert abs(n_estimate - exact_counts[word]) <= 1 + 0.0002 * total


def test_frequent_title_words(spark, folder):
    exact_counts = dict(
        connect_duckdb(folder).sql(titles.TITLE_WORD_COUNT_SQL).fetchall()
    )
    assert_frequent_words(
        collect_sorted_rows(titles.approx_frequent_words(spark, folder)), exact_counts
    )


def test_frequent_words_when_vocabulary_far_exceeds_sketch_size(spark):
    tokens_df = spark.range(1_000_000).selectExpr(
        "string(floor(pow(1e9, pmod(xxhash64(id), 9999991) / 9999991))) AS word"
    )
    exact_counts = dict(collect_sorted_rows(tokens_df.groupBy("word").count()))
    assert len(exact_counts) > 400_000
    assert_frequent_words(
        collect_sorted_rows(estimate_frequent_words(tokens_df)), exact_counts
    )


def test_approx_distinct_visitors(spark, folder):
    sql = "SELECT host, count(*), count(DISTINCT visitor) FROM log GROUP BY ROLLUP (host) ORDER BY host NULLS FIRST"
    for estimated, exact in zip(
        collect_sorted_rows(visits.approx_distinct_visitors(spark, folder)),
        run_exact_query(folder, sql),
        strict=True,
    ):
        assert estimated[:2] == exact[:2]
        assert abs(estimated[2] - exact[2]) <= 0.05 * exact[2] + 2


def test_merging_stored_sketches_deduplicates_visitors(spark, odd_dir, tmp_path, out):
    sketch_paths = [str(tmp_path / name) for name in ("first", "second")]
    for path in sketch_paths:
        summaries.visitor_sketches_store(
            spark, table_path(odd_dir, "visitor_log"), path
        )
    grand_total_df = summaries.visitor_sketches_merge(
        spark, ",".join(sketch_paths), out
    ).table.filter("host IS NULL")
    assert collect_sorted_rows(grand_total_df) == run_exact_query(
        odd_dir, "SELECT NULL, 2 * count(*), count(DISTINCT visitor) FROM log"
    )


def test_approx_delay_quantiles(spark, folder):
    delays_by_hour = dict(
        run_exact_query(
            folder,
            "SELECT hour, list(delay_min) FROM log WHERE delay_min < 1440 GROUP BY hour",
        )
    )
    estimates = collect_sorted_rows(visits.approx_delay_quantiles(spark, folder))
    assert {hour: n for hour, n, *_ in estimates} == {
        hour: len(delays) for hour, delays in delays_by_hour.items()
    }
    for hour, n, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for q, value in zip((0.1, 0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in delays_by_hour[hour]
            assert (
                sum(delay < value for delay in delays_by_hour[hour])
                <= (q + 0.005) * n + 1
            )
            assert (
                sum(delay <= value for delay in delays_by_hour[hour])
                >= (q - 0.005) * n - 1
            )


def test_sample_keeps_all_incomplete_lines_and_ten_percent_of_complete_lines(
    spark, folder
):
    sql = "SELECT line_id, line, no_show OR appt_raw = '' FROM lines JOIN visit_lines USING (line_id)"
    all_lines = set(run_exact_query(folder, sql))
    incomplete_lines = {line for line in all_lines if line[2]}
    sample = collect_sorted_rows(visits.visit_sample(spark, folder))
    assert incomplete_lines <= set(sample) <= all_lines
    assert_ten_percent_sample(
        len(sample) - len(incomplete_lines), len(all_lines) - len(incomplete_lines)
    )


def test_duplicate_rows_are_sampled_independently_regardless_of_partitioning(spark):
    duplicates_df = spark.range(20_000).selectExpr(
        "id", "'x' AS arrival_raw", "' ' AS appt_raw"
    )

    def collect_sampled_ids(df, seed):
        return {row.id for row in sample_visits(df, seed=seed, id_col="id").collect()}

    sampled_ids = collect_sampled_ids(duplicates_df, 42)
    assert sampled_ids == collect_sampled_ids(
        duplicates_df.orderBy(F.desc("id")).repartition(3), 42
    )
    assert_ten_percent_sample(
        len(sampled_ids & collect_sampled_ids(duplicates_df, 43)), len(sampled_ids)
    )
    counts_by_last_digit = Counter(row_id % 10 for row_id in sampled_ids)
    for digit in range(10):
        assert_ten_percent_sample(counts_by_last_digit[digit], 2_000)
    assert_ten_percent_sample(sample_visits(duplicates_df).count(), 20_000)


def test_host_estimates_correct_for_sampling_bias(spark, folder):
    incomplete_condition = "no_show OR coalesce(appt_raw, '') = ''"
    exact_counts = run_exact_query(
        folder,
        f"SELECT host, count(*) FILTER ({incomplete_condition}), count(*) FROM log GROUP BY host",
    )
    estimates = {
        host: counts
        for host, *counts in collect_sorted_rows(
            visits.sample_visit_estimates(spark, folder)
        )
    }
    for host, expected_incomplete, n_total in exact_counts:
        n_incomplete, n_sampled, n_estimate = estimates.get(host, (0, 0, 0))
        assert (n_incomplete, n_estimate) == (
            expected_incomplete,
            expected_incomplete + 10 * n_sampled,
        )
        assert_ten_percent_sample(n_sampled, n_total - expected_incomplete)
