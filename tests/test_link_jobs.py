"""Test the link count and ranking jobs end to end, from adjacency list input to written reports."""

import random
from pathlib import Path

import pytest

from tallymill.errors import DataQualityError, OutputExistsError
from tallymill.jobs import links as jobs
from tallymill.operators import links, related
from tallymill.plans import links as queries
from tests.compare import (
    assert_matches_sql,
    list_report_files,
    read_report_lines,
    collect_sorted_rows,
)
from tests.datasets import write_dataset


@pytest.fixture
def crawl(text_file):
    return text_file(
        "crawl", "10: 2 3 3", "2: 3 9", "3: 2", "4: 2 8", "5: 5 8", "6:", "", "7: 4 x"
    )


def read_ranks(output_dir: str) -> dict:
    return {
        page: float(rank)
        for page, rank in (line.split("\t") for line in read_report_lines(output_dir))
    }


def test_orphans_are_written_in_numeric_order(spark, crawl, out):
    result = jobs.orphan_pages(spark, crawl, out)
    assert read_report_lines(out) == ["4", "6", "10"]
    assert result.metrics == {"lines": 8, "skipped_lines": 2}
    with pytest.raises(OutputExistsError):
        jobs.orphan_pages(spark, crawl, out)


def test_single_mention_rule_includes_uncrawled_target(spark, crawl, out):
    jobs.orphan_pages(spark, crawl, out, rule="single_mention")
    assert read_report_lines(out) == ["4", "6", "9", "10"]


def test_top_linked_pages_report(spark, crawl, out):
    result = jobs.top_linked_pages(spark, crawl, out, n=4)
    assert read_report_lines(out) == ["2\t3", "3\t3", "8\t2", "5\t1"]
    assert len(list_report_files(out)) == 1
    assert result.metrics == {"lines": 8, "skipped_lines": 2}


@pytest.mark.parametrize(
    ("league", "include_unlinked", "expected"),
    [
        ("10 2 3 5 8 08", False, ["2\t2", "3\t2", "5\t0", "8\t1"]),
        ("10 2 3 5 8 08", True, ["10\t0", "2\t3", "3\t3", "5\t1", "8\t2"]),
        ("nobody", False, []),
    ],
)
def test_league_report(
    spark, crawl, text_file, out, league, include_unlinked, expected
):
    league_path = text_file("league", *league.split())
    result = jobs.league_rank(
        spark, crawl, out, league_path, include_unlinked=include_unlinked
    )
    assert sorted(read_report_lines(out)) == expected
    assert result.metrics == {"lines": 8, "skipped_lines": 2}


def test_link_jobs_support_text_ids(spark, text_file, out):
    crawl_path = text_file("crawl", "A: B 07 07", "B: 7")
    jobs.orphan_pages(spark, crawl_path, f"{out}/orphans", text_ids=True)
    jobs.league_rank(
        spark,
        crawl_path,
        f"{out}/league",
        text_file("league", "B", "07"),
        text_ids=True,
    )
    assert read_report_lines(f"{out}/orphans") == ["A"]
    assert sorted(read_report_lines(f"{out}/league")) == ["07\t1", "B\t0"]


def test_dangling_links_raise_only_in_strict_mode(spark, crawl, out):
    with pytest.raises(DataQualityError):
        jobs.dangling_links(spark, crawl, out, strict=True)
    jobs.dangling_links(spark, crawl, out)
    assert read_report_lines(out) == ["8\t2", "9\t1"]


def test_pagerank_merges_multiple_inputs_and_overwrites_output(spark, text_file, out):
    input_paths = ",".join(
        [text_file("first", "9: 10 10", "10:"), text_file("second", "9: 09")]
    )
    text_file("out/part-earlier", "stale\t1")
    jobs.pagerank_ideal(spark, input_paths, out, k=1)
    assert list(read_ranks(out)) == ["09", "10", "9"]
    assert read_ranks(out) == pytest.approx({"09": 1 / 9, "10": 2 / 9, "9": 0})


def test_converged_and_resumed_ranks_are_written(spark, tmp_path, text_file, out):
    crawl_path = text_file("crawl", "A: B")
    metrics = jobs.pagerank_converged(spark, crawl_path, out).metrics
    assert read_ranks(out) == pytest.approx({"A": 0.1, "B": 0.18})
    assert metrics == {"iterations": 10, "last_change": 0}
    jobs.pagerank_resume(spark, crawl_path, out, str(tmp_path / "state"), k=1)
    assert read_ranks(out) == pytest.approx({"A": 0.1, "B": 0.5})


def test_load_writes_pages_links_and_quarantine(spark, crawl, out):
    metrics = jobs.adjacency_load(spark, crawl, out).metrics
    assert metrics == {
        "pages_rows": 6,
        "quarantine_rows": 1,
        "blank_rows": 1,
        "links_rows": 10,
    }
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/lines/part=quarantine").select("line_id", "line")
    ) == [(8, "7: 4 x")]
    assert (10, [2, 3, 3]) in collect_sorted_rows(
        spark.read.parquet(f"{out}/lines/part=pages").select("page", "links")
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/links").filter("src = 10")
    ) == [(10, 2), (10, 3), (10, 3)]


@pytest.mark.parametrize(
    "name",
    [
        "league_links",
        "league_rank",
        "league_rank_with_unlinked",
        "league_related_pages",
    ],
)
def test_league_queries_match_sql_above_broadcast_threshold(
    spark, odd_dir, monkeypatch, tiny_slices, name
):
    monkeypatch.setattr(links, "MAX_BROADCAST_BYTES", 40)
    assert_matches_sql(
        getattr(queries, name)(spark, odd_dir),
        getattr(queries, f"{name.upper()}_SQL"),
        odd_dir,
    )


def write_crawl_with_hubs(dataset_dir: Path) -> str:
    """Write a crawl with 60 low-degree pages and five hubs that link to much of the graph."""
    rng = random.Random(3)
    out_degrees = [rng.randrange(6) for _ in range(60)] + [25, 30, 40, 50, 70]
    lines = [
        (i, f"{i}: {' '.join(map(str, rng.choices(range(90), k=degree)))}")
        for i, degree in enumerate(out_degrees)
    ]
    return write_dataset(
        dataset_dir,
        {
            "link_lines": lines,
            "league_lines": [(str(page),) for page in range(0, 90, 2)],
        },
    )


@pytest.mark.parametrize("ordinary_members", [1, 4])
def test_related_pages_are_exact_with_high_degree_hubs(
    spark, tmp_path, monkeypatch, ordinary_members
):
    monkeypatch.setattr(related, "ORDINARY_MEMBERS", ordinary_members)
    dataset_dir = write_crawl_with_hubs(tmp_path)
    assert_matches_sql(
        queries.league_related_pages(spark, dataset_dir),
        queries.LEAGUE_RELATED_PAGES_SQL,
        dataset_dir,
    )
