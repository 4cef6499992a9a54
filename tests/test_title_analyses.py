"""Tests for word association rules and link suggestions on synthetic titles."""

import random
from collections import Counter
from itertools import combinations
from math import log, sqrt

import pytest

from tallymill.errors import OutputExistsError
from tallymill.jobs import links as link_jobs
from tallymill.jobs import titles as title_jobs
from tallymill.operators import suggestions
from tallymill.operators.word_sets import frequent_sets
from tallymill.plans import titles
from tallymill.sources.dataset import table_path
from tests.compare import assert_matches_sql, read_report_lines, collect_sorted_rows
from tests.datasets import write_dataset


def test_frequent_itemsets_match_brute_force_counts(spark, tiny_slices):
    rng = random.Random(0)
    word_lists = [
        rng.choices("abcdé😀Zfghij", range(12, 0, -1), k=rng.randrange(10))
        for _ in range(300)
    ]
    itemset_counts = Counter(
        itemset
        for words in word_lists
        for n in range(1, 10)
        for itemset in combinations(sorted(set(words)), n)
    )
    itemsets_df = frequent_sets(
        spark.createDataFrame(
            [(words,) for words in [*word_lists, None]], "words array<string>"
        ),
        6,
    )
    expected = {itemset: n for itemset, n in itemset_counts.items() if n >= 6}
    assert {tuple(words): n for words, n in itemsets_df.collect()} == expected and max(
        map(len, expected)
    ) >= 4


def test_itemset_and_association_rule_reports(spark, text_file, out):
    lines = text_file(
        "titles", "Red_Fox", "fox_the_red_red", "Red_Hen", "", "Red_Hen_Run", "Red"
    )
    paths = lines, out, text_file("stop", "the"), text_file("delimiters", "_")
    assert (
        title_jobs.title_word_rules(spark, *paths, min_support=1, one_in=4).metrics[
            "least_support"
        ]
        == 2
    )
    assert read_report_lines(f"{out}/sets") == [
        "5\tred",
        "2\tfox",
        "2\tfox\tred",
        "2\then",
        "2\then\tred",
    ]
    lines = [line.split("\t") for line in read_report_lines(f"{out}/rules")]
    rules = {tuple(fields[3:]): list(map(float, fields[:3])) for fields in lines}
    assert len(rules) == 4 and rules["red", "fox"] + rules[
        "fox", "red"
    ] == pytest.approx([2, 1, 1.2, 2, 0.4, 1.2])
    with pytest.raises(OutputExistsError):
        title_jobs.title_word_rules(spark, *paths)


def write_dataset_with_orphans(dataset_dir, page_titles: list[str]) -> str:
    """Write a dataset in which every fourth page is an orphan and return its path."""
    links = [(page, page if page % 4 else None) for page in range(len(page_titles))]
    tables = {
        "page_titles": list(enumerate(page_titles)),
        "page_links": links,
        "delimiter_lines": [(" ",)],
    }
    return write_dataset(dataset_dir, tables)


def test_suggestions_are_exact_with_ties_and_long_titles(spark, tmp_path, out):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(40)]
    title_lengths = rng.choices([1, 2, 3, 5, 8, 12, 60], k=600)
    dataset_dir = write_dataset_with_orphans(
        tmp_path,
        [
            " ".join(rng.choices(vocabulary, [1 / n for n in range(1, 41)], k=k))
            for k in title_lengths
        ],
    )
    paths = [
        table_path(dataset_dir, name)
        for name in ("page_links", "page_titles", "stop_words", "delimiter_lines")
    ]
    suggestions_df = link_jobs.orphan_link_suggestions(spark, *paths, out).table
    assert_matches_sql(suggestions_df, titles.ORPHAN_LINK_SUGGESTIONS_SQL, dataset_dir)
    assert [line.split("\t")[::3] for line in read_report_lines(out)[:4]] == [
        ["0", "1"],
        ["0", "2"],
        ["0", "3"],
        ["4", "1"],
    ]
    with pytest.raises(OutputExistsError):
        link_jobs.orphan_link_suggestions(spark, *paths, out)


def test_candidate_pairs_stay_bounded_when_all_titles_share_a_word(
    spark, tmp_path, monkeypatch
):
    page_titles = [
        f"list topic{page % 7} year{page % 13} own{page}" for page in range(4_000)
    ]
    page_titles += [
        " ".join(["list", *(f"long{page}x{i}" for i in range(20))])
        for page in range(100)
    ]
    original_best, pair_counts = suggestions._best, []
    monkeypatch.setattr(
        suggestions,
        "_best",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or original_best(pairs, *args),
    )
    dataset_dir = write_dataset_with_orphans(tmp_path, page_titles)
    assert_matches_sql(
        titles.orphan_link_suggestions(spark, dataset_dir),
        titles.ORPHAN_LINK_SUGGESTIONS_SQL,
        dataset_dir,
    )
    assert sum(pair_counts) < 30 * len(page_titles) / 4


def test_short_titles_are_scored_without_rejoining_word_vectors(
    spark, tmp_path, monkeypatch, tiny_slices
):
    rng = random.Random(2)
    original_scored = suggestions._scored
    joined_pair_counts = []

    def count_and_score(pairs, *vectors):
        joined_pair_counts.append(pairs.count())
        return original_scored(pairs, *vectors)

    monkeypatch.setattr(suggestions, "_scored", count_and_score)
    page_titles = [
        " ".join(rng.sample("bcdefghjklmn", rng.randrange(7))) for _ in range(200)
    ]
    dataset_dir = write_dataset_with_orphans(tmp_path, [*page_titles, None, None])
    assert_matches_sql(
        titles.orphan_link_suggestions(spark, dataset_dir),
        titles.ORPHAN_LINK_SUGGESTIONS_SQL,
        dataset_dir,
    )
    assert joined_pair_counts == [0, 0]


def test_word_repeated_across_page_rows_counts_once_in_overlap(spark):
    rows = [
        (1, ["fox"]),
        (1, ["fox"]),
        (2, ["fox"]),
        (2, ["fox", "hen"]),
        (3, None),
        (4, []),
        (None, ["hen"]),
    ]
    words_df = spark.createDataFrame(rows, "page_id bigint, words array<string>")
    edges_df = spark.createDataFrame(
        [(1, 2), (1, 2), (2, 3), (3, None), (4, None), (None, 2)],
        "src bigint, dst bigint",
    )
    fox_idf_sq = log(1 + 7 / 4) ** 2
    hen_idf_sq = log(1 + 7 / 2) ** 2
    similarity = pytest.approx(
        fox_idf_sq / sqrt(2 * fox_idf_sq * (2 * fox_idf_sq + hen_idf_sq))
    )
    assert collect_sorted_rows(
        suggestions.orphan_link_suggestions(edges_df, words_df, len(rows))
    ) == [(1, 2, similarity, 1)]
