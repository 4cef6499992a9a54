"""Tests for the title word count jobs, from text input to reports."""

import pytest

from tallymill.errors import OutputExistsError
from tallymill.jobs import titles as jobs
from tallymill.operators import words
from tallymill.plans import titles as queries
from tallymill.sources.dataset import table_path
from tests.compare import (
    assert_matches_sql,
    list_report_files,
    read_report_lines,
    collect_sorted_rows,
)


@pytest.fixture
def paths(text_file, out):
    titles_path = text_file(
        "titles", "The_Red_Fox", "Red-Fox_(film)", "A_Tale_of_the_Red_Sea", "Sea, _Fox"
    )
    return (
        titles_path,
        out,
        text_file("stop_words", "the", "a", "of", "Red"),
        text_file("delimiters", "_-(),"),
    )


def counts(spark, *word_counts):
    return spark.createDataFrame(
        [(str(i), n) for i, n in enumerate(word_counts)], "word string, n bigint"
    )


@pytest.mark.parametrize(("keep_empty", "blanks"), [(False, []), (True, ["\t1"])])
def test_word_count_report(spark, paths, out, keep_empty, blanks):
    jobs.title_word_count(spark, *paths, keep_empty=keep_empty)
    assert read_report_lines(out) == [
        *blanks,
        "film\t1",
        "fox\t3",
        "red\t3",
        "sea\t2",
        "tale\t1",
    ]


def test_top_words_report_truncates_ties_at_limit(spark, paths, out):
    jobs.top_title_words(spark, *paths, n=4)
    assert read_report_lines(out) == ["fox\t3", "red\t3", "sea\t2", "film\t1"]
    assert len(list_report_files(out)) == 1


def test_statistics_report(spark, paths, out):
    jobs.top_title_word_stats(spark, *paths, n=4)
    assert read_report_lines(out) == ["Mean\t2", "Sum\t9", "Min\t1", "Max\t3", "Var\t0"]
    assert len(list_report_files(out)) == 1


@pytest.mark.parametrize(
    "job", [jobs.title_word_count, jobs.top_title_words, jobs.top_title_word_stats]
)
def test_rejects_existing_output(spark, paths, text_file, job):
    text_file("out/earlier", "keep me")
    with pytest.raises(OutputExistsError):
        job(spark, *paths)


def test_export_overwrites_only_when_replace_is_set(spark, odd_dir, text_file, out):
    text_file("out/part-earlier", "stale")
    with pytest.raises(OutputExistsError):
        jobs.title_export(spark, table_path(odd_dir, "page_titles"), out)
    jobs.title_export(spark, table_path(odd_dir, "page_titles"), out, replace=True)
    exported_lines = set(read_report_lines(out))
    assert {"7", "8\t", "12\tline one line two"} <= exported_lines
    assert "stale" not in exported_lines


def test_variance_uses_rounded_mean(spark):
    assert (
        dict(collect_sorted_rows(words.top_word_stats(counts(spark, 3, 3, 1))))["Var"]
        == 1
    )


def test_statistics_of_large_counts_do_not_overflow(spark):
    stats = dict(
        collect_sorted_rows(
            words.top_word_stats(counts(spark, 10**13 + 10**9, 10**13 - 10**9))
        )
    )
    assert (stats["Mean"], stats["Var"]) == (10**13, 10**18)


def test_keep_empty_counts_blank_tokens_as_empty_string(spark):
    titles_df = spark.createDataFrame([("Sea, _ Red Fox\t",)], "title string")
    assert collect_sorted_rows(words.word_count(titles_df, "title", ",_")) == [
        ("red fox", 1),
        ("sea", 1),
    ]
    assert collect_sorted_rows(
        words.word_count(titles_df, "title", ",_", keep_empty=True)
    ) == [("", 1), ("red fox", 1), ("sea", 1)]


def test_join_fallback_for_long_stop_word_list_gives_same_result(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(words, "MAX_INLINE_STOP_WORDS", 2)
    assert_matches_sql(
        queries.title_tokens(spark, odd_dir), queries.TITLE_TOKENS_SQL, odd_dir
    )
    assert_matches_sql(
        queries.title_word_pairs(spark, odd_dir), queries.TITLE_WORD_PAIRS_SQL, odd_dir
    )
