"""Tests for the line readers and parsers. All names are fictional, and malformed lines are intentional."""

import gzip
import random
import re
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallymill.functions.times import format_report_time, parse_log_time
from tallymill.functions.words import split_words
from tallymill.operators.visits import parse_visit_times
from tallymill.session import sql_settings
from tallymill.sources import lines
from tallymill.sources.adjacency import parse_adjacency, read_adjacency
from tallymill.sources.posts import read_posts
from tallymill.sources.visits import VISIT_COLUMNS, read_visits
from tests.compare import collect_sorted_rows
from tests.datasets import make_log_line


def test_read_lines_accepts_file_directory_glob_or_list(spark, tmp_path, text_file):
    txt_path = text_file("in/a.txt", "a", "")
    log_path = text_file("in/b.log", "b")
    (tmp_path / "in/c.txt.gz").write_bytes(gzip.compress(b"c\r\nd"))
    assert collect_sorted_rows(lines.read_lines(spark, txt_path)) == [("",), ("a",)]
    assert collect_sorted_rows(lines.read_lines(spark, f"{tmp_path}/in")) == [
        ("",),
        ("a",),
        ("b",),
        ("c",),
        ("d",),
    ]
    assert collect_sorted_rows(lines.read_lines(spark, f"{tmp_path}/in/*.log")) == [
        ("b",)
    ]
    assert lines.read_lines(spark, [txt_path, log_path]).count() == 3


def test_read_lines_rejects_mixed_text_and_parquet(spark):
    with pytest.raises(ValueError):
        lines.read_lines(spark, ["a.txt", "b.parquet"])


def test_split_paths_ignores_commas_inside_globs():
    assert lines.split_paths("a,b/{c,d}/*,e,") == ["a", "b/{c,d}/*", "e"]


@pytest.mark.parametrize("split_bytes", [64, 1 << 20])
def test_line_numbers_are_independent_of_input_splits(
    spark, tmp_path, text_file, split_bytes
):
    texts = [f"line {i}" for i in range(90)]
    text_file("in/b", *texts[20:])
    text_file("in/a", *texts[:20])
    with sql_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        assert collect_sorted_rows(
            lines.read_numbered_lines(spark, f"{tmp_path}/in")
        ) == list(enumerate(texts, 1))


def test_key_value_lines_split_at_the_first_tab(spark, text_file):
    path = text_file("kv", "a\tb\tc", "alone", "\tno key")
    assert collect_sorted_rows(lines.read_kv_text(spark, path)) == [
        ("", "no key"),
        ("a", "b\tc"),
        ("alone", ""),
    ]


def test_reads_league_lookup_and_delimiter_files(spark, text_file):
    path = text_file("list", "7", "007", " 8", "x", "", "7")
    assert collect_sorted_rows(lines.read_league(spark, path)) == [(7,)]
    assert collect_sorted_rows(lines.read_lookup(spark, path)) == [
        ("",),
        (" 8",),
        ("007",),
        ("7",),
        ("x",),
    ]
    assert (
        lines.read_delimiters(spark, text_file("delimiters", "_ 🦊", "\\_")) == " \\_🦊"
    )


def test_read_adjacency_supports_numeric_and_string_ids(spark, text_file):
    path = text_file("crawl", "1:  2 02 ", "", "A: B", "3:")
    assert collect_sorted_rows(read_adjacency(spark, path)) == [(1, [2, 2]), (3, [])]
    assert collect_sorted_rows(read_adjacency(spark, path, "string")) == [
        ("1", ["2", "02"]),
        ("3", []),
        ("A", ["B"]),
    ]


def generate_random_texts(*fragments: str) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(3000)]


def test_parse_adjacency_matches_reference_on_random_input(spark):
    texts = generate_random_texts(
        " ", " ", " ", ":", "0", "7", "42", "9" * 17, "x", "-", "\t"
    )
    for line, *parsed in parse_adjacency(
        spark.createDataFrame(texts, "string").toDF("line")
    ).collect():
        tokens = [token for token in line.split(" ") if token]
        ids = [token.replace(":", "") for token in tokens[:1]] + tokens[1:]
        if ids and all(text.isdigit() and len(text) <= 18 for text in ids):
            assert parsed == ["ok", int(ids[0]), list(map(int, ids[1:]))], line
        else:
            assert parsed == ["rejected" if ids else "blank", None, None], line


@pytest.mark.parametrize("delimiters", ["", "_ ", "^]\\-&&🦊"])
def test_split_words_matches_reference_on_random_input(spark, delimiters):
    texts = generate_random_texts(*"aÉ狐🦊_ \t\x01\r\n\u00a0\u2028^]\\-&")
    columns = [
        "value",
        split_words("value", delimiters),
        split_words("value", delimiters, keep_empty=True),
    ]
    for text, words, words_with_empty in (
        spark.createDataFrame(texts, "string").select(*columns).collect()
    ):
        tokens = text.translate(dict.fromkeys(map(ord, delimiters + "\r"), "\n")).split(
            "\n"
        )
        assert words_with_empty == [
            token.strip(" \t\x01") for token in tokens if token
        ], text
        assert words == [word for word in words_with_empty if word], text


def test_long_adjacency_line_is_fully_validated(spark, text_file):
    targets = " ".join(map(str, range(200_000)))
    adjacency_df = read_adjacency(
        spark, text_file("crawl", f"1: {targets}", f"2: {targets} x")
    )
    assert collect_sorted_rows(adjacency_df.select("page", F.size("links"))) == [
        (1, 200_000)
    ]


def test_quotes_are_literal_and_missing_visit_fields_are_empty(spark, text_file):
    visit = ('"DOE', 'JO"', "A", "t1", "t2", "t3", "KIM", "LEE")
    visits = read_visits(spark, text_file("log", make_log_line(*visit), "ROE,AL"))
    assert collect_sorted_rows(visits.select(*VISIT_COLUMNS, "is_short")) == [
        (*visit, False),
        ("ROE", "AL", *[""] * 6, True),
    ]


def test_malformed_post_fields_are_null(spark, text_file):
    posts = read_posts(
        spark, text_file("posts", "1,7,,,-3, Fox ,extra", "2,+8, 1,7.0,x")
    )
    assert collect_sorted_rows(posts.drop("line")) == [
        (1, 7, None, None, -3, " Fox "),
        (2, None, None, None, None, None),
    ]


def parse_timestamp_reference(text: str) -> datetime | None:
    match = re.match(
        r" *(\d{1,2})/(\d{1,2})/(\d{1,4}) +(\d{1,2}):(\d{1,2})", text, re.ASCII
    )
    if not match:
        return None
    month, day, year, hour, minute = map(int, match.groups())
    year, month = divmod(year * 12 + month - 1, 12)
    return datetime(year, month + 1, 1, tzinfo=UTC) + timedelta(
        days=day - 1, hours=hour, minutes=minute
    )


def generate_timestamp_string(rng: random.Random) -> str:
    month, day, hour, minute = (
        f"{rng.randrange(rng.choice([13, 110])):0{rng.randint(1, 2)}}" for _ in range(4)
    )
    year = rng.choice([2, 23, 1582, 1900, 1969, 2024, 9980, 12345])
    separator = rng.choice([" ", " ", "  ", "\t"])
    suffix = rng.choice(["", ":59", " PM", "/1 2:3", "7"])
    return f"{' ' * rng.randrange(3)}{month}/{day}/{year}{separator}{hour}:{minute}{suffix}"


def test_timestamp_parsing_and_formatting_match_reference(spark, other_time_zone):
    rng = random.Random(0)
    texts = [generate_timestamp_string(rng) for _ in range(2000)] + [
        "",
        "3/5/2010",
        "٣/5/2010 9:00",
        "x\n3/5/2010 9:00",
    ]
    parsed = spark.createDataFrame(texts, "string").withColumn(
        "time", parse_log_time("value")
    )
    for text, seconds, formatted in parsed.select(
        "value", F.unix_seconds("time"), format_report_time("time")
    ).collect():
        expected = parse_timestamp_reference(text)
        assert seconds == (expected and expected.timestamp()), text
        assert (
            not expected
            or formatted == f"{expected:%a %b %d %H:%M:%S} UTC {expected.year:04}"
        )


def test_malformed_timestamp_keep_skip_and_fail_modes(spark):
    visits = spark.createDataFrame(
        [("3/5/2010 9:00",), ("3/5/2010",)], "made_raw string"
    )
    assert parse_visit_times(visits, ["made"]).count() == 2
    assert parse_visit_times(visits, ["made"], "skip").count() == 1
    with pytest.raises(PySparkException, match="unreadable made time '3/5/2010'"):
        parse_visit_times(visits, ["made"], "fail").collect()
