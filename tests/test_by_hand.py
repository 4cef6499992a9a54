"""Test the analyses on small synthetic inputs, with expected results computed by hand independently of the SQL queries."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tallymill.graph.hits import hubs_and_authorities
from tallymill.operators import links, posts, punctuality, visitors, visits, words
from tallymill.operators.variants import find_spelling_variants
from tallymill.sources.dataset import SCHEMAS
from tests.compare import collect_sorted_rows

JO, AL, ED = "JO X ", "AL X ", "ED X "


def edges(spark, *pairs):
    return spark.createDataFrame(pairs, SCHEMAS["page_links"])


def make_posts_df(spark, *rows):
    return spark.createDataFrame(rows, SCHEMAS["qa_posts"])


def make_question(post_id, tag, accepted_answer_id=None, score=0):
    return 1, post_id, accepted_answer_id, None, score, tag


def make_answer(post_id, parent_id, score=0):
    return 2, post_id, None, parent_id, score, None


def make_visit(name, appt="", made="", arrival="", host="KIM", delivery_month=1):
    return (
        name,
        "X",
        None,
        arrival,
        made,
        appt,
        host,
        "LEE",
        date(2024, delivery_month, 1),
    )


def make_visitor_log_df(spark, *rows):
    return spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)], SCHEMAS["visitor_log"]
    )


def collect_with_formatted_timestamps(df):
    return collect_sorted_rows(
        df.withColumns(
            {
                name: F.date_format(name, "M/d H:mm")
                for name in df.columns
                if name.endswith("_ts")
            }
        )
    )


def test_return_gaps(spark):
    appt_times = [
        "1/1/2023 9:00",
        "1/1/2023 9:00",
        "1/1/2023 9:30",
        "1/1/2023 10:30",
        "1/2/2023 10:30",
        "4/12/2023 10:30",
    ]
    log_df = make_visitor_log_df(
        spark,
        *(make_visit("JO", appt) for appt in appt_times),
        make_visit("AL", appt_times[0]),
        make_visit("AL", "junk"),
    )
    assert collect_sorted_rows(visitors.return_gaps(log_df)) == [
        (JO, 5, 30, (60 + 1440) / 2, 100 * 1440)
    ]


def test_cohort_retention(spark):
    booking_dates = {
        "JO": ["12/31/2022", "12/1/2022", "2/1/2023"],
        "AL": ["12/5/2022"],
        "ED": ["2/9/2023", "3/1/2023"],
    }
    log_df = make_visitor_log_df(
        spark,
        *(
            make_visit(name, made=f"{day} 8:00")
            for name, days in booking_dates.items()
            for day in days
        ),
    )
    december = date(2022, 12, 1)
    february = date(2023, 2, 1)
    expected = [
        (december, 0, 2, 1.0),
        (december, 2, 1, 0.5),
        (february, 0, 1, 1.0),
        (february, 1, 1, 1.0),
    ]
    assert collect_sorted_rows(visitors.cohort_retention(log_df)) == expected


def test_co_visitors(spark):
    visitors_by_day = {
        1: ["JO", "AL", "AL"],
        2: ["JO", "AL", "ED"],
        3: ["JO", "ED", "AL", "BO"],
    }
    visit_rows = [
        make_visit(name, f"3/{day}/2023 9:00")
        for day, names in visitors_by_day.items()
        for name in names
    ]
    log_df = make_visitor_log_df(
        spark, *visit_rows, make_visit("ED", "3/1/2023 9:00", host="NG")
    )
    assert collect_with_formatted_timestamps(
        visitors.co_visitors(log_df, max_visitors=3)
    ) == [(AL, JO, 2, "3/1 9:00", "3/2 9:00")]


def test_arrival_peaks(spark):
    arrival_times = ["9:00", "9:30", "9:45", "9:59", "14:00", "14:00", "14:29", "23:50"]
    first_day_visits = (
        make_visit("JO", arrival=f"3/1/2023 {time}") for time in arrival_times
    )
    log_df = make_visitor_log_df(
        spark, *first_day_visits, make_visit("AL", arrival="3/2/2023 0:05")
    )
    expected = [
        (date(2023, 3, 1), 8, "3/1 9:30", 3),
        (date(2023, 3, 2), 1, "3/2 0:05", 1),
    ]
    assert collect_with_formatted_timestamps(visits.arrival_peaks(log_df)) == expected


def test_daily_visit_trend(spark):
    first_day_visits = [
        make_visit("JO", "3/1/2023 9:00", made, arrival="x")
        for made in ("3/1/2023 8:00", "3/1/2023 8:30")
    ]
    log_df = make_visitor_log_df(
        spark,
        *first_day_visits,
        make_visit("AL", "3/7/2023 9:00"),
        make_visit("AL", "3/8/2023 9:00"),
    )
    expected = [(1, 2, 0, 1, 45.0, 2), (7, 1, 1, 1, None, 3), (8, 1, 1, 1, None, 2)]
    assert (
        collect_sorted_rows(
            visits.daily_visit_trend(log_df).withColumn("day", F.day("day"))
        )
        == expected
    )


def test_delivery_quality(spark):
    appt = "3/1/2023 9:00"
    valid_visit = make_visit("JO", appt, appt, "3/2/2023 8:59")
    invalid_visits = (
        make_visit("AL", appt, appt, "3/2/2023 9:00"),
        make_visit("AL", appt),
        make_visit("AL", appt, appt, "junk"),
    )
    log_df = make_visitor_log_df(
        spark, valid_visit, *invalid_visits, (*valid_visit[:-1], date(2024, 2, 1))
    )
    assert [
        row[1:] for row in collect_sorted_rows(visits.delivery_quality(log_df))
    ] == [(4, 1, 1, 1, 1, 1, 0), (1, 0, 0, 0, 1, 0, 1)]


def test_host_top_visitors_and_punctuality_rollup(spark):
    late_visit = make_visit("JO", "3/1/2023 9:00", "", "3/1/2023 9:20")
    early_visit = make_visit("AL", "3/1/2023 10:00", "", "3/1/2023 9:50")
    log_df = make_visitor_log_df(
        spark, late_visit, late_visit, early_visit, make_visit("ED")
    )
    assert collect_sorted_rows(visits.host_top_visitors(log_df, 2)) == [
        ("KIM LEE", ED, 1, 0.25, 2),
        ("KIM LEE", JO, 2, 0.5, 1),
    ]
    overall_stats = (3, 50 / 3, 2, 20.0, 1, 10.0)
    hourly_rows = [
        ("KIM LEE", 9, 2, 20.0, 2, 20.0, 0, 0.0),
        ("KIM LEE", 10, 1, 10.0, 0, 0.0, 1, 10.0),
    ]
    total_rows = [(None, None, *overall_stats), ("KIM LEE", None, *overall_stats)]
    assert (
        collect_sorted_rows(punctuality.host_punctuality_rollup(log_df))
        == total_rows + hourly_rows
    )


def test_spelling_variants(spark):
    tags_df = spark.createDataFrame(
        [(tag,) for tag in ["Red Fox", "red  fox ", "red  fox ", "RedFox"]],
        "tag string",
    )
    assert collect_sorted_rows(find_spelling_variants(tags_df, "tag")) == [
        ("Red Fox", "red  fox ", 1, 3),
        ("red  fox ", "red  fox ", 2, 3),
    ]


def test_accepted_answer_audit(spark):
    questions = [
        make_question(1, "a", 11),
        make_question(2, "a", 21),
        make_question(3, "a", 11),
        make_question(4, "a", 99),
        make_question(5, "a"),
    ]
    posts_df = make_posts_df(
        spark,
        *questions,
        make_answer(11, 1, 5),
        make_answer(12, 1, 5),
        make_answer(21, 2, 1),
        make_answer(22, 2, 7),
    )
    assert collect_sorted_rows(posts.accepted_answer_audit(posts_df)) == [
        (1, 11, 5, 5, "ok"),
        (2, 21, 1, 7, "outscored"),
        (3, 11, None, None, "foreign"),
        (4, 99, None, None, "missing"),
    ]


def test_tag_export_changes(spark):
    old_df = make_posts_df(
        spark,
        make_question(1, "a"),
        make_question(2, "a", 9),
        make_question(3, "a"),
        make_question(5, "c"),
    )
    new_df = make_posts_df(
        spark,
        make_question(1, "a", 8),
        make_answer(8, 1),
        make_question(2, "a"),
        make_question(3, "b"),
        make_question(4, "b"),
    )
    assert collect_sorted_rows(posts.tag_export_changes(old_df, new_df)) == [
        ("a", 2, 0, 1, 1, 0, 1),
        ("b", 2, 1, 0, 0, 1, 0),
    ]


def test_unanswered_questions_and_answer_distribution(spark):
    questions = [
        make_question(1, "a", None, 3),
        make_question(2, "a", None, 9),
        make_question(3, "a", 7, 20),
        make_question(4, "a", None, 50),
    ]
    posts_df = make_posts_df(spark, *questions, make_answer(41, 4))
    assert collect_sorted_rows(posts.top_unanswered_questions(posts_df, 1)) == [
        ("a", 2, 9, 1, 2)
    ]
    distribution_df = posts.tag_answer_distribution(
        posts.question_answer_counts(posts_df)
    )
    assert collect_sorted_rows(distribution_df) == [
        ("a", 0, 3, 1, 0.75),
        ("a", 1, 1, 0, 1.0),
    ]


def test_link_changes(spark):
    old_df = edges(spark, (1, 2), (1, 2), (1, 3), (2, 1), (5, 1))
    new_df = spark.createDataFrame(
        [(1, [2, 4]), (2, []), (7, [1])], "page bigint, links array<bigint>"
    )
    expected = [(1, 3, "removed"), (1, 4, "added"), (2, 1, "removed"), (7, 1, "added")]
    assert collect_sorted_rows(links.link_changes(old_df, new_df)) == expected


def test_mutual_links_and_degrees(spark):
    edges_df = edges(spark, (1, 2), (2, 1), (3, 1), (3, 1), (1, 1), (2, 4), (5, None))
    assert collect_sorted_rows(links.mutual_links(edges_df)) == [
        (1, 2, 1),
        (2, 1, 1),
        (4, 1, 0),
    ]
    degrees_df = links.page_degrees(edges_df).filter("page IN (1, 4)")
    assert collect_sorted_rows(degrees_df) == [
        (1, 4, 2, 3, 2, 1, True),
        (4, 1, 0, 1, 0, 0, False),
    ]
    assert collect_sorted_rows(links.graph_profile(edges_df)) == [
        (5, 1, 2, 2, 6, 1, 5, 4, 2)
    ]
    assert collect_sorted_rows(links.popularity_rank(edges_df)) == [
        (1, 4, 4, 1),
        (2, 1, 2, 2),
        (3, 0, 0, 2),
        (4, 1, 2, 2),
        (5, 0, 0, 2),
    ]


def test_league_movers(spark):
    league_df = spark.createDataFrame([(1,), (2,), (3,)], "page bigint")
    movers_df = links.league_movers(
        edges(spark, (9, 1), (8, 1), (9, 2)), edges(spark, (9, 3), (9, 2)), league_df
    )
    assert collect_sorted_rows(movers_df) == [
        (1, 2, 2, 0, 0, -2),
        (2, 1, 1, 1, 1, 0),
        (3, 0, 0, 1, 1, 1),
    ]


def test_hubs_and_authorities(spark):
    # Unnormalized scores after iterations 1 and 2: authorities (2, 1), (5, 3); hubs (3, 2), (8, 5).
    scores_df = hubs_and_authorities(edges(spark, (1, 3), (1, 4), (2, 3)), k=2)
    expected = [(1, 1, 0), (2, 5 / 8, 0), (3, 0, 1), (4, 0, 3 / 5)]
    assert collect_sorted_rows(scores_df) == [pytest.approx(row) for row in expected]


def test_inverted_index_bigrams_and_word_popularity(spark):
    titles_df = spark.createDataFrame(
        [(1, ["red", "fox", "red"]), (2, ["red", "fox"])], ["page_id", "words"]
    )
    expected_index = [
        ("fox", 1, 1, 2, 2),
        ("fox", 2, 1, 2, 2),
        ("red", 1, 2, 1, 2),
        ("red", 2, 1, 1, 2),
    ]
    assert collect_sorted_rows(words.build_inverted_index(titles_df)) == expected_index
    assert collect_sorted_rows(words.count_bigrams(titles_df)) == [
        ("fox", "red", 1, 2, 3),
        ("red", "fox", 2, 3, 2),
    ]
    assert collect_sorted_rows(
        words.word_popularity(titles_df, edges(spark, (1, 7), (2, 0)))
    ) == [("fox", 2, 7, 1), ("red", 2, 7, 1)]
