"""Tests for the visitor log jobs, from raw lines to reports. All names are fictional."""

from datetime import date
from pathlib import Path

import pytest

from tallymill.errors import DataQualityError, OutputExistsError
from tallymill.jobs import summaries
from tallymill.jobs import visits as jobs
from tests.compare import list_report_files, read_report_lines, collect_sorted_rows
from tests.datasets import make_log_line, write_rows

VISITS = [
    (
        "DOE",
        "JO",
        "A",
        "3/5/2010 9:10",
        "03/01/2010 08:00",
        "3/5/2010 9:00",
        "KIM",
        "LEE",
    ),
    ("DOE", "JO", "A", "3/6/2010 9:00", "3/2/2010 8:00", "3/6/2010 9:30", "KIM", "LEE"),
    (
        "DOE",
        "JO",
        "B",
        "3/7/2010 9:15:40 PM",
        "1/1/1960 0:00",
        "3/7/2010 9:15",
        "KIM",
        "LEE",
    ),
    ("ROE", "AL", "", "", "3/1/2010 7:00", "3/5/2010 9:00", "KIM", "LEE"),
    (
        "ROE",
        "AL",
        "",
        "3/6/2010 14:00",
        "2/30/2010 7:00",
        "3/5/2010 14:00",
        "NG",
        "SAM",
    ),
    ("ROE", "AL", "", "3/3/2010 14:00", "3/1/2010 6:00", "3/5/2010 14:00", "NG", "SAM"),
    ("POE", "ED", "C", "junk", "3/4/2010", "3/5/2010 14:00", "NG", "SAM"),
    (
        "POE",
        "ED",
        "C",
        "3/6/2010 13:59",
        "3/4/2010 9:00",
        "3/5/2010 14:00",
        "NG",
        "SAM",
    ),
]
LINES = [make_log_line(*visit) for visit in VISITS]
INCOMPLETE, UNREADABLE = LINES[3], LINES[6]


@pytest.fixture
def log(text_file):
    return text_file("log", *LINES)


def test_top_pairs_sort_by_ascending_count_and_break_ties_by_greater_key(
    spark, log, out
):
    jobs.top_visit_pairs(spark, log, out, n=2)
    assert read_report_lines(out) == ["ROE AL, NG SAM\t2", "DOE JO, KIM LEE\t3"]
    assert len(list_report_files(out)) == 1


def test_visitor_span_report_and_quarantine(spark, log, out):
    result = jobs.visitor_span(spark, log, out)
    assert read_report_lines(out) == [
        "DOE JO A\tMon Mar 01 08:00:00 UTC 2010 Tue Mar 02 08:00:00 UTC 2010 2",
        "DOE JO B\tFri Jan 01 00:00:00 UTC 1960 Fri Jan 01 00:00:00 UTC 1960 1",
        "POE ED C\tThu Mar 04 09:00:00 UTC 2010 Thu Mar 04 09:00:00 UTC 2010 1",
        "ROE AL \tMon Mar 01 06:00:00 UTC 2010 Tue Mar 02 07:00:00 UTC 2010 3",
    ]
    assert read_report_lines(f"{out}.quarantine") == [UNREADABLE]
    assert result.metrics == {"lines": 8, "quarantined_lines": 1}


def test_hourly_report(spark, log, out):
    result = jobs.hourly_punctuality(spark, log, out)
    assert read_report_lines(out) == [
        f"9\tappointmentsCount=3, meanTimesDifference={40 / 3}, lateArrivalsCount=1, meanArrivalLatency=10.0, "
        "precipitationsCount=1, meanPrecipitation=30.0",
        "14\tappointmentsCount=2, meanTimesDifference=2159.5, lateArrivalsCount=1, meanArrivalLatency=1439.0, "
        "precipitationsCount=1, meanPrecipitation=2880.0",
    ]
    assert result.metrics == {"lines": 8, "incomplete_lines": 1, "unreadable_lines": 1}


@pytest.mark.parametrize(("fraction", "kept"), [(0.0, [INCOMPLETE]), (1.0, LINES)])
def test_sample_is_single_sorted_file_and_keeps_duplicates(
    spark, text_file, out, fraction, kept
):
    jobs.visit_sample(spark, text_file("log", *LINES, *LINES), out, fraction=fraction)
    assert read_report_lines(out) == sorted(kept * 2)
    assert len(list_report_files(out)) == 1


def test_text_sample_is_independent_of_input_order_and_partitioning(
    spark, text_file, tmp_path, out, tiny_slices
):
    lines = [f"{i}{LINES[0]}" for i in range(1000)] + [LINES[1]] * 1000
    for part in range(3):
        text_file(f"parts/{part}", *lines[::-1][part::3])
    jobs.visit_sample(spark, text_file("log", *lines), out)
    jobs.visit_sample(spark, str(tmp_path / "parts"), f"{out}-again", in_parts=True)
    sample = read_report_lines(out)
    assert read_report_lines(f"{out}-again") == sample
    assert 50 < sample.count(LINES[1]) < 150 and 130 < len(sample) < 270


def test_sorted_export_keeps_duplicate_and_empty_lines(spark, text_file, out):
    lines = [*LINES, "", "é", "Z", "🦊", "ｚ", LINES[0]]
    jobs.visit_lines_sorted(spark, text_file("log", *lines), out)
    assert read_report_lines(out) == sorted(lines)


def test_load_separates_parsed_visits_from_malformed_lines(spark, text_file, out):
    result = jobs.visit_log_load(spark, text_file("log", *LINES, "DOE,JO"), out)
    assert result.metrics == {"visits_rows": 7, "quarantine_rows": 2}
    quarantine_df = spark.read.parquet(f"{out}/part=quarantine").select(
        "line_id", "status", "line"
    )
    assert collect_sorted_rows(quarantine_df) == [
        (7, "bad_time", UNREADABLE),
        (9, "short", "DOE,JO"),
    ]
    assert (
        spark.read.parquet(f"{out}/part=visits").filter("made_ts IS NOT NULL").count()
        == 7
    )


@pytest.mark.parametrize("job", [jobs.visitor_span, jobs.visit_log_load])
def test_strict_mode_writes_nothing_unless_log_is_valid(
    spark, log, text_file, out, job
):
    with pytest.raises(DataQualityError):
        job(spark, log, out, strict=True)
    assert not Path(out).exists()
    assert (
        job(spark, text_file("clean", INCOMPLETE), out, strict=True).table.count() == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.top_visit_pairs,
        jobs.visitor_span,
        jobs.visit_sample,
        jobs.hourly_punctuality,
        jobs.visit_lines_sorted,
        jobs.visit_log_load,
    ],
)
def test_rejects_existing_output(spark, log, text_file, out, job):
    text_file("out/earlier", "keep me")
    with pytest.raises(OutputExistsError):
        job(spark, log, out)


def test_reloading_a_delivery_overwrites_only_its_summary(spark, tmp_path, out):
    summaries_dir = str(tmp_path / "summaries")

    def store_summaries(input_name: str, *visits_by_month: tuple[int, tuple]) -> None:
        rows = [
            (i, *visit, date(2010, month, 1))
            for i, (month, visit) in enumerate(visits_by_month)
        ]
        summaries.hourly_punctuality_store(
            spark, write_rows(tmp_path / input_name, "visitor_log", rows), summaries_dir
        )

    late, early, on_time, incomplete = VISITS[:4]
    store_summaries("first", (4, late), (5, late), (5, VISITS[7]), (6, on_time))
    store_summaries("corrected", (5, early), (6, incomplete))
    assert collect_sorted_rows(
        summaries.hourly_punctuality_merge(spark, summaries_dir, out).table
    ) == [(9, 2, 20.0, 1, 10.0, 1, 30.0, 2)]
    assert len(read_report_lines(out)) == 1
