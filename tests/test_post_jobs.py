"""End-to-end tests of the post jobs, from CSV export to report, using synthetic threads and hand-computed results."""

import pytest

from tallymill.errors import DataQualityError
from tallymill.jobs import posts as jobs
from tallymill.operators.posts import tag_report
from tallymill.session import sql_settings
from tallymill.sources.posts import read_posts
from tests.compare import list_report_files, read_report_lines, collect_sorted_rows

EXPORT_LINES = [
    "type,id",
    # Kilns: two solved questions (one with 6 answers, one with 1 answer and 2 other replies) and none unsolved.
    "1,100,101,,4,Kilns",
    *(f"2,{101 + i},,100,0," for i in range(6)),
    *["1,110,111,,0,Kilns", "2,111,,110,1,", "3,112,,110,0,", "4,113,,110,0,"],
    # Glazes ties with Kilns: solved with 0 and 1 answers, unsolved with 0, 0 and 2. One answer precedes its question.
    *["1,200,999,,0,Glazes", "1,210,211,,2,Glazes", "2,211,,210,5,"],
    *[
        "1,220,,,0,Glazes",
        "1,230,,,-1,Glazes",
        "2,241,,240,0,",
        "1,240,,,1,Glazes",
        "2,242,,240,0,",
    ],
    # Wheels: one unanswered question.
    "1,300,,,0,Wheels",
    # Dangling replies whose parent questions are missing from the export.
    *["2,901,,900,0,", "2,902,,900,0,", "5,951,,950,0,"],
]

ROUNDED_REPORT = [
    "Glazes\t2\t0.50\t|\t3\t0.67",
    "Kilns\t2\t4.50\t|\t0\tNaN",
    "Wheels\t0\tNaN\t|\t1\t0.00",
]


@pytest.fixture
def export(text_file):
    return text_file("posts", *EXPORT_LINES)


def test_tag_report_counts_all_replies_and_overwrites_output(
    spark, export, text_file, out
):
    text_file("out/part-earlier", "stale")
    text_file("out.missing_questions/part-earlier", "stale")
    result = jobs.tag_report(spark, export, out)
    assert read_report_lines(out) == ROUNDED_REPORT
    assert sorted(read_report_lines(f"{out}.missing_questions")) == ["900\t2", "950\t1"]
    assert result.metrics == {"questions": 8, "answers_without_question": 3}


def test_type_2_report_excludes_non_answer_replies(spark, export, out):
    jobs.tag_report_type_2(spark, export, out)
    assert read_report_lines(out) == [
        f"Glazes\t2\t0.5\t3\t{2 / 3}",
        "Kilns\t2\t3.5\t0\tNaN",
        "Wheels\t0\tNaN\t1\t0.0",
    ]
    assert read_report_lines(f"{out}.missing_questions") == ["900\t2"]


@pytest.mark.parametrize("in_parts", [False, True])
def test_range_partitioned_report_is_single_file_unless_in_parts(
    spark, export, out, in_parts
):
    with sql_settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        result = jobs.tag_report(spark, export, out, in_parts=in_parts)
    assert len(list_report_files(out)) == (3 if in_parts else 1)
    assert read_report_lines(out) == ROUNDED_REPORT
    assert collect_sorted_rows(result.table.drop("report_line")) == collect_sorted_rows(
        tag_report(read_posts(spark, export))
    )


def test_dangling_answers_raise_only_in_strict_mode(spark, export, out):
    with pytest.raises(DataQualityError, match="950"):
        jobs.dangling_answers(spark, export, out, strict=True)
    jobs.dangling_answers(spark, export, out)
    assert read_report_lines(out) == ["900\t2\t2", "950\t1\t0"]


def test_load_writes_typed_posts_and_quarantines_invalid_lines(spark, export, out):
    assert jobs.posts_load(spark, export, out).metrics == {
        "posts_rows": 23,
        "quarantine_rows": 1,
    }
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/part=quarantine").select("line_id", "line")
    ) == [(1, "type,id")]
    kind_counts = spark.read.parquet(f"{out}/part=posts").groupBy("kind").count()
    assert collect_sorted_rows(kind_counts) == [
        ("answer", 12),
        ("other", 3),
        ("question", 8),
    ]
