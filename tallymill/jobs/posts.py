"""Jobs that process the posts export."""

from pyspark.sql import SparkSession

from tallymill import files
from tallymill.jobs.result import JobResult
from tallymill.operators import posts
from tallymill.scratch import checkpoint, save_and_measure
from tallymill.sinks.layouts import render_report
from tallymill.sinks.parquet import write_parts
from tallymill.sinks.text import write_results
from tallymill.sources.lines import read_numbered_lines
from tallymill.sources.posts import POST_COLUMNS, parse_posts, read_posts


def _write_tag_report(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    answers: str,
    layout: str,
    in_parts: bool,
) -> JobResult:
    stats, metrics = save_and_measure(
        posts.tags_and_missing_questions(read_posts(spark, input_path), answers),
        questions="coalesce(sum(n_solved + n_unsolved), 0)",
        answers_without_question="coalesce(sum(n_answers), 0)",
    )
    report = render_report(
        posts.rank_tags(stats.filter("asked").select(*posts.TAG_STATS_COLUMNS)), layout
    )
    write_results(
        report, output_path, ["report_line"], single_file=not in_parts, replace=True
    )
    missing_path = files.sibling_path(output_path, "missing_questions")
    write_results(
        stats.filter("NOT asked"),
        missing_path,
        ["parent_id", "n_answers"],
        replace=True,
    )
    return JobResult(report, metrics)


def tag_report(
    spark: SparkSession, input_path: str, output_path: str, *, in_parts: bool = False
) -> JobResult:
    """Write each tag's solved and unsolved question counts and mean reply counts, rounded to two decimals.

    Every non-question post counts as a reply. The report is a single file or, with in_parts, several part files
    ordered by file name. Missing questions and their reply counts are written to the output path suffixed with
    .missing_questions. Existing outputs are overwritten.
    """
    return _write_tag_report(
        spark, input_path, output_path, "non_question", "tag_rounded", in_parts
    )


def tag_report_type_2(
    spark: SparkSession, input_path: str, output_path: str, *, in_parts: bool = False
) -> JobResult:
    """Write the same report as tag_report, but count only answers (post type 2) and leave the means unrounded."""
    return _write_tag_report(
        spark, input_path, output_path, "type_2", "tag_plain", in_parts
    )


def dangling_answers(
    spark: SparkSession, input_path: str, output_path: str, *, strict: bool = False
) -> JobResult:
    """Write the missing questions that replies reference. In strict mode, fail if there are any."""
    files.require_paths_absent(spark, output_path)
    missing_questions = checkpoint(
        posts.dangling_answers(read_posts(spark, input_path), strict)
    )
    write_results(missing_questions, output_path, order=["parent_id"])
    return JobResult(missing_questions)


def posts_load(spark: SparkSession, input_path: str, output_path: str) -> JobResult:
    """Load the export as typed rows into part=posts, and rejected lines with their raw text into part=quarantine."""
    lines = posts.classify_posts(parse_posts(read_numbered_lines(spark, input_path)))
    typed_columns = ["line_id", "kind", *POST_COLUMNS, "question_id", "solved"]
    routed_lines = lines.selectExpr(
        *typed_columns,
        "if(kind = 'rejected', line, NULL) AS line",
        "if(kind = 'rejected', 'quarantine', 'posts') AS part"
    )
    written_df, row_counts = write_parts(
        routed_lines, output_path, ["posts", "quarantine"]
    )
    return JobResult(written_df.select(*typed_columns), row_counts)
