"""Jobs over the raw visitor log."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallymill import files
from tallymill.jobs.result import JobResult
from tallymill.operators import punctuality, visits
from tallymill.operators.integrity import require_empty
from tallymill.operators.joins import numbered_copies
from tallymill.operators.ranking import with_position
from tallymill.operators.sampling import sample_visits
from tallymill.scratch import checkpoint, save_and_measure
from tallymill.sinks.layouts import render_report
from tallymill.sinks.parquet import write_parts
from tallymill.sinks.text import write_results
from tallymill.sources.lines import are_table_paths, read_lines, read_numbered_lines
from tallymill.sources.visits import parse_visits, read_visits

_NAME_COLUMNS = ["last_name", "first_name", "middle_name", "host_last", "host_first"]
_TYPED_COLUMNS = [
    "line_id",
    "status",
    *_NAME_COLUMNS,
    "arrival_ts",
    "made_ts",
    "appt_ts",
]


def top_visit_pairs(
    spark: SparkSession, input_path: str, output_path: str, *, n: int = 10
) -> JobResult:
    """Write the n most frequent visitor-host pairs to a single file, in ascending order of frequency."""
    files.require_paths_absent(spark, output_path)
    top_pairs_df = checkpoint(visits.top_visit_pairs(read_visits(spark, input_path), n))
    write_results(
        top_pairs_df.coalesce(1),
        output_path,
        ["pair", "n"],
        order=["position"],
        single_file=True,
    )
    return JobResult(top_pairs_df)


def visitor_span(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    quarantine_path: str | None = None,
    strict: bool = False,
) -> JobResult:
    """Write each visitor's first and last booking time and booking count.

    In strict mode, lines without a parseable booking time fail the job. Otherwise they are written to the quarantine
    path, which defaults to the output path with .quarantine appended.
    """
    quarantine_path = quarantine_path or files.sibling_path(output_path, "quarantine")
    files.require_paths_absent(spark, output_path, quarantine_path)
    visits_df = visits.parse_visit_times(read_visits(spark, input_path), ["made"])
    grouped_df, metrics = save_and_measure(
        visits.spans_and_undated_lines(visits_df),
        lines="coalesce(sum(n), 0)",
        quarantined_lines="coalesce(sum(if(undated_line IS NULL, 0, n)), 0)",
    )
    if metrics["quarantined_lines"]:
        undated_df = grouped_df.filter("undated_line IS NOT NULL").selectExpr(
            "undated_line AS line", "n"
        )
        if strict:
            require_empty(undated_df.drop("n"), "lines have no readable booking time")
        write_results(numbered_copies(undated_df), quarantine_path, ["line"])
    spans_df = render_report(
        grouped_df.filter("undated_line IS NULL").drop("undated_line"), "visitor_span"
    )
    write_results(spans_df, output_path, ["report_line"], order=["visitor"])
    return JobResult(spans_df, metrics)


def visit_sample(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    seed: int = 42,
    fraction: float = 0.1,
    in_parts: bool = False,
) -> JobResult:
    """Write all incomplete lines and a random sample of the rest to a single file, sorted by text.

    The sample is deterministic for a given seed, regardless of input order or partitioning: the sampling key is the
    line ID for archived tables, and the line text and copy number for text input. With in_parts the sample is written
    as multiple part files, which are globally sorted when read in filename order.
    """
    files.require_paths_absent(spark, output_path)
    if are_table_paths(input_path):
        id_col = "line_id"
        lines_df = read_numbered_lines(spark, input_path).withColumn(
            "identity", F.col("line_id")
        )
    else:
        copies_df = numbered_copies(
            read_lines(spark, input_path).groupBy("line").count(), "count"
        )
        id_col = "copy"
        lines_df = copies_df.withColumn("identity", F.struct("line", "copy"))
    sample_df = sample_visits(parse_visits(lines_df), fraction, seed, "identity")
    sample_df = checkpoint(sample_df.select(id_col, "line", "incomplete"))
    # The secondary sort key avoids skew by letting a heavily duplicated line span several range partitions.
    write_results(
        sample_df,
        output_path,
        ["line"],
        order=["line", id_col],
        single_file=not in_parts,
    )
    return JobResult(sample_df)


def hourly_punctuality(
    spark: SparkSession, input_path: str, output_path: str
) -> JobResult:
    """Write late and early arrivals per appointment hour. Lines with unparseable times are counted in the metrics."""
    files.require_paths_absent(spark, output_path)
    metric_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("lines", "incomplete_lines", "unreadable_lines")
    }
    counts_df, metrics = save_and_measure(
        punctuality.hourly_punctuality_with_line_counts(read_visits(spark, input_path)),
        **metric_exprs,
    )
    hourly_df = counts_df.filter("n > 0").drop(*metric_exprs).coalesce(1)
    write_results(
        render_report(hourly_df, "hourly"),
        output_path,
        ["report_line"],
        order=["hour"],
        single_file=True,
    )
    return JobResult(hourly_df, metrics)


def visit_lines_sorted(
    spark: SparkSession, input_path: str, output_path: str
) -> JobResult:
    """Write the full log, including duplicates, as part files that are globally sorted by text in filename order."""
    files.require_paths_absent(spark, output_path)
    sorted_df = with_position(
        read_numbered_lines(spark, input_path), ["line", "line_id"]
    )
    write_results(sorted_df, output_path, ["line"])
    return JobResult(sorted_df)


def visit_log_load(
    spark: SparkSession, input_path: str, output_path: str, *, strict: bool = False
) -> JobResult:
    """Load the log into the typed table part=visits, routing malformed lines and their raw text to part=quarantine.

    In strict mode, a malformed line fails the job before anything is written.
    """
    files.require_paths_absent(spark, output_path)
    validated_df = visits.validate_visits(
        parse_visits(read_numbered_lines(spark, input_path))
    )
    if strict:
        require_empty(
            validated_df.filter("status != 'ok'").select("line_id", "status", "line"),
            "lines are damaged",
        )
    routed_df = validated_df.selectExpr(
        *_TYPED_COLUMNS,
        "if(status = 'ok', NULL, line) AS line",
        "if(status = 'ok', 'visits', 'quarantine') AS part",
    )
    written_df, row_counts = write_parts(
        routed_df, output_path, ["visits", "quarantine"]
    )
    return JobResult(written_df.select(*_TYPED_COLUMNS), row_counts)
