"""Jobs that reduce the visitor log to small summary tables, and jobs that report from them without rescanning it."""

from pyspark.sql import DataFrame, SparkSession

from tallymill import files
from tallymill.jobs.result import JobResult
from tallymill.operators import punctuality, sampling, sketches
from tallymill.scratch import checkpoint
from tallymill.sinks.keyed_table import KeyedTable
from tallymill.sinks.layouts import render_report
from tallymill.sinks.parquet import write_table
from tallymill.sinks.text import write_results
from tallymill.sources.dataset import read_with_schema
from tallymill.sources.lines import split_paths


def _open_summary_table(spark: SparkSession, table_path: str) -> KeyedTable:
    return KeyedTable(spark, table_path, ["delivered_on"])


def _read_hourly_summaries(table: KeyedTable) -> DataFrame:
    return table.read().filter("hour IS NOT NULL")


def hourly_punctuality_store(
    spark: SparkSession, visitor_log_path: str, table_path: str
) -> JobResult:
    """Upsert the hourly summary of each delivery in a Parquet table of visits, leaving other deliveries unchanged."""
    visitor_log = read_with_schema(spark, visitor_log_path, "visitor_log")
    hourly_summaries = punctuality.summarize_hours(
        punctuality.appointment_delays(visitor_log), "delivered_on"
    )
    # A delivery with no valid rows gets a placeholder row with a null hour, so its earlier summary is still replaced.
    delivery_summaries = (
        visitor_log.select("delivered_on")
        .distinct()
        .join(hourly_summaries, "delivered_on", "left")
    )
    table = _open_summary_table(spark, table_path)
    table.upsert(delivery_summaries)
    return JobResult(_read_hourly_summaries(table))


def hourly_punctuality_merge(
    spark: SparkSession, table_path: str, output_path: str
) -> JobResult:
    """Write the hourly punctuality report for all stored deliveries, using only their summaries."""
    files.require_paths_absent(spark, output_path)
    merged = checkpoint(
        punctuality.merge_hourly_punctuality(
            _read_hourly_summaries(_open_summary_table(spark, table_path))
        )
    )
    report = render_report(merged.coalesce(1), "hourly")
    write_results(
        report, output_path, ["report_line"], order=["hour"], single_file=True
    )
    return JobResult(merged)


def visitor_sketches_store(
    spark: SparkSession, visitor_log_path: str, output_path: str
) -> JobResult:
    """Write a distinct-visitor sketch for each host and delivery in a Parquet table of visits."""
    visitor_log = read_with_schema(spark, visitor_log_path, "visitor_log")
    return JobResult(
        write_table(sketches.build_visitor_sketches(visitor_log), output_path)
    )


def visitor_sketches_merge(
    spark: SparkSession, sketch_paths: str, output_path: str
) -> JobResult:
    """Write approximate distinct visitor counts per host and overall, from a comma-separated list of sketch paths."""
    sketches_df = spark.read.schema(sketches.VISITOR_SKETCHES_SCHEMA).parquet(
        *split_paths(sketch_paths)
    )
    return JobResult(
        write_table(sketches.estimate_distinct_visitors(sketches_df), output_path)
    )


def visit_sample_store(
    spark: SparkSession,
    visitor_log_path: str,
    output_path: str,
    *,
    seed: int = 42,
    fraction: float = 0.1
) -> JobResult:
    """Write a weighted sample of a Parquet table of visits: all incomplete visits and a random fraction of the rest."""
    visitor_log = read_with_schema(spark, visitor_log_path, "visitor_log")
    return JobResult(
        write_table(
            sampling.sample_visits(visitor_log, fraction, seed, "row_id"), output_path
        )
    )


def visit_sample_estimates(
    spark: SparkSession, sample_path: str, output_path: str
) -> JobResult:
    """Write each host's estimated booking count, using only a stored sample."""
    sample = spark.read.schema(sampling.WEIGHTED_HOSTS_SCHEMA).parquet(sample_path)
    return JobResult(write_table(sampling.estimate_host_visits(sample), output_path))
