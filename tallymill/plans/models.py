"""Queries that train a model and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs import models as jobs
from tallymill.scratch import scratch_path
from tallymill.sources.dataset import table_path


def question_solved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each question is solved."""
    return jobs.question_solved_model(
        spark, table_path(data_dir, "qa_posts"), scratch_path(spark, "model")
    ).table


def no_show_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the no-show probability for each booking."""
    return jobs.no_show_model(
        spark, table_path(data_dir, "visitor_log"), scratch_path(spark, "model")
    ).table


def arrival_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the arrival delay (early or late) for each booking."""
    return jobs.arrival_delay_model(
        spark, table_path(data_dir, "visitor_log"), scratch_path(spark, "model")
    ).table


def host_booking_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily bookings per host for the first four weeks of December 2023."""
    paths = table_path(data_dir, "visitor_log"), scratch_path(spark, "forecast")
    return jobs.host_booking_forecast(spark, *paths, "2023-12-01").table


def question_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group questions into eight clusters by score and answer activity."""
    return jobs.question_clusters(
        spark, table_path(data_dir, "qa_posts"), scratch_path(spark, "clusters")
    ).table


def title_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's topic and that topic's top terms, or null if the title has no tokens."""
    tokenizer_paths = [
        table_path(data_dir, name) for name in ("stop_words", "delimiter_lines")
    ]
    return jobs.title_topics(
        spark,
        table_path(data_dir, "page_titles"),
        scratch_path(spark, "topics"),
        *tokenizer_paths
    ).table
