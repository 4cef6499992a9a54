"""Jobs that train a model on a Parquet table, save it and score every row."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill import files
from tallymill.jobs.result import JobResult
from tallymill.models import forecast, questions, topics, visits
from tallymill.models.supervised import evaluate_classifier
from tallymill.operators.words import word_sequences
from tallymill.sinks.parquet import write_and_count, write_table
from tallymill.sources.dataset import read_with_schema
from tallymill.sources.lines import read_delimiters, read_stop_words


def question_solved_model(
    spark: SparkSession, qa_posts_path: str, output_path: str
) -> JobResult:
    """Train a classifier for whether a question is solved. Writes model and predictions under the output path."""
    files.require_paths_absent(spark, output_path)
    posts = read_with_schema(spark, qa_posts_path, "qa_posts")
    predictions = questions.question_solved_model(
        posts, files.join(output_path, "model")
    )
    predictions = write_table(predictions, files.join(output_path, "predictions"))
    return JobResult(
        predictions, evaluate_classifier(predictions, "solved", "p_solved")
    )


def no_show_model(
    spark: SparkSession, visitor_log_path: str, output_path: str
) -> JobResult:
    """Train a classifier for visitor no-shows. Writes model and predictions under the output path."""
    files.require_paths_absent(spark, output_path)
    predictions = visits.no_show_model(
        read_with_schema(spark, visitor_log_path, "visitor_log"),
        files.join(output_path, "model"),
    )
    predictions = write_table(predictions, files.join(output_path, "predictions"))
    return JobResult(
        predictions, evaluate_classifier(predictions, "no_show", "p_no_show")
    )


def arrival_delay_model(
    spark: SparkSession, visitor_log_path: str, output_path: str
) -> JobResult:
    """Train a model of how early or late a visitor arrives. Writes model and predictions under the output path."""
    files.require_paths_absent(spark, output_path)
    visitor_log = read_with_schema(spark, visitor_log_path, "visitor_log")
    predictions = visits.arrival_delay_model(
        visitor_log, files.join(output_path, "model")
    )
    predictions = write_table(predictions, files.join(output_path, "predictions"))
    return JobResult(predictions, visits.evaluate_delay_model(predictions))


def host_booking_forecast(
    spark: SparkSession,
    visitor_log_path: str,
    output_path: str,
    first_day: str,
    *,
    n_days: int = 28,
) -> JobResult:
    """Write each host's forecast and actual bookings for n_days starting at first_day (YYYY-MM-DD)."""
    files.require_paths_absent(spark, output_path)
    visitor_log = read_with_schema(spark, visitor_log_path, "visitor_log")
    forecast_df = forecast.host_booking_forecast(
        visitor_log, date.fromisoformat(first_day), n_days
    )
    return JobResult(
        write_table(forecast_df.drop("n_baseline"), output_path),
        forecast.sum_squared_errors(forecast_df),
    )


def question_clusters(
    spark: SparkSession, qa_posts_path: str, output_path: str, *, k: int = 8
) -> JobResult:
    """Group questions into k clusters. Writes the questions and centres tables under the output path."""
    files.require_paths_absent(spark, output_path)
    assignments, centres = questions.question_clusters(
        read_with_schema(spark, qa_posts_path, "qa_posts"), k
    )
    metrics = {"clusters": write_and_count(centres, files.join(output_path, "centres"))}
    return JobResult(
        write_table(assignments, files.join(output_path, "questions")), metrics
    )


def title_topics(
    spark: SparkSession,
    page_titles_path: str,
    output_path: str,
    stop_words_path: str,
    delimiters_path: str,
    *,
    n_topics: int = 10,
) -> JobResult:
    """Fit up to n_topics topics to title words. Writes the topics, words and pages tables under the output path."""
    files.require_paths_absent(spark, output_path)
    title_words = _read_title_words(
        spark, page_titles_path, stop_words_path, delimiters_path
    )
    model = topics.fit_topics(title_words, n_topics)
    write_table(model.weights, files.join(output_path, "words"))
    n_fitted_topics = write_and_count(model.summary, files.join(output_path, "topics"))
    pages_path = files.join(output_path, "pages")
    pages = title_topics_apply(
        spark,
        page_titles_path,
        pages_path,
        stop_words_path,
        delimiters_path,
        output_path,
    ).table
    return JobResult(
        pages,
        {"topics": n_fitted_topics, "iterations": model.iterations, "fit": model.fit},
    )


def title_topics_apply(
    spark: SparkSession,
    page_titles_path: str,
    output_path: str,
    stop_words_path: str,
    delimiters_path: str,
    model_path: str,
) -> JobResult:
    """Assign each title a topic using a model saved by title_topics, or null if all its words are out of vocabulary."""
    files.require_paths_absent(spark, output_path)
    weights = spark.read.schema(topics.WEIGHTS_SCHEMA).parquet(
        files.join(model_path, "words")
    )
    labels = topics.assign_topics(
        _read_title_words(spark, page_titles_path, stop_words_path, delimiters_path),
        weights,
    )
    page_ids = read_with_schema(spark, page_titles_path, "page_titles").select(
        "page_id"
    )
    pages = write_table(page_ids.join(labels, "page_id", "left"), output_path)
    topic_summary = F.broadcast(spark.read.parquet(files.join(model_path, "topics")))
    return JobResult(
        pages.join(topic_summary, "topic", "left").select(
            *pages.columns, "leading_words"
        )
    )


def _read_title_words(
    spark: SparkSession,
    page_titles_path: str,
    stop_words_path: str,
    delimiters_path: str,
) -> DataFrame:
    tokenizer_args = read_delimiters(spark, delimiters_path), read_stop_words(
        spark, stop_words_path
    )
    return word_sequences(
        read_with_schema(spark, page_titles_path, "page_titles"),
        "page_id",
        "title",
        *tokenizer_args,
    )
