"""Schemas and readers for a dataset: a directory with one Parquet table, ``NAME.parquet``, per input type."""

from pyspark.sql import DataFrame, SparkSession

from tallymill import files

LINES_SCHEMA = "line_id bigint, line string"

# Read schemas for the columns the library uses. Tables may have additional columns.
SCHEMAS = {
    "page_titles": "page_id bigint, title string",
    "stop_words": "word string",
    "delimiter_lines": "line string",
    "documents": "doc_id bigint, text string, lang string",
    "link_lines": LINES_SCHEMA,
    "league_lines": "line string",
    "page_links": "src bigint, dst bigint",
    "visit_lines": LINES_SCHEMA,
    "visitor_log": (
        "row_id bigint, last_name string, first_name string, middle_name string, arrival_raw string, "
        "made_raw string, appt_raw string, host_last string, host_first string, delivered_on date"
    ),
    "post_lines": LINES_SCHEMA,
    "qa_posts": "post_type int, post_id bigint, accepted_id bigint, parent_id bigint, score int, tag string",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the dataset."""
    return files.join(data_dir, f"{table_name}.parquet")


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet table at ``path`` with the schema declared for ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the dataset."""
    return read_with_schema(spark, table_path(data_dir, table_name), table_name)
