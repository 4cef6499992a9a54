"""Readers for line-oriented text.

A path may be a file, a directory or a glob. A path ending in ``.parquet`` refers to a table of archived text with
one row per line, so every job accepts either format.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.fields import null_to_empty, parse_page_id
from tallymill.sources.dataset import LINES_SCHEMA

Paths = str | Sequence[str]


def split_paths(paths: str) -> list[str]:
    """Split a comma-separated list of paths, preserving commas inside glob braces."""
    return [path for path in re.split(r",(?![^{]*\})", paths) if path]


def _as_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def are_table_paths(paths: Paths) -> bool:
    """Return whether the paths refer to Parquet tables rather than text files."""
    is_parquet_flags = {
        path.rstrip("/").endswith(".parquet") for path in _as_list(paths)
    }
    if len(is_parquet_flags) != 1:
        raise ValueError(f"expected either text paths or Parquet paths, got {paths}")
    return is_parquet_flags.pop()


def read_lines(spark: SparkSession, paths: Paths, column: str = "line") -> DataFrame:
    """Return ``(line)``, one row per line. ``column`` names the text column when reading Parquet."""
    paths = _as_list(paths)
    if are_table_paths(paths):
        return spark.read.schema(f"`{column}` string").parquet(*paths).toDF("line")
    return spark.read.text(paths).select(F.col("value").alias("line"))


def read_numbered_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Return ``(line_id, line)``. Text lines are numbered consecutively from 1, across files in name order.

    The IDs do not depend on how Spark splits the files. Computing them takes a second scan to count the lines in
    each split; the lines themselves are not shuffled.
    """
    paths = _as_list(paths)
    if are_table_paths(paths):
        return spark.read.schema(LINES_SCHEMA).parquet(*paths)
    split_keys = ["file_path", "file_block_start"]
    lines_df = spark.read.text(paths).select(
        *(f"_metadata.{name}" for name in split_keys),
        F.monotonically_increasing_id().alias("serial"),
        "value",
    )
    # One row per file split, so no larger than the list of splits Spark already holds to plan the scan.
    counts_df = lines_df.groupBy(*split_keys).agg(
        F.count("*").alias("n"), F.max("serial").alias("last_serial")
    )
    offsets_df = counts_df.select(
        *split_keys,
        (F.sum("n").over(Window.orderBy(*split_keys)) - F.col("last_serial")).alias(
            "shift"
        ),
    )
    return lines_df.join(F.broadcast(offsets_df), split_keys).selectExpr(
        "serial + shift AS line_id", "value AS line"
    )


def read_kv_text(spark: SparkSession, paths: Paths) -> DataFrame:
    """Return ``(key, value)``, splitting each line at its first tab. Lines without a tab get an empty value."""
    fields = F.split("line", "\t", 2)
    return read_lines(spark, paths).select(
        fields[0].alias("key"), null_to_empty(F.get(fields, 1)).alias("value")
    )


def read_lookup(spark: SparkSession, paths: Paths, dtype: str = "string") -> DataFrame:
    """Return ``(value)``, the distinct entries of a lookup file with one entry per line.

    ``string`` entries are kept verbatim. For ``bigint``, only lines consisting of digits are kept.
    """
    if dtype not in ("string", "bigint"):
        raise ValueError(f"dtype must be 'string' or 'bigint', not {dtype!r}")
    entry = F.col("line") if dtype == "string" else parse_page_id(F.col("line"))
    return read_lines(spark, paths).select(entry.alias("value")).dropna().distinct()


def read_stop_words(spark: SparkSession, paths: Paths) -> DataFrame:
    """Return ``(word)``, the verbatim lines of a stop-word list."""
    return read_lines(spark, paths, column="word").toDF("word")


def read_league(
    spark: SparkSession, paths: Paths, id_type: str = "bigint"
) -> DataFrame:
    """Return ``(page)``, the distinct members of a league."""
    return read_lookup(spark, paths, id_type).toDF("page")


def read_delimiters(spark: SparkSession, paths: Paths) -> str:
    """Return the distinct characters in a delimiter file. Unicode bounds the collected size, however large the file."""
    characters_df = (
        read_lines(spark, paths)
        .coalesce(1)
        .selectExpr("explode(regexp_extract_all(line, '(?s).', 0))")
    )
    return "".join(sorted(row[0] for row in characters_df.distinct().collect()))
