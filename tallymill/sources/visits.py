"""Reader for the visitor log: headerless CSV in which quotes are treated as literal characters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.fields import null_to_empty, with_columns_evaluated_once
from tallymill.sources.lines import Paths, read_lines

# Zero-based positions of the log fields that the jobs use.
FIELD_POSITIONS = {
    "last_name": 0,
    "first_name": 1,
    "middle_name": 2,
    "arrival_raw": 6,
    "made_raw": 10,
    "appt_raw": 11,
    "host_last": 19,
    "host_first": 20,
}
VISIT_COLUMNS = list(FIELD_POSITIONS)
MIN_FIELD_COUNT = max(FIELD_POSITIONS.values()) + 1


def parse_visits(lines_df: DataFrame) -> DataFrame:
    """Parse each line, adding the eight string columns and an ``is_short`` flag. Missing fields are empty strings."""
    fields_df = with_columns_evaluated_once(
        lines_df, {"fields": F.split("line", ",", MIN_FIELD_COUNT + 1)}
    )
    columns = {
        name: null_to_empty(F.get("fields", position))
        for name, position in FIELD_POSITIONS.items()
    }
    return fields_df.withColumns(
        {**columns, "is_short": F.size("fields") < MIN_FIELD_COUNT}
    ).drop("fields")


def read_visits(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read the visitor log, returning each raw ``line`` with its eight string columns."""
    return parse_visits(read_lines(spark, paths))
