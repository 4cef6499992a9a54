"""Reader for the posts export: unquoted CSV containing both questions and answers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.fields import parse_integer, with_columns_evaluated_once
from tallymill.sources.lines import Paths, read_lines

# Field names and types in file order. Extra trailing fields are ignored.
POST_FIELDS = {
    "post_type": "int",
    "post_id": "bigint",
    "accepted_id": "bigint",
    "parent_id": "bigint",
    "score": "int",
    "tag": "string",
}
POST_COLUMNS = list(POST_FIELDS)


def parse_posts(lines_df: DataFrame) -> DataFrame:
    """Parse each line, adding the six typed post columns. Missing, empty and malformed fields become null."""
    fields_df = with_columns_evaluated_once(
        lines_df, {"fields": F.split("line", ",", len(POST_FIELDS) + 1)}
    )
    columns = {}
    for position, (name, data_type) in enumerate(POST_FIELDS.items()):
        raw_value = F.get("fields", position)
        columns[name] = (
            F.nullif(raw_value, F.lit(""))
            if data_type == "string"
            else parse_integer(raw_value, data_type)
        )
    return fields_df.withColumns(columns).drop("fields")


def read_posts(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read the posts export, returning each raw ``line`` with its six typed columns."""
    return parse_posts(read_lines(spark, paths))
