"""Reader for adjacency lists: one ``page: target target ...`` line per fetched page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.fields import PAGE_ID_PATTERN, with_columns_evaluated_once
from tallymill.sources.lines import Paths, read_lines

# Space-separated integers of at most 18 digits. Possessive quantifiers avoid a backtracking stack on long lines.
_TARGETS_PATTERN = r"\A *+(?:[0-9]{1,18}+ ++)*+[0-9]{0,18}+\z"


def parse_adjacency(lines_df: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Parse each line, adding ``status``, ``page`` and ``links`` columns.

    Tokens are space-separated; the first, with colons removed, is the page ID. With ``string`` IDs any token is
    valid. With ``bigint`` IDs the whole line is ``rejected`` if any token is non-numeric. A line without tokens is
    ``blank``. ``page`` and ``links`` are null unless the status is ``ok``.
    """
    if id_type not in ("string", "bigint"):
        raise ValueError(f"id_type must be 'string' or 'bigint', not {id_type!r}")
    text = F.ltrim("line")
    first_token = F.substring_index(text, " ", 1)
    page = F.replace(first_token, F.lit(":"))
    targets = F.substr(text, F.length(first_token) + 2)
    is_valid = (
        page.rlike(PAGE_ID_PATTERN) & targets.rlike(_TARGETS_PATTERN)
        if id_type == "bigint"
        else F.lit(True)
    )
    status = (
        F.when(text.isNull() | (text == ""), "blank")
        .when(is_valid, "ok")
        .otherwise("rejected")
    )
    is_ok = F.col("status") == "ok"
    validated_df = with_columns_evaluated_once(lines_df, {"status": status}).withColumn(
        "page", F.when(is_ok, page.try_cast(id_type))
    )
    links = F.array_remove(F.split(targets, " "), "").cast(f"array<{id_type}>")
    return with_columns_evaluated_once(validated_df, {"links": F.when(is_ok, links)})


def filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return ``(page, links)`` for the lines with status ``ok``."""
    return parsed_df.filter(F.col("status") == "ok").select("page", "links")


def read_adjacency(
    spark: SparkSession, paths: Paths, id_type: str = "bigint"
) -> DataFrame:
    """Return ``(page, links)``, one row per valid line. A page may appear in multiple rows."""
    return filter_valid_lines(parse_adjacency(read_lines(spark, paths), id_type))
