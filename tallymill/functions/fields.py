"""Column expressions for parsing numbers and names from text fields."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted number formats. Each digit limit is the maximum length that cannot overflow the type.
PAGE_ID_PATTERN = r"\A[0-9]{1,18}\z"
INTEGER_PATTERNS = {"int": r"\A-?[0-9]{1,9}\z", "bigint": r"\A-?[0-9]{1,18}\z"}


def parse_page_id(text: Column) -> Column:
    """Parse ``text`` as a digits-only page id, or return null if it is invalid."""
    return F.when(text.rlike(PAGE_ID_PATTERN), text.try_cast("bigint"))


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``int`` or ``bigint``, or return null. Unlike a cast, this rejects spaces and a plus sign."""
    return F.when(text.rlike(INTEGER_PATTERNS[data_type]), text.try_cast(data_type))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def is_null_or_empty(text: Column | str) -> Column:
    """Return whether ``text`` is null or empty. A string of spaces is not empty."""
    return null_to_empty(text) == ""


def join_names(*parts: Column | str) -> Column:
    """Concatenate name parts with single spaces. A null part is treated as empty and keeps its separator."""
    return F.concat_ws(" ", *(null_to_empty(part) for part in parts))


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    After ``withColumns``, Catalyst inlines an expression into every later filter that references its column. A
    single-row generator blocks pushdown of those filters; filters on other columns are still pushed down to the scan.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )
