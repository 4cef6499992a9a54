"""Temporary column names that do not collide with the columns of a caller's DataFrame."""

from pyspark.sql import DataFrame


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Return ``candidate`` with underscores appended until it matches no column in ``dfs``, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate
