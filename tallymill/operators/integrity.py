"""Table-level data integrity checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.errors import DataQualityError


def find_dangling_references(
    child: DataFrame,
    child_key: str,
    parent: DataFrame,
    parent_key: str,
    *agg_exprs: Column,
    strict: bool = False,
) -> DataFrame:
    """Return ``(child_key, n_refs, *agg_exprs)`` for each ``child`` key missing from ``parent``, including null.

    Both sides are reduced to one row per key before the join, so hot keys cause no skew.
    With ``strict``, any dangling reference raises ``DataQualityError``.
    """
    reference_counts = child.groupBy(child_key).agg(
        F.count("*").alias("n_refs"), *agg_exprs
    )
    parent_keys = parent.select(F.col(parent_key).alias(child_key)).distinct()
    dangling = reference_counts.join(parent_keys, child_key, "left_anti")
    if strict:
        require_empty(dangling, f"{child_key} points to a missing {parent_key}")
    return dangling


def require_empty(violations: DataFrame, message: str) -> None:
    """Raise ``DataQualityError`` with a few example rows if ``violations`` is not empty."""
    examples = violations.take(3)
    if examples:
        raise DataQualityError(
            f"{message}, for example: {[row.asDict() for row in examples]}"
        )


def fingerprint(df: DataFrame) -> str:
    """Return a short checksum of a table's rows that is independent of row order and partitioning."""
    row_hash = F.xxhash64(*df.columns).cast("decimal(38, 0)")
    n_rows, hash_sum = df.agg(F.count("*"), F.sum(row_hash)).first()
    return f"{n_rows}-{int(hash_sum or 0) % (1 << 64):016x}"
