"""Detect spelling variants that differ only in case or spacing, which split the counts of a visitor or tag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.names import normalize_spaces
from tallymill.operators.joins import salted_join
from tallymill.scratch import checkpoint, scratch_table


def find_spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Return ``(column, preferred, n, n_total)`` for the values that differ from another only in case or spacing.

    ``n`` is the value's row count and ``n_total`` is the row count across all its variants. ``preferred`` is the most
    frequent variant, with ties broken by the smallest value.
    """
    spellings = df.groupBy(column).agg(F.count("*").alias("n"))
    spellings = checkpoint(
        spellings.withColumn("normal", normalize_spaces(F.lower(column)))
    )
    groups = spellings.groupBy("normal").agg(
        F.min(F.struct(-F.col("n"), column))[column].alias("preferred"),
        F.sum("n").alias("n_total"),
        F.count("*").alias("n_variants"),
    )
    variant_groups = scratch_table(groups.filter("n_variants > 1"))
    variants = salted_join(
        spellings,
        variant_groups,
        "normal",
        sizes=variant_groups.select("normal", "n_variants"),
    )
    return variants.select(column, "preferred", "n", "n_total")
