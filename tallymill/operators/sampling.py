"""Stratified sampling of the visitor log that keeps every incomplete row, with weighted estimates to undo the bias."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.visits import host_name, is_incomplete

# The columns of a stored sample that are required to compute estimates.
WEIGHTED_HOSTS_SCHEMA = (
    "host_last string, host_first string, incomplete boolean, weight double"
)


def sample_visits(
    visits: DataFrame, fraction: float = 0.1, seed: int = 42, id_col: str | None = None
) -> DataFrame:
    """Keep every ``incomplete`` visit and sample the rest with probability ``fraction``.

    ``weight`` is the number of visits that a sampled row represents. With ``id_col``, sampling uses a hash of the seed
    and id, so it is independent of row order, partitioning and retries, and otherwise identical rows are still sampled
    independently. Without it, the sample is only reproducible for the same partitioning.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be between 0 and 1, not {fraction}")
    rand_value = (
        F.rand(seed)
        if id_col is None
        else F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 11) / 2.0**53
    )
    weight = F.when(F.col("incomplete"), 1.0).otherwise(
        F.try_divide(F.lit(1.0), F.lit(fraction))
    )
    flagged = visits.withColumn("incomplete", is_incomplete())
    return flagged.filter(F.col("incomplete") | (rand_value < fraction)).withColumn(
        "weight", weight
    )


def estimate_host_visits(sample: DataFrame) -> DataFrame:
    """Return ``(host, n_incomplete, n_drawn, n_estimate)``, estimating visits per host by summing sample weights."""
    return sample.groupBy(host_name()).agg(
        F.expr("count_if(incomplete) AS n_incomplete"),
        F.expr("count_if(NOT incomplete) AS n_drawn"),
        F.expr("bigint(rint(sum(weight))) AS n_estimate"),
    )
