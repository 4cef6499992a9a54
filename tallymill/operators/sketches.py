"""Approximate aggregations using mergeable, bounded-size sketches."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.visits import host_name, visitor_name

# Sketches are first merged into this many groups, so no single task has to merge one from every scan task.
MERGE_GROUPS = 256
# 2^14 registers: a standard error of 0.8% in at most 16 KiB.
VISITOR_SKETCH_BITS = 14
# A quantile's rank error is at most 1/QUANTILE_ACCURACY of the row count.
QUANTILE_ACCURACY = 2_000

VISITOR_SKETCHES_SCHEMA = "delivered_on date, host string, n bigint, sketch binary"


def estimate_frequent_words(tokens: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return ``(word, n_estimate, total)`` for words that account for roughly ``min_share`` or more of all tokens.

    Uses one pass with a frequent-items sketch whose size is independent of the vocabulary. The error is at most
    ``min_share / 5`` of the total, so all words at or above ``min_share`` are reported and none below half of it.
    """
    # The sketch's error is at most 3.5 / slots of the total, and it has at least one slot per tracked word.
    max_tracked = ceil(3.5 / (min_share / 5))
    max_results = ceil(2 / min_share)
    grouped = tokens.withColumn(
        "_group", F.spark_partition_id() % MERGE_GROUPS
    ).groupBy("_group")
    partial = grouped.agg(
        F.expr(f"approx_top_k_accumulate(word, {max_tracked}) AS sketch"),
        F.count("*").alias("n"),
    )
    # Group by a constant so that empty input yields no rows; a global aggregation would fail to merge the sketch.
    merged = partial.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        F.sum("n").alias("total"),
    )
    estimates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {max_results}))", "total"
    )
    return estimates.toDF("word", "n_estimate", "total").filter(
        F.col("n_estimate") >= F.col("total") * 0.75 * min_share
    )


def build_visitor_sketches(visits: DataFrame) -> DataFrame:
    """Return ``(delivered_on, host, n, sketch)`` with a HyperLogLog sketch of visitors per delivery date and host."""
    return visits.groupBy("delivered_on", host_name()).agg(
        F.count("*").alias("n"),
        F.hll_sketch_agg(F.xxhash64(visitor_name()), VISITOR_SKETCH_BITS).alias(
            "sketch"
        ),
    )


def estimate_distinct_visitors(sketches: DataFrame) -> DataFrame:
    """Merge ``build_visitor_sketches`` output into ``(host, n, visitors_estimate)``. The grand total's host is null."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.rollup("host").agg(
        F.sum("n").alias("n"), estimate.alias("visitors_estimate")
    )


def estimate_delay_quantiles(
    appointments: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Return ``(hour, n, p10, p50, ...)``: approximate quantiles of ``delay_min``, each an observed value."""
    quantiles = F.percentile_approx(
        "delay_min", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    hourly_stats = appointments.groupBy("hour").agg(
        F.count("*").alias("n"), quantiles.alias("quantiles")
    )
    return hourly_stats.selectExpr(
        "hour", "n", *(f"quantiles[{i}] AS p{pct}" for i, pct in enumerate(percentiles))
    )
