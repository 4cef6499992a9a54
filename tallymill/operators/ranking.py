"""Sorting, top-k and ranking operators that never move a whole table or group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.scratch import checkpoint

SortOrder = Sequence[Column | str]


def sort_by_key(df: DataFrame, keys: SortOrder) -> DataFrame:
    """Sort the table globally using range partitioning, keeping duplicate rows."""
    return df.orderBy(*keys)


def top_k(df: DataFrame, order_col: str, k: int, tiebreakers: SortOrder) -> DataFrame:
    """Return the top ``k`` rows by ``order_col`` with a 1-based ``position``, breaking ties by ``tiebreakers``.

    Each task keeps its local top ``k``, so only those rows are merged and numbered.
    """
    if k < 1:
        raise ValueError(f"a ranking needs at least one row, not {k}")
    order_by = [F.desc(order_col), *tiebreakers]
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("position", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``position``.

    Spark applies a window group limit before the shuffle (for ``k`` up to 1000), so each task shuffles at most
    ``k`` rows per group, regardless of group size.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def with_position(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort the table and add a global 1-based row number, ``position``. Output partitions follow the sort order.

    ``order_by`` must be a total order. Each range partition is numbered independently and offset by the row counts of
    the preceding ones. The sorted rows are checkpointed because a second sort would sample different range bounds.
    """
    id_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = checkpoint(sort_by_key(df, order_by).withColumns(id_cols))
    partition_stats = sorted_df.groupBy("_range").agg(F.count("*"), F.max("_serial"))
    offsets, cumulative_rows = {}, 0
    # Collects only one row per shuffle partition.
    for partition_id, n_rows, max_row_id in sorted(partition_stats.collect()):
        cumulative_rows += n_rows
        offsets[partition_id] = cumulative_rows - max_row_id
    # With many partitions, one string literal is far cheaper to pass to Spark than a literal per partition.
    offsets_csv = ",".join(
        str(offsets.get(partition_id, 0))
        for partition_id in range(max(offsets, default=0) + 1)
    )
    offset = F.split(F.lit(offsets_csv), ",").cast("array<bigint>")[F.col("_range")]
    return sorted_df.select(*df.columns, (F.col("_serial") + offset).alias("position"))


def build_rank_lookup(counts: DataFrame, count_col: str = "n") -> DataFrame:
    """For each distinct count, return how many rows are lower (``rank``), equal (``n_tied``) and higher (``n_above``).

    Counts that sum to T have at most sqrt(2T) + 1 distinct values: under five million for ten trillion
    links. This bounds the unpartitioned window and makes the result safe to broadcast.
    """
    window = Window.orderBy(count_col)
    running_total = F.sum("n_tied").over(window)
    total = F.sum("n_tied").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    histogram = counts.groupBy(count_col).agg(F.count("*").alias("n_tied"))
    return histogram.withColumns(
        {"rank": running_total - F.col("n_tied"), "n_above": total - running_total}
    )


def rank_by_count(df: DataFrame, count_col: str = "n") -> DataFrame:
    """Add ``rank`` (the number of rows with a strictly lower count) and ``n_tied`` without sorting the rows."""
    return df.join(F.broadcast(build_rank_lookup(df, count_col)), count_col).select(
        *df.columns, "rank", "n_tied"
    )


def top_k_with_share(
    counts: DataFrame, group_col: str, tiebreakers: SortOrder, k: int
) -> DataFrame:
    """Return each group's top ``k`` rows by ``n``, with their ``share`` of the group total and ``position``."""
    totals = counts.groupBy(F.col(group_col).alias("_group")).agg(
        F.sum("n").alias("_total")
    )
    top_rows = top_k_per_group(counts, [group_col], [F.desc("n"), *tiebreakers], k)
    return top_rows.join(totals, F.col(group_col).eqNullSafe(F.col("_group"))).select(
        *counts.columns, (F.col("n") / F.col("_total")).alias("share"), "position"
    )
