"""Exact medians for arbitrarily large groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BAND_WIDTH = 1 << 14


def exact_median(histogram: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return ``(group_col, median)`` from a histogram with the count ``n`` of each integer value in each group.

    For an even number of values, the median is the mean of the middle two.

    The search has two steps: find the band (a bucket of ``BAND_WIDTH`` consecutive values) that contains the median,
    then find the value within it. A task therefore processes a group's bands or one band's counts, never all of the
    group's rows. Null values and null groups are dropped.
    """
    histogram = histogram.dropna(subset=[group_col, value_col]).withColumn(
        "band", F.floor(F.col(value_col) / BAND_WIDTH)
    )

    group_window = Window.partitionBy(group_col)
    bands = histogram.groupBy(group_col, "band").agg(F.sum("n").alias("band_n"))
    bands = bands.withColumns(
        {
            "below": F.sum("band_n").over(group_window.orderBy("band"))
            - F.col("band_n"),
            "total": F.sum("band_n").over(group_window),
        }
    )
    # A range of rows contains a median row if at most half of the group lies on each side of it.
    median_bands = bands.filter("2 * below <= total AND 2 * (below + band_n) >= total")

    cumulative_count = F.col("below") + F.sum("n").over(
        Window.partitionBy(group_col, "band").orderBy(value_col)
    )
    candidates = histogram.join(median_bands, [group_col, "band"]).withColumn(
        "up_to", cumulative_count
    )
    median_rows = candidates.filter("2 * (up_to - n) <= total AND 2 * up_to >= total")
    return median_rows.groupBy(group_col).agg(F.avg(value_col).alias("median"))
