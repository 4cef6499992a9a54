"""Estimate how many pages reach each page at each distance, over paths of any length.

A page's *outline* is its set of ``(radius, sketch)`` rows: an HLL sketch of the pages that reach it within ``radius``
hops, for each radius at which that set grows. It is the union of its in-neighbours' outlines, each shifted by the edge
length. This is a path problem, so low-degree pages can be contracted. A contracted page first forwards its outline, the
core's outlines are then propagated to a fixed point, and the contracted pages are backfilled from those.

Large distances can be approximate, so a contracted page keeps one row per 10% increase in radius.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.graph.contraction import SHORTEST_PATHS, Contraction
from tallymill.graph.link_graph import iterative_session_settings
from tallymill.operators.joins import salted_join_if_large
from tallymill.operators.links import drop_linkless_rows
from tallymill.scratch import save_and_measure, scratch_table

RADIUS_GROWTH = 1.1
_COLUMNS = ("page", "radius", "sketch")


def _with_gain(outlines: DataFrame) -> DataFrame:
    """Add each sketch's estimated ``size`` and its ``gain`` over the page's previous radius."""
    with_size = outlines.withColumn("size", F.hll_sketch_estimate("sketch"))
    return with_size.withColumn(
        "gain",
        F.expr("size - lag(size, 1, 0) OVER (PARTITION BY page ORDER BY radius)"),
    )


def _merge_outlines(df: DataFrame, *agg_exprs: str) -> DataFrame:
    """Merge each page's rows into one outline, adding ``size``, ``gain`` and the ``agg_exprs`` for each radius."""
    merged = df.groupBy("page", "radius").agg(
        F.hll_union_agg("sketch").alias("sketch"), *map(F.expr, agg_exprs)
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("page").orderBy("radius")
    )
    return _with_gain(merged.withColumn("sketch", cumulative_sketch)).filter(
        "gain != 0"
    )


def _coarsen_outlines(df: DataFrame, base_radius: int) -> DataFrame:
    """Apply ``_merge_outlines``, then bucket similar radii at their harmonic mean, which preserves the centrality."""
    buckets = _merge_outlines(df).groupBy(
        "page", F.expr(f"ceil(log({RADIUS_GROWTH}D, radius / {base_radius}))")
    )
    mean_radius = F.expr(
        "bigint(round(sum(abs(gain)) / sum(abs(gain) / radius))) AS radius"
    )
    return buckets.agg(
        mean_radius, F.max_by("sketch", "radius").alias("sketch")
    ).select(*_COLUMNS)


def _shift_outlines(outlines: DataFrame, edges: DataFrame, n_rows: int) -> DataFrame:
    """Send the outline of each edge's ``dst`` to its ``src``, adding the edge weight to every radius."""
    joined = salted_join_if_large(
        drop_linkless_rows(edges),
        outlines.withColumnRenamed("page", "dst"),
        "dst",
        n_rows,
    )
    return joined.selectExpr("src AS page", "radius + weight AS radius", "sketch")


def _propagate_outlines(outlines: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate new and changed rows along the edges until the outlines converge."""
    n_rows = n_edges = edges.count()
    unmerged = outlines.selectExpr("*", "bigint(NULL) AS size")
    while True:
        with iterative_session_settings(edges.sparkSession, n_rows):
            outlines = _merge_outlines(unmerged, "max(size) AS was").selectExpr(
                *_COLUMNS, "size", "NOT size <=> was AS fresh"
            )
            outlines, metrics = save_and_measure(
                outlines, scratch_table, rows="count(*)", fresh="count_if(fresh)"
            )
        if not metrics["fresh"]:
            return outlines.select(*_COLUMNS)
        messages = _shift_outlines(outlines.filter("fresh"), edges, n_edges)
        unmerged = outlines.unionByName(messages, allowMissingColumns=True)
        n_rows = n_edges + metrics["rows"]


def estimate_far_distance_counts(
    edges: DataFrame, balls: DataFrame, base_radius: int
) -> DataFrame:
    """Return ``(page, radius, gain)``: about how many pages reach a page at each distance beyond ``base_radius``.

    ``balls`` must hold one outline row, at ``base_radius``, for every page in ``edges``.
    """
    spark = edges.sparkSession
    pending = balls.select(*_COLUMNS)
    removed_outlines = []
    reversed_edges = drop_linkless_rows(edges).selectExpr(
        "dst AS src", "src AS dst", "1L AS weight"
    )
    contraction = Contraction(
        reversed_edges.union(balls.selectExpr("page", "NULL", "NULL")), SHORTEST_PATHS
    )
    for step, n_edges in contraction.steps:
        with iterative_session_settings(spark, n_edges):
            removed = step.filter("dst IS NULL").selectExpr("src AS page")
            removed_outlines.append(
                scratch_table(
                    _coarsen_outlines(
                        pending.join(removed, "page", "left_semi"), base_radius
                    )
                )
            )
            messages = _shift_outlines(
                removed_outlines[-1], step.filter("NOT gone"), n_edges
            ).groupBy("page", "radius")
            pending = pending.join(removed, "page", "left_anti").union(
                messages.agg(F.hll_union_agg("sketch"))
            )
            pending = scratch_table(pending)

    core = _propagate_outlines(pending, contraction.core)
    border = scratch_table(core.join(contraction.border, "page", "left_semi"))
    backfilled = []
    n_backfilled = 0
    for step, n_edges in reversed(contraction.steps):
        with iterative_session_settings(spark, n_edges + n_backfilled):
            messages = _shift_outlines(
                reduce(DataFrame.union, backfilled, border),
                step.filter("gone"),
                n_edges,
            )
            level = _coarsen_outlines(
                removed_outlines.pop().union(messages), base_radius
            )
            level, metrics = save_and_measure(level, scratch_table, n="count(*)")
        backfilled.append(level)
        n_backfilled += metrics["n"]
    return (
        _with_gain(reduce(DataFrame.union, backfilled, core))
        .filter(f"radius > {base_radius}")
        .select("page", "radius", "gain")
    )
