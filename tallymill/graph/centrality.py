"""Approximate harmonic centrality using HyperBall (Boldi and Vigna, 2013).

After ``t`` iterations, each page holds a HyperLogLog (HLL) sketch of its ball: the pages that can reach it within ``t``
hops. Pages added by an iteration are therefore at exactly that distance. Only sketches that just grew are propagated.
If any are still growing after ``NEAR_CLICKS`` hops, the distant pages are counted by ``outlines``, whose iteration
count does not scale with path length.

Small graphs use Spark's built-in HLL sketches. All others use ``registers``, which stores the same registers in half
the space.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.graph.blocks import should_use_blocks
from tallymill.graph.link_graph import LinkGraph, Routes, open_graph
from tallymill.graph.outlines import estimate_far_distance_counts
from tallymill.graph.reachability import GOAL, lowest_reachable
from tallymill.graph.registers import to_hll_sketches, compute_packed_balls
from tallymill.graph.spread import PASSES_PER_CHECKPOINT
from tallymill.graph.supporters import SKETCH_BITS
from tallymill.operators.joins import join_endpoint_attributes
from tallymill.operators.links import reverse_edges
from tallymill.scratch import (
    checkpoint,
    releasing_scratch,
    save_and_measure,
    scratch_table,
)

NEAR_CLICKS = 32


def _expand_balls(routes: Routes, balls: DataFrame) -> DataFrame:
    """Expand each ball by one hop. Sketches are merged map-side, so a hub receives at most one per task."""
    messages = routes.send(balls.filter("changed"), sketch="sketch").groupBy("page")
    merged = balls.join(
        messages.agg(F.hll_union_agg("sketch").alias("heard")).hint("shuffle_hash"),
        "page",
        "left",
    )
    merged = merged.withColumn(
        "sketch", F.coalesce(F.hll_union("sketch", "heard"), "sketch")
    )
    merged = merged.withColumn(
        "gain", F.expr("if(heard IS NULL, 0, hll_sketch_estimate(sketch) - size)")
    )
    return merged.selectExpr(
        "page",
        "sketch",
        "radius + 1 AS radius",
        "size + gain AS size",
        "centrality + gain / (radius + 1) AS centrality",
        "gain != 0 AS changed",
    )


def _compute_ball_sketches(graph: LinkGraph) -> tuple[DataFrame, int, int]:
    """Expand balls up to ``NEAR_CLICKS`` hops. Return the balls, the radius reached and the number still growing."""
    routes = graph.routes()
    initial = graph.pages.groupBy("page").agg(
        F.hll_sketch_agg("page", SKETCH_BITS).alias("sketch")
    )
    balls = checkpoint(
        initial.selectExpr(
            "*", "0 AS radius", "1L AS size", "0D AS centrality", "true AS changed"
        )
    )
    radius, n_growing = 0, graph.n_pages
    while n_growing and radius < NEAR_CLICKS:
        for _ in range(PASSES_PER_CHECKPOINT):
            balls = _expand_balls(routes, balls)
            radius = radius + 1
        balls, metrics = save_and_measure(balls, growing="count_if(changed)")
        n_growing = metrics["growing"]
    return balls, radius, n_growing


def _active_subgraph(
    links: DataFrame, packed_balls: DataFrame, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Return the edges and sketches of pages reachable from a page whose ball is still growing. No others can grow."""
    reachability = lowest_reachable(
        reverse_edges(links), packed_balls.filter("changed")
    )
    active_pages = reachability.filter(F.col("lowest") == GOAL).select("page")
    sketches = to_hll_sketches(packed_balls.join(active_pages, "page")).withColumn(
        "radius", F.lit(radius)
    )
    return scratch_table(join_endpoint_attributes(links, active_pages)), scratch_table(
        sketches
    )


@releasing_scratch
def harmonic_centrality(edges: DataFrame) -> DataFrame:
    """Return ``(page, n_reaching, centrality)``: how many other pages reach a page, and their summed ``1 / distance``.

    Both are estimates with a standard error of about 5%. They are 0 for a page that no other page links to, and exact
    for one reachable from only a few nearby pages, unless two of those collide in an HLL register in a large graph.
    """
    links = scratch_table(edges.selectExpr("src", "nullif(dst, src) AS dst").distinct())
    with open_graph(links) as graph:
        use_blocks = should_use_blocks(links, graph.size)
        balls, radius, n_growing = (
            compute_packed_balls(links, graph, NEAR_CLICKS)
            if use_blocks
            else _compute_ball_sketches(graph)
        )
    near_df = balls.selectExpr("page", "size - 1 AS n_reaching", "centrality")
    if not n_growing:
        return near_df
    if use_blocks:
        links, balls = _active_subgraph(links, balls, radius)
    far_df = estimate_far_distance_counts(links, balls, radius).selectExpr(
        "page", "gain", "gain / radius"
    )
    return (
        near_df.union(far_df)
        .groupBy("page")
        .agg(*(F.sum(name).alias(name) for name in near_df.columns[1:]))
    )
