"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import is_hot_key, salted_join
from tallymill.scratch import (
    checkpoint,
    releasing_scratch,
    save_and_measure,
    scratch_table,
)

# Reusing a seed for a few contractions lets a large group with a low priority value absorb its leaf nodes.
CONTRACTIONS_PER_SEED = 4


@dataclass(frozen=True)
class _Level:
    """One contraction level: ``(page, leader, degree)``, and whether any page's degree makes it a hot key."""

    leaders: DataFrame
    skewed: bool

    def look_up(self, df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
        """Left-join on a page of this level, salting the join if the level is skewed.

        A page's degree is an upper bound on both its edge count and the number of pages that chose it as leader.
        """
        if self.skewed:
            return salted_join(
                df,
                lookup_df,
                join_key,
                "left",
                sizes=self.leaders.select("page", "degree"),
            )
        return df.join(lookup_df, join_key, "left")


def _choose_leaders(edges: DataFrame, seed: int) -> _Level:
    """Assign each page a leader: the page with the lowest random priority among itself and its neighbours."""
    endpoints = edges.selectExpr(
        "explode(array(src, dst)) AS page",
        f"if(dst IS NULL OR xxhash64(src, {seed}) <= xxhash64(dst, {seed}), src, dst) AS winner",
    )
    leader_expr = F.expr(f"min_by(winner, xxhash64(winner, {seed})) AS leader")
    leaders = (
        endpoints.filter("page IS NOT NULL")
        .groupBy("page")
        .agg(leader_expr, F.expr("count(*) AS degree"))
    )
    leaders, metrics = save_and_measure(leaders, scratch_table, largest="max(degree)")
    return _Level(leaders, is_hot_key(metrics["largest"]))


def _contract(edges: DataFrame, level: _Level) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    for end_col, other_col in (("src", "dst"), ("dst", "src")):
        leader_lookup = level.leaders.selectExpr(f"page AS {end_col}", "leader")
        edges = level.look_up(edges, leader_lookup, end_col).selectExpr(
            f"leader AS {end_col}", other_col
        )
    return (
        edges.filter("src != dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


@releasing_scratch
def link_components(edges: DataFrame) -> DataFrame:
    """Return the weakly connected components as ``(page, component, component_size)``.

    Each component is labelled with its smallest page id. Every contraction merges a constant fraction of the pages
    in expectation, so the number of contractions grows with the logarithm of the graph's size rather than with its
    longest path, and each one processes fewer edges than the last.
    """
    remaining_edges = edges.select("src", "dst")
    levels = []
    n_edges = None
    while n_edges != 0:
        levels.append(
            _choose_leaders(remaining_edges, len(levels) // CONTRACTIONS_PER_SEED)
        )
        remaining_edges, metrics = save_and_measure(
            _contract(remaining_edges, levels[-1]), links="count(*)"
        )
        n_edges = metrics["links"]

    # Resolve roots from the smallest level back to the original pages, so only the last join is as large as the graph.
    roots = levels.pop().leaders.selectExpr("page", "leader AS root")
    for level in reversed(levels):
        resolved = level.look_up(level.leaders, roots.toDF("leader", "root"), "leader")
        roots = resolved.selectExpr("page", "coalesce(root, leader) AS root")
    return label_components(checkpoint(roots))


def label_components(roots: DataFrame) -> DataFrame:
    """Convert ``(page, root)`` to ``(page, component, component_size)``, labelled by the smallest page id."""
    components = roots.groupBy("root").agg(
        F.min("page").alias("component"), F.count("*").alias("component_size")
    )
    return salted_join(
        roots, components, "root", sizes=components.drop("component")
    ).drop("root")
