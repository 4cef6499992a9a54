"""Community detection using the Louvain method (Blondel et al., 2008), with nodes moving in parallel.

Each node moves to the neighbouring community with the highest modularity gain. When the gains level off, each community
is collapsed into one node of a smaller graph and the process repeats. A final refinement runs on the original pages.

Once few nodes are moving, most become inactive: a node is re-evaluated only if it has a better community, or if a
neighbour moved to a community other than its own. Active nodes then pull their neighbours' state instead of every node
pushing its own, so late iterations shuffle few edges.

Large graphs make the same moves, but keep the edges in blocks and shuffle only arrays of communities; see ``moves``.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.graph.blocks import open_blocks, should_use_blocks
from tallymill.graph.components import link_components
from tallymill.graph.link_graph import Routes, open_graph
from tallymill.graph.moves import score_candidate_moves
from tallymill.graph.neighbours import NeighbourExchange
from tallymill.operators.joins import (
    salted_join_if_large,
    salted_join,
    join_endpoint_attributes,
)
from tallymill.operators.links import (
    link_counts,
    drop_linkless_rows,
    to_undirected_edges,
)
from tallymill.scratch import (
    checkpoint,
    own_scratch,
    releasing_scratch,
    save_and_measure,
    scratch_table,
)
from tallymill.session import choose_partition_count

# Percentage of nodes eligible to move per iteration. If all could move, neighbours would keep swapping communities.
MOVING_PERCENT = 70
# Early stopping: a level ends once the last PATIENCE iterations raised modularity by less than MIN_GAIN on average.
PATIENCE, MIN_GAIN = 2, 0.005
# Skip inactive nodes when moved nodes hold at most FEW_MOVED of the total degree and active nodes at most FEW_AWAKE.
# Pulling shuffles each edge twice, so it is only cheaper when less than half of the edges are active.
FEW_MOVED, FEW_AWAKE = 0.1, 0.45
# Approximate maximum number of edge endpoints plus nodes per block.
BLOCK_ROWS = 2_000_000


def _move_eligibility_sql(draw: int) -> str:
    return f"pmod(xxhash64(page, {draw}), 100) < {MOVING_PERCENT}"


def _with_volume(nodes: DataFrame, n_nodes: int) -> DataFrame:
    volumes = nodes.groupBy("community").agg(F.sum("degree").alias("volume"))
    return salted_join_if_large(nodes, volumes, "community", n_nodes, sizes=volumes)


def _offers(
    routes: Routes, placed: DataFrame, awake: DataFrame | None, n_asked: int
) -> DataFrame:
    """Return a candidate ``(page, community, volume, degree, weight)`` for each edge of the active nodes.

    ``awake`` holds the active nodes. If it is ``None``, all nodes are active.
    """
    if awake is None:
        return routes.send(
            placed,
            community="community",
            volume="volume",
            degree="dst_degree",
            weight="weight",
        )
    requests = routes.send(awake, asker="page", degree="degree", weight="weight")
    responses = salted_join_if_large(
        requests, placed.select("page", "community", "volume"), "page", n_asked
    )
    return responses.selectExpr(
        "asker AS page", "community", "volume", "degree", "weight"
    )


def _choose_communities(
    candidates: DataFrame, placed: DataFrame, n_ends: int, draw: int
) -> DataFrame:
    """Choose each node's next ``community``, flagging whether it found a better one (``restless``) and ``moved``.

    Also return its edge weight ``inside`` its current community and its ``modularity`` contribution there. Inactive
    nodes have no candidates and use the ``inside`` weight from ``placed``.
    """
    current = placed.selectExpr(
        "page", "community", "volume", "degree", "coalesce(inside, 0L)", "true AS own"
    )
    options = (
        candidates.selectExpr("*", "false AS own")
        .union(current)
        .groupBy("page", "community", "volume", "degree")
    )
    options = options.agg(F.sum("weight").alias("weight"), F.max("own").alias("own"))
    gain_sql = f"weight - degree * ((volume - if(own, degree, 0)) / {n_ends})"
    eligible_sql = _move_eligibility_sql(draw)
    nodes = options.groupBy("page", "degree").agg(
        F.expr(f"max(struct({gain_sql}, own, community)) AS best"),
        F.expr(
            f"max(if(own, struct(community, weight, {gain_sql} AS gain), NULL)) AS now"
        ),
    )
    return nodes.selectExpr(
        "page",
        "degree",
        f"if({eligible_sql}, best.community, now.community) AS community",
        "NOT best.own AS restless",
        f"NOT best.own AND {eligible_sql} AS moved",
        "now.weight AS inside",
        f"now.gain / {n_ends} AS modularity",
    )


def _mark_inactive_nodes(routes: Routes, assignments: DataFrame) -> DataFrame:
    """Update ``inside`` in the output of ``_choose_communities``: the new weight for inactive nodes, otherwise null."""
    updates = routes.send(
        assignments.filter("moved"), joined="community", weight="weight"
    ).groupBy("page")
    updates = updates.agg(
        F.min("joined").alias("low"),
        F.max("joined").alias("high"),
        F.sum("weight").alias("gained"),
    )
    inside_sql = "if(restless OR low != community OR high != community, NULL, inside + coalesce(gained, 0)) AS inside"
    return assignments.join(updates, "page", "left").selectExpr(
        "page", "degree", "community", inside_sql
    )


def _move_by_rows(
    routes: Routes,
    n_nodes: int,
    n_ends: int,
    nodes: DataFrame,
    few_moved: bool,
    draw: int,
) -> tuple[DataFrame, dict]:
    """Run one local-moving iteration and return the updated nodes and metrics.

    The metrics are the ``modularity`` before the iteration and the total degree of the nodes that ``moved``.
    """
    current = nodes.withColumn("inside", F.lit(None))
    active_nodes = None
    active_degree = n_ends
    if few_moved:
        active_degree_sql = "coalesce(sum(if(inside IS NULL, degree, 0)), 0)"
        marked, metrics = save_and_measure(
            _mark_inactive_nodes(routes, nodes), scratch_table, awake=active_degree_sql
        )
        if (active_degree := metrics["awake"]) <= FEW_AWAKE * n_ends:
            current = marked
            active_nodes = marked.filter("inside IS NULL")
    assignments = _with_volume(current, n_nodes)
    return save_and_measure(
        _choose_communities(
            _offers(routes, assignments, active_nodes, active_degree),
            assignments,
            n_ends,
            draw,
        ),
        scratch_table,
        modularity="coalesce(sum(modularity), 0)",
        moved="coalesce(sum(if(moved, degree, 0)), 0)",
    )


def _move_in_blocks(
    neighbours: NeighbourExchange,
    n_nodes: int,
    n_ends: int,
    nodes: DataFrame,
    few_moved: bool,
    draw: int,
) -> tuple[DataFrame, dict]:
    """Run the ``_move_by_rows`` iteration on blocks. All nodes are scored, but inactive nodes do not move."""
    previous_flags = (
        ["restless", "moved"] if draw else ["true AS restless", "false AS moved"]
    )
    assignments = _with_volume(
        nodes.selectExpr("page", "degree", "community", *previous_flags), n_nodes
    )
    scored = score_candidate_moves(neighbours, assignments, n_ends).selectExpr(
        "*", "other_gain > gain AS restless"
    )
    scored = scored.selectExpr(
        "*", f"restless AND {_move_eligibility_sql(draw)} AS moved"
    )
    conditions = {"moved": "moved", "awake": "awake", "moved_awake": "moved AND awake"}
    degree_sums = (
        F.expr(f"sum(if({condition}, degree, 0))").alias(name)
        for name, condition in conditions.items()
    )
    metrics = (
        scored.agg(F.expr(f"sum(gain / {n_ends}) AS modularity"), *degree_sums)
        .collect()[0]
        .asDict()
    )
    if few_moved and metrics["awake"] <= FEW_AWAKE * n_ends:
        scored = scored.withColumns(
            {name: F.col(name) & F.col("awake") for name in ("restless", "moved")}
        )
        metrics["moved"] = metrics["moved_awake"]
    community_sql = "if(moved, other, community) AS community"
    return (
        scored.selectExpr("page", "degree", community_sql, "restless", "moved"),
        metrics,
    )


@contextmanager
def _open_local_move_pass(
    links: DataFrame, nodes: DataFrame, n_ends: int
) -> Iterator[Callable]:
    """Choose a block or row layout based on graph size and yield a function that runs one local-moving iteration."""
    symmetric_links = links.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", "weight"
    )
    n_nodes = nodes.count()
    if should_use_blocks(links, n_rows := n_nodes + 2 * links.count()):
        n_blocks = choose_partition_count(links.sparkSession, n_rows, BLOCK_ROWS)
        with open_blocks(
            symmetric_links,
            nodes.selectExpr("page", f"least(degree, {n_nodes})"),
            n_blocks,
        ) as blocks:
            yield partial(_move_in_blocks, NeighbourExchange(blocks), n_nodes, n_ends)
    else:
        degrees = nodes.selectExpr("page AS dst", "degree AS dst_degree")
        with open_graph(
            scratch_table(salted_join(symmetric_links, degrees, "dst", sizes=degrees))
        ) as graph:
            yield partial(
                _move_by_rows,
                graph.routes(carry=["weight", "dst_degree"]),
                graph.n_pages,
                n_ends,
            )


def _run_local_moving(
    links: DataFrame, nodes: DataFrame, n_ends: int
) -> tuple[DataFrame, float]:
    """Run the local-moving phase on ``(page, degree, community)`` nodes and ``(src, dst, weight)`` edges.

    Return the best community assignment and its modularity gain.
    """
    with own_scratch(), _open_local_move_pass(links, nodes, n_ends) as run_iteration:
        history, scores, moved_degree = [nodes], [], n_ends
        for iteration in count():
            assignments, metrics = run_iteration(
                history[-1], moved_degree <= FEW_MOVED * n_ends, iteration
            )
            history.append(assignments)
            scores.append(metrics["modularity"])
            moved_degree = metrics["moved"]
            if (
                len(scores) > PATIENCE
                and max(scores) - max(scores[:-PATIENCE]) < PATIENCE * MIN_GAIN
            ):
                return (
                    checkpoint(
                        history[scores.index(max(scores))].select(nodes.columns)
                    ),
                    max(scores) - scores[0],
                )


def _aggregate_community_links(links: DataFrame, nodes: DataFrame) -> DataFrame:
    joined = join_endpoint_attributes(
        links, nodes.select("page", "community"), sizes=nodes.select("page", "degree")
    )
    community_cols = "src_community", "dst_community"
    edge_key = F.least(*community_cols).alias("src"), F.greatest(*community_cols).alias(
        "dst"
    )
    return (
        joined.filter("src_community != dst_community")
        .groupBy(*edge_key)
        .agg(F.sum("weight").alias("weight"))
    )


@releasing_scratch
def link_communities(edges: DataFrame) -> DataFrame:
    """Return ``(page, community, community_size)``, ignoring edge direction and duplicate edges.

    Each community is identified by its smallest page id and is internally connected, so isolated pages are singletons.
    """
    undirected_edges, metrics = save_and_measure(
        to_undirected_edges(edges), scratch_table, ends="2 * count(dst)"
    )
    n_ends = metrics["ends"]
    page_links = drop_linkless_rows(undirected_edges).selectExpr("*", "1L AS weight")
    pages = scratch_table(
        link_counts(undirected_edges).selectExpr(
            "page", "n_in + n_out AS degree", "page AS community"
        )
    )
    if n_ends:
        links, nodes = page_links, pages
        while True:
            nodes, gain = _run_local_moving(links, nodes, n_ends)
            reassigned = salted_join(
                pages,
                nodes.selectExpr("page AS community", "community AS merged"),
                "community",
            )
            pages = scratch_table(
                reassigned.selectExpr("page", "degree", "merged AS community")
            )
            if gain < PATIENCE * MIN_GAIN:
                break
            links = scratch_table(_aggregate_community_links(links, nodes))
            community_degrees = nodes.groupBy("community").agg(
                F.sum("degree").alias("degree")
            )
            nodes = scratch_table(
                community_degrees.selectExpr("community AS page", "degree", "community")
            )
        pages, _ = _run_local_moving(page_links, pages, n_ends)

    # Splitting a community into its connected components never lowers modularity.
    intra_links = join_endpoint_attributes(
        page_links,
        pages.select("page", "community"),
        sizes=pages.select("page", "degree"),
    )
    intra_links = (
        intra_links.filter("src_community = dst_community")
        .select("src", "dst")
        .union(pages.selectExpr("page", "NULL"))
    )
    return link_components(scratch_table(intra_links)).toDF(
        "page", "community", "community_size"
    )
