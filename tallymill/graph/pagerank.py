"""PageRank.

In each iteration a page divides its rank evenly over its outgoing edges, including duplicates and self-loops. Its new
rank is ``beta`` times the mass it receives plus ``1 - beta`` times its teleport weight. The rank of dangling pages (no
outgoing edges) is not redistributed, so ranks may sum to less than 1.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.errors import StateMismatchError
from tallymill.graph.link_graph import LinkGraph, Routes, open_graph
from tallymill.operators.integrity import fingerprint
from tallymill.scratch import checkpoint, save_and_measure
from tallymill.sinks.keyed_table import KeyedTable

# Number of iterations between checkpoints. Bounds both the recomputation after an executor loss and the plan size.
CHECKPOINT_INTERVAL = 5


def _rank_sql(beta: float) -> str:
    """Return the SQL for a page's rank, given its teleport ``weight`` and the ``mass`` it received, if any."""
    if not 0 <= beta <= 1:
        raise ValueError(f"beta must be between 0 and 1, not {beta}")
    return f"({float(beta)}D * coalesce(mass, 0D) + {1.0 - beta}D * weight)"


def _propagate_mass(
    routes: Routes, values: DataFrame, rank_sql: str, last: bool = True
) -> DataFrame:
    """Return ``(page, mass)`` after one iteration, for the pages that have incoming edges.

    Unless ``last`` is set, the result is partitioned for the next iteration and may have one row per slice of a hub.
    """
    contributions = routes.send(values, "left", share=f"{rank_sql} / n_out")
    return (
        contributions.groupBy("page") if last else routes.regroup(contributions)
    ).agg(F.expr("sum(share) AS mass"))


def _iterate(
    routes: Routes, ranks: DataFrame, rank_sql: str, iterations: int
) -> DataFrame:
    """Run the given number of iterations from ``(page, rank)`` and return the final ``(page, mass)``.

    Ranks are computed inline as they are sent, so each iteration is one shuffle-free join and one aggregation.
    """
    mass = _propagate_mass(routes, ranks, "rank", last=iterations <= 1)
    for n_completed in range(1, iterations):
        mass = mass if n_completed % CHECKPOINT_INTERVAL else checkpoint(mass)
        mass = _propagate_mass(
            routes, mass, rank_sql, last=n_completed + 1 == iterations
        )
    return mass.hint("shuffle_hash")


def _build_routes(graph: LinkGraph, weights: DataFrame) -> Routes:
    return graph.routes(weights.filter("n_out > 0").drop("name", "n_in"))


def _uniform_weights(graph: LinkGraph, n: int | None = None) -> DataFrame:
    return graph.pages.selectExpr(
        "page", "name", "n_in", "n_out", f"1D / {n or graph.n_pages or 1} AS weight"
    )


def _run(
    graph: LinkGraph, weights: DataFrame, rank_sql: str, k: int, *extra_cols: str
) -> DataFrame:
    mass = _iterate(
        _build_routes(graph, weights),
        weights.selectExpr("page", "weight AS rank"),
        rank_sql,
        k,
    )
    return checkpoint(
        weights.join(mass, "page", "left").selectExpr(
            "name AS page", f"{rank_sql} AS rank", *extra_cols
        )
    )


def propagate_rank(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return ``(page, mass)``: the mass each page receives in one step from ``(page, rank)``, or 0 if none."""
    with open_graph(edges) as graph:
        mass = _propagate_mass(
            _build_routes(graph, graph.pages), ranks.select("page", "rank"), "rank"
        )
        return checkpoint(
            graph.pages.join(mass, "page", "left").selectExpr(
                "page", "coalesce(mass, 0D) AS mass"
            )
        )


def pagerank_taxed(
    edges: DataFrame, k: int = 15, beta: float = 1.0, n: int | None = None
) -> DataFrame:
    """Return ``(page, rank)`` after ``k`` iterations (at least one) with damping factor ``beta``.

    The initial rank and the teleport weight are both ``1 / n``, where ``n`` defaults to the number of pages.
    """
    if n is not None and n < 1:
        raise ValueError(f"the number of pages must be positive, not {n}")
    rank_sql = _rank_sql(beta)
    with open_graph(edges, numbered=True) as graph:
        return _run(graph, _uniform_weights(graph, n), rank_sql, k)


def pagerank_ideal(edges: DataFrame, k: int, n: int | None = None) -> DataFrame:
    """Run ``pagerank_taxed`` without teleportation."""
    return pagerank_taxed(edges, k, 1.0, n)


def pagerank_with_in_links(
    edges: DataFrame, k: int = 15, beta: float = 0.8
) -> DataFrame:
    """Like ``pagerank_taxed``, but also return the in-degree ``n_in``, which the run already computes."""
    rank_sql = _rank_sql(beta)
    with open_graph(edges, numbered=True) as graph:
        return _run(graph, _uniform_weights(graph), rank_sql, k, "n_in")


def pagerank_league_teleport(
    edges: DataFrame, league: DataFrame, k: int = 15, beta: float = 0.8
) -> DataFrame:
    """Return personalised ``(page, rank)``: ranks start at, and teleport to, only the league members in the graph."""
    rank_sql = _rank_sql(beta)
    with open_graph(edges, numbered=True) as graph:
        members = (
            league.select("page").distinct().selectExpr("page AS name", "1D AS member")
        )
        flagged, metrics = save_and_measure(
            graph.pages.join(members, "name", "left"), members="count(member)"
        )
        weight_sql = f"coalesce(member, 0D) / {metrics['members'] or 1} AS weight"
        weights = flagged.selectExpr("page", "name", "n_out", weight_sql)
        return _run(graph, weights, rank_sql, k)


@dataclass(frozen=True)
class ConvergedRanks:
    """The ``(page, rank)`` result, iteration count, and last change, which bounds every rank's relative error."""

    ranks: DataFrame
    iterations: int
    last_change: float


def pagerank_converged(
    edges: DataFrame, beta: float = 0.8, tolerance: float = 1e-3
) -> ConvergedRanks:
    """Iterate until the relative error of every rank is provably within ``tolerance``.

    Let ``base`` be the ranks after m iterations from zero, and A the linear part of m iterations. The true ranks
    are ``(1 + A + A^2 + ...) base``, and the error of any ranks is that same series applied to their change over m
    iterations. A is non-negative, so if no page changes by more than ``tolerance * base``, no rank has a relative
    error above ``tolerance``. Unlike a bound on the summed change, this criterion does not get stricter as the
    graph grows.
    """
    if not 0 <= beta < 1 or tolerance <= 0:
        raise ValueError("convergence needs a beta below 1 and a positive tolerance")
    rank_sql = _rank_sql(beta)
    with open_graph(edges, numbered=True) as graph:
        weights = _uniform_weights(graph)
        routes = _build_routes(graph, weights)

        def update_ranks(ranks: DataFrame) -> DataFrame:
            mass = _iterate(
                routes, ranks.select("page", "rank"), rank_sql, CHECKPOINT_INTERVAL
            )
            updated_cols = {
                "step": F.expr(f"abs({rank_sql} - rank)"),
                "rank": F.expr(rank_sql),
            }
            return (
                ranks.join(mass, "page", "left").withColumns(updated_cols).drop("mass")
            )

        zero_ranks = weights.selectExpr("page", "name", "weight", "0D AS rank")
        ranks = checkpoint(update_ranks(zero_ranks).selectExpr("*", "rank AS base"))
        iterations, change = CHECKPOINT_INTERVAL, float("inf")
        while change > tolerance:
            ranks, metrics = save_and_measure(
                update_ranks(ranks), change="coalesce(max(step / base), 0D)"
            )
            iterations, change = iterations + CHECKPOINT_INTERVAL, metrics["change"]
    return ConvergedRanks(ranks.selectExpr("name AS page", "rank"), iterations, change)


def pagerank_resumable(
    edges: DataFrame, state_path: str, k: int = 15, beta: float = 0.8
) -> DataFrame:
    """Like ``pagerank_taxed``, but save progress under ``state_path`` and resume from any state found there.

    Raises ``StateMismatchError`` if the state was saved with a different ``beta`` or graph, or is already past
    iteration ``k``.
    """
    k, rank_sql = max(k, 1), _rank_sql(beta)
    state = KeyedTable(edges.sparkSession, state_path, ["page"])
    parameters = {"beta": beta, "graph": fingerprint(edges.select("src", "dst"))}
    if state.exists and state.notes.get("parameters") != parameters:
        raise StateMismatchError(
            f"{state_path} was saved with {state.notes.get('parameters')}, not {parameters}"
        )
    n_completed = state.notes.get("iteration", 0)
    if n_completed > k:
        raise StateMismatchError(
            f"{state_path} is at iteration {n_completed}, past {k}"
        )
    if n_completed == k:
        return state.read()
    with open_graph(edges) as graph:
        weights = _uniform_weights(graph)
        routes = _build_routes(graph, weights)
        while n_completed < k:
            n_steps = min(CHECKPOINT_INTERVAL, k - n_completed)
            initial_ranks = (
                state.read()
                if n_completed
                else weights.selectExpr("page", "weight AS rank")
            )
            ranks = weights.join(
                _iterate(routes, initial_ranks, rank_sql, n_steps), "page", "left"
            )
            n_completed += n_steps
            progress = {"iteration": n_completed, "parameters": parameters}
            state.replace(ranks.selectExpr("page", f"{rank_sql} AS rank"), progress)
    return state.read()
