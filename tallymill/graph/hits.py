"""HITS hub and authority scores (Kleinberg, 1999)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.graph.link_graph import Routes, open_graph
from tallymill.scratch import checkpoint, save_and_measure

# Number of iterations between checkpoints. Each iteration makes two passes over the edges.
CHECKPOINT_INTERVAL = 3


def _propagate_scores(routes: Routes, scores: DataFrame) -> DataFrame:
    return (
        routes.send(scores, score="score")
        .groupBy("page")
        .agg(F.expr("sum(score) AS score"))
    )


def _normalize_scores(scores: DataFrame) -> DataFrame:
    checkpointed, metrics = save_and_measure(scores, greatest="max(score)")
    return checkpointed.selectExpr(
        "page", f"score / {metrics['greatest'] or 1.0}D AS score"
    )


def hubs_and_authorities(edges: DataFrame, k: int = 15) -> DataFrame:
    """Return ``(page, hub, authority)`` after ``k`` iterations (at least one), each normalised to a maximum of 1.

    A page's authority is the sum of the hub scores of the pages that link to it, and its hub score is the sum of
    the authorities of the pages it links to. Both steps are linear, so normalisation is deferred to the checkpoints
    and needs no extra pass.
    """
    with open_graph(edges) as graph:
        forward = graph.routes()
        backward = graph.routes(backward=True)
        hubs = graph.pages.selectExpr("page", "1D AS score")
        for iteration in range(1, k):
            hubs = _propagate_scores(backward, _propagate_scores(forward, hubs))
            if iteration % CHECKPOINT_INTERVAL == 0:
                hubs = _normalize_scores(hubs)
        authorities = _normalize_scores(_propagate_scores(forward, hubs))
        hubs = _normalize_scores(_propagate_scores(backward, authorities))
        scores = (
            graph.pages.select("page")
            .join(hubs.toDF("page", "hub"), "page", "left")
            .join(authorities.toDF("page", "authority"), "page", "left")
        )
        return checkpoint(scores.fillna(0.0, ["hub", "authority"]))
