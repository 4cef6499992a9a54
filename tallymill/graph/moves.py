"""One local-moving pass of the Louvain method over ``blocks``.

Each block fetches every neighbour's community once, sums its edge weights by community, and keeps each node's best
candidate move. A hub has edges in all blocks, so each block emits all its partial sums for Spark to aggregate.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.graph.neighbours import NeighbourExchange
from tallymill.scratch import scratch_table

_CANDIDATES_SCHEMA = (
    "page bigint, degree bigint, community bigint, volume bigint, inside bigint, awake boolean, hub boolean, "
    "other bigint, other_volume bigint, weight bigint"
)


def _sum_by_key(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and their total weights. Unit weights need only a plain sort, which is much faster."""
    if (weights == 1).all():
        return np.unique(keys, return_counts=True)
    keys, inverse = np.unique(keys, return_inverse=True)
    return keys, np.bincount(inverse, weights).astype(np.int64)


def _compute_move_candidates(
    n_ends: int, hubs: list[int], nodes: pa.Table, links: dict, neighbours: np.ndarray
) -> pa.Table:
    """Return one row per node with its best alternative community, if any, plus one row per candidate of each hub."""
    encoded = pa.array(
        np.append(nodes["community"], neighbours["community"])
    ).dictionary_encode()
    labels, (current, neighbour_codes) = encoded.dictionary.to_numpy(), np.split(
        encoded.indices.to_numpy(), [len(nodes)]
    )
    volumes = np.zeros(len(labels), np.int64)
    volumes[neighbour_codes] = neighbours["volume"]
    node_idx = links["sender"]
    candidate = np.repeat(neighbour_codes, links["counts"])
    is_active = nodes["restless"].to_numpy().copy()
    moved_idx = np.flatnonzero(np.repeat(neighbours["moved"], links["counts"]))
    is_active[
        node_idx[moved_idx][candidate[moved_idx] != current[node_idx[moved_idx]]]
    ] = True

    keys, weight = _sum_by_key(node_idx << 32 | candidate, links["weight"])
    node_idx = keys >> 32
    candidate = keys & 0xFFFFFFFF
    is_current = candidate == current[node_idx]
    is_hub = np.isin(nodes["page"], hubs)
    internal_weight, best_label, best_volume, best_weight = np.zeros(
        (4, len(nodes)), np.int64
    )
    internal_weight[node_idx[is_current]] = weight[is_current]
    gain = weight - nodes["degree"].to_numpy()[node_idx] * (volumes / n_ends)[candidate]
    max_gain = np.full(len(nodes), -np.inf)
    gain[is_current] = -np.inf
    np.maximum.at(max_gain, node_idx, gain)
    # Break ties by the largest community label.
    best_idx = np.flatnonzero(
        (gain == max_gain[node_idx]) & ~(is_current | is_hub[node_idx])
    )
    best_label[node_idx[best_idx]] = labels.min()
    np.maximum.at(best_label, node_idx[best_idx], labels[candidate[best_idx]])
    best_idx = best_idx[labels[candidate[best_idx]] == best_label[node_idx[best_idx]]]
    best_volume[node_idx[best_idx]], best_weight[node_idx[best_idx]] = (
        volumes[candidate[best_idx]],
        weight[best_idx],
    )

    hub_moves = np.flatnonzero(is_hub[node_idx] & ~is_current)
    row_idx = np.append(np.arange(len(nodes)), node_idx[hub_moves])
    columns = {
        name: nodes[name].take(row_idx)
        for name in ("page", "degree", "community", "volume")
    }
    columns |= {
        "inside": np.pad(internal_weight, (0, len(hub_moves))),
        "awake": is_active[row_idx],
        "hub": is_hub[row_idx],
    }
    columns["other"] = np.append(best_label, labels[candidate[hub_moves]])
    columns["other_volume"] = np.append(best_volume, volumes[candidate[hub_moves]])
    return pa.table({**columns, "weight": np.append(best_weight, weight[hub_moves])})


def _select_best_hub_moves(candidates: DataFrame, other_gain_sql: str) -> DataFrame:
    node_cols = ["page", "degree", "community", "volume"]
    aggs = ["sum(inside) AS inside", "max(awake) AS awake"]
    totals = candidates.groupBy(*node_cols, "other", "other_volume").agg(
        *map(F.expr, [*aggs, "sum(weight) AS weight"])
    )
    best_sql = (
        f"max(struct({other_gain_sql} AS rank, other, other_volume, weight)) AS best"
    )
    return (
        totals.groupBy(*node_cols)
        .agg(*map(F.expr, [*aggs, best_sql]))
        .select("*", "best.*")
        .drop("best", "rank")
    )


def score_candidate_moves(
    neighbours: NeighbourExchange, assignments: DataFrame, n_ends: int
) -> DataFrame:
    """Return each node's modularity ``gain`` in its current community and ``other_gain`` in the best alternative.

    ``assignments`` has the columns ``(page, degree, community, volume, restless, moved)``. ``other`` is the best
    alternative among the neighbours' communities; ``other_gain`` is negative infinity if there is none. A node is
    flagged ``awake`` if ``restless`` is set or a neighbour has moved to a community other than the node's own.
    """
    neighbour_dtype = np.dtype(
        [
            ("community", np.int64),
            ("volume", np.min_scalar_type(n_ends)),
            ("moved", bool),
        ]
    )
    candidates = scratch_table(
        neighbours.meet(
            assignments,
            neighbour_dtype,
            partial(_compute_move_candidates, n_ends, neighbours.hubs),
            _CANDIDATES_SCHEMA,
        )
    )
    gain_sql = f"inside - degree * ((volume - degree) / {n_ends})"
    other_gain_sql = (
        f"if(weight = 0, double('-inf'), weight - degree * (other_volume / {n_ends}))"
    )
    if neighbours.hubs:
        hub_moves = scratch_table(
            _select_best_hub_moves(candidates.filter("hub"), other_gain_sql)
        )
        candidates = candidates.filter("NOT hub").drop("hub").unionByName(hub_moves)
    gain_exprs = f"{gain_sql} AS gain", f"{other_gain_sql} AS other_gain"
    return candidates.selectExpr(
        "page", "degree", "community", "awake", "other", *gain_exprs
    )
