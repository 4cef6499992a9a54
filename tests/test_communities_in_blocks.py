"""Compare block-based Louvain local moving with the implementation that shuffles one row per edge."""

import random
from collections import Counter

import pytest

from tallymill.graph import blocks, communities
from tests.compare import collect_sorted_rows


@pytest.mark.parametrize("heaviest", [1, 300])
def test_block_mode_matches_row_mode_without_per_edge_shuffle(
    spark, monkeypatch, heaviest
):
    rng = random.Random(heaviest)
    local_edges = [
        (page, page - page % 12 + rng.randrange(12))
        for page in range(-120, 240)
        for _ in range(4)
    ]
    long_range_edges = [
        (page, rng.choice([0, 0, 13, rng.randrange(240)]))
        for page in range(-120, 240, 2)
    ]
    weights = {
        (min(edge), max(edge)): rng.randint(1, heaviest)
        for edge in local_edges + long_range_edges
        if edge[0] != edge[1]
    }
    degrees = Counter({999: 0})
    for edge, weight in weights.items():
        degrees.update(dict.fromkeys(edge, weight))
    edges_df = spark.createDataFrame(
        [(*edge, weight) for edge, weight in weights.items()],
        "src bigint, dst bigint, weight bigint",
    )
    nodes_df = spark.createDataFrame(
        degrees.items(), "page bigint, degree bigint"
    ).selectExpr("*", "page AS community")
    expected_df, expected_gain = communities._run_local_moving(
        edges_df, nodes_df, degrees.total()
    )

    monkeypatch.setattr(blocks, "MIN_ROWS", 0)
    monkeypatch.setattr("tallymill.session.MIN_TASK_ROWS", 1_000)
    monkeypatch.setattr(
        "tallymill.operators.joins.ROWS_PER_SLICE", 30 if heaviest == 1 else 1_000
    )
    monkeypatch.setattr(
        communities,
        "_offers",
        lambda *_: pytest.fail("a row was shuffled for each link"),
    )
    assignments_df, gain = communities._run_local_moving(
        edges_df, nodes_df, degrees.total()
    )
    assert collect_sorted_rows(assignments_df) == collect_sorted_rows(
        expected_df
    ) and gain == pytest.approx(expected_gain)


def test_block_mode_preserves_nodes_without_edges(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MIN_ROWS", 0)
    edges_df = spark.createDataFrame([], "src bigint, dst bigint, weight bigint")
    nodes_df = spark.range(5).selectExpr(
        "id AS page", "2L AS degree", "id AS community"
    )
    assignments_df, gain = communities._run_local_moving(edges_df, nodes_df, 10)
    assert (
        collect_sorted_rows(assignments_df) == collect_sorted_rows(nodes_df)
        and gain == 0
    )
