"""PageRank on the four-page graphs of Leskovec, Rajaraman and Ullman, Mining of Massive Datasets, section 5.1."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.errors import StateMismatchError
from tallymill.graph import link_graph, pagerank
from tallymill.sinks.keyed_table import KeyedTable
from tallymill.sources.dataset import read_table
from tests.compare import collect_sorted_rows

CONNECTED, DEAD_END, TRAP = "A", None, "C"


def make_four_page_graph(spark, target_of_c):
    links = [tuple(link) for link in ["AB", "AC", "AD", "BA", "BD", "DB", "DC"]]
    return spark.createDataFrame(
        [*links, ("C", target_of_c)], "src string, dst string"
    ).coalesce(1)


def collect_ranks(df) -> dict:
    return dict(collect_sorted_rows(df))


@pytest.mark.parametrize(
    ("target_of_c", "beta", "k", "a", "b", "c"),
    [
        (CONNECTED, 1, 0, 3 / 8, 5 / 24, 5 / 24),
        (CONNECTED, 1, 2, 5 / 16, 11 / 48, 11 / 48),
        (CONNECTED, 1, 15, 0.3333358765, 0.2222213745, 0.2222213745),
        (DEAD_END, 1, 2, 5 / 48, 7 / 48, 7 / 48),
        (DEAD_END, 0.8, 15, 0.1013815818, 0.1284224371, 0.1284224371),
        (TRAP, 1, 15, 0.0016509877, 0.0024061943, 0.9935366237),
        (TRAP, 0.8, 1, 3 / 20, 13 / 60, 5 / 12),
        (TRAP, 0.8, 2, 41 / 300, 53 / 300, 51 / 100),
    ],
)
def test_ranks_match_textbook_examples(spark, target_of_c, beta, k, a, b, c):
    ranks = collect_ranks(
        pagerank.pagerank_taxed(make_four_page_graph(spark, target_of_c), k, beta)
    )
    assert ranks == pytest.approx({"A": a, "B": b, "C": c, "D": b}, abs=1e-10)


def test_uses_explicit_page_count(spark):
    ranks = collect_ranks(
        pagerank.pagerank_taxed(make_four_page_graph(spark, TRAP), k=1, beta=0.8, n=8)
    )
    assert ranks["C"] == pytest.approx(5 / 24)


def test_page_ids_stay_distinct_on_hash_collision(spark, monkeypatch):
    monkeypatch.setattr(link_graph, "_as_number", lambda column: -F.length(column))
    ranks = collect_ranks(
        pagerank.pagerank_ideal(make_four_page_graph(spark, CONNECTED), k=1)
    )
    assert ranks == pytest.approx({"A": 3 / 8, "B": 5 / 24, "C": 5 / 24, "D": 5 / 24})


@pytest.mark.parametrize("arguments", [{"beta": 1.5}, {"beta": -0.1}, {"n": 0}])
def test_rejects_invalid_parameters(spark, arguments):
    with pytest.raises(ValueError):
        pagerank.pagerank_taxed(make_four_page_graph(spark, TRAP), **arguments)


@pytest.mark.parametrize("dataset", ["odd_dir", "data_dir"])
def test_converged_ranks_solve_the_linear_system(request, spark, dataset):
    edges = read_table(spark, request.getfixturevalue(dataset), "page_links")
    result = pagerank.pagerank_converged(edges, beta=0.8, tolerance=1e-3)
    ranks = collect_ranks(result.ranks)

    page_index = {
        page: i
        for i, page in enumerate(
            sorted({p for edge in edges.collect() for p in edge} - {None})
        )
    }
    adjacency = np.zeros((len(page_index), len(page_index)))
    for src, dst in edges.dropna().collect():
        adjacency[page_index[dst], page_index[src]] += 1
    transition = adjacency / adjacency.sum(axis=0).clip(1)
    expected = np.linalg.solve(
        np.eye(len(page_index)) - 0.8 * transition,
        np.full(len(page_index), 0.2 / len(page_index)),
    )

    assert ranks == pytest.approx(dict(zip(page_index, expected)), rel=1e-3)
    assert result.last_change <= 1e-3
    assert result.iterations > pagerank.CHECKPOINT_INTERVAL


def test_resumes_from_saved_ranks(spark, out):
    edges = make_four_page_graph(spark, CONNECTED)
    saved_ranks = pagerank.pagerank_resumable(edges, out, k=1, beta=1.0)
    # Double the saved ranks: this only affects the result if the first iteration is not recomputed.
    state = KeyedTable(spark, out)
    state.replace(saved_ranks.withColumn("rank", F.col("rank") * 2), state.notes)
    assert collect_ranks(pagerank.pagerank_resumable(edges, out, k=2, beta=1.0))[
        "A"
    ] == pytest.approx(2 * 5 / 16)


def test_ignores_partially_written_iteration(spark, out):
    edges = make_four_page_graph(spark, TRAP)
    pagerank.pagerank_resumable(edges, out, k=1)
    # Simulate the uncommitted files left by a run that crashes mid-write.
    (Path(out) / "data/0000000002-broken").mkdir()
    (Path(out) / "data/0000000002-broken/part-0.parquet").write_text("PAR1")
    (Path(out) / "versions/0000000/0000000002.json.draft-0").write_text('{"key": ["pa')
    assert collect_ranks(pagerank.pagerank_resumable(edges, out, k=2))[
        "C"
    ] == pytest.approx(51 / 100)


def test_rejects_incompatible_saved_state(spark, out):
    pagerank.pagerank_resumable(make_four_page_graph(spark, TRAP), out, k=2, beta=0.8)
    for target_of_c, k, beta in [(TRAP, 3, 0.9), (CONNECTED, 3, 0.8), (TRAP, 1, 0.8)]:
        with pytest.raises(StateMismatchError):
            pagerank.pagerank_resumable(
                make_four_page_graph(spark, target_of_c), out, k, beta
            )
