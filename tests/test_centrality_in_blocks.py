"""Test the accuracy and disk usage of harmonic centrality with packed HyperLogLog registers."""

import pickle
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.serializers import CloudPickleSerializer

from tallymill.graph import blocks, centrality, registers
from tallymill.graph.centrality import harmonic_centrality
from tallymill.graph.link_graph import open_graph
from tallymill.scratch import own_scratch, rolling_scratch, scratch_table, shared_folder
from tests.compare import collect_sorted_rows
from tests.test_graph import Graph, compute_hop_distances, path, generate_mixed_graph


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "MIN_ROWS", 0)
    monkeypatch.setattr(registers, "BLOCK_ROWS", 1_000)


def assert_centrality_close_to_exact(spark, edges: list[tuple]) -> None:
    graph = Graph(edges)
    actual = collect_sorted_rows(
        harmonic_centrality(spark.createDataFrame(edges, "src bigint, dst bigint"))
    )
    assert [page for page, _, _ in actual] == graph.pages
    for page, *estimates in actual:
        distances = [
            hops for hops in compute_hop_distances(page, graph.sources).values() if hops
        ]
        expected = [len(distances), sum(1 / hops for hops in distances)]
        assert estimates == pytest.approx(expected, rel=0.15, abs=1 if distances else 0)


def test_large_graph_cleans_up_intermediate_sketches(spark):
    n_pages = 30_000
    scratch_dir = Path(shared_folder(spark).removeprefix("file:"))
    layers_df = spark.range(8 * n_pages).selectExpr(
        "id % 25000 AS src", "pmod(xxhash64(id), 5000) AS turn"
    )
    edges_df = layers_df.selectExpr("src", "src - src % 5000 + 5000 + turn AS dst")
    existing_files = set(scratch_dir.rglob("part-*"))
    assert harmonic_centrality(edges_df).filter("n_reaching > 1000").count() > 5_000
    assert (
        sum(
            file.stat().st_size
            for file in set(scratch_dir.rglob("part-*")) - existing_files
        )
        < 60 * n_pages
    )


def test_rolling_scratch_keeps_only_latest_iteration(spark):
    def exists_on_disk(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    with own_scratch():
        iteration_scope = rolling_scratch()
        with iteration_scope():
            first_df = scratch_table(spark.range(3))
        with iteration_scope():
            second_df = scratch_table(first_df.selectExpr("id + 1 AS id"))
        assert collect_sorted_rows(second_df) == [
            (1,),
            (2,),
            (3,),
        ] and not exists_on_disk(first_df)
    assert not exists_on_disk(second_df)


def test_handles_hubs_and_edge_case_links(spark, small_blocks, monkeypatch):
    monkeypatch.setattr("tallymill.operators.joins.ROWS_PER_SLICE", 500)
    hub_edges = [(page, 5_000) for page in range(1_000, 1_400)] + [
        (5_000, page) for page in range(6_000, 6_600)
    ]
    assert_centrality_close_to_exact(spark, generate_mixed_graph(1) + hub_edges)


def test_dense_graph_is_processed_in_batches_without_dropping_edges(
    spark, small_blocks, monkeypatch
):
    batch_args = []
    original_run_batch = registers._one_wave
    monkeypatch.setattr(
        registers,
        "_one_wave",
        lambda *args: batch_args.append(args[-1]) or original_run_batch(*args),
    )
    edges = [
        (page, page - page % 60 + 60 + (page + step * step) % 60)
        for page in range(-60, 60)
        for step in range(60)
    ]
    assert_centrality_close_to_exact(spark, edges)
    assert max(batch_args) > 1


def test_paths_longer_than_iteration_limit_are_fully_counted(
    spark, small_blocks, monkeypatch
):
    monkeypatch.setattr(centrality, "NEAR_CLICKS", 4)
    hub_edges = [(page, 0 if page < 1_900 else 7) for page in range(1_000, 2_500)]
    assert_centrality_close_to_exact(spark, hub_edges + path(*range(14)) + path(20, 21))


def test_packed_registers_are_compatible_with_spark_hll_sketches(
    spark, small_blocks, monkeypatch
):
    original_dumps = CloudPickleSerializer.dumps
    payloads = []
    monkeypatch.setattr(
        CloudPickleSerializer,
        "dumps",
        lambda self, obj: payloads.append(original_dumps(self, obj)) or payloads[-1],
    )
    edges_df = spark.range(1, 2_000).selectExpr("id AS src", "0L AS dst")
    with open_graph(edges_df) as graph:
        balls_df = registers.compute_packed_balls(edges_df, graph, 1)[0].filter(
            "page = 0"
        )
    sketches_df = registers.to_hll_sketches(balls_df).crossJoin(
        spark.range(2_000).selectExpr("hll_sketch_agg(id, 9) AS own")
    )
    estimates_df = sketches_df.selectExpr(
        "hll_sketch_estimate(sketch)", "hll_sketch_estimate(hll_union(sketch, own))"
    )
    packed_estimate, union_estimate = estimates_df.first()
    assert (
        packed_estimate
        == union_estimate
        == pytest.approx(balls_df.first()["size"], rel=0.02)
    )
    disable_package_import = "import pickle, sys; sys.modules['tallymill'] = None; "
    unpickle_script = (
        disable_package_import
        + "list(map(pickle.loads, pickle.load(sys.stdin.buffer)))"
    )
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=pickle.dumps(payloads),
        check=True,
    )
