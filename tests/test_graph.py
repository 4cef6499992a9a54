"""Compare the iterative graph algorithms with brute-force implementations in plain Python."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallymill.errors import OutputExistsError
from tallymill.graph import communities
from tallymill.graph.centrality import harmonic_centrality
from tallymill.graph.communities import link_communities
from tallymill.graph.components import link_components
from tallymill.graph.supporters import page_supporters
from tallymill.jobs import links as jobs
from tallymill.operators.links import explode_edges
from tallymill.sources.adjacency import read_adjacency
from tallymill.sources.dataset import read_table, table_path
from tests.compare import read_report_lines, collect_sorted_rows
from tests.datasets import build_edge_case_tables


class Graph:
    def __init__(self, edges):
        self.links = [(src, dst) for src, dst in edges if dst is not None]
        self.pages = sorted(
            {page for edge in edges for page in edge if page is not None}
        )
        self.targets = defaultdict(set)
        self.sources = defaultdict(set)
        for src, dst in self.links:
            self.targets[src].add(dst)
            self.sources[dst].add(src)


def compute_hop_distances(start, *adjacency_maps) -> dict:
    distances, queue = {start: 0}, [start]
    for page in queue:
        for neighbour in set().union(
            *(adjacency[page] for adjacency in adjacency_maps)
        ):
            if neighbour not in distances:
                distances[neighbour] = distances[page] + 1
                queue.append(neighbour)
    return distances


def path(*pages) -> list[tuple]:
    return list(zip(pages, pages[1:]))


def generate_mixed_graph(seed: int) -> list[tuple]:
    """Combine the edge-case links, a sparse random graph, a long path to a sink, a cycle with an exit and a long closed cycle."""
    rng = random.Random(seed)
    random_edges = [
        (rng.randrange(100, 160), rng.randrange(100, 160)) for _ in range(70)
    ]
    chain_pages = rng.sample(range(200, 300), 14)
    cycle_pages = rng.sample(range(300, 400), 11)
    cycle_with_exit = path(50, 51, 52, 50, cycle_pages[0])
    return (
        build_edge_case_tables()["page_links"]
        + random_edges
        + path(3, *chain_pages)
        + path(*cycle_pages, cycle_pages[0])
        + cycle_with_exit
        + [(100, 3)] * 4
    )


def build_ladder_graph(first_page: int, n_pages: int) -> list[tuple]:
    """Return the edges of a ladder graph, each directed from the lower to the higher page ID."""
    rails = [(page, page + 2) for page in range(first_page, first_page + n_pages - 2)]
    return rails + [
        (page, page + 1) for page in range(first_page, first_page + n_pages, 2)
    ]


def add_reverse_edges(edges: list[tuple]) -> list[tuple]:
    return edges + [(dst, src) for src, dst in edges]


CASES = ["tangle", "tangle with hubs", "generated"]
parametrize_with_contracted = pytest.mark.parametrize(
    "case", [*CASES, "contracted"], indirect=True
)


def test_bow_tie_report_when_highest_degree_page_is_outside_core(spark, text_file, out):
    crawl_path = text_file(
        "crawl",
        "1: 2",
        "2: 3",
        "3: 1 5",
        "4: 1 6 7",
        "6: 5",
        "8: 5",
        "9: 9 9 9 10",
        "10: 9 7",
        "x: 1",
    )
    assert jobs.link_bow_tie(spark, crawl_path, out).metrics == {
        "lines": 9,
        "skipped_lines": 1,
    }
    expected_regions = (
        ["1 3 core"] * 3
        + ["4 1 in", "5 1 out", "6 1 tube", "7 1 tendril", "8 1 tendril"]
        + ["9 2 other"] * 2
    )
    assert read_report_lines(out) == [
        f"{page} {fields}".replace(" ", "\t")
        for page, fields in enumerate(expected_regions, 1)
    ]
    with pytest.raises(OutputExistsError):
        jobs.link_bow_tie(spark, crawl_path, out)


def test_triangle_report(spark, text_file, out):
    jobs.link_triangles(
        spark, text_file("crawl", "1: 1 2 2 3 4", "2: 1 3", "4: 3 5", "6: 6"), out
    )
    expected = [
        f"1 3 2 {2 / 3}",
        "2 2 1 1.0",
        f"3 3 2 {2 / 3}",
        f"4 3 1 {1 / 3}",
        "5 1 0 0.0",
        "6 0 0 0.0",
    ]
    assert read_report_lines(out) == [line.replace(" ", "\t") for line in expected]


def test_ring_of_cliques_yields_one_community_per_clique(spark, tiny_slices):
    clique_edges = [
        edge
        for first_page in range(0, 24, 6)
        for edge in combinations(range(first_page, first_page + 6), 2)
    ]
    edges_df = spark.createDataFrame(
        clique_edges + path(0, 6, 12, 18, 0) + [(30, 30), (31, None)],
        "src bigint, dst bigint",
    )
    expected = [(page, page - page % 6, 6) for page in range(24)] + [
        (30, 30, 1),
        (31, 31, 1),
    ]
    assert collect_sorted_rows(link_communities(edges_df)) == expected


def test_local_moving_prunes_edges_in_later_passes_and_reports_exact_modularity_gain(
    spark, monkeypatch
):
    rng = random.Random(1)
    original_offers = communities._offers
    active_edge_fractions = []
    local_edges = [
        (page, page - page % 12 + rng.randrange(12))
        for page in range(1200)
        for _ in range(4)
    ]
    long_range_edges = [(page, rng.randrange(1200)) for page in range(0, 1200, 2)]
    undirected_edges = {
        (min(edge), max(edge))
        for edge in local_edges + long_range_edges
        if edge[0] != edge[1]
    }
    degrees = Counter(page for edge in undirected_edges for page in edge)

    def spy_on_offers(*args):
        active_edge_fractions.append(
            (offers_df := original_offers(*args)).count() / degrees.total()
        )
        return offers_df

    def compute_modularity(community_by_page: dict) -> float:
        volumes = Counter(
            community_by_page[page] for edge in undirected_edges for page in edge
        )
        n_internal_edges = sum(
            community_by_page[a] == community_by_page[b] for a, b in undirected_edges
        )
        return n_internal_edges / len(undirected_edges) - sum(
            (volume / degrees.total()) ** 2 for volume in volumes.values()
        )

    monkeypatch.setattr(communities, "_offers", spy_on_offers)
    edges_df = spark.createDataFrame(
        [(*edge, 1) for edge in undirected_edges],
        "src bigint, dst bigint, weight bigint",
    )
    nodes_df = spark.createDataFrame(
        degrees.items(), "page bigint, degree bigint"
    ).selectExpr("*", "page AS community")
    assignments_df, gain = communities._run_local_moving(
        edges_df, nodes_df, degrees.total()
    )
    final_modularity = compute_modularity(
        dict(collect_sorted_rows(assignments_df.drop("degree")))
    )
    assert gain == pytest.approx(
        final_modularity - compute_modularity({page: page for page in degrees})
    )
    assert (
        final_modularity > 0.75
        and active_edge_fractions[0] == 1
        and active_edge_fractions[-1] < 0.1
    )


def test_communities_of_generated_crawl_are_connected_and_modular(spark, data_dir, out):
    crawl_path = table_path(data_dir, "link_lines")
    actual = collect_sorted_rows(jobs.link_communities(spark, crawl_path, out).table)
    graph = Graph(
        explode_edges(read_adjacency(spark, crawl_path), keep_linkless=True).collect()
    )
    community_by_page = {page: community_id for page, community_id, _ in actual}
    assert list(community_by_page) == graph.pages and len(
        read_report_lines(out)
    ) == len(actual)
    undirected_edges = {
        (min(edge), max(edge)) for edge in graph.links if edge[0] != edge[1]
    }
    intra_community_graph = Graph(
        [
            (a, b)
            for a, b in undirected_edges
            if community_by_page[a] == community_by_page[b]
        ]
    )
    for community_id, size in {row[1:] for row in actual}:
        members = compute_hop_distances(
            community_id, intra_community_graph.targets, intra_community_graph.sources
        )
        assert (min(members), len(members)) == (community_id, size)
    volumes = Counter(
        community_by_page[page] for edge in undirected_edges for page in edge
    )
    modularity = len(intra_community_graph.links) / len(undirected_edges) - sum(
        (volume / 2 / len(undirected_edges)) ** 2 for volume in volumes.values()
    )
    assert modularity > 0.2


def test_connected_components_of_long_chain(spark):
    chain_df = spark.range(1, 100_000).selectExpr("id AS src", "id + 1 AS dst")
    assert collect_sorted_rows(
        link_components(chain_df).groupBy("component", "component_size").count()
    ) == [(1, 100_000, 100_000)]


def test_page_supporters_ignores_duplicate_edges(spark):
    edges_df = spark.createDataFrame(path(1, 2, 3, 4), "src bigint, dst bigint")
    duplicated_df = edges_df.withColumn("copy", F.explode(F.lit([1, 2, 3]))).drop(
        "copy"
    )
    assert collect_sorted_rows(page_supporters(duplicated_df)) == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 3),
    ]


def test_harmonic_centrality_is_close_to_exact_values(spark, data_dir):
    edges_df = read_table(spark, data_dir, "page_links")
    graph = Graph(edges_df.collect())
    actual = collect_sorted_rows(harmonic_centrality(edges_df))
    assert [page for page, _, _ in actual] == graph.pages
    for page, *estimates in actual[::9]:
        distances = [
            hops for hops in compute_hop_distances(page, graph.sources).values() if hops
        ]
        assert estimates == pytest.approx(
            [len(distances), sum(1 / hops for hops in distances)], rel=0.15
        )


def test_centrality_report(spark, text_file, out, tiny_slices):
    crawl_path = text_file(
        "crawl", "1: 1 2 2 3 4 5", "1: 2", "2: 3", "3: 6", "6: 2", "7:"
    )
    jobs.link_harmonic_centrality(spark, crawl_path, out)
    expected = [
        "1 0 0.0",
        "2 3 2.5",
        "3 3 2.5",
        "4 1 1.0",
        "5 1 1.0",
        "6 3 2.0",
        "7 0 0.0",
    ]
    assert read_report_lines(out) == [line.replace(" ", "\t") for line in expected]
