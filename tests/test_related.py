"""Compare co-citation results with a brute-force reference, using many high-degree sources that overlap irregularly."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallymill.operators import related
from tests.compare import collect_sorted_rows


def brute_force_related_pages(
    adjacency: np.ndarray, members: np.ndarray
) -> list[tuple]:
    cocitations = adjacency[:, members].T.astype(float) @ adjacency
    cocitations[np.arange(len(members)), members] = 0
    return sorted(
        (page, target, counts[target], position)
        for page, counts in zip(members, cocitations)
        for position, target in enumerate(np.argsort(-counts, kind="stable")[:5], 1)
        if counts[target]
    )


def collect_related_pages(
    spark, adjacency: np.ndarray, members: np.ndarray
) -> list[tuple]:
    edges = spark.createDataFrame(pa.table(list(np.nonzero(adjacency)), ["src", "dst"]))
    return collect_sorted_rows(
        related.related_pages(edges, spark.createDataFrame(pa.table({"page": members})))
    )


@pytest.mark.parametrize("ordinary_members", [0, 3])
def test_sums_counts_from_directory_and_ordinary_sources(
    spark, monkeypatch, ordinary_members
):
    monkeypatch.setattr(related, "ORDINARY_MEMBERS", ordinary_members)
    rng = np.random.default_rng(ordinary_members)
    adjacency = rng.random((40, 150)) < np.outer(rng.random(40), rng.random(150)) ** 2
    members = np.arange(0, 150, 3)
    assert collect_related_pages(
        spark, adjacency, members
    ) == brute_force_related_pages(adjacency, members)


def test_prunes_candidate_pairs_with_many_directories(spark, monkeypatch):
    rng = np.random.default_rng(0)
    candidate_counts = []
    original_scored = related._scored

    def spy_scored(candidates, signatures):
        candidate_counts.append(candidates.count())
        return original_scored(candidates, signatures)

    monkeypatch.setattr(related, "_scored", spy_scored)
    popularity = rng.permutation(40 / np.arange(50, 4050))
    adjacency = rng.random((300, 4000)) < popularity
    members = np.arange(0, 4000, 2)
    assert adjacency[:, members].sum(axis=1).min() > related.ORDINARY_MEMBERS
    assert collect_related_pages(
        spark, adjacency, members
    ) == brute_force_related_pages(adjacency, members)
    assert sum(candidate_counts) < 0.25 * adjacency[:, members].sum(
        axis=1
    ) @ adjacency.sum(axis=1)


def test_hub_member_signature_is_not_replicated_to_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(1)
    hub_pair_counts = []
    original_with_directories = related._with_directories

    def spy_with_directories(pairs, signatures):
        hub_pair_counts.append(pairs.filter("page = 0 AND n_shared > 0").count())
        return original_with_directories(pairs, signatures)

    monkeypatch.setattr(related, "_with_directories", spy_with_directories)
    monkeypatch.setattr(related, "ORDINARY_MEMBERS", 5)
    adjacency = rng.random((1500, 1000)) < 1 / np.arange(1, 1001)
    members = np.arange(0, 1000, 25)
    adjacency[:8] |= rng.random((8, 1000)) < 0.4
    assert collect_related_pages(
        spark, adjacency, members
    ) == brute_force_related_pages(adjacency, members)
    assert sum(hub_pair_counts) < 20


def test_pair_count_partition_size_is_bounded(spark, monkeypatch):
    max_partition_sizes = []
    original_best = related._best

    def spy_best(pairs, *args):
        max_partition_sizes.append(
            max(n for _, n in pairs.groupBy(F.spark_partition_id()).count().collect())
        )
        return original_best(pairs, *args)

    monkeypatch.setattr(related, "_best", spy_best)
    monkeypatch.setattr(related, "TASK_ROWS", 2_000, raising=False)
    adjacency = np.random.default_rng(2).random((100, 2000)) < 0.02
    members = np.arange(0, 2000, 4)
    assert collect_related_pages(
        spark, adjacency, members
    ) == brute_force_related_pages(adjacency, members)
    assert max(max_partition_sizes) < 2_500
