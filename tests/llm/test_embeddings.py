import numpy as np
import pytest

from tallymill.llm import cells, queries
from tallymill.llm.embeddings import Quantised, embedding_near_duplicates
from tests.llm.corpora import (
    assert_equals_sql,
    collect_by_id,
    find_connected_components,
    read_table_records,
)

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_near_duplicates(rows) -> dict:
    ids, vectors, labels = (np.array(column) for column in zip(*rows))
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= 0.98) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    components = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return {
        i: (n, components[i], components[i] == i)
        for i, n in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    }


def collect_results(df) -> dict:
    return {
        i: (row.n_links, row.component_id, row.kept)
        for i, row in collect_by_id(df, "vec_id").items()
    }


@pytest.mark.parametrize("size", [2, 64, 1500])
def test_int8_bound_is_tight_upper_bound_on_cosine_similarity(size):
    vectors = np.random.default_rng(size).standard_t(3, (200, size))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    slack = (
        Quantised.of(vectors).upper_bounds(slice(None), slice(None))
        - unit_vectors @ unit_vectors.T
    )
    assert slack.min() >= 0 and np.median(slack) < 0.1


def test_tiled_search_matches_brute_force_near_threshold(spark, tiny_slices):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 16))
    vectors = [
        centres[i % 6] * rng.uniform(0.1, 9) * (1 + rng.normal(size=16) * 0.17)
        for i in range(240)
    ]
    vectors += [vectors[7]] * 30 + [
        np.r_[np.cos(i * 0.19), np.sin(i * 0.19), np.zeros(14)] for i in range(25)
    ]
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (ids[i], vector.tolist(), int(i < 240 and i % 5 == 0))
        for i, vector in enumerate(vectors)
    ]
    expected = brute_force_near_duplicates(rows)
    assert 10 < len({component_id for _, component_id, _ in expected.values()}) < 200
    assert (
        collect_results(
            embedding_near_duplicates(
                spark.createDataFrame(rows, SCHEMA), block_rows=50
            )
        )
        == expected
    )


@pytest.mark.parametrize("threshold", [0.5, 0.98, 0.999])
def test_similar_vectors_share_a_primary_cell_for_arbitrary_pivots(threshold):
    unit_vectors, pivots = np.split(
        cells.l2_normalise(np.random.default_rng(2).normal(size=(1_540, 3))), [1_500]
    )
    primary_cells, probe_mask = cells.assign_cells(
        unit_vectors, np.vstack([pivots, pivots[:3]]), threshold
    )
    is_candidate = (
        (primary_cells[:, None] == primary_cells)
        | probe_mask[:, primary_cells]
        | probe_mask[:, primary_cells].T
    )
    assert (
        is_candidate[unit_vectors @ unit_vectors.T >= threshold].all()
        and not is_candidate.all()
    )


def test_more_pivots_reduce_candidate_pair_fraction():
    probes, sample = np.split(
        cells.l2_normalise(np.random.default_rng(3).normal(size=(4_500, 64))), [500]
    )
    coarse_fraction, fine_fraction = (
        cells.assign_cells(probes, cells.choose_pivots(sample[:n], 0.98), 0.98)[
            1
        ].mean()
        for n in (100, 4_000)
    )
    assert 0 < fine_fraction < 0.02 < coarse_fraction < cells.MAX_VISITED_SHARE


def test_falls_back_to_single_cell_when_pruning_is_ineffective():
    noise = np.random.default_rng(4).normal(size=(200, 1_500))
    assert [
        len(cells.choose_pivots(cells.l2_normalise(v), 0.98))
        for v in (noise, noise + 100, noise[:1])
    ] == [1] * 3


def test_links_across_cells_are_found_and_counted_once(spark):
    rng = np.random.default_rng(5)
    vectors = np.vstack(
        [rng.normal(size=(1_000, 4)), 1 + rng.normal(size=(500, 4)) * 0.1]
    )
    rows = [
        (i, vector.tolist(), int(i % 50 == 0))
        for i, vector in enumerate(rng.permutation(vectors))
    ]
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    assignments = [
        row.cells
        for row in cells.with_cells(
            vectors_df.selectExpr("*", "label AS space"), 0.98, 25
        ).collect()
    ]
    assert (
        len({primary_cell for primary_cell, *_ in assignments}) > 10
        and max(map(len, assignments)) > 2
    )
    assert collect_results(
        embedding_near_duplicates(vectors_df, block_rows=100)
    ) == brute_force_near_duplicates(rows)


def test_empty_block_adds_no_links(spark):
    rows = [(i, [1.0, i / 1_000], 0) for i in range(8)]
    assert collect_results(
        embedding_near_duplicates(spark.createDataFrame(rows, SCHEMA), block_rows=1)
    ) == brute_force_near_duplicates(rows)


def test_invalid_vectors_have_no_links_and_conflicting_columns_are_replaced(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (i, vector, 1) for i, vector in enumerate(invalid_vectors + invalid_vectors)
    ]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    rows += [(30, [1e300, 0.0], 1), (31, [1e-300, 0.0], 1), (31, [1e-300, -0.0], 1)]
    vectors_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "'x' AS n_links", "'x' AS kept", "7 AS block"
    )
    result_df = embedding_near_duplicates(vectors_df)
    singletons = {i: (0, i, True) for i in (*range(12), 20, 21, 22, None)}
    assert collect_results(result_df) == singletons | {
        30: (2, 30, True),
        31: (2, 30, False),
    }
    assert [row.block for row in result_df.collect()] == [7] * len(rows)


def test_empty_input_returns_no_rows(spark):
    assert embedding_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_query_matches_brute_force(spark, data_dir):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_table_records(data_dir, "embeddings")
    ]
    result_df = queries.embedding_duplicates(spark, data_dir)
    assert collect_results(result_df) == brute_force_near_duplicates(rows)
    assert_equals_sql(result_df, queries.EMBEDDING_DUPLICATES_SQL, data_dir)
