import random
from itertools import combinations

import numpy as np
import pytest

from tallymill.llm import partenum, queries
from tallymill.llm.arrays import splitmix64
from tallymill.llm.jaccard import drop_near_duplicates, jaccard_components
from tallymill.llm.shingles import ShingleSets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_equals_sql,
    collect_by_id,
    find_connected_components,
    apply_random_edits,
    make_documents_df,
    generate_text,
    read_table_records,
    words,
)


def brute_force_near_duplicates(
    texts: dict, n_words: int = 5, threshold_percent: int = 75
) -> dict:
    shingle_sets = {}
    for i, text in texts.items():
        tokens = [word.encode().lower() for word in words(text)]
        shingle_sets[i] = {
            tuple(tokens[start : start + n_words])
            for start in range(max(len(tokens) - n_words + 1, bool(tokens)))
        }

    def is_similar(a: set, b: set) -> bool:
        min_size, max_size = sorted((len(a), len(b)))
        return 0 < threshold_percent * max_size <= 100 * min_size and (
            100 + threshold_percent
        ) * len(a & b) >= threshold_percent * (min_size + max_size)

    components = find_connected_components(
        shingle_sets,
        (
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if is_similar(shingle_sets[a], shingle_sets[b])
        ),
    )
    return {i: (len(shingle_sets[i]), components[i]) for i in shingle_sets}


def collect_results(df) -> dict:
    return {
        i: (row.n_shingles, row.component_id) for i, row in collect_by_id(df).items()
    }


@pytest.mark.parametrize("percent", [30, 75, 90, 100])
def test_sets_at_threshold_share_a_signature_after_pruning_spares(percent):
    rng = np.random.default_rng(percent)
    for union_size in [*range(1, 150), *rng.integers(150, 3000, 40)]:
        elements = splitmix64(rng.integers(0, 1 << 62, union_size))
        n_different = union_size * (100 - percent) // 100
        n_left_only = rng.integers(0, n_different + 1)
        left = elements[: union_size - (n_different - n_left_only)]
        right = elements[n_left_only:]
        signatures = partenum.compute_signatures(
            ShingleSets(np.r_[left, right], np.array([len(left), len(right)])), percent
        ).to_pandas()
        # Worst case: shared signatures rank last, so they are pruned first.
        signatures["shared"] = signatures.duplicated("signature", keep=False)
        signatures = signatures.sort_values(["shared", "signature"], ascending=False)
        retained = signatures[
            signatures.groupby(["row", "band"]).cumcount() >= signatures["spare"]
        ]
        assert retained.duplicated("signature").any()


def test_components_match_brute_force_on_duplicates_chains_and_boilerplate(
    spark, tiny_slices, monkeypatch
):
    monkeypatch.setattr("tallymill.llm.jaccard.BLOCK_SHINGLES", 2_000)
    base_text = generate_text(1, 150)
    boilerplate = generate_text(2, 60)
    chain_words = words(generate_text(3, 700))
    texts = [
        base_text,
        base_text.upper(),
        *(apply_random_edits(base_text, seed, 1 + seed % 8) for seed in range(120)),
    ]
    texts += [
        f"{boilerplate} {generate_text(seed, 1 + seed % 30)}"
        for seed in range(100, 190)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 600, 12)]
    texts += [
        apply_random_edits(generate_text(seed // 3, 6 + seed // 3), seed, seed % 3)
        for seed in range(600, 750)
    ]
    texts += [
        *texts[40:60],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB",
        "b a",
        "É",
        "é",
        generate_text(9, 60_000),
        generate_text(9, 50_000),
    ]
    random.Random(0).shuffle(texts)
    expected = brute_force_near_duplicates(dict(enumerate(texts)))
    assert (
        50
        < len({component_id for _, component_id in expected.values()})
        < len(texts) / 2
    )
    assert (
        collect_results(jaccard_components(make_documents_df(spark, texts))) == expected
    )


def test_custom_shingle_size_and_inclusive_threshold(spark):
    rng = random.Random(5)
    texts = [
        " ".join(map(str, rng.sample(range(40), rng.randint(1, 9)))) for _ in range(200)
    ] + ["a b c", "b c d"]
    actual = collect_results(
        jaccard_components(make_documents_df(spark, texts), n_words=1, percent=50)
    )
    assert actual == brute_force_near_duplicates(
        dict(enumerate(texts)), 1, 50
    ) and actual[201] == (3, 200)


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = generate_text(1, 80)
    docs = make_documents_df(
        spark,
        [text, text, apply_random_edits(text, 1, 1), text, None],
        [4, 4, 9, None, 2],
        size="abcde",
        page="vwxyz",
    )
    assert sorted(row["size"] for row in drop_near_duplicates(docs).collect()) == [
        "a",
        "b",
        "d",
        "e",
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(make_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_records(data_dir, "documents")
    }
    result_df = queries.shingle_duplicates(spark, data_dir)
    assert collect_results(result_df) == brute_force_near_duplicates(texts)
    assert_equals_sql(result_df, queries.SHINGLE_DUPLICATES_SQL, data_dir)
