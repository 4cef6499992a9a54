import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import queries, substrings
from tallymill.llm.fm_index import FMIndex, WaveletTree
from tallymill.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_equals_sql,
    collect_by_id,
    apply_random_edits,
    make_documents_df,
    generate_text,
    read_table_records,
    words,
)

SEQUENCE_STRATEGY = st.lists(st.integers(0, 4), min_size=1, max_size=14)
SEQUENCE_OWNER_PAIRS_STRATEGY = st.lists(
    st.tuples(SEQUENCE_STRATEGY, st.integers(0, 4)), min_size=1, max_size=7
)


def brute_force_deduplicate(texts: dict, window: int) -> dict:
    seen, results = set(), {}
    for i, text in sorted(texts.items()):
        tokens = words(text)
        ngrams = [
            " ".join(tokens[start : start + window])
            for start in range(len(tokens) - window + 1)
        ]
        removed_positions = {
            pos
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for pos in range(start, start + window)
        }
        results[i] = (
            len(tokens),
            len(removed_positions),
            " ".join(
                word for pos, word in enumerate(tokens) if pos not in removed_positions
            ),
        )
        seen.update(ngrams)
    return results


def flatten_sequences(sequence_owner_pairs: list) -> tuple:
    sequences, owners = zip(*sequence_owner_pairs)
    return (
        np.concatenate(sequences),
        np.array(list(map(len, sequences))),
        np.array(owners),
    )


@settings(deadline=None, database=None, max_examples=300)
@given(SEQUENCE_OWNER_PAIRS_STRATEGY, SEQUENCE_OWNER_PAIRS_STRATEGY)
def test_matching_statistics_match_brute_force(indexed_pairs, query_pairs):
    expected = []
    for query, query_owner in query_pairs:
        earlier_sequences = [
            bytes(sequence) for sequence, owner in indexed_pairs if owner < query_owner
        ]
        for start in range(len(query)):
            lengths = range(1, len(query) - start + 1)
            expected.append(
                sum(
                    any(
                        bytes(query[start : start + n]) in text
                        for text in earlier_sequences
                    )
                    for n in lengths
                )
            )
    assert (
        FMIndex(*flatten_sequences(indexed_pairs))
        .matching_statistics(*flatten_sequences(query_pairs))
        .tolist()
        == expected
    )


def test_wavelet_tree_size_is_within_one_bit_per_symbol_of_entropy():
    counts = 20_000 // np.arange(1, 2000)
    symbols = np.random.default_rng(0).permutation(
        np.repeat(np.arange(len(counts)), counts)
    )
    probabilities = counts / counts.sum()
    n_bits = sum(
        64 * (len(level.bits.words) - 1) for level in WaveletTree(symbols).levels
    )
    assert n_bits / len(symbols) < 1 - probabilities @ np.log2(probabilities)


@pytest.mark.parametrize(
    ("window", "shard_words"), [(50, 400_000), (50, 600), (7, 3_000), (1, 3_000)]
)
def test_deduplication_matches_brute_force(spark, tiny_slices, window, shard_words):
    rng = random.Random(window)
    base_text = generate_text(1, 400)
    passage = words(generate_text(2, 120))
    texts = [
        base_text,
        base_text,
        *(apply_random_edits(base_text, seed, seed % 9) for seed in range(25)),
    ]
    for seed in range(100, 150):
        start = rng.randrange(60)
        excerpt = "\n".join(passage[start : start + rng.choice([48, 49, 50, 51, 60])])
        texts.append(
            f"{generate_text(seed, seed % 7)} {excerpt}\t{generate_text(-seed, seed % 40)}"
        )
    texts += [
        "la " * 300,
        "la " * 49,
        "la di " * 200,
        "di la " * 90,
        (generate_text(7, 70) + " ") * 3,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        generate_text(8, 30_000),
        apply_random_edits(generate_text(8, 20_000), 1, 40),
    ]
    rng.shuffle(texts)
    rows = collect_by_id(
        remove_repeated_passages(make_documents_df(spark, texts), window, shard_words)
    )
    actual = {i: (row.n_words, row.n_removed, row.kept_text) for i, row in rows.items()}
    assert actual == brute_force_deduplicate(dict(enumerate(texts)), window)
    assert all(
        sum(end - start for start, end in row.removed) == row.n_removed
        for row in rows.values()
    )


def test_index_size_stays_bounded_for_highly_duplicated_passage(spark, monkeypatch):
    passage = generate_text(0, 55)
    shard_words = 50_000
    n_indexed_symbols = spark.sparkContext.accumulator(0)

    def build_instrumented_index(symbols, lengths, owners):
        n_indexed_symbols.add(len(symbols))
        return (
            FMIndex(symbols, lengths, owners) if len(symbols) <= shard_words else None
        )

    # The patched function is pickled by value, so it reaches the executors along with the code that calls it.
    monkeypatch.setattr(substrings, "FMIndex", build_instrumented_index)
    texts = [
        f"{generate_text(seed, 1 + seed % 30)} {passage} {generate_text(-seed, 1 + seed % 23)}"
        for seed in range(1, 12_001)
    ]
    rows = collect_by_id(
        remove_repeated_passages(
            make_documents_df(spark, texts), shard_words=shard_words
        )
    )
    actual = {i: (row.n_words, row.n_removed, row.kept_text) for i, row in rows.items()}
    assert actual == brute_force_deduplicate(dict(enumerate(texts)), 50)
    assert (
        50 * len(texts)
        < n_indexed_symbols.value
        < 6 * sum(row.n_words for row in rows.values())
    )


@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(1, 10)), min_size=1, max_size=60)
)
@settings(deadline=None, database=None)
def test_shards_respect_size_limit_and_split_only_oversized_anchors(segments):
    loads = [
        sum(n for segment_anchor, n in segments if segment_anchor == anchor)
        for anchor in range(10)
    ]
    table = pa.Table.from_pylist(
        [
            {"segment": {"anchor": a}, "n_words": n, "load": loads[a]}
            for a, n in segments
        ]
    )
    packed_shards = [shard.to_pylist() for shard in substrings._pack_shards(table, 20)]
    shards = [
        [(row["segment"]["anchor"], row["n_words"]) for row in shard]
        for shard in packed_shards
    ]
    assert (
        sorted(sum(shards, [])) == sorted(segments)
        and max(sum(n for _, n in shard) for shard in shards) <= 20
    )
    assert all(
        load > 20 or sum(anchor in dict(shard) for shard in shards) <= 1
        for anchor, load in enumerate(loads)
    )


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    text = generate_text(1, 60)
    texts = [
        text,
        text,
        text,
        f"one two {text} three",
        f"one two {text} three",
        "other",
    ]
    docs_df = make_documents_df(
        spark, texts, [None, 3, 3, 5, 5, 5], n_words="abcdef", segment="abcdef"
    )
    removed = {
        row.segment: row.removed for row in remove_repeated_passages(docs_df).collect()
    }
    assert removed == {
        "a": [],
        "b": [],
        "c": [],
        "d": [(2, 62)],
        "e": [(2, 62)],
        "f": [],
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, data_dir):
    expected = brute_force_deduplicate(
        {
            row["doc_id"]: row["text"]
            for row in read_table_records(data_dir, "documents")
        },
        50,
    )
    expected_digests = {
        i: (i, n_words, n_removed, sha256(text.encode()).hexdigest())
        for i, (n_words, n_removed, text) in expected.items()
    }
    result_df = queries.repeated_passages(spark, data_dir)
    assert collect_by_id(result_df) == expected_digests
    assert_equals_sql(result_df, queries.REPEATED_PASSAGES_SQL, data_dir)
