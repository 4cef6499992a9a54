"""Tests for Merkle manifests, using synthetic documents and simulated tampering."""

from collections import Counter
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tallymill.llm import merkle, queries
from tallymill.scratch import scratch_table
from tallymill.session import sql_settings
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, read_table_records

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_reference_tree(nodes: list[str], arity: int) -> tuple[str, list[list[tuple]]]:
    """Return the Merkle root and each leaf's inclusion proof (left and right sibling hashes per level)."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % arity
            proof.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + arity]),
                )
            )
        nodes = [
            digest(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        positions = [position // arity for position in positions]
    return nodes[0], proofs


def brute_force_proofs(documents: list[tuple], arity: int = 3) -> list[tuple]:
    """Return ``(source, doc_id, leaf, subroot, root, proof)`` for each input row, which must match ``SCHEMA``."""

    def sort_key(row: tuple) -> tuple:
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            leaf_of(row),
        )

    source_groups = [
        list(rows)
        for _, rows in groupby(sorted(documents, key=sort_key), key=lambda row: row[1])
    ]
    source_trees = [
        build_reference_tree(list(map(leaf_of, rows)), arity) for rows in source_groups
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in source_trees], arity
    )
    return [
        (row[1], row[0], leaf_of(row), subroot, root, (*proof, *subroot_proof))
        for rows, (subroot, proofs), subroot_proof in zip(
            source_groups, source_trees, subroot_proofs
        )
        for row, proof in zip(rows, proofs)
    ]


def entries(manifest) -> Counter:
    return Counter((*row[:-1], tuple(row.proof)) for row in manifest.collect())


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_incremental_builder_matches_reference_tree(arity):
    for n_leaves in range(1, 90):
        leaves, builder = [
            digest(str(i)) for i in range(n_leaves)
        ], merkle.MerkleTreeBuilder(arity)
        witnesses = list(map(builder.append, leaves))
        root = builder.finish()
        assert (
            root,
            [[builder.steps[i] for i in witness] for witness in witnesses],
        ) == build_reference_tree(leaves, arity)


def test_witness_is_extended_as_soon_as_siblings_are_complete():
    builder = merkle.MerkleTreeBuilder(3)
    first_witness = builder.append(digest("0"))
    lengths = []
    for i in range(1, 10):
        builder.append(digest(str(i)))
        lengths.append(len(first_witness))
    assert lengths == [0, 1, 1, 1, 1, 1, 1, 2, 2]


@pytest.mark.parametrize(("arity", "block_height"), [(3, 7), (3, 1), (2, 3)])
def test_manifest_matches_brute_force_across_block_sizes(
    spark, tiny_slices, arity, block_height
):
    source_sizes = {
        None: 10,
        "": 1,
        "a": 2,
        "B": 3,
        "é": 4,
        "\uffff": 9,
        "😀": 27,
        "hot": 82,
        "z": 8,
        "zz": 28,
    }
    documents = [
        (-7 * i, source, "en", i, generate_text(i, 3))
        for source, n in source_sizes.items()
        for i in range(n)
    ]
    documents += [
        (5, "odd", None, None, text)
        for text in [*EDGE_CASE_TEXTS, generate_text(1, 200_000)]
    ]
    documents += [
        (None, "odd", "en", 1, "x"),
        (None,) * 5,
        *documents[:3],
        *documents[:3],
    ]
    conflicting_columns = (
        f"1 AS {name}"
        for name in ("leaf", "root", "proof", "digest", "row", "position", "_slice")
    )
    docs = spark.createDataFrame(documents, SCHEMA).selectExpr(
        "*", *conflicting_columns
    )
    manifest = scratch_table(
        merkle.build_manifest(docs, arity=arity, block_height=block_height)
    )
    assert entries(manifest) == Counter(brute_force_proofs(documents, arity))
    assert manifest.filter(
        merkle.compute_root_from_proof(F.col("leaf"), F.col("proof")) != F.col("root")
    ).isEmpty()


def test_single_leaf_is_root_and_empty_input_returns_no_rows(spark):
    document = (1, "web", "fr", 3, "été")
    leaf = digest("1:13:web2:fr1:35:été")
    manifest = merkle.build_manifest(
        spark.createDataFrame([document], SCHEMA), keep=["lang"]
    )
    assert manifest.withColumn(
        "proof", merkle.proof_digest(F.col("proof"))
    ).collect() == [("web", 1, "fr", leaf, leaf, leaf, digest())]
    assert merkle.build_manifest(spark.createDataFrame([], SCHEMA)).collect() == []


def test_modified_rows_added_rows_and_forged_entries_fail_verification(spark):
    docs = spark.createDataFrame(
        [(i, f"s{i % 2}", "en", 1, f"text {i}") for i in range(8)], SCHEMA
    )
    manifest = scratch_table(merkle.build_manifest(docs))
    modified = (2, "s0", "en", 1, "text 2 ")
    added = (9, None, None, None, None)
    received_df = docs.filter("doc_id != 2").union(
        spark.createDataFrame([modified, added], SCHEMA)
    )
    forged_manifest = manifest.union(
        manifest.filter("doc_id = 2").withColumn("leaf", F.lit(leaf_of(modified)))
    )
    results = merkle.verify_documents(
        received_df.selectExpr("*", "7 AS _leaf"),
        forged_manifest,
        manifest.first().root,
    ).collect()
    assert sorted(row.doc_id for row in results if not row.verified) == [2, 9]
    assert [row["_leaf"] for row in results] == [7] * 9


def test_reports_deleted_and_modified_rows_as_missing_including_duplicates(spark):
    unchanged, deleted, modified, duplicated, all_null = (
        *((i, "web", "en", 1, f"text {i}") for i in range(4)),
        (None,) * 5,
    )
    docs = spark.createDataFrame(
        [unchanged, deleted, modified, all_null, *[duplicated] * 3], SCHEMA
    )
    manifest = scratch_table(merkle.build_manifest(docs))
    received_df = spark.createDataFrame(
        [unchanged, unchanged, (*modified[:-1], ""), duplicated], SCHEMA
    ).selectExpr("*", "7 AS leaf")
    expected = {
        (row[1], row[0], leaf_of(row), n)
        for row, n in {deleted: 1, modified: 1, all_null: 1, duplicated: 2}.items()
    }
    assert set(merkle.missing_documents(received_df, manifest).collect()) == expected
    assert merkle.missing_documents(docs, manifest).isEmpty()
    assert (
        sum(
            row.n_missing
            for row in merkle.missing_documents(docs.limit(0), manifest).collect()
        )
        == 7
    )


def test_query_matches_brute_force(spark, data_dir):
    documents = [
        tuple(doc[name] for name in merkle.FIELDS)
        for doc in read_table_records(data_dir, "documents")
    ]
    assert entries(queries.dataset_manifest(spark, data_dir)) == Counter(
        brute_force_proofs(documents, 3)
    )


def test_skewed_source_of_duplicate_rows_is_spread_across_partitions(spark):
    docs = spark.range(0, 6_000, 1, 4).selectExpr("1L AS doc_id", "'hot' AS source")
    with sql_settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        manifest = merkle.build_manifest(docs, ["doc_id"], block_height=4)
        partition_sizes = [
            n for _, n in manifest.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 6_000 and max(partition_sizes) < 1_800
