"""Build a Merkle manifest of a corpus: one root hash for all documents and an inclusion proof for each.

The leaves of each source form a tree, and the per-source subroots form a top-level tree. Both are built incrementally.
Every open subtree holds the partial witnesses of its leaves, which are extended once its last sibling is complete.
Aligned blocks of leaves are processed in parallel, and their roots become the leaves of the next tier, so no single
task has to handle a large source or a large number of sources.

Digests are lowercase hexadecimal SHA-256. A parent's digest is the hash of its children's concatenated hex digests.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.columns import unique_column_name
from tallymill.operators.joins import salted_join
from tallymill.operators.ranking import with_position
from tallymill.scratch import save_and_measure, scratch_table

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# One proof step: the sibling digests before and after a node, each side concatenated into one string.
PROOF_STEP_TYPE = pa.struct([("before", pa.string()), ("after", pa.string())])
PROOF_SCHEMA = "array<struct<before: string, after: string>>"


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row. Each field is serialized as ``<byte length>:<text>``, or as ``-`` if it is null."""
    texts = (F.col(name).cast("string") for name in fields)
    serialized = (
        F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in texts
    )
    return F.sha2(F.concat(*serialized), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root hash from a leaf digest and its inclusion proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in a proof, ordered from leaf to root and from left to right."""
    return F.sha2(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""
        ),
        256,
    )


class _Subtree(NamedTuple):
    digest: str
    witnesses: list[list[int]]


class MerkleTreeBuilder:
    """Builds a Merkle tree from left to right, keeping only the open subtrees (fewer than ``arity`` per height).

    A witness is a list of indices into ``steps``, so a step common to all leaves of a subtree is stored only once.
    """

    def __init__(self, arity: int):
        self.arity = arity
        self.steps: list[tuple[str, str]] = []
        self._open: list[list[_Subtree]] = []

    def append(self, digest: str) -> list[int]:
        """Add a leaf and return its witness, which is extended in place as later appends complete sibling subtrees."""
        witness = []
        self._add(0, _Subtree(digest, [witness]))
        return witness

    def finish(self, min_height: int = 0) -> str:
        """Close all open subtrees and return the root digest. Parents may have fewer than ``arity`` children."""
        height = 0
        while (
            height < max(min_height, len(self._open) - 1) or len(self._open[height]) > 1
        ):
            if self._open[height]:
                self._close(height)
            height += 1
        return self._open[height][0].digest

    def _add(self, height: int, subtree: _Subtree) -> None:
        if height == len(self._open):
            self._open.append([])
        self._open[height].append(subtree)
        if len(self._open[height]) == self.arity:
            self._close(height)

    def _close(self, height: int) -> None:
        siblings, self._open[height] = self._open[height], []
        digests = [sibling.digest for sibling in siblings]
        witnesses = []
        for i, sibling in enumerate(siblings):
            for witness in sibling.witnesses:
                witness.append(len(self.steps))
            self.steps.append(("".join(digests[:i]), "".join(digests[i + 1 :])))
            witnesses += sibling.witnesses
        self._add(
            height + 1,
            _Subtree(sha256("".join(digests).encode()).hexdigest(), witnesses),
        )


@dataclass(frozen=True)
class _BlockShape:
    """The shape of the subtree built for one block: ``height`` levels of parents with ``arity`` children each."""

    arity: int
    height: int

    def append(
        self, block: pa.Table
    ) -> tuple[str, list[list[int]], list[tuple[str, str]]]:
        """Return the block's root, witnesses and proof steps. Only a single-block tree may be below ``height``."""
        builder = MerkleTreeBuilder(self.arity)
        witnesses = [builder.append(digest) for digest in block["digest"].to_pylist()]
        is_only_block = block["size"][0].as_py() == len(block)
        return (
            builder.finish(0 if is_only_block else self.height),
            witnesses,
            builder.steps,
        )


def _with_proofs(
    shape: _BlockShape,
    nodes: DataFrame,
    max_tree_size: int,
    add_root_proofs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add ``proof`` and ``tops`` to the ``(tree, index, size, digest)`` nodes of trees up to ``max_tree_size``.

    ``add_root_proofs`` adds the same columns to the tree roots: the rest of each proof and the roots along its path.
    The bottom-up pass keeps only the block roots. The top-down pass rebuilds each block and appends the proof of
    its root, so leaf proofs are never shuffled or persisted.
    """
    block_size = shape.arity**shape.height

    def compute_block_root(block: pa.Table) -> pa.Table:
        root, _, _ = shape.append(block.sort_by("index"))
        return block.select(["tree", "block", "size"])[:1].append_column(
            "digest", pa.array([root])
        )

    def add_block_proofs(block: pa.Table, root: pa.Table) -> pa.Table:
        block = block.sort_by("index")
        _, witnesses, steps = shape.append(block)
        root_steps = [
            (step["before"], step["after"]) for step in root["proof"][0].as_py()
        ]
        root_witness = list(range(len(steps), len(steps) + len(root_steps)))
        proofs = _materialize_proofs(
            (witness + root_witness for witness in witnesses), steps + root_steps
        )
        ancestor_roots = root["tops"].take(np.zeros(len(block), np.int64))
        return (
            block.drop_columns("block")
            .append_column("proof", proofs)
            .append_column("tops", ancestor_roots)
        )

    blocks = nodes.withColumn("block", F.expr(f"index div {block_size}"))
    grouped_digests = blocks.select("tree", "block", "index", "size", "digest").groupBy(
        "tree", "block"
    )
    roots = scratch_table(
        grouped_digests.applyInArrow(
            compute_block_root, "tree bigint, block bigint, size bigint, digest string"
        )
    )
    roots = roots.selectExpr(
        "tree",
        "block AS index",
        f"(size + {block_size - 1}) div {block_size} AS size",
        "digest",
    )
    root_proofs = (
        _with_proofs(shape, roots, -(-max_tree_size // block_size), add_root_proofs)
        if max_tree_size > block_size
        else add_root_proofs(roots)
    )
    root_proofs = root_proofs.selectExpr(
        "tree", "index AS block", "proof", "tops"
    ).groupBy("tree", "block")
    schema = f"{nodes.schema.toDDL()}, proof {PROOF_SCHEMA}, tops array<string>"
    return (
        blocks.groupBy("tree", "block")
        .cogroup(root_proofs)
        .applyInArrow(add_block_proofs, schema)
    )


def _materialize_proofs(
    witnesses: Iterable[list[int]], steps: list[tuple[str, str]]
) -> pa.ListArray:
    step_indices = pa.array(witnesses, pa.list_(pa.int32()))
    return pa.ListArray.from_arrays(
        step_indices.offsets, pa.array(steps, PROOF_STEP_TYPE).take(step_indices.values)
    )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    keep: Sequence[str] = (),
    arity: int = 3,
    block_height: int = 7,
) -> DataFrame:
    """Return ``(source, doc_id, *keep, leaf, subroot, root, proof)`` for every row. ``leaf`` hashes its ``fields``.

    Each source's leaves are sorted by ``doc_id``, nulls first, with ties broken by digest. Duplicate rows each get a
    leaf. At every level, consecutive groups of ``arity`` nodes get a parent, as does a smaller final group, until only
    the ``subroot`` remains. Subroots are combined into the ``root`` the same way, in byte order of source, nulls first.
    ``compute_root_from_proof`` recomputes the root from a leaf. Texts are hashed in full, and null differs from the
    empty string. Empty input returns no rows and therefore no root. Columns not in ``fields`` or ``keep`` are ignored.

    Each task processes ``arity ** block_height`` nodes at a time. ``block_height`` does not affect the result.
    """
    if arity < 2 or block_height < 1:
        raise ValueError("arity must be at least 2 and block_height at least 1")
    shape = _BlockShape(arity, block_height)
    # A struct makes the join key null-safe. The "turn" tiebreaker lets the sort spread duplicates across partitions.
    leaves = docs.select(
        F.struct("source").alias("origin"),
        F.struct("source", "doc_id", *keep).alias("row"),
        leaf_digest(fields).alias("digest"),
        F.monotonically_increasing_id().alias("turn"),
    )
    leaves = with_position(
        scratch_table(leaves), ["origin.source", "row.doc_id", "digest", "turn"]
    )
    trees = leaves.groupBy("origin").agg(
        F.min("position").alias("tree"), F.count("*").alias("size")
    )
    trees, metrics = save_and_measure(
        trees, scratch_table, n="count(*)", largest="coalesce(max(size), 0)"
    )

    def add_subroot_proofs(subroots: DataFrame) -> DataFrame:
        node_exprs = (
            "0L AS tree",
            "position - 1 AS index",
            f"{metrics['n']}L AS size",
            "digest",
            "tree AS subtree",
        )
        nodes = with_position(subroots, ["tree"]).selectExpr(*node_exprs)
        root_exprs = (
            f"CAST(array() AS {PROOF_SCHEMA}) AS proof",
            "array(digest) AS tops",
        )
        proofs = _with_proofs(
            shape, nodes, metrics["n"], lambda root: root.selectExpr("*", *root_exprs)
        )
        return proofs.selectExpr(
            "subtree AS tree",
            "0L AS index",
            "proof",
            "array_prepend(tops, digest) AS tops",
        )

    nodes = salted_join(leaves, trees, "origin", sizes=trees.select("origin", "size"))
    nodes = nodes.selectExpr(
        "tree", "position - tree AS index", "size", "digest", "row"
    )
    proofs = _with_proofs(shape, nodes, metrics["largest"], add_subroot_proofs)
    return proofs.selectExpr(
        "row.*", "digest AS leaf", "tops[0] AS subroot", "tops[1] AS root", "proof"
    )


def verify_documents(
    docs: DataFrame, manifest: DataFrame, root: str, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Add ``verified``: whether the manifest proves that a row with exactly these ``fields`` is included in ``root``.

    Only ``root`` has to be trusted. Modified or added rows fail verification, as do rows whose proof was tampered
    with. Duplicate rows get the same result, and an empty manifest verifies no rows. Other columns pass through.
    """
    join_key = unique_column_name("_leaf", docs)
    valid_entries = manifest.filter(
        compute_root_from_proof(F.col("leaf"), F.col("proof")) == root
    )
    verified_leaves = valid_entries.select(
        F.col("leaf").alias(join_key), F.lit(True).alias("verified")
    ).distinct()
    joined = salted_join(
        docs.drop("verified").withColumn(join_key, leaf_digest(fields)),
        verified_leaves,
        join_key,
        "left",
    )
    return joined.drop(join_key).withColumn("verified", F.isnotnull("verified"))


def missing_documents(
    docs: DataFrame, manifest: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return ``(source, doc_id, leaf, n_missing)`` for rows that occur more often in the manifest than in ``docs``.

    This finds both deleted and modified rows, whereas ``verify_documents`` cannot detect deletions. Duplicates are
    counted, so losing one copy is detected. Null fields are compared like any other value, an empty ``docs`` reports
    every row as missing, and other columns are ignored. The manifest is assumed complete; rebuild it to check that too.
    """
    expected = manifest.selectExpr("leaf", "struct(source, doc_id) AS row", "1 AS n")
    actual = docs.select(leaf_digest(fields).alias("leaf"), F.lit(-1).alias("n"))
    by_leaf = expected.unionByName(actual, allowMissingColumns=True).groupBy("leaf")
    count_diffs = by_leaf.agg(F.min("row").alias("row"), F.sum("n").alias("n_missing"))
    return count_diffs.filter("n_missing > 0").select("row.*", "leaf", "n_missing")
