"""A Merkle manifest: a root digest that identifies a dataset, and a short inclusion proof for each row.

Each partition of the dataset, by default a language, has its own tree, so it can be shipped and verified separately.
The roots of these trees, the *subroots*, are the leaves of a top-level tree, whose root is the dataset digest.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    expr,
    lit,
    octet_length,
    sha2,
    transform,
)

from ampatlas.llm.hash_trees import PROOF_SCHEMA, MerkleForest, TreeReducer
from ampatlas.operators.joins import lookup_join, total_bytes_sql
from ampatlas.operators.ranking import rank_rows
from ampatlas.operators.summaries import aggregate
from ampatlas.storage.scratch import stage, stage_observed

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Maximum number of nodes from one tree level that a task holds at a time.
SUBTREE_NODES = 1024


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of a row, encoding each field as ``<byte length>:<string value>``, or ``-`` if null."""
    values = (col(name).cast("string") for name in fields)
    length_prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256)


def root_from_proof(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """Recompute the Merkle root from a leaf and the sibling hashes in its proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def proof_digest(proof: Column | str = "proof") -> Column:
    """Return the SHA-256 of all sibling hashes in a proof, concatenated bottom-up and left to right."""
    return sha2(
        array_join(
            transform(proof, lambda step: concat(step["before"], step["after"])), ""
        ),
        256,
    )


def _index_leaves(leaves: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the leaves indexed within their partition's tree, the tree count, and the largest tree's leaf count.

    A tree's ID is the global rank of its first leaf, so the IDs also order the trees.
    """
    partition_cols = ["has_part", "part"]
    ranked = stage(rank_rows(leaves, [*partition_cols, "doc_id", "digest"]))
    trees = aggregate(ranked, partition_cols, tree="min(rank)", width="count(*)")
    trees, metrics = stage_observed(
        trees, size=total_bytes_sql(trees), widest="coalesce(max(width), 0)"
    )
    nodes = lookup_join(
        ranked, trees, partition_cols, ["rank"], lookup_bytes=metrics["size"]
    ).selectExpr(
        "doc_id",
        "if(has_part, part, NULL) AS part",
        "tree",
        "width",
        "rank - tree AS index",
        "digest",
    )
    return nodes, metrics["rows"], metrics["widest"]


class Manifest:
    """Merkle trees over the rows of ``docs``, one for each value of the partition column ``part``.

    A leaf is the ``leaf_digest`` of a row's ``fields``, so null and empty texts hash differently, texts are never
    truncated, and other columns are ignored. Leaves are sorted by ``doc_id``, nulls first, and then by digest;
    duplicate rows each get a leaf. Partitions are sorted bytewise by string value, nulls first. On each level, groups
    of ``fan_out`` nodes (the last may be smaller) are hashed as concatenated hex strings until one node remains.
    An empty table has no root and no proofs. ``subtree_nodes`` affects only the execution plan.
    """

    def __init__(
        self,
        docs: DataFrame,
        fields: Sequence[str] = FIELDS,
        part: str = "lang",
        fan_out: int = 2,
        subtree_nodes: int = SUBTREE_NODES,
    ):
        if fan_out < 2:
            raise ValueError("a parent must be able to have two children")
        reducer = TreeReducer(
            fan_out, max(int(math.log2(subtree_nodes) / math.log2(fan_out)), 1)
        )
        partition_key = col(part)
        partition_cols = partition_key.isNotNull().alias("has_part"), coalesce(
            partition_key.cast("string"), lit("")
        ).alias("part")
        self._digest = leaf_digest(fields).alias("digest")
        self._leaves, num_trees, max_width = _index_leaves(
            stage(docs.select("doc_id", *partition_cols, self._digest))
        )
        self._parts = MerkleForest(self._leaves, max_width, reducer)
        ranked_roots = rank_rows(self._parts.roots, ["tree"]).withColumnRenamed(
            "tree", "part_tree"
        )
        self._subroots = ranked_roots.selectExpr(
            "*", "0L AS tree", f"{num_trees}L AS width", "rank - 1 AS index"
        )
        self._whole = MerkleForest(self._subroots, num_trees, reducer)

    @property
    def root(self) -> str | None:
        """The digest of the whole dataset."""
        return self._whole.roots.selectExpr("max(digest)").first()[0]

    def proofs(self) -> DataFrame:
        """Return each row's ``doc_id``, ``part``, ``leaf``, ``subroot``, ``root`` and leaf-to-root ``proof``."""
        return self._prove(self._leaves)

    def audit(self, docs: DataFrame) -> DataFrame:
        """Check ``proofs`` against a copy of the dataset, adding the recomputed ``folded_root`` and ``verified``.

        A row is ``verified`` if the copy contains it unchanged. Otherwise the root is recomputed from the copy's row
        with the same ID, taking the smallest leaf digest if there are several, and is null if there is none.
        """
        copy_leaves = stage(docs.select("doc_id", self._digest))
        copy_digests = (
            copy_leaves.select("digest").distinct().withColumn("intact", lit(True))
        )
        min_digest_by_id = aggregate(copy_leaves, ["doc_id"], namesake="min(digest)")
        leaves = lookup_join(
            self._leaves, copy_digests, ["digest"], ["index"], "left", math.inf
        )
        leaves = lookup_join(
            leaves,
            min_digest_by_id,
            ["doc_id"],
            ["index"],
            "left",
            math.inf,
            self._leaves,
        )
        leaves = leaves.selectExpr(
            *self._leaves.columns, "if(intact, digest, namesake) AS folded_root"
        )
        recomputed = self._prove(leaves, "folded_root").withColumn(
            "folded_root", root_from_proof("folded_root")
        )
        return recomputed.withColumn("verified", expr("folded_root <=> root"))

    def _prove(self, leaves: DataFrame, *passthrough_cols: str) -> DataFrame:
        root_proof = self._whole.roots.selectExpr(
            "tree", f"CAST(array() AS {PROOF_SCHEMA}) AS proof", "digest AS known"
        )
        subroot_proofs = self._whole.prove(self._subroots, root_proof)
        subroot_proofs = subroot_proofs.selectExpr(
            "part_tree AS tree", "proof", "(digest AS subroot, known AS root) AS known"
        )
        leaf_proofs = self._parts.prove(leaves, subroot_proofs)
        return leaf_proofs.selectExpr(
            "doc_id", "part", "digest AS leaf", "known.*", "proof", *passthrough_cols
        )
