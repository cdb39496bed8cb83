"""Merkle forests built with time-forward processing (Chiang et al., 1995; Arge, 2003).

Nodes are labelled ``(level, index)`` and visited in that order. Each node pops its children's digests from a priority
queue keyed by label, then pushes its own digest under its parent's label. A second pass, in reverse order, sends each
child the *suffix* of its proof: the steps from its parent up to the root.

The queue uses external memory. Trees are split into *tiers* of a few levels, each made up of subtrees of bounded size.
Messages between tiers are staged in tables and sorted by label in Spark, so a task's heap holds only the messages
within one subtree. All subtrees of a tier are processed in parallel, and a trillion leaves need four tiers.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from heapq import heappop, heappush
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from ampatlas.llm import blocks
from ampatlas.storage.scratch import stage

# Each proof step holds the concatenated digests of the siblings before the node, and of those after it.
PROOF_SCHEMA = "array<struct<before: string, after: string>>"
_PROOF_STEP_TYPE = pa.struct({"before": pa.string(), "after": pa.string()})

# ``index`` is the node's zero-based position among the ``width`` nodes on its level of the ``tree``.
NODE_COLUMNS = ("tree", "width", "index", "digest")
_NODE_SCHEMA = "tree bigint, width bigint, index bigint, digest string"

Label = tuple[int, int]


def _iter_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per subtree. The batches must be sorted by ``tree`` and ``subtree``."""

    def split_by_subtree(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[list[int], pa.RecordBatch]]:
        keys = np.column_stack([batch["tree"], batch["subtree"]])
        starts = np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(axis=1))
        return (
            (keys[start].tolist(), batch[start:end])
            for start, end in pairwise([*starts, len(batch)])
        )

    for _, slices in groupby(
        chain.from_iterable(map(split_by_subtree, batches)), key=lambda run: run[0]
    ):
        yield pa.Table.from_batches(rows for _, rows in slices)


@dataclass(frozen=True)
class TreeReducer:
    """Computes Merkle tree digests and proofs, ``levels`` levels at a time.

    Each parent has ``fan_out`` consecutive children, or fewer at the end of a level.
    """

    fan_out: int
    levels: int

    @property
    def span(self) -> int:
        """The maximum number of leaves in a subtree."""
        return self.fan_out**self.levels

    def _forward(
        self, digests: list[str], width: int
    ) -> tuple[str, list[tuple[Label, list[str]]]]:
        """Return a subtree's root digest and its internal nodes in label order, each with its child digests."""
        root_level = next(
            (level for level in range(self.levels) if self.fan_out**level >= width),
            self.levels,
        )
        queue = [
            ((1, index // self.fan_out), index, digest)
            for index, digest in enumerate(digests)
        ]
        internal_nodes = []
        while (label := queue[0][0])[0] <= root_level:
            children, (level, index) = [], label
            while queue and queue[0][0] == label:
                children.append(heappop(queue)[2])
            digest = sha256("".join(children).encode()).hexdigest()
            heappush(queue, ((level + 1, index // self.fan_out), index, digest))
            internal_nodes.append((label, children))
        return queue[0][2], internal_nodes

    def _backward(
        self,
        internal_nodes: list[tuple[Label, list[str]]],
        suffix: list[tuple[str, str]],
    ) -> pa.Array:
        """Return a subtree's leaf proofs in reverse order. Queue entries hold negated labels and proof step indices."""
        steps = list(suffix)
        queue = [(None, tuple(range(len(suffix))))]
        for (level, index), children in reversed(internal_nodes):
            _, parent_steps = heappop(queue)
            for position in range(len(children)):
                heappush(
                    queue,
                    (
                        (1 - level, -(index * self.fan_out + position)),
                        (len(steps), *parent_steps),
                    ),
                )
                steps.append(
                    ("".join(children[:position]), "".join(children[position + 1 :]))
                )
        proofs = np.array([proof for _, proof in sorted(queue)], np.int64)
        return blocks.to_list_array(
            pa.array(steps, _PROOF_STEP_TYPE).take(proofs.ravel()),
            np.full(len(proofs), proofs.shape[1]),
        )

    def _delivered(self, messages: DataFrame, ascending: bool) -> DataFrame:
        sort_columns = ["tree", "subtree", "index"]
        return messages.repartition("tree", "subtree").sortWithinPartitions(
            *sort_columns, ascending=ascending
        )

    def _addressed(self, nodes: DataFrame) -> DataFrame:
        return nodes.withColumn("subtree", expr(f"index div {self.span}"))

    def up(self, nodes: DataFrame) -> DataFrame:
        """Reduce a tier's lowest nodes to its subtree roots. A tree's root passes through unchanged."""

        def hash_subtrees(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in _iter_subtrees(batches):
                tree, width, subtree = (
                    rows[name][0].as_py() for name in ("tree", "width", "subtree")
                )
                digest, _ = self._forward(rows["digest"].to_pylist(), width)
                yield pa.record_batch(
                    [[tree], [-(-width // self.span)], [subtree], [digest]],
                    NODE_COLUMNS,
                )

        return self._delivered(
            self._addressed(nodes.select(*NODE_COLUMNS)), True
        ).mapInArrow(hash_subtrees, _NODE_SCHEMA)

    def down(self, nodes: DataFrame, subtree_roots: DataFrame) -> DataFrame:
        """Add ``proof`` and ``known`` to a tier's lowest nodes, given both columns for its ``subtree_roots``."""
        suffixes = subtree_roots.selectExpr(
            "tree",
            "index AS subtree",
            f"(index + 1) * {self.span} AS index",
            "proof",
            "known",
        )
        messages = self._addressed(nodes).unionByName(
            suffixes, allowMissingColumns=True
        )
        input_columns = nodes.columns

        def build_proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in _iter_subtrees(batches):
                root, leaves = rows[:1], rows[1:]
                _, internal_nodes = self._forward(
                    leaves["digest"].to_pylist()[::-1], leaves["width"][0].as_py()
                )
                proofs = self._backward(
                    internal_nodes,
                    [tuple(step.values()) for step in root["proof"][0].as_py()],
                )
                metadata = root["known"].take(np.zeros(len(leaves), np.int64))
                yield from leaves.select(input_columns).append_column(
                    "proof", proofs
                ).append_column("known", metadata).to_batches()

        return self._delivered(messages, False).mapInArrow(
            build_proofs, messages.select(*input_columns, "proof", "known").schema
        )


class MerkleForest:
    """Merkle trees over ``leaves``, a materialized table with ``NODE_COLUMNS`` and at most ``widest`` rows per tree."""

    def __init__(self, leaves: DataFrame, widest: int, reducer: TreeReducer):
        self._sweeps = reducer
        self._tiers = [stage(reducer.up(leaves))]
        while reducer.span ** len(self._tiers) < widest:
            self._tiers.append(stage(reducer.up(self._tiers[-1])))

    @property
    def roots(self) -> DataFrame:
        """The root ``digest`` of each ``tree``."""
        return self._tiers[-1].select("tree", "digest")

    def prove(self, leaves: DataFrame, roots: DataFrame) -> DataFrame:
        """Add an inclusion ``proof`` and the tree's metadata (``known``) to all leaves, which may have extra columns.

        ``roots`` provides both columns for each ``tree``. A root's proof is appended to the proofs of its leaves.
        """
        with_proofs = roots.withColumn("index", lit(0).cast("bigint"))
        for nodes in reversed([leaves, *self._tiers[:-1]]):
            with_proofs = self._sweeps.down(nodes, with_proofs)
        return with_proofs
