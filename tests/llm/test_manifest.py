"""Test the manifest against reference Merkle trees built level by level in memory."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from ampatlas.llm.manifest import FIELDS, Manifest, root_from_proof, proof_digest
from tests.helpers import assert_same_rows, by_key, make_df, rows_of
from tests.llm.made_up import DOCUMENT_SCHEMA, edge_case_rows


def sha256_hex(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def reference_leaf_hash(row: dict) -> str:
    return sha256_hex(
        *(
            "-" if v is None else f"{len(str(v).encode())}:{v}"
            for v in map(row.get, FIELDS)
        )
    )


def reference_merkle_tree(
    leaves: list[str], fan_out: int
) -> tuple[str, list[list[dict]]]:
    level, positions, proofs = leaves, range(len(leaves)), [[] for _ in leaves]
    while len(level) > 1:
        for proof, pos in zip(proofs, positions, strict=True):
            start = pos - pos % fan_out
            proof.append(
                {
                    "before": "".join(level[start:pos]),
                    "after": "".join(level[pos + 1 : start + fan_out]),
                }
            )
        level = [
            sha256_hex(*level[pos : pos + fan_out])
            for pos in range(0, len(level), fan_out)
        ]
        positions = [pos // fan_out for pos in positions]
    return level[0], proofs


def reference_manifest(rows: list[dict], fan_out: int = 2) -> list[dict]:
    partitions = defaultdict(list)
    for row in rows:
        partitions[row.get("lang")].append(
            (row["doc_id"] is not None, row["doc_id"], reference_leaf_hash(row))
        )
    names = sorted(
        partitions, key=lambda name: (name is not None, (name or "").encode())
    )
    trees = [
        reference_merkle_tree([leaf for *_, leaf in sorted(partitions[name])], fan_out)
        for name in names
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fan_out
    )
    return [
        {
            "doc_id": doc_id,
            "part": name,
            "leaf": leaf,
            "subroot": subroot,
            "root": root,
            "proof": proof + subroot_proof,
        }
        for name, (subroot, proofs), subroot_proof in zip(
            names, trees, subroot_proofs, strict=True
        )
        for (_, doc_id, leaf), proof in zip(
            sorted(partitions[name]), proofs, strict=True
        )
    ]


def make_uneven_partitions() -> list[dict]:
    sizes = {"": 1, "a": 2, "B": 3, "é": 16, "Ａ": 17, "😀": 64, "z": 130}
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    return [
        {"doc_id": n * 89 % 233 - 50, "text": f"text {n}", "lang": lang}
        for n, lang in enumerate(langs)
    ]


@pytest.mark.parametrize("fan_out, subtree_nodes", [(2, 4), (3, 9), (2, 1024)])
def test_proofs_do_not_depend_on_subtree_size(shuffling, fan_out, subtree_nodes):
    rows = edge_case_rows() + make_uneven_partitions()
    conflicting_cols = dict.fromkeys(
        ["digest", "part", "tree", "index", "rank", "leaf", "proof"], lit("mine")
    )
    docs = make_df(shuffling, DOCUMENT_SCHEMA, rows).withColumns(conflicting_cols)
    manifest = Manifest(docs, fan_out=fan_out, subtree_nodes=subtree_nodes)
    expected = reference_manifest(rows, fan_out)
    proofs = manifest.proofs().withColumns(
        {"folded": root_from_proof("leaf"), "siblings": proof_digest()}
    )
    for row in expected:
        row |= {
            "folded": row["root"],
            "siblings": sha256_hex(
                *(step["before"] + step["after"] for step in row["proof"])
            ),
        }
    assert_same_rows(proofs, expected)
    assert manifest.root == expected[0]["root"]


def test_subtree_can_span_multiple_arrow_batches(spark):
    session = spark.newSession()
    rows = make_uneven_partitions()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    assert_same_rows(
        Manifest(make_df(session, DOCUMENT_SCHEMA, rows), subtree_nodes=32).proofs(),
        reference_manifest(rows),
    )


def test_audit_detects_changed_and_missing_rows(spark):
    rows = [
        {"doc_id": n, "text": "ab", "source": "c", "lang": "x"}
        for n in (1, 2, 3, 4, 5, None)
    ]
    rows.append(rows[4] | {"text": "other"})
    modified_rows = [
        rows[0],
        rows[1] | {"text": "a", "source": "bc"},
        rows[2] | {"lang": None},
        *rows[4:],
        rows[0],
    ]
    audited = by_key(
        Manifest(make_df(spark, DOCUMENT_SCHEMA, rows)).audit(
            make_df(spark, DOCUMENT_SCHEMA, modified_rows)
        ),
        "leaf",
    )
    results = [audited[reference_leaf_hash(row)] for row in rows]
    assert [row["verified"] for row in results] == [
        True,
        False,
        False,
        False,
        True,
        True,
        True,
    ]
    assert [row["folded_root"] is None for row in results] == [
        False,
        False,
        False,
        True,
        False,
        False,
        False,
    ]


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark):
    row = {"doc_id": 7, "text": ""}
    single_row_df = make_df(spark, DOCUMENT_SCHEMA, [row])
    (result,) = rows_of(Manifest(single_row_df).audit(single_row_df))
    assert (result["root"], result["subroot"], result["proof"], result["verified"]) == (
        *[reference_leaf_hash(row)] * 2,
        [],
        True,
    )
    empty_manifest = Manifest(single_row_df.limit(0))
    assert (
        empty_manifest.root is None
        and rows_of(empty_manifest.audit(single_row_df)) == []
    )
