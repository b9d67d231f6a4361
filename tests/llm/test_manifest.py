"""Tests for the Merkle manifest against a pure-Python reference implementation."""

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from coppice.llm.frames import read_table
from coppice.llm.manifest import (
    LEAF_FIELDS,
    MerkleTreeConfig,
    audit_copy,
    build_manifest,
    leaf_digest,
    proof_digest,
    verify_proofs,
)
from tests.llm.corpus import documents, records, add_conflicting_columns


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row: dict) -> str:
    return sha256(
        *(
            "-" if row[name] is None else f"{len(str(row[name]).encode())}:{row[name]}"
            for name in LEAF_FIELDS
        )
    )


def tree(nodes: list[str], fanout: int) -> tuple[str, list[list]]:
    """Return the Merkle root and each leaf's inclusion proof (its left and right siblings at every level)."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for proof, (group_idx, offset) in zip(
            proofs, (divmod(position, fanout) for position in positions)
        ):
            proof.append(
                (
                    "".join(groups[group_idx][:offset]),
                    "".join(groups[group_idx][offset + 1 :]),
                )
            )
        nodes, positions = [sha256(*group) for group in groups], [
            position // fanout for position in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows: list[dict], fanout: int = 16) -> list[dict]:
    sources = sorted(
        {row["source"] for row in rows},
        key=lambda name: (name is not None, (name or "").encode()),
    )
    rows = sorted(
        rows,
        key=lambda row: (
            row["doc_id"] is not None,
            row["doc_id"] or 0,
            compute_leaf_hash(row),
        ),
    )
    rows_by_source = [
        [row for row in rows if row["source"] == source] for source in sources
    ]
    subtrees = [
        tree([compute_leaf_hash(row) for row in source_rows], fanout)
        for source_rows in rows_by_source
    ]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], fanout)
    return [
        row
        | {
            "leaf": compute_leaf_hash(row),
            "subroot": subroot,
            "root": root,
            "proof": tuple(proof + subroot_proof),
        }
        for source_rows, (subroot, proofs), subroot_proof in zip(
            rows_by_source, subtrees, subroot_proofs
        )
        for row, proof in zip(source_rows, proofs)
    ]


def assert_matches_reference(
    docs, config: MerkleTreeConfig = MerkleTreeConfig()
) -> None:
    manifest = build_manifest(docs, config).withColumn("digest", proof_digest())
    actual = [
        row | {"proof": tuple(tuple(step.values()) for step in row["proof"])}
        for row in records(manifest)
    ]
    expected = reference_manifest(records(docs.select(*LEAF_FIELDS)), config.fanout)
    expected = [
        row | {"digest": sha256(*(side for step in row["proof"] for side in step))}
        for row in expected
    ]
    actual_counts, expected_counts = (
        Counter(tuple(row[name] for name in manifest.columns) for row in rows)
        for rows in (actual, expected)
    )
    assert actual_counts == expected_counts


def test_manifest_handles_edge_case_rows_and_conflicting_columns(spark, corpus):
    internal_columns = {
        name: lit(1)
        for name in ("leaf", "node", "entry", "tree", "root", "proof", "note")
    }
    assert_matches_reference(
        add_conflicting_columns(read_table(spark, corpus, "documents")).withColumns(
            internal_columns
        )
    )


def test_manifest_handles_source_sizes_at_fanout_boundaries(spark):
    sizes = {
        None: 1,
        "": 2,
        "Z": 15,
        "a": 16,
        "é": 17,
        "￿": 256,
        "🌳": 257,
        "hot": 4097,
    }
    sources = [name for name, size in sizes.items() for _ in range(size)]
    assert_matches_reference(
        documents(spark, ["same text"] * len(sources), source=sources).repartition(7)
    )


@pytest.mark.parametrize("shape", [MerkleTreeConfig(2, 3), MerkleTreeConfig(4, 1)])
def test_blocks_merge_recursively_within_and_across_sources(spark, shape):
    sources = ["hot"] * 65 + [f"s{i % 18}" for i in range(40)]
    assert_matches_reference(
        documents(
            spark, sources, source=sources, doc_id=[n % 50 - 9 for n in range(105)]
        ),
        shape,
    )


def test_single_leaf_is_root_and_empty_input_returns_no_rows(spark):
    (entry,) = records(
        verify_proofs(build_manifest(documents(spark, ["only"])), "leaf")
    )
    assert (
        entry["leaf"]
        == entry["subroot"]
        == entry["root"]
        == sha256("1:03:web2:en1:44:only")
    )
    assert entry["proof"] == [] and entry["verified"]
    assert build_manifest(documents(spark, [])).toArrow().shape == (0, 6)


def test_only_changed_documents_fail_verification(spark):
    docs = documents(spark, ["", None, "Kept", "Changed"] * 10)
    received = expr(
        "CASE doc_id WHEN 0 THEN NULL WHEN 1 THEN '' WHEN 3 THEN lower(text) ELSE text END"
    )
    audited = audit_copy(docs.withColumn("received", received), {"text": "received"})
    assert sorted(row["doc_id"] for row in records(audited) if not row["verified"]) == [
        0,
        1,
        3,
    ]
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop",
        audited._jdf.queryExecution().executedPlan().toString(),
    )

    # A recipient can verify a subset of documents using only their manifest entries. A document with no entry fails.
    delivered = documents(spark, ["Kept", "changed", "New"], doc_id=[2, 3, 99])
    checked = verify_proofs(
        delivered.join(audited.select("doc_id", "root", "proof"), "doc_id", "left"),
        leaf_digest(),
    )
    assert {row["doc_id"]: row["verified"] for row in records(checked)} == {
        2: True,
        3: False,
        99: False,
    }
