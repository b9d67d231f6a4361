"""Build a Merkle manifest of a dataset, with an inclusion proof per document, using only SQL expressions.

Each source has a tree over its documents, and a top-level tree combines the sources' *subroots* into the root. Nodes
are grouped into aligned blocks that span a few levels. A block stores each level as one string of hex digests, so a
parent is the hash of a fixed-width substring, and a node's siblings are the substrings on either side of it. Block
roots become the nodes of the next tier of blocks. Proofs are then propagated top-down between blocks and expanded to
the leaves only when the result is read, so they are never shuffled per document.

No step holds more than one block of a source, regardless of the size or number of sources.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
    transform,
)

from coppice.functions.values import as_column
from coppice.operators.ranks import with_position
from coppice.session import apply_runtime_settings, materialise

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DIGEST_HEX_LENGTH = 64
EMPTY_PROOF_SQL = "CAST(array() AS array<struct<before: string, after: string>>)"


@dataclass(frozen=True)
class MerkleTreeConfig:
    """Merkle tree settings: ``fanout`` children per parent. ``block_levels`` only sets the levels stored per row."""

    fanout: int = 16
    block_levels: int = 2

    def __post_init__(self) -> None:
        if self.fanout < 2 or self.block_levels < 1:
            raise ValueError(
                "a tree needs a fanout of at least 2, and a block at least one level"
            )

    @property
    def block_nodes(self) -> int:
        return self.fanout**self.block_levels


def leaf_digest(fields: Sequence[Column | str] = LEAF_FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""
    values = (as_column(field).cast("string") for field in fields)
    encoded = (
        coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
        for value in values
    )
    return sha2(concat(*encoded), 256)


def compute_root_from_proof(
    leaf: Column | str, proof: Column | str = "proof"
) -> Column:
    """Recompute the Merkle root from a leaf and the sibling hashes in its proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def proof_digest(proof: Column | str = "proof") -> Column:
    """Return the SHA-256 of a proof's sibling hashes, concatenated level by level from left to right."""
    return sha2(
        array_join(
            transform(proof, lambda step: concat(step["before"], step["after"])), ""
        ),
        256,
    )


def verify_proofs(entries: DataFrame, leaf: Column | str) -> DataFrame:
    """Add or replace ``folded_root``, recomputed from ``leaf`` and each entry's proof, and a ``verified`` flag.

    Entries with a null proof or root fail verification.
    """
    recomputed = entries.withColumn("folded_root", compute_root_from_proof(leaf))
    return recomputed.withColumn(
        "verified", expr("coalesce(folded_root = root, false)")
    )


def build_manifest(
    docs: DataFrame,
    config: MerkleTreeConfig = MerkleTreeConfig(),
    note: Column | None = None,
) -> DataFrame:
    """Return each document's ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root``, ``proof`` and optional ``note``.

    Leaves are sorted by id within each source, and subroots by source, nulls first. Each group of children is hashed,
    even a group of one, until one node remains, so a source with a single leaf has that leaf as its subroot. For each
    level up to the root, ``proof`` holds the siblings ``before`` and ``after`` the document's ancestor.

    Every row becomes a leaf, including duplicates, and ties on id are broken by digest. Null and empty fields hash
    differently, and a null source is treated as a separate source. Texts are hashed in full, regardless of length.
    Empty input returns no rows. All other columns are dropped, regardless of name.
    """
    apply_runtime_settings(docs.sparkSession)
    entry = struct("doc_id", *([] if note is None else [note.alias("note")]))
    leaves = materialise(
        docs.select(
            "source", "doc_id", leaf_digest().alias("node"), entry.alias("entry")
        )
    )
    ordered = with_position(leaves, ["source"], ["doc_id", "node"]).withColumn(
        "tree", struct("source")
    )
    source_tiers = _build_tiers(ordered, config)

    subroots = source_tiers[-1].selectExpr("tree AS entry", "top AS node")
    top_tiers = _build_tiers(
        with_position(subroots, [], ["entry"]).withColumn("tree", lit(0)), config
    )
    root = top_tiers[-1].selectExpr(
        "tree", "block", "top AS roots", f"{EMPTY_PROOF_SQL} AS proof"
    )
    sources = _propagate_proofs(top_tiers, root, config)
    roots = "struct(node AS subroot, roots AS root) AS roots"
    entries = _propagate_proofs(
        source_tiers,
        sources.selectExpr("entry AS tree", "0L AS block", roots, "proof"),
        config,
    )
    note_cols = [] if note is None else ["entry.note"]
    return entries.selectExpr(
        "entry.doc_id", "tree.source", "node AS leaf", "roots.*", "proof", *note_cols
    )


def audit_copy(
    docs: DataFrame,
    copy_columns: Mapping[str, str],
    config: MerkleTreeConfig = MerkleTreeConfig(),
) -> DataFrame:
    """Run :func:`build_manifest` and check a copy of each document against it with :func:`verify_proofs`.

    ``copy_columns`` maps a subset of the leaf fields to the columns of ``docs`` that hold the copy's values.
    """
    if unknown := copy_columns.keys() - set(LEAF_FIELDS):
        raise ValueError(f"a leaf has no field {', '.join(sorted(unknown))}")
    copied_leaf = leaf_digest([copy_columns.get(field, field) for field in LEAF_FIELDS])
    return verify_proofs(build_manifest(docs, config, copied_leaf), "note").drop("note")


def _build_tiers(ordered: DataFrame, config: MerkleTreeConfig) -> list[DataFrame]:
    """Build tiers of blocks bottom-up from the ordered nodes until each tree is reduced to a single block."""
    nodes = ordered.selectExpr(
        "tree", "position - 1 AS place", "group_size AS width", "node", "entry"
    )
    tiers = [materialise(_build_blocks(nodes, config))]
    max_width = tiers[0].agg(F.max("width")).first()[0] or 0
    while max_width > config.block_nodes ** len(tiers):
        width = f"(width + {config.block_nodes - 1}) div {config.block_nodes} AS width"
        roots = tiers[-1].selectExpr(
            "tree", "block AS place", width, "top AS node", "block AS entry"
        )
        tiers.append(materialise(_build_blocks(roots, config)))
    return tiers


def _build_blocks(nodes: DataFrame, config: MerkleTreeConfig) -> DataFrame:
    """Group nodes into blocks, each with its ``entries``, one digest string per level and its root ``top``.

    ``width`` is the node count of the whole tree at the block's lowest level. Levels are stored as binary so that
    ``substring`` can use byte offsets instead of scanning characters.
    """
    per_block = nodes.groupBy(
        "tree", "width", expr(f"place div {config.block_nodes} AS block")
    )
    blocks = per_block.agg(
        expr("sort_array(collect_list(struct(place, node, entry))) AS nodes")
    ).selectExpr(
        "tree",
        "width",
        "block",
        "nodes.entry AS entries",
        "binary(array_join(nodes.node, '')) AS level0",
    )
    stride = config.fanout * DIGEST_HEX_LENGTH
    for depth in range(config.block_levels):
        level = f"level{depth}"
        parents = f"transform(sequence(1, length({level}), {stride}), at -> sha2(substring({level}, at, {stride}), 256))"
        next_level = f"if(width > {config.fanout**depth}, binary(array_join({parents}, '')), {level})"
        blocks = blocks.withColumn(f"level{depth + 1}", expr(next_level))
    top_level = f"level{config.block_levels}"
    return blocks.withColumn("top", col(top_level).cast("string")).drop(top_level)


def _siblings_sql(depth: int, config: MerkleTreeConfig) -> str:
    """Return SQL for one level's proof step for the node at ``place``, empty if the tree ends below that level."""
    ancestor = f"int(place div {config.fanout**depth})"
    n_left = f"({ancestor} % {config.fanout})"
    before = f"substring(level{depth}, ({ancestor} - {n_left}) * {DIGEST_HEX_LENGTH} + 1, {n_left} * {DIGEST_HEX_LENGTH})"
    after = f"substring(level{depth}, ({ancestor} + 1) * {DIGEST_HEX_LENGTH} + 1, ({config.fanout - 1} - {n_left}) * {DIGEST_HEX_LENGTH})"
    step = f"struct(string({before}) AS before, string({after}) AS after)"
    return f"if(width > {config.fanout**depth}, array({step}), {EMPTY_PROOF_SQL})"


def _propagate_proofs(
    tiers: Sequence[DataFrame], block_proofs: DataFrame, config: MerkleTreeConfig
) -> DataFrame:
    """Propagate proofs down to the leaves, starting from the ``proof`` and ``roots`` of each tree's top block."""
    steps = ", ".join(
        _siblings_sql(depth, config) for depth in range(config.block_levels)
    )
    for blocks in reversed(tiers):
        exploded = blocks.join(block_proofs, ["tree", "block"]).selectExpr(
            "*", "posexplode(entries) AS (place, entry)"
        )
        node = f"string(substring(level0, place * {DIGEST_HEX_LENGTH} + 1, {DIGEST_HEX_LENGTH})) AS node"
        nodes = exploded.selectExpr(
            "tree", "entry", node, "roots", f"concat({steps}, proof) AS proof"
        )
        block_proofs = nodes.selectExpr("tree", "entry AS block", "roots", "proof")
    return nodes
