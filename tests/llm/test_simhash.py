"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from coppice.llm import pigeonhole
from coppice.llm.components import connected_components
from coppice.llm.queries import near_duplicate_groups
from coppice.llm.simhash import drop_near_duplicates
from tests.llm.corpus import documents, generate_text, records, add_conflicting_columns


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component."""
    adjacency = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= max_distance
    )
    labels = np.arange(len(fingerprints))
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)
    ):
        labels = min_labels[min_labels]
    return labels


def generate_clustered_fingerprints() -> np.ndarray:
    """Generate fingerprints: a near-duplicate cluster, a chain, many sharing a 44-bit prefix, and random values."""
    rng = np.random.default_rng(3)

    def generate_masks(count: int, n_flips: int) -> np.ndarray:
        return np.bitwise_xor.reduce(
            1 << rng.integers(64, size=(count, n_flips)), axis=1
        )

    uniform = rng.integers(-(2**63), 2**63, 300)
    cluster = np.concatenate(
        [uniform[0] ^ generate_masks(100, n_flips) for n_flips in range(1, 7)]
    )
    chain = np.bitwise_xor.accumulate(generate_masks(200, 3)) ^ uniform[1]
    shared_prefix = rng.integers(2**20, size=600)
    return np.unique(
        np.concatenate(
            [uniform, cluster, chain, shared_prefix, uniform ^ generate_masks(300, 3)]
        )
    )


def test_near_duplicate_groups_match_all_pairs_reference(result, table):
    ids, texts = (table("documents")[name].to_pylist() for name in ("doc_id", "text"))
    fingerprints = np.array([reference_fingerprint(text) for text in texts], np.uint64)
    groups = reference_components(fingerprints, 3)
    min_ids = {
        g: min(
            (i for i, group in zip(ids, groups) if group == g and i is not None),
            default=None,
        )
        for g in groups
    }
    expected = [
        (i, f"{f:016x}", min_ids[g], (groups == g).sum())
        for i, f, g in zip(ids, fingerprints, groups)
    ]
    assert Counter(
        tuple(row.values()) for row in result(near_duplicate_groups).to_pylist()
    ) == Counter(expected)


@pytest.mark.parametrize(
    ("distance", "n_parts", "tile_rows"),
    [(3, 3, 1024), (3, 4, 16), (4, 2, 64), (1, None, 64)],
)
def test_hamming_edges_preserve_connectivity_in_skewed_buckets(
    spark, distance, n_parts, tile_rows
):
    fingerprints = generate_clustered_fingerprints()
    df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    roots = dict(
        connected_components(
            pigeonhole.find_hamming_edges(df, distance, n_parts, tile_rows)
        ).collect()
    )
    assert [roots.get(fp, fp) for fp in fingerprints] == list(
        fingerprints[reference_components(fingerprints, distance)]
    )


def test_skewed_part_is_not_probed(spark):
    fingerprints = np.unique(np.random.default_rng(0).integers(2**42, size=20_000))
    plan = pigeonhole.ProbePlan.fit(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})), 3, 3
    )
    thresholds = pigeonhole.allocate_thresholds(
        plan.costs(fingerprints.view(np.uint64))
    )
    (skewed_idx,) = [i for i, part in enumerate(plan.parts) if part.min() >= 42]
    assert (thresholds[skewed_idx] == -1).all() and (thresholds.sum(axis=0) == 1).all()


def test_part_count_decreases_with_corpus_size():
    assert [
        pigeonhole.choose_part_count(count, 3) for count in (0, 1e7, 1e9, 1e11)
    ] == [3, 3, 2, 2]
    assert pigeonhole.choose_part_count(1e6, 0) == 1


def test_correlated_bits_share_a_part():
    bits = np.random.default_rng(0).integers(2, size=(2000, 64))
    bits[:, ::8] = bits[:, [0]]
    parts = pigeonhole.group_correlated_bits(bits.T @ bits, len(bits), 3)
    assert set(range(0, 64, 8)) <= set(parts[0]) and sorted(
        np.concatenate(parts)
    ) == list(range(64))


def test_threshold_allocation_is_valid_and_minimises_cost():
    costs = np.random.default_rng(0).exponential(size=(4, 50, 5)).cumsum(axis=2)
    valid_choices = [
        choice for choice in product(range(5), repeat=4) if sum(choice) == 4
    ]
    for row, thresholds in enumerate(pigeonhole.allocate_thresholds(costs).T):
        assert tuple(thresholds + 1) == min(
            valid_choices, key=lambda choice: costs[range(4), row, choice].sum()
        )


def test_connected_components_merge_across_partitions(spark):
    path = np.random.default_rng(0).permutation(200)
    edges = pa.table(
        {"a": [*path[1:], *[999] * 100, 500], "b": [*path[:-1], *range(300, 400), 500]}
    )
    roots = connected_components(
        spark.createDataFrame(edges).repartition(8), batch_links=10
    )
    assert sorted(roots.collect()) == [(n, 0) for n in range(1, 200)] + [
        (n, 300) for n in (*range(301, 400), 999)
    ]


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    long_text = generate_text(0, 3000)
    short_text = generate_text(1, 50)
    unique_text = generate_text(2, 50)
    texts = [
        long_text + " more",
        long_text.upper(),
        long_text,
        short_text,
        short_text,
        None,
        " ",
        unique_text,
    ]
    docs = add_conflicting_columns(
        documents(spark, texts, doc_id=[3, 2, None, 5, 5, 7, 6, 3])
    )
    deduped = sorted(records(drop_near_duplicates(docs)), key=lambda row: row["doc_id"])
    assert deduped == [records(docs)[i] for i in (1, 7, 3, 6)]
