"""Tests comparing slot-decomposed hard negative mining with a brute-force search. All vectors are synthetic."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from coppice.llm.hard_negatives import MiningConfig, SlotCombiner, mine_hard_negatives
from coppice.session import create_literal_table
from tests.llm.corpus import records, add_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_triples(rows, anchor_stride: int, config: MiningConfig) -> Counter:
    valid_rows = [
        (vec_id, [math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    valid_rows, triples = [
        row for row in valid_rows if sum(x * x for x in row[1]) < 2**62
    ], Counter()
    for anchor_id, anchor_vector, anchor_label in (
        row for row in valid_rows if row[0] % anchor_stride == 0
    ):
        candidates = [row for row in valid_rows if row[0] != anchor_id]
        ranked = sorted(
            (-sum(a * b for a, b in zip(anchor_vector, vector)), vec_id, label)
            for vec_id, vector, label in candidates
        )
        for positive_sort_key, positive_id, _ in [
            row for row in ranked if row[2] == anchor_label
        ][: config.positives]:
            low, high = (
                -positive_sort_key * config.lowest,
                -positive_sort_key * config.highest,
            )
            negatives_in_window = [
                row
                for row in ranked
                if row[2] != anchor_label and low <= -row[0] <= high
            ]
            for rank, (negative_sort_key, negative_id, _) in enumerate(
                negatives_in_window[: config.negatives], 1
            ):
                triples[
                    anchor_id,
                    positive_id,
                    rank,
                    negative_id,
                    -positive_sort_key,
                    -negative_sort_key,
                ] += 1
    return triples


def run_mining(
    spark, rows, anchor_stride: int, config: MiningConfig = MiningConfig(), **options
) -> Counter:
    vectors_df = add_conflicting_columns(
        create_literal_table(spark, rows, VECTORS_SCHEMA)
    ).repartition(3)
    triples_df = mine_hard_negatives(
        vectors_df,
        vectors_df.filter(f"vec_id % {anchor_stride} = 0"),
        config,
        **options,
    )
    return Counter(tuple(row.values()) for row in records(triples_df))


def test_matches_brute_force_on_corpus_with_edge_cases(spark, table):
    rows = [tuple(row.values()) for row in table("embeddings").to_pylist()]
    expected = brute_force_triples(rows, 20, MiningConfig())
    assert len(expected) > 100 and run_mining(spark, rows, 20) == expected


def test_handles_ties_duplicates_and_label_skew_across_blocks(spark):
    rng = np.random.default_rng(1)
    config = MiningConfig(4, 6, Fraction(1, 3), Fraction(9, 10), scale=3)
    rows = [
        (n, rng.normal(size=4).tolist(), int(rng.integers(4)) * (n % 3 > 0))
        for n in range(-50, 250)
    ]
    rows += [(n, [1.0, 0.5, -1.0, 0.0], n % 4) for n in range(250, 400)] + rows[45:65]
    assert run_mining(
        spark, rows, 2, config, block_bytes=70_000
    ) == brute_force_triples(rows, 2, config)


def test_window_includes_negatives_from_slots_of_lower_scoring_positives(spark):
    positives = {1: 100, 2: 98, 3: 60, 4: 0, 5: -10}
    negatives = {6: 96, 7: 95, 8: 93, 9: 50, 10: 49, 11: 29, 12: 0}
    rows = [
        (0, [1.0], 0),
        *((n, [x], 0) for n, x in positives.items()),
        *((n, [x], 1) for n, x in negatives.items()),
    ]
    actual = sorted(
        triple[1:4]
        for triple in run_mining(
            spark, [*rows, (13, [-7], 1)], 50, MiningConfig(scale=1)
        )
    )
    expected_negatives = {1: [7, 8, 9], 2: [8, 9, 10], 3: [9, 10], 4: [12]}
    assert actual == [
        (n, rank, vec_id)
        for n, ids in expected_negatives.items()
        for rank, vec_id in enumerate(ids, 1)
    ]


def test_scores_are_exact_for_large_values_and_mismatched_dimensions(spark):
    rng = np.random.default_rng(2)
    rows = [(n, rng.uniform(1e6, 4e6, n % 4).tolist(), n % 3) for n in range(60)]
    rows += [(60, [1e30], 1), (61, [1e300], 2)]
    expected = brute_force_triples(rows, 5, MiningConfig())
    assert (
        max(triple[-1] for triple in expected) > 2**58
        and run_mining(spark, rows, 5) == expected
    )


def test_combiner_output_is_independent_of_tile_order():
    rng = np.random.default_rng(3)
    slot_bounds = [(6, 8), (9, 5), (0, 5)]
    scores = rng.integers(-2, 10, (5, 90))
    combiner = SlotCombiner(
        *(np.tile(bounds, (5, 1)) for bounds in zip(*slot_bounds)), 4
    )
    for ids in np.sort(rng.permutation(90).reshape(30, 3)):
        combiner.add(slice(0, 5), scores[:, ids], ids)
    expected = [
        (anchor, slot, -sort_key, vec_id)
        for anchor, anchor_scores in enumerate(scores)
        for slot, (low, high) in enumerate(slot_bounds)
        for sort_key, vec_id in sorted(
            (-score, n) for n, score in enumerate(anchor_scores) if low <= score <= high
        )[:4]
    ]
    assert [tuple(row.values()) for row in combiner.rows().to_pylist()] == expected


@pytest.mark.parametrize(
    "rows", [[], [(0, [math.nan], 1), (1, [1.0], 1)], [(0, [1.0], 1), (1, [1.0], 1)]]
)
def test_returns_no_rows_without_anchors_or_negatives(spark, rows):
    assert not run_mining(spark, rows, 50)


def test_rejects_inverted_window_bounds():
    with pytest.raises(ValueError, match="lowest < highest"):
        MiningConfig(lowest=Fraction(1), highest=Fraction(1, 2))
