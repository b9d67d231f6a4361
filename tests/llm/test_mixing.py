"""Tests that sampling exponents meet their targets and that mixtures match the source weights."""

import struct
from collections import defaultdict
from math import ceil

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from coppice.llm import mixing
from coppice.llm.mixing import MixTarget, mix_sources, solve_exponent
from coppice.llm.queries import source_mixture
from tests.llm.corpus import documents, records, add_conflicting_columns

SIZES = np.array([9000.0, 900.0, 100.0])
ONE_EACH = np.ones(3)


def entropy(counts: np.ndarray) -> float:
    probs = counts / counts.sum()
    return -probs @ np.log(probs)


def quotas(target: MixTarget) -> np.ndarray:
    exponent, factor = solve_exponent(SIZES, ONE_EACH, target)
    return factor * SIZES**exponent


@pytest.fixture(scope="module")
def uneven(spark):
    """Return documents from three sources of 9000, 900 and 100 tokens. The last source is null."""
    return documents(
        spark,
        ["a b\tc\nd"] * 2000,
        source=["web"] * 1800 + ["books"] * 180 + [None] * 20,
    )


@pytest.mark.parametrize("gain", [0, 0.3, 1])
def test_exponent_meets_entropy_target(gain):
    token_quotas = quotas(MixTarget(gain, max_epochs=100))
    assert token_quotas.sum() == pytest.approx(10_000)
    assert entropy(token_quotas) == pytest.approx(
        (1 - gain) * entropy(SIZES) + gain * np.log(3)
    )


def test_max_epochs_takes_precedence_over_target():
    assert (
        quotas(MixTarget(1, max_epochs=3, budget=5000)) / SIZES
    ).max() == pytest.approx(3)
    with pytest.raises(ValueError, match="cannot be drawn"):
        quotas(MixTarget(max_epochs=2, budget=20_001))


def test_each_source_fills_its_quota_epoch_by_epoch(uneven):
    mixed = mix_sources(uneven).toArrow().to_pandas().fillna({"source": "none"})
    for source, size, quota in zip(
        ["web", "books", "none"], SIZES, quotas(MixTarget())
    ):
        source_rows = mixed[mixed.source == source].sort_values("position")
        assert 5 * len(source_rows) == pytest.approx(quota, abs=15)
        assert (
            source_rows.epoch.is_monotonic_increasing
            and not source_rows.duplicated(["doc_id", "epoch"]).any()
        )
        assert (source_rows.groupby("epoch").size().iloc[:-1] == size / 5).all()
        assert (source_rows.position < 0.5).mean() == pytest.approx(0.5, abs=0.02)
    first, second = (
        list(source_rows[source_rows.epoch == epoch].doc_id) for epoch in (0, 1)
    )
    assert first != second and sorted(first) == sorted(second)


def chained_hash(*fields: bytes) -> int:
    value = 42
    for field in fields:
        value = xxhash.xxh64_intdigest(field, value)
    return value - (value >> 63 << 64)


def test_token_block_sampling_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(mixing, "LEAST_BLOCKS", 4)
    sizes = {"web": [20, 40] * 150, "books": [30] * 30, "code": [10] * 10}
    rows = list(
        enumerate(
            (source, size) for source, doc_sizes in sizes.items() for size in doc_sizes
        )
    )
    expected, seed = {}, struct.pack("<i", 0)
    for source, quota in zip(sizes, quotas(MixTarget())):
        blocks, running_total = defaultdict(dict), 0
        for doc_id, (_, size) in (row for row in rows if row[1][0] == source):
            blocks[
                chained_hash(seed, b"%d" % doc_id)
                % max(ceil(sum(sizes[source]) / 200), 4)
            ][doc_id] = size
        shuffle_keys = [
            (
                epoch,
                chained_hash(
                    seed,
                    source.encode(),
                    struct.pack("<i", epoch),
                    struct.pack("<q", block),
                ),
                block,
            )
            for epoch in range(5)
            for block in blocks
        ]
        for epoch, _, block in sorted(shuffle_keys):
            start, running_total = running_total, running_total + sum(
                blocks[block].values()
            )
            if (start + running_total) / 2 < quota:
                expected |= {
                    (source, doc_id, epoch): (start, running_total)
                    for doc_id in blocks[block]
                }

    docs = documents(
        spark,
        ["x" * size for _, (_, size) in rows],
        source=[source for _, (source, _) in rows],
    )
    mixed = mix_sources(docs, tokens=col("n_chars"), block_tokens=200).select(
        "source", "doc_id", "epoch", "position"
    )
    actual = {row[:3]: row.position for row in mixed.collect()}
    assert actual.keys() == expected.keys() and len(set(actual.values())) == len(actual)
    for key, (start, end) in expected.items():
        sampled_tokens = max(
            end for (source, _, _), (_, end) in expected.items() if source == key[0]
        )
        assert start < actual[key] * sampled_tokens < end


def test_sampling_depends_on_seed_but_not_partitioning(uneven):
    def sample(docs, seed):
        return set(
            mix_sources(docs, tokens=col("n_chars"), seed=seed)
            .select("doc_id", "position")
            .collect()
        )

    assert sample(uneven.repartition(5), 1) == sample(uneven, 1) != sample(uneven, 2)


def test_single_source_with_edge_case_rows_passes_through_unchanged(spark):
    docs = add_conflicting_columns(
        documents(
            spark, [None, "", "a", "a", "b " * 10**6], doc_id=[None, None, 1, 1, 2]
        )
    )
    mixed = mix_sources(docs)
    assert mixed.columns[-2:] == ["epoch", "position"]
    actual, expected = (
        sorted(map(repr, records(df.drop("epoch", "position")))) for df in (mixed, docs)
    )
    assert (
        actual == expected
        and mixed.where("doc_id = 1").select("position").distinct().count() == 1
    )


def test_corpus_mixture_respects_epoch_and_position_bounds(result):
    mixed = result(source_mixture).to_pandas()
    assert mixed.epoch.max() == 3 and mixed.position.between(0, 1).all()
