"""Find all pairs of 64-bit fingerprints within a Hamming distance using the generalised pigeonhole principle.

Split the bits into m parts and assign each a threshold of at least -1, summing to ``distance - m + 1``. Two
fingerprints within ``distance`` are then within the threshold in at least one part (Qin et al., "GPH:
Similarity Search in Hamming Space", 2018). Any such allocation finds every pair, so each fingerprint uses
the one that minimises its estimated candidates, skipping parts where it falls in a hot bucket.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coppice.llm.components import EDGE_SCHEMA, build_star_edges
from coppice.llm.frames import Batches, join_lookup, sum_over_partitions
from coppice.llm.text import slice_by_weight, spans

FINGERPRINT_BITS = 64
FIELD_BITS = 11
PROBE_COST = 64  # cost of shuffling one probe, measured in comparisons
STEP_ROWS = 1 << 19


def _get_fingerprints(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        fingerprints.astype("<u8").view(np.uint8).reshape(-1, 8),
        axis=1,
        bitorder="little",
    )


def _fields(part: np.ndarray) -> list[np.ndarray]:
    """Split a part's bits into fields narrow enough for a full histogram of their values."""
    return np.array_split(part, math.ceil(len(part) / FIELD_BITS))


def _extract_field_values(bits: np.ndarray, field: np.ndarray) -> np.ndarray:
    return bits[:, field] @ (1 << np.arange(len(field)))


def choose_part_count(n_fingerprints: float, distance: int) -> int:
    """Return the lowest-cost number of parts for ``n_fingerprints`` uniformly distributed fingerprints.

    Narrow parts need few probes, but their buckets grow with the corpus, so larger corpora get wider parts.
    The result is capped at ``distance``, leaving each fingerprint at least one threshold increment to allocate.
    """

    def estimate_cost(n_parts: int) -> float:
        width = FINGERPRINT_BITS // n_parts
        radius_counts = map(len, np.array_split(range(distance + 1), n_parts))
        n_probes = sum(
            math.comb(width, radius)
            for n_radii in radius_counts
            for radius in range(n_radii)
        )
        return PROBE_COST * (n_probes + n_parts) + n_probes * n_fingerprints / 2**width

    return min(
        range(1, min(distance, FINGERPRINT_BITS) + 1), key=estimate_cost, default=1
    )


def group_correlated_bits(
    cooccurrence: np.ndarray, n_fingerprints: float, n_parts: int
) -> list[np.ndarray]:
    """Greedily group the most correlated bits into parts of nearly equal width.

    ``cooccurrence`` counts, for each pair of bits, the fingerprints with both set. Keeping redundant bits in one
    part leaves the other parts selective, so threshold allocation can favour them.
    """
    joint_probs = cooccurrence / max(n_fingerprints, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    correlation = np.abs(covariance) / np.outer(stddev, stddev)
    unassigned = list(range(FINGERPRINT_BITS))
    parts = []
    for width in map(len, np.array_split(np.arange(FINGERPRINT_BITS), n_parts)):
        part: list[int] = []
        for _ in range(width):
            part.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, part or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        parts.append(np.array(part))
    return parts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost valid thresholds for a batch of fingerprints by dynamic programming over the parts.

    ``costs[part, fingerprint, threshold + 1]`` covers the thresholds from -1 to the distance. The result is
    indexed by part and fingerprint.
    """
    _, n_fingerprints, n_choices = costs.shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[:, : budget + 1] + min_costs[:, budget::-1]
            for budget in range(n_choices)
        ]
        backpointers.append(
            np.stack([option.argmin(axis=1) for option in options], axis=1)
        )
        min_costs = np.stack([option.min(axis=1) for option in options], axis=1)
    remaining = np.full(n_fingerprints, n_choices - 1)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.append(backpointer[np.arange(n_fingerprints), remaining])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)]) - 1


@dataclass(frozen=True)
class ProbePlan:
    """The bit parts and, per field, the fraction of fingerprints at each Hamming distance from each value."""

    distance: int
    count: float
    parts: list[np.ndarray]
    nearby: list[list[np.ndarray]]

    @classmethod
    def fit(
        cls, distinct_fingerprints: DataFrame, distance: int, n_parts: int | None = None
    ) -> ProbePlan:
        """Fit a plan in two passes over all fingerprints: bit correlations, then value frequencies."""

        def count_bit_pairs(batches: Batches) -> np.ndarray:
            bit_matrices = (
                np.c_[_unpack_bits(_get_fingerprints(batch)), np.ones(len(batch))]
                for batch in batches
            )
            return sum(bits.T @ bits for bits in bit_matrices)

        pair_counts = sum_over_partitions(
            distinct_fingerprints, count_bit_pairs, (FINGERPRINT_BITS + 1) ** 2
        ).reshape(FINGERPRINT_BITS + 1, -1)
        count = pair_counts[FINGERPRINT_BITS, FINGERPRINT_BITS]
        parts = group_correlated_bits(
            pair_counts[:FINGERPRINT_BITS, :FINGERPRINT_BITS],
            count,
            n_parts or choose_part_count(count, distance),
        )
        fields = [field for part in parts for field in _fields(part)]
        values = np.arange(1 << FIELD_BITS, dtype=np.uint16)

        def count_values(batches: Batches) -> np.ndarray:
            return sum(
                np.stack(
                    [
                        np.bincount(
                            _extract_field_values(bits, field), minlength=len(values)
                        )
                        for field in fields
                    ]
                )
                for bits in (
                    _unpack_bits(_get_fingerprints(batch)) for batch in batches
                )
            )

        histograms = sum_over_partitions(
            distinct_fingerprints, count_values, len(fields) * len(values)
        ).reshape(len(fields), -1)
        distances = np.bitwise_count(values[:, None] ^ values)
        fractions = iter(
            np.stack(
                [histograms @ (distances == radius) for radius in range(distance + 1)],
                axis=2,
            )
            / max(count, 1)
        )
        return cls(
            distance,
            count,
            parts,
            [[next(fractions) for _ in _fields(part)] for part in parts],
        )

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate the candidate count plus probe cost, assuming a part's fields are independent."""
        bits = _unpack_bits(fingerprints)
        radii = range(self.distance + 1)
        costs = np.zeros((len(self.parts), len(fingerprints), self.distance + 2))
        for cost, part, tables in zip(costs, self.parts, self.nearby):
            pmf, *other_pmfs = (
                table[_extract_field_values(bits, field)]
                for field, table in zip(_fields(part), tables)
            )
            for other_pmf in other_pmfs:
                pmf = np.stack(
                    [
                        (pmf[:, : radius + 1] * other_pmf[:, radius::-1]).sum(axis=1)
                        for radius in radii
                    ],
                    axis=1,
                )
            n_probes = np.array(
                [math.comb(len(part), radius) for radius in radii], float
            )
            cost[:, 1:] = np.cumsum(self.count * pmf + PROBE_COST * n_probes, axis=1)
        return costs

    def signatures(self, batches: Batches) -> Batches:
        """For each fingerprint and part, emit an index entry for its bucket and probes for buckets within threshold."""

        def emit_rows(
            fingerprints: np.ndarray, part: np.ndarray, threshold: int, is_probe: bool
        ) -> Batches:
            bit_masks = [1 << int(bit) for bit in part]
            flip_masks = np.array(
                [
                    sum(c)
                    for radius in range(threshold + 1)
                    for c in combinations(bit_masks, radius)
                ],
                np.uint64,
            )
            for chunk in slice_by_weight(
                np.full(len(fingerprints), len(flip_masks)), STEP_ROWS
            ):
                buckets = (
                    (
                        (fingerprints[chunk, None] & np.uint64(sum(bit_masks)))
                        ^ flip_masks
                    )
                    .ravel()
                    .view(np.int64)
                )
                repeated = np.repeat(fingerprints[chunk], len(flip_masks)).view(
                    np.int64
                )
                yield pa.record_batch(
                    {
                        "bucket": buckets,
                        "probe": np.full(len(repeated), is_probe),
                        "fingerprint": repeated,
                    }
                )

        for fingerprints in map(_get_fingerprints, batches):
            for part, thresholds in zip(
                self.parts, allocate_thresholds(self.costs(fingerprints))
            ):
                yield from emit_rows(fingerprints, part, 0, is_probe=False)
                for threshold in np.unique(thresholds[thresholds >= 0]):
                    yield from emit_rows(
                        fingerprints[thresholds == threshold],
                        part,
                        threshold,
                        is_probe=True,
                    )


def _tile_skewed_buckets(signatures: DataFrame, tile_rows: int) -> DataFrame:
    """Salt skewed buckets into a grid so that each probe-entry pair lands in exactly one small tile."""
    grid_sizes = signatures.groupBy("bucket").agg(
        expr(f"greatest(1, ceil(count_if(probe) / {tile_rows})) AS high"),
        expr(f"greatest(1, ceil(count_if(NOT probe) / {tile_rows})) AS wide"),
    )
    joined = join_lookup(
        signatures, grid_sizes.filter("high > 1 OR wide > 1"), ["bucket"], "left"
    )
    salted = joined.fillna(1, ["high", "wide"]).selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), if(probe, high, wide)) AS own",
        "explode(sequence(0L, if(probe, wide, high) - 1)) AS other",
    )
    tile_expr = "xxhash64(bucket, if(probe, own, other), if(probe, other, own)) AS tile"
    return salted.selectExpr(tile_expr, "probe", "fingerprint")


def _verify_candidates(distance: int, batches: Batches) -> Batches:
    """Compare probes with the preceding entries in their tile and emit only the edges needed to connect matches."""
    entry_tiles = entries = np.empty(0, np.int64)
    for batch in batches:
        tiles, is_probe, fingerprints = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        carryover_mask = entry_tiles == tiles[0]
        entry_tiles = np.concatenate([entry_tiles[carryover_mask], tiles[~is_probe]])
        entries = np.concatenate([entries[carryover_mask], fingerprints[~is_probe]])
        probes = fingerprints[is_probe]
        starts, ends = (
            np.searchsorted(entry_tiles, tiles[is_probe], side)
            for side in ("left", "right")
        )
        counts = ends - starts
        for chunk in slice_by_weight(counts, STEP_ROWS):
            left = np.repeat(probes[chunk], counts[chunk])
            right = entries[spans(starts[chunk], counts[chunk])]
            is_match = (left < right) & (
                np.bitwise_count((left ^ right).view(np.uint64)) <= distance
            )
            if is_match.any():
                yield build_star_edges(left[is_match], right[is_match])


def find_hamming_edges(
    distinct_fingerprints: DataFrame,
    distance: int = 3,
    n_parts: int | None = None,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return edges with the same connected components as the graph of all pairs within ``distance`` bits.

    ``n_parts`` defaults to :func:`choose_part_count`. ``tile_rows`` is the target number of entries, and of
    probes, per tile. Neither setting affects which fingerprints are connected.
    """
    if distance < 0 or not (n_parts is None or 1 <= n_parts <= FINGERPRINT_BITS):
        raise ValueError(
            f"distance must not be negative, and n_parts must lie between 1 and {FINGERPRINT_BITS}"
        )
    plan = ProbePlan.fit(distinct_fingerprints, distance, n_parts)
    signatures = distinct_fingerprints.mapInArrow(
        plan.signatures, "bucket long, probe boolean, fingerprint long"
    )
    tiled = (
        _tile_skewed_buckets(signatures, tile_rows)
        .repartition("tile")
        .sortWithinPartitions("tile", "probe")
    )
    return tiled.mapInArrow(partial(_verify_candidates, distance), EDGE_SCHEMA)
