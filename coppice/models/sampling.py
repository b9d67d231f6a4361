"""Random responses that depend only on each row's seed, so they are deterministic under retries and repartitioning."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import DoubleType

from coppice.functions.values import level_rank
from coppice.models.spec import FAMILIES

# Count sampling is exact at any size: a large count is split recursively at an event's arrival time until at most about
# this many events remain to sample by inversion (Devroye, "Non-Uniform Random Variate Generation", chapter X).
INVERSION_THRESHOLD = 64
STEPS_PER_COMPACTION = 6


def random_response(
    family_col: str, mean_col: str, dispersion_col: str, trials_col: str, seed: Column
) -> Column:
    """Sample one response per row from the distribution given by the named columns.

    For a binomial, ``mean_col`` holds the success probability. A hurdle model yields a positive value, and a
    negative binomial with a null dispersion falls back to Poisson.
    """

    def sample_batch(*columns: pa.Array) -> pa.Array:
        family_ranks, *parameters, seeds = (
            column.to_numpy(zero_copy_only=False) for column in columns
        )
        y = np.empty(len(family_ranks))
        for rank in np.unique(family_ranks):
            mask = family_ranks == rank
            y[mask] = sample(
                FAMILIES[rank - 1],
                *(values[mask] for values in parameters),
                seeds[mask],
            )
        return pa.array(y)

    parameter_cols = (
        col(name).cast("double") for name in (mean_col, dispersion_col, trials_col)
    )
    return arrow_udf(sample_batch, DoubleType())(
        level_rank(family_col, FAMILIES), *parameter_cols, seed
    )


def substreams(seeds: np.ndarray | int, *keys: np.ndarray | int) -> np.ndarray:
    """Derive an independent seed for each combination of a seed and integer keys."""
    for key in keys:
        seeds = _mix_bits(
            _mix_bits(np.atleast_1d(seeds).astype(np.uint64))
            + np.atleast_1d(key).astype(np.uint64)
        )
    return seeds


def sample(
    family: str,
    mean: np.ndarray,
    dispersion: np.ndarray,
    trials: np.ndarray,
    seeds: np.ndarray,
) -> np.ndarray:
    seeds = seeds.astype(np.uint64)
    if family == "gaussian":
        return mean + dispersion * normal(seeds, 0)
    if family == "bernoulli":
        return uniform(seeds, 0) < mean
    if family == "binomial":
        return _sample_binomial(trials, np.clip(mean, 1e-12, 1 - 1e-12), seeds)
    has_dispersion = np.isfinite(dispersion) & (dispersion > 0)
    rate = mean.copy()
    has_dispersion = slice(None) if has_dispersion.all() else has_dispersion
    rate[has_dispersion] *= (
        _sample_gamma(dispersion[has_dispersion], seeds[has_dispersion])
        / dispersion[has_dispersion]
    )
    return (
        _sample_poisson(rate, seeds) if family in ("poisson", "negbinomial") else rate
    )


def _mix_bits(z: np.ndarray) -> np.ndarray:
    z = (z ^ (z >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> 27)) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> 31)


def uniform(seeds: np.ndarray, offset: int) -> np.ndarray:
    """Return the uniform variate at ``offset`` in each seed's SplitMix64 stream (Steele, Lea and Flood 2014)."""
    return (
        (_mix_bits(seeds + np.uint64((offset + 1) * 0x9E3779B97F4A7C15 % 2**64)) >> 12)
        + 0.5
    ) / 2**52


def normal(seeds: np.ndarray, offset: int) -> np.ndarray:
    """Sample a standard normal by the Box-Muller transform of the uniforms at ``offset`` and ``offset + 1``."""
    return np.sqrt(-2 * np.log(uniform(seeds, offset))) * np.cos(
        2 * np.pi * uniform(seeds, offset + 1)
    )


def _sample_gamma(shape: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Sample a gamma with ``shape + 1`` (Marsaglia and Tsang 2000) and scale it down to ``shape``.

    Uses stream offsets 2 and above.
    """
    values = np.empty(len(shape))
    pending = np.arange(len(shape))
    offset = 3
    d, pending_seeds = shape + 2 / 3, seeds
    while len(pending):
        z = normal(pending_seeds, offset)
        u = uniform(pending_seeds, offset + 2)
        cube_root = np.maximum(1 + z / np.sqrt(9 * d), 1e-50)
        z_sq = z**2
        v = cube_root * cube_root * cube_root
        values[pending] = d * v
        # The squeeze test accepts about 90% of draws without computing a logarithm.
        retest = np.flatnonzero(u >= 1 - 0.0331 * z_sq**2)
        rejected = retest[
            np.log(u[retest])
            > z_sq[retest] / 2 + d[retest] * (1 - v[retest] + np.log(v[retest]))
        ]
        pending = pending[rejected]
        d = d[rejected]
        pending_seeds = pending_seeds[rejected]
        offset = offset + 3
    return values * uniform(seeds, 2) ** (1 / shape)


def _sample_poisson(rate: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Count the events of a unit-rate Poisson process up to time ``rate``. Return NaN where ``rate`` is not finite."""
    finite, seeds = np.isfinite(rate), seeds.copy()
    counts = np.where(finite, 0.0, np.nan)
    remaining = np.where(finite, rate, 0.0)
    while len(large := np.flatnonzero(remaining > INVERSION_THRESHOLD)):
        n = np.floor(remaining[large] - np.sqrt(remaining[large]))
        arrival = _sample_gamma(n, seeds[large])
        late = arrival > remaining[large]
        n[late] = _sample_binomial(
            n[late] - 1,
            (remaining[large] / arrival)[late],
            substreams(seeds[large[late]], 1),
        )
        counts[large] += n
        remaining[large], seeds[large] = np.maximum(
            remaining[large] - arrival, 0
        ), substreams(seeds[large], 2)
    return counts + _sample_by_inversion(
        np.exp(-remaining), np.zeros(len(remaining)), remaining, seeds
    )


def _sample_binomial(
    trials: np.ndarray, prob: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Count how many of ``trials`` uniform variates fall below ``prob``, repeatedly halving them at their median."""
    counts = np.zeros(len(trials))
    trials = trials.copy()
    prob = prob.copy()
    seeds = seeds.copy()
    while len(large := np.flatnonzero(trials > INVERSION_THRESHOLD)):
        n, p = trials[large], prob[large]
        rank = np.ceil(n / 2)
        gamma_a = _sample_gamma(rank, seeds[large])
        gamma_b = _sample_gamma(n + 1 - rank, substreams(seeds[large], 1))
        median = gamma_a / (gamma_a + gamma_b)
        below = median < p
        counts[large] += rank * below
        trials[large], seeds[large] = np.where(below, n - rank, rank - 1), substreams(
            seeds[large], 2
        )
        prob[large] = np.where(below, (p - median) / (1 - median), p / median)
    min_prob = np.minimum(prob, 1 - prob)
    odds = min_prob / (1 - min_prob)
    rare_counts = np.minimum(
        _sample_by_inversion(
            (1 - min_prob) ** trials, -odds, (trials + 1) * odds, seeds
        ),
        trials,
    )
    return counts + np.where(prob > min_prob, trials - rare_counts, rare_counts)


def _sample_by_inversion(
    pmf: np.ndarray, a: np.ndarray, b: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Sample from the distribution with P(0) = ``pmf`` and P(k) = (a + b / k) P(k - 1).

    Filtering out finished rows costs more than one step, so the arrays are compacted only every few steps.
    """
    counts, residual = np.zeros(len(pmf)), uniform(seeds, 0) - pmf
    row_indices, active, k = np.arange(len(pmf)), residual > 0, 0
    while len(pending := np.flatnonzero(active)):
        row_indices, active, pmf, residual, a, b = (
            arr[pending] for arr in (row_indices, active, pmf, residual, a, b)
        )
        increments = np.zeros(len(pending), np.int8)
        for k in range(k + 1, k + 1 + STEPS_PER_COMPACTION):
            increments += active
            pmf *= a + b / k
            residual -= pmf
            active &= (residual > 0) & (pmf > 0)
        counts[row_indices] += increments
    return counts
