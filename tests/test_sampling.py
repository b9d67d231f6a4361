"""Tests the optimised samplers against row-by-row reference implementations using the same seeds."""

from itertools import count

import numpy as np

from coppice.models import sampling

SEEDS = sampling.substreams(5, np.arange(2000))


def test_poisson_samples_match_scalar_cdf_inversion():
    def invert_poisson_cdf(rate: float, u: float) -> int:
        k, pmf = 0, np.exp(-rate)
        while (u := u - pmf) > 0:
            k += 1
            pmf *= rate / k
        return k

    rates = np.linspace(0, sampling.INVERSION_THRESHOLD, len(SEEDS))
    samples = sampling.sample("poisson", rates, rates * np.nan, rates * 0, SEEDS)
    assert samples.tolist() == list(
        map(invert_poisson_cdf, rates, sampling.uniform(SEEDS, 0))
    )


def test_inversion_sampler_avoids_indexing_on_every_iteration():
    getitem_calls = []

    class IndexTrackingArray(np.ndarray):
        def __getitem__(self, index):
            getitem_calls.append(index)
            return super().__getitem__(index)

    rates = np.full(len(SEEDS), 40.0)
    samples = sampling._sample_by_inversion(
        np.exp(-rates), 0 * rates, rates.view(IndexTrackingArray), SEEDS
    )
    assert len(getitem_calls) < samples.max() / 4


def test_gamma_squeeze_matches_full_acceptance_test():
    def sample_gamma(shape: float, seed: np.ndarray) -> np.ndarray:
        for step in count(3, 3):
            d, z = shape + 2 / 3, sampling.normal(seed, step)
            v = (1 + z / np.sqrt(9 * d)) ** 3
            if v > 0 and np.log(sampling.uniform(seed, step + 2)) <= z**2 / 2 + d * (
                1 - v + np.log(v)
            ):
                return d * v * sampling.uniform(seed, 2) ** (1 / shape)

    shapes = np.geomspace(0.05, 500, len(SEEDS))
    samples = sampling.sample("gamma", shapes, shapes, 0 * shapes, SEEDS)
    np.testing.assert_allclose(
        samples,
        np.concatenate(list(map(sample_gamma, shapes, SEEDS[:, None]))),
        rtol=1e-12,
    )
