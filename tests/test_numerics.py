"""The array helpers that tasks use, and the checks on model specifications."""

import math
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coppice.models import catalogue, families, sampling
from coppice.models.newton import box_constrained_step
from coppice.models.priors import Normal
from tests import brute

RESPONSES = {
    "gaussian": [-1.0, 0.3, 4.0],
    "poisson": [0.0, 3.0, 40.0],
    "negbinomial": [0.0, 3.0, 40.0],
    "gamma": [0.2, 3.0, 40.0],
    "bernoulli": [0.0, 1.0, 1.0],
    "binomial": [0.0, 3.0, 12.0],
}
ETA = np.array([-0.7, 0.4, 2.5])


def make_trials(family):
    return np.full(3, 12.0) if family == "binomial" else 1.0


@settings(deadline=None)
@given(st.floats(1e-3, 1e6))
def test_log_gamma_and_its_derivatives(x):
    value, first, second = families.log_gamma(x)
    below = families.log_gamma(x * (1 - 1e-5))
    above = families.log_gamma(x * (1 + 1e-5))
    assert value == pytest.approx(math.lgamma(x), rel=1e-13, abs=1e-13)
    assert [first, second] == pytest.approx(
        (np.subtract(above, below) / (2e-5 * x))[:2], rel=1e-6, abs=1e-8
    )


@pytest.mark.parametrize("family", RESPONSES)
def test_log_densities_and_their_derivatives(family):
    y = np.array(RESPONSES[family])
    trials = make_trials(family)
    h = 1e-5
    t = 0.6 if family in ("gaussian", "negbinomial", "gamma") else 0.0
    terms = families.log_density(family, y, trials, ETA, t)
    np.testing.assert_allclose(
        terms.value, brute.log_density(family, y, ETA, np.exp(t), trials)
    )

    def slope(field, d_eta, d_t):
        above, below = (
            families.log_density(family, y, trials, ETA + s * d_eta, t + s * d_t)
            for s in (h, -h)
        )
        return (getattr(above, field) - getattr(below, field)) / (2 * h)

    derivatives = {
        "d_e": slope("value", 1, 0),
        "d_ee": slope("d_e", 1, 0),
        "d_eee": slope("d_ee", 1, 0),
    }
    if t:
        derivatives |= {"d_t": slope("value", 0, 1), "d_tt": slope("d_t", 0, 1)}
        derivatives |= {"d_et": slope("d_e", 0, 1), "d_eet": slope("d_ee", 0, 1)}
    for name, wanted in derivatives.items():
        np.testing.assert_allclose(
            getattr(terms, name), wanted, rtol=1e-6, atol=1e-7, err_msg=name
        )


@pytest.mark.parametrize("family", RESPONSES)
def test_far_out_predictions_keep_their_exact_score(family):
    y = np.array(RESPONSES[family])
    trials = make_trials(family)
    eta = np.array([300.0, -300.0, 120.0])
    wanted = brute.log_density(family, y, eta, 1.0, trials)
    np.testing.assert_allclose(
        families.log_density(family, y, trials, eta, 0.0).value, wanted, atol=1e-9
    )


@settings(deadline=None)
@given(st.integers(0, 10**6))
def test_boxed_step_leaves_no_way_uphill(seed):
    random = np.random.default_rng(seed)
    root = random.normal(size=(7, 6))
    gradient = 3 * random.normal(size=6)
    lower = -random.choice([0, 0.5, np.inf], 6)
    upper = random.choice([0, 0.5, np.inf], 6)
    step = box_constrained_step(root.T @ root, gradient, lower, upper)
    np.testing.assert_allclose(
        np.clip(step + gradient - root.T @ root @ step, lower, upper), step, atol=1e-7
    )


@pytest.mark.parametrize(
    ("family", "given_mean", "dispersion", "mean", "variance"),
    [
        ("gaussian", 2.0, 0.5, 2.0, 0.25),
        ("bernoulli", 0.2, np.nan, 0.2, 0.16),
        ("binomial", 0.9, np.nan, 900.0, 90.0),
        ("poisson", 0.3, np.nan, 0.3, 0.3),
        ("poisson", 2000.0, np.nan, 2000.0, 2000.0),
        ("poisson", 1e9, np.nan, 1e9, 1e9),
        ("negbinomial", 20.0, 4.0, 20.0, 120.0),
        ("gamma", 10.0, 0.7, 10.0, 100 / 0.7),
    ],
)
def test_random_responses_have_their_family_s_moments(
    family, given_mean, dispersion, mean, variance
):
    n = 40_000
    y = sampling.sample(
        family,
        np.full(n, given_mean),
        np.full(n, dispersion),
        np.full(n, 1000.0),
        np.arange(n),
    )
    assert y.mean() == pytest.approx(mean, abs=4 * np.sqrt(variance / n))
    assert y.var() == pytest.approx(variance, rel=0.06)


@pytest.mark.parametrize(
    ("family", "mean", "trials"),
    [("poisson", 3.0, 1), ("poisson", 300.0, 1), ("binomial", 0.02, 500)],
)
def test_counts_have_their_exact_distribution_on_both_sides_of_a_split(
    family, mean, trials
):
    n, support = 200_000, np.arange(500.0)
    y = sampling.sample(
        family,
        np.full(n, mean),
        np.full(n, np.nan),
        np.full(n, float(trials)),
        np.arange(n),
    )
    eta = np.log(mean / (1 - mean) if family == "binomial" else mean)
    wanted = np.exp(brute.log_density(family, support, eta, trials=trials)).cumsum()
    assert np.abs(
        np.bincount(y.astype(int), minlength=500).cumsum() / n - wanted
    ).max() < 1.6 / np.sqrt(n)


def test_priors_must_match_the_parameters():
    model = catalogue.build_path_models("no_climate")[0]
    with pytest.raises(ValueError, match="has no parameter b_winter_tasmin"):
        replace(model, priors={**model.priors, "b_winter_tasmin": Normal(0, 1)})
    with pytest.raises(ValueError, match="needs a prior for shape"):
        replace(
            model,
            priors={
                name: prior for name, prior in model.priors.items() if name != "shape"
            },
        )
