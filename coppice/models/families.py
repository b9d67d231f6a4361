"""Log densities of the response families and their derivatives, vectorized over one Arrow batch.

``eta`` is the linear predictor and ``t`` the logarithm of the family's shape or sigma.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

Values = np.ndarray | float

# Prevents exp() from overflowing when the optimizer tries extreme values.
MAX_ETA = 650.0

# Bernoulli numbers B2 to B12 for Stirling's series, which is used for arguments of at least 10.
BERNOULLI = (1 / 6, -1 / 30, 1 / 42, -1 / 30, 5 / 66, -691 / 2730)
STIRLING_THRESHOLD = 10


class LogDensity(NamedTuple):
    """A log density and its partial derivatives; for example, ``d_eet`` is taken twice in eta and once in t."""

    value: Values
    d_e: Values
    d_ee: Values
    d_eee: Values
    d_t: Values = 0.0
    d_tt: Values = 0.0
    d_et: Values = 0.0
    d_eet: Values = 0.0


def log_gamma(x: Values) -> tuple[Values, Values, Values]:
    """Evaluate the log gamma function and its first two derivatives, digamma and trigamma."""
    recurrence_terms = np.add.outer(np.arange(STIRLING_THRESHOLD), x)
    z = x + STIRLING_THRESHOLD
    value = (
        (z - 0.5) * np.log(z)
        - z
        + np.log(2 * np.pi) / 2
        - np.log(recurrence_terms).sum(axis=0)
    )
    digamma = np.log(z) - 0.5 / z - (1 / recurrence_terms).sum(axis=0)
    trigamma = 1 / z + 0.5 / z**2 + (1 / recurrence_terms**2).sum(axis=0)
    for order, bernoulli_number in zip(range(2, 14, 2), BERNOULLI):
        term = bernoulli_number / z**order
        value += term * z / (order * (order - 1))
        digamma -= term / order
        trigamma += term / z
    return value, digamma, trigamma


def eta_derivatives(
    family: str, y: Values, trials: Values, eta: Values, t: float
) -> tuple[Values, Values]:
    """Return only the first two derivatives of the log density with respect to eta, as needed for mode finding."""
    if family == "gaussian":
        precision = np.exp(-2 * t)
        return precision * (y - eta), np.full_like(eta, -precision)
    if family == "poisson":
        mean = _clipped_exp(eta)
        return y - mean, -mean
    if family == "gamma":
        scaled_y = y * _clipped_exp(t - eta)
        return scaled_y - np.exp(t), -scaled_y
    if family == "negbinomial":
        trials, eta = y + np.exp(t), eta - t
    return _logistic_terms(y, trials, eta)[:2]


def _logistic_terms(
    y: Values, trials: Values, eta: Values
) -> tuple[Values, Values, Values, Values]:
    """Return the :func:`eta_derivatives` for ``y`` successes, followed by the odds and the failure probability."""
    odds = _clipped_exp(eta)
    failure_prob = 1 / (1 + odds)
    mean = trials * odds * failure_prob
    return y - mean, -mean * failure_prob, odds, failure_prob


def log_density(
    family: str, y: np.ndarray, trials: Values, eta: np.ndarray, t: float
) -> LogDensity:
    """Return the log density of ``y``, including normalizing constants, and all derivatives needed for fitting."""
    if family in ("bernoulli", "binomial", "negbinomial"):
        return _logistic_log_density(family, y, trials, eta, t)
    d_e, d_ee = eta_derivatives(family, y, trials, eta, t)
    if family == "gaussian":
        z_squared = d_e * (y - eta)
        value = -t - (np.log(2 * np.pi) + z_squared) / 2
        return LogDensity(
            value,
            d_e,
            d_ee,
            np.zeros_like(eta),
            z_squared - 1,
            -2 * z_squared,
            -2 * d_e,
            -2 * d_ee,
        )

    if family == "poisson":
        return LogDensity(y * eta + d_ee - log_factorial(y), d_e, d_ee, d_ee)

    shape, log_y = np.exp(t), np.log(y)
    log_gamma_shape, digamma, trigamma = log_gamma(shape)
    kernel = shape * (t + log_y - eta) + d_ee
    d_t = kernel + shape * (1 - digamma)
    d_tt = d_t + shape * (1 - shape * trigamma)
    return LogDensity(
        kernel - (log_y + log_gamma_shape), d_e, d_ee, -d_ee, d_t, d_tt, d_e, d_ee
    )


def _logistic_log_density(
    family: str, y: np.ndarray, trials: Values, eta: np.ndarray, t: float
) -> LogDensity:
    shape = np.exp(t)
    if family == "negbinomial":
        trials, eta = y + shape, eta - t
    d_e, d_ee, odds, failure_prob = _logistic_terms(y, trials, eta)
    softplus = np.maximum(np.log1p(odds), eta)
    d_eee = d_ee * (2 * failure_prob - 1)
    if family != "negbinomial":
        value = y * eta - trials * softplus
        if family == "binomial":
            value += (
                log_factorial(trials) - log_factorial(y) - log_factorial(trials - y)
            )
        return LogDensity(value, d_e, d_ee, d_eee)

    # Counts have low cardinality, so evaluate the special functions once per distinct value.
    unique_counts, inverse = np.unique(y, return_inverse=True)
    log_gamma_diff, digamma_diff, trigamma_diff = (
        (a - b)[inverse]
        for a, b in zip(log_gamma(unique_counts + shape), log_gamma(shape))
    )
    value = (
        log_gamma_diff
        - log_gamma(unique_counts + 1)[0][inverse]
        + y * eta
        - trials * softplus
    )
    scaled_success_prob = shape * odds * failure_prob
    d_et = -scaled_success_prob - d_ee
    shape_term = shape * (digamma_diff - softplus)
    d_tt = shape_term + shape**2 * trigamma_diff + scaled_success_prob - d_et
    return LogDensity(
        value,
        d_e,
        d_ee,
        d_eee,
        shape_term - d_e,
        d_tt,
        d_et,
        -scaled_success_prob * failure_prob - d_eee,
    )


def log_kernel(
    family: str, y: np.ndarray, trials: Values, eta: np.ndarray, t: float
) -> np.ndarray:
    """Return the log density without terms that are constant in eta, for repeated evaluation during integration."""
    if family == "gaussian":
        return -np.exp(-2 * t) * (y - eta) ** 2 / 2
    if family == "poisson":
        return y * eta - _clipped_exp(eta)
    if family == "gamma":
        return -np.exp(t) * eta - y * _clipped_exp(t - eta)
    if family == "negbinomial":
        trials, eta = y + np.exp(t), eta - t
    return y * eta - trials * np.maximum(np.log1p(_clipped_exp(eta)), eta)


def _clipped_exp(x: Values) -> Values:
    return np.exp(np.minimum(x, MAX_ETA))


def log_factorial(counts: np.ndarray) -> np.ndarray:
    unique_counts, inverse = np.unique(counts, return_inverse=True)
    return log_gamma(unique_counts + 1)[0][inverse]
