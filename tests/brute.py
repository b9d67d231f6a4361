"""Slow, in-memory reference implementations of the models, used to validate the distributed fits."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd

lgamma = np.vectorize(math.lgamma, otypes=[float])


def logistic(eta):
    return 1 / (1 + np.exp(-eta))


def normal(x, mean, sd):
    return -(((x - mean) / sd) ** 2) / 2


def student_t_log_density(x, df, location, scale):
    return -(df + 1) / 2 * np.log1p(((x - location) / scale) ** 2 / df)


def gamma(x, shape, rate):
    return (shape - 1) * np.log(x) - rate * x


def log_density(family: str, y, eta, dispersion=None, trials=1.0):
    if family == "gaussian":
        return normal(y, eta, dispersion) - np.log(dispersion * np.sqrt(2 * np.pi))
    if family == "poisson":
        return y * eta - np.exp(eta) - lgamma(y + 1)
    if family == "gamma":
        rate = dispersion / np.exp(eta)
        return (
            dispersion * np.log(rate) - lgamma(dispersion) + gamma(y, dispersion, rate)
        )
    if family == "negbinomial":
        log_binom_coef = lgamma(y + dispersion) - lgamma(dispersion) - lgamma(y + 1)
        return (
            log_binom_coef
            - dispersion * np.log1p(np.exp(eta) / dispersion)
            - y * np.log1p(dispersion / np.exp(eta))
        )
    log_binom_coef = lgamma(trials + 1) - lgamma(y + 1) - lgamma(trials - y + 1)
    return log_binom_coef + y * eta - trials * np.logaddexp(0, eta)


def log_prior(family: str, estimates: dict) -> float:
    """Return the unnormalised log prior density of a single-response model."""
    intercept_prior = {"gaussian": (6, 2), "bernoulli": (0, 1), "binomial": (0, 1)}.get(
        family, (2, 1)
    )
    wave_priors = {f"b_wave{wave}": intercept_prior for wave in (1, 2, 3)} | {
        f"hu_wave{wave}": (-1, 1) for wave in (1, 2, 3)
    }
    total = -estimates["shape"] if "gamma" in family else 0.0
    for name, value in estimates.items():
        if name.startswith(("b_", "hu_")):
            total += normal(value, *wave_priors.get(name, (0, 1)))
        elif name.startswith(("sigma", "sd_")):
            total += student_t_log_density(
                value, 5, 0, 3 if family == "gaussian" else 1
            )
    return total


def extract_factor_values(df: pd.DataFrame) -> dict[str, np.ndarray]:
    values = {
        name: df[name].to_numpy(float) for name in df.select_dtypes(["number", "bool"])
    }
    values |= {f"wave{wave}": values["wave"] == wave for wave in (1, 2, 3)} | {
        "intercept": np.ones(len(df))
    }
    if "exposure" in df:
        values |= {
            level: (df.exposure == level).to_numpy()
            for level in ("NotPresent", "Present")
        }
    return values


def linear_predictor(
    values: Mapping[str, np.ndarray], estimates: Mapping[str, float], prefix: str = "b"
) -> np.ndarray:
    eta = 0.0
    for name, effect in estimates.items():
        if name.startswith(f"{prefix}_"):
            for factor in name.removeprefix(f"{prefix}_").split(":"):
                if factor == "deer":
                    level_weights = np.array(
                        [0, 2 * estimates.get(f"simo_{name}", 0.5), 2]
                    )
                    effect = effect * level_weights[values["deer_rank"].astype(int) - 1]
                else:
                    effect = effect * values[factor]
            eta = eta + effect
    return eta


def expected(
    family: str, values: Mapping[str, np.ndarray], estimates: Mapping[str, float]
) -> np.ndarray:
    eta = linear_predictor(values, estimates)
    if family in ("bernoulli", "binomial"):
        return logistic(eta)
    if family == "hurdle_gamma":
        return np.exp(eta) * logistic(-linear_predictor(values, estimates, "hu"))
    return eta if family == "gaussian" else np.exp(eta)


def row_log_likelihoods(
    family: str,
    y: np.ndarray,
    values: Mapping[str, np.ndarray],
    estimates: Mapping[str, float],
):
    eta = linear_predictor(values, estimates)
    dispersion = estimates.get("shape", estimates.get("sigma"))
    if family != "hurdle_gamma":
        return log_density(
            family,
            y,
            eta,
            dispersion,
            values["trials"] if family == "binomial" else 1.0,
        )
    gamma_log_lik = np.where(
        y > 0, log_density("gamma", np.where(y > 0, y, 1), eta, dispersion), 0
    )
    return gamma_log_lik + log_density(
        "bernoulli", 1.0 * (y == 0), linear_predictor(values, estimates, "hu")
    )


def get_estimates(df: pd.DataFrame, **filters: str) -> dict[str, float]:
    for column, value in filters.items():
        df = df[df[column] == value]
    return dict(zip(df.parameter, df.estimate))


def newton_step(
    objective: Callable[[dict], float],
    estimates: Mapping[str, float],
    names: list[str],
    step: float = 1e-4,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Newton step and covariance matrix for the named parameters, using central differences."""

    def evaluate(offsets: np.ndarray) -> float:
        return objective(
            {
                **estimates,
                **{
                    name: estimates[name] + delta for name, delta in zip(names, offsets)
                },
            }
        )

    steps = step * np.maximum(1, np.abs([estimates[name] for name in names]))
    perturbations = np.diag(steps)
    gradient = np.array(
        [evaluate(delta / 20) - evaluate(-delta / 20) for delta in perturbations]
    ) / (steps / 10)
    hessian = np.zeros((len(names), len(names)))
    for i, j in zip(*np.tril_indices(len(names))):
        a, b = perturbations[i], perturbations[j]
        hessian[i, j] = hessian[j, i] = (
            evaluate(a + b) - evaluate(a - b) - evaluate(b - a) + evaluate(-a - b)
        ) / (4 * steps[i] * steps[j])
    assert np.linalg.eigvalsh(hessian).max() < 0, "not a peak"
    return np.linalg.solve(-hessian, gradient), np.linalg.inv(-hessian)
