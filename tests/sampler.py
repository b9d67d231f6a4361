"""A basic Hamiltonian Monte Carlo (HMC) sampler for a model part's exact posterior, including all group effects."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd

from coppice.models.catalogue import WAVE_MEANS
from coppice.models.priors import Flat
from coppice.models.spec import Model, Part
from coppice.protocol import VISIT
from tests import brute


class ExactPosterior:
    """Posterior parameterised with log scales, logit shares and non-centred group effects."""

    def __init__(self, part: Part, rows: pd.DataFrame):
        rows = rows[rows.y > 0] if part.family == "gamma" else rows
        values = brute.extract_factor_values(rows)
        groups = part.model.groups
        terms = part.model.terms
        self.part = part
        self.y = 1.0 * (values["y"] == 0) if part.prefix == "hu" else values["y"]
        self.trials = values["trials"] if part.family == "binomial" else 1.0
        self.counts, self.repeats = np.unique(self.y, return_counts=True)
        values["deer"] = np.full(len(rows), 2.0)
        design = np.array(
            [
                np.prod([values[name] for name in term.split(":")], axis=0)
                for term in terms
            ],
            float,
        ).T
        is_ordinal = np.array(["deer" in term for term in terms])
        rank = values.get("deer_rank", values["deer"])[:, None]
        self.fixed = design * (~is_ordinal | (rank == 3))
        self.shared = design * (is_ordinal & (rank == 2))

        group_keys = {"plot": ["site_no", "plot_no"], "region": ["awi_region"]}
        self.members = {
            name: rows.groupby(key).ngroup().to_numpy()
            for name, key in group_keys.items()
            if name in part.spreads
        }
        self.site = rows.groupby("site_no").ngroup().to_numpy()
        self.waves = np.array(
            [
                values["intercept"],
                *(values[f"wave{wave}"] for wave in groups.site_waves),
            ]
        ).T
        # Normalising the rows of a Gaussian matrix with one extra column gives a uniform prior on correlation matrices.
        n_site_effects = self.waves.shape[1]
        mix_shape = (n_site_effects, n_site_effects + 1)
        shapes = {
            "b": len(terms),
            "share": len(terms),
            "t": 1,
            "sd_site": n_site_effects,
            "mix": mix_shape,
        }
        shapes["site"] = (self.site.max() + 1, mix_shape[1])
        for name, group_ids in self.members.items():
            shapes |= {f"sd_{name}": 1, name: group_ids.max() + 1}
        self.shapes = shapes
        self.ends = np.cumsum([np.prod(shape) for shape in shapes.values()])

    def split(self, x: np.ndarray) -> dict[str, np.ndarray]:
        segments = zip(self.shapes.items(), [0, *self.ends], self.ends)
        return {
            name: x[start:end].reshape(shape) for (name, shape), start, end in segments
        }

    def likelihood(self, eta: np.ndarray, k: float) -> tuple[float, np.ndarray, float]:
        """Return the log-likelihood up to a constant, and its gradients in eta and log(k), for dispersion k."""
        y = self.y
        family = self.part.family
        mu = np.exp(eta)
        if family == "gaussian":
            scaled_rss = np.sum((y - eta) ** 2) / k**2
            return (
                -scaled_rss / 2 - len(y) * np.log(k),
                (y - eta) / k**2,
                scaled_rss - len(y),
            )
        if family == "poisson":
            return np.sum(y * eta - mu), y - mu, 0.0
        if family in ("bernoulli", "binomial"):
            return (
                np.sum(y * eta - self.trials * np.log1p(mu)),
                y - self.trials * mu / (1 + mu),
                0.0,
            )
        k_stencil = k * np.exp([-1e-5, 0, 1e-5])
        log_norm = -len(y) * brute.lgamma(k_stencil)
        if family == "gamma":
            kernel = k * np.sum(np.log(k * y / mu) - y / mu)
            grad_eta = k * (y / mu - 1)
            grad_log_k = kernel + k * len(y)
        else:
            log_norm += brute.lgamma(k_stencil[:, None] + self.counts) @ self.repeats
            grad_eta = k * (y - mu) / (k + mu)
            log_ratio = np.log1p(mu / k)
            kernel = np.sum(y * (eta - np.log(k)) - (y + k) * log_ratio)
            grad_log_k = -np.sum(k * log_ratio + grad_eta)
        return (
            kernel + log_norm[1],
            grad_eta,
            grad_log_k + (log_norm[2] - log_norm[0]) / 2e-5,
        )

    def density(self, x: np.ndarray) -> tuple[float, np.ndarray]:
        part = self.part
        params = self.split(x)
        gradient = np.zeros(len(x))
        if not np.abs(x).max() < 30:
            return -np.inf, gradient
        grads = self.split(gradient)
        share = brute.logistic(params["share"])
        norms = np.linalg.norm(params["mix"], axis=1)[:, None]
        corr_factor = params["mix"] / norms
        sds = np.exp(params["sd_site"])[:, None]
        eta = self.fixed @ params["b"] + self.shared @ (params["b"] * share)
        eta += ((params["site"] @ (sds * corr_factor).T)[self.site] * self.waves).sum(
            axis=1
        )
        for name, group_ids in self.members.items():
            eta += np.exp(params[f"sd_{name}"]) * params[name][group_ids]
        logp, grad_eta, grads["t"][0] = self.likelihood(eta, np.exp(params["t"][0]))

        grads["b"][:] = grad_eta @ self.fixed + grad_eta @ self.shared * share
        grads["share"][:] = (
            grad_eta @ self.shared * params["b"] * share * (1 - share) + 1 - 2 * share
        )
        logp += np.log(share * (1 - share)).sum()
        site_grads = np.array(
            [np.bincount(self.site, grad_eta * wave) for wave in self.waves.T]
        )
        grads["site"][:], grad_factor = site_grads.T @ (sds * corr_factor), sds * (
            site_grads @ params["site"]
        )
        grads["sd_site"][:] = (grad_factor * corr_factor).sum(axis=1)
        grads["mix"][:] = (
            grad_factor - corr_factor * grads["sd_site"][:, None]
        ) / norms
        for name, group_ids in self.members.items():
            grads[name][:] = np.exp(params[f"sd_{name}"]) * np.bincount(
                group_ids, grad_eta
            )
            grads[f"sd_{name}"][:] = grads[name] @ params[name]

        for name in ("mix", "site", *self.members, *([] if part.dispersion else ["t"])):
            logp, grads[name][:] = (
                logp - np.sum(params[name] ** 2) / 2,
                grads[name] - params[name],
            )
        for i, name in enumerate(part.coefficients):
            log_prior = part.prior(name).at(params["b"][[i]])
            logp, grads["b"][i] = (
                logp + log_prior.value,
                grads["b"][i] + log_prior.gradient[0],
            )
        scale_priors = {
            f"sd_{name}": part.prior(part.group_name("sd", name))
            for name in ("site", *self.members)
        }
        for name, prior in (
            scale_priors
            | ({"t": part.prior(part.dispersion)} if part.dispersion else {})
        ).items():
            for i, scale in enumerate(np.exp(params[name])):
                log_prior = prior.at(np.array([scale]))
                bound_penalty = (
                    (scale / prior.upper) ** 6 if isinstance(prior, Flat) else 0.0
                )
                logp += log_prior.value + np.log(scale) - bound_penalty
                grads[name][i] += scale * log_prior.gradient[0] + 1 - 6 * bound_penalty
        return logp, gradient

    def sample(self, draws: int, leapfrog_steps: int = 30) -> list[dict[str, float]]:
        """Draw the named parameters after an equally long warm-up that tunes the step size and parameter scales."""
        rng = np.random.default_rng(0)
        x, scale, step_size, chain = (
            np.zeros(self.ends[-1]),
            np.ones(self.ends[-1]),
            0.02,
            [],
        )
        for name, param in self.split(x).items():
            param[:] = (
                -1.0
                if name.startswith("sd_")
                else rng.normal(size=param.shape) * (name == "mix")
            )
        if self.part.family in ("poisson", "negbinomial", "gamma"):
            is_intercept = np.isin(
                self.part.model.terms,
                ["intercept"] if "intercept" in self.part.columns else WAVE_MEANS,
            )
            self.split(x)["b"][is_intercept] = np.log(self.y.mean())
        self.split(scale)["b"][:] = 1 / np.maximum(1, np.abs(self.fixed).max(axis=0))
        with np.errstate(all="ignore"):
            logp, gradient = self.density(x)
            for iteration in range(2 * draws):
                momentum, epsilon = (
                    rng.normal(size=len(x)),
                    step_size * rng.uniform(0.3, 1.2) * scale,
                )
                energy, new_x, new_gradient = (
                    momentum @ momentum / 2 - logp,
                    x,
                    gradient,
                )
                for _ in range(leapfrog_steps):
                    momentum = momentum + epsilon * new_gradient / 2
                    new_x = new_x + epsilon * momentum
                    new_logp, new_gradient = self.density(new_x)
                    momentum = momentum + epsilon * new_gradient / 2
                accept_prob = np.exp(
                    min(
                        0.0,
                        np.nan_to_num(
                            energy + new_logp - momentum @ momentum / 2, nan=-np.inf
                        ),
                    )
                )
                if rng.random() < accept_prob:
                    x, logp, gradient = new_x, new_logp, new_gradient
                chain.append(x)
                if iteration < draws:
                    step_size *= np.exp(
                        (accept_prob - 0.8) * (0.3 if iteration < 0.8 * draws else 0.05)
                    )
                    if iteration in (draws // 3, 2 * draws // 3):
                        scale = np.std(chain[iteration // 2 :], axis=0) + 0.01
        return [self.named(self.split(x)) for x in chain[draws:]]

    def named(self, params: dict[str, np.ndarray]) -> dict[str, float]:
        part = self.part
        corr_factor = params["mix"] / np.linalg.norm(params["mix"], axis=1)[:, None]
        values = dict(zip(part.coefficients, params["b"]))
        values |= {
            f"simo_{name}": share
            for name, share in zip(part.coefficients, brute.logistic(params["share"]))
        }
        log_sds = dict(zip(part.site_effects, params["sd_site"])) | {
            name: params[f"sd_{name}"][0] for name in self.members
        }
        values |= {
            part.group_name("sd", effect): np.exp(log_sd)
            for effect, log_sd in log_sds.items()
        }
        effects = [effect.removeprefix("site_") for effect in part.site_effects]
        for (effect_a, row_a), (effect_b, row_b) in combinations(
            zip(effects, corr_factor), 2
        ):
            values[part.group_name("cor", effect_a, effect_b)] = row_a @ row_b
        return values | (
            {part.dispersion: np.exp(params["t"][0])} if part.dispersion else {}
        )


def exact_draws(
    model: Model, rows: pd.DataFrame, draws: int = 500
) -> list[dict[str, float]]:
    """Return posterior draws of all model parameters, using column ``y`` as the response.

    The chain amplifies floating-point summation error, so the rows are sorted to make the draws reproducible.
    """
    rows = rows.sort_values(list(VISIT))
    draws_by_part = [ExactPosterior(part, rows).sample(draws) for part in model.parts]
    return [part_draws[0] | part_draws[-1] for part_draws in zip(*draws_by_part)]


def expected_draws(
    model: Model, draws: list[dict[str, float]], cells: pd.DataFrame
) -> np.ndarray:
    """Return the expected responses, with one row per draw and one column per cell."""
    values = brute.extract_factor_values(cells)
    return np.array([brute.expected(model.family, values, draw) for draw in draws])


def assert_close(
    exact: np.ndarray, estimate: pd.Series, lower: pd.Series, upper: pd.Series
) -> None:
    """Assert that estimates are within 0.6 posterior SDs of the exact medians and interval widths are similar."""
    assert np.max(np.abs(estimate - np.median(exact, axis=0)) / exact.std(axis=0)) < 0.6
    width_ratios = (upper - lower) / np.ptp(
        np.quantile(exact, [0.025, 0.975], axis=0), axis=0
    )
    assert (
        0.6 < width_ratios.median() < 1.25 and width_ratios.between(0.5, 2).all()
    ), list(width_ratios)
