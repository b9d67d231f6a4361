"""Marginalise group effects out of a likelihood, one hierarchy level at a time.

Each step reduces the groups at one level to summaries that are additive within the parent level, so
Spark can aggregate them between steps and no task needs more than one piece of a site.

Plots have too few visits for a normal approximation when the response is binary, so they use adaptive
Gauss-Hermite quadrature. Sites and regions have many visits and use the Laplace approximation. Both
are exact for a Gaussian response. Derivatives follow Louis (1982): the gradient is the posterior mean
of the scores, and the information is the posterior mean information minus the score covariance.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np

from coppice.models.families import LogDensity, log_density, eta_derivatives
from coppice.models.panel import Observations
from coppice.models.priors import Quadratic
from coppice.models.spec import Part
from coppice.protocol import WAVES

QUADRATURE_NODES = {
    "gaussian": 3,
    "poisson": 5,
    "negbinomial": 5,
    "gamma": 5,
    "binomial": 5,
    "bernoulli": 7,
}
MODE_STEPS, MODE_TOLERANCE = 50, 0.01

# Maximum variance of the linear predictor over which a site's curvature is assumed to change linearly.
# Without this cap, the correction would diverge at sites where a rare event is never observed.
LINEAR_VARIANCE = 4.0

# A visit's variance on the link scale grows as this power of the family's dispersion parameter.
VARIANCE_POWERS = {"sigma": 2, "shape": -1}


@cache
def normal_rule(nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return Gauss-Hermite nodes and weights for an expectation under the standard normal."""
    x, weights = np.polynomial.hermite_e.hermegauss(nodes)
    return x, weights / weights.sum()


class SiteLikelihoods(NamedTuple):
    """Per-site log-likelihood in site effects u and parameter change d: u'(h - Au/2 - Bd - Ds - Tsu/2).

    s holds the trailing entries of d: dispersion and plot standard deviation, the only parameters that affect
    a Gaussian site's curvature. D is 0 at the expansion point and accumulates terms from T on recentring.
    D and T are used only in gradients: the coefficients have no matching terms to balance them in the information.
    """

    h: np.ndarray
    A: np.ndarray
    B: np.ndarray
    D: np.ndarray
    T: np.ndarray

    def packed(self) -> np.ndarray:
        return np.concatenate(
            [terms.reshape(*self.h.shape, -1) for terms in self], axis=2
        )

    @classmethod
    def unpack(cls, packed: np.ndarray, part: Part) -> SiteLikelihoods:
        n_sites, n_effects, _ = packed.shape
        n_scales = bool(part.dispersion) + ("plot" in part.spreads)
        h, A, B, D, T = np.split(
            packed,
            np.cumsum([1, n_effects, len(part.columns) + n_scales, n_scales]),
            axis=2,
        )
        return cls(
            h[:, :, 0], A, B, D, T.reshape(n_sites, n_effects, n_effects, n_scales)
        )

    def recentred(
        self, origin: np.ndarray
    ) -> tuple[SiteLikelihoods, float, np.ndarray]:
        """Return the likelihoods recentred at ``origin``, with their total value and gradient at that point."""
        h, A, B, D, T = self
        h_shift = np.matvec(A, origin)
        D_shift = np.einsum("sije,sj->sie", T, origin)
        gradient = -np.tensordot(origin, B)
        gradient[B.shape[2] - D.shape[2] :] -= np.tensordot(origin, D + D_shift / 2)
        return (
            SiteLikelihoods(h - h_shift, A, B, D + D_shift, T),
            np.sum(origin * (h - h_shift / 2)),
            gradient,
        )


def posterior_covariance(prior_cov: np.ndarray, information: np.ndarray) -> np.ndarray:
    """Compute inv(inv(prior_cov) + information) in a form that allows a singular prior covariance."""
    if information.shape[-1] == 1:
        return prior_cov / (1 + prior_cov * information)
    precision_ratio = np.eye(information.shape[-1]) + prior_cov @ information
    return np.linalg.solve(
        precision_ratio, np.broadcast_to(prior_cov, precision_ratio.shape)
    )


def posterior_mean(
    prior_mean: np.ndarray, prior_cov: np.ndarray, h: np.ndarray, A: np.ndarray
) -> np.ndarray:
    """Compute the posterior mean for a normal prior and the log-likelihood u'(h - Au/2)."""
    return prior_mean + np.matvec(
        posterior_covariance(prior_cov, A), h - np.matvec(A, prior_mean)
    )


def wave_loadings(part: Part, waves: np.ndarray) -> np.ndarray:
    """Return an indicator matrix of the site effects that apply in each of the ``waves``."""
    return np.c_[
        np.ones(len(waves)), np.equal.outer(waves, part.model.groups.site_waves)
    ]


def _apply_weights(terms: LogDensity, weights: np.ndarray) -> LogDensity:
    """Multiply the terms by ``weights`` in place. Arrays shared by several terms are scaled only once."""
    for term in {id(term): term for term in terms if np.ndim(term)}.values():
        term *= weights
    return terms


def sum_log_likelihood(part: Part, theta: np.ndarray, data: Observations) -> Quadratic:
    """Sum the log-likelihood, gradient and information over independent rows."""
    design = data.design.rows(0, slice(None))
    y = data.y[0]
    eta = theta[: len(design)] @ design
    terms = log_density(
        part.family, y, np.ravel(data.trials), eta, part.log_dispersion(theta)
    )
    if part.model.weights:
        terms = _apply_weights(terms, data.seen[0])
    gradient = design @ terms.d_e
    information = (design * -terms.d_ee) @ design.T
    if part.dispersion:
        cross_info = -(design @ terms.d_et)[:, None]
        gradient = np.append(gradient, terms.d_t.sum())
        information = np.block(
            [[information, cross_info], [cross_info.T, -terms.d_tt.sum()]]
        )
    return Quadratic(terms.value.sum(), gradient, information)


class PlotLikelihoods:
    """Likelihoods of a block's plots at given parameters. A plot's effect is ``sd`` times a standard normal b.

    The last axis of every array indexes units. Plot-level values are repeated for each unit of the plot.
    """

    def __init__(
        self, part: Part, theta: np.ndarray, data: Observations, piece_ids: np.ndarray
    ):
        self.part, self.data = part, data
        self.fixed = data.design.times(theta[: len(part.columns)])
        self.sd = part.spread(theta, "plot")
        self.t = part.log_dispersion(theta)
        self.loadings = wave_loadings(part, data.waves)
        self.settled = True
        self.mode_terms = None
        is_site_start = np.diff(piece_ids[data.units], prepend=-1) != 0
        self.site_starts = np.flatnonzero(is_site_start)
        self.site = np.cumsum(is_site_start) - 1

    def per_site(self, values: np.ndarray) -> np.ndarray:
        """Sum the last axis by site and move the site axis to the front."""
        return np.moveaxis(np.add.reduceat(values, self.site_starts, axis=-1), -1, 0)

    def offsets(self, site_effects: np.ndarray) -> np.ndarray:
        """Return the site effects' contribution to the linear predictor, by wave and unit."""
        return (self.loadings @ site_effects.T).take(self.site, axis=1)

    def joint_mode(
        self, prior_mean: np.ndarray, prior_cov: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the joint mode of the site effects and b, and the precision of b.

        Sets ``settled`` to False if Newton's method reaches the iteration limit without converging. Stores each
        site's final h and A in ``mode_terms``; these are summed to locate the mode of a split site.
        """
        data, Z = self.data, self.loadings
        u, b = prior_mean.copy(), np.zeros(len(self.site))
        max_step = np.inf if self.part.family == "gaussian" else 0.85
        for _ in range(MODE_STEPS):
            eta = self.fixed + self.offsets(u) + self.sd * b
            d_e, d_ee = eta_derivatives(
                self.part.family, data.y, data.trials, eta, self.t
            )
            score, weight = d_e * data.seen, -d_ee * data.seen
            precision = 1 + self.sd**2 * data.plot_totals(weight.sum(axis=0))
            conditional_step = (
                self.sd * data.plot_totals(score.sum(axis=0)) - b
            ) / precision
            unit_coupling = self.sd * (Z.T @ weight)
            coupling = data.plot_totals(unit_coupling)

            A = np.einsum("sw,wi,wj->sij", self.per_site(weight), Z, Z)
            A -= self.per_site(unit_coupling[:, None] * (coupling / precision))
            h = self.per_site(
                Z.T @ score - unit_coupling * conditional_step
            ) + np.matvec(A, u)
            du = posterior_mean(prior_mean, prior_cov, h, A) - u
            site_step_sizes = np.abs(du @ Z.T).max(axis=1)
            du /= np.maximum(1, site_step_sizes / max_step)[:, None]
            db = (
                conditional_step
                - (coupling * du.T.take(self.site, axis=1)).sum(axis=0) / precision
            )
            plot_step_sizes = np.abs(self.sd * db)
            u = u + du
            b = b + db / np.maximum(1, plot_step_sizes / max_step)
            if (
                np.isinf(max_step)
                or not max(site_step_sizes.max(), plot_step_sizes.max())
                > MODE_TOLERANCE
            ):
                break
        else:
            self.settled = False
        self.mode_terms = np.concatenate([h[:, :, None], A], axis=2)
        return u, b, precision

    def quadrature(
        self, site_effects: np.ndarray, mode: np.ndarray, precision: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, LogDensity]:
        """Return plot log-likelihoods given site effects, plus the nodes for b, their weights and log densities."""
        x, weights = normal_rule(
            QUADRATURE_NODES[self.part.family] if "plot" in self.part.spreads else 1
        )
        b = mode + x[:, None] / np.sqrt(precision)
        eta = self.fixed + self.offsets(site_effects) + self.sd * b[:, None]
        terms = _apply_weights(
            log_density(self.part.family, self.data.y, self.data.trials, eta, self.t),
            self.data.seen,
        )
        log_mass = (
            self.data.plot_totals(terms.value.sum(axis=1))
            - b**2 / 2
            + (np.log(weights) + x**2 / 2)[:, None]
        )
        max_log_mass = log_mass.max(axis=0)
        mass = np.exp(log_mass - max_log_mass)
        total = mass.sum(axis=0)
        return (
            (max_log_mass + np.log(total / np.sqrt(precision)))[self.data.plot_starts],
            b,
            mass / total,
            terms,
        )


class _PlotDerivatives:
    """Derivatives of the plot log-likelihoods, computed from row-level derivatives at the nodes for b.

    The *scales* are t and sd, if the part has them. Within-plot covariances are summed over units, pairing a
    unit-level term with a plot-level total, so the cost is linear in the number of rows per plot.
    """

    def __init__(
        self,
        plots: PlotLikelihoods,
        b: np.ndarray,
        weights: np.ndarray,
        terms: LogDensity,
    ):
        self.plots = plots
        self.weights = weights
        self.terms = terms
        self.slope, self.bend = self.mean(terms.d_e), self.mean(terms.d_ee)
        self.centred = terms.d_e - self.slope
        # For each scale, collect its effect on the first and second eta derivatives, its score and its curvature.
        self.scales = []
        scores = [plots.loadings.T @ terms.d_e]
        curvatures = []
        b = b[:, None]
        if plots.part.dispersion:
            self.scales.append((terms.d_et, terms.d_eet))
            scores.append(terms.d_t.sum(axis=1, keepdims=True))
            curvatures.append(self.mean(terms.d_tt).sum())
        if "plot" in plots.part.spreads:
            self.scales.append((b * terms.d_ee, b * terms.d_eee))
            scores.append(b * terms.d_e.sum(axis=1, keepdims=True))
            curvatures.append(self.mean(terms.d_ee, b[:, 0] ** 2).sum())

        n_effects = plots.loadings.shape[1]
        scores = np.concatenate(scores, axis=1)
        gradient = self.mean(scores)
        self.scale_gradient = gradient[n_effects:].sum(axis=1)
        centred = scores - gradient
        self.unit_site_scores, unit_scale_scores = np.split(
            centred, [n_effects], axis=1
        )
        self.site_scores, self.scale_scores = np.split(
            plots.data.plot_totals(centred), [n_effects], axis=1
        )
        self.between_scales = self.mean_product(
            unit_scale_scores, self.scale_scores
        ).sum(axis=2) + np.diag(curvatures)
        if len(self.scales) == 2:
            self.between_scales += self.mean(terms.d_et, b[:, 0]).sum() * (
                1 - np.eye(2)
            )

    def mean(
        self, node_values: np.ndarray, multiplier: np.ndarray | float = 1.0
    ) -> np.ndarray:
        return np.einsum("qp,qcp->cp", self.weights * multiplier, node_values)

    def mean_product(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.einsum("qap,qbp->abp", left * self.weights[:, None], right)

    def with_site_effects(self) -> np.ndarray:
        """Return mixed partial derivatives with respect to each site effect and each row's linear predictor."""
        return (
            self.mean_product(self.site_scores, self.centred)
            + self.plots.loadings.T[:, :, None] * self.bend
        )

    def with_scales(self) -> np.ndarray:
        """Return mixed partial derivatives with respect to each scale and each row's linear predictor."""
        partials = self.mean_product(self.scale_scores, self.centred)
        for scale, (d_slope, _) in enumerate(self.scales):
            partials[scale] += self.mean(d_slope)
        return partials

    def between_coefficients(self) -> np.ndarray:
        data = self.plots.data
        if not data.ragged:
            diagonal = np.eye(len(self.bend))[:, :, None] * self.bend
            return data.design.unit_squares(
                self.mean_product(self.centred, self.centred) + diagonal
            )
        scores = np.vstack(
            data.design.group_totals(
                self.centred * np.sqrt(self.weights[:, None]), data.plot_starts
            )
        )
        return scores.T @ scores + data.design.squares(self.bend)

    def curvature_slopes(self) -> np.ndarray:
        """Return T of :class:`SiteLikelihoods`: the derivative of each site's curvature with respect to each scale."""
        Z = self.plots.loadings
        sum_by_site = self.plots.per_site
        T = np.zeros(
            (len(self.plots.site_starts), Z.shape[1], Z.shape[1], len(self.scales))
        )
        for scale, (d_slope, d_curvature) in enumerate(self.scales):
            score = self.scale_scores[:, scale]
            diagonal = sum_by_site(
                self.mean(d_curvature) + self.mean(self.terms.d_ee, score)
            )
            score_change = Z.T @ d_slope + self.unit_site_scores * score[:, None] / 2
            cross_term = sum_by_site(self.mean_product(score_change, self.site_scores))
            T[..., scale] = -(
                np.einsum("sw,wi,wj->sij", diagonal, Z, Z)
                + cross_term
                + np.swapaxes(cross_term, 1, 2)
            )
        return T

    def skew(self, covariance: np.ndarray) -> np.ndarray:
        """Return the skewness correction to each row's slope from averaging over site effects with ``covariance``."""
        Z = self.plots.loadings
        site = self.plots.site
        terms = self.terms
        variance = np.einsum("wi,sij,wj->ws", Z, covariance, Z).take(site, axis=1)
        leverage = np.einsum(
            "ijp,qjp->qip",
            np.moveaxis(covariance, 0, -1).take(site, axis=2),
            self.site_scores,
        )
        curvature = self.plots.data.plot_totals(
            np.einsum("wp,qwp->qp", variance, terms.d_ee)
        )
        curvature += (leverage * self.site_scores).sum(axis=1)
        direct_term = variance / 2 * self.mean(terms.d_eee) + self.mean(
            Z @ leverage * terms.d_ee
        )
        return direct_term + self.mean(self.centred, curvature / 2)


def skew_covariance(part: Part, prior_cov: np.ndarray, A: np.ndarray) -> np.ndarray:
    """Return the covariance of a complete site's effects used in the skewness correction."""
    Z = wave_loadings(part, np.union1d(WAVES, part.model.groups.site_waves))
    return posterior_covariance(prior_cov, A + Z.T @ Z / LINEAR_VARIANCE)


def integrate_plots(
    plots: PlotLikelihoods,
    prior_mean: np.ndarray,
    prior_cov: np.ndarray,
    pieces: np.ndarray,
    split_cov: np.ndarray,
) -> tuple[Quadratic, SiteLikelihoods]:
    """Integrate out the plot effects, returning the total at zero site effects and the per-site terms.

    Each site is expanded around the mode of its effects. Pieces of a split site cannot find that mode independently,
    so a ``prior_cov`` of 0 fixes them there and ``split_cov`` supplies the complete site's :func:`skew_covariance`.
    """
    design, Z = plots.data.design, plots.loadings
    site_mode, plot_mode, precision = plots.joint_mode(prior_mean, prior_cov)
    values, *nodes = plots.quadrature(site_mode, plot_mode, precision)
    derivs = _PlotDerivatives(plots, *nodes)
    slope = derivs.slope
    site_partials = derivs.with_site_effects()
    scale_partials = derivs.with_scales()
    A = -(plots.per_site(site_partials) @ Z)
    if plots.part.family != "gaussian":
        slope = slope + derivs.skew(
            skew_covariance(plots.part, prior_cov, A * pieces[:, None, None])
            + split_cov
        )

    cross_hessian = design.totals(scale_partials).T
    information = -np.block(
        [
            [derivs.between_coefficients(), cross_hessian],
            [cross_hessian.T, derivs.between_scales],
        ]
    )
    gradient = np.r_[design.totals(slope[None])[0], derivs.scale_gradient]

    coefficient_partials = design.group_totals(
        site_partials, plots.site_starts
    ).swapaxes(0, 1)
    B = -np.concatenate(
        [coefficient_partials, (plots.per_site(scale_partials) @ Z).mT], axis=2
    )
    T = derivs.curvature_slopes()
    sites_at_mode = SiteLikelihoods(
        plots.per_site(slope) @ Z, A, B, np.zeros_like(T[:, 0]), T
    )
    sites, value_offset, gradient_offset = sites_at_mode.recentred(-site_mode)
    information[-1, -1] -= _sd_curvature(gradient_offset[-1], plots.sd)
    return (
        Quadratic(values.sum() + value_offset, gradient + gradient_offset, information),
        sites,
    )


def _sd_curvature(slope: float, sd: float) -> float:
    """Return the second derivative with respect to ``sd`` of a term that is linear in the plot variance."""
    return slope / sd if abs(sd) > 1e-12 else 0.0


def integrate_sites(
    sites: SiteLikelihoods, part: Part, theta: np.ndarray, region_effect: float
) -> Quadratic:
    """Integrate out complete sites' effects and return their contribution in all parameters up to the site level."""
    factor = part.site_factor(theta)
    A = sites.A
    prior_cov = factor @ factor.T
    prior_mean = region_effect * np.eye(len(factor))[0]
    covariance = posterior_covariance(prior_cov, A)
    mean = np.matvec(covariance, sites.h - A @ prior_mean)
    (score, _, B, _, T), value, gradient = sites.recentred(prior_mean + mean)
    value -= (
        np.sum(score * mean)
        + np.linalg.slogdet(np.eye(len(prior_cov)) + prior_cov @ A)[1].sum()
    ) / 2
    gradient[B.shape[2] - T.shape[3] :] -= np.tensordot(covariance, T, 3) / 2
    cov_B = covariance @ B

    # Compute each site's marginal precision and the prior covariance's derivative for each Cholesky factor entry.
    precision = A - A @ covariance @ A
    rows, columns = np.tril_indices(len(factor))
    d_prior = np.eye(len(factor))[rows, :, None] * factor.T[columns, None, :]
    d_prior = d_prior + np.swapaxes(d_prior, 1, 2)
    excess_score_cov = score.T @ score - precision.sum(axis=0)
    d_prior_score = np.einsum("kij,sj->sik", d_prior, score)
    precision_d_prior = precision[:, None] @ d_prior
    factor_info = (
        np.tensordot(d_prior_score, precision @ d_prior_score, ([0, 1], [0, 1]))
        - np.tensordot(precision_d_prior, precision_d_prior, ([0, 2, 3], [0, 3, 2])) / 2
        - excess_score_cov[np.ix_(rows, rows)] * np.equal.outer(columns, columns)
    )
    cross_info = np.tensordot(B - A @ cov_B, d_prior_score, ([0, 1], [0, 1]))
    lower_level_info = -np.tensordot(B, cov_B, ([0, 1], [0, 1]))
    lower_level_info[-1, -1] -= _sd_curvature(gradient[-1], part.spread(theta, "plot"))
    if part.dispersion:
        scale_slice = slice(len(part.columns), None)
        cross_term, scale_term = _determinant_curvature(
            sites, covariance, d_prior, VARIANCE_POWERS[part.dispersion]
        )
        cross_info[scale_slice] += cross_term
        lower_level_info[scale_slice, scale_slice] += scale_term
    information = np.block(
        [[lower_level_info, cross_info], [cross_info.T, factor_info]]
    )
    return Quadratic(
        value, np.r_[gradient, np.tensordot(d_prior, excess_score_cov) / 2], information
    )


def _determinant_curvature(
    sites: SiteLikelihoods, covariance: np.ndarray, d_prior: np.ndarray, power: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the site log determinants' contribution to the scale information, which matters for small sites.

    Assumes the inverse of A is linear in the visit and plot variances, which holds for balanced plots.
    """
    T = np.moveaxis(sites.T, 3, 1)
    shrinkage = (np.eye(covariance.shape[1]) - covariance @ sites.A)[:, None]
    cross_term = (
        np.tensordot(
            T,
            shrinkage @ d_prior @ np.swapaxes(shrinkage, 2, 3),
            ([0, 2, 3], [0, 2, 3]),
        )
        / 2
    )
    left = covariance[:, None] @ T
    right = (
        np.linalg.pinv(np.nan_to_num(sites.A), 1e-8, hermitian=True) - covariance / 2
    )[:, None] @ T
    scale_term = np.tensordot(left, right, ([0, 2, 3], [0, 3, 2]))
    scale_term[0, 0] += power * np.einsum("sii->", left[:, 0]) / 2
    return cross_term, scale_term


# The sum over a region's sites is exactly quadratic in the region effect, so three points determine it.
REGION_EVAL_POINTS = (-1.0, 0.0, 1.0)


def integrate_region(
    evaluations: list[Quadratic], sd: float
) -> tuple[Quadratic, float, float]:
    """Integrate out a region's effect, returning its contribution and the effect's posterior mean and variance.

    ``evaluations`` are the totals over its sites at :data:`REGION_EVAL_POINTS`; their last parameter is ``sd``.
    """

    def fit_quadratic(field: str) -> tuple:
        lower, middle, upper = (
            getattr(evaluation, field) for evaluation in evaluations
        )
        return middle, (upper - lower) / 2, (upper + lower) / 2 - middle

    (v0, v1, v2), (g0, g1, g2), (i0, i1, i2) = map(fit_quadratic, Quadratic._fields)
    precision = 1 - 2 * v2 * sd**2
    mean = sd * v1 / precision
    x, weights = normal_rule(3)
    c = mean + x / np.sqrt(precision)
    r = sd * c

    scores = g0 + np.outer(r, g1) + np.outer(r**2, g2)
    scores[:, -1] = c * (v1 + 2 * v2 * r)
    gradient = weights @ scores
    information = i0 + i1 * (weights @ r) + i2 * (weights @ r**2)
    information[-1] = information[:, -1] = -(weights * c) @ (g1 + 2 * np.outer(r, g2))
    information[-1, -1] = -2 * v2 * (weights @ c**2)
    information -= (scores - gradient).T * weights @ (scores - gradient)
    value = v0 + (precision * mean**2 - np.log(precision)) / 2
    return Quadratic(value, gradient, information), sd * mean, sd**2 / precision
