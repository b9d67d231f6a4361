"""Approximate a hierarchical part's posterior as a mixture over the covariance of its site and region effects.

A single normal approximates that covariance poorly: having few regions produces a heavy tail, and a standard
deviation indistinguishable from 0 concentrates at that boundary regardless of the number of sites. Conditional
on the covariance, the coefficients are approximately normal (Rue, Martino and Chopin 2009). A fixed set of
covariances is therefore placed around the estimate, and each one's normal component and importance weight are
computed in closed form from the site aggregates. This takes one extra pass shared by all parts, plus further
passes for parts whose points cover the posterior poorly. The same method is used at every data size, and no
component is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from coppice.models.newton import step_priors
from coppice.models.panel import Panel, read_blocks
from coppice.models.passes import (
    KEY,
    SUMS_SCHEMA,
    PartialSums,
    Trial,
    reduce_sums,
    integrate_block_plots,
    merge_task_sums,
)
from coppice.models.spec import Part

# A part with n covariance parameters uses POINTS_PER_AXIS * n**2 integration points.
POINTS_PER_AXIS = 24
# A single weakly identified standard deviation has a heavy tail, so use up to TAIL_POINTS to maintain the spacing.
TAIL_POINTS, WELL_KNOWN_LOG_SD = 96, 0.08
# Regenerate the points, for at most MIXTURE_PASSES passes in total, until the effective sample size reaches
# EFFECTIVE_POINTS per parameter. A fit that ends below half of that target has not converged.
MIXTURE_PASSES, EFFECTIVE_POINTS = 12, 8
SITES_PER_STEP = 32


class Mixture(NamedTuple):
    """Weighted parameter vectors, each centring a normal over the coefficients with ``scales`` along shared ``axes``.

    ``blur`` is the relative width of the interval each point represents, per site or region standard deviation.
    """

    weights: np.ndarray
    centres: np.ndarray
    axes: np.ndarray
    scales: np.ndarray
    blur: np.ndarray

    @classmethod
    def single(cls, part: Part, theta: np.ndarray, precision: np.ndarray) -> Mixture:
        n_coefs = len(part.columns)
        axes = np.linalg.inv(np.linalg.cholesky(precision[:n_coefs, :n_coefs])).T
        return cls(
            np.ones(1),
            theta[None],
            axes,
            np.ones((1, n_coefs)),
            np.zeros((1, len(part.upper_spreads))),
        )

    def support(self, part: Part) -> float:
        """Return the effective sample size as a fraction of the target."""
        return float(
            1
            / np.sum(self.weights**2)
            / EFFECTIVE_POINTS
            / sum(map(len, part.upper_spreads.values()))
        )


class _IntegrationPoints(NamedTuple):
    """Parameter vectors that differ in their covariance parameters, with the prior mass each represents."""

    trial: Trial
    thetas: np.ndarray
    log_mass: np.ndarray
    blur: np.ndarray


def _to_unconstrained(part: Part, thetas: np.ndarray) -> np.ndarray:
    """Map each site or region effect to the arctanh of its partial correlations, then its log standard deviation."""
    columns = []
    for indices in part.upper_spreads.values():
        entries = thetas[:, indices]
        tail_norms = np.sqrt(np.cumsum(entries[:, ::-1] ** 2, axis=1))[:, ::-1]
        columns += [
            np.arcsinh(entries[:, :-1] / tail_norms[:, 1:]),
            np.log(tail_norms[:, :1]),
        ]
    return np.hstack(columns)


def _sd_columns(part: Part) -> np.ndarray:
    return np.cumsum([len(indices) for indices in part.upper_spreads.values()]) - 1


def _points_around_estimate(trial: Trial, precision: np.ndarray) -> _IntegrationPoints:
    part = trial.part
    centre, *perturbed = _to_unconstrained(
        part, trial.theta + 1e-7 * np.eye(part.size + 1, part.size, -1)
    )
    jacobian = (np.array(perturbed) - centre) / 1e-7
    return _build_lattice_points(
        trial, centre, np.linalg.solve(np.linalg.cholesky(precision), jacobian)
    )


def _points_around_mixture(trial: Trial, mixture: Mixture) -> _IntegrationPoints:
    """Recentre the points on the weighted mean. A lower effective sample size retains more of the previous spread."""
    values = _to_unconstrained(trial.part, mixture.centres)
    sd_cols = _sd_columns(trial.part)
    weights = mixture.weights
    centre = weights @ values
    centre[sd_cols] = np.log(weights @ np.exp(values[:, sd_cols]))
    deltas = values - centre
    deltas[:, sd_cols] = np.maximum(deltas[:, sd_cols], 0) + np.expm1(
        np.minimum(deltas[:, sd_cols], 0)
    )
    return _build_lattice_points(
        trial,
        centre,
        deltas * np.sqrt(weights + weights @ weights / len(weights))[:, None],
    )


def _build_lattice_points(
    trial: Trial, centre: np.ndarray, deviations: np.ndarray
) -> _IntegrationPoints:
    """Map a uniform lattice to a heavy-tailed Tukey lambda distribution scaled by the ``deviations`` Gram matrix."""
    part = trial.part
    theta = trial.theta
    n_dims = len(centre)
    root = np.linalg.qr(deviations, mode="r")
    n_tail_points = min(
        int(POINTS_PER_AXIS * abs(root[0, 0]) / WELL_KNOWN_LOG_SD), TAIL_POINTS
    )
    count = max(POINTS_PER_AXIS * n_dims**2, n_tail_points)
    lam = -0.5 / n_dims
    primes = [
        number
        for number in range(2, n_dims**2)
        if all(number % divisor for divisor in range(2, number))
    ]
    lattice = np.outer(np.arange(count), [1 / count, *np.sqrt(primes)][:n_dims]) % 1
    u = (lattice.argsort(axis=0).argsort(axis=0) + 0.5) / count
    scale = np.sqrt(2 * np.pi) / 2 ** (2 - lam)
    deltas = scale * (u**lam - (1 - u) ** lam) / lam @ root
    widths = scale * (u ** (lam - 1) + (1 - u) ** (lam - 1))
    # Standard deviations use a log scale above the centre and a linear scale below it, so points can approach 0.
    sd_cols = _sd_columns(part)
    has_positive_sd = (deltas[:, sd_cols] > -1).all(axis=1)
    deltas = deltas[has_positive_sd]
    widths = widths[has_positive_sd]
    shrinkage = 1 + np.minimum(deltas[:, sd_cols], 0)
    deltas[:, sd_cols] = np.maximum(deltas[:, sd_cols], 0) + np.log(shrinkage)

    thetas = np.tile(theta, (len(deltas), 1))
    log_mass = np.log(widths).sum(axis=1) - np.log(shrinkage).sum(axis=1)
    for (effect, indices), (*angles, log_sd) in zip(
        part.upper_spreads.items(), np.split((centre + deltas).T, sd_cols + 1)
    ):
        prior, residual_sd = part.prior(part.group_name("sd", effect)), np.exp(log_sd)
        log_mass += log_sd + [prior.at(sd).value for sd in residual_sd[:, None]]
        for column, angle in enumerate(angles):
            thetas[:, indices[column]], residual_sd = residual_sd * np.tanh(
                angle
            ), residual_sd / np.cosh(angle)
            log_mass -= (len(part.site_effects) - column) * np.log(np.cosh(angle))
        thetas[:, indices[-1]] = np.copysign(residual_sd, theta[indices[-1]])
    return _IntegrationPoints(
        trial,
        thetas,
        log_mass,
        np.minimum((widths @ np.abs(root))[:, sd_cols] / count / shrinkage, 2),
    )


def _integrate_sites(points: _IntegrationPoints, terms: np.ndarray) -> np.ndarray:
    """Return, per point, the matrix M such that w'Mw / 2 is the complete sites' marginal log-likelihood.

    w is (1, -coefficient change, -region effect). ``terms`` holds each site's h, B and A.
    """
    n_effects = terms.shape[1]
    size = terms.shape[2] - terms.shape[1] + 1
    factors = points.trial.part.site_factor(points.thetas)
    kronecker = np.einsum("kia,kjb->kijab", factors, factors).reshape(
        -1, n_effects**2, n_effects**2
    )
    total = np.zeros((len(factors), size, size))
    for chunk in np.array_split(terms, -(-len(terms) // SITES_PER_STEP)):
        z = chunk[:, :, :size]
        A = chunk[:, :, -n_effects:].reshape(len(chunk), -1).T
        swept = (kronecker.mT @ A).reshape(
            -1, n_effects, n_effects, len(chunk)
        ) + np.eye(n_effects)[:, :, None]
        for i in range(
            n_effects
        ):  # Invert all the small matrices at once with the sweep operator.
            pivot = swept[:, i, i].copy()
            row = swept[:, i] / pivot[:, None]
            swept -= swept[:, :, i, None] * row[:, None]
            swept[:, i], swept[:, :, i], swept[:, i, i] = row, row, -1 / pivot
            total[:, 0, 0] -= np.log(pivot).sum(axis=1)
        covariances = (
            kronecker @ -swept.reshape(len(factors), n_effects**2, -1)
        ).reshape(len(factors), -1)
        total += (
            covariances @ np.einsum("sia,sjb->ijsab", z, z).reshape(-1, size**2)
        ).reshape(total.shape)
    region_terms = terms[:, 0, :size].sum(axis=0)
    total[:, -1] -= region_terms
    total[:, :-1, -1] -= region_terms[:-1]
    return total


def _unpack_quadratic_forms(
    points: _IntegrationPoints, packed: np.ndarray | float = 0.0
) -> np.ndarray:
    size = len(points.trial.part.columns) + 2
    return (np.zeros(len(points.thetas) * size**2) + packed).reshape(-1, size, size)


def _scan_partition(
    parts: Sequence[_IntegrationPoints], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = PartialSums(
        {
            (index, None, None): _unpack_quadratic_forms(points).ravel()
            for index, points in enumerate(parts)
        }
    )
    for block in read_blocks(batches, True):
        for index, points in enumerate(parts):
            if sites := integrate_block_plots(block, points.trial):
                (h, A, B, *_), (_, gradient, information) = (
                    sites.likelihoods,
                    sites.total,
                )
                n_coefs = len(points.trial.part.columns)
                forms = _unpack_quadratic_forms(points)
                forms[:, 0, 1:-1] = forms[:, 1:-1, 0] = -gradient[:n_coefs]
                forms[:, 1:-1, 1:-1] = -information[:n_coefs, :n_coefs]
                sums.add((index, None, None), forms)
                terms = np.concatenate([h[:, :, None], B[:, :, :n_coefs], A], axis=2)
                for region, site_indices in sites.add_pieces(
                    index, terms, sums
                ).items():
                    sums.add(
                        (index, region, None),
                        _integrate_sites(points, terms[site_indices]),
                    )
    yield sums.to_batch()


def _finalise_sites(parts: Sequence[_IntegrationPoints], sums: PartialSums) -> None:
    for index, region, site_no in [key for key in sums if key[2] is not None]:
        terms = sums.pop((index, region, site_no)).reshape(
            1, len(parts[index].trial.part.site_effects), -1
        )
        sums.add((index, region, None), _integrate_sites(parts[index], terms))


def _finalise_regions(parts: Sequence[_IntegrationPoints], sums: PartialSums) -> None:
    for index, region, _ in [key for key in sums if key[1] is not None]:
        points = parts[index]
        forms = _unpack_quadratic_forms(points, sums.pop((index, region, None)))
        prior_var = points.trial.part.spread(points.thetas, "region") ** 2
        precision_ratio = 1 - prior_var * forms[:, -1, -1]
        forms += np.einsum(
            "k,ki,kj->kij", prior_var / precision_ratio, forms[:, -1], forms[:, -1]
        )
        forms[:, 0, 0] -= np.log(precision_ratio)
        sums.add((index, None, None), forms)


def _coefficient_priors(part: Part, theta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and precision of normal approximations to the coefficient priors.

    The approximations remain proper far into the tails.
    """
    identity = np.eye(len(part.columns))
    values = theta[: len(part.columns)]
    terms = [
        (identity[indices].mean(axis=0), part.prior(name))
        for name, indices in part.coefficients.items()
    ]
    for name, indices in part.steps.items():
        terms += [
            (loading @ identity[indices], prior)
            for loading, prior in step_priors(part, name)
        ]
    loadings = np.array([loading for loading, _ in terms])
    means, sds = np.transpose(
        [astuple(prior.as_normal(loading @ values)) for loading, prior in terms]
    )
    return (
        means - loadings @ values
    ) / sds**2 @ loadings, loadings.T / sds**2 @ loadings


def _build_mixture(points: _IntegrationPoints, forms: np.ndarray) -> Mixture:
    part = points.trial.part
    theta = points.trial.theta
    n_coefs = len(part.columns)
    prior_grad, prior_precision = _coefficient_priors(part, theta)
    grads = prior_grad - forms[:, 1:-1, 0]
    eigvals, eigvecs = np.linalg.eigh(prior_precision - forms[:, 1:-1, 1:-1])
    covariances = eigvecs / np.abs(eigvals)[:, None] @ eigvecs.mT
    steps = np.matvec(covariances, grads)
    centres = points.thetas.copy()
    centres[:, :n_coefs] += steps
    log_mass = (
        points.log_mass
        + (
            forms[:, 0, 0]
            + np.vecdot(grads, steps)
            - np.log(np.abs(eigvals)).sum(axis=1)
        )
        / 2
    )
    weights = np.exp(log_mass - log_mass.max())
    weights /= weights.sum()

    # Choose axes that preserve the mean covariance exactly, rotated to the directions where components differ most.
    root = np.linalg.cholesky(np.tensordot(weights, covariances, 1))
    whitened = np.linalg.inv(root) @ covariances @ np.linalg.inv(root).T
    rotation = np.linalg.eigh(
        np.tensordot(weights, whitened @ whitened, 1)
    ).eigenvectors
    return Mixture(
        weights,
        centres,
        root @ rotation,
        np.sqrt((whitened @ rotation * rotation).sum(axis=1)),
        points.blur,
    )


def fit_mixtures(
    panel: Panel, estimates: Sequence[tuple[Trial, np.ndarray]]
) -> list[Mixture]:
    """Fit a posterior mixture for each part from its estimates and their precision."""
    mixtures = _compute_mixtures(
        panel, [_points_around_estimate(*estimate) for estimate in estimates]
    )
    for _ in range(MIXTURE_PASSES - 1):
        if to_refit := [
            i
            for i, (trial, _) in enumerate(estimates)
            if mixtures[i].support(trial.part) < 1
        ]:
            refitted = _compute_mixtures(
                panel,
                [
                    _points_around_mixture(estimates[i][0], mixtures[i])
                    for i in to_refit
                ],
            )
            for i, mixture in zip(to_refit, refitted):
                mixtures[i] = mixture
    return mixtures


def _compute_mixtures(
    panel: Panel, parts: Sequence[_IntegrationPoints]
) -> list[Mixture]:
    """Compute mixtures in one pass over the panel, aggregating in Spark and collecting only the final mixtures."""

    def build_mixture_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (index, _, _), packed in PartialSums.of(batches).items():
            mixture = _build_mixture(
                parts[index], _unpack_quadratic_forms(parts[index], packed)
            )
            yield pa.record_batch(
                {"part": [index], "arrays": [[array.tobytes() for array in mixture]]}
            )

    sums_df = merge_task_sums(
        panel, panel.scan(partial(_scan_partition, parts), SUMS_SCHEMA)
    )
    for needs_reduce, finalise in (
        (panel.split_sites, _finalise_sites),
        (panel.regions, _finalise_regions),
    ):
        if needs_reduce:
            sums_df = reduce_sums(sums_df, *KEY, close=partial(finalise, parts))
    mixtures_df = sums_df.repartition(panel.tasks, "part").mapInArrow(
        build_mixture_batches, "part bigint, arrays array<binary>"
    )
    mixtures = []
    for points, arrays in zip(
        parts, mixtures_df.toArrow().sort_by("part")["arrays"].to_pylist(), strict=True
    ):
        weights, centres, axes, scales, blur = map(np.frombuffer, arrays)
        shape = (len(weights), -1)
        axes_shape = (len(points.trial.part.columns), -1)
        reshaped = (
            centres.reshape(shape),
            axes.reshape(axes_shape),
            scales.reshape(shape),
            blur.reshape(shape),
        )
        mixtures.append(Mixture(weights, *reshaped))
    return mixtures
