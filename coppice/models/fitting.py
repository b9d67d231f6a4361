"""Batch model fitting: each pass over the data advances all active fits by one iteration."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import Row

from coppice.models.mixture import Mixture, fit_mixtures
from coppice.models.newton import DirectionSearch
from coppice.models.panel import Panel
from coppice.models.passes import RegionEffects, SplitSites, Trial, evaluate
from coppice.models.spec import Model, Part
from coppice.protocol import WAVES

log = logging.getLogger(__name__)


class PartFit(NamedTuple):
    """A part's estimates and posterior precision. ``mixture`` is set only for hierarchical parts used for draws."""

    part: Part
    theta: np.ndarray
    precision: np.ndarray
    regions: RegionEffects
    sites: SplitSites
    n_rows: int
    n_sites: int
    passes: int
    converged: bool
    mixture: Mixture | None = None

    @property
    def trial(self) -> Trial:
        return Trial(self.part, self.theta, self.regions, self.sites)


class Fit(NamedTuple):
    model: Model
    parts: tuple[PartFit, ...]

    @property
    def n_rows(self) -> int:
        return max(part_fit.n_rows for part_fit in self.parts)

    @property
    def n_sites(self) -> int | None:
        """Number of sites used in the fit, or None if the model has no group effects."""
        return (
            max(part_fit.n_sites for part_fit in self.parts)
            if self.model.groups
            else None
        )

    @property
    def converged(self) -> bool:
        return all(part_fit.converged for part_fit in self.parts)

    @property
    def estimates(self) -> dict[str, float]:
        part_estimates = (
            part_fit.part.named(part_fit.theta[None]) for part_fit in self.parts
        )
        return {
            name: float(value[0])
            for values in part_estimates
            for name, value in values.items()
        }

    @property
    def std_errors(self) -> dict[str, float]:
        """Standard errors of the coefficients, with shape and standard deviations held fixed."""
        errors = {}
        for part, _, precision, *_ in self.parts:
            covariance = np.linalg.inv(
                precision[: len(part.columns), : len(part.columns)]
            )
            for name, indices in part.coefficients.items():
                errors[name] = float(
                    np.sqrt(abs(covariance[indices][:, indices].mean()))
                )
        return errors


def fit_models(
    panel: Panel,
    models: Sequence[Model],
    warm_starts: Mapping[Model, Fit] | None = None,
    on_finished: Callable[[list[Fit]], None] | None = None,
) -> dict[Model, Fit]:
    """Find the posterior mode of each distinct model, with its group effects integrated out.

    ``warm_starts`` provides fits of the same shape to use as initial values. ``on_finished`` is called
    after each pass with any newly completed fits, so they can be saved while the others are still
    running. Fits that need a mixture are completed together in a final stage.
    """
    if any(bool(model.groups) != panel.grouped for model in models):
        raise ValueError("models with and without group effects need separate panels")
    running = {
        model: list(
            map(DirectionSearch, _initial_trials(panel, model, warm_starts or {}))
        )
        for model in models
    }
    fits, pending_mixture_fits = {}, []

    def record_fits(finished: list[Fit]) -> None:
        for fit in finished:
            fits[fit.model] = fit
            level, status = (
                (logging.INFO, "converged")
                if fit.converged
                else (logging.WARNING, "did not converge")
            )
            log.log(
                level,
                "the fit of %s to %d rows %s",
                fit.model.response,
                fit.n_rows,
                status,
            )
        if finished and on_finished:
            on_finished(finished)

    while running:
        active = [
            search
            for directions in chain(*running.values())
            for search in directions.running
        ]
        for search, evaluation in zip(
            active, evaluate(panel, [search.trial for search in active])
        ):
            search.advance(evaluation)
        for directions in chain(*running.values()):
            directions.update()
        completed = [
            model
            for model, parts in running.items()
            if not any(directions.running for directions in parts)
        ]
        new_fits = [
            Fit(model, tuple(map(_select_best_fit, running.pop(model))))
            for model in completed
        ]
        pending_mixture_fits += [
            fit for fit in new_fits if panel.grouped and fit.model.for_draws
        ]
        record_fits(
            [fit for fit in new_fits if not (panel.grouped and fit.model.for_draws)]
        )
    if pending_mixture_fits:
        record_fits(_with_mixtures(panel, pending_mixture_fits))
    return fits


def _with_mixtures(panel: Panel, fits: Sequence[Fit]) -> list[Fit]:
    mixtures = iter(
        fit_mixtures(
            panel, [(part.trial, part.precision) for fit in fits for part in fit.parts]
        )
    )

    def attach_mixture(part_fit: PartFit) -> PartFit:
        mixture = next(mixtures)
        return part_fit._replace(
            mixture=mixture,
            converged=part_fit.converged and mixture.support(part_fit.part) >= 0.5,
        )

    return [Fit(fit.model, tuple(map(attach_mixture, fit.parts))) for fit in fits]


def _select_best_fit(directions: DirectionSearch) -> PartFit:
    best = directions.best
    theta, (likelihood, n_rows, n_sites, _, regions, sites) = (
        best.theta.copy(),
        best.evaluation,
    )
    for name, indices in best.part.steps.items():
        # Steps on either side of an unobserved level are not identifiable. Under a flat prior, set them equal.
        block = likelihood.information[np.ix_(indices, indices)]
        contrasts = np.diff(np.eye(len(indices)))
        is_identifiable = np.abs(
            np.diag(contrasts.T @ block @ contrasts)
        ) > 1e-10 * abs(block.trace())
        if not best.part.has_peaked_shares(name):
            for tied_indices in np.split(indices, np.flatnonzero(is_identifiable) + 1):
                theta[tied_indices] = theta[tied_indices].mean()
    diagnostics = n_rows, n_sites, directions.passes, directions.converged
    return PartFit(best.part, theta, best.precision, regions, sites, *diagnostics)


def _initial_trials(
    panel: Panel, model: Model, warm_starts: Mapping[Model, Fit]
) -> list[Trial]:
    if model in warm_starts:
        return [
            part_fit.trial._replace(part=part)
            for part, part_fit in zip(model.parts, warm_starts[model].parts)
        ]
    return [
        Trial(part, _initial_parameters(part, panel.moments[model.response]))
        for part in model.parts
    ]


def _initial_parameters(part: Part, moments: Row) -> np.ndarray:
    """Return initial values that match the response mean and split its variance across hierarchy levels."""
    mean = (moments.zeros if part.prefix == "hu" else moments.mean) or 0.0
    variance = moments.variance or 1.0
    residual_fraction = 0.5 if part.model.groups else 1.0
    if part.family == "gaussian":
        intercept = mean
        dispersion = np.sqrt(residual_fraction * variance)
        group_var = variance / 2
    elif part.family in ("bernoulli", "binomial"):
        prob = np.clip(mean, 0.01, 0.99)
        intercept = np.log(prob / (1 - prob))
        dispersion = 1.0
        group_var = 1.0 if part.family == "bernoulli" else 0.3
    else:
        mean = max(mean, 0.01)
        overdispersion = np.clip(
            (variance - (0 if part.family == "gamma" else mean)) / mean**2, 0.02, 2
        )
        dispersion = 1 / (residual_fraction * overdispersion)
        group_var = np.log1p(overdispersion / 2)
        intercept = np.log(mean) - (1 - residual_fraction) * group_var

    theta = np.zeros(part.size)
    intercept_columns = (
        ["intercept"]
        if "intercept" in part.columns
        else [f"wave{wave}" for wave in WAVES]
    )
    theta[
        [
            index
            for index, column in enumerate(part.columns)
            if column in intercept_columns
        ]
    ] = intercept
    if part.dispersion:
        theta[len(part.columns)] = np.log(dispersion)
    for effect, indices in part.spreads.items():
        theta[indices[-1]] = np.sqrt(group_var / 2) * (
            1.0 if effect in ("site", "plot") else 0.6
        )
    return theta
