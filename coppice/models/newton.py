"""Newton updates between passes: add the priors to a part's aggregated log-likelihood and choose the next trial."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import numpy as np

from coppice.models.passes import Evaluation, Trial
from coppice.models.priors import Normal, Quadratic
from coppice.models.spec import Part

MAX_PASSES = 60
# Number of searches per part evaluated in one pass. The rest are queued and may be pruned before they start.
CANDIDATES_PER_PASS = 8

# Convergence thresholds on the Newton step length, in standard errors. An approximate likelihood
# does not justify as tight a tolerance as an exact one. A fit for draws only needs to get close to
# the mode, because the pass that builds its mixture takes one more full step from there.
EXACT_TOLERANCE, APPROXIMATE_TOLERANCE, DRAWS_TOLERANCE = 1e-6, 1e-2, 0.5


def step_priors(part: Part, slope: str) -> list[tuple[np.ndarray, Normal]]:
    """Return normal priors on each step's deviation from its expected share, matching the true prior's covariance."""
    prior = part.prior(slope)
    n_steps = len(part.steps[slope])
    concentrations = part.shares(slope).powers(n_steps) + 1
    expected = concentrations / concentrations.sum()
    sds = (
        n_steps
        * np.hypot(prior.mean, prior.sd)
        * np.sqrt(expected / (concentrations.sum() + 1))
    )
    return [
        (loading, Normal(0, sd))
        for loading, sd in zip(np.eye(n_steps) - expected[:, None], sds)
    ]


def _tail_powers(n_entries: int, n_effects: int) -> np.ndarray:
    """Return the exponent of each tail norm of a Cholesky factor row in the density of the unconstrained scales.

    A log standard deviation contributes the norm of the whole row. Under a flat prior on the correlations of n effects,
    the inverse tanh of a partial correlation r in column j has the density (1 - r^2)^((n - j) / 2) (Lewandowski,
    Kurowicka and Joe 2009), and sqrt(1 - r^2) is the ratio of two successive tail norms.
    """
    return -np.diff([1, *(n_effects - np.arange(n_entries - 1)), 0])


def log_posterior(part: Part, theta: np.ndarray, likelihood: Quadratic) -> Quadratic:
    """Add the part's log priors to the log-likelihood at ``theta``. Share priors are taken at their mode."""
    value, gradient, information = (
        likelihood.value,
        likelihood.gradient.copy(),
        likelihood.information.copy(),
    )

    def add_term(indices: list[int], term: Quadratic, loadings: np.ndarray) -> None:
        nonlocal value
        value += term.value
        gradient[indices] += loadings.T @ term.gradient
        information[np.ix_(indices, indices)] += (
            loadings.T @ term.information @ loadings
        )

    for_draws = part.model.for_draws
    for name, indices in part.coefficients.items():
        average = np.full((1, len(indices)), 1 / len(indices))
        add_term(indices, part.prior(name).at(average @ theta[indices]), average)
        for loading, prior in (
            step_priors(part, name) if for_draws and name in part.steps else ()
        ):
            add_term(indices, prior.at(loading[None] @ theta[indices]), loading[None])
    if part.dispersion:
        index = len(part.columns)
        scale = np.exp(theta[[index]])
        term = part.prior(part.dispersion).at(scale)
        add_term([index], term, scale[None])
        information[index, index] -= scale @ term.gradient
        value, gradient[index] = (
            value + for_draws * theta[index],
            gradient[index] + for_draws,
        )
    for effect, indices in part.spreads.items():
        add_term(
            indices,
            part.prior(part.group_name("sd", effect)).at(theta[indices]),
            np.eye(len(indices)),
        )
        for start, power in enumerate(
            _tail_powers(len(indices), len(part.site_effects)) if for_draws else ()
        ):
            tail, identity = theta[indices[start:]], np.eye(len(indices) - start)
            norm_sq = tail @ tail
            curvature = (2 * np.outer(tail, tail) / norm_sq - identity) / norm_sq
            add_term(
                indices[start:],
                Quadratic(
                    power * np.log(norm_sq) / 2,
                    power * tail / norm_sq,
                    power * curvature,
                ),
                identity,
            )
    return Quadratic(value, gradient, information)


def make_positive_definite(information: np.ndarray) -> tuple[np.ndarray, bool]:
    """Return the matrix with its eigenvalues made positive, and whether it was already semidefinite within tolerance."""
    scale = np.sqrt(np.maximum(np.abs(np.diag(information)), 1e-12))
    scales = np.outer(scale, scale)
    eigenvalues, eigenvectors = np.linalg.eigh(information / scales)
    return (
        eigenvectors * np.maximum(np.abs(eigenvalues), 1e-12) @ eigenvectors.T * scales,
        eigenvalues[0] > -1e-6,
    )


def box_constrained_step(
    information: np.ndarray, gradient: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    """Return the step that maximises a concave quadratic under box constraints, using the active-set method."""
    step = np.zeros(len(gradient))
    active = np.zeros(len(gradient), bool)
    for _ in range(10 * len(gradient)):
        free, direction = ~active, np.zeros(len(gradient))
        direction[free] = np.linalg.solve(
            information[np.ix_(free, free)], (gradient - information @ step)[free]
        )
        bound = np.where(direction > 0, upper, lower)
        max_fraction = np.divide(
            bound - step,
            direction,
            out=np.full(len(step), np.inf),
            where=direction != 0,
        )
        blocking = max_fraction.argmin()
        if max_fraction[blocking] < 1:
            step += max_fraction[blocking] * direction
            step[blocking], active[blocking] = bound[blocking], True
            continue
        step += direction
        residual = gradient - information @ step
        kkt_violation = np.where(
            active & np.where(residual > 0, step < upper, step > lower),
            np.abs(residual),
            0.0,
        )
        if kkt_violation.max() <= 1e-12:
            break
        active[kkt_violation.argmax()] = False
    return step


class _ShareReparameterisation:
    """Reparameterisation that makes a peaked share prior smooth; in step coordinates it is singular at a slope of 0.

    A *point* is a transformed parameter vector. For each term with such a prior, the entry for the step with the
    largest prior share holds the sum of all steps, and the other entries hold their shares.
    """

    def __init__(self, part: Part, slopes: Iterable[str]):
        self._terms = []
        for slope in filter(part.has_peaked_shares, slopes):
            indices, prior = np.array(part.steps[slope]), part.shares(slope)
            self._terms.append(
                (
                    indices,
                    np.arange(len(indices)) == prior.powers(len(indices)).argmax(),
                    prior,
                )
            )
        self.share_places = [
            index
            for indices, is_pivot, _ in self._terms
            for index in indices[~is_pivot]
        ]

    def point(self, theta: np.ndarray) -> np.ndarray:
        point = theta.copy()
        for indices, is_pivot, _ in self._terms:
            point[indices] = np.where(
                is_pivot, theta[indices].sum(), theta[indices] / theta[indices].sum()
            )
        return point

    def theta(self, point: np.ndarray) -> np.ndarray:
        theta = point.copy()
        for indices, is_pivot, _ in self._terms:
            theta[indices] = point[indices[is_pivot]] * self._shares(
                point[indices], is_pivot
            )
        return theta

    def with_priors(self, point: np.ndarray, posterior: Quadratic) -> Quadratic:
        """Transform a log density over steps to these coordinates and add the log priors of the shares."""
        value, gradient, information = posterior
        for indices, is_pivot, prior in self._terms:
            shares = self._shares(point[indices], is_pivot)
            block = np.ix_(indices, indices)
            share_jacobian = np.eye(len(is_pivot)) - is_pivot[:, None]
            jacobian = np.eye(len(point))
            term = prior.at(shares)
            jacobian[block] = point[indices[is_pivot]] * share_jacobian + np.outer(
                shares, is_pivot
            )
            cross_term = np.outer(is_pivot, gradient[indices] @ share_jacobian)
            value = value + term.value
            gradient = gradient @ jacobian
            information = jacobian.T @ information @ jacobian
            gradient[indices] += term.gradient @ share_jacobian
            information[block] += (
                share_jacobian.T @ term.information @ share_jacobian
                - cross_term
                - cross_term.T
            )
        return Quadratic(value, gradient, information)

    def shortened(self, point: np.ndarray, step: np.ndarray) -> np.ndarray:
        """Shrink a step so that each share with zero prior density at 0 keeps at least 10% of its value."""
        for indices, is_pivot, prior in self._terms:
            must_be_positive = prior.powers(len(is_pivot)) > 0
            before, after = (
                self._shares(x[indices], is_pivot)[must_be_positive]
                for x in (point, point + step)
            )
            step = step / max(1, np.max(1 - after / before) / 0.9)
        return step

    @staticmethod
    def _shares(coords: np.ndarray, is_pivot: np.ndarray) -> np.ndarray:
        return np.where(is_pivot, 1 - coords[~is_pivot].sum(), coords)


class NewtonSearch:
    """Damped Newton search for one part's posterior mode, using one evaluation per pass.

    ``signs`` constrains the sign of the steps of the named monotonic terms.
    """

    def __init__(self, start: Trial, signs: Mapping[str, int] | None = None):
        self.part = part = start.part
        self.signs = signs or {}
        self._chart = _ShareReparameterisation(part, self.signs)
        self.lower = np.full(part.size, -np.inf)
        self.upper = np.full(part.size, np.inf)
        for name, sign in self.signs.items():
            (self.lower if sign > 0 else self.upper)[part.steps[name]] = 0.0
        self.lower[self._chart.share_places], self.upper[self._chart.share_places] = (
            0.0,
            1.0,
        )
        if part.dispersion:
            self.lower[len(part.columns)], self.upper[len(part.columns)] = (
                part.log_dispersion_limits
            )
        self._approximate = part.model.groups and part.family != "gaussian"
        self.tolerance = APPROXIMATE_TOLERANCE if self._approximate else EXACT_TOLERANCE
        if part.model.for_draws:
            self.tolerance = DRAWS_TOLERANCE

        self._point = self._tried = np.clip(
            self._chart.point(start.theta), self.lower, self.upper
        )
        self.trial: Trial | None = start._replace(theta=self.theta)
        self.evaluation: Evaluation | None = None
        self.posterior: Quadratic | None = None
        self._measured = self._curvature = np.eye(part.size)
        self.passes, self.converged = 0, False
        self._distance = np.inf
        self._missing_curvature = np.zeros((part.size, part.size))

    @property
    def theta(self) -> np.ndarray:
        return self._chart.theta(self._point)

    def advance(self, evaluation: Evaluation) -> None:
        """Process the evaluation of ``trial``, then set ``trial`` to the next one, or None if the search has ended."""
        theta_posterior = log_posterior(
            self.part, self.trial.theta, evaluation.likelihood
        )
        point = self._tried
        posterior = self._chart.with_priors(self._tried, theta_posterior)
        self.passes += 1
        if self._improves(point, posterior):
            if self.part.model.groups and self.posterior:
                self._learn_curvature(point, posterior)
            self._point, self.evaluation, self.posterior = point, evaluation, posterior
            # Only parameters without an active bound need to be at a local maximum.
            free = point != np.where(posterior.gradient > 0, self.upper, self.lower)
            coupled = np.outer(free, free) | np.eye(len(free), dtype=bool)
            self._curvature, concave = make_positive_definite(
                coupled * (posterior.information + self._missing_curvature)
            )
            self._measured = theta_posterior.information
            step, self._distance = self._newton_step(point, posterior.gradient)
            self.converged = bool(
                self._distance < self.tolerance and concave and evaluation.settled
            )
        elif self.evaluation is None:
            raise ValueError(
                f"the likelihood of {self.part.model.response} is not finite at its starting values"
            )
        else:
            step = (point - self._point) / 3
            self._missing_curvature[:] = 0.0
        self._tried = np.clip(self._point + step, self.lower, self.upper)
        if self.converged:
            self._point = self._tried
        stalled = (
            self.evaluation is not evaluation
            and step @ self._curvature @ step < (self.tolerance / 100) ** 2
        )
        next_trial = Trial(
            self.part,
            self._chart.theta(self._tried),
            self.evaluation.regions,
            self.evaluation.sites,
        )
        self.trial = (
            None
            if self.converged or stalled or self.passes >= MAX_PASSES
            else next_trial
        )

    @property
    def precision(self) -> np.ndarray:
        """The posterior's observed information if concave or sign-constrained, otherwise the corrected curvature."""
        observed, concave = make_positive_definite(self._measured)
        return observed if concave or self.signs else self._curvature

    def _improves(self, point: np.ndarray, posterior: Quadratic) -> bool:
        """Return whether a trial has a higher log posterior, or a similar one with a shorter Newton step.

        Near the mode, differences in log posterior are dominated by rounding and approximation error.
        """
        if not posterior.finite:
            return False
        if self.posterior is None or posterior.value >= self.posterior.value:
            return True
        noise = (
            1 + 1e-4 * abs(posterior.value)
            if self._approximate
            else 1e-6 + 1e-11 * abs(posterior.value)
        )
        within_noise = self.posterior.value - posterior.value < noise
        return (
            within_noise
            and self._newton_step(point, posterior.gradient)[1] < self._distance
        )

    def _newton_step(
        self, point: np.ndarray, gradient: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return the step and its length in standard errors. Scales are far from quadratic, so their steps are capped."""
        max_step = np.full(self.part.size, np.inf)
        if self.part.dispersion:
            max_step[len(self.part.columns)] = 1.5
        for indices in self.part.spreads.values():
            max_step[indices] = 0.5 * np.linalg.norm(point[indices]) + (
                0.0 if self.part.model.for_draws else 0.02
            )
        lower = np.maximum(self.lower - point, -max_step)
        upper = np.minimum(self.upper - point, max_step)
        step = box_constrained_step(self._curvature, gradient, lower, upper)
        return self._chart.shortened(point, step), np.sqrt(max(step @ gradient, 0.0))

    def _learn_curvature(self, point: np.ndarray, posterior: Quadratic) -> None:
        """Update the secant correction for the Hessian of the Laplace determinant, which passes only approximate."""
        step = point - self._point
        estimated_curvature = (
            posterior.information + self.posterior.information
        ) / 2 + self._missing_curvature
        residual = (
            self.posterior.gradient - posterior.gradient - estimated_curvature @ step
        )
        direction = self._curvature @ step
        if self._distance > 1 or not direction @ step > 0:
            self._missing_curvature[:] = 0.0
            return
        direction /= direction @ step
        correction = np.outer(residual, direction)
        self._missing_curvature += (
            correction
            + correction.T
            - (residual @ step) * np.outer(direction, direction)
        )


class DirectionSearch:
    """Branch-and-bound search over the signs of a part's monotonic terms for its global mode.

    The root search is unconstrained. If its result has a non-monotonic term, two child searches constrain that term
    to either sign, and so on. A child cannot reach a higher log posterior than its parent, so branches already
    below the best monotonic result are pruned, and most sign combinations never need a pass over the data.
    """

    def __init__(self, start: Trial):
        self._start, self._branches = start, []
        self.running = [NewtonSearch(start)]
        self.best = None
        self.passes, self.converged = 0, True

    def update(self) -> None:
        """Process the searches that finished in the last pass and expand the most promising branches."""
        self.passes += bool(self.running)
        for search in [search for search in self.running if not search.trial]:
            self.running.remove(search)
            self.converged &= search.converged
            if self._undecided(search):
                self._branches.append(search)
            elif self._promising(search):
                self.best = search
        self._branches = sorted(
            filter(self._promising, self._branches),
            key=lambda search: search.posterior.value,
        )
        while self._branches and len(self.running) < CANDIDATES_PER_PASS:
            parent = self._branches.pop()
            self.running += [
                self._confined(parent, self._undecided(parent)[0], sign)
                for sign in (1, -1)
            ]

    def _promising(self, search: NewtonSearch) -> bool:
        return self.best is None or search.posterior.value > self.best.posterior.value

    @staticmethod
    def _undecided(search: NewtonSearch) -> list[str]:
        """Return the unconstrained terms that have mixed-sign steps or a share prior that is not yet applied."""
        part, theta = search.part, search.theta
        return [
            name
            for name, indices in part.steps.items()
            if not part.model.for_draws and name not in search.signs
            if theta[indices].min() < 0 < theta[indices].max()
            or part.has_peaked_shares(name)
        ]

    def _confined(self, parent: NewtonSearch, name: str, sign: int) -> NewtonSearch:
        part = parent.part
        theta = parent.theta
        signs = {**parent.signs, name: sign}
        for slope, slope_sign in signs.items():
            theta[part.steps[slope]] = slope_sign * np.maximum(
                slope_sign * theta[part.steps[slope]], 0.01
            )
        for indices in part.spreads.values():
            # A standard deviation of 0 is a stationary point, where the new search would get stuck.
            if abs(theta[indices[-1]]) < abs(self._start.theta[indices[-1]]) / 10:
                theta[indices[-1]] = self._start.theta[indices[-1]] / 2
        return NewtonSearch(
            Trial(part, theta, parent.evaluation.regions, parent.evaluation.sites),
            signs,
        )
