"""Prior distributions. Each provides its unnormalised log density with first and second derivatives."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Quadratic(NamedTuple):
    """Quadratic approximation of a log density at a point: value, gradient and negative Hessian."""

    value: float
    gradient: np.ndarray
    information: np.ndarray

    @property
    def finite(self) -> bool:
        return all(np.isfinite(entry).all() for entry in self)


@dataclass(frozen=True)
class Normal:
    mean: float
    sd: float

    def at(self, x: np.ndarray) -> Quadratic:
        """Evaluate the log density at a scalar or, if the mean is 0, at the norm of a vector."""
        z = (x - self.mean) / self.sd
        return Quadratic(-z @ z / 2, -z / self.sd, np.eye(len(x)) / self.sd**2)

    def as_normal(self, x: float) -> Normal:
        return self


@dataclass(frozen=True)
class StudentT:
    """Student's t prior. On a standard deviation, a location of 0 gives the half-t."""

    df: float
    location: float
    scale: float

    def at(self, x: np.ndarray) -> Quadratic:
        """Evaluate the log density at a scalar or, if the location is 0, at the norm of a vector."""
        offset = x - self.location
        denominator = self.df * self.scale**2 + offset @ offset
        weight = (self.df + 1) / denominator
        information = weight * (
            np.eye(len(x)) - 2 * np.outer(offset, offset) / denominator
        )
        return Quadratic(
            -(self.df + 1) / 2 * np.log(denominator), -weight * offset, information
        )

    def as_normal(self, x: float) -> Normal:
        """Return the normal with the same location and the same log-density gradient at ``x``."""
        return Normal(
            self.location,
            np.sqrt(
                (self.df * self.scale**2 + (x - self.location) ** 2) / (self.df + 1)
            ),
        )


@dataclass(frozen=True)
class Gamma:
    shape: float
    rate: float

    def at(self, x: np.ndarray) -> Quadratic:
        power = self.shape - 1
        return Quadratic(
            np.sum(power * np.log(x) - self.rate * x),
            power / x - self.rate,
            np.diag(power / x**2),
        )


@dataclass(frozen=True)
class Flat:
    """Uniform prior from 0 to ``upper``, for a family's shape or sigma."""

    upper: float

    def at(self, x: np.ndarray) -> Quadratic:
        return Quadratic(0.0, np.zeros(len(x)), np.zeros((len(x), len(x))))


@dataclass(frozen=True)
class Dirichlet:
    """Dirichlet prior on each step's share of an ordered factor's total effect.

    ``concentration`` is one value per step, or a scalar for all steps. Below 1 the density would have no mode.
    """

    concentration: float | tuple[float, ...] = 1

    def powers(self, steps: int) -> np.ndarray:
        """Return the exponent of each share in the density."""
        alpha = np.array(self.concentration, float)
        if alpha.shape not in ((), (steps,)) or not np.all(alpha >= 1):
            raise ValueError(
                f"{steps} steps need as many concentrations, or one for all, of at least 1"
            )
        return np.zeros(steps) + alpha - 1

    def at(self, x: np.ndarray) -> Quadratic:
        """Evaluate the log density of the shares ``x``, relative to its value at the mode."""
        powers = self.powers(len(x))
        nonzero = powers > 0
        inverse = np.divide(1, x, out=np.zeros(len(x)), where=nonzero)
        value = powers[nonzero] @ np.log(x[nonzero] * powers.sum() / powers[nonzero])
        return Quadratic(value, powers * inverse, np.diag(powers * inverse**2))


Prior = Normal | StudentT | Gamma | Flat
