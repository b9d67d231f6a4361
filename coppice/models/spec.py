"""What a model is, in plain Python values, and how its parameters are laid out for fitting."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from dataclasses import asdict, astuple, dataclass
from functools import cached_property
from itertools import accumulate, combinations
from typing import get_args

import numpy as np

from coppice.models.design import Factor, expand_term
from coppice.models.priors import Dirichlet, Flat, Normal, Prior

FAMILIES = (
    "gaussian",
    "poisson",
    "negbinomial",
    "gamma",
    "hurdle_gamma",
    "bernoulli",
    "binomial",
)
DISPERSIONS = {"gaussian": "sigma", "negbinomial": "shape", "gamma": "shape"}
LEVELS = ("region", "site", "plot")

# A standard deviation below this has converged to the boundary, and is reported as 0.
NEGLIGIBLE_SD = 1e-6


@dataclass(frozen=True)
class Groups:
    """Normal group effects. Plots nest in sites, and sites in regions.

    ``site_waves`` gives each site an addition in those waves, correlated with its intercept.
    """

    plot: bool = True
    site_waves: tuple[int, ...] = ()
    region: bool = False


@dataclass(frozen=True)
class Model:
    """A regression of one response column.

    terms
        Products of predictors, such as ``wave3:Present:deer``; see :mod:`coppice.models.design`.
    priors
        By parameter name (``b_wave1``, ``sd_site``, ``shape``) or by class: ``b`` for coefficients
        and ``sd`` for group standard deviations, ``hu`` and ``sd_hu`` for those of a hurdle's zero
        half. A name overrides its class. A prior that matches no parameter is an error.
    factors
        The predictors that are labels, ordered or not. A term with an ordered one is *monotonic*.
    for_draws
        Centre the fit where the posterior has its bulk: at the peak of its density in log scales and
        unconstrained correlations. Group covariances get a mixture, and monotonic terms are
        constrained when drawn.
    holdout
        Leave out the rows of this fold.
    weights
        The column that says how many equal observations a row stands for.
    """

    response: str
    family: str
    terms: tuple[str, ...]
    priors: Mapping[str, Prior]
    groups: Groups | None = None
    factors: tuple[Factor, ...] = ()
    for_draws: bool = False
    holdout: int | None = None
    weights: str | None = None

    def __post_init__(self) -> None:
        if self.family not in FAMILIES:
            raise ValueError(f"unknown family {self.family}")
        ordered = {factor.name for factor in self.factors if factor.shares}
        if any(len(ordered.intersection(term.split(":"))) > 1 for term in self.terms):
            raise ValueError("a term can hold only one ordered factor")
        classes = {
            name: kind
            for part in self.parts
            for name, kind in part.prior_classes.items()
        }
        unmatched = self.priors.keys() - classes.keys() - set(classes.values())
        if unmatched:
            raise ValueError(
                f"the model of {self.response} has no parameter {', '.join(sorted(unmatched))}"
            )
        unset = [
            name
            for name, kind in classes.items()
            if self.priors.keys().isdisjoint((name, kind))
        ]
        if unset:
            raise ValueError(
                f"the model of {self.response} needs a prior for {', '.join(unset)}"
            )
        for part in self.parts:
            if not all(isinstance(part.prior(name), Normal) for name in part.steps):
                raise ValueError("the slope of a monotonic term needs a normal prior")

    @cached_property
    def description(self) -> str:
        """The whole specification as text that is equal for equal models."""
        settings = (
            self.terms,
            sorted(self.priors.items()),
            self.groups,
            self.factors,
            self.for_draws,
        )
        return repr((self.response, self.family, *settings, self.holdout, self.weights))

    def to_json(self) -> str:
        priors = {
            name: [type(prior).__name__, *astuple(prior)]
            for name, prior in self.priors.items()
        }
        return json.dumps(asdict(self) | {"priors": priors})

    @classmethod
    def from_json(cls, text: str) -> Model:
        def with_tuples(fields: dict) -> dict:
            return {
                name: tuple(value) if isinstance(value, list) else value
                for name, value in fields.items()
            }

        saved = json.loads(text, object_hook=with_tuples)
        kinds = {kind.__name__: kind for kind in get_args(Prior)}
        factors = (
            Factor(**one | {"shares": one["shares"] and Dirichlet(**one["shares"])})
            for one in saved["factors"]
        )
        priors = {
            name: kinds[kind](*values)
            for name, (kind, *values) in saved["priors"].items()
        }
        groups = saved["groups"] and Groups(**saved["groups"])
        return cls(
            **saved | {"factors": tuple(factors), "priors": priors, "groups": groups}
        )

    def __hash__(self) -> int:
        return hash((self.response, self.terms, self.holdout))

    @property
    def trials(self) -> str | None:
        """The column with a binomial response's numbers of trials."""
        return f"{self.response}_trials" if self.family == "binomial" else None

    @cached_property
    def predictors(self) -> tuple[str, ...]:
        return tuple(
            dict.fromkeys(name for term in self.terms for name in term.split(":"))
        )

    @property
    def covariates(self) -> list[str]:
        """The predictors that are numbers."""
        return [
            name
            for name in self.predictors
            if all(name != factor.name for factor in self.factors)
        ]

    @property
    def parts(self) -> tuple[Part, ...]:
        """The halves of a hurdle model share no parameter, so each is fitted as a model of its own."""
        if self.family == "hurdle_gamma":
            return Part(self, "b", "gamma"), Part(self, "hu", "bernoulli")
        return (Part(self, "b", self.family),)


@dataclass(frozen=True)
class Part:
    """One linear predictor with its likelihood.

    Its parameter vector holds, where present: the coefficients, with all steps of each monotonic
    term; the logarithm of shape or sigma; the plots' standard deviation; the Cholesky factor of the
    site effects' covariance, row by row; and the regions' standard deviation. Signs of standard
    deviations carry no meaning, so 0 is an ordinary point for the optimiser and not a boundary.
    """

    model: Model
    prefix: str
    family: str

    @cached_property
    def _design(self) -> dict[str, list[str]]:
        expanded = (expand_term(term, self.model.factors) for term in self.model.terms)
        return {
            f"{self.prefix}_{name}": columns
            for term in expanded
            for name, columns in term.items()
        }

    @cached_property
    def columns(self) -> tuple[str, ...]:
        """The design columns; a monotonic term has one for each step up its ordered factor."""
        return tuple(column for columns in self._design.values() for column in columns)

    @cached_property
    def coefficients(self) -> dict[str, list[int]]:
        """Each coefficient's places in the parameter vector."""
        starts = accumulate(map(len, self._design.values()), initial=0)
        return {
            name: list(range(at, at + len(columns)))
            for (name, columns), at in zip(self._design.items(), starts)
        }

    @cached_property
    def steps(self) -> dict[str, list[int]]:
        """The places of the monotonic terms. Such a term's slope is the mean of its steps."""
        return {
            name: places
            for name, places in self.coefficients.items()
            if len(places) > 1
        }

    def shares(self, slope: str) -> Dirichlet:
        """The prior of a monotonic term's shares."""
        return next(
            one.shares
            for one in self.model.factors
            if one.shares and one.key in self._design[slope][0]
        )

    def has_peaked_shares(self, slope: str) -> bool:
        return bool(self.shares(slope).powers(len(self.steps[slope])).any())

    @property
    def dispersion(self) -> str | None:
        return DISPERSIONS.get(self.family)

    @cached_property
    def site_effects(self) -> tuple[str, ...]:
        groups = self.model.groups
        return (
            ("site", *(f"site_wave{wave}" for wave in groups.site_waves))
            if groups
            else ()
        )

    @cached_property
    def spreads(self) -> dict[str, list[int]]:
        """For each group effect, the places whose root sum of squares is its standard deviation."""
        groups = self.model.groups
        widths = {"plot": 1} if groups and groups.plot else {}
        widths |= {effect: row + 1 for row, effect in enumerate(self.site_effects)}
        widths |= {"region": 1} if groups and groups.region else {}
        start = len(self.columns) + bool(self.dispersion)
        places = {}
        for effect, width in widths.items():
            places[effect], start = list(range(start, start + width)), start + width
        return places

    @cached_property
    def upper_spreads(self) -> dict[str, list[int]]:
        """The :attr:`spreads` of sites and regions."""
        return {
            effect: places
            for effect, places in self.spreads.items()
            if effect != "plot"
        }

    @cached_property
    def size(self) -> int:
        return (
            len(self.columns)
            + bool(self.dispersion)
            + sum(map(len, self.spreads.values()))
        )

    @cached_property
    def prior_classes(self) -> dict[str, str]:
        classes = dict.fromkeys(self.coefficients, self.prefix)
        classes |= {
            self.group_name("sd", effect): self.group_name("sd")
            for effect in self.spreads
        }
        return classes | ({self.dispersion: self.dispersion} if self.dispersion else {})

    def prior(self, name: str) -> Prior:
        return (
            self.model.priors.get(name) or self.model.priors[self.prior_classes[name]]
        )

    def group_name(self, kind: str, *effects: str) -> str:
        return "_".join([kind, *effects, *(["hu"] if self.prefix == "hu" else [])])

    @property
    def log_dispersion_limits(self) -> np.ndarray:
        prior = self.prior(self.dispersion)
        return np.log([1e-8, prior.upper if isinstance(prior, Flat) else 1e8])

    def log_dispersion(self, theta: np.ndarray) -> float:
        return theta.take(len(self.columns), -1) if self.dispersion else 0.0

    def spread(self, theta: np.ndarray, effect: str) -> float:
        """The signed standard deviation of plots or regions; 0 if the model has no such effect."""
        return (
            theta.take(self.spreads[effect][0], -1) if effect in self.spreads else 0.0
        )

    def site_factor(self, theta: np.ndarray) -> np.ndarray:
        factor = np.zeros(theta.shape[:-1] + (len(self.site_effects),) * 2)
        for row, effect in enumerate(self.site_effects):
            factor[..., row, : row + 1] = theta[..., self.spreads[effect]]
        return factor

    def group_covariance(
        self, theta: np.ndarray, levels: Collection[str] = LEVELS
    ) -> np.ndarray:
        """The covariance of what new groups at these ``levels`` add together to a site's effects."""
        factor = self.site_factor(theta)
        covariance = factor @ factor.mT * ("site" in levels)
        if self.model.groups:
            covariance[..., 0, 0] += sum(
                self.spread(theta, level) ** 2 for level in levels if level != "site"
            )
        return covariance

    def named(self, theta: np.ndarray) -> dict[str, np.ndarray]:
        """The reported parameters of each row of parameter vectors. Of two shares only the first is given."""
        values = {
            name: theta[:, places].mean(axis=1)
            for name, places in self.coefficients.items()
        }
        for name, places in self.steps.items():
            suffixes = (
                [f"[{step}]" for step in range(1, len(places) + 1)]
                if len(places) > 2
                else [""]
            )
            for suffix, place in zip(suffixes, places):
                share = _ratio(
                    theta[:, place], theta[:, places].sum(axis=1), 1 / len(places)
                )
                values[f"simo_{name}{suffix}"] = np.abs(share)
        if self.dispersion:
            values[self.dispersion] = np.exp(
                np.clip(theta[:, len(self.columns)], *self.log_dispersion_limits)
            )
        sds = {
            effect: np.linalg.norm(theta[:, places], axis=1)
            for effect, places in self.spreads.items()
        }
        sds = {
            effect: np.where(sd < NEGLIGIBLE_SD, 0.0, sd) for effect, sd in sds.items()
        }
        values |= {self.group_name("sd", effect): sd for effect, sd in sds.items()}
        for first, second in combinations(self.site_effects, 2):
            covariance = sum(
                theta[:, a] * theta[:, b]
                for a, b in zip(self.spreads[first], self.spreads[second])
            )
            name = self.group_name(
                "cor", first.removeprefix("site_"), second.removeprefix("site_")
            )
            values[name] = np.clip(
                _ratio(covariance, sds[first] * sds[second], 0.0), -1, 1
            )
        return values


def _ratio(top: np.ndarray, bottom: np.ndarray, undefined: float) -> np.ndarray:
    return np.divide(top, bottom, out=np.full(len(top), undefined), where=bottom != 0)
