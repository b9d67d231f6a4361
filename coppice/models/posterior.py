"""Sample a fit's approximate posterior, in the same long format as draws from an external sampler.

Each draw samples a component of the fit's mixture, then the dispersion and the plot-level standard deviation,
and then the coefficients from a normal distribution. Monotonic terms keep their exact prior, so each of them is
monotonic over the ordered levels in every draw.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from coppice.models.fitting import Fit, PartFit
from coppice.models.mixture import Mixture
from coppice.models.newton import step_priors
from coppice.models.priors import Flat
from coppice.models.spec import NEGLIGIBLE_SD, Part
from coppice.session import create_literal_table

CHAINS, N_DRAWS = 4, 4000
# Monotonic terms are sampled with many short Gibbs chains, each yielding DRAWS_PER_CHAIN draws. The sweep count used
# for burn-in and thinning starts at LEAST_SWEEPS and doubles, up to MOST_SWEEPS, while the chains still drift.
DRAWS_PER_CHAIN = 4
LEAST_SWEEPS, MOST_SWEEPS = 20, 640

_FIT_SCHEMA = "model_id bigint, response string, family string, design string"


def draw_parameters(part_fit: PartFit, n_draws: int, seed: Sequence[int]) -> np.ndarray:
    """Return joint draws of a part's parameter vector. Deterministic for a given fit and seed."""
    part, theta, precision, *_ = part_fit
    rng = np.random.default_rng(
        [*seed, crc32(f"{part.prefix} {part.model.description}".encode())]
    )
    mixture = part_fit.mixture or Mixture.single(part, theta, precision)
    n_coefs = len(part.columns)
    monotonic = part.steps and part.model.for_draws
    draws_per_chain = DRAWS_PER_CHAIN if monotonic else 1
    components = rng.choice(
        len(mixture.weights), -(-n_draws // draws_per_chain), p=mixture.weights
    )
    centres = mixture.centres[components]
    cov_factors = mixture.axes * mixture.scales[components, None]

    se = np.sqrt(np.linalg.inv(precision).diagonal())
    shifts = np.zeros_like(centres)
    if part.family == "negbinomial" and isinstance(part.prior("shape"), Flat):
        upper = part.log_dispersion_limits[1]
        shifts[:, n_coefs] = (
            _draw_log_shapes(theta[n_coefs], se[n_coefs], upper, len(components), rng)
            - theta[n_coefs]
        )
    elif part.dispersion:
        log_dispersions = rng.normal(theta[n_coefs], se[n_coefs], len(components))
        shifts[:, n_coefs] = (
            np.clip(log_dispersions, *part.log_dispersion_limits) - theta[n_coefs]
        )
    for idx in part.spreads.get("plot", ()):
        shifts[:, idx] = (
            _draw_plot_sds(theta[idx], se[idx], len(components), rng) - theta[idx]
        )
    shifts[:, :n_coefs] = -np.linalg.solve(
        precision[:n_coefs, :n_coefs], precision[:n_coefs] @ shifts.T
    ).T
    centres += shifts

    draws = np.tile(centres, (draws_per_chain, 1, 1))
    for indices, jitter in zip(part.upper_spreads.values(), mixture.blur[components].T):
        draws[..., indices] *= (
            1 + (jitter * rng.uniform(-0.5, 0.5, draws.shape[:2]))[..., None]
        )
    draws[..., :n_coefs] += np.matvec(
        cov_factors, rng.standard_normal((draws_per_chain, len(components), n_coefs))
    )
    if monotonic:
        _make_monotonic(
            part, draws[..., :n_coefs], centres[:, :n_coefs], cov_factors, rng
        )
    return draws.reshape(-1, part.size)[:n_draws]


def _draw_plot_sds(
    estimate: float, se: float, n_draws: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample a standard deviation from a normal truncated at 0, after removing the Jacobian used to centre the fit."""
    abs_sd = max(abs(estimate), NEGLIGIBLE_SD)
    grid = np.linspace(max(abs_sd - 8 * se, 0), abs_sd + 8 * se, 1025)
    rel_diff = (grid[1:] + grid[:-1]) / 2 / abs_sd - 1
    log_density = -rel_diff - max((abs_sd / se) ** 2 - 1, 0) * rel_diff**2 / 2
    return np.copysign(_sample_from_grid(grid, log_density, n_draws, rng), estimate)


def _draw_log_shapes(
    estimate: float, se: float, upper: float, n_draws: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample the negative binomial log shape under a flat prior.

    The likelihood is smooth in 1 / shape and plateaus as the shape grows.
    """
    grid = np.linspace(
        estimate - 8 * min(se, 1),
        upper if se > 0.1 else min(estimate + 12 * se, upper),
        1025,
    )
    shifts = (grid[1:] + grid[:-1]) / 2 - estimate
    rel_diff = np.expm1(-shifts)
    log_likelihood = (
        rel_diff - (1 + se**-2) * rel_diff**2 / 2
        if estimate < upper - 1e-9
        else -rel_diff / se**2
    )
    return _sample_from_grid(grid, log_likelihood + shifts, n_draws, rng)


def _sample_from_grid(
    grid: np.ndarray, log_density: np.ndarray, n_draws: int, rng: np.random.Generator
) -> np.ndarray:
    cumulative_mass = np.append(0, np.cumsum(np.exp(log_density - log_density.max())))
    return np.interp(
        rng.uniform(0, cumulative_mass[-1], n_draws), cumulative_mass, grid
    )


def _make_monotonic(
    part: Part,
    draws: np.ndarray,
    means: np.ndarray,
    cov_factors: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Resample the steps in place under their exact prior, and update the other coefficients conditional on them."""
    indices = np.concatenate(list(part.steps.values()))
    term_masks = np.array(
        [np.isin(indices, term_indices) for term_indices in part.steps.values()]
    )
    slope_penalty, share_penalty = np.zeros((2, len(indices), len(indices)))
    for name, mask in zip(part.steps, term_masks):
        slope_penalty[np.ix_(mask, mask)] = (part.prior(name).sd * mask.sum()) ** -2.0
        share_penalty[np.ix_(mask, mask)] = sum(
            np.outer(row, row) / prior.sd**2 for row, prior in step_priors(part, name)
        )
    covariance = cov_factors @ cov_factors[:, indices].mT
    precision = np.linalg.inv(covariance[:, indices])
    eigenvalues, eigenvectors = np.linalg.eigh(
        precision - slope_penalty - share_penalty
    )
    gibbs_precision = (
        eigenvectors * np.maximum(eigenvalues, 0)[:, None] @ eigenvectors.mT
        + slope_penalty
    )
    powers = np.concatenate(
        [
            part.shares(name).powers(len(term_indices))
            for name, term_indices in part.steps.items()
        ]
    )
    linear_term = np.matvec(gibbs_precision + share_penalty, means[:, indices])
    steps = draw_after_burn_in(
        gibbs_sweeps(
            term_masks, powers, draws[0][:, indices], gibbs_precision, linear_term, rng
        )
    )
    draws += np.matvec(covariance @ precision, steps - draws[..., indices])
    draws[..., indices] = steps


def draw_after_burn_in(sweeps: Iterator[np.ndarray]) -> np.ndarray:
    """Return draws from parallel chains once a window of sweeps shifts their mean by at most four standard errors."""

    def advance(n_sweeps: int) -> np.ndarray:
        return next(islice(sweeps, n_sweeps - 1, None))

    window, previous, current = (
        LEAST_SWEEPS,
        advance(LEAST_SWEEPS),
        advance(LEAST_SWEEPS),
    )
    while window < MOST_SWEEPS:
        drift = current - previous
        if np.all(drift.mean(axis=0) ** 2 * (len(drift) - 1) <= 16 * drift.var(axis=0)):
            break
        window, previous, current = 2 * window, current, advance(2 * window)
    return np.array(
        [
            current,
            *(advance(window // DRAWS_PER_CHAIN) for _ in range(DRAWS_PER_CHAIN - 1)),
        ]
    )


def gibbs_sweeps(
    term_masks: np.ndarray,
    powers: np.ndarray,
    initial: np.ndarray,
    precision: np.ndarray,
    linear_term: np.ndarray,
    rng: np.random.Generator,
) -> Iterator[np.ndarray]:
    """Yield the monotonic steps after each Gibbs sweep, running one chain per row of ``initial``.

    The target is a normal density times the shares raised to ``powers``, where all steps of a term have the same sign.
    ``term_masks`` marks the steps of each term. Conditional on the shares, the slopes are jointly normal. Conditional
    on everything else, the transfer between adjacent shares has a normal density times two power terms, so slice
    sampling has closed-form intervals (Neal 2003).
    """
    n_chains = len(initial)
    term_idx = term_masks.argmax(axis=0)
    n_steps = term_masks.sum(axis=1)[term_idx]
    shares = np.abs(initial) / (np.abs(initial) @ term_masks.T)[:, term_idx]
    adjacent_pairs = [
        slice(first, first + 2) for first in np.flatnonzero(np.diff(term_idx) == 0)
    ]
    contrast = np.array([1.0, -1.0])
    projected_precisions = [contrast @ precision[:, pair] for pair in adjacent_pairs]
    inverse_powers = np.divide(
        1, powers, out=np.full(len(powers), np.inf), where=powers > 0
    )
    while True:
        loadings = (n_steps * shares)[:, None] * term_masks
        slope_precision = loadings @ precision @ loadings.mT
        noise = np.matvec(
            np.linalg.cholesky(slope_precision),
            rng.standard_normal((n_chains, len(term_masks))),
        )
        slopes = np.linalg.solve(
            slope_precision, (np.matvec(loadings, linear_term) + noise)[:, :, None]
        )[:, :, 0]
        steps = np.vecmat(slopes, loadings)
        for pair, projected_precision in zip(adjacent_pairs, projected_precisions):
            scale = n_steps[pair.start] * slopes[:, term_idx[pair.start]]
            slack = shares[:, pair]
            grad = scale * (
                linear_term[:, pair] @ contrast - np.vecdot(steps, projected_precision)
            )
            curv = np.maximum(
                scale**2 * (projected_precision[:, pair] @ contrast), 1e-12
            )
            radius = np.sqrt(grad**2 + 2 * curv * rng.exponential(size=n_chains))
            if powers[pair].any():
                slack = slack * (1 - rng.random((n_chains, 2)) ** inverse_powers[pair])
            low = np.maximum((grad - radius) / curv, -slack[:, 0])
            high = np.minimum((grad + radius) / curv, slack[:, 1])
            delta = np.outer(rng.uniform(low, high), contrast)
            shares[:, pair] += delta
            steps[:, pair] += scale[:, None] * delta
        yield steps


def posterior_draws(
    spark: SparkSession,
    fits: Sequence[Fit],
    designs: Sequence[str],
    n_draws: int = N_DRAWS,
    first_id: int = 1,
    seed: int = 1,
) -> DataFrame:
    """Return ``n_draws`` draws of every parameter of each fit, labelled by design, in the ``model_draws`` schema."""
    if n_draws < CHAINS or n_draws % CHAINS:
        raise ValueError(f"the number of draws must be a positive multiple of {CHAINS}")

    def generate_draws(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chain, fit_idx in (
                divmod(task_id, len(fits)) for task_id in batch["id"].to_pylist()
            ):
                (model, part_fits), values = fits[fit_idx], {}
                for part_fit in part_fits:
                    values |= part_fit.part.named(
                        draw_parameters(part_fit, n_draws // CHAINS, (seed, chain))
                    )
                labels = {
                    "model_id": first_id + fit_idx,
                    "response": model.response,
                    "family": model.family,
                }
                labels |= {"design": designs[fit_idx], "chain": chain + 1}
                columns = {
                    name: [label] * len(values) for name, label in labels.items()
                }
                yield pa.record_batch(
                    {
                        **columns,
                        "parameter": list(values),
                        "draws": list(values.values()),
                    }
                )

    schema = f"{_FIT_SCHEMA}, chain bigint, parameter string, draws array<double>"
    chains_df = task_range(spark, len(fits) * CHAINS).mapInArrow(generate_draws, schema)
    return chains_df.selectExpr("*", "posexplode(draws) AS (place, value)").selectExpr(
        *chains_df.columns[:4],
        "parameter",
        "bigint(NULL) AS site_no",
        "int(chain)",
        "place + 1 AS draw",
        "value",
    )


def estimates_as_draws(
    spark: SparkSession, fits: Sequence[Fit], designs: Sequence[str]
) -> DataFrame:
    """Return the point estimates of ``fits`` as draw 0 of chain 0, so they can be scored like any other draw."""
    rows = [
        (
            model_id,
            fit.model.response,
            fit.model.family,
            design,
            name,
            None,
            0,
            0,
            value,
        )
        for model_id, (fit, design) in enumerate(zip(fits, designs), 1)
        for name, value in fit.estimates.items()
    ]
    schema = f"{_FIT_SCHEMA}, parameter string, site_no long, chain int, draw int, value double"
    return create_literal_table(spark, rows, schema)


def task_range(spark: SparkSession, n_tasks: int) -> DataFrame:
    """Return one row per independent task, partitioned across the available cores."""
    return spark.range(
        n_tasks, numPartitions=min(n_tasks, spark.sparkContext.defaultParallelism)
    )
