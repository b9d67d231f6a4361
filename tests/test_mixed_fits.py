"""Tests for mixed-effects fits against dense-matrix and grid-integration reference implementations."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from coppice.models import integrals, passes
from coppice.models.catalogue import build_pooled_model, with_group_effects
from coppice.models.fitting import fit_models
from coppice.models.panel import Block, Panel, read_blocks
from coppice.models.posterior import draw_parameters
from coppice.models.spec import Groups
from coppice.operators.responses import RESPONSES
from tests import brute
from tests.sampler import assert_close, exact_draws

JOBS = [
    "mixed_nested_fit",
    "mixed_group_effects",
    "mixed_site_wave_fit",
    "mixed_count_fit",
    "mixed_region_fit",
    "mixed_kfold_scores",
]
SITE_SDS = ["sd_site", "sd_site_wave2", "sd_site_wave3"]
CORRELATIONS = ["cor_site_wave2", "cor_site_wave3", "cor_wave2_wave3"]


def one_hot_encode_groups(rows: pd.DataFrame, key: list[str]) -> np.ndarray:
    return pd.get_dummies(rows.groupby(key).ngroup()).to_numpy(float)


def site_covariance(params: dict) -> np.ndarray:
    correlation = np.eye(3)
    correlation[[0, 0, 1], [1, 2, 2]] = correlation[[1, 2, 2], [0, 0, 1]] = [
        params.get(c, 0) for c in CORRELATIONS
    ]
    sds = [params.get(name, 0) for name in SITE_SDS]
    return correlation * np.outer(sds, sds)


def visit_covariance(rows: pd.DataFrame):
    same_site, same_plot, same_region = (
        np.equal.outer(*[rows[key].to_numpy()] * 2)
        for key in ("site_no", "plot_no", "awi_region")
    )
    waves = np.c_[np.ones(len(rows)), rows.wave == 2, rows.wave == 3]
    return lambda params: (
        same_site
        * (
            waves @ site_covariance(params) @ waves.T
            + same_plot * params["sd_plot"] ** 2
        )
        + same_region * params.get("sd_region", 0) ** 2
        + np.eye(len(rows)) * params["sigma"] ** 2
    )


def gaussian_posterior(rows: pd.DataFrame, group_key: str = "site_no"):
    groups = [
        (brute.extract_factor_values(group), visit_covariance(group))
        for _, group in rows.groupby(group_key)
    ]

    def objective(params: dict) -> float:
        logp = brute.log_prior("gaussian", params)
        for values, covariance in groups:
            residual = values["y"] - brute.linear_predictor(values, params)
            matrix = covariance(params)
            logp -= (
                residual @ np.linalg.solve(matrix, residual)
                + np.linalg.slogdet(matrix)[1]
            ) / 2
        return logp

    return objective


def gaussian_effects(
    rows: pd.DataFrame, estimates: dict, key: list[str], sd: float
) -> np.ndarray:
    """Return the posterior mean and standard deviation of each group's intercept, in key order."""
    loadings = sd**2 * one_hot_encode_groups(rows, key)
    weights = np.linalg.solve(visit_covariance(rows)(estimates), loadings)
    residual = rows.y.to_numpy() - brute.linear_predictor(
        brute.extract_factor_values(rows), estimates
    )
    return np.c_[residual @ weights, np.sqrt(sd**2 - (loadings * weights).sum(axis=0))]


def gridded_posterior(family: str, rows: pd.DataFrame):
    """Build a log posterior that integrates out each level's group effect by Gaussian convolution on a fine grid."""
    values = brute.extract_factor_values(rows)
    offsets = np.linspace(-3, 3, 601)
    levels = {"sd_plot": ["site_no", "plot_no"], "sd_site": ["site_no"]}
    levels |= {"sd_region": ["awi_region"]} if family == "binomial" else {}
    indicators = [
        np.eye(len(rows)),
        *(one_hot_encode_groups(rows, key) for key in levels.values()),
    ]
    nesting_matrices = [
        1.0 * (parent.T @ child > 0)
        for child, parent in zip(indicators, indicators[1:])
    ]

    def objective(params: dict) -> float:
        eta = brute.linear_predictor(values, params)[:, None] + offsets
        log_lik = brute.log_density(
            family,
            values["y"][:, None],
            eta,
            params.get("shape"),
            values["trials"][:, None],
        )
        for name, nesting in zip(levels, nesting_matrices):
            kernel = np.exp(
                brute.normal(offsets[:, None], offsets, max(abs(params[name]), 1e-4))
            )
            log_lik = nesting @ log_lik
            max_log_lik = log_lik.max(axis=1, keepdims=True)
            log_lik = max_log_lik + np.log(
                np.exp(log_lik - max_log_lik) @ (kernel / kernel.sum(axis=0)) + 1e-300
            )
        return log_lik[:, len(offsets) // 2].sum() + brute.log_prior(family, params)

    return objective


@pytest.fixture(scope="module")
def rows_for(stated):
    rows = stated("model_rows").to_pandas()
    return lambda response: rows[rows.response == response]


@pytest.fixture(scope="module")
def forest():
    """Generate synthetic visits with region, site and plot effects; one site has over a third of the rows."""
    rng, rows = np.random.default_rng(11), []
    for site in range(16):
        site_mean = 2 + [-0.6, 0.1, 0.5, 0.9][site % 4] + rng.normal(0, 0.4)
        for plot in range(40 if site == 0 else 1 + site % 6):
            plot_mean = site_mean + rng.normal(0, 0.4)
            waves = [wave for wave in (1, 2, 3) if rng.random() < 0.85]
            rows += [
                (
                    site,
                    plot,
                    w,
                    f"r{site % 4}",
                    rng.normal(),
                    plot_mean + rng.normal(0, 0.3),
                )
                for w in waves
            ]
    return pd.DataFrame(
        rows, columns=["site_no", "plot_no", "wave", "awi_region", "yday", "y"]
    )


def test_site_splitting_preserves_estimates_across_families(spark, forest, monkeypatch):
    monkeypatch.setattr("coppice.models.newton.APPROXIMATE_TOLERANCE", 1e-3)
    rng = np.random.default_rng(5)
    eta = forest.y.to_numpy()
    responses = {
        "stem_count": rng.negative_binomial(5, 5 / (5 + np.exp(eta))),
        "ash_regen": rng.random(len(eta)) < brute.logistic(2 * eta - 5),
        "forb_cover": rng.gamma(3, np.exp(eta) / 3) * (rng.random(len(eta)) > 0.05),
    }
    models = [
        with_group_effects(build_pooled_model(RESPONSES[name]), Groups())
        for name in responses
    ]
    df = spark.createDataFrame(pa.Table.from_pandas(forest.assign(**responses)))
    unsplit, split = (
        fit_models(Panel(df, models, chunk_rows), models) for chunk_rows in (1000, 20)
    )
    for model in models:
        assert (
            split[model].converged
            and split[model].parts[0].sites
            and not unsplit[model].parts[0].sites
        )
        assert split[model].estimates == pytest.approx(
            unsplit[model].estimates, abs=2e-3, rel=1e-3
        )


def test_fit_is_not_converged_when_mode_search_hits_iteration_limit(
    spark, forest, monkeypatch
):
    monkeypatch.setattr(integrals, "MODE_TOLERANCE", -1)
    monkeypatch.setattr("coppice.models.newton.MAX_PASSES", 8)
    model = replace(
        with_group_effects(build_pooled_model(RESPONSES["tree_richness"]), Groups()),
        for_draws=True,
    )
    df = spark.createDataFrame(
        pa.Table.from_pandas(forest.assign(tree_richness=np.exp(forest.y).round()))
    )
    assert not fit_models(Panel(df, [model]), [model])[model].converged


def test_fit_with_many_sites_matches_exact_posterior(spark, workers):
    rng = np.random.default_rng(2)
    rows = pd.DataFrame(
        np.indices((48, 4, 3)).reshape(3, -1).T + [0, 0, 1],
        columns=["site_no", "plot_no", "wave"],
    )
    probability = brute.logistic(rng.normal(0, 0.9, 48)[rows.site_no] - 0.4 * rows.wave)
    rows["y"] = rows["ash_regen"] = 1.0 * (rng.random(len(rows)) < probability)
    model = replace(
        with_group_effects(
            build_pooled_model(RESPONSES["ash_regen"]), Groups(site_waves=(2, 3))
        ),
        for_draws=True,
    )
    exact_future = workers.submit(exact_draws, model, rows, 800)
    fit = fit_models(
        Panel(spark.createDataFrame(pa.Table.from_pandas(rows)), [model]), [model]
    )[model]
    actual = pd.DataFrame(
        model.parts[0].named(draw_parameters(fit.parts[0], 4000, [0]))
    )
    assert fit.converged and len(actual.columns) == 10
    expected = pd.DataFrame(exact_future.result())[actual.columns].to_numpy()
    assert_close(
        expected, actual.median(), actual.quantile(0.025), actual.quantile(0.975)
    )


def test_fit_converges_with_one_or_two_plots_per_site(spark, forest):
    small_sites = forest[forest.plot_no <= forest.site_no % 2]
    model = with_group_effects(
        build_pooled_model(RESPONSES["species_shannon"]), Groups()
    )
    df = spark.createDataFrame(
        pa.Table.from_pandas(small_sites.rename(columns={"y": "species_shannon"}))
    )
    fit = fit_models(Panel(df, [model]), [model])[model]
    step, _ = brute.newton_step(
        gaussian_posterior(small_sites), fit.estimates, list(fit.estimates)
    )
    assert fit.converged and np.abs(step).max() < 1e-7


def test_read_blocks_keeps_sites_intact_across_arrow_batches(forest):
    table = pa.Table.from_pandas(forest.assign(piece=0))
    blocks = [
        set(block.table["site_no"].to_pylist())
        for block in read_blocks(iter(table.to_batches(25)), True)
    ]
    assert len(blocks) > 2 and sorted(
        site for block in blocks for site in block
    ) == sorted(set(forest.site_no))


def test_duplicate_visit_adds_extra_unit_for_its_plot():
    rows = pd.DataFrame(
        {
            "site_no": 1,
            "piece": 0,
            "plot_no": [1, 1, 1, 2],
            "wave": [1, 1, 4, 4],
            "y": [5.0, 6, 7, 8],
        }
    )
    block = Block(pa.Table.from_pandas(rows), grouped=True)
    np.testing.assert_array_equal(block["y"], [[5, 6, np.nan], [7, np.nan, 8]])
    assert (list(block.waves), list(block.repeat), list(block.first_rows)) == (
        [1, 4],
        [0, 1, 0],
        [0, 0, 3],
    )
