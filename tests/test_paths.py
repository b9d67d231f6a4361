"""Tests the pooled path model and its derived outputs against in-memory reference calculations."""

import shutil
from dataclasses import replace
from itertools import product

import numpy as np
import pandas as pd
import pytest

from coppice.models import catalogue
from coppice.operators.responses import RESPONSES
from coppice.plans.paths import path_model_ranking
from coppice.sources.files import Folder
from tests import brute

JOBS = [
    "path_kfold_scores",
    "path_model_fit",
    "path_variant_fits",
    "path_cover_trends",
    "path_effect_curves",
    "path_residual_correlation",
    "path_residual_smooth",
    "site_folds",
]
EQUATIONS = ["bramble", "forb_cover", "grass_cover", "regen", "species_rich"]
VISIT = ["site_no", "plot_no", "wave"]


def log_posterior(response: str, rows: pd.DataFrame):
    values = brute.extract_factor_values(rows)
    prior_means = {"b_intercept": {"species_rich": 3, "regen": 0}.get(response, 2)}
    prior_means["hu_intercept"] = -1 if response == "bramble" else -2

    def objective(params: dict) -> float:
        total = brute.row_log_likelihoods(
            RESPONSES[response].family, values[response], values, params
        ).sum()
        for name, value in params.items():
            if name in prior_means:
                total += brute.student_t_log_density(value, 4, prior_means[name], 1)
            else:
                total += (
                    brute.gamma(value, 0.1, 0.1)
                    if name == "shape"
                    else brute.normal(value, 0, 1)
                )
        return total

    return objective


def assert_stationary(objective, estimates: dict) -> None:
    for name, value in estimates.items():
        central_diff = objective({**estimates, name: value + 1e-6}) - objective(
            {**estimates, name: value - 1e-6}
        )
        assert abs(central_diff) / 2e-6 < 1e-3, name


@pytest.fixture(scope="module")
def rows(stated):
    return stated("analysis_table").to_pandas().dropna()


@pytest.fixture(scope="module")
def expect(results):
    """Return a function that predicts the mean response for given rows using the fully mediated variant."""

    def predict(response: str, predictors: pd.DataFrame) -> np.ndarray:
        estimates = brute.get_estimates(
            results["path_variant_fits"], variant="fully_mediated", response=response
        )
        return brute.expected(
            RESPONSES[response].family,
            brute.extract_factor_values(predictors),
            estimates,
        )

    return predict


@pytest.fixture(scope="module")
def residuals(rows, expect):
    return pd.DataFrame(
        {name: rows[name].astype(float) - expect(name, rows) for name in EQUATIONS}
    )


def test_all_variants_converge_to_posterior_mode(results, rows):
    variant_fits = results["path_variant_fits"]
    for (_, response), equation in variant_fits.groupby(["variant", "response"]):
        assert_stationary(log_posterior(response, rows), brute.get_estimates(equation))
    n_params = variant_fits.groupby("variant").size()
    assert (
        n_params["full"],
        n_params["no_climate"],
        n_params["fully_mediated"],
        len(n_params),
    ) == (132, 100, 91, 9)

    full_fit = results["path_model_fit"].merge(
        variant_fits[variant_fits.variant == "full"], on=["response", "parameter"]
    )
    assert len(full_fit) == 132 and set(full_fit.n_rows) == {len(rows)}
    np.testing.assert_allclose(full_fit.estimate_x, full_fit.estimate_y, atol=1e-9)


def test_kfold_scores_use_fits_excluding_holdout_fold(results, rows):
    scored = rows.merge(
        results["path_kfold_scores"].query("variant == 'no_direct_disease'")
    )
    assert len(results["path_kfold_scores"]) == 9 * len(rows) == 9 * len(scored)
    assert list(scored.fold) == list((scored.site_no.rank(method="dense") - 1) % 10 + 1)

    files = (results.output("path_kfold_scores") / "pooled_validation" / "fits").glob(
        "fits-*"
    )
    fits = pd.concat(
        pd.read_json(file, lines=True, precise_float=True) for file in files
    ).set_index("specification")
    holdout = brute.extract_factor_values(scored[scored.fold == 2])
    expected_elpd = 0.0
    for model in catalogue.build_path_models("no_direct_disease"):
        estimates = fits.estimates[replace(model, holdout=2).description]
        assert_stationary(
            log_posterior(model.response, scored[scored.fold != 2]), estimates
        )
        expected_elpd += brute.row_log_likelihoods(
            model.family, holdout[model.response], holdout, estimates
        )
    np.testing.assert_allclose(holdout["elpd"], expected_elpd)


def test_ranking_resumes_from_stored_scores(spark, source, results, tmp_path):
    folder = (
        shutil.copytree(results.output("path_kfold_scores"), tmp_path / "output")
        / "pooled_validation"
    )
    (scores_dir,) = folder.glob("scores-*")
    score_store = Folder(spark, str(scores_dir))
    lines = score_store.read_text("_SCORED").splitlines()
    score_store.write_text(
        "_SCORED", "\n".join(line for line in lines if not line.startswith("winter 1 "))
    )
    files_before = set(scores_dir.glob("*/*/part-*")) | set(folder.glob("fits/fits-*"))

    ranking = (
        path_model_ranking(spark, source, str(folder.parent)).toArrow().to_pandas()
    )
    new_files = (
        set(scores_dir.glob("*/*/part-*")) | set(folder.glob("fits/fits-*"))
    ) - files_before
    assert {file.parent for file in new_files} == {
        scores_dir / "variant=winter" / "fold=1"
    }

    scores = results["path_kfold_scores"].pivot(
        index=VISIT, columns="variant", values="elpd"
    )
    for comparison, variants in catalogue.COMPARISONS.items():
        actual = ranking[ranking.comparison == comparison].sort_values("position")
        assert list(actual.variant) == list(
            scores[list(variants)].sum().sort_values(ascending=False).index
        )
        elpd_diffs = scores[actual.variant].sub(scores[actual.variant.iloc[0]], axis=0)
        expected = np.c_[
            scores[actual.variant].sum(),
            elpd_diffs.sum(),
            elpd_diffs.std() * np.sqrt(len(elpd_diffs)),
        ]
        np.testing.assert_allclose(
            actual[["elpd", "elpd_diff", "se_diff"]], expected, atol=1e-8
        )


def test_cover_trends(results, rows, expect):
    grid = pd.DataFrame(
        product((1, 2, 3), ("NoAsh", "NotPresent", "Present"), (0, 1), (1, 2, 3)),
        columns=["wave", "exposure", "ash", "deer_rank"],
    )
    grid = grid.assign(**rows.drop(columns=grid.columns).mean())
    trends = results["path_cover_trends"]
    assert len(trends) == 7
    for response, predictor, at_value, slope, lower, upper in trends.values:
        above, below = (
            expect(response, grid.assign(**{predictor: at_value + h})).mean()
            for h in (1e-4, -1e-4)
        )
        assert at_value == pytest.approx(rows[predictor].mean())
        assert (
            slope == pytest.approx((above - below) / 2e-4, rel=1e-6)
            and lower < slope < upper
        )


def test_effect_curves(results, rows, expect):
    curves = (
        results["path_effect_curves"]
        .sort_values("point")
        .groupby(["response", "predictor"])
    )
    assert curves.ngroups == 22
    for (response, predictor), curve in curves:
        x = np.linspace(rows[predictor].min(), rows[predictor].max(), 100)
        wave, deer_rank = (3, 2) if predictor in catalogue.COVER_TERMS else (1, 1)
        baseline = {
            **rows.mean(numeric_only=True),
            "wave": wave,
            "deer_rank": deer_rank,
            "exposure": "NoAsh",
            "ash": 1,
        }
        np.testing.assert_allclose(curve.x, x, atol=1e-12)
        np.testing.assert_allclose(
            curve.expected, expect(response, pd.DataFrame({**baseline, predictor: x}))
        )
        assert curve.day_label.notna().all() == (predictor == "yday")


def test_residual_correlations(results, residuals):
    expected = residuals.rank().corr()
    actual = results["path_residual_correlation"]
    assert len(actual) == 10
    for response_a, response_b, n_rows, rho in actual.values:
        assert response_a < response_b and n_rows == len(residuals)
        assert rho == pytest.approx(expected[response_a][response_b], abs=1e-6)


def test_residual_smooth(results, residuals):
    u = residuals.regen.to_numpy()
    v = residuals.species_rich.to_numpy()
    smooth = results["path_residual_smooth"].sort_values("point")
    np.testing.assert_allclose(smooth.x, np.linspace(u.min(), u.max(), 80), atol=1e-9)
    for _, x, weight, trend in smooth.values:
        weights = np.exp(brute.normal(u, x, np.ptp(u) / 10))
        assert (weight, trend) == pytest.approx(
            (weights.sum(), np.polyfit(u - x, v, 1, w=np.sqrt(weights))[1])
        )
