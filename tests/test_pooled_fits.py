"""Tests that pooled fits (no group effects) converge to the mode of the reference posterior."""

import json
from itertools import product

import numpy as np
import pandas as pd
import pytest

from coppice.models.catalogue import BROWSING, build_pooled_model
from coppice.models.panel import Panel
from coppice.models.store import ModelStore
from coppice.operators.responses import RESPONSES
from coppice.plans.regressions import model_store_resume
from coppice.session import create_literal_table
from tests import brute

FAMILY_JOBS = sorted({f"fit_{response.family}" for response in RESPONSES.values()})
JOBS = [*FAMILY_JOBS, "fit_monotonic_deer", "model_store_resume"]


def log_posterior(family: str, rows: pd.DataFrame):
    values = brute.extract_factor_values(rows)
    return lambda params: brute.row_log_likelihoods(
        family, values["y"], values, params
    ).sum() + brute.log_prior(family, params)


@pytest.fixture(scope="module")
def model_rows(stated):
    return stated("model_rows").to_pandas()


def test_stored_fits_match_family_fits_and_are_reused_on_rerun(spark, source, results):
    sort_keys = ["response", "parameter"]
    stored_fits = results["model_store_resume"].sort_values(sort_keys)
    family_fits = pd.concat(map(results.__getitem__, FAMILY_JOBS)).sort_values(
        sort_keys
    )
    np.testing.assert_allclose(stored_fits.estimate, family_fits.estimate, rtol=1e-9)
    assert list(stored_fits.reused) == list(stored_fits.family == "hurdle_gamma")

    output_dir = results.output("model_store_resume")
    files_before = sorted((output_dir / "fits").iterdir())
    rerun_fits = (
        model_store_resume(spark, source, str(output_dir))
        .toArrow()
        .to_pandas()
        .sort_values(sort_keys)
    )
    assert rerun_fits.reused.all() and list(rerun_fits.estimate) == list(
        stored_fits.estimate
    )
    assert sorted((output_dir / "fits").iterdir()) == files_before


def test_degenerate_fits_converge_and_store_ignores_stale_or_partial_fits(
    spark, tmp_path
):
    """Fit data with no third wave, no Moderate site, underdispersed counts and an always-true binary response."""
    rows = [
        (
            site,
            plot,
            wave,
            plot / 10,
            1 + 2 * (site % 2),
            5.0 + site % 2 + plot % 2,
            1.0,
            None,
        )
        for site, plot, wave in product(range(4), range(6), (1, 2))
    ]
    schema = """site_no bigint, plot_no bigint, wave int, yday double, deer_rank int,
                stem_count double, regen double, tree_richness double"""
    models = [build_pooled_model(RESPONSES["stem_count"], BROWSING)]
    models += [
        build_pooled_model(RESPONSES[name]) for name in ("regen", "tree_richness")
    ]
    panel = Panel(create_literal_table(spark, rows, schema), models)
    count_fit, binary_fit, empty_fit = fits = ModelStore(
        spark, str(tmp_path), "first"
    ).fit(models, lambda: panel)

    assert all(fit.converged for fit in fits)
    assert count_fit.estimates["b_wave3"] == pytest.approx(2) and count_fit.estimates[
        "shape"
    ] == pytest.approx(1000)
    assert count_fit.estimates["b_deer"] > 0
    assert [
        value for name, value in count_fit.estimates.items() if name.startswith("simo_")
    ] == [0.5] * 3
    assert 24 * (1 - brute.logistic(binary_fit.estimates["b_wave1"])) == pytest.approx(
        binary_fit.estimates["b_wave1"]
    )
    assert empty_fit.n_rows == 0 and empty_fit.std_errors["b_yday"] == pytest.approx(1)

    # Simulate the partial record left by an interrupted write.
    new_version_store = ModelStore(spark, str(tmp_path), "second")
    (tmp_path / "_draft-fits-0.json").write_text(
        json.dumps({"fit_id": new_version_store.fit_id(models[1])})
    )
    assert new_version_store.fit(models[1:2], lambda: panel)[
        0
    ].estimates == pytest.approx(binary_fit.estimates)
    assert not new_version_store.reused
