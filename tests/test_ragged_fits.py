"""Tests fits on unbalanced panels (varying rows and waves per plot) and weighted rows against dense likelihoods."""

import os
from dataclasses import replace

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from coppice.models import passes
from coppice.models.catalogue import build_pooled_model, with_group_effects
from coppice.models.fitting import fit_models
from coppice.models.panel import Panel
from coppice.models.spec import Groups
from coppice.operators.responses import RESPONSES
from coppice.plans.regressions import stem_size_fit
from coppice.protocol import VISIT
from tests import brute
from tests.test_mixed_fits import gridded_posterior

STEM_TABLES = ("stems_new", "stems_old", "tree_taxa")


def nested(response: str, groups: Groups = Groups()):
    return with_group_effects(build_pooled_model(RESPONSES[response]), groups)


def to_spark_df(spark, pdf: pd.DataFrame):
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


@pytest.fixture(scope="module")
def ragged():
    """Generate skewed synthetic data: four waves, from 1 to over 100 rows per plot, and half the rows in one site."""
    rng = np.random.default_rng(12)
    plot_sizes = np.r_[130, rng.geometric(0.2, 79)]
    plot = np.repeat(np.arange(80), plot_sizes)
    site = np.where(plot < 25, 0, plot % 11 + 1)
    eta = (
        2
        + rng.normal(0, 0.5, 4)[site % 4]
        + rng.normal(0, 0.4, 12)[site]
        + rng.normal(0, 0.4, 80)[plot]
    )
    pdf = pd.DataFrame(
        {
            "site_no": site,
            "plot_no": plot,
            "wave": rng.integers(1, 5, len(plot)),
            "trials": 1,
        }
    )
    return pdf.assign(
        awi_region=[f"r{site_no % 4}" for site_no in site],
        yday=rng.normal(size=len(plot)),
        species_shannon=eta + rng.normal(0, 0.3, len(plot)),
        stem_count=1.0 * rng.negative_binomial(6, 6 / (6 + np.exp(eta))),
        regen=1.0 * (rng.random(len(plot)) < brute.logistic(2 * eta - 4)),
    )


def test_unbalanced_count_fit_is_near_exact_posterior_mode(spark, ragged):
    model = nested("stem_count")
    pdf = ragged.assign(y=ragged.stem_count, wave=ragged.wave.clip(upper=3))
    fit = fit_models(Panel(to_spark_df(spark, pdf), [model]), [model])[model]
    objective = gridded_posterior("negbinomial", pdf)
    step, covariance = brute.newton_step(
        objective, fit.estimates, list(fit.estimates), 1e-3
    )
    assert fit.converged and np.all(
        np.abs(step) < 0.05 * np.sqrt(covariance.diagonal())
    )


@pytest.mark.parametrize("groups", [None, Groups()])
def test_frequency_weights_match_repeated_rows(spark, ragged, groups):
    weighted_pdf = ragged.assign(n=np.arange(len(ragged)) % 4)
    models = [
        build_pooled_model(RESPONSES[name])
        for name in ("species_shannon", "stem_count", "regen")
    ]
    models = (
        [with_group_effects(model, groups) for model in models] if groups else models
    )

    def evaluate_models(
        pdf: pd.DataFrame, weight_col: str | None
    ) -> list[passes.Evaluation]:
        parts = [replace(model, weights=weight_col).parts[0] for model in models]
        panel = Panel(to_spark_df(spark, pdf), [part.model for part in parts])
        return passes.evaluate(
            panel, [passes.Trial(part, np.full(part.size, 0.5)) for part in parts]
        )

    repeated_pdf = weighted_pdf.loc[weighted_pdf.index.repeat(weighted_pdf.n)]
    for weighted, repeated in zip(
        evaluate_models(weighted_pdf, "n"), evaluate_models(repeated_pdf, None)
    ):
        assert weighted.n_rows == repeated.n_rows == weighted_pdf.n.sum()
        for actual, expected in zip(weighted.likelihood, repeated.likelihood):
            np.testing.assert_allclose(actual, expected, rtol=1e-4, atol=1e-2)


def test_stem_size_fit_returns_no_estimates_for_empty_input(spark, source, tmp_path):
    for name in STEM_TABLES:
        table = pq.read_table(f"{source}/{name}.parquet")
        pq.write_table(
            table if name == "tree_taxa" else table[:0], tmp_path / f"{name}.parquet"
        )
    assert stem_size_fit(spark, str(tmp_path)).collect() == []
