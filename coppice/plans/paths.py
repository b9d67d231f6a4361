"""Jobs for the path model, in which deer and dieback affect cover, and cover affects richness and regeneration.

The pooled model has no group effects and a linear deer effect, making it fast for exploration. The
hierarchical model is used for model selection and reporting.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import combinations, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, every, explode, expr, lit, when

from coppice import protocol
from coppice.functions.dates import day_label
from coppice.models import gradients, validation
from coppice.models.catalogue import (
    CHOSEN_VARIANT,
    COMPARISONS,
    COVER_TERMS,
    PATH_VARIANTS,
    WINTER_TERMS,
    build_path_models,
)
from coppice.models.posterior import N_DRAWS, estimates_as_draws, posterior_draws
from coppice.models.scoring import pooled_residual
from coppice.models.spec import Model
from coppice.operators import residuals
from coppice.operators.cells import BAND, Cells, Layout
from coppice.operators.draws import DRAW, parameter_summary
from coppice.operators.predictions import Point, Predictor
from coppice.plans.fit_job import FitJob, cross_validate
from coppice.plans.reports import check_builders, fitted_visits
from coppice.plans.study import Study
from coppice.plans.summaries import resolve_study_and_store
from coppice.protocol import VISIT
from coppice.session import create_literal_table, side_by_side
from coppice.sources.tables import TableStore

COHORT = "complete analysis rows"
FOLD_SEED = 1
PREDICTORS = ("yday", *WINTER_TERMS, *COVER_TERMS)

# Cover effect curves are evaluated for the new wave under moderate browsing; all others use the baseline.
COVER_CONDITIONS: Point = {"wave3": 1, "deer": 1, "ash": 1}
BASELINE_CONDITIONS: Point = {"ash": 1}

# The factor (dieback exposure or deer risk) that each cover response is grouped by in reports.
COVER_LAYOUTS = {
    "forb_cover": Layout(exposures=protocol.EXPOSURES),
    "grass_cover": Layout(deer=protocol.DEER_LEVELS),
    "bramble": Layout(deer=protocol.DEER_LEVELS),
}


def _complete_rows(study: Study) -> DataFrame:
    """Drop rows with nulls. All equations and variants must use the same rows for comparable likelihoods."""
    return study.analysis_table.dropna()


def _job(study: Study, output: str | None, models: Sequence[Model]) -> FitJob:
    return _job_in(study, TableStore(study.spark, output, study.version()), models)


def _job_in(study: Study, tables: TableStore, models: Sequence[Model]) -> FitJob:
    return FitJob(
        tables, COHORT, partial(_complete_rows, study), models, stored_rows=True
    )


def _slope_targets(
    models: Sequence[Model], predictors: Sequence[str]
) -> list[tuple[Model, str]]:
    return [
        (model, name)
        for model in models
        for name in predictors
        if name in model.predictors
    ]


def _curve_targets(models: Sequence[Model]) -> list[tuple[Model, str, Point]]:
    targets = _slope_targets(models, PREDICTORS)
    return [
        (model, name, COVER_CONDITIONS if name in COVER_TERMS else BASELINE_CONDITIONS)
        for model, name in targets
    ]


def _predictor(
    job: FitJob, draws: DataFrame, max_draws: int | None = None, reused: bool = False
) -> Predictor:
    terms = (term for model in job.models for term in model.terms)
    return Predictor(draws, terms, max_draws, "response", reused)


def _designs(job: FitJob) -> list[str]:
    return ["path"] * len(job.models)


class _VariantPosterior:
    """Fits and posterior draws for one variant's hierarchical equations, persisted in an output subfolder."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str | None,
        section: str,
        models: Sequence[Model],
        count: int,
    ):
        self.study, store = resolve_study_and_store(Study(spark, source), output)
        self.job = job = _job_in(self.study, store.section(section), models)
        self.tables = job.results(count)
        self.draws = self.tables.ensure(
            "draws", lambda: posterior_draws(spark, job.fits, _designs(job), count)
        )
        self.predictor = _predictor(job, self.draws, count, reused=True)
        summaries = self.tables.ensure_all(
            {"level_sizes": self._level_sizes, "predictors": self._predictor_spreads}
        )
        self.level_sizes = summaries["level_sizes"]
        self.spreads = {
            name: gradients.Spread(*values)
            for name, *values in summaries["predictors"].collect()
        }

    def parameters(self) -> DataFrame:
        """Return each parameter's posterior summary and the convergence status of its fit."""
        fit_stats = [
            (model_id, fit.model.response, fit.n_rows, fit.converged)
            for model_id, fit in enumerate(self.job.fits, 1)
        ]
        fits = create_literal_table(
            self.job.spark,
            fit_stats,
            "model_id long, response string, n_rows long, converged boolean",
        )
        return fits.join(
            parameter_summary(self.draws, self.predictor.bound), "model_id"
        )

    def with_size(
        self, cells: DataFrame, level_col: str, count_col: str = "n_rows"
    ) -> DataFrame:
        """Add the number of fitted rows for each cell's wave and exposure or deer risk level."""
        return cells.join(
            self.level_sizes.toDF("wave", level_col, count_col),
            ["wave", level_col],
            "left",
        ).fillna(0, [count_col])

    def _level_sizes(self) -> DataFrame:
        levels = explode(
            array("exposure", lit(list(protocol.DEER_LEVELS))[col("deer_rank") - 1])
        )
        return (
            _complete_rows(self.study)
            .select("wave", levels.alias("level"))
            .groupBy("wave", "level")
            .count()
        )

    def _predictor_spreads(self) -> DataFrame:
        spreads = gradients.predictor_spreads(self.job.panel.rows, PREDICTORS)
        schema = "predictor string, least double, mean double, greatest double"
        return create_literal_table(
            self.job.spark,
            [(name, *spread) for name, spread in spreads.items()],
            schema,
        ).coalesce(1)


def _pooled_residuals(
    spark: SparkSession, source: str, output: str | None
) -> tuple[DataFrame, FitJob]:
    """Return the chosen variant's residuals per visit, with one column per response, and its fit job."""
    study = Study(spark, source)
    job = _job(study, output, build_path_models(CHOSEN_VARIANT))
    residual_cols = (pooled_residual(fit).alias(fit.model.response) for fit in job.fits)
    return _complete_rows(study).select(*VISIT, *residual_cols), job


def _cross_validate_variants(
    spark: SparkSession,
    source: str,
    output: str | None,
    section: str,
    hierarchical: bool,
    **settings: int,
) -> DataFrame:
    study, store = resolve_study_and_store(Study(spark, source), output)
    variants = {name: build_path_models(name, hierarchical) for name in PATH_VARIANTS}
    return cross_validate(
        store.section(section),
        COHORT,
        partial(_complete_rows, study),
        variants,
        **settings,
    )


def site_folds(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Randomly assign the analysis sites to ten folds with equal site counts, and persist the assignments."""
    folds = validation.deal_folds(Study(spark, source).analysis_table, seed=FOLD_SEED)
    return TableStore(spark, output).write("site_folds", folds)


def path_model_fit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit the five pooled equations with all climate terms and all direct effects."""
    job = _job(Study(spark, source), output, build_path_models("full"))
    return job.estimates().select("response", "parameter", "estimate", "n_rows")


def path_variant_fits(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit the pooled equations of all nine variants. Equations shared between variants are fitted once."""
    variants, models = zip(
        *(
            (variant, model)
            for variant in PATH_VARIANTS
            for model in build_path_models(variant)
        )
    )
    fits = zip(variants, _job(Study(spark, source), output, models).fits)
    rows = [
        (variant, fit.model.response, *entry)
        for variant, fit in fits
        for entry in fit.estimates.items()
    ]
    return create_literal_table(
        spark,
        rows,
        "variant string, response string, parameter string, estimate double",
    )


def path_kfold_scores(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute each visit's out-of-fold log predictive density per pooled variant, with folds grouped by site."""
    scores = _cross_validate_variants(
        spark, source, output, "pooled_validation", hierarchical=False
    )
    return scores.select("variant", *VISIT, "fold", "elpd")


def path_model_ranking(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rank the pooled variants by held-out score, separately for the climate and mediation comparisons."""
    return validation.rank_models(path_kfold_scores(spark, source, output), COMPARISONS)


def path_model_selection(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    draws: int = validation.FORECAST_DRAWS,
) -> DataFrame:
    """Rank the hierarchical variants by cross-validation over ten random folds of sites.

    A variant within two standard errors of the best is ``comparable``. The comparable variant with the
    fewest coefficients is ``preferred``, since it is simpler and predicts as well. ``converged`` indicates
    whether all of a variant's refits and integrals converged.
    """
    scores = _cross_validate_variants(
        spark,
        source,
        output,
        "path_selection",
        hierarchical=True,
        seed=FOLD_SEED,
        draws=draws,
    )
    coef_counts = [
        (
            name,
            sum(
                len(model.terms) * len(model.parts) for model in build_path_models(name)
            ),
        )
        for name in PATH_VARIANTS
    ]
    ranking = validation.rank_models(scores, COMPARISONS)
    with_counts = ranking.join(
        create_literal_table(spark, coef_counts, "variant string, n_coefficients int"),
        "variant",
    )
    with_convergence = with_counts.join(
        scores.groupBy("variant").agg(every("converged").alias("converged")), "variant"
    )
    comparable_expr = "-elpd_diff <= 2 * se_diff AS comparable"
    candidates = with_convergence.selectExpr(
        *ranking.columns, "n_coefficients", "converged", comparable_expr
    )
    preferred_expr = "row_number() OVER (PARTITION BY comparison ORDER BY comparable DESC, n_coefficients, position) = 1"
    return candidates.withColumn("preferred", expr(preferred_expr))


def path_cover_trends(
    spark: SparkSession, source: str, output: str | None = None, *, draws: int = N_DRAWS
) -> DataFrame:
    """Estimate the change in each response per percentage point of cover, for the chosen pooled variant.

    The interval is the slope plus or minus 1.96 standard deviations of its posterior draws.
    """
    job = _job(Study(spark, source), output, build_path_models(CHOSEN_VARIANT))
    draws_df = posterior_draws(spark, job.fits, _designs(job), draws)
    predictor = _predictor(
        job, estimates_as_draws(spark, job.fits, _designs(job)).unionByName(draws_df)
    )
    spreads = gradients.predictor_spreads(job.panel.rows, PREDICTORS)
    slopes = gradients.average_slopes(
        predictor, _slope_targets(job.models, COVER_TERMS), spreads
    )
    slope = expr("max(if(chain = 0, slope, NULL))")
    margin = residuals.NORMAL_95 * expr("stddev_samp(if(chain > 0, slope, NULL))")
    return slopes.groupBy("response", "predictor", "at_value").agg(
        slope.alias("slope"),
        (slope - margin).alias("lower95"),
        (slope + margin).alias("upper95"),
    )


def path_effect_curves(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Predict the chosen pooled variant's responses over the range of each cover, climate and survey day predictor."""
    job = _job(Study(spark, source), output, build_path_models(CHOSEN_VARIANT))
    predictor = _predictor(job, estimates_as_draws(spark, job.fits, _designs(job)))
    spreads = gradients.predictor_spreads(job.panel.rows, PREDICTORS)
    curves = gradients.curves(predictor, _curve_targets(job.models), spreads)
    label = when(col("predictor") == "yday", day_label("x"))
    return curves.select(
        "response", "predictor", "point", "x", "expected", label.alias("day_label")
    )


def path_residual_correlation(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute rank correlations between the five residual series, which the path model assumes are independent."""
    wide_df, job = _pooled_residuals(spark, source, output)
    responses = [model.response for model in job.models]
    long_df = wide_df.unpivot(VISIT, responses, "response", "residual")
    return residuals.rank_correlations(long_df, responses, job.fits[0].n_rows)


def path_residual_smooth(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit a smooth trend of the richness residuals against the regeneration residuals."""
    wide_df, _ = _pooled_residuals(spark, source, output)
    return residuals.smooth_trend(wide_df, "regen", "species_rich")


def path_model_report(
    spark: SparkSession, source: str, output: str | None = None, *, draws: int = N_DRAWS
) -> DataFrame:
    """Report the chosen model's expected forb cover by dieback exposure, and grass and bramble by deer risk.

    Writes the standard report tables to ``path``, plus ``trends`` and ``curves`` for cover, climate
    and survey day, and the ``residual_correlations`` of the five equations.
    """
    posterior = _VariantPosterior(
        spark,
        source,
        output,
        "path",
        build_path_models(CHOSEN_VARIANT, hierarchical=True),
        draws,
    )
    job = posterior.job
    tables = posterior.tables
    predictor = posterior.predictor
    spreads = posterior.spreads

    def write_estimates() -> DataFrame:
        predictor_means = gradients.at_means(spreads)
        cells = Cells(
            predictor,
            {
                name: layout._replace(held=predictor_means)
                for name, layout in COVER_LAYOUTS.items()
            },
        )

        def build_trends() -> DataFrame:
            slopes = gradients.average_slopes(
                predictor, _slope_targets(job.models, PREDICTORS), spreads
            )
            return predictor.shortest_interval(
                slopes, ["response", "predictor", "at_value"], "slope"
            )

        def build_curves() -> DataFrame:
            curve_draws = gradients.curves(
                predictor, _curve_targets(job.models), spreads
            )
            return predictor.quantiles(
                curve_draws, ["response", "predictor", "point", "x"], "expected", BAND
            )

        builders = {
            "cells": cells.intervals,
            "contrasts": cells.contrasts,
            "trends": build_trends,
            "curves": build_curves,
        }
        return tables.ensure_all({"parameters": posterior.parameters, **builders})[
            "cells"
        ]

    def write_diagnostics() -> None:
        fitted = tables.ensure("fitted_visits", partial(fitted_visits, job))

        def build_correlations() -> DataFrame:
            return residuals.rank_correlations(
                fitted, [model.response for model in job.models], job.fits[0].n_rows
            )

        tables.ensure_all(
            {
                "residual_correlations": build_correlations,
                **check_builders(job, fitted, posterior.study.reporting_regions),
            }
        )

    cells, _ = side_by_side(spark, [write_estimates, write_diagnostics])
    with_counts = posterior.with_size(
        cells.withColumn("level", expr("if(deer = 'all', exposure, deer)")), "level"
    )
    return with_counts.selectExpr(
        "response",
        "wave",
        "level",
        "n_rows",
        "median AS estimate",
        "lower95",
        "upper95",
    )


def _direct_deer_cells(
    spark: SparkSession, source: str, output: str | None, draws: int
) -> tuple[_VariantPosterior, DataFrame]:
    """Compute ``expected`` richness and regeneration per draw, wave and deer risk; persist fits and ``parameters``."""
    models = [
        model
        for model in build_path_models("no_direct_disease", hierarchical=True)
        if model.response not in COVER_TERMS
    ]
    posterior = _VariantPosterior(spark, source, output, "direct_deer", models, draws)
    posterior.tables.ensure("parameters", posterior.parameters)
    layout = Layout(
        deer=protocol.DEER_LEVELS, held=gradients.at_means(posterior.spreads)
    )
    points = [
        (model.response, wave, deer, {**layout.point(wave, exposure, deer), "ash": ash})
        for model, (wave, exposure, deer), ash in product(
            models, layout.cells(), (0, 1)
        )
    ]
    per_draw = posterior.predictor.at("wave int, deer string", points).groupBy(
        "response", "wave", "deer", *DRAW
    )
    return posterior, per_draw.agg(avg("expected").alias("expected"))


def path_direct_deer_effects(
    spark: SparkSession, source: str, output: str | None = None, *, draws: int = N_DRAWS
) -> DataFrame:
    """Estimate expected richness and regeneration by wave and deer risk, allowing for direct deer effects.

    Uses the hierarchical variant without direct disease effects. Plots with and without ash are
    weighted equally, and cover, climate and survey day are held at their means. The fits, draws and
    convergence status are persisted in ``direct_deer``.
    """
    posterior, per_draw = _direct_deer_cells(spark, source, output, draws)
    group_cols = ["response", "wave", "deer"]
    with_counts = posterior.with_size(
        posterior.predictor.quantiles(per_draw, group_cols, "expected", BAND), "deer"
    )
    return with_counts.selectExpr(
        *group_cols, "n_rows", "median AS estimate", "lower95", "upper95"
    )


def path_direct_deer_contrasts(
    spark: SparkSession, source: str, output: str | None = None, *, draws: int = N_DRAWS
) -> DataFrame:
    """Estimate the effects of deer on richness and regeneration that are not mediated by cover.

    Computes pairwise differences between the risk levels of :func:`path_direct_deer_effects` per wave and draw.
    """
    posterior, per_draw = _direct_deer_cells(spark, source, output, draws)
    by_level = (
        per_draw.groupBy("response", "wave", *DRAW)
        .pivot("deer", list(protocol.DEER_LEVELS))
        .max("expected")
    )
    pairs = [
        f"'{a}', '{b}', `{a}` - `{b}`" for a, b in combinations(protocol.DEER_LEVELS, 2)
    ]
    differences = by_level.selectExpr(
        "*", f"stack({len(pairs)}, {', '.join(pairs)}) AS (level_a, level_b, gap)"
    )
    group_cols = ["response", "wave", "level_a", "level_b"]
    contrasts = posterior.predictor.shortest_interval(differences, group_cols, "gap")
    with_counts = posterior.with_size(
        posterior.with_size(contrasts, "level_a", "n_rows_a"), "level_b", "n_rows_b"
    )
    return with_counts.select(
        *group_cols, "n_rows_a", "n_rows_b", "median", "hpd_lower", "hpd_upper"
    )
