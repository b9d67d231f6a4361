"""Queries on the externally sampled model fits in ``model_draws``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, when

from coppice.functions.dates import scale_day_of_year
from coppice.models.catalogue import DEER, EXPOSURE_TERMS, PREVALENCE, WAVE_MEANS
from coppice.models.design import cross_factors
from coppice.models.scoring import ImportedFits
from coppice.operators import chains, cohorts, draws, predictive, residuals
from coppice.operators.cells import ALL, CELL, PREVALENCES, Cells, Layout
from coppice.operators.density import kernel_density
from coppice.operators.predictions import Predictor
from coppice.plans.study import Study
from coppice.protocol import DEER_LEVELS, EXPOSURES
from coppice.session import materialise
from coppice.sources.tables import Inputs

TERMS = (*cross_factors(WAVE_MEANS, EXPOSURE_TERMS + PREVALENCE, DEER), "yday")
LAYOUTS = {
    "time": Layout(ALL, ALL),
    "disease": Layout(EXPOSURES, ALL),
    "deer": Layout(ALL, DEER_LEVELS),
    "joint": Layout(EXPOSURES, DEER_LEVELS),
    "site_disease": Layout(PREVALENCES, ALL),
    "site_joint": Layout(PREVALENCES, DEER_LEVELS),
}
SITE_DESIGNS = "design IN ('site_disease', 'site_joint')"
POPULATION_LEVEL = "site_no IS NULL"

# Responses whose change-over-time fits include site intercepts.
SCORED_RESPONSES = ("species_rich", "regen")


def _draws(
    spark: SparkSession, source: str, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Return the imported draws matching ``condition`` and an upper bound on the draw count per parameter."""
    filtered_draws = Inputs(spark, source)["model_draws"].filter(condition)
    return filtered_draws, draws.max_draw_count(filtered_draws)


def _cells(
    spark: SparkSession, source: str, yday: float | None = 0.0, condition: str = "true"
) -> Cells:
    filtered_draws, max_draws = _draws(spark, source, condition)
    design = when(col("design").isin(*LAYOUTS), col("design")).otherwise("time")
    layouts = {
        name: layout._replace(held={"yday": yday}) for name, layout in LAYOUTS.items()
    }
    return Cells(
        Predictor(filtered_draws.withColumn("design", design), TERMS, max_draws),
        layouts,
    )


def _cells_on_mean_day(spark: SparkSession, source: str) -> Cells:
    (yday,) = (
        Study(spark, source)
        .visit_dates.agg(scale_day_of_year(avg("day_of_year")))
        .first()
    )
    return _cells(spark, source, yday)


def _scored_fits(
    study: Study, responses: Sequence[str] = SCORED_RESPONSES
) -> ImportedFits:
    time_draws = study["model_draws"].filter(
        (col("design") == "time") & col("response").isin(*responses)
    )
    study_subset = study.at_sites(time_draws.select("site_no"))
    return ImportedFits(
        time_draws, materialise(study_subset.model_rows(responses, ["yday"]))
    )


def parameter_summary(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean, standard deviation and central 95% interval per fit and parameter."""
    return draws.parameter_summary(*_draws(spark, source))


def parameter_hpd_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Compute the median and 95% highest posterior density (HPD) interval per fit and parameter."""
    return draws.parameter_intervals(*_draws(spark, source))


def parameter_density(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the posterior density of every population-level parameter."""
    return draws.parameter_density(*_draws(spark, source, POPULATION_LEVEL))


def chain_rank_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Compute each chain's histogram of pooled ranks for every population-level parameter."""
    return chains.rank_histogram(*_draws(spark, source, POPULATION_LEVEL))


def chain_rhat(spark: SparkSession, source: str) -> DataFrame:
    """Compute the rank-normalised split R-hat of every parameter; values near 1 indicate convergence."""
    return chains.split_rhat(*_draws(spark, source))


def chain_effective_size(spark: SparkSession, source: str) -> DataFrame:
    """Compute the bulk and tail effective sample size of every parameter."""
    return chains.effective_sizes(*_draws(spark, source))


def parameter_table(spark: SparkSession, source: str) -> DataFrame:
    """Return the standard post-fit summary of each parameter, with R-hat and integer effective sample sizes."""
    return chains.parameter_table(*_draws(spark, source))


def cell_draws(spark: SparkSession, source: str) -> DataFrame:
    """Return per-draw predictions for each wave, exposure and deer level at the study's mean survey day."""
    predictions = _cells_on_mean_day(spark, source).draws()
    return predictions.select(
        "model_id", *CELL, *draws.DRAW, "eta", "eta_hu", "expected"
    )


def cell_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each cell's expected response as a median with 66% and 95% intervals."""
    return _cells_on_mean_day(spark, source).intervals()


def marginal_means(spark: SparkSession, source: str) -> DataFrame:
    """Compute means per fit and wave, averaged over exposure and deer levels, on the link and response scales."""
    return _cells_on_mean_day(spark, source).marginal_means().drop("response")


def pairwise_contrasts(spark: SparkSession, source: str) -> DataFrame:
    """Compute pairwise differences between waves, exposures or deer levels, holding the other factors fixed."""
    return _cells_on_mean_day(spark, source).contrasts().drop("response")


def ratio_contrasts(spark: SparkSession, source: str) -> DataFrame:
    """Compute pairwise contrasts as ratios or odds ratios, in which the survey day effect cancels out."""
    return _cells(spark, source).ratios().drop("response")


def prevalence_trends(spark: SparkSession, source: str) -> DataFrame:
    """Estimate trends in site-level responses against disease prevalence, per wave and deer level."""
    return (
        _cells(spark, source, condition=SITE_DESIGNS)
        .prevalence_trends()
        .drop("response")
    )


def prevalence_curves(spark: SparkSession, source: str) -> DataFrame:
    """Predict site-level responses over the prevalence range observed at ash sites, per wave, with a 95% band."""
    study = Study(spark, source)
    cohort = cohorts.filter_host_sites(study.site_frame(), study.host_plots)
    min_prevalence, max_prevalence, yday = cohort.selectExpr(
        "min(prevalence)", "max(prevalence)", "avg(yday)"
    ).first()
    return (
        _cells(spark, source, yday, SITE_DESIGNS)
        .prevalence_curves(min_prevalence, max_prevalence)
        .drop("response")
    )


def visit_residuals(spark: SparkSession, source: str) -> DataFrame:
    """Compute observed minus expected richness or regeneration for every visit with a fitted site effect."""
    return _scored_fits(Study(spark, source)).residuals()


def residual_boxes_by_site(spark: SparkSession, source: str) -> DataFrame:
    """Compute residual quartiles, whiskers and outliers per fit and site, labelled by region."""
    study = Study(spark, source)
    return residuals.boxes_by_site(
        _scored_fits(study).residuals(), study.reporting_regions, "model_id"
    )


def residual_means_by_region(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean residual per fit and reporting region to detect regional bias."""
    study = Study(spark, source)
    return residuals.means_by_region(
        _scored_fits(study).residuals(), study.reporting_regions, "model_id"
    )


def predictive_ecdf_check(spark: SparkSession, source: str) -> DataFrame:
    """Compare the empirical CDF of each fit's observed response with those of 20 replicated datasets."""
    ecdfs = predictive.compare_distributions(
        _scored_fits(Study(spark, source)).datasets(), "model_id"
    )
    return ecdfs.withColumn("threshold", col("threshold").cast("bigint"))


def predictive_density_check(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the density of observed richness (replicate 0) and of 20 replicated datasets per fit."""
    datasets = materialise(
        _scored_fits(Study(spark, source), ["species_rich"]).datasets()
    )
    return kernel_density(datasets, ["model_id", "replicate"], "y")


def predictive_stat_check(
    spark: SparkSession,
    source: str,
    *,
    more_statistics: Mapping[str, predictive.Statistic] | None = None,
) -> DataFrame:
    """Compare the observed mean, dispersion, zeros and any extra statistics with those of 20 replicated datasets."""
    statistics = {**predictive.STATISTICS, **(more_statistics or {})}
    return predictive.compare_statistics(
        _scored_fits(Study(spark, source)).datasets(), "model_id", statistics
    )
