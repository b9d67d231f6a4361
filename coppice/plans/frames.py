"""Queries that build and summarise the model input data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coppice.functions.columns import columns_named
from coppice.models.catalogue import JOINT, JOINT_STEP_TERMS
from coppice.models.design import build_sparse_design_matrix
from coppice.operators import cohorts, responses
from coppice.operators.keys import require_unique
from coppice.plans.study import Study
from coppice.protocol import COVER_FORMS, SITE_WAVE, VISIT
from coppice.sources.tables import TableStore


def model_rows(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return valid rows for all 15 responses in long format, and write excluded row counts to ``dropped_rows``."""
    grains = Study(spark, source).stored_grains()
    TableStore(spark, output).write("dropped_rows", responses.dropped_rows(grains))
    valid_rows = responses.usable_rows(grains, ["yday", "awi_region"])
    return valid_rows.select(
        "response", *VISIT, "family", "y", "trials", "yday", "awi_region"
    )


def deer_risk_frame(spark: SparkSession, source: str) -> DataFrame:
    """Return visits at sites with a deer rating, including the ordinal risk and the labels used by the models."""
    study = Study(spark, source)
    rated_visits = cohorts.with_labels(
        cohorts.with_deer_risk(study.plot_frame(), study["site_register"])
    )
    return rated_visits.select(
        *VISIT, "wave_label", "plot_id", "yday", "deer", "deer_rank"
    )


def exposure_cohort(spark: SparkSession, source: str) -> DataFrame:
    """Return the visits in the disease analysis, classified as diseased, healthy ash or no ash."""
    study = Study(spark, source)
    classified_visits = cohorts.with_exposure(
        study.plot_frame(*COVER_FORMS), study.host_plots
    )
    cohort = classified_visits.select(*VISIT, "exposure", "ash", "yday", *COVER_FORMS)
    return cohorts.with_cover_shares(cohort).drop(*COVER_FORMS)


def site_cohort(spark: SparkSession, source: str) -> DataFrame:
    """Return the site-level rows for the disease analyses, with disease prevalence and deer risk."""
    study = Study(spark, source)
    ash_sites = cohorts.filter_host_sites(study.site_frame(), study.host_plots)
    cohort = cohorts.with_deer_risk(ash_sites, study["site_register"], "left")
    indicator_cols = columns_named(cohort, containing="awi")
    return cohort.select(
        *SITE_WAVE, "prevalence", "yday", "deer_rank", "species_rich", *indicator_cols
    )


def analysis_table(spark: SparkSession, source: str) -> DataFrame:
    """Return the input table shared by the path models: responses, exposure, deer risk and climate per visit."""
    table = Study(spark, source).analysis_table
    require_unique(table, VISIT, "analysis_table")
    return table


def risk_by_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Cross-tabulate the new wave's plots by deer risk and exposure to show the coverage of each combination."""
    study = Study(spark, source)
    return cohorts.risk_by_exposure(study.joint_cohort(study.plot_frame()))


def joint_design_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Build the sparse design matrix for wave, exposure, deer step terms and all their interactions."""
    study = Study(spark, source)
    return build_sparse_design_matrix(
        study.joint_cohort(study.plot_frame()), VISIT, JOINT_STEP_TERMS
    )


def wave_means(spark: SparkSession, source: str) -> DataFrame:
    """Compute the observed mean of every response in each of the three waves."""
    responses_df = responses.response_columns(Study(spark, source).stored_grains())
    return responses.wave_means(responses_df, list(responses.RESPONSES))


def paired_change_by_cohort(spark: SparkSession, source: str) -> DataFrame:
    """Compute within-plot change between consecutive waves, by disease exposure and deer risk."""
    names = [response.name for response in responses.PLOT_RESPONSES]
    return responses.paired_change(
        Study(spark, source).model_frame(names, JOINT), names, ["exposure", "deer"]
    )


def approx_response_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate percentiles per response and wave, to help choose model families and detect outliers."""
    return responses.sketch_quantiles(Study(spark, source).model_rows())
