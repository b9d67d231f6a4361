"""Queries for visit-level covariates: survey date, plot disease status and site climate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coppice.operators import climate, visits
from coppice.plans.study import Study


def visit_dates(spark: SparkSession, source: str) -> DataFrame:
    """Return each visit's date, resolved from plot start dates, site headers and the agreed corrections."""
    return Study(spark, source).visit_dates


def disease_flags(spark: SparkSession, source: str) -> DataFrame:
    """Flag whether the field notes of each plot in the new wave mention ash dieback."""
    return visits.disease_flags(Study(spark, source)["descriptors_new"])


def visit_metadata(spark: SparkSession, source: str) -> DataFrame:
    """Return survey day and disease status per visit, backfilling the status to the plot's earlier waves."""
    return Study(spark, source).visit_metadata


def site_points(spark: SparkSession, source: str) -> DataFrame:
    """Return each site's coordinates in metres and its climate grid cell."""
    return Study(spark, source).site_points


def climate_at_sites(spark: SparkSession, source: str) -> DataFrame:
    """Return the annual time series of the four seasonal climate measures for each site."""
    study = Study(spark, source)
    return climate.sample_grid(study.site_points, study["climate_grid"])


def climate_fixed_normals(spark: SparkSession, source: str) -> DataFrame:
    """Compute each site's climate normals for the two old waves: 1951 to 1970, and 1981 to 2000."""
    study = Study(spark, source)
    normals = climate.period_normals(
        climate.fixed_periods(study.site_points), study["climate_grid"]
    )
    return normals.select("site_no", "wave", "measure", "value", "n_layers")


def climate_trailing_normals(spark: SparkSession, source: str) -> DataFrame:
    """Compute each site's climate normals over the 20 years before its visit in the new wave."""
    study = Study(spark, source)
    normals = climate.period_normals(study.trailing_periods, study["climate_grid"])
    return normals.selectExpr(
        "site_no", "measure", "survey_year", "value", "n_layers AS n_years"
    )


def climate_covariates(spark: SparkSession, source: str) -> DataFrame:
    """Return the four climate measures per site and wave, centred and scaled for modelling."""
    return climate.climate_covariates(Study(spark, source).site_climate)
