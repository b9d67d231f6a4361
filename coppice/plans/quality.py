"""Data quality checks for records that the summaries would silently drop or duplicate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coppice.operators import audits, sites
from coppice.operators.responses import dropped_rows
from coppice.plans.study import Study


def survey_dates_parsed(spark: SparkSession, source: str) -> DataFrame:
    """Return each manually entered date string with its frequency and parsed date, if any."""
    study = Study(spark, source)
    return audits.date_texts(study["descriptors_new"], study["descriptors_old"])


def unmapped_records(spark: SparkSession, source: str) -> DataFrame:
    """Return taxon codes and names missing from the lookup tables, with counts of affected rows and sites."""
    study = Study(spark, source)
    return audits.count_unmapped(
        audits.unmapped_flora(study["flora_new"], study["flora_old"], study["taxa"]),
        audits.unmapped_stems(
            study["stems_new"], study["stems_old"], study["tree_taxa"]
        ),
    )


def record_lookup_matches(spark: SparkSession, source: str) -> DataFrame:
    """Return each new plant record's entered name with the amalgams for its code, plus any unmatched amalgams."""
    study = Study(spark, source)
    return audits.lookup_matches(study["flora_new"], study["taxa"])


def lookup_fanout_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find lookup codes with multiple targets, which cause fan-out when joined to field records."""
    study = Study(spark, source)
    return audits.lookup_fanout(study["taxa"], study["tree_taxa"])


def visit_coverage_audit(spark: SparkSession, source: str) -> DataFrame:
    """Summarise visits with and without flora, stem and date records, per site and wave."""
    study = Study(spark, source)
    return audits.visit_coverage(
        study.flora_visits, study.counted_stems, study.visit_dates
    )


def descriptor_year_ranks(spark: SparkSession, source: str) -> DataFrame:
    """Return the years in the regeneration records and whether each year's rank matches its wave."""
    study = Study(spark, source)
    return audits.regeneration_years(study["descriptors_new"], study["descriptors_old"])


def country_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find sites whose headers have conflicting country values."""
    return sites.site_countries(Study(spark, source)["descriptors_old"]).filter(
        "n_countries > 1"
    )


def dropped_model_rows(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows excluded from model fitting, by response and reason."""
    return dropped_rows(Study(spark, source).grains())
