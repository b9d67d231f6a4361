"""The four report jobs. Each fits, summarises and validates hierarchical models of all 15 responses for one design.

A report reads the summary tables in its output folder, publishing any that are missing, and writes to
a folder named after its design. A rerun builds only the tables that are missing or incomplete.

==============================  ====================================================================
``fits``, ``draws``             fitted models and their posterior draws (``model_draws`` schema)
``fit_list``                    design, row counts, mean survey day and convergence status per fit
``parameters``                  posterior summary and fit convergence status per parameter
``cells``                       expected response per wave, exposure and deer level
``contrasts``, ``ratios``       pairwise level comparisons; ratios are reported per hurdle part
``prevalence_trends``           site-level prevalence slopes (disease designs only)
``prevalence_curves``           site-level responses over observed prevalence (disease designs only)
``risk_by_exposure``            plot counts per deer level and exposure (joint design only)
``fitted_visits``               expected response, residual and replicated responses per visit
``residuals_by_site``           box plot statistics of the residuals
``residuals_by_region``         mean residuals
``predictive_statistics``       observed vs. replicated mean, spread and zeros
``predictive_distributions``    observed vs. replicated ECDFs at every observed value
==============================  ====================================================================
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from coppice import protocol
from coppice.functions.values import explode_sequence, grid_point
from coppice.models import catalogue, scoring
from coppice.models.catalogue import ModelDesign
from coppice.models.effects import GroupEffects
from coppice.models.posterior import CHAINS, N_DRAWS, posterior_draws
from coppice.models.scorer import is_saved_for_scoring, save_for_scoring
from coppice.operators import chains, cohorts, predictive, residuals
from coppice.operators.cells import CURVE_POINTS
from coppice.operators.density import kernel_density
from coppice.operators.ecdf import compare_sorted_distributions
from coppice.operators.keys import union_all
from coppice.operators.responses import (
    PLOT_RESPONSES,
    RESPONSES,
    SITE_RESPONSES,
    usable_rows,
)
from coppice.plans.fit_job import FitJob
from coppice.plans.saved_fits import (
    FIT_LIST_SCHEMA,
    DrawnFits,
    diagnose_saved_fits,
    question_saved_fits,
    score_saved_fits,
)
from coppice.plans.study import CachedStudy, Study
from coppice.plans.summaries import SummarisedStudy, resolve_study_and_store
from coppice.session import create_literal_table, materialise, side_by_side
from coppice.sources.tables import TableStore

Builders = dict[str, Callable[[], DataFrame]]

REQUIRED_SUMMARIES = (
    "plot_summary",
    "site_summary",
    "regeneration_flags",
    "reporting_regions",
)
HURDLE_RESPONSES = tuple(
    name for name, response in RESPONSES.items() if response.family == "hurdle_gamma"
)
DENSITY_RESPONSES = ("awi_share", "ash_regen", "regen")


def fitted_visits(job: FitJob) -> DataFrame:
    """Return the expected response, residual and replicated responses for each visit from a job's fitted models."""
    return scoring.with_residuals(
        GroupEffects(job.panel, job.fits, predictive.REPLICATES).visits()
    )


def check_builders(
    job: FitJob, fitted_df: DataFrame, regions_df: DataFrame
) -> Builders:
    """Return table builders for the residual and predictive checks on persisted :func:`fitted_visits` output."""
    datasets_df = scoring.fitted_datasets(fitted_df)
    return {
        "residuals_by_site": lambda: residuals.boxes_by_site(
            fitted_df, regions_df, "response", job.panel.largest_site
        ),
        "residuals_by_region": partial(
            residuals.means_by_region, fitted_df, regions_df, "response"
        ),
        "predictive_statistics": partial(
            predictive.compare_statistics, datasets_df, "response"
        ),
        "predictive_distributions": lambda: compare_sorted_distributions(
            fitted_df, "response", job.panel.n_rows
        ),
    }


class _Report:
    """Model fits for a set of responses under one design. Jobs with the same design share the fits in its folder."""

    def __init__(
        self,
        study: Study,
        store: TableStore,
        design: ModelDesign,
        draws: int,
        names: Collection[str] = RESPONSES,
    ):
        self.study = study
        self.design = design
        self.n_draws = draws
        self.rows = partial(study.model_frame, names, design)
        models = [
            catalogue.build_report_model(RESPONSES[name], design) for name in names
        ]
        self.job = FitJob(store.section(design.name), design.name, self.rows, models)
        self.tables: TableStore = self.job.results(draws)
        self._first_id = 1 + len(RESPONSES) * catalogue.DESIGNS.index(design)
        uses_prevalence = [
            design.disease and RESPONSES[name] in SITE_RESPONSES for name in names
        ]
        self._designs = [
            f"site_{design.name}" if is_site_level else design.name
            for is_site_level in uses_prevalence
        ]

    def draws(self) -> DataFrame:
        return posterior_draws(
            self.job.spark, self.job.fits, self._designs, self.n_draws, self._first_id
        )

    def fit_list(self, draws: DataFrame) -> DataFrame:
        """Return metadata for each fit. A Gibbs-sampled fit is converged only if its chains in ``draws`` mix."""

        def build_stats_expr(name: str) -> str:
            count_exprs = ", ".join(
                f"count_if(wave = {wave} AND {name} IS NOT NULL)"
                for wave in protocol.WAVES
            )
            return f"struct(array({count_exprs}), avg(nvl2({name}, yday, NULL)))"

        stats_row = self.job.panel.rows.selectExpr(
            *(build_stats_expr(model.response) for model in self.job.models)
        ).first()
        rhats = (
            dict(chains.greatest_plain_rhat(draws, self.n_draws // CHAINS).collect())
            if self.design.deer
            else {}
        )
        records = []
        for model_id, (fit, design, stats) in enumerate(
            zip(self.job.fits, self._designs, stats_row), self._first_id
        ):
            converged = (
                fit.converged and (rhats.get(model_id) or 1) <= chains.MIXED_RHAT
            )
            records.append(
                (
                    model_id,
                    fit.model.response,
                    design,
                    fit.n_rows,
                    *stats,
                    self.n_draws,
                    converged,
                )
            )
        return create_literal_table(self.job.spark, records, FIT_LIST_SCHEMA).coalesce(
            1
        )

    @cached_property
    def saved(self) -> DrawnFits:
        """The persisted posterior draws. ``fit_list`` is written last and acts as the completion marker."""
        draws_df = self.tables.ensure("draws", self.draws)
        return DrawnFits(
            draws_df, self.tables.ensure("fit_list", partial(self.fit_list, draws_df))
        )

    def write_answers(self) -> DataFrame:
        """Write the posterior summary tables and return each cell's expected response."""
        cells, design = self.saved.cells, self.design
        builders = {"parameters": self.saved.parameters, "cells": cells.intervals}
        builders |= {"contrasts": cells.contrasts, "ratios": cells.ratios}
        if design.disease:
            bounds = F.min("prevalence"), F.max("prevalence")
            builders["prevalence_trends"] = cells.prevalence_trends
            builders["prevalence_curves"] = lambda: cells.prevalence_curves(
                *self.job.panel.rows.agg(*bounds).first()
            )
        if design.disease and design.deer:
            cohort_df = self.study.joint_cohort(self.study.plot_frame())
            builders["risk_by_exposure"] = partial(cohorts.risk_by_exposure, cohort_df)
        tables = self.tables.ensure_all(builders)
        cells_df = tables["cells"].join(
            self.saved.fits.select("model_id", "wave_rows"), "model_id"
        )
        factor_columns = [
            name
            for name, enabled in (("exposure", design.disease), ("deer", design.deer))
            if enabled
        ]
        estimate_exprs = (
            "wave_rows[wave - 1] AS n_rows",
            "median AS estimate",
            "lower95",
            "upper95",
        )
        return cells_df.selectExpr("response", "wave", *factor_columns, *estimate_exprs)

    def write_checks(self) -> None:
        fitted_df = self.tables.ensure(
            "fitted_visits", partial(fitted_visits, self.job)
        )
        self.tables.ensure_all(
            check_builders(self.job, fitted_df, self.study.reporting_regions)
        )


def _required_summaries(designs: Sequence[ModelDesign]) -> tuple[str, ...]:
    return REQUIRED_SUMMARIES + (
        ("host_plots",) if any(design.disease for design in designs) else ()
    )


def _study(
    spark: SparkSession, source: str, output: str | None, designs: Sequence[ModelDesign]
) -> SummarisedStudy:
    return SummarisedStudy(spark, source, output, _required_summaries(designs))


def _write_report(
    spark: SparkSession,
    source: str,
    output: str | None,
    design: ModelDesign,
    draws: int,
) -> DataFrame:
    study = _study(spark, source, output, [design])
    report = _Report(study, study.store, design, draws)
    return side_by_side(spark, [report.write_answers, report.write_checks])[0]


def _save_all_draws(
    spark: SparkSession, source: str, output: str | None, draws: int
) -> str:
    """Ensure the draws of all 60 fits are saved and return the results folder path."""
    study = _study(spark, source, output, catalogue.DESIGNS)

    def save_draws(design: ModelDesign) -> DrawnFits:
        return _Report(study, study.store, design, draws).saved

    side_by_side(spark, [partial(save_draws, design) for design in catalogue.DESIGNS])
    return study.store.folder.path


def change_over_time_report(
    spark: SparkSession, source: str, output: str | None = None, *, draws: int = N_DRAWS
) -> DataFrame:
    """Report the expected value of each response by wave, for a typical site and plot."""
    return _write_report(spark, source, output, catalogue.TIME, draws)


def dieback_report(
    spark: SparkSession, source: str, output: str | None = None, *, draws: int = N_DRAWS
) -> DataFrame:
    """Report the expected value of each response by wave and ash dieback exposure, at sites with ash."""
    return _write_report(spark, source, output, catalogue.DISEASE, draws)


def deer_report(
    spark: SparkSession, source: str, output: str | None = None, *, draws: int = N_DRAWS
) -> DataFrame:
    """Report the expected value of each response by wave and ordinal deer risk."""
    return _write_report(spark, source, output, catalogue.BROWSING, draws)


def dieback_deer_report(
    spark: SparkSession, source: str, output: str | None = None, *, draws: int = N_DRAWS
) -> DataFrame:
    """Report the expected value of each response for every combination of wave, dieback exposure and deer risk."""
    return _write_report(spark, source, output, catalogue.JOINT, draws)


def saved_fit_questions(
    spark: SparkSession, source: str, output: str | None = None, *, draws: int = N_DRAWS
) -> DataFrame:
    """Save the draws of all 60 hierarchical fits, then compute all pairwise contrasts from the saved draws."""
    return question_saved_fits(spark, _save_all_draws(spark, source, output, draws))


def saved_fit_diagnostics(
    spark: SparkSession, source: str, output: str | None = None, *, draws: int = N_DRAWS
) -> DataFrame:
    """Save the draws of all 60 hierarchical fits, then return parameter summaries, R-hat and effective sample sizes."""
    return diagnose_saved_fits(spark, _save_all_draws(spark, source, output, draws))


def saved_fit_scoring(
    spark: SparkSession, source: str, output: str | None = None, *, draws: int = N_DRAWS
) -> DataFrame:
    """Save the plot-level dieback fits with their group effects, then score every dated visit with the saved fits.

    This includes visits outside the training cohort, at unseen plots and sites. Writes ``visits``,
    ``residuals_by_site`` and ``residuals_by_region`` to ``disease/scored``.
    """
    design = catalogue.DISEASE
    names = [response.name for response in PLOT_RESPONSES]
    study = _study(spark, source, output, [design])
    report = _Report(study, study.store, design, draws, names)
    if not is_saved_for_scoring(report.tables):
        save_for_scoring(report.tables, report.job.panel, report.job.fits, draws)

    def score_visits() -> DataFrame:
        grains = [
            (cohorts.classify_exposure(df, study.host_plots), responses)
            for df, responses in study.grains(names)
        ]
        dated_df = usable_rows(grains, ["yday", "awi_region", "exposure"]).filter(
            "yday IS NOT NULL"
        )
        scored_df = score_saved_fits(dated_df, study.store.folder.path, design.name)
        return scored_df.selectExpr(
            "response",
            *protocol.VISIT,
            "known",
            "y AS observed",
            "expected",
            "residual",
        )

    store = report.tables.section("scored")
    visits_df = store.ensure("visits", score_visits)
    builders = {
        "residuals_by_site": residuals.boxes_by_site,
        "residuals_by_region": residuals.means_by_region,
    }
    regions_df = study.reporting_regions
    store.ensure_all(
        {
            name: partial(build, visits_df, regions_df, "response")
            for name, build in builders.items()
        }
    )
    return visits_df


def hurdle_half_means(
    spark: SparkSession, source: str, output: str | None = None, *, draws: int = N_DRAWS
) -> DataFrame:
    """Estimate each plant group's probability of absence and mean cover when present, by wave and deer risk.

    Uses the cover fits from the time and deer reports. Writes their ``fit_list`` to ``hurdle_halves``, along with
    each hurdle part's ``wave_contrasts`` over time and ``deer_ratios`` within each wave.
    """
    designs = catalogue.TIME, catalogue.BROWSING
    study, store = resolve_study_and_store(
        CachedStudy(spark, source), output, _required_summaries(designs)
    )
    reports = [
        _Report(study, store, design, draws, HURDLE_RESPONSES) for design in designs
    ]
    hurdle_store = store.section("hurdle_halves").depending_on(
        " ".join(r.tables.input_version for r in reports)
    )
    draws_df = hurdle_store.ensure(
        "draws", lambda: union_all(side_by_side(spark, [r.draws for r in reports]))
    )
    fit_list_df = union_all(
        side_by_side(spark, [partial(r.fit_list, draws_df) for r in reports])
    )
    cells = DrawnFits(draws_df, fit_list_df).cells

    def with_design(df: DataFrame) -> DataFrame:
        return (
            fit_list_df.select("model_id", "design")
            .join(df, "model_id")
            .drop("model_id")
        )

    builders = {
        "fit_list": lambda: fit_list_df,
        "means": lambda: with_design(cells.half_intervals()),
        "wave_contrasts": lambda: with_design(cells.half_contrasts()).filter(
            "design = 'time'"
        ),
        "deer_ratios": lambda: with_design(cells.ratios().filter("factor = 'deer'")),
    }
    join_keys = ["design", "response", "wave", "deer", "half"]
    means_df = hurdle_store.ensure_all(builders)["means"].join(
        union_all(map(_hurdle_part_row_counts, reports)), join_keys, "left"
    )
    return means_df.selectExpr(
        *join_keys,
        "coalesce(n_rows, 0) AS n_rows",
        "median AS estimate",
        "lower95",
        "upper95",
    )


def _hurdle_part_row_counts(report: _Report) -> DataFrame:
    """Count rows per hurdle part, wave and deer level: non-null rows for ``zero``, positive rows for ``positive``."""
    labels = {
        "design": lit(report.design.name),
        "deer": col("deer") if report.design.deer else lit("all"),
    }
    cover_df = (
        report.rows()
        .withColumns(labels)
        .unpivot(["design", "wave", "deer"], HURDLE_RESPONSES, "response", "y")
    )
    counts_df = cover_df.groupBy("design", "response", "wave", "deer").agg(
        count("y").alias("zero"), count_if(col("y") > 0).alias("positive")
    )
    return counts_df.unpivot(counts_df.columns[:4], None, "half", "n_rows")


def report_density_check(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    responses: Sequence[str] = DENSITY_RESPONSES,
) -> DataFrame:
    """Compare the observed densities of indicator species and regeneration with 20 replicates from the joint fits.

    All density curves for a response are evaluated over its observed range; a constant series has a null density.
    Each fit's convergence status is written to ``density_check``.
    """
    study, store = resolve_study_and_store(
        Study(spark, source), output, _required_summaries([catalogue.JOINT])
    )
    report = _Report(study, store, catalogue.JOINT, N_DRAWS, responses)
    convergence_df = (
        report.job.estimates().select("response", "n_rows", "converged").distinct()
    )
    store.section("density_check").write("fit_list", convergence_df)
    datasets_df = scoring.fitted_datasets(materialise(fitted_visits(report.job)))
    series_keys = ["response", "replicate"]

    agg_exprs = (
        "count(*) AS n_rows",
        "min(y) AS low",
        "max(y) AS high",
        "avg(y) AS mean",
    )
    stats_df = materialise(datasets_df.groupBy(series_keys).agg(*map(expr, agg_exprs)))
    ranges_df = stats_df.filter("replicate = 0").select("response", "low", "high")
    curves_df = kernel_density(
        datasets_df, series_keys, "y", report.job.panel.n_rows, CURVE_POINTS, ranges_df
    )
    grid_df = stats_df.withColumn("point", explode_sequence(CURVE_POINTS))
    density_df = grid_df.join(
        curves_df.select(*series_keys, "point", "density"),
        [*series_keys, "point"],
        "left",
    )
    observed_expr = "max(if(replicate = 0, struct(low, high, mean, density), NULL)) OVER (PARTITION BY response, point)"
    comparison_df = density_df.withColumn("observed", expr(observed_expr)).filter(
        "replicate > 0"
    )
    return comparison_df.withColumn(
        "x", grid_point("observed.low", "observed.high", "point", CURVE_POINTS)
    ).selectExpr(
        *series_keys,
        "point",
        "n_rows",
        "x",
        "observed.density AS observed_density",
        "density AS replicate_density",
        "observed.mean AS observed_mean",
        "mean AS replicate_mean",
    )
