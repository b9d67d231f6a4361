"""Regression jobs that model responses on wave, survey day and custom factors, with and without group effects.

Each job saves its fitted models and their convergence status to ``fits`` under its output folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from coppice.models import catalogue
from coppice.models.catalogue import (
    BROWSING,
    TIME,
    ModelDesign,
    build_pooled_model,
    with_group_effects,
)
from coppice.models.design import Factor
from coppice.models.effects import GroupEffects
from coppice.models.levels import LEVEL, level_effects
from coppice.models.spec import Groups, Model
from coppice.models.validation import FORECAST_DRAWS
from coppice.operators.responses import RESPONSES, response_columns, response_rows
from coppice.operators.stems import live_stem_sizes
from coppice.plans.fit_job import FitJob, cross_validate, job_with_levels
from coppice.plans.study import Study
from coppice.protocol import PLOT, VISIT, WAVES
from coppice.session import materialise, run_once
from coppice.sources.tables import TableStore

POOLED_COLUMNS = ["response", "parameter", "estimate", "std_error", "n_rows"]
MIXED_COLUMNS = ["parameter", "estimate", "n_rows", "n_sites"]
SCORE_COLUMNS = ["fold", "predicted", "elpd"]


def _job(
    spark: SparkSession,
    source: str,
    output: str | None,
    models: Sequence[Model],
    design: ModelDesign = TIME,
) -> FitJob:
    study = Study(spark, source)
    build_model_frame = partial(
        study.model_frame, [model.response for model in models], design
    )
    return FitJob(
        TableStore(spark, output, study.version()),
        design.name,
        build_model_frame,
        models,
    )


def _family_models(family: str, design: ModelDesign = TIME) -> list[Model]:
    return [
        build_pooled_model(response, design)
        for response in RESPONSES.values()
        if response.family == family
    ]


def _fit_family(
    spark: SparkSession, source: str, output: str | None, family: str
) -> DataFrame:
    return (
        _job(spark, source, output, _family_models(family))
        .estimates()
        .select(POOLED_COLUMNS)
    )


def _nested_model(response: str, groups: Groups = Groups()) -> Model:
    return with_group_effects(build_pooled_model(RESPONSES[response]), groups)


def fit_gaussian(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit a Gaussian regression for Shannon diversity."""
    return _fit_family(spark, source, output, "gaussian")


def fit_poisson(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit a Poisson regression for tree richness."""
    return _fit_family(spark, source, output, "poisson")


def fit_negbinomial(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit negative binomial regressions for the overdispersed counts: plot richness, stems and site richness."""
    return _fit_family(spark, source, output, "negbinomial")


def fit_gamma(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Fit a gamma regression for mean basal area, which is undefined for visits without trees."""
    return _fit_family(spark, source, output, "gamma")


def fit_bernoulli(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit logistic regressions for the per-wave log odds of tree regeneration and ash regeneration in a plot."""
    return _fit_family(spark, source, output, "bernoulli")


def fit_hurdle_gamma(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit hurdle gamma models for the five cover responses, each with a zero part and a positive part."""
    return _fit_family(spark, source, output, "hurdle_gamma")


def fit_binomial(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit binomial regressions for the proportion of indicator species, per plot and per site.

    Indicators are counted regardless of growth form, so their count can exceed the ground flora species count.
    Such rows are excluded from the fit and written to ``excess_successes``.
    """
    study = Study(spark, source)
    models = _family_models("binomial")
    store = TableStore(spark, output, study.version())
    grains = study.stored_grains([model.response for model in models])
    store.write(
        "excess_successes", response_rows(grains).filter("y > trials").drop("reason")
    )
    job = FitJob(
        store, TIME.name, partial(response_columns, grains), models, stored_rows=True
    )
    return job.estimates().select(POOLED_COLUMNS)


def fit_monotonic_deer(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit the negative binomial regressions with deer effects that are monotonic from Low to High."""
    job = _job(spark, source, output, _family_models("negbinomial", BROWSING), BROWSING)
    return job.estimates().select("response", "parameter", "estimate", "n_rows")


def model_store_resume(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit the cover responses, then fit the full catalogue, reusing the cover fits from the model store.

    The result is read from the store; ``reused`` flags the fits that the second call did not recompute.
    """
    job = _job(
        spark,
        source,
        output,
        [build_pooled_model(response) for response in RESPONSES.values()],
    )
    job.fit(_family_models("hurdle_gamma"))
    job.fit(job.models)
    estimates_df = job.store.records(job.models).selectExpr(
        "*", "explode(estimates) AS (parameter, estimate)"
    )
    return estimates_df.select(
        "response", "parameter", "family", "estimate", "n_rows", "reused"
    )


def mixed_nested_fit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit Shannon diversity with site and plot random intercepts to decompose its variance by level."""
    return (
        _job(spark, source, output, [_nested_model("species_shannon")])
        .estimates()
        .select(MIXED_COLUMNS)
    )


def mixed_group_effects(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return the Shannon diversity random effects for each site (null ``plot_no``) and each plot."""
    job = _job(spark, source, output, [_nested_model("species_shannon")])
    effects = GroupEffects(job.panel, job.fits)
    effects_df = effects.plots().unionByName(effects.sites(), allowMissingColumns=True)
    return effects_df.select(*PLOT, "n_rows", "effect", "effect_sd")


def mixed_site_wave_fit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit Shannon diversity with correlated random wave effects per site."""
    model = _nested_model("species_shannon", Groups(site_waves=WAVES[1:]))
    return _job(spark, source, output, [model]).estimates().select(MIXED_COLUMNS)


def mixed_count_fit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit plot richness and stem count with site and plot random intercepts, and write the intercepts as tables."""
    job = _job(
        spark,
        source,
        output,
        [_nested_model("species_rich"), _nested_model("stem_count")],
    )
    effects = GroupEffects(job.panel, job.fits)
    job.results().ensure_all(
        {"count_site_effects": effects.sites, "count_plot_effects": effects.plots}
    )
    return job.estimates().select("response", *MIXED_COLUMNS)


def mixed_region_fit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit the indicator share with region, site and plot random intercepts, and write the intercepts as tables."""
    job = _job(spark, source, output, [_nested_model("awi_share", Groups(region=True))])
    effects = GroupEffects(job.panel, job.fits)
    builders = {"region": effects.regions, "site": effects.sites, "plot": effects.plots}
    job.results().ensure_all(
        {f"indicator_{level}_effects": build for level, build in builders.items()}
    )
    return job.estimates().select(MIXED_COLUMNS)


def mixed_kfold_scores(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Cross-validate the hierarchical diversity model, scoring the visits of held-out sites."""
    study = Study(spark, source)
    store = TableStore(spark, output, study.version()).section("diversity_validation")
    model = _nested_model("species_shannon")

    def build_model_frame() -> DataFrame:
        return materialise(
            study.model_frame([model.response], TIME).dropna(subset=model.response)
        )

    scores_df = cross_validate(store, TIME.name, build_model_frame, {"nested": [model]})
    return scores_df.select(*VISIT, *SCORE_COLUMNS)


def posterior_kfold_scores(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    responses: Sequence[str] = ("species_rich", "species_shannon", "regen"),
    draws: int = FORECAST_DRAWS,
) -> DataFrame:
    """Cross-validate hierarchical models on held-out sites, accounting for uncertainty in all parameters.

    A visit's ``elpd`` is the log of its mean density over the posterior fitted with its fold held out, including group
    standard deviations and dispersion. Sites are assigned round-robin to ten folds in ascending order.
    """
    study = Study(spark, source)
    store = TableStore(spark, output, study.version()).section("posterior_validation")
    models = {
        name: [replace(_nested_model(name), for_draws=True)] for name in responses
    }
    cohort = f"{TIME.name} rows of {', '.join(responses)}"
    build_model_frame = partial(study.model_frame, responses, TIME)
    scores_df = cross_validate(
        store, cohort, lambda: materialise(build_model_frame()), models, draws=draws
    )
    return scores_df.withColumnRenamed("variant", "response").select(
        "response", *VISIT, *SCORE_COLUMNS, "converged"
    )


def declared_factor_fit(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    factors: Sequence[Factor] = catalogue.REGISTER_FACTORS,
    responses: Sequence[str] = ("species_shannon", "species_rich", "stem_count"),
) -> DataFrame:
    """Estimate the effect of each level of the given factors in models with site and plot random intercepts.

    ``factors`` refer to columns of the site register, which may include custom columns. Writes the ordered
    ``factor_levels`` and the ``parameters``, with each fit's convergence status, to ``declared_factors``.
    """
    study = Study(spark, source)
    store = TableStore(spark, output, study.version()).section("declared_factors")

    def build_model_frame() -> DataFrame:
        factor_columns = dict.fromkeys(
            factor.column or factor.name for factor in factors
        )
        register_df = spark.read.parquet(study.path("site_register")).select(
            "site_no", *factor_columns
        )
        return (
            study.model_frame(responses, TIME)
            .drop(*factor_columns)
            .join(register_df, "site_no")
        )

    models = [
        catalogue.with_factors(_nested_model(name), factors) for name in responses
    ]
    job, levels_df = job_with_levels(store, TIME.name, build_model_frame, models)
    job.results().ensure("parameters", job.estimates)
    effects_df = levels_df.join(
        level_effects(spark, job.fits).filter("half = 'b'"), LEVEL
    )
    return effects_df.select(
        "response", "factor", "level", "position", "n_rows", "effect"
    )


def stem_size_fit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Model the change in tree size across waves using all live stems, controlling for taxon, site and plot.

    Identical stems are aggregated into one weighted row. Writes ``factor_levels`` (the tree codes), ``site_effects``,
    ``plot_effects`` and ``parameters`` (with convergence status) to ``stem_sizes``.
    """
    study = Study(spark, source)
    store = TableStore(spark, output, study.version()).section("stem_sizes")
    models = [catalogue.build_stem_size_model()]
    job, _ = job_with_levels(
        store, "live stems", lambda: live_stem_sizes(study.counted_stems), models
    )
    get_effects = run_once(lambda: GroupEffects(job.panel, job.fits))
    builders = {
        "site_effects": lambda: get_effects().sites(),
        "plot_effects": lambda: get_effects().plots(),
    }
    tables = job.results().ensure_all({"parameters": job.estimates, **builders})
    params_df = tables["parameters"].withColumn(
        "n_plots", lit(tables["plot_effects"].count()).cast("bigint")
    )
    return params_df.filter("n_rows > 0").selectExpr(
        "parameter", "estimate", "n_rows AS n_stems", "n_plots", "n_sites"
    )
