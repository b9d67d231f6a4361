"""The study's models: four designs for each of the 15 responses, and nine variants of the path model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from coppice import protocol
from coppice.models.design import Factor, cross_factors
from coppice.models.priors import Dirichlet, Flat, Gamma, Normal, Prior, StudentT
from coppice.models.spec import Groups, Model
from coppice.operators.responses import RESPONSES, SITE_RESPONSES, Response

WAVE_MEANS = tuple(f"wave{wave}" for wave in protocol.WAVES)
LATER_WAVES = WAVE_MEANS[1:]
EXPOSURE_TERMS = protocol.EXPOSURES[1:]
PREVALENCE = ("prevalence",)
DEER = ("deer",)
ASH = ("ash",)
# Deer risk has a monotonic effect in models that declare this factor, and a linear effect otherwise.
ORDERED_DEER = Factor(
    "deer", levels=("1", "2", "3"), shares=Dirichlet(), column="deer_rank"
)
# Factors that use the register's raw labels: every region in the data, and all four deer risk ratings.
REGISTER_FACTORS = (
    Factor("awi_region"),
    Factor("deer", (*protocol.DEER_ALIASES, *protocol.DEER_LEVELS), Dirichlet()),
)

JOINT_STEP_TERMS = (
    "wave1",
    *cross_factors(LATER_WAVES, EXPOSURE_TERMS, ("deer2", "deer3")),
    "yday",
)

# Priors for wave means (by family), slopes, dispersion parameters and group standard deviations.
WAVE_PRIORS = {
    "gaussian": Normal(6, 2),
    "poisson": Normal(2, 1),
    "negbinomial": Normal(2, 1),
    "gamma": Normal(2, 1),
    "hurdle_gamma": Normal(2, 1),
    "bernoulli": Normal(0, 1),
    "binomial": Normal(0, 1),
}
ZERO_WAVE_PRIOR = Normal(-1, 1)
SLOPE_PRIOR = Normal(0, 1)
COUNT_SHAPE_PRIOR = Flat(1000)
SHAPE_PRIOR = Gamma(1, 1)
VAGUE_SHAPE_PRIOR = Gamma(0.1, 0.1)
GAUSSIAN_SD_PRIOR = StudentT(5, 0, 3)
SD_PRIOR = StudentT(5, 0, 1)
ZERO_SD_PRIOR = StudentT(2, 0, 1)

# Location m of the Student-t(4, m, 1) prior on each path equation's intercepts.
PATH_INTERCEPTS = {
    "bramble": {"b_intercept": 2, "hu_intercept": -1},
    "grass_cover": {"b_intercept": 2, "hu_intercept": -2},
    "forb_cover": {"b_intercept": 2, "hu_intercept": -2},
    "species_rich": {"b_intercept": 3},
    "regen": {"b_intercept": 0},
}


class ModelDesign(NamedTuple):
    """Specifies which pressures (disease, deer) can affect a response's trend across survey waves."""

    name: str
    disease: bool
    deer: bool


TIME = ModelDesign("time", disease=False, deer=False)
DISEASE = ModelDesign("disease", disease=True, deer=False)
BROWSING = ModelDesign("deer", disease=False, deer=True)
JOINT = ModelDesign("joint", disease=True, deer=True)
DESIGNS = (TIME, DISEASE, BROWSING, JOINT)


def build_pooled_model(response: Response, design: ModelDesign = TIME) -> Model:
    """Build a fixed-effects model with wave means, the design's pressures with all interactions, and survey day."""
    family = response.family
    exposure_terms = PREVALENCE if response in SITE_RESPONSES else EXPOSURE_TERMS
    pressure_terms = [
        factors
        for factors, enabled in ((exposure_terms, design.disease), (DEER, design.deer))
        if enabled
    ]
    include_survey_day = family != "bernoulli" or design == DISEASE
    terms = (
        "wave1",
        *cross_factors(LATER_WAVES, *pressure_terms),
        *(["yday"] if include_survey_day else []),
    )

    priors: dict[str, Prior] = {
        "b": SLOPE_PRIOR,
        **{f"b_{wave}": WAVE_PRIORS[family] for wave in WAVE_MEANS},
    }
    if family == "gaussian":
        priors["sigma"] = GAUSSIAN_SD_PRIOR
    if family == "negbinomial":
        priors["shape"] = COUNT_SHAPE_PRIOR
    if family in ("gamma", "hurdle_gamma"):
        priors["shape"] = VAGUE_SHAPE_PRIOR if design.deer else SHAPE_PRIOR
    if family == "hurdle_gamma":
        priors |= {
            "hu": SLOPE_PRIOR,
            **{f"hu_{wave}": ZERO_WAVE_PRIOR for wave in WAVE_MEANS},
        }
    return Model(
        response.name,
        family,
        terms,
        priors,
        factors=(ORDERED_DEER,) if design.deer else (),
    )


def with_group_effects(model: Model, groups: Groups) -> Model:
    """Add group effects, with half-t priors on their standard deviations."""
    priors = {"sd": GAUSSIAN_SD_PRIOR if model.family == "gaussian" else SD_PRIOR}
    if model.family == "hurdle_gamma":
        priors["sd_hu"] = ZERO_SD_PRIOR
    return replace(model, groups=groups, priors={**model.priors, **priors})


def with_factors(model: Model, factors: Sequence[Factor]) -> Model:
    """Add the main effect of each factor."""
    return replace(
        model,
        terms=(*model.terms, *(factor.name for factor in factors)),
        factors=(*model.factors, *factors),
    )


def build_stem_size_model() -> Model:
    """Build a model of per-stem log basal area by wave and tree taxon, with site and plot intercepts."""
    wave_model = replace(
        build_pooled_model(Response("log_area", "gaussian", "log_area")),
        terms=WAVE_MEANS,
        weights="n_stems",
    )
    return with_factors(
        with_group_effects(wave_model, Groups()), [Factor("tree", column="tree_code")]
    )


def build_report_model(response: Response, design: ModelDesign) -> Model:
    """Build the hierarchical model for a response in one of the four reports.

    The time-only design has no pressure terms to explain site trends, so it includes per-site wave effects.
    These are omitted for total regeneration, and for site-level responses, which have too few rows.
    """
    is_plot_level = response not in SITE_RESPONSES
    include_site_waves = design == TIME and is_plot_level and response.name != "regen"
    groups = Groups(
        plot=is_plot_level,
        site_waves=protocol.WAVES[1:] if include_site_waves else (),
        region=response.family == "binomial",
    )
    return replace(
        with_group_effects(build_pooled_model(response, design), groups), for_draws=True
    )


WINTER_TERMS = ("winter_rainfall", "winter_tasmin")
SUMMER_TERMS = ("summer_rainfall", "summer_tasmax")
COVER_TERMS = ("forb_cover", "grass_cover", "bramble")

WAVE_DEER_TERMS = cross_factors(LATER_WAVES, DEER)
WAVE_EXPOSURE_TERMS = cross_factors(LATER_WAVES, EXPOSURE_TERMS)
WAVE_EXPOSURE_DEER_TERMS = cross_factors(LATER_WAVES, EXPOSURE_TERMS, DEER)
WAVE_ASH_TERMS = cross_factors(LATER_WAVES, ASH)
WAVE_ASH_DEER_TERMS = cross_factors(LATER_WAVES, ASH, DEER)

# Deer and dieback affect vegetation cover, which in turn affects species richness and regeneration.
PATH_EQUATIONS = {
    "bramble": WAVE_DEER_TERMS,
    "grass_cover": (*WAVE_DEER_TERMS, "bramble"),
    "forb_cover": (*WAVE_EXPOSURE_TERMS, "bramble"),
    "species_rich": WAVE_EXPOSURE_DEER_TERMS + COVER_TERMS,
    "regen": WAVE_EXPOSURE_DEER_TERMS + COVER_TERMS,
}


def _build_path_variant(
    climate_terms: Sequence[str], **overrides: Sequence[str]
) -> dict[str, tuple[str, ...]]:
    equations = PATH_EQUATIONS | overrides
    return {
        response: ("intercept", *terms, "yday", *climate_terms)
        for response, terms in equations.items()
    }


PATH_VARIANTS = {
    "full": _build_path_variant(WINTER_TERMS + SUMMER_TERMS),
    "winter": _build_path_variant(WINTER_TERMS),
    "summer": _build_path_variant(SUMMER_TERMS),
    "no_climate": _build_path_variant(()),
    "no_direct_deer": _build_path_variant(
        WINTER_TERMS,
        species_rich=WAVE_EXPOSURE_TERMS + COVER_TERMS,
        regen=WAVE_EXPOSURE_TERMS + COVER_TERMS,
    ),
    "no_direct_disease": _build_path_variant(
        WINTER_TERMS,
        grass_cover=(*WAVE_EXPOSURE_TERMS, "bramble"),
        species_rich=WAVE_ASH_DEER_TERMS + COVER_TERMS,
        regen=WAVE_ASH_DEER_TERMS + COVER_TERMS,
    ),
    "fully_mediated": _build_path_variant(
        WINTER_TERMS,
        species_rich=(*WAVE_ASH_TERMS, "forb_cover", "bramble"),
        regen=WAVE_ASH_TERMS + COVER_TERMS,
    ),
    "richness_mediated": _build_path_variant(
        WINTER_TERMS, species_rich=WAVE_ASH_TERMS + COVER_TERMS
    ),
    "regen_mediated": _build_path_variant(
        WINTER_TERMS, regen=WAVE_ASH_TERMS + COVER_TERMS
    ),
}
CHOSEN_VARIANT = "fully_mediated"

COMPARISONS = {
    "climate": ("full", "winter", "summer", "no_climate"),
    "mediation": (
        "winter",
        "no_direct_deer",
        "no_direct_disease",
        "fully_mediated",
        "richness_mediated",
        "regen_mediated",
    ),
}


def build_path_models(variant: str, hierarchical: bool = False) -> list[Model]:
    """Build the five equations of a variant. Their residuals are independent, so each is fitted separately.

    The hierarchical form adds site and plot intercepts and makes the deer terms monotonic.
    """
    models = []
    for response, terms in PATH_VARIANTS[variant].items():
        family = RESPONSES[response].family
        priors: dict[str, Prior] = {"b": SLOPE_PRIOR}
        priors |= {
            name: StudentT(4, location, 1)
            for name, location in PATH_INTERCEPTS[response].items()
        }
        if family != "bernoulli":
            priors["shape"] = VAGUE_SHAPE_PRIOR
        if family == "hurdle_gamma":
            priors["hu"] = SLOPE_PRIOR
        model = Model(response, family, terms, priors)
        if hierarchical:
            model = replace(
                with_group_effects(model, Groups()),
                factors=(ORDERED_DEER,),
                for_draws=True,
            )
        models.append(model)
    return models
