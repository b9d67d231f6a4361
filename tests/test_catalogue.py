"""Tests for the terms, groups and priors of the study's models."""

from coppice.models.catalogue import (
    BROWSING,
    DISEASE,
    JOINT,
    TIME,
    build_path_models,
    build_report_model,
)
from coppice.models.priors import Gamma, Normal, StudentT
from coppice.operators.responses import RESPONSES

WAVES = {"wave1", "wave2", "wave3"}


def with_wave_interactions(*terms: str) -> set[str]:
    return {prefix + term for term in terms for prefix in ("", "wave2:", "wave3:")}


def get_model_terms(response: str, design) -> set[str]:
    return set(build_report_model(RESPONSES[response], design).terms)


def test_hurdle_components_have_separate_priors():
    positive_part, zero_part = build_report_model(
        RESPONSES["grass_cover"], BROWSING
    ).parts
    names = ("b_wave2", "b_wave2:deer", "sd_plot", "shape")
    assert list(map(positive_part.prior, names)) == [
        Normal(2, 1),
        Normal(0, 1),
        StudentT(5, 0, 1),
        Gamma(0.1, 0.1),
    ]
    names = ("hu_wave2", "hu_yday", "sd_site_hu")
    assert list(map(zero_part.prior, names)) == [
        Normal(-1, 1),
        Normal(0, 1),
        StudentT(2, 0, 1),
    ]
    assert build_report_model(RESPONSES["grass_cover"], DISEASE).priors[
        "shape"
    ] == Gamma(1, 1)


def test_mediation_variants_change_only_their_own_equations():
    def get_changed_equations(variant: str) -> dict[str, set[str]]:
        common = {
            "intercept",
            "wave2",
            "wave3",
            "yday",
            "winter_rainfall",
            "winter_tasmin",
            "bramble",
        }
        return {
            m.response: set(m.terms) ^ common
            for m in set(build_path_models(variant)) - set(build_path_models("winter"))
        }

    covers = {"forb_cover", "grass_cover"}
    exposure = with_wave_interactions("NotPresent", "Present")
    ash = covers | with_wave_interactions("ash")
    ash_and_deer = covers | with_wave_interactions("ash", "deer", "ash:deer")
    assert get_changed_equations("no_direct_deer") == {
        "species_rich": covers | exposure,
        "regen": covers | exposure,
    }
    assert get_changed_equations("no_direct_disease") == dict(
        species_rich=ash_and_deer, regen=ash_and_deer, grass_cover=exposure
    )
    assert get_changed_equations("fully_mediated") == {
        "species_rich": ash - {"grass_cover"},
        "regen": ash,
    }
    assert get_changed_equations("richness_mediated") == {"species_rich": ash}
    assert get_changed_equations("regen_mediated") == {"regen": ash}
