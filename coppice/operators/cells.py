"""Predictions and contrasts for design cells: the combinations of wave, disease exposure and deer risk."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations, product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, exp, expr, when

from coppice import protocol
from coppice.functions.distributions import LOGIT_FAMILIES
from coppice.operators.draws import DRAW
from coppice.operators.predictions import Point, Predictor

ALL = ("all",)
# Prevalence levels (proportion of diseased plots) at which site-level responses are reported.
PREVALENCES = ("0", "0.2", "0.7")

CELL = ["wave", "exposure", "deer"]
CONTRAST = ["factor", "stratum", "level_a", "level_b"]
LABELS = ["model_id", "response"]

BAND = {"median": 0.5, "lower95": 0.025, "upper95": 0.975}
NESTED_BANDS = {
    "lower95": 0.025,
    "lower66": 0.17,
    "median": 0.5,
    "upper66": 0.83,
    "upper95": 0.975,
}
CURVE_POINTS = 100


class Layout(NamedTuple):
    """A design's exposure and deer risk levels, and the fixed values of its other predictors."""

    exposures: tuple[str, ...] = ALL
    deer: tuple[str, ...] = ALL
    held: Point = {}

    def cells(self) -> Iterator[tuple[int, str, str]]:
        return product(protocol.WAVES, self.exposures, self.deer)

    def point(self, wave: int, exposure: str, deer: str) -> Point:
        exposure_term = (
            {"prevalence": float(exposure)}
            if self.exposures == PREVALENCES
            else {exposure: 1}
        )
        deer_term = (
            {"deer": protocol.DEER_LEVELS.index(deer)} if self.deer != ALL else {}
        )
        return {**self.held, f"wave{wave}": 1, **exposure_term, **deer_term}

    def pairs(self) -> Iterator[tuple]:
        """Yield the pairs of cells that differ in exactly one factor, labelled as in :data:`CONTRAST`."""
        for cell_a, cell_b in combinations(self.cells(), 2):
            differing_indices = [i for i in range(len(CELL)) if cell_a[i] != cell_b[i]]
            if len(differing_indices) == 1:
                (factor_index,) = differing_indices
                stratum = "|".join(
                    str(level) for i, level in enumerate(cell_a) if i != factor_index
                )
                labels = (
                    CELL[factor_index],
                    stratum,
                    str(cell_a[factor_index]),
                    str(cell_b[factor_index]),
                )
                yield *labels, self.point(*cell_a), self.point(*cell_b)


class Cells:
    """Cell-level summaries of the fitted models in ``predictor``, with ``layouts`` indexed by its grid key."""

    def __init__(self, predictor: Predictor, layouts: Mapping[str, Layout]):
        self.predictor, self.layouts = predictor, layouts

    def draws(self) -> DataFrame:
        """Compute the linear predictors and expected response for each cell and draw."""
        points = [
            (design, *cell, layout.point(*cell))
            for design, layout in self.layouts.items()
            for cell in layout.cells()
        ]
        return self.predictor.at("wave int, exposure string, deer string", points)

    def intervals(self) -> DataFrame:
        """Return the median and central 66% and 95% intervals of each cell's expected response."""
        return self.predictor.quantiles(
            self.draws(), ["model_id", *CELL, "response"], "expected", NESTED_BANDS
        )

    def marginal_means(self, by: Sequence[str] = ("wave",)) -> DataFrame:
        """Average over the other factors' levels with equal weights, on both the link and response scales."""
        quantities = ["eta", "eta_hu", "expected"]
        keys = [*LABELS, *by, *DRAW]
        means = (
            self.draws()
            .groupBy(keys)
            .agg(*(avg(name).alias(name) for name in quantities))
        )
        unpivoted = means.unpivot(keys, quantities, "quantity", "value").filter(
            "value IS NOT NULL"
        )
        return self.predictor.quantiles(
            unpivoted, [*LABELS, *by, "quantity"], "value", BAND
        ).drop("n_draws")

    def half_intervals(self) -> DataFrame:
        """Return medians and 95% intervals per cell for a hurdle model's ``positive`` mean and ``zero`` probability."""
        parts = _explode_hurdle_parts(
            self.draws(), "exp(eta)", "1 / (1 + exp(-eta_hu))"
        )
        return self.predictor.quantiles(
            parts, [*LABELS, *CELL, "half"], "value", BAND
        ).drop("n_draws")

    def half_contrasts(self) -> DataFrame:
        """Contrast a hurdle model's ``positive`` mean and ``zero`` probability between the levels of one factor."""
        zero_prob_diff = "1 / (1 + exp(-eta_hu_a)) - 1 / (1 + exp(-eta_hu_b))"
        parts = _explode_hurdle_parts(
            self._differences(), "exp(eta_a) - exp(eta_b)", zero_prob_diff
        )
        return self.predictor.shortest_interval(
            parts, [*LABELS, "half", *CONTRAST], "value"
        )

    def contrasts(self) -> DataFrame:
        """Compute pairwise differences between the levels of one factor, holding the others fixed.

        Differences are on the link scale. Hurdle models have no single link, so they use the response scale.
        """
        differences = self._differences().withColumn(
            "value", expr("if(family = 'hurdle_gamma', expected, eta)")
        )
        return self.predictor.shortest_interval(
            differences, [*LABELS, *CONTRAST], "value"
        )

    def ratios(self) -> DataFrame:
        """Express non-Gaussian contrasts as ratios or odds ratios, separately for each part of a hurdle model."""
        keys = [*LABELS, "quantity", *CONTRAST, "measure"]
        non_gaussian = self._differences().filter("family != 'gaussian'")
        parts = non_gaussian.unpivot(
            [*LABELS, "family", *CONTRAST, *DRAW],
            ["eta", "eta_hu"],
            "quantity",
            "difference",
        )
        is_logit = (col("quantity") == "eta_hu") | col("family").isin(*LOGIT_FAMILIES)
        ratio_draws = parts.filter("difference IS NOT NULL").withColumns(
            {
                "measure": when(is_logit, "odds_ratio").otherwise("ratio"),
                "value": exp("difference"),
            }
        )
        return self.predictor.shortest_interval(ratio_draws, keys, "value")

    def prevalence_trends(self) -> DataFrame:
        """Compute the link-scale change from prevalence 0 to 1, per wave and deer risk level."""
        pairs = [
            (
                design,
                wave,
                deer,
                layout.point(wave, "1", deer),
                layout.point(wave, "0", deer),
            )
            for design, layout in self._by_prevalence().items()
            for wave, deer in product(protocol.WAVES, layout.deer)
        ]
        slopes = self.predictor.between("wave int, deer string", pairs)
        return self.predictor.shortest_interval(
            slopes, [*LABELS, "wave", "deer"], "eta"
        )

    def prevalence_curves(
        self, min_prevalence: float | None, max_prevalence: float | None
    ) -> DataFrame:
        """Compute the expected response over a prevalence range, per wave and at low deer risk."""
        grid = (
            []
            if min_prevalence is None
            else np.linspace(min_prevalence, max_prevalence, CURVE_POINTS).tolist()
        )
        points = [
            (
                design,
                wave,
                index,
                prevalence,
                layout.point(wave, repr(prevalence), layout.deer[0]),
            )
            for design, layout in self._by_prevalence().items()
            for wave, (index, prevalence) in product(protocol.WAVES, enumerate(grid, 1))
        ]
        curves = self.predictor.at("wave int, point int, prevalence double", points)
        keys = [*LABELS, "wave", "point", "prevalence"]
        return self.predictor.quantiles(curves, keys, "expected", BAND).drop("n_draws")

    def _differences(self) -> DataFrame:
        pairs = [
            (design, *pair)
            for design, layout in self.layouts.items()
            for pair in layout.pairs()
        ]
        return self.predictor.between(
            ", ".join(f"{name} string" for name in CONTRAST), pairs
        )

    def _by_prevalence(self) -> dict[str, Layout]:
        return {
            design: layout
            for design, layout in self.layouts.items()
            if layout.exposures == PREVALENCES
        }


def _explode_hurdle_parts(
    predictions: DataFrame, positive_expr: str, zero_expr: str
) -> DataFrame:
    stack_expr = (
        f"stack(2, 'positive', {positive_expr}, 'zero', {zero_expr}) AS (half, value)"
    )
    return predictions.filter("family = 'hurdle_gamma'").selectExpr("*", stack_expr)
