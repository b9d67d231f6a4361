"""Evaluate coefficient draws at given predictor values, with group effects set to zero."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, expr

from coppice.functions.distributions import expected_response
from coppice.operators import ranks
from coppice.operators.draws import DRAW
from coppice.session import (
    create_literal_table,
    materialise,
    run_once,
    repartition_across_cores,
)

FIT = ["model_id", "response", "family", "design"]

# Factor values at a grid point; missing factors default to 0. ``deer`` is 0 (Low), 1 (Moderate) or 2 (High).
Point = Mapping[str, float]


class Predictor:
    """Collect each draw's coefficients into one row and score them against a small prediction grid.

    Row size is bounded by ``terms``; other parameters are dropped before the shuffle. Grids are fixed per
    query and joined on the ``grid_key`` column, so they can be broadcast regardless of the number of fits,
    and comparing two points needs no self-join. ``max_draws`` is an upper bound on draws per fit, if known.
    Set ``reused`` to materialise the coefficient rows once for use in several queries.
    """

    def __init__(
        self,
        draws: DataFrame,
        terms: Iterable[str],
        max_draws: int | None = None,
        grid_key: str = "design",
        reused: bool = False,
    ):
        self.terms = list(dict.fromkeys(terms))
        self.bound = max_draws
        self._grid_key = col(grid_key).cast("string")
        self.spark = draws.sparkSession
        names = [
            f"{prefix}_{term}"
            for prefix in ("b", "simo_b", "hu", "simo_hu")
            for term in self.terms
        ]
        param_indices = create_literal_table(
            self.spark, zip(names, range(len(names))), "parameter string, place int"
        )
        n_terms = len(self.terms)

        def build_vector_sql(start: int) -> str:
            """Return SQL for an array of all slopes, followed by each slope scaled by its share at Moderate."""
            indices = f"sequence({start}, {start + n_terms - 1})"
            slope = "coalesce(named[place], 0D)"
            share = f"coalesce(named[place + {n_terms}], 0.5D)"
            return f"transform({indices}, place -> {slope}) || transform({indices}, place -> {slope} * {share})"

        param_map = expr(
            "map_from_entries(collect_list(nvl2(place, struct(place, value), NULL))) AS named"
        )
        per_draw = draws.join(broadcast(param_indices), "parameter", "left").groupBy(
            "model_id", *DRAW, *FIT[1:]
        )
        vectors = repartition_across_cores(
            per_draw.agg(param_map), "model_id", *DRAW
        ).selectExpr(
            *FIT,
            *DRAW,
            f"{build_vector_sql(0)} AS b",
            f"if(family = 'hurdle_gamma', {build_vector_sql(2 * n_terms)}, NULL) AS hu",
        )
        self._vectors = run_once(lambda: materialise(vectors) if reused else vectors)

    def at(self, label_schema: str, points: Iterable[Sequence]) -> DataFrame:
        """Return ``eta``, ``eta_hu`` and ``expected`` for each draw at each ``(key, *labels, point)``."""
        scored = self._score(label_schema, points, [""])
        return scored.withColumn(
            "expected", expected_response("family", "eta", "eta_hu")
        )

    def between(self, label_schema: str, pairs: Iterable[Sequence]) -> DataFrame:
        """Return per-draw contrasts for each ``(key, *labels, a, b)``: predictions at ``a`` minus those at ``b``."""
        scored = self._score(label_schema, pairs, ["_a", "_b"])
        expected_a, expected_b = (
            expected_response("family", f"eta_{side}", f"eta_hu_{side}")
            for side in "ab"
        )
        return scored.withColumns(
            {
                "eta": expr("eta_a - eta_b"),
                "eta_hu": expr("eta_hu_a - eta_hu_b"),
                "expected": expected_a - expected_b,
            }
        )

    def quantiles(
        self,
        df: DataFrame,
        keys: Sequence[str],
        value_col: str,
        probabilities: Mapping[str, float],
    ) -> DataFrame:
        """Return the named quantiles of a per-draw value and ``n_draws`` for each group."""
        aggregates = (
            ranks.quantile(value_col, probability).alias(name)
            for name, probability in probabilities.items()
        )
        return (
            self._ordered(df, keys, value_col)
            .groupBy(*keys)
            .agg(count("*").alias("n_draws"), *aggregates)
        )

    def shortest_interval(
        self, df: DataFrame, keys: Sequence[str], value_col: str
    ) -> DataFrame:
        """Return the median and shortest 95% interval of a per-draw value."""
        return ranks.shortest_interval(
            self._ordered(df, keys, value_col),
            keys,
            value_col,
            largest_group=self.bound,
        )

    def _ordered(self, df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
        return ranks.with_position(
            df.select(*keys, *DRAW, value_col), keys, [value_col, *DRAW], self.bound
        )

    def _loadings(self, point: Point) -> list[tuple[int, float]]:
        """Return ``(coefficient index, weight)`` pairs for the terms that are non-zero at a point."""
        loadings = []
        for index, term in enumerate(self.terms):
            factors = term.split(":")
            if weight := math.prod(point.get(factor) or 0.0 for factor in factors):
                is_moderate = "deer" in factors and point["deer"] == 1
                loadings.append(
                    (index + len(self.terms), 2.0 * weight)
                    if is_moderate
                    else (index, float(weight))
                )
        return loadings

    def _score(
        self, label_schema: str, entries: Iterable[Sequence], suffixes: Sequence[str]
    ) -> DataFrame:
        """Compute the linear predictors for each draw and grid entry.

        Loadings are padded to equal length so that each dot product is a plain expression Spark can compile.
        """
        keyed_loadings = [
            (
                entry[: -len(suffixes)],
                list(map(self._loadings, entry[-len(suffixes) :])),
            )
            for entry in entries
        ]
        width = max(
            [1, *(len(loadings) for _, points in keyed_loadings for loadings in points)]
        )
        rows = []
        for keys, points in keyed_loadings:
            padded = [
                pair
                for loadings in points
                for pair in loadings + [(0, 0.0)] * (width - len(loadings))
            ]
            rows.append((*keys, *map(list, zip(*padded))))
        grid = create_literal_table(
            self.spark,
            rows,
            f"grid_key string, {label_schema}, places array<int>, weights array<double>",
        )
        dot_products = [
            " + ".join(
                f"weights[{k}] * {vector_col}[places[{k}]]"
                for k in range(i * width, (i + 1) * width)
            )
            + f" AS {name}{suffix}"
            for i, suffix in enumerate(suffixes)
            for vector_col, name in (("b", "eta"), ("hu", "eta_hu"))
        ]
        joined = self._vectors().join(
            broadcast(grid), self._grid_key == grid["grid_key"]
        )
        return joined.selectExpr(*FIT, *grid.columns[1:-2], *DRAW, *dot_products)
