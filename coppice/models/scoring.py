"""Expected and replicated responses per visit, for this library's fits and for imported ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    concat,
    count,
    expr,
    lit,
    posexplode_outer,
    row_number,
    when,
    xxhash64,
)

from coppice.functions.distributions import (
    LOGIT_FAMILIES,
    expected_response,
    inverse_link,
)
from coppice.models.design import term_sql
from coppice.models.fitting import Fit
from coppice.models.sampling import random_response
from coppice.operators.draws import DRAW, PARAMETER
from coppice.operators.keys import join_group_aggregates
from coppice.operators.predictive import REPLICATES
from coppice.protocol import VISIT, WAVES
from coppice.session import repartition_across_cores

SALT_VISITS = 256


def pooled_residual(fit: Fit) -> Column:
    """Return each row's response minus its expected value at the estimates, for a model without groups or factors."""
    eta = {"hu": lit(0.0)}
    for part, theta, *_ in fit.parts:
        terms = (
            f"{value:.17e} * {term_sql(column)}"
            for column, value in zip(part.columns, theta)
        )
        eta[part.prefix] = expr(" + ".join(terms))
    model = fit.model
    expected = expected_response(lit(model.family), eta["b"], eta["hu"])
    return col(model.response).cast("double") - expected * (
        col(model.trials) if model.trials else 1
    )


def with_residuals(fitted_df: DataFrame) -> DataFrame:
    """Add ``expected`` and ``residual`` columns to :meth:`GroupEffects.visits`, marginalising over the effects."""

    def marginal_log_odds(eta: str) -> Column:
        """Return the log odds of the mean probability, using the probit approximation to the logistic function."""
        return expr(f"{eta} / sqrt(1 + pi() / 8 * {eta}_sd * {eta}_sd)")

    marginal_eta = (
        when(col("family") == "gaussian", col("eta"))
        .when(col("family").isin(*LOGIT_FAMILIES), marginal_log_odds("eta"))
        .otherwise(expr("eta + eta_sd * eta_sd / 2"))
    )
    expected = expected_response(
        "family", marginal_eta, marginal_log_odds("eta_hu")
    ) * expr("coalesce(trials, 1D)")
    return fitted_df.withColumn("expected", expected).selectExpr(
        "*", "observed - expected AS residual"
    )


def fitted_datasets(fitted_df: DataFrame) -> DataFrame:
    """Explode the observed data (replicate 0) and the replicates of :meth:`GroupEffects.visits` to one ``y`` per row."""
    y_values = concat(array("observed"), "replicated")
    return fitted_df.select(
        "response", *VISIT, posexplode_outer(y_values).alias("replicate", "y")
    )


class ImportedFits:
    """Draws from an external sampler, for fits with a mean per wave, a survey-day slope and site intercepts.

    A fit applies to the rows of its response at the sites for which it has an intercept. ``observations``
    contains ``response``, ``family``, the visit key, ``y`` and ``yday``, and may be scanned twice.
    """

    def __init__(self, draws: DataFrame, observations: DataFrame):
        def pivot_sql(name: str) -> str:
            return f"max(if(parameter = '{name}', value, NULL))"

        wave_means = ", ".join(
            f"coalesce({pivot_sql(f'b_wave{wave}')}, 0D)" for wave in WAVES
        )
        self._shared = draws.groupBy("model_id", *DRAW).agg(
            expr(f"array({wave_means}) AS wave_means"),
            expr(f"coalesce({pivot_sql('b_yday')}, 0D) AS slope"),
            expr(f"{pivot_sql('shape')} AS shape"),
        )
        # site_no is an attribute of the parameter, so fill it in for draws where it is null.
        sites_df = (
            draws.filter("site_no IS NOT NULL")
            .groupBy(PARAMETER)
            .agg(F.max("site_no").alias("site_no"))
        )
        self._draws = join_group_aggregates(
            draws.select(*PARAMETER, "response", *DRAW, "value"), sites_df, PARAMETER
        )
        self._rows = observations.fillna({"yday": 0.0})
        self._mean = inverse_link(
            "family", expr("wave_means[wave - 1] + value + slope * yday")
        )

    def residuals(self) -> DataFrame:
        """Return observed minus expected values, with the expected value averaged over all draws.

        Visits with the same site, wave and day share an expected value, so only the distinct combinations are
        joined to the draws. Their number per site is bounded regardless of how many plots the site has.
        """
        join_keys = ["response", "site_no", "wave", "yday"]
        keys_df = self._rows.select(*join_keys, "family").distinct()
        per_draw_df = join_group_aggregates(
            self._draws, self._shared, ["model_id", *DRAW]
        ).join(keys_df, ["response", "site_no"])
        expected_df = per_draw_df.groupBy("model_id", *join_keys).agg(
            avg(self._mean).alias("expected")
        )
        return self._rows.join(expected_df, join_keys).selectExpr(
            "model_id",
            *VISIT,
            "response",
            "y AS observed",
            "expected",
            "y - expected AS residual",
        )

    def datasets(self, replicates: int = REPLICATES, seed: int = 1) -> DataFrame:
        """Return the observed data (replicate 0) and one replicate from each of a fit's first ``replicates`` draws.

        A site's visits are joined to every replicate of every fit, so the join key is salted by plot to reduce skew.
        """
        draw_number = row_number().over(
            Window.partitionBy("model_id").orderBy("draw", "chain")
        )
        first_draws_df = self._shared.withColumn("number", draw_number).filter(
            f"number <= {replicates}"
        )
        intercepts_df = join_group_aggregates(
            self._draws, first_draws_df, ["model_id", *DRAW]
        )
        keys = ["response", "site_no"]
        salts_df = self._rows.groupBy(keys).agg(
            ceil(count("*") / SALT_VISITS).alias("salts")
        )
        visits_df = join_group_aggregates(self._rows, salts_df, keys).withColumn(
            "salt", expr("1 + pmod(xxhash64(plot_no), salts)")
        )
        exploded_df = join_group_aggregates(intercepts_df, salts_df, keys).withColumn(
            "salt", expr("explode(sequence(1L, salts))")
        )
        joined_df = repartition_across_cores(visits_df, *keys, "salt").join(
            exploded_df.drop("salts"), [*keys, "salt"]
        )
        row_seed = xxhash64(lit(seed), "model_id", "number", *VISIT)
        y_structs = "array(struct(number AS replicate, random AS y), struct(if(number = 1, 0, NULL) AS replicate, y))"
        return (
            joined_df.withColumns({"mean": self._mean, "trials": lit(1)})
            .withColumn(
                "random", random_response("family", "mean", "shape", "trials", row_seed)
            )
            .selectExpr("model_id", *VISIT, f"inline({y_structs})")
            .filter("replicate IS NOT NULL")
        )
