"""Summary statistics for parameter draws. The input has one row per model, parameter, chain and draw."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr, stddev_samp

from coppice.operators.density import kernel_density
from coppice.operators.ranks import quantile, shortest_interval, with_position

PARAMETER = ["model_id", "parameter"]
DRAW = ["chain", "draw"]

# Parameter kind by name prefix; unmatched names are treated as parameters of the distribution family.
KINDS = {
    "b_": "fixed",
    "hu_": "fixed",
    "simo_": "simplex",
    "sd_": "group_sd",
    "r_site": "site_effect",
}


def max_draw_count(draws: DataFrame) -> int:
    """Return an upper bound on the number of draws per parameter, using one scan of two integer columns."""
    bound_expr = " * ".join(f"(double(max({key})) - min({key}) + 1)" for key in DRAW)
    return int(draws.selectExpr(bound_expr).first()[0] or 0)


def _ordered(draws: DataFrame, max_draws: int | None) -> DataFrame:
    return with_position(
        draws.select(*PARAMETER, *DRAW, "value"), PARAMETER, ["value", *DRAW], max_draws
    )


def parameter_summary(draws: DataFrame, max_draws: int | None = None) -> DataFrame:
    """Return each parameter's kind, mean, standard deviation and central 95% interval, pooled across chains."""
    when_clauses = " ".join(
        f"WHEN startswith(parameter, '{prefix}') THEN '{kind}'"
        for prefix, kind in KINDS.items()
    )
    per_parameter = _ordered(draws, max_draws).groupBy(PARAMETER)
    return per_parameter.agg(
        expr(f"CASE {when_clauses} ELSE 'family' END AS kind"),
        count("*").alias("n_draws"),
        avg("value").alias("estimate"),
        stddev_samp("value").alias("est_error"),
        quantile("value", 0.025).alias("lower95"),
        quantile("value", 0.975).alias("upper95"),
    )


def parameter_intervals(draws: DataFrame, max_draws: int | None = None) -> DataFrame:
    """Return each parameter's median and shortest 95% interval."""
    return shortest_interval(
        _ordered(draws, max_draws), PARAMETER, "value", largest_group=max_draws
    )


def parameter_density(draws: DataFrame, max_draws: int | None = None) -> DataFrame:
    """Compute a kernel density estimate over the range of each non-constant parameter."""
    return kernel_density(
        draws.select(*PARAMETER, *DRAW, "value"), PARAMETER, "value", max_draws
    )
