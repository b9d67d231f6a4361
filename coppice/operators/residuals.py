"""Residual diagnostics by site, by region and between responses."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, inline, lit, struct

from coppice.functions.aggregates import correlation, standard_error
from coppice.functions.values import explode_sequence, grid_point
from coppice.operators.keys import join_group_aggregates
from coppice.operators.ranks import (
    MAX_SINGLE_TASK_ROWS,
    quantile,
    quantiles,
    with_mean_rank,
    with_position,
)
from coppice.protocol import VISIT

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
FENCE_IQRS, FENCE_TOLERANCE = 1.5, 1e-9
NORMAL_95 = 1.96


def boxes_by_site(
    residuals: DataFrame,
    regions: DataFrame,
    fit: str,
    largest_site: int | None = None,
    task_rows: int = MAX_SINGLE_TASK_ROWS,
) -> DataFrame:
    """Compute residual quartiles, whiskers and outlier counts per ``fit`` and site.

    Rows are shuffled once. Only sites with more than ``task_rows`` rows in a fit are split across tasks, which needs
    extra shuffles. An initial count identifies these skewed sites unless ``largest_site`` rules them out.
    """
    keys = [fit, "site_no"]
    order_by = ["residual", "plot_no", "wave"]
    df = residuals.select(fit, *VISIT, "residual").dropna(subset=keys)
    large_sites = []
    if largest_site is None or largest_site > task_rows:
        oversized = df.groupBy(keys).count().filter(col("count") > task_rows)
        large_sites = [
            site for (site,) in oversized.select("site_no").distinct().collect()
        ]
    is_large = col("site_no").isin(large_sites)
    site_window = Window.partitionBy(keys)
    ordered = with_position(df.filter(~is_large), keys, ["residual"], task_rows)
    stats = _boxplot_stats(
        ordered.withColumns(
            {
                name: quantile("residual", p, site_window)
                for name, p in QUARTILES.items()
            }
        ),
        keys,
    )
    if large_sites:
        ordered = with_position(df.filter(is_large), keys, order_by)
        stats = stats.unionByName(
            _boxplot_stats(
                join_group_aggregates(
                    ordered, quantiles(ordered, keys, "residual", QUARTILES), keys
                ),
                keys,
            )
        )
    with_region = stats.join(regions.select("site_no", "region"), "site_no", "left")
    return with_region.select(
        *keys,
        "region",
        "n_rows",
        *QUARTILES,
        "whisker_low",
        "whisker_high",
        "n_outliers",
    )


def _boxplot_stats(with_quartiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    fence_margin = f"({FENCE_IQRS}D * (q3 - q1) + {FENCE_TOLERANCE})"
    within_fences = f"residual BETWEEN q1 - {fence_margin} AND q3 + {fence_margin}"
    return with_quartiles.groupBy(*keys, *QUARTILES).agg(
        count("*").alias("n_rows"),
        expr(f"min(if({within_fences}, residual, NULL)) AS whisker_low"),
        expr(f"max(if({within_fences}, residual, NULL)) AS whisker_high"),
        expr(f"count_if(NOT {within_fences}) AS n_outliers"),
    )


def means_by_region(residuals: DataFrame, regions: DataFrame, fit: str) -> DataFrame:
    """Compute the mean residual per ``fit`` and reporting region, with a 95% interval (1.96 standard errors)."""
    mean = avg("residual")
    margin = NORMAL_95 * standard_error("residual")
    with_region = join_group_aggregates(
        residuals, regions.select("site_no", "region"), ["site_no"], "left"
    )
    return with_region.groupBy(fit, "region").agg(
        count("*").alias("n_rows"),
        mean.alias("mean_residual"),
        (mean - margin).alias("lower95"),
        (mean + margin).alias("upper95"),
    )


def rank_correlations(
    residuals: DataFrame, responses: Sequence[str], n_visits: int | None = None
) -> DataFrame:
    """Compute Spearman's correlation between the residuals of each pair of ``responses``."""
    series = residuals.select("response", *VISIT, "residual")
    per_visit = with_mean_rank(
        series, ["response"], "residual", VISIT, n_visits
    ).groupBy(VISIT)
    ranks = per_visit.agg(
        *(
            expr(f"max(if(response = '{name}', rank, NULL)) AS {name}")
            for name in responses
        )
    )
    entries = [
        struct(
            lit(response_a).alias("response_a"),
            lit(response_b).alias("response_b"),
            count("*").alias("n_rows"),
            correlation(response_a, response_b).alias("rho"),
        )
        for response_a, response_b in combinations(sorted(responses), 2)
    ]
    return ranks.agg(array(*entries).alias("entries")).select(inline("entries"))


def smooth_trend(
    df: DataFrame,
    x_col: str,
    y_col: str,
    n_points: int = 80,
    bandwidth_fraction: float = 0.1,
) -> DataFrame:
    """Fit a local linear regression of ``y_col`` on ``x_col`` with a Gaussian kernel, over the range of ``x_col``.

    Each task pre-aggregates its rows to five weighted sums per grid point, so very little data is shuffled.
    """
    x_min, x_max = (
        bound or 0.0 for bound in df.agg(F.min(x_col), F.max(x_col)).first()
    )
    bandwidth = bandwidth_fraction * (x_max - x_min)
    weighted = (
        df.filter(lit(x_max > x_min))
        .withColumn("point", explode_sequence(n_points))
        .withColumn("x", grid_point(lit(x_min), lit(x_max), "point", n_points))
        .selectExpr(
            "point",
            "x",
            f"`{y_col}` AS v",
            f"(`{x_col}` - x) / {bandwidth:.17e} AS d",
            "exp(-d * d / 2) AS w",
        )
    )
    intercept = "try_divide(sum(w*d*d) * sum(w*v) - sum(w*d) * sum(w*d*v), sum(w*d*d) * sum(w) - pow(sum(w*d), 2))"
    return weighted.groupBy("point", "x").agg(
        F.sum("w").alias("weight"),
        expr(f"coalesce({intercept}, sum(w*v) / sum(w)) AS trend"),
    )
