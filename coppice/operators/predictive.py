"""Predictive checks that compare observed data with data replicated from a fit.

Input rows contain a fit key, ``replicate`` and ``y``. Replicate 0 is the observed data.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, count, count_if, expr, stddev_samp

from coppice.functions.values import explode_sequence
from coppice.operators.ranks import running_totals

REPLICATES = 20

Statistic = Callable[[Column], Column]
STATISTICS: Mapping[str, Statistic] = {
    "mean": avg,
    "sd": stddev_samp,
    "zeros": lambda y: count_if(y == 0),
}


def compare_statistics(
    datasets: DataFrame, fit: str, statistics: Mapping[str, Statistic] = STATISTICS
) -> DataFrame:
    """Compute each statistic, an aggregate function of ``y``, for the observed data and each replicate."""
    aggregates = [
        statistic(col("y")).cast("double").alias(name)
        for name, statistic in statistics.items()
    ]
    return _compare_with_observed(
        datasets.groupBy(fit, "replicate").agg(count("*").alias("n_rows"), *aggregates),
        fit,
    )


def compare_distributions(
    datasets: DataFrame, fit: str, n_replicates: int = REPLICATES
) -> DataFrame:
    """Evaluate the observed and replicated empirical CDFs at each distinct observed value.

    Running totals are computed over value counts, and a fit with many distinct values spans multiple tasks.
    """
    value_counts = datasets.groupBy(fit, col("replicate").alias("dataset"), "y").count()
    count_exprs = [
        expr(f"if(dataset = {i}, `count`, 0)") for i in range(n_replicates + 1)
    ]
    totals = running_totals(value_counts, [fit], "y", count_exprs, col("dataset") == 0)
    ecdfs = totals.withColumn("replicate", explode_sequence(n_replicates)).selectExpr(
        fit,
        "replicate",
        "y AS threshold",
        "in_all[0] AS n_rows",
        "so_far[0] / in_all[0] AS observed_share",
        "try_divide(so_far[replicate], in_all[replicate]) AS replicate_share",
    )
    return ecdfs.filter("replicate_share IS NOT NULL")


def _compare_with_observed(dataset_stats: DataFrame, fit: str) -> DataFrame:
    observed = expr("max(if(replicate = 0, replicated, NULL))").over(
        Window.partitionBy(fit, "statistic")
    )
    return (
        dataset_stats.unpivot(
            [fit, "replicate", "n_rows"], None, "statistic", "replicated"
        )
        .select(
            fit,
            "replicate",
            "statistic",
            "n_rows",
            observed.alias("observed"),
            "replicated",
        )
        .filter("replicate > 0")
    )
