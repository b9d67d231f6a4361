"""Operators that build the analysis cohorts. Each preserves its input columns, so they chain without self-joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count_distinct, count_if, when

from coppice import protocol
from coppice.functions.columns import columns_named
from coppice.functions.dates import scale_day_of_year
from coppice.functions.values import cover_to_proportion, level_rank, look_up, recode
from coppice.operators.keys import join_group_aggregates
from coppice.protocol import PLOT
from coppice.session import create_literal_table


def with_scaled_day(df: DataFrame) -> DataFrame:
    return df.withColumn("yday", scale_day_of_year("day_of_year"))


def with_labels(visits: DataFrame) -> DataFrame:
    """Add the wave's year and a plot id that is unique across sites."""
    wave_labels = {wave: str(year) for wave, year in protocol.WAVE_YEARS.items()}
    return visits.withColumns(
        {"wave_label": look_up("wave", wave_labels), "plot_id": concat_ws("_", *PLOT)}
    )


def with_cover_shares(visits: DataFrame) -> DataFrame:
    """Add a proportion column such as ``prop_forb`` for each column ending in ``_cover`` (case-insensitive)."""
    cover_cols = columns_named(visits, ending="_cover")
    return visits.withColumns(
        {
            f"prop_{name.rpartition('_')[0]}": cover_to_proportion(name)
            for name in cover_cols
        }
    )


def with_deer_risk(
    df: DataFrame,
    site_register: DataFrame,
    how: str = "inner",
    levels: Sequence[str] = protocol.DEER_LEVELS,
    aliases: Mapping[str, str] = protocol.DEER_ALIASES,
) -> DataFrame:
    """Add the site's deer browsing risk level and rank. By default, sites without a valid rating are dropped."""
    ratings = site_register.select("site_no", recode("deer", aliases).alias("deer"))
    valid_ratings = ratings.filter(col("deer").isin(*levels)).withColumn(
        "deer_rank", level_rank("deer", levels)
    )
    return df.join(valid_ratings, "site_no", how)


def filter_host_sites(df: DataFrame, host_plots: DataFrame) -> DataFrame:
    """Filter to sites where the host species is present, since the disease can have no effect elsewhere."""
    return join_group_aggregates(
        df, host_plots.select("site_no").distinct(), ["site_no"]
    )


def classify_exposure(visits: DataFrame, host_plots: DataFrame) -> DataFrame:
    """Add each visit's ``exposure`` level and ``ash`` flag. An unknown disease status is treated as healthy.

    A diseased plot counts as having ash even if no ash stem was measured in it.
    """
    no_host, healthy, diseased = protocol.EXPOSURES
    exposure = (
        when(col("dieback") == protocol.DISEASED, diseased)
        .when(col("ash_present"), healthy)
        .otherwise(no_host)
    )
    classified = visits.join(host_plots, PLOT, "left").withColumns(
        {"exposure": exposure, "ash": exposure != no_host}
    )
    return classified.drop("ash_present")


def with_exposure(visits: DataFrame, host_plots: DataFrame) -> DataFrame:
    """Filter to visits with a known disease status at host sites, and classify them by exposure."""
    return filter_host_sites(
        classify_exposure(visits.filter("dieback IS NOT NULL"), host_plots), host_plots
    )


def risk_by_exposure(visits: DataFrame) -> DataFrame:
    """Count the new wave's plots by deer risk and exposure, including risk levels with no plots."""
    exposure_cols = dict(zip(("no_ash", "not_present", "present"), protocol.EXPOSURES))
    per_level = visits.filter(col("wave") == protocol.NEW_WAVE).groupBy("deer")
    counts = per_level.agg(
        *(
            count_if(col("exposure") == level).alias(name)
            for name, level in exposure_cols.items()
        ),
        count_distinct("site_no").alias("n_sites"),
    )
    ranks = [(level, rank) for rank, level in enumerate(protocol.DEER_LEVELS, 1)]
    levels = create_literal_table(
        visits.sparkSession, ranks, "deer string, deer_rank int"
    )
    return levels.join(counts, "deer", "left").fillna(0).orderBy("deer_rank")
