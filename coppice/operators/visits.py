"""Extract visit dates, disease status and tree regeneration from the descriptor sheets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    dayofyear,
    expr,
    isnull,
    lit,
    when,
    year,
)

from coppice import protocol
from coppice.functions.dates import parse_day_first
from coppice.functions.values import look_up
from coppice.operators.keys import join_group_aggregates, union_all
from coppice.protocol import PLOT, VISIT
from coppice.session import create_literal_table


def plot_descriptors(descriptors_new: DataFrame) -> DataFrame:
    """Filter the new sheets to rows with non-null site and plot keys."""
    return descriptors_new.filter("site_no IS NOT NULL AND plot_no IS NOT NULL")


def site_descriptors(descriptors_old: DataFrame) -> DataFrame:
    """Filter the old sheets to rows with a non-null site and standardise the key column names."""
    return descriptors_old.filter("site IS NOT NULL").withColumnsRenamed(
        {"site": "site_no", "plot": "plot_no"}
    )


def is_start_date() -> Column:
    return col("code_group_description") == protocol.START_DATE_TITLE


def mentions_disease(keyword: str = protocol.DISEASE_KEYWORD) -> Column:
    return coalesce(col("description").contains(keyword), lit(False))


def is_new_regeneration() -> Column:
    in_group = col("code_group") == protocol.NEW_REGENERATION_GROUP
    return in_group & (col("code") < protocol.NEW_REGENERATION_CODES_BELOW)


def is_old_regeneration() -> Column:
    return col("code").between(*protocol.OLD_REGENERATION_CODES)


def wave_of_year(year_col: str, waves: Sequence[int] = protocol.WAVES) -> Column:
    return look_up(year_col, {protocol.WAVE_YEARS[wave]: wave for wave in waves})


def _group_new_plots(descriptors_new: DataFrame) -> GroupedData:
    start_date = when(is_start_date(), parse_day_first("description"))
    return (
        plot_descriptors(descriptors_new)
        .withColumn("started", start_date)
        .groupBy(PLOT)
    )


def _start_date() -> Column:
    """Build an aggregate for a plot's earliest start date, or null if any start date fails to parse."""
    return when(~bool_or(is_start_date() & isnull("started")), F.min("started")).alias(
        "visit_date"
    )


def _disease_status(keyword: str = protocol.DISEASE_KEYWORD) -> Column:
    is_diseased = bool_or(mentions_disease(keyword))
    return (
        when(is_diseased, protocol.DISEASED)
        .otherwise(protocol.NOT_DISEASED)
        .alias("dieback")
    )


def new_visit_dates(descriptors_new: DataFrame) -> DataFrame:
    """Return each plot's start date in the new wave, excluding plots whose date is unknown."""
    per_plot = _group_new_plots(descriptors_new.filter(is_start_date()))
    return per_plot.agg(lit(protocol.NEW_WAVE).alias("wave"), _start_date()).filter(
        "visit_date IS NOT NULL"
    )


def old_visit_dates(
    descriptors_old: DataFrame,
    first_wave_dates: Mapping[int, date] = protocol.FIRST_WAVE_DATES,
) -> DataFrame:
    """Assign each site's earliest parseable date in each old wave to all of its plots."""
    descriptors = site_descriptors(descriptors_old)
    headers = descriptors.filter("date1971 != '' OR date2003 != ''").groupBy("site_no")
    site_dates = headers.agg(
        F.min(parse_day_first("date1971")).alias("first"),
        F.min(parse_day_first("date2003")).alias("second"),
    )
    plots = descriptors.filter("plot_no IS NOT NULL").select(PLOT).distinct()
    return (
        join_group_aggregates(plots, site_dates, ["site_no"], "left")
        .withColumn("first", look_up("site_no", first_wave_dates, col("first")))
        .selectExpr(*PLOT, "stack(2, 1, first, 2, second) AS (wave, visit_date)")
        .filter("visit_date IS NOT NULL")
    )


def visit_dates(descriptors_new: DataFrame, descriptors_old: DataFrame) -> DataFrame:
    """Return the date, year and day of year for every visit with a known date."""
    dates = new_visit_dates(descriptors_new).unionByName(
        old_visit_dates(descriptors_old)
    )
    return dates.withColumns(
        {"survey_year": year("visit_date"), "day_of_year": dayofyear("visit_date")}
    )


def disease_flags(
    descriptors_new: DataFrame, keyword: str = protocol.DISEASE_KEYWORD
) -> DataFrame:
    """Flag each plot as diseased if any of its descriptions contains ``keyword``."""
    return plot_descriptors(descriptors_new).groupBy(PLOT).agg(_disease_status(keyword))


def visit_metadata(
    descriptors_new: DataFrame,
    descriptors_old: DataFrame,
    manual_visits: Sequence[tuple] = protocol.HAND_ENTERED_VISITS,
) -> DataFrame:
    """Return the survey day and disease status per visit, scanning the long field notes only once.

    The status identifies plots that eventually became diseased, so it applies to all of their waves.
    A new-wave plot with no date in any wave keeps one row with a null wave. Manually entered visits
    only fill gaps. Each plot has few rows at this stage, so one window replaces two outer joins.
    """
    manual_schema = "site_no bigint, plot_no bigint, hand_wave int, hand_day int, hand_status string"
    new_visits = _group_new_plots(descriptors_new).agg(_start_date(), _disease_status())
    all_visits = union_all(
        [
            new_visits.selectExpr(
                "*", f"nvl2(visit_date, {protocol.NEW_WAVE}, NULL) AS wave"
            ),
            old_visit_dates(descriptors_old),
            create_literal_table(
                descriptors_new.sparkSession, manual_visits, manual_schema
            ),
        ]
    )
    plot_window = "OVER (PARTITION BY site_no, plot_no)"
    return (
        all_visits.selectExpr(
            "*",
            f"max(dieback) {plot_window} AS status",
            f"collect_list(wave) {plot_window} AS dated",
        )
        .filter(
            "nvl2(hand_wave, NOT array_contains(dated, hand_wave), wave IS NOT NULL OR size(dated) = 0)"
        )
        .selectExpr(
            *PLOT,
            "coalesce(hand_wave, wave) AS wave",
            "coalesce(hand_day, dayofyear(visit_date)) AS day_of_year",
            "coalesce(hand_status, status) AS dieback",
        )
    )


def regeneration_records(
    descriptors_new: DataFrame, descriptors_old: DataFrame
) -> DataFrame:
    """Return visits where young trees (``regen``) or young ash were recorded. Unrecorded flags are null."""
    is_young_ash = col("code") == protocol.YOUNG_ASH_CODE
    new_records = plot_descriptors(descriptors_new).select(
        *PLOT,
        lit(protocol.NEW_WAVE).alias("wave"),
        is_new_regeneration().alias("regen"),
        (is_young_ash & (col("data_sheet") == protocol.NEW_PLOT_SHEET)).alias(
            "ash_regen"
        ),
    )
    old_records = site_descriptors(descriptors_old).select(
        *PLOT,
        wave_of_year("year", protocol.OLD_WAVES).alias("wave"),
        is_old_regeneration().alias("regen"),
        (is_young_ash & (col("field_sheet") == protocol.OLD_PLOT_SHEET)).alias(
            "ash_regen"
        ),
    )
    flagged = new_records.unionByName(old_records).filter(
        "plot_no IS NOT NULL AND wave IS NOT NULL AND (regen OR ash_regen)"
    )
    return flagged.groupBy(VISIT).agg(
        *(
            expr(f"nullif(bool_or({flag}), false) AS {flag}")
            for flag in ("regen", "ash_regen")
        )
    )


def with_regeneration(
    visits: DataFrame, records: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the regeneration flags. Null flags default to false only for the surveyed visits in ``visits``."""
    joined = visits.withColumn("unticked", lit(False)).join(records, VISIT, how)
    flags = {flag: coalesce(flag, "unticked") for flag in ("regen", "ash_regen")}
    return joined.withColumns(flags).drop("unticked")
