"""Seasonal climate per site, read from a long-format table of 1 km grid cells."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    struct,
    when,
)

from coppice import protocol
from coppice.functions.aggregates import aggregate_or_null
from coppice.functions.values import finite
from coppice.operators.keys import join_group_aggregates, broadcast_if_small
from coppice.operators.visits import site_descriptors
from coppice.protocol import SITE_WAVE
from coppice.session import materialise


class Measure(NamedTuple):
    """A seasonal climate variable, with the fixed centre and scale used to standardise it for modelling."""

    variable: str
    season: int
    centre: float
    scale: float


WINTER, SUMMER = 1, 3
MEASURES = {
    "winter_rainfall": Measure("rainfall", WINTER, 300, 100),
    "summer_rainfall": Measure("rainfall", SUMMER, 250, 100),
    "winter_tasmin": Measure("tasmin", WINTER, 1, 1),
    "summer_tasmax": Measure("tasmax", SUMMER, 19, 1),
}

POSITION_UNIT_M, CELL_M = 100, 1000

# Year range preceding each old wave. (None, None) selects the grid's precomputed 1981-2000 mean.
FIXED_PERIODS = {1: (1951, 1970), 2: (None, None)}
# The new wave spans several years, so each site gets its own lookback window, clipped to the published years.
TRAILING_YEARS = 20
TRAILING_RANGE = (1998, 2021)

CELL = ["ix", "iy"]


def site_points(descriptors_old: DataFrame) -> DataFrame:
    """Return each site's coordinates in metres and its grid cell, using the minimum position if it has several."""
    valid_sites = site_descriptors(descriptors_old).filter(
        col("easting").isNotNull()
        & finite("easting").isNotNull()
        & finite("northing").isNotNull()
    )
    per_site = (
        valid_sites.select("site_no", "easting", "northing")
        .distinct()
        .groupBy("site_no")
    )
    positions = per_site.agg(
        expr("min(struct(easting, northing)) AS at"), count("*").alias("n_positions")
    )
    return positions.selectExpr(
        "site_no",
        f"at.easting * {POSITION_UNIT_M} AS easting_m",
        f"at.northing * {POSITION_UNIT_M} AS northing_m",
        f"floor(easting_m / {CELL_M}) AS ix",
        f"floor(northing_m / {CELL_M}) AS iy",
        "n_positions",
    )


def filter_measure_layers(
    grid: DataFrame, measures: Mapping[str, Measure] = MEASURES
) -> DataFrame:
    """Filter the grid to ``measures``, using a simple predicate that allows pushdown and partition pruning."""
    predicate, name = lit(False), lit(None)
    for label, measure in measures.items():
        matches = (col("variable") == measure.variable) & (
            col("season") == measure.season
        )
        predicate = predicate | matches
        name = when(matches, label).otherwise(name)
    return grid.filter(predicate).select(
        *CELL, name.alias("measure"), "clim_year", finite("value").alias("value")
    )


def sample_grid(
    points: DataFrame, grid: DataFrame, measures: Mapping[str, Measure] = MEASURES
) -> DataFrame:
    """Return each site's value per measure and year, or null where its grid cell has no value."""
    points = materialise(points.select("site_no", *CELL))
    yearly = filter_measure_layers(grid, measures).filter("clim_year IS NOT NULL")
    cell_values = yearly.join(
        broadcast_if_small(points.select(CELL).distinct(), points.count()), CELL
    )
    layers = yearly.select("measure", "clim_year").distinct()
    site_layers = join_group_aggregates(
        points.withColumn("measure", _explode_measures(measures)), layers, ["measure"]
    )
    series = site_layers.join(cell_values, [*CELL, "measure", "clim_year"], "left")
    return series.select("site_no", "measure", "clim_year", "value")


def fixed_periods(
    points: DataFrame, periods: Mapping[int, tuple] = FIXED_PERIODS
) -> DataFrame:
    """Return one row per site and old wave, with the year range preceding that wave."""
    wave_periods = [
        struct(
            lit(wave).alias("wave"),
            _period_struct(lit(first_year), lit(last_year)).alias("period"),
        )
        for wave, (first_year, last_year) in periods.items()
    ]
    return points.select("*", inline(array(*wave_periods)))


def trailing_periods(
    points: DataFrame,
    new_dates: DataFrame,
    n_years: int = TRAILING_YEARS,
    year_range: tuple[int, int] = TRAILING_RANGE,
) -> DataFrame:
    """Return one row per site visited in the new wave, with the lookback window before its earliest visit."""
    first_visits = new_dates.groupBy("site_no").agg(
        F.year(F.min("visit_date")).alias("survey_year")
    )
    year = col("survey_year")
    period = _period_struct(
        greatest(year - n_years, lit(year_range[0])),
        least(year - 1, lit(year_range[1])),
    )
    return points.join(first_visits, "site_no").withColumns(
        {"wave": lit(protocol.NEW_WAVE), "period": period}
    )


def period_normals(
    periods: DataFrame, grid: DataFrame, measures: Mapping[str, Measure] = MEASURES
) -> DataFrame:
    """Add each ``measure``'s mean ``value`` and layer count ``n_layers`` for the row's grid cell and period.

    Years with no row are skipped, but a null value makes the mean null. Each cell and period is
    averaged once however many sites share it, in a single scan of the required year range.
    """
    periods = materialise(periods)
    keys = [*CELL, "period"]
    cell_periods = (
        periods.filter("period.first IS NULL OR period.first <= period.last")
        .select(keys)
        .distinct()
    )
    n_periods, start, end = periods.selectExpr(
        "count(*)", "min(period.first)", "max(period.last)"
    ).first()
    normals = (
        filter_measure_layers(
            grid.filter(col("clim_year").between(start, end) | isnull("clim_year")),
            measures,
        )
        .join(broadcast_if_small(cell_periods, n_periods), CELL)
        .filter(
            "clim_year BETWEEN period.first AND period.last OR (clim_year IS NULL AND period.first IS NULL)"
        )
        .groupBy(*keys, "measure")
        .agg(
            aggregate_or_null(avg, "value").alias("value"), count("*").alias("n_layers")
        )
    )
    per_measure = periods.withColumn("measure", _explode_measures(measures))
    return join_group_aggregates(
        per_measure, normals, [*keys, "measure"], "left"
    ).fillna({"n_layers": 0})


def pivot_normals(
    normals: DataFrame, measures: Mapping[str, Measure] = MEASURES
) -> DataFrame:
    """Pivot to one row per site, with a column such as ``winter_rainfall_1971`` per measure and wave."""
    pivot_exprs = [
        expr(
            f"max(if(wave = {wave} AND measure = '{name}', value, NULL)) AS {name}_{year}"
        )
        for wave, year in protocol.WAVE_YEARS.items()
        for name in measures
    ]
    return normals.groupBy("site_no", "easting_m", "northing_m").agg(*pivot_exprs)


def climate_covariates(
    site_climate: DataFrame, measures: Mapping[str, Measure] = MEASURES
) -> DataFrame:
    """Unpivot to one row per site and wave, centring and scaling each measure for modelling.

    The wide table may have several rows per site, such as one per plot. The job fails if their values conflict.
    """
    wave_structs = [
        f"struct({wave} AS wave, {', '.join(f'{name}_{year} AS {name}' for name in measures)})"
        for wave, year in protocol.WAVE_YEARS.items()
    ]
    scaled_exprs = [
        expr(f"""if(min({name}) < max({name}),
                   raise_error(concat('site ', site_no, ' has two values of {name} in wave ', wave)),
                   (min({name}) - {measure.centre}) / {measure.scale}) AS {name}""")
        for name, measure in measures.items()
    ]
    per_wave = site_climate.selectExpr(
        "site_no", f"inline(array({', '.join(wave_structs)}))"
    )
    return per_wave.groupBy(SITE_WAVE).agg(*scaled_exprs)


def layer_completeness(grid: DataFrame) -> DataFrame:
    """Profile each layer: cell count, null count, cells found only in other layers, and min, mean and max value."""
    total_cells = grid.select(CELL).distinct().count()
    return grid.groupBy("variable", "clim_year", "season").agg(
        count("*").alias("n_cells"),
        count_if(isnull("value")).alias("n_missing"),
        (total_cells - count("*")).alias("n_absent"),
        F.min("value").alias("min_value"),
        avg("value").alias("mean_value"),
        F.max("value").alias("max_value"),
    )


def _period_struct(first_year: Column, last_year: Column) -> Column:
    return struct(
        first_year.cast("int").alias("first"), last_year.cast("int").alias("last")
    )


def _explode_measures(measures: Mapping[str, Measure]) -> Column:
    return explode(lit(list(measures)))
