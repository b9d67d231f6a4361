"""Tests on small synthetic datasets with hand-calculated expected results."""

import math
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from coppice.plans import conditions, imported, summaries
from coppice.sources.schemas import SCHEMAS

TAXA = [(1.0, 1.0, "Forb", "f"), (2.0, 2.0, "Moss", "b"), (3.0, 3.0, "Grass", "g")]


@pytest.fixture
def study(spark, tmp_path):
    """Provide a factory that writes null-padded input rows and returns a job runner with projected, sorted output."""

    def write_inputs(**tables: list[tuple]):
        for name, schema in SCHEMAS.items():
            records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
            pq.write_table(
                pa.Table.from_pylist(records, to_arrow_schema(schema)),
                tmp_path / f"{name}.parquet",
            )

        def run(job, columns: str, predicate: str = "true") -> list[tuple]:
            return (
                job(spark, str(tmp_path))
                .where(predicate)
                .select(columns.split())
                .orderBy(columns.split())
                .collect()
            )

        return run

    return write_inputs


def header(
    site, wave1_date=None, wave2_date=None, country=None, at=(None, None)
) -> tuple:
    return site, None, None, None, None, wave1_date, wave2_date, country, *at


def started(site, plot, date_text) -> tuple:
    return site, plot, "Plot description", "S", "Survey start date", 1, date_text


def test_boundary_point_is_assigned_to_north_east_grid_cell(study):
    run = study(
        descriptors_old=[
            header(1, at=(20.0, 39.99)),
            header(2, at=(25.0, 5.0)),
            header(2, at=(-0.01, 10.0)),
        ],
        climate_grid=[("rainfall", 1960, 1, ix, 3, 100.0 * ix) for ix in (1, 2)]
        + [("rainfall", 1960, 2, 2, 3, 7.0)],
    )
    assert run(conditions.site_points, "site_no ix iy n_positions") == [
        (1, 2, 3, 1),
        (2, -1, 1, 2),
    ]
    assert run(conditions.climate_at_sites, "site_no measure clim_year value") == [
        (1, "winter_rainfall", 1960, 200),
        (2, "winter_rainfall", 1960, None),
    ]


def test_climate_windows_filter_on_inclusive_bounds(study):
    values_by_year = {1950: 900, 1951: 10, 1970: 20, 1971: 900, None: 33}
    values_by_year |= {1997: 900, 1998: 1, 2002: 2, 2003: 6, 2021: 8, 2022: 900}
    run = study(
        descriptors_old=[header(site, at=(0.0, 0.0)) for site in (1, 2)],
        descriptors_new=[
            started(1, 1, "1-May-03"),
            started(1, 2, "1-May-21"),
            started(2, 1, "1-May-23"),
        ],
        climate_grid=[
            ("tasmin", year, 1, 0, 0, float(value))
            for year, value in values_by_year.items()
        ]
        + [("tasmax", 1951, 3, 0, 0, 5.0), ("tasmax", 1952, 3, 0, 0, math.nan)],
    )
    assert run(
        conditions.climate_fixed_normals,
        "measure wave value n_layers",
        "site_no = 1 AND n_layers > 0",
    ) == [
        ("summer_tasmax", 1, None, 2),
        ("winter_tasmin", 1, 15, 2),
        ("winter_tasmin", 2, 33, 1),
    ]
    trailing_normals = run(
        conditions.climate_trailing_normals,
        "site_no survey_year value n_years",
        "n_years > 0",
    )
    assert trailing_normals == [(1, 2003, 1.5, 2), (2, 2023, 7, 2)]
    wide_rows = run(
        summaries.site_climate,
        "site_no winter_tasmin_1971 winter_tasmin_2001 winter_tasmin_2022",
    )
    assert wide_rows == [(1, 15, 33, 1.5), (2, 15, 33, 7)]


def test_date_overrides_take_precedence_and_unparseable_date_drops_visit(study):
    run = study(
        descriptors_old=[
            header(53, "1/1/71", "2/2/03"),
            header(53, "x", "1/2/03"),
            (53, 1),
            (68, 4, 2001),
            (5, 1),
        ],
        descriptors_new=[
            started(5, 1, "9-Jul-21"),
            started(5, 1, "1 March 2020"),
            started(5, 2, "9-Jul-21"),
            started(5, 2, ""),
        ],
    )
    assert run(
        conditions.visit_dates, "site_no plot_no wave visit_date day_of_year"
    ) == [
        (5, 1, 3, date(2020, 3, 1), 61),
        (53, 1, 1, date(1971, 9, 8), 251),
        (53, 1, 2, date(2003, 2, 1), 32),
        (68, 4, 1, date(1971, 8, 23), 235),
    ]


def test_missing_flag_defaults_to_false_only_for_surveyed_visits(study):
    run = study(
        taxa=TAXA,
        flora_new=[(1, 1, "", 1.0, 5.0), (1, 2, "", 1.0, 5.0), (1, 3, "", 2.0, 5.0)],
        descriptors_new=[
            (1, 1, "Other", "B", "", 16),
            (1, 2, "", "B", "", 100),
            (1, 3, "Plot description", "C", "", 16),
        ],
        descriptors_old=[
            (1, 1, 1971, "Plot descriptions", 34),
            (1, 1, 2001, "", 35),
            (1, 1, 2003, "", 16),
        ],
    )
    assert run(summaries.regeneration_flags, "plot_no wave regen ash_regen") == [
        (1, 1, True, None),
        (1, 3, True, False),
        (2, 3, False, False),
        (3, 3, None, True),
    ]


def test_country_takes_precedence_over_merged_region(study):
    countries = {1: "Wales", 2: "England", 3: "England", 4: "wales", 5: ""}
    run = study(
        descriptors_old=[header(site, country=name) for site, name in countries.items()]
        + [header(2, country="Wales")],
        site_register=[(1, "WalesandNW"), (2, "WalesandNW"), (3, "East"), (5, "East")],
    )
    regions = run(summaries.reporting_regions, "site_no region")
    assert regions == [(1, "Wales"), (2, "NorthWest"), (3, "SouthEast"), (4, None)]


def test_monotonic_deer_effect_scales_by_twice_cumulative_simplex(study):
    params = {
        "b_wave1": 1.0,
        "b_wave2": 2.0,
        "b_deer": 0.5,
        "simo_b_deer": 0.25,
        "b_wave2:deer": -1.0,
        "b_yday": 4.0,
    }
    run = study(
        descriptors_new=[started(1, 1, "3-Aug-21")],
        model_draws=[
            (1, "regen", "poisson", "deer", name, None, 1, 1, value)
            for name, value in params.items()
        ],
    )
    assert run(imported.cell_draws, "wave deer eta", "wave < 3") == [
        (1, "High", 4),
        (1, "Low", 3),
        (1, "Moderate", 3.25),
        (2, "High", 3),
        (2, "Low", 4),
        (2, "Moderate", 3.25),
    ]
    expected_contrasts = [
        ("Low", "High", 1),
        ("Low", "Moderate", 0.75),
        ("Moderate", "High", 0.25),
    ]
    assert (
        run(imported.pairwise_contrasts, "level_a level_b median", "stratum = '2|all'")
        == expected_contrasts
    )
    ratios = run(imported.ratio_contrasts, "median", "stratum = '2|all'")
    assert [ratio for (ratio,) in ratios] == pytest.approx(
        [math.exp(contrast) for contrast in (0.25, 0.75, 1)]
    )


def test_site_effect_includes_draws_with_null_site_id(study):
    draw_prefix = 1, "species_rich", "negbinomial", "time", "r_site[1]"
    run = study(
        taxa=TAXA,
        flora_new=[(7, 1, "", 1.0, 5.0), (8, 1, "", 1.0, 5.0)],
        descriptors_new=[started(7, 1, "19-Jul-21"), started(8, 1, "19-Jul-21")],
        model_draws=[
            (*draw_prefix, 7, 1, 1, math.log(2)),
            (*draw_prefix, None, 1, 2, math.log(6)),
        ],
    )
    assert run(imported.visit_residuals, "site_no observed expected") == [
        (7, 1, pytest.approx(4))
    ]
