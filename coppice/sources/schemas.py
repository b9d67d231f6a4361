"""Schemas for all input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from coppice import protocol

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()


class SchemaError(ValueError):
    """Raised when an input is missing a declared column or a column has the wrong type."""


def _columns(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


FIELD_TABLES = {
    "flora_old": _columns(
        site=LONG, plot=LONG, amalgams=DOUBLE, cov=DOUBLE, yr_2=INT, bryo=TEXT
    ),
    "flora_new": _columns(
        site_no=LONG,
        plot_no=LONG,
        brc_names=TEXT,
        brc_number=DOUBLE,
        total_cover=DOUBLE,
    ),
    "stems_old": _columns(
        site=LONG,
        plot=LONG,
        yr=INT,
        dbhclass=INT,
        amalgams=DOUBLE,
        amalgam_names=TEXT,
        status=TEXT,
        count=INT,
    ),
    "stems_new": _columns(
        site_no=LONG,
        plot_no=LONG,
        quarter=INT,
        species=TEXT,
        dbh=DOUBLE,
        dead=TEXT,
        multi=TEXT,
        multi_id=TEXT,
    ),
    "descriptors_old": _columns(
        site=LONG,
        plot=LONG,
        year=INT,
        field_sheet=TEXT,
        code=INT,
        date1971=TEXT,
        date2003=TEXT,
        country=TEXT,
        easting=DOUBLE,
        northing=DOUBLE,
    ),
    "descriptors_new": _columns(
        site_no=LONG,
        plot_no=LONG,
        data_sheet=TEXT,
        code_group=TEXT,
        code_group_description=TEXT,
        code=INT,
        description=TEXT,
    ),
}

LOOKUPS = {
    "site_register": _columns(site_no=LONG, awi_region=TEXT, deer=TEXT),
    "taxa": _columns(
        brc_number=DOUBLE, amalg_brc_code=DOUBLE, amalg_brc_name=TEXT, growth_form=TEXT
    ),
    "tree_taxa": _columns(
        amalg_brc_code=DOUBLE,
        actual_amalg_brc_code=DOUBLE,
        amalgam_names=TEXT,
        dbh_tree_shrub=TEXT,
    ),
    "indicator_matrix": _columns(
        brc_name=TEXT,
        brc_number=DOUBLE,
        amalg_brc_name=TEXT,
        amalg_brc_code=DOUBLE,
        **{region.lower(): TEXT for region in protocol.INDICATOR_REGIONS},
    ),
}

SCHEMAS = {
    **FIELD_TABLES,
    **LOOKUPS,
    "climate_grid": _columns(
        variable=TEXT, clim_year=INT, season=INT, ix=INT, iy=INT, value=DOUBLE
    ),
    "model_draws": _columns(
        model_id=LONG,
        response=TEXT,
        family=TEXT,
        design=TEXT,
        parameter=TEXT,
        site_no=LONG,
        chain=INT,
        draw=INT,
        value=DOUBLE,
    ),
}


def require_schema(table_name: str, actual_schema: StructType) -> None:
    """Raise ``SchemaError`` unless ``actual_schema`` has all of the table's declared columns with matching types."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in SCHEMAS[table_name]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{table_name}: {'; '.join(mismatches)}")
