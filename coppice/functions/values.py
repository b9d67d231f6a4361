"""Column expressions for cleaning and encoding individual field values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    lit,
    rint,
    sequence,
    when,
)

from coppice import protocol

TRACE_BELOW, TRACE_COVER = 5.0, 1.0


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value = as_column(value)
    return when(F.abs(value) < float("inf"), value)


def code_to_tenths(code: Column | str) -> Column:
    """Convert a taxon code to integer tenths, rounding half to even, as a cheap join key for field records."""
    return rint(finite(code) * 10).try_cast("bigint")


def tenths_to_code(tenths: Column | str) -> Column:
    return (as_column(tenths).try_cast("decimal(12,0)") / 10).cast("decimal(12,1)")


def taxon_code(code: Column | str) -> Column:
    """Normalise a taxon code to one decimal place; non-finite or out-of-range codes become null."""
    return tenths_to_code(code_to_tenths(code))


def clean_total_cover(cover: Column) -> Column:
    """Set legacy-sheet cover totals that are below 1 or non-finite to trace cover, as they only indicate presence."""
    return greatest(finite(cover), lit(TRACE_COVER))


def trace_cover(cover: Column | str) -> Column:
    """Set any cover below 5% to 1%, because the survey waves recorded low cover values differently."""
    cover = as_column(cover)
    return when(cover < TRACE_BELOW, TRACE_COVER).otherwise(cover)


def cover_to_proportion(percent: Column | str) -> Column:
    """Convert percent cover to a proportion, capped at 1 because layered vegetation can exceed 100%."""
    percent = as_column(percent)
    return when(percent > 100, 1.0).otherwise(percent / 100)


def diameter_class(dbh: Column | str) -> Column:
    """Bin a stem diameter into its 1-based, left-closed class; out-of-range diameters become null."""
    dbh = as_column(dbh)
    in_range = (dbh >= 0) & (
        dbh < protocol.DIAMETER_CLASS_CM * protocol.DIAMETER_CLASSES
    )
    return when(in_range, (floor(dbh / protocol.DIAMETER_CLASS_CM) + 1).cast("int"))


def dbh_class_to_radius(dbh_class: Column | str) -> Column:
    """Return the stem radius in cm at the midpoint of a diameter class."""
    return (as_column(dbh_class) - 0.5) * (protocol.DIAMETER_CLASS_CM / 2)


def look_up(
    key: Column | str, mapping: Mapping, default: Column | None = None
) -> Column:
    """Look up ``key`` in a small mapping of literals or columns, falling back to ``default`` or null."""
    key = as_column(key)
    case_expr = when(lit(False), None)
    for label, value in mapping.items():
        case_expr = case_expr.when(key == label, value)
    return case_expr.otherwise(default)


def recode(label: Column | str, replacements: Mapping[str, str]) -> Column:
    """Replace the labels listed in ``replacements`` and leave all others unchanged."""
    return look_up(label, replacements, as_column(label))


def level_rank(label: Column | str, levels: Sequence[str]) -> Column:
    """Return the 1-based position of a label in ``levels``, or null if it is not listed."""
    return look_up(label, {level: rank for rank, level in enumerate(levels, 1)})


def grid_point(
    low: Column | str, high: Column | str, index: Column | str, n_points: int
) -> Column:
    """Return the value at 1-based ``index`` in an evenly spaced grid of ``n_points`` with exact endpoints."""
    low = as_column(low)
    high = as_column(high)
    index = as_column(index)
    return when(index == n_points, high).otherwise(
        low + (high - low) * (index - 1) / (n_points - 1)
    )


def explode_sequence(n: int) -> Column:
    """Explode each row into one row per integer from 1 to ``n``."""
    return explode(sequence(lit(1), lit(n)))
