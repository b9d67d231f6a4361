"""Parsing of manually entered dates and scaling of the survey day for modelling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, date_format, expr, lit

from coppice import protocol
from coppice.functions.values import as_column

MONTHS = "january february march april may june july august september october november december".split()

# Two-digit years at or above this value are parsed as 19xx.
CENTURY_PIVOT = 69

_MONTH_NAMES = "|".join(MONTHS + [name[:3] for name in MONTHS])
_SEPARATOR = "[-/. ]"
_DAY_FIRST_PATTERN = rf"(?i)\A *(\d\d?{_SEPARATOR}(?:\d\d?|{_MONTH_NAMES}){_SEPARATOR}(?:\d\d|\d\d\d\d)) *\z"


def parse_day_first(text: str) -> Column:
    """Parse a column of dates such as ``5-Jul-21``, ``08/09/71`` or ``24 June 2021``; invalid values become null.

    The regex runs only once: the three date parts are bound to a lambda variable, which the optimiser cannot inline.
    """
    parts = (
        f"split(regexp_extract(`{text}`, r'{_DAY_FIRST_PATTERN}', 1), '{_SEPARATOR}')"
    )
    day, month, year = (f"part[{i}]" for i in range(3))
    month_from_name = f"find_in_set(lower(left({month}, 3)), '{','.join(name[:3] for name in MONTHS)}')"
    full_year = f"nullif(right(if({year} >= '{CENTURY_PIVOT}', '19', '20') || {year}, 4), '0000')"
    month_number = f"if(length({month}) > 2, string({month_from_name}), {month})"
    date = f"try_cast({full_year} || '-' || {month_number} || '-' || {day} AS date)"
    return expr(
        f"transform(array({parts}), part -> if(size(part) = 3, {date}, NULL))[0]"
    )


def scale_day_of_year(day_of_year: Column | str) -> Column:
    """Centre and scale the survey day to months from mid-July."""
    return (as_column(day_of_year) - protocol.DAY_CENTRE) / protocol.DAY_SCALE


def day_label(yday: Column | str) -> Column:
    """Format a scaled survey day as the nearest date in a non-leap year, e.g. ``01-May``."""
    day = F.round(as_column(yday) * protocol.DAY_SCALE + protocol.DAY_CENTRE).cast(
        "int"
    )
    return date_format(date_add(lit("2000-12-31").cast("date"), day), "dd-MMM")
