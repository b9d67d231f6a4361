"""Aggregate expressions, each computed in a single pass with map-side partial aggregation."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    count,
    covar_pop,
    every,
    expr,
    lit,
    log,
    sqrt,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

from coppice.functions.values import as_column


def aggregate_or_null(
    agg_func: Callable[[Column], Column], value: Column | str
) -> Column:
    """Apply ``agg_func``, returning null instead of an incomplete result if any value is null."""
    value = as_column(value)
    return when(every(value.isNotNull()), agg_func(value))


def sum_where_or_zero(value: Column | str, condition: Column) -> Column:
    """Sum ``value`` over rows matching ``condition``; return 0 if none match or any matching value is null."""
    return coalesce(
        aggregate_or_null(F.sum, when(condition, as_column(value)).otherwise(0.0)),
        lit(0.0),
    )


def share_of_total(amount: Column | str, group_cols: Sequence[str]) -> Column:
    """Return each row's share of its group total, or null if any amount in the group is null or the total is 0.

    Uses a window function, so it is intended for groups of bounded size, such as the species of a visit.
    """
    amount = as_column(amount)
    window = Window.partitionBy(*group_cols)
    return when(
        every(amount.isNotNull()).over(window),
        try_divide(amount, F.sum(amount).over(window)),
    )


def shannon_entropy(amount: Column | str, frequency: Column | str) -> Column:
    """Return the Shannon entropy of positive amounts, each counted ``frequency`` times, or null if any is null.

    With S the total, -sum(p ln p) equals ln S - sum(a ln a) / S, which avoids a second pass.
    """
    amount = as_column(amount)
    frequency = as_column(frequency)
    total = F.sum(frequency * amount)
    entropy = log(total) - try_divide(F.sum(frequency * amount * log(amount)), total)
    has_nulls = bool_or((frequency > 0) & amount.isNull())
    return when(has_nulls, None).when(F.sum(frequency) == 1, 0.0).otherwise(entropy)


def standard_error(value: Column | str) -> Column:
    """Return the standard error of the mean, or null for a single value."""
    return try_divide(stddev_samp(value), sqrt(count(value)))


def correlation(x_col: str, y_col: str) -> Column:
    """Return the Pearson correlation, or null if either column is constant."""
    return try_divide(covar_pop(x_col, y_col), stddev_pop(x_col) * stddev_pop(y_col))


def null_cells(columns: Iterable[str]) -> Column:
    """Count the nulls across all rows of the given columns."""
    return expr(" + ".join(f"count_if(`{name}` IS NULL)" for name in columns))
