"""Exact order statistics within groups of any size.

A window, like Spark's exact ``percentile``, needs a whole group in one task. This is fastest when
the caller has an upper bound on the group size and passes it as ``largest_group``. Otherwise the rows
are range-partitioned so that a large group spans multiple tasks, and only per-partition row counts
are exchanged to convert local positions to global ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    isnotnull,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from coppice.operators.keys import join_group_aggregates_null_safe
from coppice.session import create_literal_table, materialise

MAX_SINGLE_TASK_ROWS = 500_000

# Treat widths within this tolerance as equal so that floating-point error does not decide which interval is chosen.
WIDTH_TOLERANCE = 1e-9


def fits_in_one_task(largest_group: int | None) -> bool:
    return largest_group is not None and largest_group <= MAX_SINGLE_TASK_ROWS


def _with_slice_offsets(
    partitioned: DataFrame, keys: Sequence[str], size: Column, *extra_aggs: Column
) -> DataFrame:
    """Add ``group_size`` and ``_offset``, the group's total size in all preceding partitions.

    Offsets are computed from just one row per group and partition. ``partitioned`` is read twice and must be
    checkpointed; otherwise recomputation after executor loss could assign a row to a different partition.
    """
    partition_stats = partitioned.groupBy(*keys, "_slice").agg(
        size.alias("_size"), *extra_aggs
    )
    if not keys:
        # Without grouping keys there is only one count per partition, so accumulate them on the driver.
        stats_rows = sorted(partition_stats.collect())
        *starts, total = accumulate((row["_size"] for row in stats_rows), initial=0)
        schema = ", ".join(
            f"{name} bigint"
            for name in (*partition_stats.columns, "_offset", "group_size")
        )
        offsets = create_literal_table(
            partitioned.sparkSession,
            [(*row, n, total) for row, n in zip(stats_rows, starts)],
            schema,
        )
        return partitioned.join(offsets, "_slice")
    group_window = Window.partitionBy(*keys)
    offset = F.sum("_size").over(group_window.orderBy("_slice")) - col("_size")
    offsets = partition_stats.withColumns(
        {"_offset": offset, "group_size": F.sum("_size").over(group_window)}
    )
    return join_group_aggregates_null_safe(partitioned, offsets, [*keys, "_slice"])


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``position`` and ``group_size``, numbering each group's rows in partition order."""
    local_ids = {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
    partitioned = materialise(
        df.sortWithinPartitions(*keys, *order_by).withColumns(local_ids)
    )
    with_offsets = _with_slice_offsets(
        partitioned, keys, count("*"), F.min("_row").alias("_first")
    )
    return with_offsets.select(
        *df.columns, F.expr("_offset + _row - _first + 1 AS position"), "group_size"
    )


def cumulative_value_counts(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct values with their cumulative count (``position``) and ``group_size``.

    This is sufficient for :func:`quantile` and sorts far fewer rows than :func:`with_position` when values repeat.
    """
    value_counts = (
        df.groupBy(*keys, value_col).count().repartitionByRange(*keys, value_col)
    )
    partitioned = materialise(value_counts.withColumn("_slice", spark_partition_id()))
    running_count = F.sum("count").over(
        Window.partitionBy(*keys, "_slice").orderBy(value_col)
    )
    with_offsets = _with_slice_offsets(partitioned, keys, F.sum("count"))
    return with_offsets.select(
        *keys,
        value_col,
        (col("_offset") + running_count).alias("position"),
        "group_size",
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    amounts: Sequence[Column],
    is_threshold: Column,
) -> DataFrame:
    """Return each amount's running total (``so_far``, including ties) and group total (``in_all``) at each threshold.

    Thresholds are the ``value_col`` values of rows matching ``is_threshold``. Rows are first binned by the next
    threshold in their partition, or by null if none follows. Only one row per bin is then checkpointed and
    accumulated, regardless of how many values lie between thresholds.
    """
    names = [f"_amount{i}" for i in range(len(amounts))]
    group_window = Window.partitionBy(*keys)
    partition_window = Window.partitionBy(*keys, "_slice")
    partitioned = df.repartitionByRange(*keys, value_col).withColumn(
        "_slice", spark_partition_id()
    )
    binned = partitioned.withColumn(
        "_next",
        F.min(when(is_threshold, col(value_col))).over(
            partition_window.orderBy(desc(value_col))
        ),
    )
    sums = (F.sum(amount).alias(name) for name, amount in zip(names, amounts))
    bins = materialise(
        binned.groupBy(*keys, "_slice", col("_next").alias(value_col)).agg(*sums)
    )

    partition_totals = bins.groupBy(*keys, "_slice").agg(
        *(F.sum(name).alias(name) for name in names)
    )
    offsets = partition_totals.select(
        *keys,
        "_slice",
        array(
            *(
                F.sum(name).over(group_window.orderBy("_slice")) - col(name)
                for name in names
            )
        ).alias("_earlier"),
        array(*(F.sum(name).over(group_window) for name in names)).alias("in_all"),
    )
    running_window = partition_window.orderBy(asc_nulls_last(value_col)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_totals = bins.withColumns(
        {name: F.sum(name).over(running_window) for name in names}
    ).filter(isnotnull(value_col))
    cumulative = array(
        *(col("_earlier")[i] + col(name) for i, name in enumerate(names))
    ).alias("so_far")
    return join_group_aggregates_null_safe(
        local_totals, offsets, [*keys, "_slice"]
    ).select(*keys, value_col, cumulative, "in_all")


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    largest_group: int | None = None,
) -> DataFrame:
    """Add ``group_size`` and each row's 1-based ``position`` in its group, sorted ascending by ``order_by``.

    End ``order_by`` with tie-breaker columns so that a heavily skewed value can be split across partitions.
    """
    if not fits_in_one_task(largest_group):
        return number_rows(df.repartitionByRange(*keys, *order_by), keys, order_by)
    ordered_window = Window.partitionBy(*keys).orderBy(*order_by)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "position": row_number().over(ordered_window).cast("bigint"),
            "group_size": count("*").over(group_window),
        }
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    largest_group: int | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row. Without a bound on the group size, ``df`` is read twice."""
    if fits_in_one_task(largest_group):
        group_window = Window.partitionBy(*keys)
        return df.withColumns(
            {name: expr.over(group_window) for name, expr in aggregates.items()}
        )
    per_group = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return join_group_aggregates_null_safe(df, per_group, keys)


def with_mean_rank(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    id_cols: Sequence[str],
    largest_group: int | None = None,
) -> DataFrame:
    """Add ``group_size`` and the ``rank`` of ``value_col`` within its group, using the mean rank for ties."""
    if not fits_in_one_task(largest_group):
        ordered = with_position(df, keys, [value_col, *id_cols])
        return with_group_aggregates(
            ordered, [*keys, value_col], {"rank": avg("position")}
        ).drop("position")
    ordered_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank = (F.rank().over(ordered_window) + count("*").over(ordered_window)) / 2
    return df.withColumns({"rank": rank, "group_size": count("*").over(group_window)})


def order_statistic(
    value_col: str, probability: float, rounding: str = "floor"
) -> Column:
    """Build an aggregate for the nearest value at or below (``floor``) or at or above (``ceil``) a quantile.

    Requires the ``position`` and ``group_size`` columns.
    """
    return F.expr(
        f"min(if(position > {rounding}((group_size - 1) * {probability}D), `{value_col}`, NULL))"
    )


def quantile(
    value_col: str, probability: float, window: WindowSpec | None = None
) -> Column:
    """Build an aggregate for the linearly interpolated value at position ``1 + (n - 1) p``.

    Requires the ``position`` and ``group_size`` columns. Pass a ``window`` covering whole groups to get
    the group's quantile on every row instead.
    """
    aggregates = *(
        order_statistic(value_col, probability, rounding)
        for rounding in ("floor", "ceil")
    ), F.max("group_size")
    lower, upper, size = (expr.over(window) if window else expr for expr in aggregates)
    fraction = (size - 1) * float(probability) % 1
    return when(upper == lower, lower).otherwise(lower + fraction * (upper - lower))


def quantiles(
    ordered: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return the named quantiles of each group. Rows must already be numbered in ``value_col`` order."""
    return ordered.groupBy(*keys).agg(
        *(quantile(value_col, p).alias(name) for name, p in probabilities.items())
    )


def shortest_interval(
    ordered: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percent: int = 95,
    largest_group: int | None = None,
) -> DataFrame:
    """Return the median and the narrowest interval covering ``percent`` of each group of numbered rows.

    Endpoints can only lie in the two tails, so all rows except the tail and median rows are dropped
    first. Candidate i pairs position i with position i + span; candidate 0 holds the median.
    """
    spans = ordered.withColumn(
        "_span",
        F.expr(f"least(bigint(rint(group_size * {percent} / 100)), group_size - 1)"),
    )
    endpoints = spans.selectExpr(
        *keys,
        f"`{value_col}` AS _value",
        """stack(4, if(position + _span <= group_size, position, NULL),
                    if(position > _span, position - _span, NULL),
                    if(position = (group_size + 1) div 2, 0L, NULL),
                    if(position = group_size div 2 + 1, 0L, NULL)) AS _candidate""",
    )
    per_candidate = endpoints.filter("_candidate IS NOT NULL").groupBy(
        *keys, "_candidate"
    )
    candidates = per_candidate.agg(
        F.min("_value").alias("_low"), F.max("_value").alias("_high")
    )
    widths = candidates.withColumn(
        "_width", F.expr("if(_candidate > 0, _high - _low, NULL)")
    )
    with_min_width = with_group_aggregates(
        widths, keys, {"_least": F.min("_width")}, largest_group
    )
    # Both endpoints are non-decreasing in i, so taking the minimum of each selects the first tied candidate.
    is_shortest = f"_width <= _least + {WIDTH_TOLERANCE}"
    return with_min_width.groupBy(*keys).agg(
        F.expr("max(if(_candidate = 0, (_low + _high) / 2, NULL)) AS median"),
        F.expr(f"min(if({is_shortest}, _low, NULL)) AS hpd_lower"),
        F.expr(f"min(if({is_shortest}, _high, NULL)) AS hpd_upper"),
    )
