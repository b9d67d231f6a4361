"""Key uniqueness checks, unions and skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, struct

BROADCAST_ROWS = 1_000_000


class GrainError(ValueError):
    """Raised when a table has more than one row for a key."""


def require_unique(df: DataFrame, keys: Sequence[str], table_name: str) -> None:
    """Raise :class:`GrainError` if ``df`` contains duplicate keys."""
    duplicate = df.groupBy(*keys).count().filter("count > 1").first()
    if duplicate:
        *key_values, count = duplicate
        raise GrainError(
            f"{table_name} has {count} rows for {dict(zip(keys, key_values))}"
        )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_group_aggregates(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group aggregates back to ``df``, letting adaptive query execution split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle. An aggregate is
    already partitioned by its keys and would be joined in place, so a rebalance hint forces a new shuffle.
    """
    return df.join(aggregates.hint("rebalance"), list(keys), how)


def join_group_aggregates_null_safe(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply :func:`join_group_aggregates` with null-safe key comparison."""
    join_key = struct(*keys)
    keyed = aggregates.withColumn("_group", join_key).drop(*keys)
    return join_group_aggregates(
        df.withColumn("_group", join_key), keyed, ["_group"]
    ).drop("_group")


def broadcast_if_small(df: DataFrame, row_count_bound: int) -> DataFrame:
    """Broadcast ``df`` if a measured upper bound on its row count is at most ``BROADCAST_ROWS``.

    Intended for narrow tables with a few numeric columns.
    """
    return broadcast(df) if row_count_bound <= BROADCAST_ROWS else df
