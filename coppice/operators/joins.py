"""A null-safe full outer join that salts hot keys to handle skew.

Spark can neither broadcast a side of a full join nor split its skewed keys. Candidate hot keys are therefore found by
sampling and counted exactly, and each gets a 2D grid of salt buckets (the ``lane`` column). A left row is replicated
across one grid row and a right row across one grid column, so that each pair matches exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from coppice.operators.keys import broadcast_if_small
from coppice.session import materialise

HOT_ROWS = 1_000_000
# Expected sample count for a key with HOT_ROWS rows. Keys with at least half this many are counted exactly.
SAMPLED_ROWS = 100


def full_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str] = (),
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """Full outer join two DataFrames on ``keys``, which defaults to all shared column names.

    Key comparison is null-safe. The result has the coalesced keys, then each side's non-key columns, whose names
    must not overlap. Duplicate rows are preserved. ``hot_rows`` is the approximate maximum rows per key in one task,
    and never changes the result. Both inputs are read up to three times, so persist any that is expensive to compute.
    """
    shared_cols = [
        name for name in left.columns if name.lower() in map(str.lower, right.columns)
    ]
    keys = list(keys or shared_cols)
    if not keys or {name.lower() for name in shared_cols} != {
        key.lower() for key in keys
    }:
        raise ValueError(
            f"the keys {keys} must be all the shared columns, {shared_cols}, and at least one"
        )

    def non_key_cols(df: DataFrame) -> list[str]:
        return [name for name in df.columns if name.lower() not in map(str.lower, keys)]

    def pack_structs(df: DataFrame) -> DataFrame:
        key = struct(*(df[f"`{name}`"].alias(name) for name in keys))
        return df.select(
            key.alias("key"),
            struct(*(df[f"`{name}`"] for name in non_key_cols(df))).alias("row"),
        )

    sides = [pack_structs(left), pack_structs(right)]
    salt_counts = _hot_key_salt_counts(sides, hot_rows)
    salted_left, salted_right = (
        _with_salt(df, salt_counts, side_index) for side_index, df in enumerate(sides)
    )
    # If a key is on both sides, all its rows have a match, so drop replicas left unmatched in their salt bucket.
    joined = salted_left.join(salted_right, ["key", "lane"], "full")
    filtered = joined.filter(
        "side0 IS NOT NULL AND side1 IS NOT NULL OR NOT coalesce(side0.paired, side1.paired)"
    )
    fields = {
        "key": keys,
        "side0.row": non_key_cols(left),
        "side1.row": non_key_cols(right),
    }
    return filtered.select(
        *(
            F.col(col).getField(name).alias(name)
            for col, names in fields.items()
            for name in names
        )
    )


def _hot_key_salt_counts(sides: Sequence[DataFrame], hot_rows: int) -> DataFrame:
    """Return each hot key's salt count per side (``parts``) and whether it occurs on both sides (``paired``)."""
    all_keys = (
        sides[0]
        .selectExpr("key", "0 AS side")
        .union(sides[1].selectExpr("key", "1 AS side"))
    )
    fraction = min(SAMPLED_ROWS / hot_rows, 1.0)
    sample_counts = all_keys.sample(fraction, seed=0).groupBy("key").count()
    hot_keys = materialise(
        sample_counts.filter(F.col("count") >= hot_rows * fraction / 2).select("key")
    )
    n_hot = hot_keys.count()
    per_key = (
        all_keys.filter(lit(n_hot > 0))
        .join(broadcast_if_small(hot_keys, n_hot), "key", "left_semi")
        .groupBy("key")
    )
    row_counts = per_key.agg(expr("array(count_if(side = 0), count_if(side = 1)) AS n"))
    # Use more salts when the other side has more rows, so that the join output per bucket is also bounded.
    count_template = f"ceil(n[{{0}}] * least(greatest(n[1 - {{0}}], 1), sqrt({hot_rows})) / {hot_rows})"
    count_sql = ", ".join(
        f"greatest({count_template.format(side_index)}, 1)" for side_index in (0, 1)
    )
    salt_counts = materialise(
        row_counts.selectExpr(
            "key", f"array({count_sql}) AS parts", "array_min(n) > 0 AS paired"
        )
    )
    return broadcast_if_small(salt_counts, n_hot)


def _with_salt(df: DataFrame, salt_counts: DataFrame, side_index: int) -> DataFrame:
    """Salt each row and replicate it across the other side's salt values.

    The hash includes the partition ID so that duplicate rows are also spread across buckets.
    """
    salted = df.join(salt_counts, "key", "left").selectExpr(
        "key",
        f"struct(row, coalesce(paired, false) AS paired) AS side{side_index}",
        f"pmod(xxhash64(spark_partition_id(), row), coalesce(parts[{side_index}], 1)) AS own",
        f"coalesce(parts[{1 - side_index}], 1) AS crossed",
    )
    replicas = salted.selectExpr("*", "explode(sequence(0L, crossed - 1)) AS other")
    return replicas.selectExpr(
        "key",
        f"side{side_index}",
        f"array({'other, own' if side_index else 'own, other'}) AS lane",
    )
