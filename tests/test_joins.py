"""Tests for the full join (against hand-computed rows and nested loops), shares, selectors and sorted distributions."""

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from coppice.functions.aggregates import share_of_total
from coppice.operators.joins import full_join
from coppice.operators.predictive import compare_distributions
from coppice.session import create_literal_table


@pytest.mark.parametrize("hot_rows", [4, 1_000_000])
def test_full_join_with_hot_null_key(spark, hot_rows):
    left = [(None, 1, n) for n in range(12)] + [
        (1, 1, 20),
        (1, None, 21),
        (2, 1, 22),
        *[(5, 5, 23)] * 9,
    ]
    right = [
        (1, None, "a"),
        (1, None, "b"),
        (None, 1, "c"),
        (1, 3, "d"),
        (None, None, "e"),
        *[(6, 6, "f")] * 9,
    ]
    left_df = create_literal_table(spark, left, "site int, wave int, n int")
    joined = full_join(
        left_df,
        create_literal_table(spark, right, "WAVE int, site int, tag string"),
        hot_rows=hot_rows,
    )
    assert joined.columns == ["site", "wave", "n", "tag"]
    assert Counter(joined.collect()) == Counter(
        [(None, 1, n, tag) for n in range(12) for tag in "ab"]
        + [
            (1, None, 21, "c"),
            (1, 1, 20, None),
            (2, 1, 22, None),
            (3, 1, None, "d"),
            (None, None, None, "e"),
        ]
        + [(5, 5, 23, None), (6, 6, None, "f")] * 9
    )


def test_hot_keys_on_both_sides_are_distributed_without_losing_rows(spark):
    session = spark.newSession()
    rng = np.random.default_rng(1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keys = [
        [None if n % 3 == 0 else int(rng.zipf(1.5) % 90) for n in range(size)]
        for size in (900, 120)
    ]
    left, right = ([(key, n % 50) for n, key in enumerate(side)] for side in keys)
    dfs = create_literal_table(session, left, "key int, a int"), create_literal_table(
        session, right, "key int, b int"
    )
    actual = (
        full_join(*dfs, ["key"], hot_rows=100)
        .selectExpr("*", "spark_partition_id()")
        .collect()
    )
    expected = [
        (key, a, b) for key, a in left for right_key, b in right if key == right_key
    ]
    expected += [(key, a, None) for key, a in left if key not in keys[1]]
    expected += [(key, None, b) for key, b in right if key not in keys[0]]
    assert Counter(row[:3] for row in actual) == Counter(expected)
    partition_counts = Counter(row[3] for row in actual if row.key is None)
    assert max(partition_counts.values()) < 0.3 * partition_counts.total()


def test_full_join_handles_empty_input_and_rejects_shared_non_key_columns(spark):
    df = create_literal_table(spark, [(None, 1)], "key int, a int")
    assert full_join(df, df.select("key").limit(0)).collect() == [(None, 1)]
    with pytest.raises(ValueError, match="must be all the shared columns"):
        full_join(df, df, ["key"])


def test_shares_are_null_when_total_is_unknown_or_zero(spark):
    rows = [(1, 1.0), (1, 3.0), (2, 1.0), (2, None), (3, 2.0), (3, -2.0), (None, 5.0)]
    covers = create_literal_table(spark, rows, "visit int, cover double")
    expected = [0.25, 0.75, None, None, None, None, 1.0]
    shares = covers.withColumn("share", share_of_total("cover", ["visit"]))
    assert set(shares.collect()) == {
        (*row, share) for row, share in zip(rows, expected)
    }
