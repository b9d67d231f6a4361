"""Tests that order statistics match NumPy, whether a group is processed by one task or split across many."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit

from coppice.operators import ranks

PARAMETRIZE_BOUNDS = pytest.mark.parametrize(
    "bound", [5000, None], ids=["one task per group", "split groups"]
)


@pytest.fixture(scope="module")
def sample():
    """Generate a large group with 50% tied values, a null-key group, a constant group, and one- and two-row groups."""
    rng = np.random.default_rng(3)
    groups = {
        "large": np.r_[np.zeros(1500), rng.normal(size=1500).round(2)],
        None: rng.exponential(size=70),
        "constant": np.full(30, 2.5),
        "single": [4.0],
        "pair": [1.0, -1.0],
    }
    pdf = pd.DataFrame(
        [(key, x) for key, values in groups.items() for x in values],
        columns=["key", "x"],
    )
    return pdf.sample(frac=1, random_state=1).reset_index(names="id")


@pytest.fixture(scope="module")
def rows(spark, sample):
    return spark.createDataFrame(pa.Table.from_pandas(sample))


def get_sorted_group_values(sample, key):
    return np.sort(sample.x[sample.key.isna() if key is None else sample.key == key])


@pytest.mark.parametrize("bound", [5000, None, "tallied"])
def test_quantiles(rows, sample, bound):
    probs = {"low": 0.0, "tail": 0.025, "middle": 0.5, "upper": 0.83, "high": 1.0}
    if bound == "tallied":
        ranked_df = ranks.cumulative_value_counts(rows, ["key"], "x")
    else:
        ranked_df = ranks.with_position(rows, ["key"], ["x", "id"], bound)
    actual = ranks.quantiles(ranked_df, ["key"], "x", probs).collect()
    assert len(actual) == 5
    for key, *quantiles in actual:
        assert quantiles == pytest.approx(
            np.quantile(get_sorted_group_values(sample, key), list(probs.values()))
        )


def test_global_positions_without_group_keys(rows, sample):
    actual = (
        ranks.with_position(rows, [], ["x", "id"])
        .select("position", "id", "group_size")
        .collect()
    )
    assert sorted(actual) == [
        (n, row_id, len(sample))
        for n, row_id in enumerate(sample.sort_values(["x", "id"]).id, 1)
    ]


@PARAMETRIZE_BOUNDS
def test_mean_ranks(rows, sample, bound):
    actual = (
        ranks.with_mean_rank(rows, ["key"], "x", ["id"], bound)
        .select("id", "rank")
        .collect()
    )
    assert dict(actual) == dict(
        zip(sample.id, sample.groupby("key", dropna=False).x.rank())
    )


@PARAMETRIZE_BOUNDS
def test_shortest_intervals(rows, sample, bound):
    ranked_df = ranks.with_position(rows, ["key"], ["x", "id"], bound)
    actual = ranks.shortest_interval(
        ranked_df, ["key"], "x", largest_group=bound
    ).collect()
    assert len(actual) == 5
    for key, *interval in actual:
        x = get_sorted_group_values(sample, key)
        span = min(round(len(x) * 95 / 100), len(x) - 1)
        widths = x[span:] - x[: len(x) - span]
        start = np.argmax(widths <= widths.min() + 1e-9)
        assert interval == pytest.approx([np.median(x), x[start], x[start + span]])


def test_running_totals_include_filtered_out_rows_across_partitions(
    spark, rows, sample
):
    """The filter is selective, so some partitions have no matches but must still contribute to later totals."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b")
    try:
        totals_df = ranks.running_totals(
            rows, ["key"], "x", [lit(1), col("id")], expr("id % 1000 = 0 OR id > 3065")
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.minPartitionSize")
    actual = totals_df.collect()
    expected = sample.query("id % 1000 == 0 or id > 3065").drop_duplicates(["key", "x"])
    assert sorted(row.x for row in actual) == sorted(expected.x)
    for key, x, running_totals, group_totals in actual:
        group = sample[sample.key.isna() if key is None else sample.key == key]
        assert running_totals == [(group.x <= x).sum(), group.id[group.x <= x].sum()]
        assert group_totals == [len(group), group.id.sum()]
