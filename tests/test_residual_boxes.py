"""Tests for residual box plot statistics across site sizes."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from coppice.operators.residuals import boxes_by_site
from coppice.session import create_literal_table
from tests.traffic import measure_shuffle


@pytest.mark.parametrize("options", [{}, {"largest_site": 4000}, {"task_rows": 200}])
def test_box_plot_stats_are_exact_and_only_large_sites_are_reshuffled(spark, options):
    # Synthetic heavy-tailed residuals for 38 sites with 100 plots each and one site with 201.
    pdf = pd.DataFrame(
        {
            "site_no": np.minimum(np.arange(4001) // 100, 38),
            "plot_no": range(4001),
            "wave": 1,
        }
    )
    pdf = pdf.assign(
        fit="cover", residual=np.random.default_rng(5).standard_t(2, 4001).round(1)
    )
    residuals_df = spark.createDataFrame(pa.Table.from_pandas(pdf))
    regions_df = create_literal_table(
        spark, [(1, "North")], "site_no bigint, region string"
    )
    boxes, shuffle_metrics = measure_shuffle(
        spark,
        lambda: boxes_by_site(residuals_df, regions_df, "fit", **options).collect(),
    )

    assert sorted(box.site_no for box in boxes) == list(
        range(39)
    ) and shuffle_metrics.records < 1.5 * len(pdf)
    for box in boxes:
        values = pdf.residual[pdf.site_no == box.site_no]
        q1, median, q3 = values.quantile([0.25, 0.5, 0.75])
        inliers = values[
            values.between(q1 - 1.5 * (q3 - q1) - 1e-9, q3 + 1.5 * (q3 - q1) + 1e-9)
        ]
        expected = (
            len(values),
            q1,
            median,
            q3,
            inliers.min(),
            inliers.max(),
            len(values) - len(inliers),
        )
        assert tuple(box)[3:] == pytest.approx(expected)
