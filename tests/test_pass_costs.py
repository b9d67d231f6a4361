"""Tests that the cost of a data pass is independent of how rows are split into batches and tasks."""

import numpy as np
import pyarrow as pa

from coppice.models import catalogue, integrals, passes
from coppice.models.panel import task_count
from coppice.operators.responses import RESPONSES


def test_partition_scan_batches_site_integration_by_region(monkeypatch):
    (part,) = catalogue.build_report_model(RESPONSES["awi_share"], catalogue.TIME).parts
    rng = np.random.default_rng(3)
    row_ids = np.arange(1200)
    visits = {
        "site_no": row_ids // 12,
        "piece": 0 * row_ids,
        "pieces": 0 * row_ids + 1,
        "plot_no": row_ids // 3,
        "wave": row_ids % 3 + 1,
    }
    visits |= {f"wave{wave}": 1.0 * (visits["wave"] == wave) for wave in (1, 2, 3)}
    visits |= {
        "awi_region": (row_ids // 12 % 4).astype(str),
        "yday": rng.normal(size=len(row_ids)),
    }
    table = pa.table(
        visits
        | {
            "awi_share": rng.binomial(20, 0.3, len(row_ids)),
            "awi_share_trials": 0 * row_ids + 20,
        }
    )
    original_integrate = integrals.integrate_sites
    site_counts = []

    def integrate_spy(sites, model_part, *args):
        if model_part is part:
            site_counts.append(len(sites.h))
        return original_integrate(sites, model_part, *args)

    def compute_partial_sums(batch_size: int) -> passes.PartialSums:
        trial = passes.Trial(part, np.full(part.size, 0.3))
        return passes.PartialSums.of(
            passes._scan_partition([trial], True, iter(table.to_batches(batch_size)))
        )

    single_batch_sums = compute_partial_sums(len(row_ids))
    monkeypatch.setattr(integrals, "integrate_sites", integrate_spy)
    multi_batch_sums = compute_partial_sums(100)
    assert (
        site_counts == [25] * 4 * len(integrals.REGION_EVAL_POINTS)
        and multi_batch_sums.keys() == single_batch_sums.keys()
    )
    for key, expected in single_batch_sums.items():
        np.testing.assert_allclose(
            multi_batch_sums[key], expected, rtol=1e-3, atol=1e-3
        )


def test_task_count_is_multiple_of_core_count_for_large_inputs():
    row_counts = 0, 500, 5_000_000, 13_000_000, 25_000_000
    assert [task_count(n_rows, parts=20, cores=12) for n_rows in row_counts] == [
        2,
        4,
        12,
        24,
        36,
    ]
