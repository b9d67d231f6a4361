"""Tests for field operators using hand-computed cases, and for field queries that have no SQL equivalent."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from coppice.operators import climate, flora, stems, visits
from coppice.operators.keys import GrainError, require_unique
from coppice.plans.summaries import plot_summary
from coppice.protocol import VISIT
from coppice.session import create_literal_table
from coppice.sources.schemas import FIELD_TABLES, LOOKUPS

TAXA = [
    (1.0, 1.0, "Forb", "f"),
    (1.1, 1.0, "Forb", "f"),
    (2.0, 2.0, "Fern", "fe"),
    (3.0, 3.0, "Grass", "g"),
]
TREES = [(1.0, 1.0, "Oak", "T"), (2.0, 2.0, "Hazel", "S")]


def test_diversity_from_old_and_new_records(rows_of):
    new_df = rows_of(
        "flora_new",
        *[
            (1, 1, "", 1.0, 20.0),
            (1, 1, "", 1.00001, 30.0),
            (1, 1, "", 1.1, 20.0),
            (1, 1, "", 3.0, 50.0),
        ],
        *[(1, 2, "", 1.0, None), (1, 2, "", 1.0, 20.0), (1, 2, "", 3.0, 10.0)],
    )
    old_df = rows_of(
        "flora_old",
        *[(1, 3, 1.0, 4.0, 1), (1, 3, 2.0, 5.0, 1), (1, 3, 2.0, 80.0, 1, "b")],
        *[
            (1, 3, 3.0, 10.0, 1),
            (1, 3, 3.0, 10.0, 1, ""),
            (1, 3, 3.0, 4.0, 1),
            (1, 3, 99.0, 50.0, 1),
        ],
    )
    taxa = rows_of("taxa", *TAXA)
    harmonised = flora.harmonise_flora(
        flora.new_records(new_df).unionByName(flora.old_records(old_df)), taxa
    )
    plots = flora.plot_diversity(harmonised, flora.growth_forms(taxa)).orderBy(
        "plot_no"
    )
    assert plots.select(
        "species_rich", "species_shannon", "forb_cover", "fern_cover", "grass_cover"
    ).collect() == [
        (2, pytest.approx(math.log(2)), 50, 0, 50),
        (2, None, 0, 0, 10),
        (3, pytest.approx(0.746033, abs=1e-6), 1, 5, 14),
    ]


def test_stand_structure_applies_old_survey_quarter_rules(rows_of):
    raw_stems = rows_of(
        "stems_new",
        *[
            (1, 1, 1, "Hazel", 2.0),
            (1, 1, 1, "Hazel", 2.0),
            (1, 1, 2, "Oak", 12.0),
            (1, 1, 1, "Oak", 50.0, "Yes"),
        ],
        *[
            (1, 1, 2, "Hazel", 30.0),
            (1, 1, 2, "Oak", 4.0),
            (1, 2, 1, "Oak", 195.0),
            (1, 2, 1, "Oak", 10.0),
        ],
    )
    stem_counts = stems.new_stems(
        raw_stems, stems.woody_taxa(rows_of("tree_taxa", *TREES))
    )
    assert stems.stand_structure(stem_counts).orderBy("plot_no").collect() == [
        (1, 1, 3, 3, pytest.approx(44.178647), pytest.approx(132.535940), 2),
        (1, 2, 3, 2, None, 0, 1),
    ]


def test_ambiguous_tree_shrub_code_raises_only_when_used(rows_of):
    woody_taxa = stems.woody_taxa(
        rows_of("tree_taxa", *TREES, (3.0, 2.0, "Filbert", "T"))
    )
    stems.require_one_kind(
        stems.new_stems(rows_of("stems_new", (1, 1, 1, "Oak", 9.0)), woody_taxa),
        woody_taxa,
    )
    with pytest.raises(GrainError, match="tree code 2.0 is listed as both"):
        stems.require_one_kind(
            stems.old_stems(
                rows_of("stems_old", (1, 1, 1, 2, 2.0, "Hazel", "Dead")), woody_taxa
            ),
            woody_taxa,
        )


def test_manual_visit_does_not_overwrite_recorded_visit(rows_of):
    dated = (71, 6, "", "", "Survey start date", 1, "5-Jul-21")
    undated = (71, 7, "", "", "Note", 1, "Chalara")
    new_df = rows_of("descriptors_new", dated, undated)
    actual = (
        visits.visit_metadata(new_df, rows_of("descriptors_old"))
        .orderBy("plot_no")
        .collect()
    )
    assert actual == [(71, 6, 3, 186, "Not present"), (71, 7, None, None, "Present")]


def test_climate_covariates_reject_conflicting_values(spark):
    fields = [
        f"{measure}_{year} double"
        for year in (1971, 2001, 2022)
        for measure in climate.MEASURES
    ]
    schema = f"site_no bigint, {', '.join(fields)}"
    row = (1, *[400.0, 250.0, 2.0, None] * 3)
    deduplicated = climate.climate_covariates(
        create_literal_table(spark, [row, row], schema)
    )
    assert sorted(deduplicated.collect()) == [
        (1, wave, 1.0, 0.0, 1.0, None) for wave in (1, 2, 3)
    ]
    with pytest.raises(PySparkException, match="two values of winter_rainfall"):
        climate.climate_covariates(
            create_literal_table(spark, [row, (1, 401.0, *row[2:])], schema)
        ).collect()


def test_duplicate_keys_are_reported(spark):
    with pytest.raises(GrainError, match="2 rows for {'site_no': None}"):
        require_unique(
            create_literal_table(spark, [(1,), (None,), (None,)], "site_no bigint"),
            ["site_no"],
            "sites",
        )


def test_duplicated_input_affects_only_stem_totals(spark, source, results, tmp_path):
    for name in (*FIELD_TABLES, *LOOKUPS):
        table = pq.read_table(f"{source}/{name}.parquet")
        copies = 1 if name in ("site_register", "tree_taxa") else 2
        pq.write_table(
            pa.concat_tables([table] * copies)[::-1], tmp_path / f"{name}.parquet"
        )
    summary = plot_summary(spark, str(tmp_path)).toArrow().to_pandas()
    summary[["stem_count", "sum_basal_area"]] /= 2
    expected, actual = (
        table.set_index(VISIT).sort_index()
        for table in (results["plot_summary"], summary)
    )
    pd.testing.assert_frame_equal(expected, actual, check_dtype=False, rtol=1e-12)


def test_saturated_sketches_are_accurate_and_invariant_to_duplicates_and_partitioning(
    spark,
):
    records = spark.range(90_000).selectExpr(
        "id div 3 AS site_no", "id % 3 AS plot_no", "1 AS wave", "1 AS amalgam_code"
    )
    baseline, duplicated = (
        sorted(flora.taxon_occupancy(df).collect())
        for df in (records, records.union(records).repartition(3))
    )
    assert baseline == duplicated
    assert baseline[0][2:] == pytest.approx((90_000, 30_000), rel=0.03)
