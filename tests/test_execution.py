"""Tests for physical query plans and the CLI."""

import re
from types import SimpleNamespace

import pandas as pd
import pyarrow.parquet as pq
import pytest

from coppice.cli import main
from coppice.operators.climate import filter_measure_layers
from coppice.operators.keys import join_group_aggregates
from coppice.plans import frames, imported, paths
from coppice.plans.study import DIVERSITY_COLUMNS, SUMMARY_COLUMNS, Study
from coppice.session import (
    INITIAL_PARTITIONS,
    apply_runtime_settings,
    get_checkpoint_dir,
)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def checkpointed(spark, monkeypatch):
    """Return a new session and a list that captures the plan of each DataFrame checkpointed in it."""
    session = spark.newSession()
    plans = []
    dataframe_cls = type(spark.range(0))
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    original_checkpoint = dataframe_cls.checkpoint

    def record_checkpoint(df):
        if df.sparkSession is session:
            plans.append(get_executed_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_checkpoint)
    return session, plans


def test_plot_summary_avoids_python_udfs_cross_joins_and_single_partition(
    spark, source
):
    plan = get_executed_plan(Study(spark, source).plot_measures(SUMMARY_COLUMNS))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_diversity_plan_shuffles_flora_records_twice(spark, source):
    plan = get_executed_plan(Study(spark, source).plot_measures(DIVERSITY_COLUMNS))
    assert len(re.findall(r"Exchange hashpartitioning\(.*plot_no", plan)) == 2
    assert "brc_names" not in plan and "stems" not in plan


def test_diversity_measures_share_one_aggregation(spark, source):
    plan = get_executed_plan(Study(spark, source).plot_measures(DIVERSITY_COLUMNS))
    assert (
        "distinct" not in plan
        and len(re.findall(r"Aggregate\(keys=\[site_no.*functions=.*ln\(", plan)) == 2
    )


@pytest.fixture
def sized_study(source, tmp_path):
    """Return a factory for study directories whose flora files total the given size in megabytes."""

    def build(megabytes: int) -> str:
        study_dir = tmp_path / str(megabytes)
        study_dir.mkdir()
        (study_dir / "taxa.parquet").symlink_to(f"{source}/taxa.parquet")
        for table in ("flora_old", "flora_new"):
            # Placeholder files are enough, as planning only needs file sizes.
            with open(study_dir / f"{table}.parquet", "wb") as file:
                file.truncate(megabytes << 19)
        return str(study_dir)

    return build


def test_configured_partition_count_is_preserved(spark, sized_study):
    session = spark.newSession()
    session.conf.set(INITIAL_PARTITIONS, "17")
    Study(session, sized_study(400))
    assert session.conf.get(INITIAL_PARTITIONS) == "17"


def test_climate_filter_is_pushed_down(spark, source):
    assert re.search(
        r"PushedFilters: \[.*variable",
        get_executed_plan(filter_measure_layers(Study(spark, source)["climate_grid"])),
    )


def test_climate_period_year_filter_is_pushed_down(checkpointed, source):
    assert "GreaterThanOrEqual(clim_year,1951)" in get_executed_plan(
        Study(checkpointed[0], source).site_climate
    )


def test_date_regex_is_evaluated_once_per_column(spark, source):
    plan = (
        Study(spark, source)
        .visit_metadata._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.count("regexp_extract") == 3


def test_wave_means_scan_each_flora_table_once(checkpointed, source):
    session, plans = checkpointed
    combined_plans = get_executed_plan(frames.wave_means(session, source)) + "".join(
        plans
    )
    assert [
        combined_plans.count(f"{table}.parquet") for table in ("flora_old", "flora_new")
    ] == [1, 1]


def test_path_fit_checkpoints_visits_twice(checkpointed, source):
    session, plans = checkpointed
    paths.path_residual_smooth(session, source)
    assert sum("species_rich" in plan for plan in plans) == 2


def test_residual_scans_are_semi_joined_to_fitted_sites(checkpointed, source):
    session, plans = checkpointed
    imported.visit_residuals(session, source)
    scan_count = len(re.findall(r"(flora|descriptors)_(old|new)\.parquet", plans[-1]))
    assert (
        scan_count
        == len(
            re.findall(r"BroadcastHashJoin \[site(_no)?#\w+\], .*LeftSemi", plans[-1])
        )
        > 0
    )


def test_draws_are_partially_aggregated_before_first_shuffle(spark, source):
    plan = get_executed_plan(imported.ratio_contrasts(spark, source))
    assert plan.rindex("Exchange hashpartitioning") < plan.rindex(
        "partial_collect_list"
    )


def test_join_group_aggregates_uses_skew_join_for_large_site(spark):
    session = spark.newSession()
    apply_runtime_settings(session)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    visits = session.range(60_000).selectExpr(
        "if(id % 3 > 0, 0, id % 500) AS site_no", "xxhash64(id) AS plot_no"
    )
    joined = (
        join_group_aggregates(visits, visits.groupBy("site_no").count(), ["site_no"])
        .groupBy()
        .max("plot_no", "count")
    )
    assert joined.collect()[0][1] > 40_000
    assert "skew=true" in get_executed_plan(joined)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_cli_writes_parquet_and_csv_output(spark, source, stated, tmp_path):
    main(["host_plots", source, str(tmp_path)])
    assert len(pq.read_table(tmp_path / "results" / "host_plots.parquet")) == len(
        stated("host_plots")
    )
    assert list((tmp_path / "host_plots.csv").glob("part-*"))
