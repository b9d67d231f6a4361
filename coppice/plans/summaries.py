"""Jobs that publish the six summary tables, which are the only inputs to the model reports."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from coppice.functions.aggregates import null_cells
from coppice.operators.keys import union_all
from coppice.operators.visits import with_regeneration
from coppice.plans.quality import country_conflicts
from coppice.plans.study import SUMMARY_COLUMNS, SharedScanStudy, Study
from coppice.protocol import PLOT, SITE_WAVE, VISIT
from coppice.session import side_by_side
from coppice.sources.tables import Inputs, TableStore

FLORA_TABLES = ("flora_new", "flora_old", "taxa")
STEM_TABLES = ("stems_new", "stems_old", "tree_taxa")
DESCRIPTOR_TABLES = ("descriptors_new", "descriptors_old")
INDICATOR_TABLES = ("indicator_matrix", "site_register")


class Summary(NamedTuple):
    key: Sequence[str]
    inputs: Sequence[str]
    build: Callable[[Study], DataFrame]


SUMMARIES = {
    "plot_summary": Summary(
        VISIT,
        FLORA_TABLES + STEM_TABLES + DESCRIPTOR_TABLES + INDICATOR_TABLES,
        lambda study: study.plot_measures(SUMMARY_COLUMNS),
    ),
    "site_summary": Summary(
        SITE_WAVE,
        FLORA_TABLES + DESCRIPTOR_TABLES + INDICATOR_TABLES,
        lambda study: study.site_summary,
    ),
    "reporting_regions": Summary(
        ["site_no"],
        ("descriptors_old", "site_register"),
        lambda study: study.reporting_regions,
    ),
    "host_plots": Summary(
        PLOT, ("stems_new", "site_register"), lambda study: study.host_plots
    ),
    "regeneration_flags": Summary(
        VISIT,
        FLORA_TABLES + DESCRIPTOR_TABLES,
        lambda study: with_regeneration(
            study.flora_visits, study.regeneration_records, "full"
        ),
    ),
    "site_climate": Summary(
        ["site_no"],
        (*DESCRIPTOR_TABLES, "climate_grid"),
        lambda study: study.site_climate,
    ),
}


def publish_summaries(
    spark: SparkSession, source: str, names: Sequence[str], output: str | None = None
) -> TableStore:
    """Validate the inputs, then publish any requested tables that are not complete for this input version.

    The tables are built concurrently and share a single scan of the flora records.
    """
    inputs = Inputs(spark, source)
    input_tables = {table for name in names for table in SUMMARIES[name].inputs}
    version, *_ = side_by_side(
        spark,
        [inputs.version, *(partial(inputs.check, table) for table in input_tables)],
    )
    store = TableStore(spark, output, version)
    missing = [name for name in names if not store.finished(name)]
    n_flora_summaries = sum(
        FLORA_TABLES[0] in SUMMARIES[name].inputs for name in missing
    )
    study = (SharedScanStudy if n_flora_summaries > 1 else Study)(spark, source)
    side_by_side(spark, [partial(_publish, study, store, name) for name in missing])
    return store


def _publish(study: Study, store: TableStore, name: str) -> DataFrame:
    if name == "reporting_regions":
        store.write("country_conflicts", country_conflicts(study.spark, study.folder))
    return store.publish(name, SUMMARIES[name].build(study), SUMMARIES[name].key)


def _publish_single_summary(
    spark: SparkSession, source: str, output: str | None, name: str
) -> DataFrame:
    """Overwrite one summary table. If ``output`` is given, later jobs can reuse the completed table."""
    study = Study(spark, source)
    return _publish(
        study,
        TableStore(spark, output, study.version()) if output else TableStore(spark),
        name,
    )


class SummarisedStudy(Study):
    """A study that reads its summary tables from the output folder, publishing any that are missing."""

    def __init__(
        self, spark: SparkSession, source: str, output: str | None, names: Sequence[str]
    ):
        super().__init__(spark, source)
        self.store = publish_summaries(spark, source, names, output)

    def plot_measures(self, columns: Sequence[str]) -> DataFrame:
        measures_df = self.store.read("plot_summary").join(
            self.store.read("regeneration_flags"), VISIT
        )
        return measures_df.select(*VISIT, *columns)

    @cached_property
    def site_summary(self) -> DataFrame:
        return self.store.read("site_summary")

    @cached_property
    def reporting_regions(self) -> DataFrame:
        return self.store.read("reporting_regions")

    @cached_property
    def host_plots(self) -> DataFrame:
        return self.store.read("host_plots")

    @cached_property
    def site_climate(self) -> DataFrame:
        return self.store.read("site_climate")


def resolve_study_and_store(
    study: Study, output: str | None, names: Collection[str] = SUMMARIES
) -> tuple[Study, TableStore]:
    """Return a study and its output store. If all the named summary tables are complete, the study reads from them."""
    store = TableStore(study.spark, output, study.version())
    return (
        SummarisedStudy(study.spark, study.folder, output, ())
        if all(map(store.finished, names))
        else study
    ), store


def summary_tables_run(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish all six summary tables and return the row, site and null counts of their CSV files."""
    store = publish_summaries(spark, source, list(SUMMARIES), output)

    def profile_table(name: str) -> DataFrame:
        published_df = store.read_published(name)
        return published_df.agg(
            lit(name).alias("table_name"),
            count("*").alias("n_rows"),
            count_distinct("site_no").alias("n_sites"),
            null_cells(published_df.columns).alias("null_cells"),
        )

    return union_all(
        side_by_side(spark, [partial(profile_table, name) for name in SUMMARIES])
    )


def plot_summary(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the main table: flora, indicator, date, disease and stand measures for each visit."""
    return _publish_single_summary(spark, source, output, "plot_summary")


def site_summary(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the number of plots visited, mean survey day, disease prevalence and richness per site and wave."""
    return _publish_single_summary(spark, source, output, "site_summary")


def reporting_regions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish each site's reporting region, and list the sites whose headers have conflicting countries."""
    return _publish_single_summary(spark, source, output, "reporting_regions")


def host_plots(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the study-site plots where ash was present in the new wave."""
    return _publish_single_summary(spark, source, output, "host_plots")


def regeneration_flags(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish per-visit flags for whether tree regeneration and ash regeneration were recorded."""
    return _publish_single_summary(spark, source, output, "regeneration_flags")


def site_climate(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish each site's four seasonal climate means for each of the three waves."""
    return _publish_single_summary(spark, source, output, "site_climate")
