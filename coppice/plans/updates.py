"""Jobs that ingest the new survey wave incrementally, as a single batch or as a stream of field files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from coppice.operators.visits import disease_flags
from coppice.plans.study import SUMMARY_COLUMNS, Study
from coppice.protocol import NEW_WAVE, PLOT, VISIT
from coppice.session import output_folder
from coppice.sources.keyed import KeyedTable
from coppice.sources.schemas import FIELD_TABLES
from coppice.sources.tables import Inputs
from coppice.streaming import live
from coppice.streaming.arrivals import replay

NEW_TABLES = [name for name in FIELD_TABLES if name.endswith("_new")]
OLD_TABLES = [name for name in FIELD_TABLES if name.endswith("_old")]

MERGED_SCHEMA = """site_no bigint, plot_no bigint, wave int, species_rich bigint, species_shannon double,
    forb_cover double, fern_cover double, grass_cover double, wood_cover double, day_of_year int, dieback string,
    bramble double, awi_rich bigint, awi_region string, stem_count bigint, mean_basal_area double,
    sum_basal_area double, tree_richness bigint, action string"""

REPLAY_BATCHES = 3


def store_old_waves(spark: SparkSession, source: str, summary: KeyedTable) -> None:
    """Load the old waves into the plot summary table, unless it already has a committed batch."""
    if summary.last_batch() is None:
        old_waves_df = Study(spark, source, undelivered=NEW_TABLES).plot_measures(
            SUMMARY_COLUMNS
        )
        summary.upsert(old_waves_df.withColumn("action", lit("unchanged")), 0)


def merge_new_wave(spark: SparkSession, source: str, summary: KeyedTable) -> None:
    """Upsert the new wave's visits and backfill each plot's disease status onto its earlier dated visits.

    The old field tables are not read, and stored visits whose status is unchanged are not rewritten.
    """
    new_wave_study = Study(spark, source, undelivered=OLD_TABLES)
    inserts_df = new_wave_study.plot_measures(SUMMARY_COLUMNS).withColumn(
        "action", lit("inserted")
    )
    status_df = disease_flags(new_wave_study["descriptors_new"]).withColumnRenamed(
        "dieback", "status"
    )
    updates_df = (
        summary.read()
        .filter(f"wave != {NEW_WAVE} AND day_of_year IS NOT NULL")
        .join(status_df, PLOT)
        .filter("dieback IS DISTINCT FROM status")
        .withColumns({"dieback": col("status"), "action": lit("updated")})
        .drop("status")
    )
    summary.upsert(inserts_df.unionByName(updates_df), summary.last_batch() + 1)


def plot_summary_wave_merge(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge the new wave into the stored plot summary and return it with each visit's merge action."""
    summary = KeyedTable(
        spark,
        f"{output_folder(spark, output)}/merged_plot_summary",
        MERGED_SCHEMA,
        VISIT,
    )
    store_old_waves(spark, source, summary)
    merge_new_wave(spark, source, summary)
    return summary.read()


def _replay_field_table(
    inputs: Inputs, table: str, output: str | None
) -> tuple[DataFrame, str]:
    """Return a stream over a field table and its state directory. Each input version has its own state."""
    state_dir = (
        f"{output_folder(inputs.spark, output)}/replays/{inputs.version()}/{table}"
    )
    return replay(inputs[table], state_dir, table, REPLAY_BATCHES), state_dir


def stream_plot_diversity(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute the new wave's plot richness, diversity and cover from micro-batches of plant records."""
    inputs = Inputs(spark, source)
    flora_stream, state_dir = _replay_field_table(inputs, "flora_new", output)
    return live.follow_plot_diversity(flora_stream, inputs["taxa"], state_dir)


def stream_stand_structure(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute the new wave's stem counts, basal area and tree richness from micro-batches of stem records."""
    inputs = Inputs(spark, source)
    stems_stream, state_dir = _replay_field_table(inputs, "stems_new", output)
    return live.follow_stand_structure(stems_stream, inputs["tree_taxa"], state_dir)


def stream_dieback_prevalence(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute survey progress and the share of diseased plots per site from micro-batches of descriptors."""
    return live.follow_dieback_prevalence(
        *_replay_field_table(Inputs(spark, source), "descriptors_new", output)
    )
