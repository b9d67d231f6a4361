"""Streaming aggregates for the new survey wave. They reuse the batch operators, so batch and streaming results match.

Each function takes a stream of field records and a state directory, upserts the changes since the
last call, and returns the current table. Field sheets have no event time and may arrive arbitrarily
late, so there is no watermark: state is retained for the single field season.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from coppice.functions.aggregates import aggregate_or_null
from coppice.functions.dates import parse_day_first
from coppice.operators import flora, stems, visits
from coppice.protocol import PLOT, VISIT
from coppice.session import materialise
from coppice.sources.keyed import KeyedTable
from coppice.streaming.arrivals import process_available_batches

COVERS_SCHEMA = "site_no bigint, plot_no bigint, wave int, tenths bigint, cover double"
DIVERSITY_SCHEMA = """site_no bigint, plot_no bigint, species_rich bigint, species_shannon double,
                      forb_cover double, fern_cover double, grass_cover double, wood_cover double"""
STAND_SCHEMA = """site_no bigint, plot_no bigint, stem_count bigint, mean_basal_area double,
                  sum_basal_area double, tree_richness bigint"""
PREVALENCE_SCHEMA = """site_no bigint, n_plots bigint, n_diseased bigint, prevalence double,
                       first_date date, last_date date"""


def follow_plot_diversity(
    flora_new: DataFrame, taxa: DataFrame, folder: str
) -> DataFrame:
    """Incrementally update species richness, diversity and cover per plot.

    A later record can supersede an earlier cover value, so diversity cannot be maintained as running sums.
    Instead, the maximum cover per plot and taxon is stored and used to recompute the plots in each micro-batch.
    """
    spark = flora_new.sparkSession
    covers_table = KeyedTable(
        spark, f"{folder}/covers", COVERS_SCHEMA, [*VISIT, "tenths"], bucket_by=PLOT
    )
    plots_table = KeyedTable(spark, f"{folder}/plots", DIVERSITY_SCHEMA, PLOT)
    growth_forms = flora.growth_forms(taxa)

    def upsert_batch(batch_df: DataFrame, batch: int) -> None:
        # Taking the maximum is idempotent, so replaying a batch is safe.
        existing_df = covers_table.read(matching=batch_df.select(PLOT).distinct())
        by_taxon = (
            flora.taxon_covers(batch_df)
            .unionByName(existing_df)
            .repartition(*VISIT)
            .groupBy(covers_table.key)
        )
        merged_df = materialise(
            by_taxon.agg(aggregate_or_null(F.max, "cover").alias("cover"))
        )
        covers_table.upsert(merged_df, batch)
        changed_df = flora.amalgam_covers(merged_df.repartition(*VISIT), taxa)
        plots_table.upsert(
            flora.plot_diversity(changed_df, growth_forms, focal_taxa={}).drop("wave"),
            batch,
        )

    process_available_batches(
        flora.new_records(flora_new), f"{folder}/progress", upsert_batch
    )
    return plots_table.read()


def follow_stand_structure(
    stems_new: DataFrame, tree_taxa: DataFrame, folder: str
) -> DataFrame:
    """Incrementally update stem count, basal area and tree richness per plot using running aggregates."""
    plots_table = KeyedTable(
        stems_new.sparkSession, f"{folder}/plots", STAND_SCHEMA, PLOT
    )
    stands_df = stems.stand_structure(
        stems.new_stems(stems_new, stems.woody_taxa(tree_taxa))
    )
    process_available_batches(
        stands_df.drop("wave"),
        f"{folder}/progress",
        partial(_store_updates, plots_table),
    )
    return plots_table.read()


def follow_dieback_prevalence(descriptors_new: DataFrame, folder: str) -> DataFrame:
    """Incrementally update the surveyed and diseased plot counts and the start date range per site.

    Each row is unpivoted into plot-level facts, which are deduplicated before being aggregated by site.
    The deduplication state is therefore keyed by plot, which spreads a large site across all partitions.
    """
    sites_table = KeyedTable(
        descriptors_new.sparkSession, f"{folder}/sites", PREVALENCE_SCHEMA, ["site_no"]
    )
    descriptors_df = visits.plot_descriptors(descriptors_new).select(
        *PLOT,
        when(visits.mentions_disease(), "diseased").alias("finding"),
        when(visits.is_start_date(), parse_day_first("description")).alias("started"),
    )
    facts_df = descriptors_df.selectExpr(
        *PLOT,
        "stack(3, 'seen', NULL, finding, NULL, nvl2(started, 'dated', NULL), started) AS (fact, day)",
    )
    by_site = facts_df.filter("fact IS NOT NULL").distinct().groupBy("site_no")
    prevalence_df = by_site.agg(
        expr("count_if(fact = 'seen') AS n_plots"),
        expr("count_if(fact = 'diseased') AS n_diseased"),
        expr("count_if(fact = 'diseased') / count_if(fact = 'seen') AS prevalence"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )
    process_available_batches(
        prevalence_df, f"{folder}/progress", partial(_store_updates, sites_table)
    )
    return sites_table.read()


def _store_updates(table: KeyedTable, updates: DataFrame, batch: int) -> None:
    """Upsert a stateful query's micro-batch. A batch written before a restart must still run to commit its state."""
    if not table.upsert(updates, batch):
        updates.write.format("noop").mode("append").save()
