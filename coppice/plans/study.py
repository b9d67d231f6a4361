"""Derived tables for a study, built by applying the operators to its input tables."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from coppice import protocol
from coppice.models.catalogue import TIME, ModelDesign
from coppice.operators import climate, cohorts, flora, sites, stems, visits
from coppice.operators.indicators import IndicatorLists
from coppice.operators.keys import broadcast_if_small
from coppice.operators.responses import (
    PLOT_RESPONSES,
    RESPONSES,
    SITE_RESPONSES,
    Grain,
    response_columns,
    usable_rows,
)
from coppice.protocol import SITE_WAVE, VISIT
from coppice.session import materialise, run_once, side_by_side
from coppice.sources.schemas import FIELD_TABLES
from coppice.sources.tables import Inputs

DIVERSITY_COLUMNS = ["species_rich", "species_shannon", *protocol.COVER_FORMS]
METADATA_COLUMNS = ["day_of_year", "dieback"]
INDICATOR_COLUMNS = ["awi_rich", "awi_region"]
STAND_COLUMNS = ["stem_count", "mean_basal_area", "sum_basal_area", "tree_richness"]
REGENERATION_COLUMNS = ["regen", "ash_regen"]
COVER_BASED_COLUMNS = ["species_shannon", *protocol.COVER_FORMS, "bramble"]
SUMMARY_COLUMNS = [
    *DIVERSITY_COLUMNS,
    *METADATA_COLUMNS,
    "bramble",
    *INDICATOR_COLUMNS,
    *STAND_COLUMNS,
]
PATH_COLUMNS = [
    "species_rich",
    "forb_cover",
    "grass_cover",
    "bramble",
    *REGENERATION_COLUMNS,
]


class Study(Inputs):
    """Provides access to a folder of input tables and the tables derived from them."""

    def at_sites(self, sites_df: DataFrame) -> Study:
        """Return a study whose field tables are filtered to the given ``site_no`` values at scan time."""
        return _SiteSubsetInputs(self, sites_df)

    @cached_property
    def flora_records(self) -> DataFrame:
        return flora.new_records(self["flora_new"]).unionByName(
            flora.old_records(self["flora_old"])
        )

    @cached_property
    def harmonised_flora(self) -> DataFrame:
        return flora.harmonise_flora(self.flora_records, self["taxa"])

    @cached_property
    def sightings(self) -> DataFrame:
        return flora.sightings(self.flora_records, self["taxa"])

    @cached_property
    def growth_forms(self) -> DataFrame:
        return flora.growth_forms(self["taxa"])

    @cached_property
    def indicator_lists(self) -> IndicatorLists:
        return IndicatorLists(self["indicator_matrix"], self["site_register"])

    @cached_property
    def flora_visits(self) -> DataFrame:
        return flora.flora_visits(self.sightings, self.growth_forms)

    @cached_property
    def counted_stems(self) -> DataFrame:
        woody_df = stems.woody_taxa(self["tree_taxa"])
        stems_df = stems.new_stems(self["stems_new"], woody_df).unionByName(
            stems.old_stems(self["stems_old"], woody_df)
        )
        stems.require_one_kind(stems_df, woody_df)
        return stems_df

    @cached_property
    def visit_dates(self) -> DataFrame:
        return visits.visit_dates(self["descriptors_new"], self["descriptors_old"])

    @cached_property
    def visit_metadata(self) -> DataFrame:
        return visits.visit_metadata(self["descriptors_new"], self["descriptors_old"])

    @cached_property
    def regeneration_records(self) -> DataFrame:
        return visits.regeneration_records(
            self["descriptors_new"], self["descriptors_old"]
        )

    @cached_property
    def host_plots(self) -> DataFrame:
        return stems.host_plots(self["stems_new"], self["site_register"])

    @cached_property
    def reporting_regions(self) -> DataFrame:
        return sites.reporting_regions(
            sites.site_countries(self["descriptors_old"]), self["site_register"]
        )

    @cached_property
    def site_summary(self) -> DataFrame:
        richness_df = flora.site_richness(
            self.sightings, self.growth_forms, self.indicator_lists
        )
        return sites.site_summary(self.visit_metadata, richness_df)

    @cached_property
    def site_points(self) -> DataFrame:
        return climate.site_points(self["descriptors_old"])

    @cached_property
    def trailing_periods(self) -> DataFrame:
        return climate.trailing_periods(
            self.site_points, visits.new_visit_dates(self["descriptors_new"])
        )

    @cached_property
    def site_climate(self) -> DataFrame:
        periods_df = climate.fixed_periods(self.site_points).unionByName(
            self.trailing_periods.drop("survey_year")
        )
        return climate.pivot_normals(
            climate.period_normals(periods_df, self["climate_grid"])
        )

    def plot_measures(self, columns: Sequence[str]) -> DataFrame:
        """Return the requested measures for each visit with ground flora, reading only the required tables."""

        def is_any_requested(column_group: Sequence[str]) -> bool:
            return not set(columns).isdisjoint(column_group)

        df = self._flora_measures(columns)
        if is_any_requested(METADATA_COLUMNS):
            df = df.join(self.visit_metadata, VISIT, "left")
        if is_any_requested(STAND_COLUMNS):
            df = stems.with_stands(df, stems.stand_structure(self.counted_stems))
        if is_any_requested(REGENERATION_COLUMNS):
            df = visits.with_regeneration(df, self.regeneration_records)
        if is_any_requested(INDICATOR_COLUMNS):
            # Join on site last so that the joins on the visit key share the same partitioning.
            df = self.indicator_lists.with_own_count(df)
        return df.select(*VISIT, *columns)

    def _flora_measures(self, columns: Sequence[str]) -> DataFrame:
        """Return visits with ground flora, including at least the requested measures derived from flora records."""
        indicators = (
            None if set(columns).isdisjoint(INDICATOR_COLUMNS) else self.indicator_lists
        )
        if indicators or not set(columns).isdisjoint(COVER_BASED_COLUMNS):
            return flora.plot_diversity(
                self.harmonised_flora, self.growth_forms, indicators
            )
        if "species_rich" in columns:
            return flora.plot_richness(self.sightings, self.growth_forms)
        return self.flora_visits

    def plot_frame(self, *columns: str) -> DataFrame:
        """Return :meth:`plot_measures` with the disease status and scaled survey day added."""
        return cohorts.with_scaled_day(
            self.plot_measures(list(dict.fromkeys([*columns, *METADATA_COLUMNS])))
        )

    def site_frame(self) -> DataFrame:
        """Return the site summary with the scaled survey day and a null ``plot_no`` to match the visit key."""
        return cohorts.with_scaled_day(self.site_summary).withColumn(
            "plot_no", lit(None).cast("bigint")
        )

    def joint_cohort(self, plots_df: DataFrame) -> DataFrame:
        """Return the visits that have both a disease exposure and a deer risk."""
        return cohorts.with_deer_risk(
            cohorts.with_exposure(plots_df, self.host_plots), self["site_register"]
        )

    def grains(
        self, names: Collection[str] = RESPONSES, design: ModelDesign = TIME
    ) -> list[Grain]:
        """Return a design's plot-level and site-level DataFrames, each with the requested responses at that grain."""
        grains = []
        if plot_responses := [
            response for response in PLOT_RESPONSES if response.name in names
        ]:
            binomial_columns = [
                name
                for r in plot_responses
                if r.trials
                for name in (r.trials, "awi_region")
            ]
            plots_df = self.plot_frame(
                *(response.column for response in plot_responses), *binomial_columns
            )
            grains.append(
                (
                    (
                        cohorts.with_exposure(plots_df, self.host_plots)
                        if design.disease
                        else plots_df
                    ),
                    plot_responses,
                )
            )
        if site_responses := [
            response for response in SITE_RESPONSES if response.name in names
        ]:
            sites_df = self.site_frame()
            grains.append(
                (
                    (
                        cohorts.filter_host_sites(sites_df, self.host_plots)
                        if design.disease
                        else sites_df
                    ),
                    site_responses,
                )
            )
        if design.deer:
            return [
                (cohorts.with_deer_risk(df, self["site_register"]), responses)
                for df, responses in grains
            ]
        return grains

    def stored_grains(self, names: Collection[str] = RESPONSES) -> list[Grain]:
        """Materialise :meth:`grains` for jobs that read them more than once."""
        site_level = {response.name for response in SITE_RESPONSES}
        study = (
            SharedScanStudy(self.spark, self.folder)
            if site_level & set(names) and set(names) - site_level
            else self
        )
        grain_dfs, responses = zip(*study.grains(names))
        return list(
            zip(
                side_by_side(
                    self.spark, [partial(materialise, df) for df in grain_dfs]
                ),
                responses,
            )
        )

    def model_rows(
        self, names: Collection[str] = RESPONSES, extra_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per requested response and visit that is valid for fitting, including ``extra_columns``."""
        return usable_rows(self.grains(names), extra_columns)

    def model_frame(self, names: Collection[str], design: ModelDesign) -> DataFrame:
        """Return a design's model input in wide format, with one column per requested response."""
        return response_columns(self.grains(names, design))

    @cached_property
    def analysis_table(self) -> DataFrame:
        """The joint cohort joined to climate covariates. The two inputs are independent and computed concurrently."""
        cohort_df, covariates_df = side_by_side(
            self.spark,
            [
                lambda: materialise(self.joint_cohort(self.plot_frame(*PATH_COLUMNS))),
                lambda: materialise(climate.climate_covariates(self.site_climate)),
            ],
        )
        joined_df = cohort_df.join(covariates_df, SITE_WAVE)
        return joined_df.select(
            *VISIT,
            "exposure",
            "ash",
            "deer_rank",
            "yday",
            *PATH_COLUMNS,
            *climate.MEASURES,
        )


class _SiteSubsetInputs(Study):
    def __init__(self, study: Study, sites_df: DataFrame):
        super().__init__(study.spark, study.folder)
        site_keys_df = materialise(sites_df.select("site_no").dropna().distinct())
        self._chosen = broadcast_if_small(site_keys_df, site_keys_df.count())

    def __getitem__(self, name: str) -> DataFrame:
        df = super().__getitem__(name)
        join_key = "site" if "site" in df.columns else "site_no"
        return (
            df.join(self._chosen.toDF(join_key), join_key, "left_semi")
            if name in FIELD_TABLES
            else df
        )


class SharedScanStudy(Study):
    """A study whose plot and site tables share one scan of the flora records and one of the visit descriptors."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        diversity_df = flora.plot_diversity(
            self.harmonised_flora,
            self.growth_forms,
            self.indicator_lists,
            list_species=True,
        )
        tasks = [
            partial(materialise, df)
            for df in (diversity_df, Study(spark, folder).visit_metadata)
        ]
        self._shared = run_once(partial(side_by_side, spark, tasks))

    @property
    def visit_metadata(self) -> DataFrame:
        return self._shared()[1]

    @property
    def sightings(self) -> DataFrame:
        return self._shared()[0].select(
            *VISIT, explode("amalgam_codes").alias("amalgam_code")
        )

    @property
    def flora_visits(self) -> DataFrame:
        return self._flora_measures(()).select(VISIT)

    def _flora_measures(self, columns: Sequence[str]) -> DataFrame:
        return self._shared()[0].filter("species_rich > 0")


class CachedStudy(Study):
    """A study that caches plot measures per column selection, for jobs that build several DataFrames from them."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._measures = {}

    def plot_measures(self, columns: Sequence[str]) -> DataFrame:
        build = partial(super().plot_measures, columns)
        return self._measures.setdefault(
            tuple(columns), run_once(lambda: materialise(build()))
        )()
