"""Ground flora cover, richness and diversity, derived from the old and new survey records.

An *amalgam* is a group of taxa counted as one, because surveyors did not distinguish them
consistently across waves. The species lookups are joined without hints: each derives from one small
table, so Spark auto-broadcasts it based on file size and falls back to a shuffle join if it grows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    bool_or,
    coalesce,
    collect_list,
    collect_set,
    count,
    count_distinct,
    every,
    explode,
    expr,
    grouping,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from coppice import protocol
from coppice.functions.aggregates import (
    sum_where_or_zero,
    shannon_entropy,
    share_of_total,
    aggregate_or_null,
)
from coppice.functions.values import (
    code_to_tenths,
    finite,
    clean_total_cover,
    taxon_code,
    trace_cover,
)
from coppice.operators.indicators import IndicatorLists
from coppice.protocol import PLOT, SITE_WAVE, VISIT
from coppice.session import repartition_by_input_size

AMALGAM = ["amalgam_code", "amalgam_name"]


def amalgam_crosswalk(taxa: DataFrame) -> DataFrame:
    """Return the distinct mappings from raw taxon code, in ``tenths``, to amalgam."""
    mappings = taxa.select(
        code_to_tenths("brc_number").alias("tenths"),
        taxon_code("amalg_brc_code").alias("amalgam_code"),
        F.col("amalg_brc_name").alias("amalgam_name"),
    )
    return mappings.distinct()


def growth_forms(
    taxa: DataFrame, forms: Sequence[str] = protocol.GROUND_FLORA_FORMS
) -> DataFrame:
    """Return each ground flora amalgam's matching growth ``forms`` and whether it has multiple names."""
    per_amalgam = taxa.groupBy(taxon_code("amalg_brc_code").alias("amalgam_code"))
    return per_amalgam.agg(
        collect_set(
            when(F.col("growth_form").isin(*forms), F.col("growth_form"))
        ).alias("forms"),
        expr("size(collect_set(struct(amalg_brc_name))) > 1 AS several_names"),
    ).filter("size(forms) > 0")


def new_records(flora_new: DataFrame) -> DataFrame:
    """Return the valid new survey records. Records with null cover are kept because they still show presence."""
    records = flora_new.select(
        "site_no",
        "plot_no",
        lit(protocol.NEW_WAVE).alias("wave"),
        finite("brc_number").alias("code"),
        finite("total_cover").alias("cover"),
        lit("").alias("mark"),
    )
    return records.filter(
        "site_no IS NOT NULL AND plot_no IS NOT NULL AND code IS NOT NULL"
    )


def old_records(flora_old: DataFrame) -> DataFrame:
    """Return the valid old survey records, excluding bryophytes, which only the old surveys list."""
    records = flora_old.select(
        F.col("site").alias("site_no"),
        F.col("plot").alias("plot_no"),
        F.col("yr_2").alias("wave"),
        finite("amalgams").alias("code"),
        F.col("cov").alias("cover"),
        coalesce("bryo", lit("")).alias("mark"),
    )
    return (
        records.filter(
            "site_no IS NOT NULL AND plot_no IS NOT NULL AND code IS NOT NULL"
        )
        .filter("cover IS NOT NULL AND NOT isnan(cover)")
        .filter(
            F.col("wave").isin(*protocol.OLD_WAVES)
            & (F.col("mark") != protocol.BRYOPHYTE_MARK)
        )
    )


def harmonise_flora(
    records: DataFrame, taxa: DataFrame, partition_cols: Sequence[str] = VISIT
) -> DataFrame:
    """Aggregate the union of old and new records to one cover value per visit and amalgam.

    The old surveys split a taxon's cover across records, so these are summed; the new survey reports
    totals, so the maximum is used. Deduplication shuffles on all columns, so large visits cannot skew it.
    A single repartition by visit is then reused by every later step up to plot diversity. Those steps
    hold a task's rows in memory, so the partition count scales with the input to bound partition size.
    Jobs that compare a plot's visits should pass the plot key as ``partition_cols``.
    """
    partitioned = repartition_by_input_size(records.distinct(), *partition_cols)
    is_new = F.col("wave") == protocol.NEW_WAVE
    cover = when(is_new, aggregate_or_null(F.max, "cover")).otherwise(
        clean_total_cover(F.sum("cover"))
    )
    raw_code_covers = partitioned.groupBy(*VISIT, "code").agg(cover.alias("cover"))
    return amalgam_covers(taxon_covers(raw_code_covers), taxa)


def taxon_covers(records: DataFrame) -> DataFrame:
    """Return the maximum cover per visit and normalised taxon code."""
    taxon = code_to_tenths("code").alias("tenths")
    return records.groupBy(*VISIT, taxon).agg(
        aggregate_or_null(F.max, "cover").alias("cover")
    )


def amalgam_covers(covers: DataFrame, taxa: DataFrame) -> DataFrame:
    """Sum taxon cover per visit and amalgam. Taxa missing from the lookup are dropped."""
    matched = covers.join(amalgam_crosswalk(taxa), "tenths")
    return matched.groupBy(*VISIT, *AMALGAM).agg(
        aggregate_or_null(F.sum, "cover").alias("cover")
    )


def sightings(records: DataFrame, taxa: DataFrame) -> DataFrame:
    """Return amalgam occurrences by visit, including duplicates. Presence needs no cover values or shuffle."""
    matched = records.withColumn("tenths", code_to_tenths("code")).join(
        amalgam_crosswalk(taxa), "tenths"
    )
    return matched.filter("amalgam_code IS NOT NULL").select(*VISIT, "amalgam_code")


def flora_visits(occurrences: DataFrame, forms: DataFrame) -> DataFrame:
    """Return the distinct visits with any ground flora. All other plot measures are joined to these."""
    return occurrences.join(forms, "amalgam_code", "left_semi").select(VISIT).distinct()


def plot_richness(occurrences: DataFrame, forms: DataFrame) -> DataFrame:
    """Compute the same richness as :func:`plot_diversity` without the cost of harmonising cover values."""
    species = occurrences.join(forms, "amalgam_code", "left_semi")
    return species.groupBy(VISIT).agg(
        count_distinct("amalgam_code").alias("species_rich")
    )


def plot_diversity(
    flora: DataFrame,
    forms: DataFrame,
    indicators: IndicatorLists | None = None,
    cover_forms: Mapping[str, str] = protocol.COVER_FORMS,
    focal_taxa: Mapping[str, str] = protocol.FOCAL_TAXA,
    list_species: bool = False,
) -> DataFrame:
    """Compute richness, Shannon diversity, and the cover of growth forms and focal taxa per visit.

    An amalgam with two growth forms counts twice towards diversity. A null cover makes the diversity
    null and any total that includes it 0. With ``indicators``, the same aggregation also counts the
    indicator rows for each region. With ``list_species``, the result includes each visit's ``amalgam_codes``
    and retains visits without ground flora, so that site richness needs no second scan.
    """
    records = flora.join(forms, "amalgam_code", "left").withColumns(
        {"cover": trace_cover("cover"), "n_forms": array_size("forms")}
    )
    cover_filters = {
        name: array_contains("forms", form) for name, form in cover_forms.items()
    }
    cover_filters |= {
        name: F.col("amalgam_name") == taxon for name, taxon in focal_taxa.items()
    }
    # Only amalgams with multiple names can repeat within a visit, so only those need a distinct count.
    # Use collect_set, since DISTINCT would make the task buffer all measures in two extra aggregations.
    distinct_count = "size(collect_set(if(several_names, amalgam_code, NULL)))"
    agg_exprs = [
        expr(f"count_if(NOT several_names) + {distinct_count} AS species_rich"),
        shannon_entropy("cover", "n_forms").alias("species_shannon"),
        *(
            sum_where_or_zero("cover", condition).alias(name)
            for name, condition in cover_filters.items()
        ),
    ]
    if list_species:
        amalgam_codes = collect_list("amalgam_code").alias("amalgam_codes")
        return _summarise(records, VISIT, [*agg_exprs, amalgam_codes], indicators)
    return _summarise(records, VISIT, agg_exprs, indicators).filter("species_rich > 0")


def site_richness(
    occurrences: DataFrame, forms: DataFrame, indicators: IndicatorLists | None = None
) -> DataFrame:
    """Count distinct ground flora species, and optionally indicator species, per site and wave.

    Large sites do not cause skew: the first shuffle key includes the species, and the second shuffle
    moves only partial counts. Either count may be 0.
    """
    species = (
        occurrences.select(*SITE_WAVE, "amalgam_code")
        .distinct()
        .join(forms, "amalgam_code", "left")
    )
    richness = _summarise(
        species, SITE_WAVE, [count("forms").alias("species_rich")], indicators
    )
    return indicators.with_own_count(richness) if indicators else richness


def richness_by_grain(occurrences: DataFrame, forms: DataFrame) -> DataFrame:
    """Count distinct ground flora species per wave at plot, site and study grain in a single scan.

    The grouping sets share an initial shuffle whose key includes the species, which avoids skew by site or wave.
    """
    species = occurrences.join(forms, "amalgam_code", "left_semi")
    grain = lit(["plot", "site", "study"])[grouping("plot_no") + grouping("site_no")]
    counts = species.groupingSets([VISIT, SITE_WAVE, ["wave"]], *VISIT).agg(
        grain.alias("grain"), count_distinct("amalgam_code").alias("species_rich")
    )
    return counts.select("grain", *VISIT, "species_rich")


def species_turnover(flora: DataFrame) -> DataFrame:
    """Return the amalgams each plot lost, gained or kept between consecutive waves, with their covers and shares.

    Only plots with records in both waves are compared, and matching on code and name is null-safe. Each row is
    exploded into two wave pairs: the one it ends and the one it starts. This avoids a self-join and
    needs no shuffle if ``flora`` is partitioned by plot.
    """
    covers = flora.withColumn("cover", trace_cover("cover"))
    plot_waves = collect_set("wave").over(Window.partitionBy(PLOT))
    with_shares = covers.withColumns(
        {"share": share_of_total("cover", VISIT), "waves": plot_waves}
    )
    wave_pairs = with_shares.withColumn(
        "from_wave", expr("explode(array(wave - 1, wave))")
    )
    valid_pairs = wave_pairs.filter(
        "array_contains(waves, from_wave) AND array_contains(waves, from_wave + 1)"
    )
    filters = {"before": expr("wave = from_wave"), "after": expr("wave > from_wave")}

    def max_if(col_name: str, condition: Column) -> Column:
        return when(
            bool_or(condition), F.max(when(condition, F.col(col_name)))
        ).otherwise(0.0)

    status = (
        when(every(filters["before"]), "lost")
        .when(every(filters["after"]), "gained")
        .otherwise("kept")
    )
    return valid_pairs.groupBy(*PLOT, "from_wave", *AMALGAM).agg(
        status.alias("status"),
        *(
            max_if(col, cond).alias(f"{col}_{suffix}")
            for col in ("cover", "share")
            for suffix, cond in filters.items()
        ),
    )


def _summarise(
    species: DataFrame,
    keys: Sequence[str],
    agg_exprs: list,
    indicators: IndicatorLists | None,
) -> DataFrame:
    if indicators:
        return indicators.summarise(species, keys, agg_exprs)
    return species.groupBy(*keys).agg(*agg_exprs)


def taxon_occupancy(occurrences: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate the distinct plots and sites containing each amalgam, per wave and overall (as wave 0).

    Theta sketches are exact up to ``2 ** sketch_bits`` distinct values and have a relative error of about
    ``2 ** (-sketch_bits / 2)`` above that. They do not depend on row order, and the per-wave sketches
    merge into the overall one without a second scan.
    """
    per_wave = occurrences.groupBy("wave", "amalgam_code").agg(
        theta_sketch_agg(xxhash64("site_no", "plot_no"), sketch_bits).alias("plots"),
        theta_sketch_agg("site_no", sketch_bits).alias("sites"),
    )
    estimates = [
        theta_sketch_estimate(theta_union_agg(sketch_col, sketch_bits)).alias(
            f"approx_{sketch_col}"
        )
        for sketch_col in ("plots", "sites")
    ]
    with_overall = per_wave.withColumn("wave", explode(array("wave", lit(0))))
    return with_overall.groupBy("wave", "amalgam_code").agg(*estimates)
