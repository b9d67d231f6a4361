"""Data quality reports for records that would be dropped, duplicated or mismatched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from coppice import protocol
from coppice.functions.columns import columns_named
from coppice.functions.dates import parse_day_first
from coppice.functions.values import (
    code_to_tenths,
    finite,
    recode,
    taxon_code,
    tenths_to_code,
)
from coppice.operators import visits
from coppice.operators.flora import AMALGAM, amalgam_crosswalk
from coppice.operators.joins import full_join
from coppice.operators.keys import union_all
from coppice.operators.ranks import with_position
from coppice.protocol import PLOT, SITE_WAVE, VISIT


def date_texts(descriptors_new: DataFrame, descriptors_old: DataFrame) -> DataFrame:
    """Return each distinct date string per source with its row count and parsed date (null if unparseable)."""
    start_dates = descriptors_new.filter(visits.is_start_date())
    raw_dates = start_dates.selectExpr(
        "'start' AS source", "description AS raw_text"
    ).unionByName(
        descriptors_old.unpivot(
            [], columns_named(descriptors_old, starting="date"), "source", "raw_text"
        )
    )
    counts = (
        raw_dates.filter("raw_text != ''")
        .groupBy("source", "raw_text")
        .agg(count("*").alias("n_rows"))
    )
    return counts.withColumn("parsed_date", parse_day_first("raw_text"))


def unmapped_flora(
    flora_new: DataFrame, flora_old: DataFrame, taxa: DataFrame
) -> DataFrame:
    """Return the flora records whose code is missing from the taxon lookup."""
    records = flora_new.selectExpr(
        "'flora_new' AS source", "site_no", "brc_number AS code"
    ).union(flora_old.selectExpr("'flora_old'", "site", "amalgams"))
    coded = records.filter(finite("code").isNotNull()).withColumn(
        "tenths", code_to_tenths("code")
    )
    return coded.join(
        taxa.select(code_to_tenths("brc_number").alias("tenths")), "tenths", "left_anti"
    )


def unmapped_stems(
    stems_new: DataFrame, stems_old: DataFrame, tree_taxa: DataFrame
) -> DataFrame:
    """Return stem records missing from the lookup, matching new ones on name and old ones on code and name."""
    lookup = tree_taxa.selectExpr("amalg_brc_code AS code", "amalgam_names AS name")
    unmatched_new = (
        stems_new.filter(col("species") != protocol.TREELESS_MARK)
        .withColumn("name", recode("species", protocol.TREE_SPELLINGS))
        .join(lookup, "name", "left_anti")
        .selectExpr("'stems_new' AS source", "site_no", "species AS raw_name")
    )
    unmatched_old = (
        stems_old.selectExpr(
            "site AS site_no", "amalgams AS code", "amalgam_names AS name"
        )
        .join(lookup, ["code", "name"], "left_anti")
        .withColumn("tenths", code_to_tenths("code"))
        .selectExpr("'stems_old' AS source", "site_no", "name AS raw_name", "tenths")
    )
    return unmatched_new.unionByName(unmatched_old, allowMissingColumns=True)


def count_unmapped(flora: DataFrame, stems: DataFrame) -> DataFrame:
    """Count rows and distinct sites per source table and unmapped code or name."""
    records = flora.unionByName(stems, allowMissingColumns=True)
    return records.groupBy(
        "source", tenths_to_code("tenths").alias("raw_code"), "raw_name"
    ).agg(count("*").alias("n_rows"), count_distinct("site_no").alias("n_sites"))


def lookup_matches(flora_new: DataFrame, taxa: DataFrame) -> DataFrame:
    """Full outer join the new flora records to the amalgam lookup on code and add a match status.

    The join is null-safe, so records without a valid code match lookup entries without one. The join key is
    skewed: a few codes account for most of the records.
    """
    code = taxon_code("brc_number").alias("raw_code")
    records = flora_new.select(
        code, *PLOT, col("brc_names").alias("typed_name"), lit(True).alias("recorded")
    )
    lookup = (
        amalgam_crosswalk(taxa)
        .select(tenths_to_code("tenths").alias("raw_code"), *AMALGAM)
        .distinct()
    )
    status = (
        when(isnull("listed"), "not listed")
        .when(isnull("recorded"), "not recorded")
        .otherwise("matched")
    )
    joined = full_join(records, lookup.withColumn("listed", lit(True)))
    return joined.select(
        "raw_code", status.alias("status"), *PLOT, "typed_name", *AMALGAM
    )


def lookup_fanout(taxa: DataFrame, tree_taxa: DataFrame) -> DataFrame:
    """Return the lookup codes that map to multiple targets. Null counts as a distinct target."""
    amalgam = taxon_code("amalg_brc_code")
    canonical = taxon_code("actual_amalg_brc_code")
    relations = {
        "raw_to_amalgam": (taxa, taxon_code("brc_number"), amalgam),
        "amalgam_to_name": (taxa, amalgam, col("amalg_brc_name")),
        "amalgam_to_form": (taxa, amalgam, col("growth_form")),
        "source_to_canonical": (tree_taxa, amalgam, canonical),
        "canonical_to_kind": (tree_taxa, canonical, col("dbh_tree_shrub")),
    }
    mappings = [
        lookup.select(
            lit(name).alias("relation"),
            code.alias("code"),
            target.cast("string").alias("target"),
        )
        for name, (lookup, code, target) in relations.items()
    ]
    deduplicated = union_all(mappings).filter("code IS NOT NULL").distinct()
    return (
        deduplicated.groupBy("relation", "code")
        .agg(count("*").alias("n_targets"))
        .filter("n_targets > 1")
    )


def visit_coverage(
    flora: DataFrame, stems: DataFrame, dated_visits: DataFrame
) -> DataFrame:
    """Count visits in the flora, stem and date tables, and the gaps between them, per site and wave."""
    sources = {"flora": flora, "stems": stems, "dated": dated_visits}
    tagged = [
        df.selectExpr(*VISIT, *(f"{name == source} AS {name}" for name in sources))
        for source, df in sources.items()
    ]
    per_visit = union_all(tagged).groupBy(VISIT)
    source_flags = per_visit.agg(*(bool_or(name).alias(name) for name in sources))
    return source_flags.groupBy(SITE_WAVE).agg(
        count("*").alias("n_visits"),
        *(count_if(name).alias(f"n_{name}") for name in sources),
        expr("count_if(flora AND NOT dated) AS n_flora_undated"),
        expr("count_if(stems AND NOT flora) AS n_stems_without_flora"),
    )


def regeneration_years(
    descriptors_new: DataFrame, descriptors_old: DataFrame
) -> DataFrame:
    """Count regeneration records per survey year and check that each year's rank matches its wave.

    A mistyped or missing year misaligns the ranks and waves.
    """
    new_wave_year = lit(protocol.WAVE_YEARS[protocol.NEW_WAVE]).alias("survey_year")
    new_df = descriptors_new.filter(visits.is_new_regeneration()).select(new_wave_year)
    old_df = (
        descriptors_old.filter(visits.is_old_regeneration()).select("year").dropna()
    )
    year_counts = (
        new_df.union(old_df).groupBy("survey_year").agg(count("*").alias("n_rows"))
    )
    ranked = with_position(year_counts, [], ["survey_year"]).withColumn(
        "wave", visits.wave_of_year("survey_year")
    )
    return ranked.selectExpr(
        "survey_year",
        "n_rows",
        "int(position) AS year_rank",
        "wave",
        "position <=> wave AS agrees",
    )
