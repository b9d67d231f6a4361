"""Tree and shrub tables: harmonised stem counts, stand structure, host plots and tree numbering."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    log,
    size,
    try_divide,
)

from coppice import protocol
from coppice.functions.aggregates import aggregate_or_null
from coppice.functions.values import (
    dbh_class_to_radius,
    diameter_class,
    recode,
    taxon_code,
)
from coppice.operators.keys import GrainError
from coppice.operators.ranks import number_rows
from coppice.protocol import PLOT, VISIT

TREELESS_STAND = {"stem_count": 0, "sum_basal_area": 0.0, "tree_richness": 0}

_MEASURED_STEM = (
    "site_no IS NOT NULL AND plot_no IS NOT NULL AND dbh IS NOT NULL AND NOT isnan(dbh)"
)


def woody_taxa(tree_taxa: DataFrame) -> DataFrame:
    """Return the names and codes of trees (kind T) and shrubs (S), excluding other woody plants."""
    return tree_taxa.filter("dbh_tree_shrub IN ('T', 'S')").select(
        col("amalgam_names").alias("name"),
        col("amalg_brc_code").alias("source_code"),
        taxon_code("actual_amalg_brc_code").alias("tree_code"),
        col("dbh_tree_shrub").alias("kind"),
    )


def require_one_kind(stems: DataFrame, taxa: DataFrame) -> None:
    """Raise if a stem's code is listed as both tree and shrub. ``stems`` is scanned only if such a code exists."""
    ambiguous = (
        taxa.groupBy("tree_code")
        .agg(expr("min(kind) < max(kind) AS mixed"))
        .filter("mixed")
    )
    if ambiguous.first() and (
        invalid_stem := stems.join(ambiguous, "tree_code", "left_semi").first()
    ):
        raise GrainError(
            f"tree code {invalid_stem.tree_code} is listed as both tree and shrub"
        )


def new_stems(
    stems_new: DataFrame,
    taxa: DataFrame,
    spellings: Mapping[str, str] = protocol.TREE_SPELLINGS,
) -> DataFrame:
    """Return one row for each stem in the new sheets that the old protocol would have counted.

    The new wave measured all stems in every quarter, whereas the old waves excluded shrubs and the
    smallest diameter class in two quarters of each plot.
    """
    measured = stems_new.filter(_MEASURED_STEM).filter(
        col("species") != protocol.TREELESS_MARK
    )
    normalised = measured.withColumns(
        {"name": recode("species", spellings), "dbh_class": diameter_class("dbh")}
    )
    quarter = col("quarter")
    is_comparable = quarter.isin(*protocol.FULL_QUARTERS) | (
        quarter.isin(*protocol.TREE_ONLY_QUARTERS)
        & expr("kind = 'T' AND dbh_class > 1")
    )
    comparable_stems = normalised.join(taxa, "name").filter(is_comparable)
    return comparable_stems.select(
        *PLOT,
        lit(protocol.NEW_WAVE).alias("wave"),
        "tree_code",
        "dbh_class",
        expr("dead IS DISTINCT FROM 'Yes' AS live"),
        expr("1L AS n_stems"),
    )


def old_stems(stems_old: DataFrame, taxa: DataFrame) -> DataFrame:
    """Return stem counts from the old sheets, joined to taxa on code and name. A null count defaults to 1."""
    stem_counts = stems_old.filter("site IS NOT NULL AND plot IS NOT NULL").selectExpr(
        "site AS site_no",
        "plot AS plot_no",
        "yr AS wave",
        "amalgams AS source_code",
        "amalgam_names AS name",
        f"if(dbhclass BETWEEN 1 AND {protocol.DIAMETER_CLASSES}, dbhclass, NULL) AS dbh_class",
        "coalesce(startswith(status, 'L'), false) AS live",
        "coalesce(`count`, 1L) AS n_stems",
    )
    matched = stem_counts.filter(col("wave").isin(*protocol.OLD_WAVES)).join(
        taxa, ["source_code", "name"]
    )
    return matched.select(*VISIT, "tree_code", "dbh_class", "live", "n_stems")


def aggregate_stem_counts(stems: DataFrame) -> DataFrame:
    """Sum stem counts by visit, taxon, diameter class and live status."""
    return stems.groupBy(*VISIT, "tree_code", "dbh_class", "live").agg(
        F.sum("n_stems").alias("n_stems")
    )


def live_stem_sizes(stems: DataFrame) -> DataFrame:
    """Return counts of live stems of known size, with the log basal area per stem as ``log_area``."""
    stem_counts = aggregate_stem_counts(
        stems.filter("live AND dbh_class IS NOT NULL")
    ).filter("n_stems > 0")
    area = math.pi * dbh_class_to_radius("dbh_class") ** 2
    return stem_counts.select(
        *VISIT, "tree_code", "n_stems", log(area).alias("log_area")
    )


def stand_structure(stems: DataFrame) -> DataFrame:
    """Compute stem count, basal area in square centimetres and tree richness for each visit with live stems.

    If any stem has an unknown size, the total area is 0 and the mean is null. This is a single aggregation
    whose only ``collect_set`` is bounded by the tree lookup, so it also runs on a streaming DataFrame.
    """
    radius = dbh_class_to_radius("dbh_class")
    area = math.pi * aggregate_or_null(F.sum, col("n_stems") * radius * radius)
    per_visit = stems.filter("live").groupBy(VISIT)
    return per_visit.agg(
        F.sum("n_stems").alias("stem_count"),
        try_divide(area, F.sum("n_stems")).alias("mean_basal_area"),
        coalesce(area, lit(0.0)).alias("sum_basal_area"),
        size(collect_set("tree_code")).cast("bigint").alias("tree_richness"),
    )


def with_stands(visits: DataFrame, stands: DataFrame, how: str = "left") -> DataFrame:
    """Join stand structure to visits. Treeless visits are filled with zeros, except mean basal area stays null."""
    return visits.join(stands, VISIT, how).fillna(TREELESS_STAND)


def host_plots(
    stems_new: DataFrame,
    site_register: DataFrame,
    species: Sequence[str] = protocol.HOST_SPECIES,
) -> DataFrame:
    """Return plots at registered sites with at least one stem of a host species, live or dead."""
    hosts = stems_new.filter(col("species").isin(*species) & col("plot_no").isNotNull())
    plots = (
        hosts.select(PLOT).distinct().join(site_register.select("site_no"), "site_no")
    )
    return plots.withColumn("ash_present", lit(True))


def number_trees(stems_new: DataFrame) -> DataFrame:
    """Number the trees in each plot. Stems sharing a tag form one tree; each untagged stem is a separate tree."""
    stems = stems_new.filter(_MEASURED_STEM).withColumn(
        "multi_id", expr("if(multi = 'Yes' AND multi_id != '', multi_id, NULL)")
    )
    tagged = stems.filter("multi_id IS NOT NULL").groupBy(*PLOT, "multi_id")
    trees = tagged.agg(
        count("*").alias("n_stems"), F.max("dbh").alias("max_dbh")
    ).unionByName(
        stems.filter("multi_id IS NULL").selectExpr(
            *PLOT, "multi_id", "1L AS n_stems", "dbh AS max_dbh"
        )
    )
    return number_rows(trees, PLOT).selectExpr(
        *PLOT, "position AS tree_no", "multi_id", "n_stems", "max_dbh"
    )
