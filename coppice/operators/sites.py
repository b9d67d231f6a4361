"""Site-level tables: reporting regions and the summary per site and wave."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, when

from coppice import protocol
from coppice.functions.values import recode
from coppice.operators.visits import site_descriptors
from coppice.protocol import SITE_WAVE


def site_countries(descriptors_old: DataFrame) -> DataFrame:
    """Return the alphabetically first and last country in each site's headers, and the distinct country count."""
    with_country = site_descriptors(descriptors_old).filter("country != ''")
    return with_country.groupBy("site_no").agg(
        F.min("country").alias("country"),
        F.max("country").alias("other_country"),
        count_distinct("country").alias("n_countries"),
    )


def reporting_regions(
    countries: DataFrame,
    site_register: DataFrame,
    reporting_countries: Sequence[str] = protocol.REPORTING_COUNTRIES,
    region_mapping: Mapping[str, str] = protocol.REPORTING_MERGES,
) -> DataFrame:
    """Map each site to its country if listed in ``reporting_countries``, otherwise to its merged indicator region."""
    country = col("country")
    region = when(country.isin(*reporting_countries), country).otherwise(
        recode("awi_region", region_mapping)
    )
    joined = countries.join(site_register, "site_no", "left")
    return joined.select("site_no", "country", "awi_region", region.alias("region"))


def site_summary(metadata: DataFrame, richness: DataFrame) -> DataFrame:
    """Return plot count, mean survey day, disease prevalence and richness for each dated site and wave.

    Plots with unknown status count as not diseased. A site and wave is included only if it has both
    ground flora and an indicator species.
    """
    visit_stats = metadata.groupBy(SITE_WAVE).agg(
        count("*").alias("n_plots"),
        avg("day_of_year").alias("day_of_year"),
        (count_if(col("dieback") == protocol.DISEASED) / count("*")).alias(
            "prevalence"
        ),
    )
    nonzero_richness = richness.filter("species_rich > 0 AND awi_rich > 0")
    return visit_stats.join(
        nonzero_richness.select(*SITE_WAVE, "species_rich", "awi_rich", "awi_region"),
        SITE_WAVE,
    )
