"""Ancient woodland indicator (AWI) species, defined by a separate list for each region."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, collect_set, count_if, lit

from coppice import protocol
from coppice.functions.values import look_up, taxon_code


def indicator_pairs(
    matrix: DataFrame, regions: Sequence[str] = protocol.INDICATOR_REGIONS
) -> DataFrame:
    """Unpivot the per-region flag columns into distinct (amalgam, region) pairs."""
    flags = matrix.select(
        taxon_code("amalg_brc_code").alias("amalgam_code"),
        *(col(region.lower()).alias(region) for region in regions),
    )
    unpivoted = flags.unpivot("amalgam_code", list(regions), "awi_region", "mark")
    return (
        unpivoted.filter("mark = 'Y' AND amalgam_code IS NOT NULL")
        .drop("mark")
        .distinct()
    )


@dataclass(frozen=True)
class IndicatorLists:
    """The regional indicator lists and the register that maps each site to its region."""

    matrix: DataFrame
    site_register: DataFrame
    regions: Sequence[str] = protocol.INDICATOR_REGIONS

    def summarise(
        self, species: DataFrame, keys: Sequence[str], agg_exprs: Sequence[Column]
    ) -> DataFrame:
        """Aggregate species rows by ``keys``, adding a column of indicator row counts for each region.

        :meth:`with_own_count` then selects the count for the site's region. This avoids joining the
        site register, which grows with the study, to the unaggregated species rows.
        """
        per_amalgam = indicator_pairs(self.matrix, self.regions).groupBy("amalgam_code")
        joined = species.join(
            per_amalgam.agg(collect_set("awi_region").alias("lists")),
            "amalgam_code",
            "left",
        )
        region_counts = [
            count_if(array_contains("lists", region)).alias(region)
            for region in self.regions
        ]
        return joined.groupBy(*keys).agg(*agg_exprs, *region_counts)

    def with_own_count(self, summary: DataFrame) -> DataFrame:
        """Replace the per-region counts with the site's ``awi_region`` and that region's count, ``awi_rich``."""
        region_count = look_up(
            "awi_region", {region: col(region) for region in self.regions}, lit(0)
        )
        with_region = summary.join(
            self.site_register.select("site_no", "awi_region"), "site_no", "left"
        )
        return with_region.withColumn("awi_rich", region_count).drop(*self.regions)
